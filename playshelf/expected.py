"""Reference DuckDB SQL queries that compute each job's expected output from the input tables.

The queries favor readability over speed and share no code with the jobs. They are used to validate job
output on a small dataset. A first line of ``-- uses: a, b`` declares other queries that this one reads
as tables. ``c AS a`` in that line substitutes query c for a, including in all subsequent queries.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("playshelf.operators", "playshelf.plans", "playshelf.streaming")
    for file in (files(package) / "sql").iterdir()
}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Return the named query with its dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
            dependencies = "".join(re.findall(r"\A-- uses:(.*)", sql))
            for dependency, alias in re.findall(r"(\w+)(?: AS (\w+))?", dependencies):
                add_cte(dependency, alias or dependency)
            ctes[cte_name] = sql

    add_cte(name, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

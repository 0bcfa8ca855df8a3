"""Column expressions. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]

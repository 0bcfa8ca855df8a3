"""Builders for small test corpora. All text is synthetic, generated from random letters."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def vocabulary(
    size: int, seed: int = 0, alphabet: str = "abcdefghiklmnoprstué"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


def random_text(words: list[str], length: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=length))


def documents(spark, texts, lang="en", source="web"):
    """Create documents with IDs starting at 0. ``lang`` and ``source`` are constants or functions of the ID."""
    getters = [
        value if callable(value) else lambda _, value=value: value
        for value in (lang, source)
    ]
    return spark.createDataFrame(
        [(i, text, getters[0](i), getters[1](i)) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def add_edge_cases(docs_df, *extra_columns: str):
    """Add a duplicate of document 0, a row with a null ID, and extra columns with the given names."""
    first_df = docs_df.filter("doc_id = 0")
    null_id_df = first_df.selectExpr(
        "CAST(NULL AS long) AS doc_id", "* EXCEPT (doc_id)"
    )
    return (
        docs_df.union(first_df)
        .union(null_id_df)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_sql(folder: Path, table: str, query: str) -> pa.Table:
    """Run a DuckDB query against a single Parquet table in ``folder``."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(folder / f"{table}.parquet"))
        return connection.sql(query).to_arrow_table()

"""Shared vector search utilities: input validation, conversion to NumPy matrices, and recall."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from playshelf.scratch import materialize_with_metrics


class VectorTable:
    """The valid rows of a table with ``vec_id`` and ``embedding`` columns, materialized as ``id`` and ``vector``.

    Rows are dropped if the id or vector is null, or if any component is null, NaN or infinite. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are treated as zero-padded.
    Components are cast to 64-bit integers if the column holds integers, and to doubles otherwise. Other columns
    are ignored, and a search with no queries or no items returns no rows.
    """

    def __init__(self, table: DataFrame):
        self.integral = isinstance(
            table.schema["embedding"].dataType.elementType, IntegralType
        )
        element_type = "bigint" if self.integral else "double"
        rows = table.selectExpr(
            "CAST(vec_id AS bigint) AS id",
            f"CAST(embedding AS array<{element_type}>) AS vector",
        )
        is_finite_sql = (
            "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
        )
        self.rows, metrics = materialize_with_metrics(
            rows.filter(f"id IS NOT NULL AND {is_finite_sql}")
            .groupBy("id")
            .agg({"vector": "min"})
            .toDF("id", "vector"),
            count="count(*)",
            dimensions="greatest(max(size(vector)), 1)",
        )
        self.count = metrics["count"]
        self.dimensions = metrics["dimensions"]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dimensions`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of (``query_id``, ``vec_id``) pairs in ``exact`` that were retrieved, or 1 if it is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

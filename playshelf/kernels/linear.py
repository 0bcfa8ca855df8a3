"""Gram matrix and matrix multiplication kernels for a tall-and-skinny matrix stored as one ``vector`` per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _to_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, width)


def compute_partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to the Gram matrix, flattened to one ``value`` per ``cell``."""
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = _to_matrix(batch, width)
        gram += matrix.T @ matrix
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def multiply_vectors(
    batches: Iterator[pa.RecordBatch], square: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Multiply each row's ``vector``, which is the last column, by the matrix ``square``."""
    for batch in batches:
        offsets = len(square) * np.arange(len(batch) + 1, dtype=np.int32)
        products = pa.ListArray.from_arrays(
            offsets, (_to_matrix(batch, len(square)) @ square).ravel()
        )
        yield batch.drop_columns("vector").append_column("vector", products)

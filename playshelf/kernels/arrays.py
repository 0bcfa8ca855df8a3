"""Array helpers shared by the kernels."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MILLION = 1_000_000

# Slightly above 0.5, so that an exact half rounds up even if floating-point error puts it just below.
ROUNDING_OFFSET = 0.50000001

# Maximum number of cells in a dense matrix allocated for one multiplication.
MAX_DENSE_CELLS = 500_000

# Number of words or sparse matrix cells materialized at a time. Each uses about 100 bytes while being processed.
CHUNK_CELLS = 100_000


def to_millionths(values: np.ndarray) -> np.ndarray:
    """Convert non-negative values to integer millionths, rounding half up."""
    return (values * MILLION + ROUNDING_OFFSET).astype(np.int64)


def top_k_per_row(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` values (in millionths) and their column indices.

    Results are in descending order, with ties broken by lowest column index.
    """
    keys = np.arange(matrix.shape[1]) - (matrix << 32)
    if count < keys.shape[1]:
        keys.partition(count, axis=1)
    keys = np.sort(keys[:, :count], axis=1)
    return -(keys >> 32), keys & 0xFFFFFFFF


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 1-based row number among the elements with the same key."""
    return np.arange(1, len(sorted_keys) + 1) - np.searchsorted(
        sorted_keys, sorted_keys
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges and return each element's source range index and its value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def chunk_slices(sizes: np.ndarray) -> list[slice]:
    """Split rows of the given sizes into slices of at most ``CHUNK_CELLS`` plus one row. Empty input gives one slice."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_CELLS
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(1 + np.flatnonzero(np.diff(chunk_ids))).tolist(), len(sizes)]
        )
    ]


def concat_column_chunks(chunks: list[tuple], num_columns: int) -> list[np.ndarray]:
    """Concatenate chunks column by column. Each chunk holds one array per column."""
    return [
        np.concatenate([np.empty(0, np.int64), *(chunk[i] for chunk in chunks)])
        for i in range(num_columns)
    ]

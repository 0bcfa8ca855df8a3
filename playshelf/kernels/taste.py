"""Aggregations over the candidate-seed similarities in a pack of tiles. Ties are broken by lowest seed id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playshelf.kernels.arrays import (
    CHUNK_CELLS,
    top_k_per_row,
    concat_column_chunks,
    chunk_slices,
    lookup_indices,
)
from playshelf.kernels.pack import MAX_LISTED_NEIGHBORS, SEED, Pack, SimilarityBlock

NUM_BINS = 100

# Candidates scored per tile before pruning starts. A smaller value would save less than the overhead of a strip.
_FIRST_STRIP_ROWS = 48


def vectors(pack: Pack) -> Iterator[pa.Table]:
    """Yield each game's term weights, taken only from the first tile that contains the game."""
    is_first = (
        np.where(
            pack.roles == SEED,
            pack.column("candidate_block"),
            pack.column("seed_block"),
        )[pack.rows]
        == 0
    )
    rows = pack.rows[is_first]
    words = pack.words_of(pack.columns[is_first])
    yield pack.result(
        rows, is_seed=pack.roles[rows] == SEED, **words, weight=pack.weights[is_first]
    )


def compute_neighbor_sums(pack: Pack) -> Iterator[pa.Table]:
    """Yield the count and sum of each candidate's top-k similarities above its ``floor``, and its top five seeds."""
    yield _build_sums_table(pack, [_sums(pack, strip) for strip in pack.strips()])


def compute_top_neighbor_sums(pack: Pack, n: int) -> Iterator[pa.Table]:
    """Yield ``compute_neighbor_sums`` rows for each tile's top ``n`` candidates by mean, breaking ties by lowest id.

    Uses MaxScore-style pruning: candidates are scored in descending order of upper bound, until none of the
    remaining ones can reach the n-th highest mean.
    """
    upper_bounds = pack.ceilings()
    parts = []
    top_indices = []
    num_scored = 0
    for tile in pack.each_tile():
        pending = tile.candidates
        rows = tile.candidates[:0]
        means = np.empty(0)
        if len(pending) > n:
            pending = pending[np.argsort(-upper_bounds[pending], kind="stable")]
            # An upper bound of 0 or less equals the mean, so those candidates are already in their final order.
            pending = pending[: np.count_nonzero(upper_bounds[pending] > 0) + n]
        while len(pending):
            strip = tile.strip(
                pending[: min(max(len(rows), _FIRST_STRIP_ROWS), tile.height)]
            )
            parts.append(_sums(pack, strip))
            _, k, _, total, *_ = parts[-1]
            rows = np.concatenate([rows, strip.candidates])
            pending = pending[len(k) :]
            means = np.concatenate(
                [means, np.where(k > 0, total / np.maximum(k, 1), -1)]
            )
            best = np.lexsort((rows, -means))[:n]
            if len(best) == n:
                pending = pending[upper_bounds[pending] >= means[best[-1]]]
        top_indices.append((num_scored + best,))
        num_scored += len(rows)
    yield _build_sums_table(pack, parts).take(*concat_column_chunks(top_indices, 1))


def compute_similarity_histograms(pack: Pack, step: int) -> Iterator[pa.Table]:
    """Count each candidate's similarities in bins of width ``step`` above its ``floor``. The last bin is unbounded."""
    parts = []
    for rows, k, _, similarity in pack.strips():
        bins = np.clip((similarity - pack.floors[rows, None]) // step, 0, NUM_BINS)
        counts = np.bincount(
            (np.arange(len(rows))[:, None] * (NUM_BINS + 1) + bins)[bins > 0]
        )
        row_idx, bin_idx = np.divmod(np.flatnonzero(counts), NUM_BINS + 1)
        parts.append((rows[row_idx], k[row_idx], bin_idx, counts[counts > 0]))
    rows, k, bins, counts = concat_column_chunks(parts, 4)
    yield pack.result(rows, k=k, edge=pack.floors[rows] + bins * step, n=counts)


def rank_pairs(pack: Pack) -> Iterator[pa.Table]:
    """Yield all candidate-seed pairs with positive similarity, ranked per candidate."""
    for rows, k, seeds, values, ranks in _iter_match_batches(
        pack, neighbors_only=False
    ):
        yield pack.result(
            rows, k=k, seed_id=pack.ids[seeds], similarity=values, rank=ranks
        )


def find_shared_terms(pack: Pack) -> Iterator[pa.Table]:
    """Yield the terms that contribute to the cosine similarity of each candidate with its k nearest seeds."""
    for rows, k, seeds, _, _ in _iter_match_batches(pack, neighbors_only=True):
        for chunk in chunk_slices(pack.row_cells[seeds]):
            yield _build_terms_table(pack, rows[chunk], k[chunk], seeds[chunk])


def _build_terms_table(
    pack: Pack, rows: np.ndarray, k: np.ndarray, seeds: np.ndarray
) -> pa.Table:
    """Join each pair's seed cells to its candidate cells on the term column and multiply their weights."""
    (pair, seed_cells), (_, cells), width = (
        pack.cells_of(seeds),
        pack.cells_of(np.unique(rows)),
        len(pack.vocabulary),
    )
    matches = lookup_indices(
        rows[pair] * width + pack.columns[seed_cells],
        pack.rows[cells] * width + pack.columns[cells],
    )
    pair = pair[matches >= 0]
    seed_cells = seed_cells[matches >= 0]
    candidate_cells = cells[matches[matches >= 0]]

    words = pack.words_of(pack.columns[candidate_cells])
    products = pack.weights[candidate_cells] * pack.weights[seed_cells]
    return pack.result(
        rows[pair], k=k[pair], seed_id=pack.ids[seeds[pair]], **words, product=products
    )


def _sums(pack: Pack, strip: SimilarityBlock) -> tuple[np.ndarray, ...]:
    rows, k, seeds, similarity = strip
    values, columns = top_k_per_row(similarity, k.max())
    position = np.arange(values.shape[1])
    is_match = (position < k[:, None]) & (values > pack.floors[rows, None])
    is_listed = position < np.minimum(k, MAX_LISTED_NEIGHBORS)[:, None]
    sums = is_match.sum(axis=1), (values * is_match).sum(axis=1), is_listed.sum(axis=1)
    return rows, k, *sums, seeds[columns[is_listed]], values[is_listed]


def _build_sums_table(pack: Pack, parts: list[tuple]) -> pa.Table:
    rows, k, matched, total, list_lengths, seeds, values = concat_column_chunks(
        parts, 7
    )
    offsets = np.append(0, np.cumsum(list_lengths)).astype(np.int32)
    closest, similarities = (
        pa.ListArray.from_arrays(offsets, items) for items in (pack.ids[seeds], values)
    )
    return pack.result(
        rows,
        k=k,
        matched=matched,
        total=total,
        closest=closest,
        similarities=similarities,
    )


def _iter_match_batches(pack: Pack, neighbors_only: bool) -> Iterator[list[np.ndarray]]:
    """Yield bounded-size batches of (candidate row, k, seed row, similarity, rank) for positive similarities."""
    parts, num_pairs = [], 0
    for rows, k, seeds, similarity in pack.strips():
        limits = k if neighbors_only else np.full(len(rows), len(seeds))
        values, columns = top_k_per_row(similarity, limits.max())
        row, position = np.nonzero(
            (values > 0) & (np.arange(values.shape[1]) < limits[:, None])
        )
        parts.append(
            (
                rows[row],
                k[row],
                seeds[columns[row, position]],
                values[row, position],
                position + 1,
            )
        )
        num_pairs += len(row)
        if num_pairs > CHUNK_CELLS:
            yield concat_column_chunks(parts, 5)
            parts, num_pairs = [], 0
    yield concat_column_chunks(parts, 5)

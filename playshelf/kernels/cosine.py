"""Find pairs of catalog vectors that share a bucket and whose dot product meets a threshold.

Each row is the suffix of a vector starting at its bucket's word, and ``rest`` is the norm of that suffix. A tile
holds either whole buckets, each self-joined, or two ``block``s of one bucket, which are cross-joined.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.kernels.arrays import (
    MAX_DENSE_CELLS,
    ROUNDING_OFFSET,
    MILLION,
    top_k_per_row,
    concat_column_chunks,
    rank_within_groups,
    to_millionths,
)

# Small buckets are batched into groups of about this many rows for multiplication.
_ROW_GROUP_SIZE = 96

# Large buckets are multiplied in chunks of this many rows.
_CHUNK_ROWS = 384

# The buckets in a pack are grouped into tiles of about this many rows.
_TILE_ROWS = 2048


class _Tile:
    """A sparse matrix of a tile's rows, sorted by row group and then by descending suffix norm."""

    def __init__(self, table: pa.Table):
        buckets = table["bucket"].to_numpy()
        blocks = table["block"].to_numpy()
        self._across = blocks.min() < blocks.max()
        group_ids = (
            blocks
            if self._across
            else np.searchsorted(np.sort(buckets), buckets) // _ROW_GROUP_SIZE
        )
        order = np.lexsort((-table["rest"].to_numpy(), group_ids))
        table = table.take(order)
        self._bounds = [*np.unique(group_ids[order], return_index=True)[1], len(table)]
        self.ids, self._buckets, self._rests = (
            table[name].to_numpy() for name in ("game_id", "bucket", "rest")
        )
        self._rows = pc.list_parent_indices(table["words"].combine_chunks()).to_numpy()
        words = table["words"].combine_chunks().flatten().dictionary_encode()
        self._words = words.indices.to_numpy()
        self._width = len(words.dictionary)
        self._weights = pc.list_flatten(table["weights"]).to_numpy()

    def products(
        self, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices of two chunks, their dot products, and a mask of the pairs that meet ``threshold``.

        Each pair is reported once.
        """
        min_dot = (threshold - ROUNDING_OFFSET) / MILLION
        groups = [
            [
                np.arange(offset, min(offset + _CHUNK_ROWS, end))
                for offset in range(start, end, _CHUNK_ROWS)
            ]
            for start, end in pairwise(self._bounds)
        ]
        within_group_pairs = (
            pair
            for chunks in groups
            for pair in combinations_with_replacement(chunks, 2)
        )
        for left, right in product(*groups) if self._across else within_group_pairs:
            left = left[self._rests[left] * self._rests[right[0]] >= min_dot]
            if len(left):
                right = right[self._rests[right] * self._rests[left[0]] >= min_dot]
                dots = self._multiply(left, right)
                is_candidate = (left[:, None] < right) & (
                    self._buckets[left, None] == self._buckets[right]
                )
                yield left, right, dots, is_candidate & (dots >= min_dot)

    def _multiply(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute dot products between two row ranges, using only words that can contribute to pairs of distinct rows."""
        cells = [
            np.arange(*self._rows.searchsorted([side[0], side[-1] + 1]))
            for side in (left, right)
        ]
        left_counts, right_counts = (
            np.bincount(self._words[side], minlength=self._width) for side in cells
        )
        shared = (left_counts > 0) & (right_counts > (left[0] == right[0]))
        columns = np.where(shared, np.cumsum(shared) - 1, -1)
        width = shared.sum()
        block_width = MAX_DENSE_CELLS // _CHUNK_ROWS

        def to_dense(rows: np.ndarray, cells: np.ndarray, offset: int) -> np.ndarray:
            cells = cells[
                columns[self._words[cells]] // block_width == offset // block_width
            ]
            matrix = np.zeros((len(rows), min(block_width, width - offset)))
            matrix[
                self._rows[cells] - rows[0], columns[self._words[cells]] - offset
            ] = self._weights[cells]
            return matrix

        dots = np.zeros((len(left), len(right)))
        for offset in range(0, width, block_width):
            dots += (
                to_dense(left, cells[0], offset) @ to_dense(right, cells[1], offset).T
            )
        return dots


def _top_k_mask(similarity: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top ``count`` cells in each row, breaking ties by the lowest column id in ``ids``."""
    id_order = np.argsort(ids)
    mask = np.zeros(similarity.shape, bool)
    np.put_along_axis(
        mask, id_order[top_k_per_row(similarity[:, id_order], count)[1]], True, axis=1
    )
    return mask


def find_top_neighbors(table: pa.Table, threshold: int, count: int) -> pa.Table:
    """Return each game's ``count`` nearest neighbors per bucket, breaking ties by lowest id."""
    tile, chunks = _Tile(table), []
    for left, right, dots, matches in tile.products(threshold):
        if np.count_nonzero(matches) > 2 * count * (len(left) + len(right)):
            # Among near duplicates almost every pair matches, and materializing them all would dominate the cost.
            similarity = to_millionths(dots * matches)
            matches &= (
                _top_k_mask(similarity, tile.ids[right], count)
                | _top_k_mask(similarity.T, tile.ids[left], count).T
            )
        i, j = np.divmod(np.flatnonzero(matches), len(right))
        scores = to_millionths(dots[i, j])
        chunks += [
            (left[i], tile.ids[right[j]], scores),
            (right[j], tile.ids[left[i]], scores),
        ]
    rows, neighbor_ids, scores = concat_column_chunks(chunks, 3)
    order = np.lexsort((neighbor_ids, -scores, rows))
    top_k = order[rank_within_groups(rows[order]) <= count]
    return pa.table(
        {
            "game_id": tile.ids[rows[top_k]],
            "other_id": neighbor_ids[top_k],
            "similarity": scores[top_k],
        }
    )


def best_partners_in_pack(games: pa.Table, threshold: int, count: int) -> pa.Table:
    """Return each game's ``count`` nearest neighbors across all of its ``buckets``. Each row is a full vector.

    Buckets that contain the same set of games are deduplicated before the search.
    """
    bucket_lists = games["buckets"].combine_chunks()
    vectors = games.drop_columns("buckets").combine_chunks()
    _, buckets, sizes = np.unique(
        bucket_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    rows = pc.list_parent_indices(bucket_lists).to_numpy()
    fingerprints = np.zeros(len(sizes), np.uint64)
    np.add.at(
        fingerprints,
        buckets,
        np.random.default_rng(0).integers(0, 2**64, len(games), np.uint64)[rows],
    )
    is_representative = np.zeros(len(sizes), bool)
    is_representative[np.unique(fingerprints, return_index=True)[1]] = True
    entries = np.sort(
        (buckets << 32 | rows)[(is_representative & (sizes > 1))[buckets]]
    )
    buckets = entries >> 32
    rows = entries & 0xFFFFFFFF

    top_k = concat_column_chunks([], 3)
    buffer = []
    buffered_rows = 0
    for start, stop in pairwise(
        [*np.unique(buckets.searchsorted(buckets[::_TILE_ROWS])), len(rows)]
    ):
        tile = vectors.take(rows[start:stop]).append_column(
            "bucket", pa.array(buckets[start:stop])
        )
        neighbors = find_top_neighbors(
            tile.append_column("block", pa.repeat(0, len(tile))), threshold, count
        )
        buffer.append([column.to_numpy() for column in neighbors.columns])
        buffered_rows += len(neighbors)
        if buffered_rows > MAX_DENSE_CELLS:
            top_k = _top_k_distinct_neighbors([top_k, *buffer], count)
            buffer = []
            buffered_rows = 0
    return pa.table(
        _top_k_distinct_neighbors([top_k, *buffer], count),
        ["game_id", "other_id", "similarity"],
    )


def _top_k_distinct_neighbors(
    parts: list[list[np.ndarray]], count: int
) -> list[np.ndarray]:
    """Merge (game, neighbor, similarity) chunks, deduplicate pairs and keep each game's top ``count`` neighbors."""
    game_ids, neighbor_ids, scores = concat_column_chunks(parts, 3)
    order = np.lexsort((-scores, neighbor_ids, game_ids))
    order = np.delete(
        order,
        1
        + np.flatnonzero(
            (np.diff(game_ids[order]) == 0) & (np.diff(neighbor_ids[order]) == 0)
        ),
    )
    order = order[np.lexsort((-scores[order], game_ids[order]))]
    top_k = order[rank_within_groups(game_ids[order]) <= count]
    return [game_ids[top_k], neighbor_ids[top_k], scores[top_k]]


def find_spanning_edges(table: pa.Table, threshold: int) -> pa.Table:
    """Return at most one edge per row, preserving the connected components formed by the matching pairs."""
    tile, roots = _Tile(table), np.arange(len(table))
    for left, right, _, matches in tile.products(threshold):
        while matches.any():
            matched_rows = np.flatnonzero(matches.any(axis=1))
            endpoints = (
                roots[left[matched_rows]],
                roots[right[matches[matched_rows].argmax(axis=1)]],
            )
            np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
            while np.any(roots != roots[roots]):
                roots = roots[roots]
            matches &= roots[left, None] != roots[right]
    has_edge = tile.ids != tile.ids[roots]
    endpoints = tile.ids[has_edge], tile.ids[roots[has_edge]]
    return pa.table({"low": np.minimum(*endpoints), "high": np.maximum(*endpoints)})

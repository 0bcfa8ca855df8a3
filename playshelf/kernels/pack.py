"""TF-IDF vectorization and similarity for a pack (a group of tiles).

A tile pairs a block of one taste profile's candidates with a block of its seeds. If the tile holds only some
of the seeds, it also has one row per term in the profile's model, with a count of 1 for that term.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.kernels.arrays import (
    MAX_DENSE_CELLS,
    MILLION,
    rank_within_groups,
    lookup_indices,
    expand_ranges,
    to_millionths,
)
from playshelf.kernels.words import TermCounts, get_word_lists

SEED, CANDIDATE, MODEL_TERM = ROLES = 0, 1, 2
TILE_KEYS = ("user_id", "strategy", "candidate_block", "seed_block")
MAX_LISTED_NEIGHBORS = 5

# Number of term counts processed per batch, unless a single tile has more.
_BATCH_CELLS = 200_000


class SimilarityBlock(NamedTuple):
    """Similarities in millionths between a batch of a tile's candidates and its seeds. Self-similarity is -1."""

    candidates: np.ndarray
    k: np.ndarray
    seeds: np.ndarray
    similarity: np.ndarray


def lots(games: pa.Table) -> Iterator["Pack"]:
    """Split a pack into batches of whole tiles. Each row has a game's ``words`` and tile assignments (``places``)."""
    assignments = games["places"].combine_chunks()
    table = pa.Table.from_struct_array(assignments.flatten())
    tile_keys = np.array(
        [table[name].combine_chunks().dictionary_encode().indices for name in TILE_KEYS]
    )
    order = np.lexsort(
        (table["game_id"].to_numpy(), table["role"].to_numpy(), *tile_keys)
    )
    table, game_rows = (
        table.take(order),
        pc.list_parent_indices(assignments).to_numpy()[order],
    )
    tiles = np.cumsum(np.diff(tile_keys[:, order], prepend=-1).any(axis=0)) - 1

    has_role = np.zeros((len(ROLES), len(games)), bool)
    has_role[table["role"].to_numpy(), game_rows] = True
    term_counts = TermCounts(
        get_word_lists(games),
        has_role[SEED] | has_role[MODEL_TERM],
        has_role[MODEL_TERM],
    )
    starts = (np.cumsum(term_counts.lengths) - term_counts.lengths)[game_rows]
    lengths = term_counts.lengths[game_rows]
    batch_ids = (np.cumsum(lengths) // _BATCH_CELLS)[tiles.searchsorted(tiles)]
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    ):
        batch = slice(start, stop)
        yield Pack(
            table[batch],
            tiles[batch] - tiles[start],
            term_counts,
            *expand_ranges(starts[batch], lengths[batch]),
        )


class Pack:
    """A sparse matrix of L2-normalized vectors in coordinate (COO) format: ``rows``, ``columns`` and ``weights``.

    Rows are sorted by tile, role and game id. Each tile has its own column range for its vocabulary.
    """

    def __init__(
        self,
        table: pa.Table,
        tiles: np.ndarray,
        term_counts: TermCounts,
        rows: np.ndarray,
        cells: np.ndarray,
    ):
        """Build the matrix. ``table`` and ``tiles`` describe the rows.

        Row ``rows[i]`` contains the term at index ``cells[i]`` of ``term_counts``.
        """
        self.table = table
        self.tiles = tiles
        self._counted = term_counts
        self._terms_per_tile = term_counts.size + 1
        self.ids, self.roles, self.floors = map(
            self.column, ("game_id", "role", "floor")
        )

        # Keep only the terms that occur in the tile's seeds or model.
        terms = tiles[rows] * self._terms_per_tile + term_counts.codes[cells]
        known_terms = np.sort(pc.unique(terms[self.roles[rows] != CANDIDATE]))
        columns = lookup_indices(terms, known_terms)
        matched = np.flatnonzero(columns >= 0)
        rows = rows[matched]
        columns = columns[matched]
        tf = term_counts.counts[cells[matched]]

        # Filter terms by document frequency, apply TF-IDF weights and L2-normalize each row.
        idf = self._idf(rows, columns, tiles=known_terms // self._terms_per_tile)
        mask = (idf[columns] > 0) & (self.roles[rows] != MODEL_TERM)
        self.vocabulary = known_terms[idf > 0]
        self.rows = rows[mask]
        self.columns = np.cumsum(idf > 0)[columns[mask]] - 1
        tfidf = tf[mask] * idf[columns[mask]]
        self.weights = (
            tfidf / np.sqrt(np.bincount(self.rows, tfidf**2, len(self.ids)))[self.rows]
        )
        self.row_cells = np.bincount(self.rows, minlength=len(self.ids))
        self._row_starts = np.cumsum(self.row_cells) - self.row_cells

        tile_game_keys = (
            tiles * len(self.ids) + np.unique(self.ids, return_inverse=True)[1]
        )
        is_seed = (
            lookup_indices(tile_game_keys, tile_game_keys[self.roles == SEED]) >= 0
        )
        self.k = np.where(is_seed, self.column("k_if_seed"), self.column("k"))

    def column(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def each_tile(self) -> Iterator["Tile"]:
        """Yield the tiles that have both seeds and candidates."""
        tiles = np.arange(self.tiles[-1] + 2)
        role_starts = (self.tiles * len(ROLES) + self.roles).searchsorted(
            tiles[:-1, None] * len(ROLES) + ROLES
        )
        column_starts = self.vocabulary.searchsorted(
            tiles * self._terms_per_tile
        ).tolist()
        for (first_seed, first_candidate, end), column_bounds in zip(
            role_starts.tolist(), pairwise(column_starts)
        ):
            if first_seed < first_candidate < end:
                seeds = np.arange(first_seed, first_candidate)
                candidates = np.arange(first_candidate, end)
                yield Tile(self, seeds, candidates, range(*column_bounds))

    def strips(self) -> Iterator[SimilarityBlock]:
        """Yield the similarities of all tiles in blocks of bounded size."""
        for tile in self.each_tile():
            for start in range(0, len(tile.candidates), tile.height):
                yield tile.strip(tile.candidates[start : start + tile.height])

    def ceilings(self) -> np.ndarray:
        """Return an upper bound, in millionths, on the mean of each row's top k similarities within its tile.

        For any k nearest seeds, a term contributes at most its weight in the row times the mean of its k highest
        seed weights. The bound also allows for each similarity being rounded up. Rows without neighbors get -1.
        """
        cells = np.flatnonzero(self.roles[self.rows] == SEED)
        cells = cells[np.lexsort((-self.weights[cells], self.columns[cells]))]
        min_k = np.maximum(self.column("k_if_seed"), 1)[self.rows[cells]]
        contributions = (
            self.weights[cells]
            * (rank_within_groups(self.columns[cells]) <= min_k)
            / min_k
        )
        term_bounds = np.bincount(
            self.columns[cells], contributions, len(self.vocabulary)
        )
        row_bounds = np.bincount(
            self.rows, self.weights * term_bounds[self.columns], len(self.ids)
        )
        return np.where(self.k > 0, row_bounds * MILLION + (row_bounds > 0), -1)

    def cells_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position within ``rows`` and the cell index for every stored cell of those rows."""
        return expand_ranges(self._row_starts[rows], self.row_cells[rows])

    def words_of(self, columns: np.ndarray) -> dict[str, pa.Array]:
        return self._counted.words_of(self.vocabulary[columns] % self._terms_per_tile)

    def result(self, rows: np.ndarray, **columns) -> pa.Table:
        """Build a table from the user, strategy and game keys of ``rows`` plus the given columns."""
        keys = {
            name: self.table[name].take(rows)
            for name in ("user_id", "strategy", "game_id")
        }
        return pa.table({**keys, **columns})

    def _idf(
        self, rows: np.ndarray, columns: np.ndarray, tiles: np.ndarray
    ) -> np.ndarray:
        """Return each known term's IDF, or 0 if the term is filtered out.

        The IDF is fitted here if the tile contains all seeds. Otherwise the precomputed value is used.
        """
        first_rows = np.flatnonzero(np.diff(self.tiles, prepend=-1))[tiles]
        num_seeds, min_df, max_df = (
            self.column(name)[first_rows] for name in ("seeds", "min_df", "max_df")
        )
        doc_freq = np.bincount(columns[self.roles[rows] == SEED], minlength=len(tiles))
        fitted_idf = (np.log((1 + num_seeds) / (1 + doc_freq)) + 1) * (
            (min_df <= doc_freq) & (doc_freq <= max_df)
        )
        precomputed_idf = np.bincount(columns, self.column("idf")[rows], len(tiles))
        return np.where(
            np.bincount(self.tiles, self.roles == SEED)[tiles] == num_seeds,
            fitted_idf,
            precomputed_idf,
        )


class Tile:
    """One tile of a pack. ``candidates`` holds its candidate rows, and up to ``height`` fit in a similarity block.

    An empty vector has similarity 0 to everything, and among seeds tied at 0 only the lowest ids can be
    listed as neighbors, so the remaining empty seeds are skipped.
    """

    def __init__(
        self, pack: Pack, seeds: np.ndarray, candidates: np.ndarray, columns: range
    ):
        self._pack = pack
        self.candidates = candidates
        self._columns = columns
        self._seeds = seeds[
            (pack.row_cells[seeds] > 0) | (seeds - seeds[0] <= MAX_LISTED_NEIGHBORS)
        ]
        self._slab_rows = max(MAX_DENSE_CELLS // max(len(columns), 1), 1)
        self.height = min(
            self._slab_rows, max(4 * MAX_DENSE_CELLS // len(self._seeds), 1)
        )

    def strip(self, rows: np.ndarray) -> SimilarityBlock:
        pack = self._pack
        seeds = self._seeds
        vectors = self._dense(rows)
        seed_blocks = (
            self._dense(seeds[start : start + self._slab_rows])
            for start in range(0, len(seeds), self._slab_rows)
        )
        similarity = np.concatenate(
            [to_millionths(vectors @ block.T) for block in seed_blocks], axis=1
        )
        similarity[pack.ids[rows, None] == pack.ids[seeds]] = -1
        return SimilarityBlock(rows, pack.k[rows], seeds, similarity)

    def _dense(self, rows: np.ndarray) -> np.ndarray:
        (row, cells), matrix = self._pack.cells_of(rows), np.zeros(
            (len(rows), len(self._columns))
        )
        matrix[row, self._pack.columns[cells] - self._columns.start] = (
            self._pack.weights[cells]
        )
        return matrix

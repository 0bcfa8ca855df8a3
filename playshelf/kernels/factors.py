"""Maximum inner product search between a block of user factors and a block of game factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.kernels.arrays import (
    MAX_DENSE_CELLS,
    concat_column_chunks,
    rank_within_groups,
    expand_ranges,
)

# Scoring this many highest-norm games first gives thresholds that prune nearly all remaining games.
_FIRST_SLAB_GAMES = 512


def _to_factor_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["factors"])
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 0)
    )


def compute_whitening_transforms(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return user and game transforms that preserve inner products and whiten games with the given Gram matrix.

    User vectors are large in the directions where most game vectors are small, so the product of the transformed
    norms is a much tighter upper bound on a score than the product of the original norms.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = np.sqrt(np.maximum(eigenvalues / (eigenvalues.max(initial=0) or 1), 1e-8))
    return eigenvectors * scales, eigenvectors / scales


def compute_whitened_norms(factors: pa.Array, transform: np.ndarray) -> pa.Array:
    """Return the norm of each row's factors, excluding the last factor, after multiplying by ``transform``."""
    return pa.array(
        _row_norms(
            factors.flatten().to_numpy().reshape(-1, len(transform) + 1)[:, :-1]
            @ transform
        )
    )


def best_games(table: pa.Table, count: int) -> pa.Table:
    """Return each user's top ``count`` games in the tile that score at least ``floor`` and are not in ``played``."""
    users = table.filter(table["is_user"])
    games = table.filter(pc.invert(table["is_user"])).sort_by([("norm", "descending")])
    user_factors = _to_factor_matrix(users)
    game_factors = _to_factor_matrix(games)
    min_scores = users["floor"].to_numpy().copy()
    played = users["played"].combine_chunks()
    game_ids = games["id"].to_numpy()
    played_columns = np.asarray(pc.index_in(played.flatten(), games["id"]))
    played_counts = played.value_lengths().fill_null(0).to_numpy()
    played_offsets = np.cumsum(played_counts) - played_counts
    chunks = []

    for user_rows, offset, scores in _iter_score_blocks(
        user_factors, game_factors, min_scores, _FIRST_SLAB_GAMES + count
    ):
        row, played_indices = expand_ranges(
            played_offsets[user_rows], played_counts[user_rows]
        )
        column = played_columns[played_indices] - offset
        ids = game_ids[offset : offset + scores.shape[1]]
        in_block = (column >= 0) & (column < len(ids))
        scores[row[in_block], column[in_block]] = -np.inf
        if offset == 0 and count <= len(ids):
            min_scores[user_rows] = np.maximum(
                min_scores[user_rows], np.partition(scores, -count)[:, -count]
            )
        row, column = np.divmod(
            np.flatnonzero(scores >= min_scores[user_rows, None]), len(ids)
        )
        chunks.append(
            _top_k_per_user(user_rows[row], ids[column], scores[row, column], count)
        )
    rows, top_game_ids, scores = _top_k_per_user(
        *concat_column_chunks(chunks, 3), count
    )
    return pa.table(
        {
            "user_id": users["id"].take(rows),
            "game_id": top_game_ids,
            "score": scores.astype(float),
        }
    )


def _iter_score_blocks(
    user_factors: np.ndarray,
    game_factors: np.ndarray,
    min_scores: np.ndarray,
    first_block_size: int,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield (user rows, game offset, scores) per block, skipping users who cannot reach their current ``min_scores``."""
    offset, stop = 0, first_block_size
    while len(user_factors) and offset < len(game_factors):
        block = game_factors[offset:stop]
        active_rows = np.flatnonzero(
            ~(_score_upper_bounds(user_factors, block) < min_scores)
        )
        batch_size = max(MAX_DENSE_CELLS // len(block), 1)
        for start in range(0, len(active_rows), batch_size):
            user_rows = active_rows[start : start + batch_size]
            yield user_rows, offset, user_factors[user_rows] @ block.T
        offset, stop = stop, 2 * stop


def _score_upper_bounds(
    user_factors: np.ndarray, game_factors: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each user's score for the given games, with a margin for rounding error."""
    user_factors = user_factors.astype(float)
    game_factors = game_factors.astype(float)
    user_transform, game_transform = compute_whitening_transforms(
        game_factors[:, :-1].T @ game_factors[:, :-1]
    )
    latent_bound = (
        _row_norms(user_factors[:, :-1] @ user_transform)
        * _row_norms(game_factors[:, :-1] @ game_transform).max()
    )
    last_factor_bound = np.maximum(
        user_factors[:, -1] * game_factors[:, -1].max(),
        user_factors[:, -1] * game_factors[:, -1].min(),
    )
    return (
        latent_bound
        + last_factor_bound
        + 1e-4 * _row_norms(user_factors) * _row_norms(game_factors).max()
    )


def _top_k_per_user(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, rows))
    top_k = order[rank_within_groups(rows[order]) <= count]
    return rows[top_k], ids[top_k], scores[top_k]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)

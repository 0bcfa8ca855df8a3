"""Test that the per-user top-N game search prunes candidates without changing the results."""

import numpy as np

from playshelf import settings
from playshelf.kernels import factors
from playshelf.learning import preferences
from tests.support import assert_same_rows, temporary_conf


def make_skewed_factors(
    num_users: int, num_games: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build factors where all users, but only the first 20 games, have a large component in one direction."""
    rng = np.random.default_rng(0)
    dominant_axis = np.array([1, 1, 0])
    orthogonal_axis = np.array([1, -1, 0])
    user_factors = (
        64 * dominant_axis + rng.integers(-1, 2, (num_users, 1)) * orthogonal_axis
    )
    game_factors = rng.integers(-500, 500, (num_games, 1)) * orthogonal_axis
    game_factors[:20] = (
        np.arange(100, 120)[:, None] * dominant_axis + 500 * orthogonal_axis
    )
    return user_factors.astype(np.float32), game_factors.astype(np.float32)


def test_search_prunes_low_scoring_game_blocks(spark, monkeypatch):
    user_factors, game_factors = make_skewed_factors(30, 2000)
    user_search_count = spark.sparkContext.accumulator(0)
    best_games = preferences.best_games

    def best_games_spy(tile, n):
        user_search_count.add(sum(tile["is_user"].to_pylist()))
        return best_games(tile, n)

    monkeypatch.setattr(preferences, "best_games", best_games_spy)
    with temporary_conf(spark, {settings.TILE_ROWS.key: "16"}):
        result_df = preferences.recommend_top_n(
            spark.createDataFrame(
                enumerate(user_factors.tolist()), "user_id bigint, factors array<float>"
            ),
            spark.createDataFrame(
                enumerate(game_factors.tolist()), "game_id bigint, factors array<float>"
            ),
            spark.createDataFrame(
                [(user, 19) for user in range(30)], "user_id bigint, game_id bigint"
            ),
            n=2,
        )

    scores = (user_factors @ game_factors.T).tolist()
    assert_same_rows(
        result_df,
        [
            (user, rank, 19 - rank, scores[user][19 - rank])
            for user in range(30)
            for rank in (1, 2)
        ],
    )
    assert user_search_count.value == len(user_factors)


def test_scores_never_exceed_upper_bounds():
    rng = np.random.default_rng(1)
    for dim, num_games in ((1, 5), (2, 1), (17, 3), (17, 900)):
        user_factors = rng.normal(size=(200, dim))
        game_factors = rng.normal(size=(num_games, dim)) * 0.1 ** np.arange(dim)

        assert (
            factors._score_upper_bounds(user_factors, game_factors)
            >= (user_factors @ game_factors.T).max(axis=1)
        ).all()
        assert (factors._score_upper_bounds(user_factors, 0 * game_factors) == 0).all()

"""Test sketch-based estimates against exact results."""

import math
import random
from collections import defaultdict

from playshelf.operators import engagement, genres
from playshelf.plans import reports
from tests.support import (
    timestamp_at,
    make_game_details,
    make_df,
    make_game,
    make_games_body,
    make_holding,
    write_input_tables,
    make_response,
    rows_of,
)


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.03 * exact


def test_genre_reach(spark):
    library = [make_holding(user, 1, minutes=user % 2) for user in range(30_000)]
    library += [make_holding(user, 2, recent=-1) for user in range(29_990, 30_020)] + [
        make_holding(1, 3),
        make_holding(1, 4),
    ]
    catalog = [
        make_game_details(1, genre="Action"),
        make_game_details(2, genre="action, RPG"),
        make_game_details(2, genre="action, RPG"),
        make_game_details(3),
    ]

    actual = rows_of(
        genres.estimate_genre_reach(
            make_df(spark, "owned_games", library),
            make_df(spark, "game_details", catalog),
        )
    )

    expected = [
        ("(none)", 2, 1, 0, 0),
        ("action", 30_030, 30_020, 15_000, 30),
        ("rpg", 30, 30, 0, 30),
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        close(*pair)
        for row, expected_row in zip(actual, expected)
        for pair in zip(row[2:], expected_row[2:])
    )


def test_playtime_quantiles(spark):
    rng = random.Random(1)
    playtimes = {
        n: sorted(int(rng.lognormvariate(5, 2)) + 1 for _ in range(n))
        for n in (1, 2, 7, 100, 30_000)
    }
    library = [
        make_holding(user, n, value)
        for n, values in playtimes.items()
        for user, value in enumerate(values)
    ]
    library += [make_holding(1, 0), make_holding(9, 1)]
    rng.shuffle(library)

    actual = rows_of(
        engagement.estimate_playtime_quantiles(make_df(spark, "owned_games", library))
    )

    assert [row[:2] for row in actual] == [(n, n) for n in playtimes]
    for n, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n)
            assert estimate in playtimes[n][max(min_rank - 1, 0) : max_rank]


def test_weekly_players_count_each_user_once(spark, tmp_path):
    rng = random.Random(1)
    observations = [
        (rng.randrange(6_000), rng.choice([0, 1, 6, 7, 8, 20])) for _ in range(12_000)
    ]
    rows = [
        make_response(i, user, make_games_body(make_game(5)), seconds=day * 86_400)
        for i, (user, day) in enumerate(observations)
    ]
    users_by_day = defaultdict(list)
    for user, day in observations:
        users_by_day[day].append(user)

    actual = rows_of(
        reports.approx_weekly_players(
            spark, write_input_tables(tmp_path, recent_responses=rows + rows[:50])
        )
    )

    assert [row[:3] for row in actual] == [
        (5, timestamp_at(day * 86_400).date(), len(users_by_day[day]))
        for day in sorted(users_by_day)
    ]
    for day, (*_, daily_players, weekly_players) in zip(sorted(users_by_day), actual):
        assert close(daily_players, len(set(users_by_day[day])))
        assert close(
            weekly_players,
            len(
                {
                    user
                    for user, active_day in observations
                    if day - 7 < active_day <= day
                }
            ),
        )

"""Tests for library filters and reports, using a dataset small enough to verify by hand."""

import pytest

from playshelf.operators import engagement, genres, library, status_lists
from playshelf.operators.recommend import blend_recommendations
from tests.support import (
    make_game_details,
    make_df,
    make_holding,
    rows_of,
    make_status_file,
)


@pytest.fixture
def owned(spark):
    rows = [
        make_holding(1, 1, completed=1, selected=1),
        make_holding(1, 2, 90, completed=1, endless=1),
        make_holding(1, 3, 30, recent=-5),
        make_holding(1, 4, 30),
        make_holding(1, 5, selected=1),
        make_holding(2, 1, broken=1),
    ]
    return make_df(spark, "owned_games", rows)


@pytest.mark.parametrize(
    "select, games",
    [
        (library.filter_unfinished, [3, 4]),
        (library.completed, [1]),
        (library.never_played, [1, 5]),
        (library.filter_recently_played, [3]),
        (lambda df: library.filter_top_playtime(df, 59), [2, 3]),
    ],
)
def test_filters_return_expected_games(owned, select, games):
    assert rows_of(select(owned).filter("user_id = 1"), "game_id") == [
        (game,) for game in games
    ]


def test_summary_aggregates_per_user(owned):
    assert rows_of(library.summarize_libraries(owned)) == [
        (1, 5, 150, 2, 1, 2, 1, 0, 3),
        (2, 1, 0, 1, 0, 0, 0, 0, None),
    ]


def test_taste_profile_counts_game_in_full_for_each_genre(spark, owned):
    catalog_df = make_df(
        spark,
        "game_details",
        [make_game_details(2, genre="RPG, rpg ,Action")] * 2
        + [make_game_details(3, genre=" , ")],
    )

    assert rows_of(genres.build_taste_profiles(owned, catalog_df)) == [
        (1, "(none)", 4, 2, 1, 60, 0.4),
        (1, "action", 1, 0, 0, 90, 0.6),
        (1, "rpg", 1, 0, 0, 90, 0.6),
        (2, "(none)", 1, 1, 0, 0, None),
    ]


def test_status_list_audit_flags_inconsistent_entries(spark, owned):
    status_files_df = make_df(
        spark,
        "status_files",
        [
            make_status_file(1, "completed", 1, 2, 2, 3, 9),
            make_status_file(1, "selected", 1, 5),
        ],
    )

    assert rows_of(
        status_lists.audit_lists(
            status_lists.parse_status_lines(status_files_df), owned
        )
    ) == [
        (1, "completed", 1, 1, False, False, True, False),
        (1, "completed", 2, 2, True, False, False, False),
        (1, "completed", 3, 1, False, False, False, True),
        (1, "completed", 9, 1, False, True, False, False),
        (1, "selected", 1, 1, False, False, True, False),
    ]


def test_status_suggestions_require_majority_of_at_least_three_users(spark):
    rows = [make_holding(user, 1, 100 * user, completed=1) for user in (1, 2, 3)]
    rows += [make_holding(user, 2, endless=1) for user in (1, 2, 3)] + [
        make_holding(user, 3, broken=1) for user in (1, 2)
    ]
    rows += [
        make_holding(8, 1, 199),
        make_holding(9, 1, 200),
        make_holding(9, 2),
        make_holding(9, 3),
    ]

    assert rows_of(
        engagement.suggest_statuses(make_df(spark, "owned_games", rows)),
        "user_id",
        "game_id",
        "status",
    ) == [
        (9, 1, "completed"),
        (9, 2, "endless"),
    ]


def test_blending_awards_points_only_for_positive_scores(spark):
    rows = [(1, "recent", 1, 7, 0.5), (1, "completed", 10, 7, 0.1)]
    rows += [(1, "playtime", 1, 8, 0.0), (2, "recent", 1, 7, None)]
    recommendations_df = spark.createDataFrame(
        rows, "user_id bigint, strategy string, rank int, game_id bigint, score double"
    )

    assert rows_of(blend_recommendations(recommendations_df)) == [
        (1, 1, 7, 11, "completed,recent")
    ]

"""Tests for recommendation jobs that include a random pick or maintain a table."""

from collections import Counter

import pytest

from playshelf.expected import load_expected_sql
from playshelf.operators.library import pick_unplayed
from playshelf.operators.recommend import measure_uptake
from playshelf.plans import libraries, recommendations
from playshelf.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    make_game,
    make_games_body,
    make_holding,
    write_input_tables,
    append_input_file,
    make_response,
    rows_of,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def picks(spark, folder):
    return rows_of(recommendations.pick_never_played(spark, folder))


@pytest.fixture(scope="module")
def ranked(folder):
    columns = "user_id, rank, game_id, similar_to, score, strategy"
    return rows_of(
        run_sql(
            folder,
            f"SELECT {columns} FROM ({load_expected_sql('scores')}) WHERE rank <= 10",
        )
    )


def test_each_user_with_unfinished_games_gets_one_eligible_pick(folder, picks):
    eligible_picks = run_sql(
        folder,
        """SELECT user_id, if(unplayed > 0, 'random', 'least_played'), unplayed, game_id, games.name,
                  playtime_forever, genre, short_description
           FROM (SELECT *, count(*) FILTER (playtime_forever = 0) OVER (PARTITION BY user_id) AS unplayed,
                        row_number() OVER (PARTITION BY user_id ORDER BY playtime_forever, game_id) AS place
                 FROM owned_games WHERE completed + broken + endless + selected = 0) AS games
           LEFT JOIN game_details USING (game_id)
           WHERE if(unplayed > 0, playtime_forever = 0, place = 1)""",
    )

    assert set(picks) <= set(rows_of(eligible_picks))
    assert [pick[0] for pick in picks] == sorted(
        set(eligible_picks["user_id"].to_pylist())
    )


def test_picks_are_uniform_and_depend_only_on_salt(spark):
    library_df = make_df(
        spark,
        "owned_games",
        [
            make_holding(user_id, game_id)
            for user_id in range(2000)
            for game_id in range(4)
        ],
    )
    baseline_picks = rows_of(pick_unplayed(library_df, "a"), "user_id", "game_id")

    assert all(
        420 < count < 580
        for count in Counter(game_id for _, game_id in baseline_picks).values()
    )
    assert (
        rows_of(pick_unplayed(library_df.repartition(7), "a"), "user_id", "game_id")
        == baseline_picks
    )
    assert (
        rows_of(pick_unplayed(library_df, "b"), "user_id", "game_id") != baseline_picks
    )


def test_users_without_recent_games_fall_back_to_never_played_pick(
    spark, folder, picks, ranked
):
    active_user_ids = set(
        run_sql(folder, "FROM owned_games WHERE playtime_2weeks <> 0")[
            "user_id"
        ].to_pylist()
    )
    expected = [row for row in ranked if row[5] == "recent"]
    expected += [
        (pick[0], 1, pick[3], "", None, "never_played")
        for pick in picks
        if pick[0] not in active_user_ids
    ]

    assert {row[0] for row in expected if row[5] == "recent"} <= active_user_ids
    assert_same_rows(recommendations.recommend_by_recent(spark, folder), expected)


def test_full_run_includes_all_strategies_and_picks(spark, folder, picks, ranked):
    game_names = {
        row[:2]: row[2]
        for row in rows_of(
            run_sql(folder, "SELECT user_id, game_id, name FROM owned_games")
        )
    }
    expected = ranked + [
        (pick[0], 1, pick[3], "", None, "never_played") for pick in picks
    ]

    assert_same_rows(
        recommendations.recommend_all(spark, folder),
        [
            (
                user_id,
                strategy,
                rank,
                game_id,
                game_names[user_id, game_id],
                similar_to,
                score,
            )
            for user_id, rank, game_id, similar_to, score, strategy in expected
        ],
    )


def test_incremental_rescoring_matches_full_run_after_other_jobs_modify_tables(
    spark, sample_data, tmp_path
):
    job_args = spark, str(sample_data / "sf0.001"), str(tmp_path)
    store = Store(*job_args)
    first_run_rows = rows_of(recommendations.recommend_after_sync(*job_args))

    assert (
        first_run_rows
        and rows_of(recommendations.recommend_after_sync(*job_args)) == first_run_rows
    )
    assert len(list(tmp_path.glob("game_tokens/*/commit=*"))) == 1

    libraries.upsert_library(*job_args)
    libraries.apply_cell_edits(*job_args)
    store.replace(
        "game_details", store.read("game_details").filter("xxhash64(game_id) % 5 != 0")
    )
    recommendations.recommend_after_sync(*job_args)
    libraries.upsert_library(*job_args)

    for table_name in ("owned_games", "game_details", "stop_words"):
        append_input_file(
            tmp_path / "now", table_name, store.read(table_name).toArrow()
        )
    expected = run_sql(
        write_input_tables(tmp_path / "now"),
        load_expected_sql("recommend_by_completed"),
    )
    assert_same_rows(store.read("completed_recommendations").drop("basis"), expected)


def test_recommender_filters_to_requested_users(spark, folder, ranked):
    completed_recommendations = [row[:5] for row in ranked if row[5] == "completed"]
    user_ids = [
        next(row[0] for row in completed_recommendations if row[4]),
        completed_recommendations[-1][0],
        -1,
    ]

    assert_same_rows(
        recommendations.recommend_by_completed(spark, folder, users=user_ids),
        [row for row in completed_recommendations if row[0] in user_ids],
    )


def test_partial_run_matches_full_run_and_leaves_other_users_unchanged(
    spark, folder, tmp_path
):
    full_store, partial_store = (
        Store(spark, folder, str(tmp_path / name)) for name in ("full", "part")
    )
    refreshed_by_user = dict(
        rows_of(
            libraries.refresh_libraries(spark, folder, full_store.store_dir),
            "user_id",
            "refreshed",
        )
    )
    full_run_rows = rows_of(
        recommendations.recommend_all(spark, folder, full_store.store_dir, salt="s")
    )
    user_ids = [*list(refreshed_by_user)[::3], -1, -1]
    library = rows_of(partial_store.read("owned_games"))
    existing_rows = [
        (user_id, "recent", 1, 5, None, "", 0.5) for user_id in (-2, -1, user_ids[0])
    ]
    partial_store.replace(
        "recommendations",
        spark.createDataFrame(
            existing_rows, partial_store.read("recommendations").schema
        ),
    )

    expected = [row for row in full_run_rows if row[0] in user_ids]
    for _ in range(2):
        result_df = recommendations.run_for_users(
            spark, folder, partial_store.store_dir, users=user_ids, salt="s"
        )
        assert_same_rows(
            result_df, [(*row, refreshed_by_user[row[0]]) for row in expected]
        )
    assert_same_rows(
        partial_store.read("recommendations"), [existing_rows[0], *expected]
    )
    rebuilt_rows = [
        row for row in rows_of(full_store.read("owned_games")) if row[0] in user_ids
    ]
    assert_same_rows(
        partial_store.read("owned_games"),
        [row for row in library if row[0] not in user_ids] + rebuilt_rows,
    )
    assert {
        user_id
        for user_id, in rows_of(partial_store.read("users_not_refreshed"), "user_id")
    } == {user_id for user_id in user_ids if not refreshed_by_user.get(user_id)}
    assert partial_store.table("game_details").version() == 1


def test_run_for_users_defaults_to_users_from_latest_day(spark, tmp_path):
    responses = [
        make_response(1, 1, make_games_body(make_game(5)), -1),
        make_response(2, 2, make_games_body(make_game(6))),
        make_response(3, 3, None, 86_399, 500),
    ]
    folder = write_input_tables(
        tmp_path,
        owned_responses=responses,
        owned_games=[make_holding(3, 7), make_holding(4, 8)],
    )
    picks_df = recommendations.run_for_users(spark, folder).filter(
        "strategy = 'never_played'"
    )

    assert rows_of(picks_df, "user_id", "game_id", "refreshed") == [
        (2, 6, True),
        (3, 7, False),
    ]


def test_uptake_matches_hand_computed_values(spark):
    stored_rows = [make_holding(1, game_id, 10) for game_id in range(1, 6)] + [
        make_holding(2, 1),
        make_holding(2, 2, completed=1),
    ]
    fresh_rows = [
        make_holding(1, 1, 40, completed=1),
        make_holding(1, 2, 15),
        make_holding(1, 3, 10),
        make_holding(1, 4, 3),
        make_holding(2, 1),
    ]
    recommendation_rows = [
        ("some", 1, 1),
        ("some", 1, 3),
        ("some", 1, 5),
        ("some", 2, 1),
        ("best", 1, 1),
    ]
    recommendations_df = spark.createDataFrame(
        recommendation_rows, "recommender string, user_id long, game_id long"
    )

    snapshots = make_df(spark, "owned_games", stored_rows), make_df(
        spark, "owned_games", fresh_rows
    )

    # User 1 still owns four of their unfinished games, played two and completed one. User 2 has no activity.
    assert rows_of(
        measure_uptake(recommendations_df, *snapshots, ["best", "idle", "some"])
    ) == [
        ("best", 1, 1, 1, 1, 30, 0.5, 0.25, 2.0, 4.0),
        ("idle", 0, 0, 0, 0, 0, 0.0, 0.0, None, None),
        ("some", 2, 3, 1, 1, 30, 1.0, 0.5, 1.0, 2.0),
    ]

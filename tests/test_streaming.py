"""Tests for streaming jobs: out-of-order input, multiple micro-batches and restarts after a mid-batch failure."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playshelf import settings
from playshelf.expected import load_expected_sql
from playshelf.jobs import JOBS
from playshelf.operators import mismatches, quality
from playshelf.operators.keys import KeySet
from playshelf.sources.store import Store
from playshelf.sources.table import Table
from playshelf.streaming.runner import STATE_STORE_DEFAULTS, Stream
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    timestamp_at,
    temporary_conf,
    make_cell_edit,
    make_df,
    make_game,
    make_games_body,
    make_holding,
    write_input_tables,
    append_input_file,
    make_store_page_body,
    make_response,
    rows_of,
    run_sql,
)

STREAMED_TABLES = {
    "stream_library_upsert": ["owned_responses"],
    "stream_cell_edits": ["cell_edits"],
    "stream_recent_recommendations": ["recent_responses"],
    "stream_details_backfill": ["details_responses"],
    "stream_player_count_hours": ["player_count_responses"],
    "stream_failure_bursts": ["details_responses", "player_count_responses"],
    "stream_reply_mismatches": ["recent_responses", "owned_responses"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_result_is_unaffected_by_ordering_batching_duplicates_and_restart(
    spark, sample_data, tmp_path, monkeypatch, job
):
    source_dir = sample_data / "sf0.01"
    input_dir = tmp_path / "in"
    second_batches = {}
    rng = np.random.default_rng(1)
    for table_name in INPUT_TABLES:
        rows = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name in STREAMED_TABLES[job]:
            rows = rows.take(rng.permutation(len(rows)))
            rows, second_batches[table_name] = (
                rows[: len(rows) * 6 // 10],
                rows[len(rows) * 4 // 10 :],
            )
        append_input_file(input_dir, table_name, rows)
    original_upsert = Table.upsert

    def upsert_then_fail(table, df, **kwargs):
        original_upsert(table, df, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_then_fail)
        JOBS[job](spark, str(input_dir), str(tmp_path / "out"))
    for table_name, rows in second_batches.items():
        append_input_file(input_dir, table_name, rows)

    result_df = JOBS[job](spark, str(input_dir), str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(source_dir, load_expected_sql(job)))


def test_valid_store_page_clears_dead_letter_created_by_stream(spark, tmp_path):
    first_batch = [
        make_response(1, 1, {}),
        make_response(2, 2, make_store_page_body(2, name="old")),
        make_response(3, 3, make_store_page_body(3)),
    ]
    library = [make_holding(1, game_id) for game_id in (1, 2, 3)]
    input_dir = write_input_tables(
        tmp_path / "in",
        owned_games=library,
        details_responses=first_batch,
        dead_letters=[{"game_id": 3}],
    )
    store = Store(spark, input_dir, str(tmp_path / "out"))

    JOBS["stream_details_backfill"](spark, input_dir, store.store_dir)
    assert rows_of(store.read("dead_letters")) == [(1,), (3,)]

    second_batch = [
        make_response(4, 1, make_store_page_body(1), seconds=-9),
        make_response(5, 2, make_store_page_body(2, name="new"), seconds=9),
    ]
    append_input_file(tmp_path / "in", "details_responses", second_batch)
    JOBS["stream_details_backfill"](spark, input_dir, store.store_dir)
    assert rows_of(store.read("dead_letters")) == [(3,)]
    assert rows_of(store.read("game_details"), "game_id", "name") == [
        (1, None),
        (2, "new"),
    ]
    assert any(
        (tmp_path / "out" / "streams").rglob("*.changelog")
    ), "the state should be in RocksDB"
    with temporary_conf(spark, STATE_STORE_DEFAULTS):
        state_df = spark.read.format("statestore").load(
            f"{store.store_dir}/streams/details_backfill/checkpoint"
        )
        assert rows_of(state_df.select("key.game_id")) == [(1,), (2,)]


def test_backfill_stream_writes_nothing_without_pending_games(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        owned_games=[],
        details_responses=[make_response(1, 1, make_store_page_body(1))],
    )

    for game_id in (2, 3):
        assert JOBS["stream_details_backfill"](
            spark, input_dir, str(tmp_path / "out")
        ).isEmpty()
        append_input_file(
            tmp_path / "in",
            "details_responses",
            [make_response(game_id, game_id, make_store_page_body(game_id))],
        )


def test_running_stream_processes_new_files_in_caller_session(spark, tmp_path):
    store = Store(
        spark,
        write_input_tables(tmp_path, cell_edits=[make_cell_edit(1, 1, 1, "name", "a")]),
    )
    processed_batches = []

    def process_batch(batch_df):
        processed_batches.append(
            (batch_df.sparkSession is spark, rows_of(batch_df, "edit_id"))
        )
        if len(processed_batches) == 2:
            raise InterruptedError
        append_input_file(
            tmp_path, "cell_edits", [make_cell_edit(2, 1, 1, "name", "b")]
        )

    with temporary_conf(spark, {settings.STREAM_INTERVAL.key: "1"}), pytest.raises(
        StreamingQueryException
    ):
        Stream(store, "endless").run(
            store.stream("cell_edits"), process_batch, "append"
        )

    assert processed_batches == [(True, [(1,)]), (True, [(2,)])]


def test_gap_of_exactly_thirty_minutes_extends_failure_burst(spark):
    events = [
        (1799, 500),
        (3599, 429),
        (3600, 200),
        (5399.001, None),
        (9000, 500),
        (9000, 429),
    ]
    rows = [
        make_response(response_id, 7, None, seconds, status)
        for response_id, (seconds, status) in enumerate(events)
    ]
    response_dfs = {"details": make_df(spark, "details_responses", rows * 2)}

    assert rows_of(
        quality.detect_failure_bursts(quality.aggregate_failure_slots(response_dfs))
    ) == [
        ("details", 7, timestamp_at(1799), timestamp_at(3599), 2, 1),
        ("details", 7, timestamp_at(9000), timestamp_at(9000), 2, 1),
    ]


def test_responses_join_within_zero_to_ten_seconds_inclusive(spark):
    recent = [
        make_response(
            1,
            1,
            make_games_body(make_game(7, 30), make_game(8), make_game(9)),
            seconds=9,
        )
    ]
    owned = [
        make_response(i, 1, make_games_body(make_game(7, 31), make_game(9)), seconds)
        for i, seconds in enumerate([8.999, 9, 19, 19.001])
    ]
    recent = make_df(spark, "recent_responses", recent)
    owned = make_df(spark, "owned_responses", owned)
    playtimes_df = mismatches.extract_playtimes(recent, "recent").union(
        mismatches.extract_playtimes(owned, "owned")
    )
    mismatches_df = mismatches.find_playtime_mismatches(
        mismatches.pair_replies(recent, owned), playtimes_df
    )

    expected_mismatches = (7, 1, "playtime", 30, 31), (8, 1, "not_owned", 0, None)
    assert rows_of(mismatches_df) == [
        (1, owned_response_id, *mismatch)
        for owned_response_id in (1, 2)
        for mismatch in expected_mismatches
    ]


def test_response_join_state_has_only_bigint_columns(spark, tmp_path):
    store = Store(spark, write_input_tables(tmp_path))
    pairs_df = mismatches.pair_replies(
        store.stream("recent_responses"), store.stream("owned_responses")
    )

    assert {dtype for _, dtype in pairs_df.dtypes} == {"bigint"}


def test_single_user_read_scans_one_clustered_file_and_later_commits(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in put",
        owned_games=[
            make_holding(user_id, game_id)
            for user_id in range(200)
            for game_id in (1, 2)
        ],
    )
    table = Store(spark, input_dir, str(tmp_path / "out")).table("owned_games")
    user_filter = KeySet(spark.range(7, 8).toDF("user_id"), "user_id")
    with temporary_conf(spark, {settings.MAX_ROWS_PER_FILE.key: "20"}):
        table.cluster()
    table.upsert(
        make_df(spark, "owned_games", [make_holding(7, 2, 30), make_holding(8, 2, 40)])
    )

    # Corrupt the files without this user's rows so the read fails unless they are pruned.
    files = list((tmp_path / "out").glob("owned_games/by_user_id/*/*/*.parquet"))
    unrelated_files = [
        file for file in files if 7 not in pq.read_table(file)["user_id"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_bytes(b"spoiled")

    assert len(unrelated_files) == len(files) - 1 > 10
    assert rows_of(table.read(only=user_filter), "game_id", "playtime_forever") == [
        (1, 0),
        (2, 30),
    ]
    table.replace(make_df(spark, "owned_games", [make_holding(7, 3)]))
    assert rows_of(table.read(only=user_filter), "game_id") == [(3,)]

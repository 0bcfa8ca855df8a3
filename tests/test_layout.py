"""Tests for table layout: file pruning on user lookups, shuffles during a sync, and rows written by edits."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playshelf import settings
from playshelf.expected import load_expected_sql
from playshelf.jobs import JOBS
from playshelf.operators import sync
from playshelf.operators.keys import KeySet
from playshelf.plans import catalog, housekeeping, libraries, recommendations
from playshelf.scratch import run_concurrently
from playshelf.sources import files
from playshelf.sources.store import Store
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_same_rows,
    temporary_conf,
    make_game_details,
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
    make_status_file,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# User and game IDs are unsorted to mimic a realistic arrival order.
SHUFFLED_USER_IDS = [i * 37 % 100 for i in range(100)]
TABLES = {
    "owned_games": [
        make_holding(user, user + offset)
        for offset in range(4)
        for user in SHUFFLED_USER_IDS
    ],
    "owned_responses": [
        make_response(
            user, user, make_games_body(make_game(user, 5), make_game(user + 200))
        )
        for user in SHUFFLED_USER_IDS
    ],
    "status_files": [
        make_status_file(user, "completed", user) for user in SHUFFLED_USER_IDS
    ],
    "game_details": [
        make_game_details(game_id, f"text {game_id}") for game_id in SHUFFLED_USER_IDS
    ],
    "details_responses": [
        make_response(i, i + 200, make_store_page_body(i + 200))
        for i in SHUFFLED_USER_IDS
    ],
}


@pytest.fixture
def store(spark, tmp_path):
    with temporary_conf(spark, {settings.MAX_ROWS_PER_FILE.key: "20"}):
        yield Store(
            spark,
            write_input_tables(tmp_path / "in put", **TABLES),
            str(tmp_path / "it's out"),
        )


def run(job, store, **options):
    return job(store.spark, store.data_dir, store.store_dir, **options)


def make_user_key_set(store, *user_ids):
    return KeySet(
        make_df(
            store.spark, "owned_games", [make_holding(user, 0) for user in user_ids]
        ),
        "user_id",
    )


def test_single_user_run_pushes_id_filters_into_every_scan(store, plans):
    result_df = run(recommendations.run_for_users, store, users=[7])

    scans = re.findall(r"in put/(\w+)\.parquet.*\n(?:PushedFilters: (.*)\n)?", plans())
    assert {table for table, _ in scans} >= set(TABLES)
    for table, pushed_filters in scans:
        if table in ("owned_games", "owned_responses", "status_files"):
            assert "EqualTo(user_id,7)" in pushed_filters
        elif table != "stop_words":
            assert (
                "In(game_id, [207,7])" in pushed_filters
                or "EqualTo(game_id,207)" in pushed_filters
            )
    assert rows_of(
        result_df.filter("strategy = 'never_played'"), "user_id", "game_id"
    ) == [(7, 207)]


@pytest.mark.parametrize(
    "job",
    [recommendations.recommend_by_release_date, recommendations.pick_never_played],
)
def test_non_text_recommenders_prune_catalog_to_requested_users_games(
    store, capsys, job
):
    dated_games = [
        make_game_details(game_id, released=str(1990 + game_id % 30))
        for game_id in SHUFFLED_USER_IDS
    ]
    store.replace("game_details", make_df(store.spark, "game_details", dated_games))

    single_user_df = run(job, store, users=[7])

    single_user_df.explain("formatted")
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(game_id", capsys.readouterr().out)
    assert (
        len(single_user_df.inputFiles())
        == 1
        < len(store.read("game_details").inputFiles())
    )
    assert (
        rows_of(single_user_df) == rows_of(run(job, store).filter("user_id = 7")) != []
    )


def test_single_user_run_skips_unrelated_files_after_clustering(store):
    expected = rows_of(
        recommendations.run_for_users(store.spark, store.data_dir, users=[7])
    )
    assert_same_rows(
        run(housekeeping.cluster_tables, store),
        run_sql(store.data_dir, load_expected_sql("cluster_tables")),
    )

    # Corrupt the unrelated files so that reading any of them fails the test.
    for table in TABLES:
        clustered_files = {
            file: pq.read_table(file)
            for file in Path(store.store_dir).glob(f"{table}/by_*/*/*/*.parquet")
        }
        cluster_key = store.table(table).layout.cluster_by
        unrelated_files = [
            file
            for file, rows in clustered_files.items()
            if not {7, 207} & set(rows[cluster_key].to_pylist())
        ]
        assert len(unrelated_files) == len(clustered_files) - 1 >= 4
        for file in unrelated_files:
            file.write_bytes(b"spoiled")
        (scanned_file,) = store.read(
            table, KeySet(store.spark.range(7, 208, 200).toDF(cluster_key), cluster_key)
        ).inputFiles()
        assert f"by_{cluster_key}" in scanned_file

    assert rows_of(run(recommendations.run_for_users, store, users=[7])) == expected


def test_clustered_copy_updates_incrementally_without_stale_reads(store):
    table = store.table("owned_responses")
    user_keys = make_user_key_set(store, 7)
    data_dir = Path(store.data_dir)

    def get_ids_and_file_count() -> tuple[list[int], int]:
        df = table.read(only=user_keys)
        return [response_id for response_id, in rows_of(df, "response_id")], len(
            df.inputFiles()
        )

    assert table.cluster().count() == 100 and table.cluster().isEmpty()
    append_input_file(
        data_dir,
        "owned_responses",
        [make_response(500, 7, None), make_response(501, 8, None)],
    )
    append_input_file(data_dir, "owned_responses", [make_response(502, 9, None)])
    assert get_ids_and_file_count() == ([7, 500], 3)
    assert table.cluster().count() == 3 and get_ids_and_file_count() == ([7, 500], 2)

    rewritten = make_arrow_table("owned_responses", [make_response(600, 7, None)])
    pq.write_table(rewritten, data_dir / "owned_responses.parquet" / "0001.parquet")
    assert get_ids_and_file_count() == ([7, 600], 3)
    with temporary_conf(store.spark, {settings.COPY_PARTS.key: "1"}):
        assert table.cluster().count() == 102 and get_ids_and_file_count() == (
            [7, 600],
            1,
        )


def test_snapshot_layout_supports_file_pruning_by_id(store):
    library_table = store.table("owned_games")
    details_table = store.table("game_details")
    skewed_user_rows = [make_holding(50, game_id) for game_id in range(1000, 1200)]
    library_table.replace(
        make_df(store.spark, "owned_games", TABLES["owned_games"] + skewed_user_rows)
    )
    details_table.compact()

    single_user_df = library_table.read(only=make_user_key_set(store, 7))
    assert rows_of(single_user_df, "game_id") == [(7,), (8,), (9,), (10,)]
    assert (
        len(single_user_df.inputFiles())
        <= 5
        < 30
        <= len(library_table.read().inputFiles())
    )
    assert library_table.read(only=make_user_key_set(store, 50)).count() == 204
    assert library_table.read(only=make_user_key_set(store, -1)).inputFiles() == []
    assert (
        len(details_table.read(only=KeySet(single_user_df, "game_id")).inputFiles())
        == 1
    )

    library_table.cluster()
    assert len(library_table.read(only=make_user_key_set(store, 7)).inputFiles()) == 1


def get_operators_above_bucketed_scan(df, capsys) -> list[str]:
    """Return the physical plan operators between the bucketed scan and the plan root."""
    capsys.readouterr()
    df.explain()
    plan_lines = [
        re.match(r"([ :+-]*)(.*)", line).groups()
        for line in capsys.readouterr().out.splitlines()
    ]
    (scan_index,) = [
        i for i, (_, operator) in enumerate(plan_lines) if "Bucketed: true" in operator
    ]
    depth = len(plan_lines[scan_index][0])
    operators = []
    for indent, operator in reversed(plan_lines[:scan_index]):
        if len(indent) < depth:
            depth = len(indent)
            operators.append(operator.split()[0])
    return operators


@pytest.mark.parametrize("changed_since", [False, True])
def test_sync_does_not_shuffle_bucketed_library(store, tmp_path, capsys, changed_since):
    spark = store.spark
    library_table = store.table("owned_games")
    library_table.compact()
    if changed_since:
        deleted_df = make_df(spark, "owned_games", [make_holding(8, 8)])
        library_table.upsert(
            make_df(spark, "owned_games", [make_holding(7, 7, 99)]), clear=deleted_df
        )
        library_table.append(make_df(spark, "owned_games", [make_holding(9, 209, 1)]))
    snapshot_dir = write_input_tables(
        tmp_path / "now", **TABLES | {"owned_games": library_table.read().toArrow()}
    )

    with temporary_conf(spark, NO_BROADCAST_CONF):
        results = {
            job: run(getattr(libraries, job), store)
            for job in ("diff_snapshots", "changed_cells")
        }
        results["upsert_library"] = sync.merge_library(
            library_table.read(), libraries.build_fresh_library(store)
        )
        for job, result_df in results.items():
            operators = get_operators_above_bucketed_scan(result_df, capsys)
            assert "SortMergeJoin" in operators and "Exchange" not in operators
            assert_same_rows(result_df, run_sql(snapshot_dir, load_expected_sql(job)))
        run(libraries.upsert_library, store)

    task_bucket_pairs = {
        re.match(r"part-(\d+)-.*_(\d+)\.", Path(path).name).groups()
        for path in library_table.read().inputFiles()
    }
    assert len(task_bucket_pairs) == 4 and all(
        task == bucket for task, bucket in task_bucket_pairs
    )
    assert spark.catalog.listTables() == []


def test_jobs_match_reference_sql_on_bucketed_library_with_later_commits(
    spark, sample_data, tmp_path
):
    store = Store(spark, str(sample_data / "sf0.001"), str(tmp_path / "out"))
    for job in (
        libraries.retag_library,
        libraries.apply_cell_edits,
        libraries.append_new_games,
    ):
        run(job, store)
    snapshot_dir = write_input_tables(
        tmp_path / "now", **{name: store.read(name).toArrow() for name in INPUT_TABLES}
    )

    def assert_matches_reference(job_name: str) -> None:
        assert_same_rows(
            run(JOBS[job_name], store),
            run_sql(snapshot_dir, load_expected_sql(job_name)),
        )

    read_only_jobs = (
        "sql_over_stored_tables",
        "audit_status_lists",
        "validate_stored_tables",
        "recommendation_uptake",
    )
    run_concurrently(
        spark,
        *(
            partial(assert_matches_reference, name)
            for name in (*read_only_jobs, "diff_snapshots", "recommend_after_sync")
        ),
    )
    assert_matches_reference("upsert_library")


def test_bucketed_table_handles_changed_shuffle_partition_count(store):
    merged_rows = rows_of(run(libraries.upsert_library, store).drop("action"))

    with temporary_conf(store.spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(rows_of(run(libraries.upsert_library, store), "action")) == {
            ("kept",),
            ("unchanged",),
        }
    assert run(libraries.changed_cells, store).isEmpty()
    assert rows_of(store.read("owned_games")) == merged_rows


def test_edits_write_only_changed_rows(store, monkeypatch):
    library_table = store.table("owned_games")
    original_rows = rows_of(library_table.compact())
    edits = [
        make_cell_edit(1, 7, 8, "name", "new"),
        make_cell_edit(2, 7, 8, "broken", "1"),
        make_cell_edit(3, 9, 9, "name", "game 9"),
    ]
    append_input_file(Path(store.data_dir), "cell_edits", edits)
    original_touch = files.touch

    def fail_on_commit_marker(spark, path):
        if "owned_games" in path and "_DONE" in path:
            raise InterruptedError
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", fail_on_commit_marker)
        run(libraries.apply_cell_edits, store)
    assert rows_of(library_table.read()) == original_rows

    for _ in range(2):
        result_df = run(libraries.apply_cell_edits, store)
        assert rows_of(result_df.filter("cells_set > 0"), "name", "cells_set") == [
            ("game 9", 1),
            ("new", 2),
        ]
        assert library_table.version() == 3 and result_df.count() == len(original_rows)
    assert rows_of(
        pq.read_table(Path(library_table.folder) / "commit=3"),
        "user_id",
        "game_id",
        "broken",
    ) == [(7, 8, 1)]


def test_large_backfill_applies_bloom_filter_before_shuffling_store_pages(store, plans):
    store.replace(
        "owned_games",
        make_df(
            store.spark,
            "owned_games",
            [make_holding(1, game_id) for game_id in (207, 208, 999)],
        ),
    )
    conf = {
        settings.BROADCAST_BYTES.key: "0",
        settings.MAX_PUSHDOWN_IDS.key: "0",
        **NO_BROADCAST_CONF,
    }

    with temporary_conf(store.spark, conf):
        outcomes = rows_of(run(catalog.backfill_details, store), "game_id", "outcome")

    assert outcomes == [(207, "added"), (208, "added"), (999, "pending")]
    operators = re.findall(
        r"\) (BroadcastHashJoin)\n.*\nRight keys .*_page|\) (Exchange)\nInput .*\bbody#",
        plans(),
    )
    assert ["".join(groups) for groups in operators[:2]] == [
        "BroadcastHashJoin",
        "Exchange",
    ]

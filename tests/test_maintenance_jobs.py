"""Tests for jobs that modify stored tables: output, idempotency and recovery after an interruption."""

import pytest

from playshelf.operators import sync
from playshelf.operators.edits import LIBRARY_EDITABLE_CELLS
from playshelf.plans import catalog, libraries
from playshelf.sources.store import Store
from playshelf.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_game_details,
    make_cell_edit,
    make_df,
    make_game,
    make_games_body,
    make_holding,
    write_input_tables,
    make_store_page_body,
    make_response,
    rows_of,
    make_status_file,
)

TABLES = {
    "owned_games": [
        make_holding(1, 10, 5),
        make_holding(1, 11, name=None),
        make_holding(2, 12, completed=1),
        make_holding(2, 13),
    ],
    "game_details": [make_game_details(10), make_game_details(10)],
    "dead_letters": [{"game_id": 12}, {"game_id": 12}],
    "owned_responses": [
        make_response(
            1,
            1,
            make_games_body(
                make_game(10, 9), make_game(14), make_game(15), make_game(16)
            ),
        ),
        make_response(2, 2, None, status=None),
    ],
    "status_files": [
        make_status_file(1, "completed", 10, 10, "a note"),
        make_status_file(1, "selected", 10, 99),
    ],
    "details_responses": [
        make_response(1, 14, make_store_page_body(14, name="old")),
        make_response(2, 14, make_store_page_body(14, name="new"), seconds=5),
        make_response(3, 14, {}, seconds=9),
        make_response(4, 15, {"15": {"success": False}}),
        make_response(5, 16, None, status=429),
        make_response(6, 12, make_store_page_body(12)),
        make_response(7, 13, {}),
        make_response(8, 11, make_store_page_body(11)),
    ],
    "cell_edits": [
        make_cell_edit(1, 1, 10, "name", None),
        make_cell_edit(2, 1, 10, "playtime_forever", "007"),
        make_cell_edit(3, 1, 10, "playtime_forever", "8\n", seconds=9),
        make_cell_edit(4, 1, 10, "Completed", "1"),
        make_cell_edit(5, 9, 10, "completed", "1"),
    ],
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(
        spark, write_input_tables(tmp_path / "in", **TABLES), str(tmp_path / "out")
    )


def run(job, store):
    return job(store.spark, store.data_dir, store.store_dir)


def test_refresh_recovers_after_interruption(store, monkeypatch):
    original_append = Table.append

    def fail_on_dead_letters(table, rows):
        if table.folder.endswith("dead_letters"):
            raise InterruptedError
        return original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_dead_letters)
        run(libraries.refresh_libraries, store)

    for _ in range(2):
        assert rows_of(run(libraries.refresh_libraries, store)) == [
            (1, True, 4, 3, 3, 2, 1, 1),
            (2, False, 2, 2, 1, 0, 2, 0),
        ]
        assert rows_of(store.read("game_details"), "game_id", "name") == [
            (10, None),
            (10, None),
            (14, "new"),
        ]
        assert rows_of(store.read("dead_letters")) == [(12,), (12,), (13,), (15,)]
    assert rows_of(store.read("owned_games"), "game_id") == [
        (10,),
        (12,),
        (13,),
        (14,),
        (15,),
        (16,),
    ]
    assert rows_of(store.read("library_export"), "game_id") == [
        (10,),
        (14,),
        (15,),
        (16,),
    ]
    assert rows_of(store.read("unusable_owned_replies"), "user_id", "problem") == [
        (2, "http")
    ]
    assert rows_of(store.read("invalid_list_lines"), "status", "line_no") == [
        ("completed", 4)
    ]
    assert (
        store.table("game_details").version()
        == store.table("dead_letters").version()
        == 1
    )


def test_initial_refresh_requires_no_existing_tables(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, without=("owned_games", "game_details", "dead_letters"), **TABLES
    )

    assert rows_of(libraries.refresh_libraries(spark, data_dir)) == [
        (1, True, 4, 3, 3, 1, 1, 2)
    ]


def test_build_library_reports_users_without_valid_response(store):
    run(libraries.build_library, store)

    assert rows_of(store.read("users_without_library"), "user_id", "last_problem") == [
        (2, "http")
    ]


def test_upsert_is_idempotent(store):
    first_run_rows = rows_of(run(libraries.upsert_library, store).drop("action"))
    second_run_df = run(libraries.upsert_library, store)

    assert first_run_rows[0] == (1, 10, "game 10", 0, 9, "old.jpg", 1, 0, 0, 1)
    assert set(rows_of(second_run_df, "action")) == {("kept",), ("unchanged",)}
    assert rows_of(store.read("owned_games")) == first_run_rows


def test_cell_changes_plus_new_games_match_merge(spark, sample_data):
    store = Store(spark, str(sample_data / "sf0.001"))
    stored_df = store.read("owned_games")
    fresh_df = libraries.build_fresh_library(store)
    edited_df = LIBRARY_EDITABLE_CELLS.apply_changes(
        stored_df,
        LIBRARY_EDITABLE_CELLS.latest(
            sync.find_cell_changes(stored_df, fresh_df), order=()
        ),
    )

    assert_same_rows(
        edited_df.drop("cells_set").unionByName(
            sync.find_new_games(stored_df, fresh_df)
        ),
        sync.merge_library(stored_df, fresh_df).drop("action"),
    )


def test_append_new_games_is_idempotent(store):
    existing_rows = rows_of(store.read("owned_games"))
    appended_rows = rows_of(run(libraries.append_new_games, store))

    assert len(appended_rows) == 3
    assert run(libraries.append_new_games, store).isEmpty()
    assert_same_rows(store.read("owned_games"), existing_rows + appended_rows)


def test_invalid_edits_are_reported_and_do_not_override_valid_edits(store):
    assert rows_of(run(libraries.apply_cell_edits, store))[0] == (
        1,
        10,
        None,
        0,
        7,
        "old.jpg",
        0,
        0,
        0,
        0,
        2,
    )
    assert rows_of(store.read("ignored_edits"), "edit_id", "problem") == [
        (3, "bad_value"),
        (4, "unknown_column"),
        (5, "unknown_key"),
    ]


def test_catalog_edits_use_catalog_key_and_column_types(store):
    column_values = [
        ("name", "'; DROP TABLE game_details; --"),
        ("metacritic_score", "0" * 30 + "2147483647"),
        ("is_free", "false"),
        ("website", None),
        *(("metacritic_score", value) for value in ("2147483648", "-1", " 1", "")),
        ("is_free", "True"),
        ("genre", None),
        ("game_id", "3"),
    ]
    edit_rows = [
        make_cell_edit(i, i, 10, *cell) for i, cell in enumerate(column_values)
    ] + [make_cell_edit(99, 1, 11, "name", "x")]
    edits_df = make_df(store.spark, "cell_edits", edit_rows * 2)

    for _ in range(2):
        report_df = libraries.edit_stored_table(
            store.spark, store.data_dir, store.store_dir, requests=edits_df
        )
        assert rows_of(report_df) == [
            (10, column_values[0][1], "", False, 2**31 - 1, 2, 4)
        ]
    rejection_reasons = [
        reason
        for _, reason in rows_of(store.read("ignored_edits"), "edit_id", "problem")
    ]
    assert rejection_reasons == [*["bad_value"] * 6, "unknown_column", "unknown_key"]
    store.table("game_details").check_schema()


def test_table_without_declared_schema_is_edited_by_explicit_key(store):
    store.replace(
        "nicknames",
        store.spark.createDataFrame(
            [(1, "one"), (2, "two")], "user_id bigint, name string"
        ),
    )
    libraries.edit_stored_table(
        store.spark, store.data_dir, store.store_dir, table="nicknames", key=["user_id"]
    )

    assert rows_of(store.read("nicknames")) == [(1, None), (2, "two")]


def test_dead_letters_are_recorded_once_and_recovered(store):
    assert rows_of(run(catalog.record_dead_letters, store)) == [
        (12, 2, False),
        (13, 1, True),
    ]
    version = store.table("dead_letters").version()
    assert rows_of(run(catalog.record_dead_letters, store)) == [
        (12, 2, False),
        (13, 1, False),
    ]
    assert store.table("dead_letters").version() == version

    run(catalog.recover_dead_letters, store)
    assert rows_of(store.read("dead_letters")) == [(13,)]
    assert rows_of(run(catalog.backfill_details, store), "game_id", "outcome") == [
        (11, "added"),
        (12, "added"),
    ]


def test_catalog_merge_is_idempotent(store):
    run(catalog.merge_catalog_updates, store)
    merged_rows = rows_of(store.read("game_details"))

    assert set(rows_of(run(catalog.merge_catalog_updates, store), "action")) == {
        ("kept",),
        ("unchanged",),
    }
    assert rows_of(store.read("game_details")) == merged_rows
    assert [row[0] for row in merged_rows] == [10, 11, 12, 14]

"""Tests for table storage: commits, interrupted writes and lossless round trips. Edge-case values are synthetic."""

import csv
import json
import random

import pytest

from playshelf import settings
from playshelf.plans import housekeeping, ingest, libraries, reports
from playshelf.sources.store import Store
from playshelf.sources.table import Layout, Table
from tests.support import (
    CSV_HEADER,
    temporary_conf,
    make_holding,
    write_input_tables,
    make_response,
    rows_of,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        Layout({"id": "bigint", "value": "string"}, ("id",)),
    )


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, value string")


def test_writes_apply_in_commit_order(spark, table):
    table.append(pairs(spark, (0, "replaced")))
    table.replace(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    base_version = table.version()
    table.upsert(pairs(spark, (1, "e"), (4, "f")))
    table.upsert(pairs(spark, (4, "g")), clear=pairs(spark, (2, None)))
    table.append(pairs(spark, (1, "h")))
    expected = [(1, "e"), (1, "h"), (3, "d"), (4, "g")]

    assert rows_of(table.read()) == expected
    table.compact()
    assert rows_of(table.read()) == expected
    assert {file.rpartition("/")[0][-8:] for file in table.read().inputFiles()} == {
        "commit=6"
    }
    assert rows_of(table.read(as_of=base_version)) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]


def test_upserts_beyond_commit_limit_trigger_compaction(spark, table):
    with temporary_conf(spark, {settings.MAX_UNCOMPACTED_COMMITS.key: "2"}):
        for value in "abc":
            assert not table.has_snapshot()
            table.upsert(pairs(spark, (1, value)))

    assert table.has_snapshot() and rows_of(table.read()) == [(1, "c")]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(pairs(spark, (1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "id", "if(id = 7, raise_error('stopped'), 'new') AS value"
            )
        )

    assert rows_of(table.read()) == [(1, "old")]
    table.replace(table.read().selectExpr("id", "'new' AS value"))
    assert rows_of(table.read()) == [(1, "new")]


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    assert store.read("dead_letters").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("owned_games")
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "mistyped"))


def test_dead_letters_load_from_csv_unless_malformed(spark, tmp_path):
    csv_path = tmp_path / "dead_letters.csv"
    csv_path.write_text("Game ID\r\n4\r\n4\r\n")
    assert rows_of(Store(spark, str(tmp_path)).read("dead_letters")) == [(4,), (4,)]

    csv_path.write_text("Game ID\n4\nnot an id\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Store(spark, str(tmp_path)).read("dead_letters").collect()


def test_csv_export_preserves_special_characters_in_names(spark, tmp_path):
    rng = random.Random(2)
    names = [
        None,
        "",
        "N/A",
        "null",
        " ",
        '"',
        '""',
        '"a"',
        "\\",
        'a\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "#",
        "\ufeffé🎲",
    ]
    names += [
        "".join(rng.choices("a ,\"\\\n\r\t'é\0\x1a\x85\u2028", k=rng.randint(1, 7)))
        for _ in range(2000)
    ]
    input_dir = write_input_tables(
        tmp_path / "in",
        owned_games=[
            make_holding(3, game_id, name=name) for game_id, name in enumerate(names)
        ],
    )

    exported_df = libraries.export_library_csv(spark, input_dir, str(tmp_path / "out"))

    assert rows_of(exported_df, "game_id", "name", "user_id") == [
        (game_id, name or None, 3) for game_id, name in enumerate(names)
    ]
    (csv_path,) = (tmp_path / "out").rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == [*CSV_HEADER.split(","), "User ID"]
    assert [record[1] for record in records] == [name or "" for name in names]


def test_archived_payloads_preserve_json_values(spark, tmp_path):
    payload = {
        "7": {"data": {"name": 'É "🎲"\n', "unknown": [1.5e300, 10**30, None, {}]}}
    }
    rows = [
        make_response(1, 7, {"old": True}),
        make_response(
            2, 7, json.dumps(payload, indent=2, ensure_ascii=False), seconds=5
        ),
    ]
    rows += [
        make_response(3, 7, '{}],"x":[1', seconds=6),
        make_response(4, 7, '{}],"end_of_body":true}<html>', seconds=7),
    ]
    input_dir = write_input_tables(tmp_path / "in", details_responses=rows * 2)

    for _ in range(2):
        assert rows_of(ingest.probe_games(spark, input_dir, str(tmp_path / "out"))) == [
            (7, 2, None, 'É "🎲"\n', None)
        ]
    (archive_path,) = (tmp_path / "out" / "details_archive" / "commit=2").glob("part-*")
    assert json.loads(archive_path.read_text(encoding="utf-8")) == {
        "game_id": 7,
        "response_id": 2,
        "payload": payload,
    }


def test_validation_rejects_mismatched_column_types(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, without=("owned_games",))
    spark.range(1).selectExpr("string(id) AS user_id").write.parquet(
        f"{input_dir}/owned_games.parquet"
    )

    with pytest.raises(ValueError, match="user_id"):
        reports.validate_stored_tables(spark, input_dir)


def test_sql_parameter_binding_prevents_injection(spark, tmp_path):
    name = "'; DROP TABLE owned_games; --"
    input_dir = write_input_tables(
        tmp_path, owned_games=[make_holding(1, 1, name=name), make_holding(1, 2)]
    )
    statement = "WITH own AS (FROM owned_games) SELECT game_id, '{x}' FROM own WHERE name = :name -- by name\n;"

    assert rows_of(
        reports.sql_over_stored_tables(
            spark, input_dir, statement=statement, values={"name": name}
        )
    ) == [(1, "{x}")]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("ending", ["", "; -- it's a note", ";/* ; */ ;\n"])
def test_sql_allows_trailing_semicolons_and_comments(spark, tmp_path, ending):
    result_df = reports.sql_over_stored_tables(
        spark, write_input_tables(tmp_path), statement=f"SELECT 'a; -- b'{ending}"
    )

    assert rows_of(result_df) == [("a; -- b",)]


def test_loads_single_user_library_from_csv_and_publishes_to_orc(spark, tmp_path):
    (tmp_path / "mine.csv").write_text(
        f"{CSV_HEADER},Completed,Broken,Endless,selected\n7,Seven,0,30,7.jpg,1,0,0,0\n"
    )
    job_args = (
        spark,
        write_input_tables(tmp_path / "in", owned_games=[make_holding(1, 1)]),
        str(tmp_path / "out"),
    )
    read_options = {"path": str(tmp_path / "mine.csv"), "header": "true"}
    write_options = {"path": str(tmp_path / "published")}

    housekeeping.load_table(
        *job_args, table="owned_games", source="csv", options=read_options, user_id=2
    )
    housekeeping.compact_table(*job_args, table="owned_games")
    housekeeping.publish_table(
        *job_args, table="owned_games", source="orc", options=write_options
    )
    with pytest.raises(ValueError, match="never overwritten"):
        housekeeping.publish_table(
            *job_args,
            table="owned_games",
            source="orc",
            options=write_options,
            mode="overwrite",
        )

    assert rows_of(spark.read.orc(write_options["path"])) == [
        (1, 1, "game 1", 0, 0, "old.jpg", 0, 0, 0, 0),
        (2, 7, "Seven", 0, 30, "7.jpg", 1, 0, 0, 0),
    ]

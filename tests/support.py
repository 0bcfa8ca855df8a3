"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playshelf.sources.store import LAYOUTS

INPUT_TABLES = (
    "owned_games",
    "game_details",
    "dead_letters",
    "owned_responses",
    "recent_responses",
    "details_responses",
    "player_count_responses",
    "status_files",
    "cell_edits",
    "stop_words",
)
CSV_HEADER = "Game ID,Name,Playtime (2 weeks),Playtime (forever),Icon URL"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def temporary_conf(spark, settings: dict[str, str]):
    """Override Spark session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_holding(user_id, game_id, minutes=0, recent=0, **values):
    flags = {"completed": 0, "broken": 0, "endless": 0, "selected": 0}
    row = {
        "name": f"game {game_id}",
        "playtime_2weeks": recent,
        "playtime_forever": minutes,
        "icon_url": "old.jpg",
    }
    return {"user_id": user_id, "game_id": game_id, **row, **flags, **values}


def make_game_details(game_id, description=None, genre="", **values):
    return {
        "game_id": game_id,
        "detailed_description": description,
        "genre": genre,
        **values,
    }


def make_response(response_id, requested_id, body, seconds=0, status=200):
    """Build a response row for any endpoint, serializing ``body`` as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "user_id": requested_id,
        "game_id": requested_id,
        "fetched_at": timestamp_at(seconds),
        "landed_at": timestamp_at(seconds + 1),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_game(appid, minutes=0, **fields):
    return {
        "appid": appid,
        "name": f"game {appid}",
        "playtime_forever": minutes,
        "img_icon_url": "new",
        **fields,
    }


def make_games_body(*games):
    return {"response": {"games": list(games)}}


def make_store_page_body(game_id, **data):
    return {str(game_id): {"success": True, "data": {"is_free": False, **data}}}


def make_status_file(user_id, status, *lines):
    return {
        "user_id": user_id,
        "status": status,
        "content": "\n".join([CSV_HEADER, *map(str, lines)]),
    }


def make_cell_edit(edit_id, user_id, game_id, column_name, new_value, seconds=0):
    cell = {"user_id": user_id, "game_id": game_id, "column_name": column_name}
    return {
        "edit_id": edit_id,
        **cell,
        "new_value": new_value,
        "edited_at": timestamp_at(seconds),
    }


def make_stop_word_rows(*words):
    return [{"word": word, "origin": "english"} for word in words]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in LAYOUTS[name].columns.items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_input_file(folder: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append one Parquet file to an input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
        table_dir / f"{file_index:04}.parquet",
    )


def write_input_tables(folder: Path, without: tuple[str, ...] = (), **tables) -> str:
    """Write each input table not in ``without`` and return the folder path. Unspecified tables are empty."""
    for name in INPUT_TABLES:
        if name not in without:
            append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def rows_of(result, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as deterministically sorted tuples."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[column].to_pylist() for column in columns or result.column_names)
        )
    return sorted(map(tuple, result), key=_row_sort_key)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and count the shuffle rows written, excluding cached or checkpointed subplans."""
    df.collect()
    return get_shuffle_rows_written(df)


def get_shuffle_rows_written(executed_df: DataFrame) -> int:
    """Return the same metric as ``count_shuffled_rows`` for a query that has already run."""

    def sum_shuffle_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_rows(node.plan())
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            sum_shuffle_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_rows(executed_df._jdf.queryExecution().executedPlan())


def _row_sort_key(row: tuple) -> list:
    exact_key = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return [exact_key, [value for value in row if isinstance(value, float)]]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance`` and other values exactly."""
    actual = rows_of(actual)
    expected = rows_of(expected)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"

"""Parse and audit the CSV lists in which users mark games as completed, broken, endless or selected."""

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.csv import (
    split_csv_line,
    first_bigint_field_sql,
    bigint_field_sql,
    string_field_sql,
)
from playshelf.operators.skew import hint_shuffle
from playshelf.schemas import FLAGS, HOLDING, LIBRARY_KEY


def parse_status_lines(status_files: DataFrame) -> DataFrame:
    """Parse each line into a typed row, skipping headers and blank lines. A row is ``valid`` if it has a game id."""
    lines_sql = (
        r"posexplode(split(replace(content, '\r\n', '\n'), '\n')) AS (position, line)"
    )
    return (
        status_files.selectExpr("user_id", "status", lines_sql)
        .filter("position > 0 AND trim(line) != ''")
        .select(
            "*",
            *named_exprs(game_id=first_bigint_field_sql("line")),
            split_csv_line("line").alias("fields"),
        )
        .selectExpr(
            "user_id",
            "status",
            "position + 1 AS line_no",
            "game_id",
            f"{string_field_sql('fields', 1)} AS name",
            f"{bigint_field_sql('fields', 2)} AS playtime_2weeks",
            f"{bigint_field_sql('fields', 3)} AS playtime_forever",
            f"{string_field_sql('fields', 4)} AS icon_url",
            "game_id IS NOT NULL AS valid",
        )
    )


def count_status_lines(lines: DataFrame) -> DataFrame:
    """Count the valid lines in each status list per user and game, as ``<status>_lines``."""
    count_exprs = {f"{flag}_lines": f"count_if(status = '{flag}')" for flag in FLAGS}
    return lines.filter("valid").groupBy(*LIBRARY_KEY).agg(*named_exprs(**count_exprs))


def with_status_flags(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return library rows with four flags indicating which of the user's status lists contain the game."""
    return games.join(
        hint_shuffle(count_status_lines(lines)), list(LIBRARY_KEY), "left"
    ).selectExpr(*HOLDING, *(f"if({flag}_lines > 0, 1, 0) AS {flag}" for flag in FLAGS))


def audit_lists(lines: DataFrame, library: DataFrame) -> DataFrame:
    """Return listed games that are duplicated, not owned, on multiple lists, or not yet flagged in the library."""
    status_structs_sql = ", ".join(
        f"struct('{flag}' AS status, {flag}_lines AS lines, {flag} AS flag)"
        for flag in FLAGS
    )
    total_lines_sql = " + ".join(f"{flag}_lines" for flag in FLAGS)
    return (
        count_status_lines(lines)
        .join(library, list(LIBRARY_KEY), "left")
        .selectExpr(
            *LIBRARY_KEY,
            f"{total_lines_sql} AS all_lines",
            f"inline(array({status_structs_sql}))",
        )
        .filter("lines > 0")
        .select(
            "user_id",
            "status",
            "game_id",
            "lines",
            *named_exprs(
                repeated="lines > 1",
                not_owned="flag IS NULL",
                on_other_list="all_lines > lines",
                flag_missing="flag <=> 0",
            ),
        )
        .filter("repeated OR not_owned OR on_other_list OR flag_missing")
    )

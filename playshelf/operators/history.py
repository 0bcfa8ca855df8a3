"""Change history derived from successive owned-games responses, which each refresh would otherwise overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.functions.dates import utc_date_sql
from playshelf.functions.predicates import RESPONSE_SORT_KEY
from playshelf.operators.replies import parse_game_lists, explode_games
from playshelf.operators.skew import lookup_join, rank_within_groups
from playshelf.scratch import materialize, materialize_with_metrics

_STATE_COLUMNS = ("user_id", "game_id", "name", "playtime_forever")


def build_validity_periods(responses: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows per user and game, one per run of consecutive snapshots with the same name and playtime.

    A period ends at the user's next snapshot, in which the game was either 'changed' or 'removed'.
    """
    snapshots = materialize(
        parse_game_lists(responses)
        .filter("games IS NOT NULL")
        .groupBy("user_id", "fetched_at")
        .agg(*named_exprs(games="max_by(games, response_id)"))
    )
    timeline, metrics = materialize_with_metrics(
        rank_within_groups(
            snapshots.select("user_id", "fetched_at"),
            ["user_id"],
            [F.asc("fetched_at")],
        ),
        longest="coalesce(max(group_size), 0)",
    )
    game_snapshots = explode_games(
        snapshots.join(timeline, ["user_id", "fetched_at"]),
        "user_id",
        "fetched_at",
        "rank",
    )
    runs = game_snapshots.selectExpr(
        *_STATE_COLUMNS,
        "fetched_at AS valid_from",
        "rank AS first",
        "rank AS last",
        "false AS changed",
    )

    # Process timelines in chunks to limit skew from users with many snapshots. Only runs that touch a
    # chunk boundary share a window partition in the second pass.
    chunk_size = settings.GROUP_ROWS.of(responses)
    runs = _merge_adjacent_runs(runs, f"(first - 1) div {chunk_size}")
    if metrics["longest"] > chunk_size:
        runs = _merge_adjacent_runs(
            runs,
            f"if((first - 1) % {chunk_size} = 0 OR last % {chunk_size} = 0, 0, first)",
        )

    end_times = timeline.selectExpr(
        "user_id", "rank - 1 AS last", "fetched_at AS valid_to"
    )
    return lookup_join(runs, end_times, ["user_id", "last"], "left").selectExpr(
        "user_id",
        "game_id",
        "valid_from",
        "valid_to",
        "name",
        "playtime_forever",
        "last - first + 1 AS snapshots",
        "CASE WHEN changed THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by",
    )


def _merge_adjacent_runs(runs: DataFrame, partition_sql: str) -> DataFrame:
    """Merge adjacent runs with the same state in each window partition, flagging those directly followed by another."""
    window = "OVER (PARTITION BY user_id, game_id, part ORDER BY first)"
    is_continuation = f"""lag(last) {window} = first - 1
        AND lag(name) {window} = name AND lag(playtime_forever) {window} = playtime_forever"""
    return (
        runs.selectExpr("*", f"{partition_sql} AS part")
        .selectExpr(
            "*",
            f"if({is_continuation}, NULL, first) AS opens",
            f"changed OR lead(first) {window} <=> last + 1 AS followed",
        )
        .selectExpr("*", f"max(opens) {window} AS run")
        .groupBy(*_STATE_COLUMNS, "part", "run")
        .agg(
            *named_exprs(
                valid_from="min(valid_from)",
                last="max(last)",
                changed="max_by(followed, last)",
            )
        )
        .selectExpr(*_STATE_COLUMNS, "valid_from", "run AS first", "last", "changed")
    )


def compute_daily_playtime(responses: DataFrame) -> DataFrame:
    """Compute minutes played per game and UTC day from increases in each user's running maximum playtime.

    Decreasing totals come from stale caches and are ignored. A day's increases sum to its maximum minus the
    previous running maximum, so responses are pre-aggregated by day and the window covers only daily rows.
    """
    daily_totals = (
        explode_games(
            parse_game_lists(responses), "user_id", "fetched_at", "response_id"
        )
        .groupBy("user_id", "game_id", *named_exprs(day=utc_date_sql("fetched_at")))
        .agg(
            *named_exprs(
                high="max(playtime_forever)",
                opening=f"min_by(playtime_forever, {RESPONSE_SORT_KEY})",
            )
        )
    )
    previous_max_sql = """max(high) OVER (
        PARTITION BY user_id, game_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        daily_totals.selectExpr(
            "game_id", "day", f"high - coalesce({previous_max_sql}, opening) AS gain"
        )
        .filter("gain > 0")
        .groupBy("game_id", "day")
        .agg(*named_exprs(minutes="sum(gain)", players="count(*)"))
    )

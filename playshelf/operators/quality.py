"""Data quality checks for stored tables and health metrics for the upstream API requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.dates import MICROS_PER_SECOND, period_index_sql, utc_date_sql
from playshelf.functions.json import validate_json_object
from playshelf.functions.predicates import FAILED, SUCCEEDED, THROTTLED
from playshelf.operators.library import with_details
from playshelf.operators.replies import (
    MISSING_ICON_HASH,
    MISSING_NAME,
    BODY_IF_SUCCEEDED,
    deduplicate_replies,
)
from playshelf.schemas import FLAGS

LATE_AFTER_SECONDS = 3_600
BURST_GAP_SECONDS = 1_800

# Violation predicates, evaluated per library row and per distinct catalog game.
LIBRARY_RULES = {
    "name_missing": f"name IS NULL OR name = '{MISSING_NAME}' OR trim(name) = ''",
    "negative_playtime": "playtime_2weeks < 0 OR playtime_forever < 0",
    "recent_above_total": "playtime_2weeks > playtime_forever",
    "completed_unplayed": "completed = 1 AND playtime_forever = 0",
    "several_flags": f"{' + '.join(FLAGS)} > 1",
    "icon_without_hash": f"endswith(icon_url, '/.jpg') OR endswith(icon_url, '/{MISSING_ICON_HASH}.jpg')",
    "no_details": "NOT has_details",
}
CATALOG_RULES = {
    "repeated_game": "copies > 1",
    "no_description": "undescribed",
    "no_genre": "genreless",
    "also_dead_letter": "dead",
}


def _count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    counts = df.selectExpr(
        "count(*) AS checked",
        *(f"count_if({predicate}) AS {rule}" for rule, predicate in rules.items()),
    )
    return counts.unpivot("checked", list(rules), "rule", "violations").select(
        "rule", "checked", "violations"
    )


def count_rule_violations(
    library: DataFrame, catalog: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count the rows or games checked and the violations found for each rule."""
    games = catalog.groupBy("game_id").agg(
        *named_exprs(
            copies="count(*)",
            undescribed="bool_or(coalesce(detailed_description, '') = '')",
            genreless="bool_or(genre = '')",
        )
    )
    games = games.join(
        dead_letters.distinct().selectExpr("game_id", "true AS dead"), "game_id", "left"
    )
    return _count_violations(with_details(library, catalog), LIBRARY_RULES).unionByName(
        _count_violations(games, CATALOG_RULES)
    )


def _union_endpoints(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Union response tables or streams, tagging each row with its ``endpoint``."""
    tagged = (
        df.withColumn("endpoint", F.lit(endpoint)) for endpoint, df in responses.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def compute_daily_health(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Count deliveries and distinct failed, throttled, malformed and late responses per endpoint and UTC day."""
    checks = {
        "failed": FAILED,
        "throttled": THROTTLED,
        "malformed": f"{SUCCEEDED} AND object IS NULL",
        "late": f"unix_micros(landed_at) - unix_micros(fetched_at) > {LATE_AFTER_SECONDS * MICROS_PER_SECOND}",
    }
    return (
        _union_endpoints(responses)
        .select("*", validate_json_object(BODY_IF_SUCCEEDED).alias("object"))
        .groupBy(
            "endpoint",
            "response_id",
            *named_exprs(day=utc_date_sql("fetched_at"), **checks),
        )
        .agg(*named_exprs(deliveries="count(*)"))
        .groupBy("endpoint", "day")
        .agg(
            *named_exprs(deliveries="sum(deliveries)", replies="count(*)"),
            *named_exprs(**{check: f"count_if({check})" for check in checks}),
        )
    )


def aggregate_failure_slots(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate distinct failures per endpoint, game and time slot. Supports streaming.

    The slot length equals the gap that ends a burst, so all failures in a slot belong to the same burst.
    """
    failures = {
        endpoint: deduplicate_replies(
            df.filter(FAILED).select(
                "response_id", "game_id", "fetched_at", "http_status"
            )
        )
        for endpoint, df in responses.items()
    }
    return (
        _union_endpoints(failures)
        .groupBy(
            "endpoint",
            "game_id",
            *named_exprs(slot=period_index_sql("fetched_at", BURST_GAP_SECONDS)),
        )
        .agg(
            *named_exprs(
                first_at="min(fetched_at)",
                last_at="max(fetched_at)",
                failures="count(*)",
                throttled=f"count_if({THROTTLED})",
            )
        )
    )


def detect_failure_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize failures into bursts of two or more. A game's window has one row per slot, not per failure."""
    window_sql = "OVER (PARTITION BY endpoint, game_id ORDER BY slot)"
    gap_sql = f"unix_micros(first_at) - unix_micros(lag(last_at) {window_sql})"
    return (
        slots.selectExpr(
            "*",
            f"if({gap_sql} <= {BURST_GAP_SECONDS * MICROS_PER_SECOND}, NULL, first_at) AS opens",
        )
        .withColumn("first_at", F.expr(f"max(opens) {window_sql}"))
        .groupBy("endpoint", "game_id", "first_at")
        .agg(
            *named_exprs(
                last_at="max(last_at)",
                failures="sum(failures)",
                throttled="sum(throttled)",
            )
        )
        .filter("failures > 1")
    )

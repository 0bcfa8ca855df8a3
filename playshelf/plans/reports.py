"""Reports on libraries, games, genres and data quality."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions.predicates import NEVER_PLAYED
from playshelf.operators import (
    engagement,
    genres,
    history,
    library,
    quality,
    replies,
    status_lists,
)
from playshelf.sources.store import Store

ENDPOINTS = ("owned", "recent", "details", "player_count")

HOLDINGS_BY_FLAGS_SQL = """
    SELECT completed, broken, endless, selected,
           count(*) AS holdings,
           count(DISTINCT user_id) AS users,
           count(DISTINCT owned.game_id) AS games,
           sum(playtime_forever) AS minutes,
           count(cataloged.game_id) AS with_details
    FROM owned_games AS owned
    LEFT JOIN (SELECT DISTINCT game_id FROM game_details) AS cataloged
        ON owned.game_id IS NOT DISTINCT FROM cataloged.game_id
    GROUP BY completed, broken, endless, selected
"""

# Match trailing semicolons, even if comments follow. Quoted text and comments are captured so they are preserved.
_SQL_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_TRAILING_SEMICOLONS_RE = re.compile(
    rf"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|{_SQL_COMMENT_PATTERN})|;(?=(?:[\s;]|{_SQL_COMMENT_PATTERN})*\Z)""",
    re.DOTALL,
)


def sql_over_stored_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    statement: str = HOLDINGS_BY_FLAGS_SQL,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over ``owned_games`` and ``game_details``. The default aggregates owned games by status flags.

    ``values`` are bound to the statement's ``:name`` parameters. Both table names are CTEs scoped to this
    statement, so views with the same names in the caller's session are neither replaced nor read.
    """
    store = Store(spark, data_dir, store_dir)
    query = (
        _TRAILING_SEMICOLONS_RE.sub(r"\1", statement)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    return spark.sql(
        f"WITH owned_games AS (FROM {{library}}), game_details AS (FROM {{catalog}}) (\n{query}\n)",
        dict(values or {}),
        library=store.read("owned_games"),
        catalog=store.read("game_details"),
    )


def library_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each user's library: total, unplayed, unfinished, completed and recent games, and the least played."""
    return library.summarize_libraries(
        Store(spark, data_dir, store_dir).read("owned_games")
    )


def unfinished_with_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's unfinished games, enriched with catalog details where available."""
    store = Store(spark, data_dir, store_dir)
    unfinished_games = library.filter_unfinished(store.read("owned_games")).selectExpr(
        "user_id",
        "game_id",
        "name",
        "playtime_forever",
        f"{NEVER_PLAYED} AS never_played",
    )
    detail_exprs = (
        "name AS catalog_name",
        "genre",
        "is_free",
        "released",
        "metacritic_score",
        "short_description",
    )
    return library.with_details(
        unfinished_games, store.read("game_details"), *detail_exprs
    )


def unfinished_time_estimate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the time each user needs to complete their unfinished games, based on other users' completion times."""
    return engagement.estimate_time_to_finish(
        Store(spark, data_dir, store_dir).read("owned_games")
    )


def game_engagement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each game's playtime and how many owners started it, completed it or flagged it as broken or endless."""
    store = Store(spark, data_dir, store_dir)
    return engagement.compute_owner_engagement(
        store.read("owned_games"), store.read("game_details")
    )


def approx_playtime_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each game's median, 90th and 99th percentile playtime."""
    return engagement.estimate_playtime_quantiles(
        Store(spark, data_dir, store_dir).read("owned_games")
    )


def playtime_gains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute minutes played per game and day from the increase in cumulative playtime between refreshes."""
    return history.compute_daily_playtime(
        Store(spark, data_dir, store_dir).read("owned_responses")
    )


def player_count_trends(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each game's daily peak player count with its previous week, and rank the games within each day."""
    player_counts = replies.parse_player_counts(
        Store(spark, data_dir, store_dir).read("player_count_responses")
    )
    return engagement.compute_daily_trends(player_counts)


def approx_weekly_players(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each game's distinct recent players per day and rolling week.

    Overwrites ``daily_player_sketches``, which supports estimates for any date range without rereading the responses.
    """
    store = Store(spark, data_dir, store_dir)
    recent_games = replies.ingest_game_lists(
        store.read_distinct("recent_responses", "response_id")
    )
    sketches = engagement.build_daily_player_sketches(recent_games)
    return engagement.estimate_rolling_players(
        store.replace("daily_player_sketches", sketches)
    )


def genre_taste_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute owned, unplayed and completed game counts and share of playtime per user and genre."""
    store = Store(spark, data_dir, store_dir)
    return genres.build_taste_profiles(
        store.read("owned_games"), store.read("game_details")
    )


def approx_genre_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct owners, players and recent players per genre."""
    store = Store(spark, data_dir, store_dir)
    return genres.estimate_genre_reach(
        store.read("owned_games"), store.read("game_details")
    )


def genre_year_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate catalog and ownership totals by genre and release year. Subtotals count each game once."""
    store = Store(spark, data_dir, store_dir)
    return genres.compute_totals_by_year(
        store.read("game_details"), store.read("owned_games")
    )


def validate_stored_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count violations of each data quality rule that the recommenders rely on. Raises on a schema mismatch."""
    store = Store(spark, data_dir, store_dir)
    for table_name in ("owned_games", "game_details"):
        store.table(table_name).check_schema()
    return quality.count_rule_violations(
        *map(store.read, ("owned_games", "game_details", "dead_letters"))
    )


def audit_status_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit the manual status lists for duplicates, unowned games, games on multiple lists and unsynced flags."""
    store = Store(spark, data_dir, store_dir)
    return status_lists.audit_lists(
        status_lists.parse_status_lines(store.status_files()), store.read("owned_games")
    )


def fetch_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report failures, throttling, malformed bodies, duplicate deliveries and delays per endpoint and day."""
    store = Store(spark, data_dir, store_dir)
    return quality.compute_daily_health(
        {endpoint: store.read(f"{endpoint}_responses") for endpoint in ENDPOINTS}
    )

"""Game engagement metrics: owner playtime, recently active players and concurrent player counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.dates import utc_date_sql, utc_hour_sql
from playshelf.functions.predicates import COMPLETED, PLAYED, RESPONSE_SORT_KEY
from playshelf.functions.sketches import hll_sketch_sql
from playshelf.operators.catalog import deduplicate_games
from playshelf.operators.library import completed, filter_unfinished
from playshelf.operators.skew import exact_median, lookup_join, rank_within_groups
from playshelf.scratch import materialize

# A quantile's rank error is at most the number of players divided by this value.
QUANTILE_ACCURACY = 1_000


def compute_owner_engagement(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the owners who played, completed or flagged each owned game, and compute its players' median playtime."""
    counts = library.groupBy("game_id").agg(
        *named_exprs(
            owners="count(*)",
            players=f"count_if({PLAYED})",
            finishers=f"count_if({PLAYED} AND {COMPLETED})",
            marked_broken="count_if(broken = 1)",
            marked_endless="count_if(endless = 1)",
        )
    )
    return (
        counts.join(
            exact_median(library.filter(PLAYED), "game_id", "playtime_forever"),
            "game_id",
            "left",
        )
        .join(deduplicate_games(catalog, "name"), "game_id", "left")
        .selectExpr(
            "game_id",
            "name",
            "* EXCEPT (game_id, name, median)",
            "try_divide(finishers, players) AS finish_rate",
            "median AS median_minutes",
        )
    )


def _median_completion_times(library: DataFrame) -> DataFrame:
    return exact_median(
        completed(library).filter(PLAYED), "game_id", "playtime_forever"
    )


def estimate_time_to_finish(library: DataFrame) -> DataFrame:
    """Estimate each user's remaining minutes in unfinished games, based on each game's median completion time."""
    return (
        lookup_join(
            filter_unfinished(library),
            _median_completion_times(library),
            ["game_id"],
            "left",
        )
        .groupBy("user_id")
        .agg(
            *named_exprs(
                unfinished="count(*)",
                estimated="count(median)",
                minutes_left="sum(if(median < playtime_forever, 0, median - playtime_forever))",
            )
        )
    )


def suggest_statuses(library: DataFrame, min_votes: int = 3) -> DataFrame:
    """Suggest a status for unfinished games by majority vote among the users who flagged each game.

    'completed' is suggested only once the user's playtime reaches the game's median completion time.
    """
    flagged_by_game = library.filter("completed + broken + endless > 0").groupBy(
        "game_id"
    )
    vote_counts = flagged_by_game.agg(
        *named_exprs(
            marked="count(*)",
            as_broken="count_if(broken = 1)",
            as_endless="count_if(endless = 1)",
            as_completed=f"count_if({COMPLETED} AND {PLAYED})",
        )
    )
    when_clauses = " ".join(
        f"WHEN as_{status} >= {min_votes:d} AND 2 * as_{status} > marked "
        f"THEN array(struct('{status}' AS status, as_{status} AS supporters))"
        for status in ("broken", "endless", "completed")
    )
    majority_statuses = (
        vote_counts.selectExpr("game_id", f"inline(CASE {when_clauses} END)")
        .join(_median_completion_times(library), "game_id", "left")
        .withColumnRenamed("median", "typical_minutes")
    )
    unfinished_games = filter_unfinished(library).select(
        "user_id", "game_id", "name", "playtime_forever"
    )
    return lookup_join(unfinished_games, majority_statuses, ["game_id"]).filter(
        "status != 'completed' OR playtime_forever >= typical_minutes"
    )


def estimate_playtime_quantiles(library: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of playtime in minutes among each game's players."""
    quantiles_sql = f"approx_percentile(playtime_forever, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        library.filter(PLAYED)
        .groupBy("game_id")
        .agg(*named_exprs(players="count(*)", quantiles=quantiles_sql))
        .selectExpr(
            "game_id",
            "players",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def build_daily_player_sketches(play_events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of distinct ``users`` per game and UTC day."""
    grouped_by_day = play_events.groupBy(
        "game_id", *named_exprs(day=utc_date_sql("fetched_at"))
    )
    return grouped_by_day.agg(
        *named_exprs(sightings="count(*)", users=hll_sketch_sql("user_id"))
    )


def estimate_rolling_players(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct players per day and over the trailing ``window_days``, using only the daily sketches."""
    rolling_window = f"PARTITION BY game_id ORDER BY unix_date(day) RANGE BETWEEN {window_days - 1:d} PRECEDING AND CURRENT ROW"
    return sketches.selectExpr(
        "game_id",
        "day",
        "sightings",
        "hll_sketch_estimate(users) AS day_players",
        f"hll_sketch_estimate(hll_union_agg(users) OVER ({rolling_window})) AS week_players",
    )


def compute_daily_trends(player_counts: DataFrame) -> DataFrame:
    """Compare each game's peak player count per UTC day with the prior week's mean peak, and rank games by daily peak."""
    prior_week_window = "PARTITION BY game_id ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    daily_stats = materialize(
        player_counts.groupBy("game_id", *named_exprs(day=utc_date_sql("fetched_at")))
        .agg(
            *named_exprs(
                readings="count(*)",
                peak="max(player_count)",
                mean_players="avg(player_count)",
            )
        )
        .selectExpr("*", f"avg(peak) OVER ({prior_week_window}) AS baseline")
    )
    ranked = rank_within_groups(
        daily_stats, ["day"], [F.desc("peak"), F.asc("game_id")]
    )
    return ranked.selectExpr(
        *daily_stats.columns,
        "try_divide(peak, baseline) AS trend",
        "int(rank) AS day_rank",
    )


def compute_hourly_statistics(player_counts: DataFrame) -> DataFrame:
    """Return the minimum, maximum, mean and latest player count per game and UTC hour. Supports streaming."""
    return player_counts.groupBy(
        "game_id", *named_exprs(hour_start=utc_hour_sql("fetched_at"))
    ).agg(
        *named_exprs(
            readings="count(*)",
            low="min(player_count)",
            peak="max(player_count)",
            mean_players="avg(player_count)",
            last_players=f"max_by(player_count, {RESPONSE_SORT_KEY})",
        )
    )

"""Library filters and per-user summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.predicates import (
    COMPLETED,
    NEVER_PLAYED,
    RECENTLY_PLAYED,
    UNFINISHED,
)
from playshelf.operators.skew import lookup_join, rank_within_groups, hint_by_size
from playshelf.scratch import materialize_with_metrics

# Percentage of a user's games, ranked by playtime, used to represent their taste.
TOP_PLAYTIME_PERCENT = 2


def filter_unfinished(library: DataFrame) -> DataFrame:
    """Return games that are on none of the user's lists and are therefore eligible for recommendation."""
    return library.filter(UNFINISHED)


def completed(library: DataFrame) -> DataFrame:
    """Return completed games, excluding those also marked broken or endless."""
    return library.filter(COMPLETED)


def never_played(library: DataFrame) -> DataFrame:
    return library.filter(NEVER_PLAYED)


def filter_recently_played(library: DataFrame) -> DataFrame:
    return library.filter(RECENTLY_PLAYED)


def filter_top_playtime(
    library: DataFrame, percent: int = TOP_PLAYTIME_PERCENT
) -> DataFrame:
    """Return the top ``percent`` of each user's games by playtime, rounded down and regardless of flags."""
    playtimes = library.select("user_id", "game_id", "playtime_forever")
    # Most libraries are too small for any game to qualify, so filter them out before sorting.
    library_sizes = (
        library.groupBy("user_id")
        .agg(*named_exprs(games="count(*)"))
        .filter(f"games * {percent:d} >= 100")
    )
    eligible_users, metrics = materialize_with_metrics(
        library_sizes, users="count(*)", largest="coalesce(max(games), 0)"
    )
    playtimes = lookup_join(
        playtimes,
        hint_by_size(eligible_users, metrics["users"]),
        ["user_id"],
        "left_semi",
    )
    ranked = rank_within_groups(
        playtimes,
        ["user_id"],
        [F.desc("playtime_forever"), F.asc("game_id")],
        metrics["largest"],
    )
    return ranked.filter(f"rank * 100 <= group_size * {percent:d}").select(
        *playtimes.columns
    )


def with_details(games: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join the deduplicated catalog to add ``has_details`` and ``columns``, given as SQL expressions."""
    details = catalog.selectExpr("game_id", *columns).dropDuplicates(["game_id"])
    joined = lookup_join(
        games, details.selectExpr("true AS has_details", "*"), ["game_id"], "left"
    )
    return joined.withColumn("has_details", F.expr("has_details IS NOT NULL"))


def summarize_libraries(library: DataFrame) -> DataFrame:
    """Return each user's library size, total playtime, game counts by status and least-played unfinished game."""
    return library.groupBy("user_id").agg(
        *named_exprs(
            games="count(*)",
            minutes="sum(playtime_forever)",
            never_played=f"count_if({NEVER_PLAYED})",
            recently_played=f"count_if({RECENTLY_PLAYED})",
            unfinished=f"count_if({UNFINISHED})",
            completed=f"count_if({COMPLETED})",
            seed_quota=f"count(*) * {TOP_PLAYTIME_PERCENT} div 100",
            least_played_id=f"min(if({UNFINISHED}, struct(playtime_forever, game_id), NULL)).game_id",
        )
    )


def pick_unplayed(library: DataFrame, salt: str = "") -> DataFrame:
    """Pick one unfinished game per user: a random never-played game, falling back to the least played.

    The random order is a hash of the salt, user and game, so the result is deterministic across task
    retries. Change the salt to resample.
    """
    random_key = F.xxhash64(F.lit(str(salt)), "user_id", "game_id")
    sort_key_sql = f"struct(NOT {NEVER_PLAYED}, if({NEVER_PLAYED}, draw, playtime_forever), game_id)"
    return (
        filter_unfinished(library)
        .withColumn("draw", random_key)
        .groupBy("user_id")
        .agg(
            *named_exprs(
                unplayed=f"count_if({NEVER_PLAYED})",
                pick=f"min_by(struct(game_id, name, playtime_forever), {sort_key_sql})",
            )
        )
        .selectExpr(
            "user_id",
            "if(unplayed > 0, 'random', 'least_played') AS basis",
            "unplayed",
            "pick.*",
        )
    )


def compute_catalog_coverage(
    library: DataFrame, catalog: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count each user's total, unplayed and unfinished games, and how many are cataloged, dead-lettered or pending."""
    catalog_status = (
        catalog.selectExpr("game_id", "true AS cataloged")
        .unionByName(dead_letters.selectExpr("game_id", "false AS cataloged"))
        .groupBy("game_id")
        .agg(*named_exprs(cataloged="bool_or(cataloged)"))
    )
    return (
        lookup_join(library, catalog_status, ["game_id"], "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                games="count(*)",
                never_played=f"count_if({NEVER_PLAYED})",
                unfinished=f"count_if({UNFINISHED})",
                with_details="count_if(cataloged)",
                dead="count_if(NOT cataloged)",
                pending="count_if(cataloged IS NULL)",
            )
        )
    )

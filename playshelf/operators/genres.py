"""Library and catalog aggregations by genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.predicates import (
    COMPLETED,
    NEVER_PLAYED,
    PLAYED,
    RECENTLY_PLAYED,
)
from playshelf.functions.sketches import hll_sketch_sql
from playshelf.functions.text import parse_genres
from playshelf.operators.catalog import deduplicate_games, with_release_dates
from playshelf.operators.skew import lookup_join

NO_GENRE = "(none)"


def explode_library_by_genre(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each library row into one row per ``genre``, with the genre's zero-based ``position``."""
    genres = deduplicate_games(catalog, "genre").select(
        "game_id", parse_genres("genre").alias("genres")
    )
    return (
        lookup_join(library, genres, ["game_id"], "left")
        .selectExpr(
            "* EXCEPT (genres)", "posexplode_outer(genres) AS (position, genre)"
        )
        .fillna({"position": 0, "genre": NO_GENRE})
    )


def build_taste_profiles(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate game counts by status, minutes played and share of total playtime per user and genre."""
    # Every game has exactly one genre at position 0, so summing those rows avoids double counting.
    total_minutes_sql = (
        "sum(sum(if(position = 0, playtime_forever, 0))) OVER (PARTITION BY user_id)"
    )
    return (
        explode_library_by_genre(library, catalog)
        .groupBy("user_id", "genre")
        .agg(
            *named_exprs(
                games="count(*)",
                never_played=f"count_if({NEVER_PLAYED})",
                completed=f"count_if({COMPLETED})",
                minutes="sum(playtime_forever)",
                minutes_share=f"try_divide(sum(playtime_forever), {total_minutes_sql})",
            )
        )
    )


def compute_playtime_shares(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``minutes`` per user and played genre, with a ``share`` normalized to sum to 1 per user."""
    return (
        explode_library_by_genre(library, catalog)
        .groupBy("user_id", "genre")
        .agg(*named_exprs(minutes="sum(playtime_forever)"))
        .filter(f"minutes > 0 AND genre != '{NO_GENRE}'")
        .selectExpr("*", "minutes / sum(minutes) OVER (PARTITION BY user_id) AS share")
    )


def estimate_genre_reach(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count holdings and estimate distinct owners, players and recent players per genre."""

    def approx_user_count_sql(condition: str) -> str:
        return (
            f"hll_sketch_estimate({hll_sketch_sql(f'if({condition}, user_id, NULL)')})"
        )

    return (
        explode_library_by_genre(library, catalog)
        .groupBy("genre")
        .agg(
            *named_exprs(
                holdings="count(*)",
                owners=approx_user_count_sql("true"),
                players=approx_user_count_sql(PLAYED),
                recent_players=approx_user_count_sql(RECENTLY_PLAYED),
            )
        )
    )


def compute_totals_by_year(catalog: DataFrame, library: DataFrame) -> DataFrame:
    """Count games and holdings per genre and release year (0 if unknown), with subtotals under 'ALL' and -1.

    'ALL' is appended to each game's genres because a cube would count the game once per genre in that subtotal.
    """
    ownership = library.groupBy("game_id").agg(
        *named_exprs(owners="count(*)", unplayed=f"count_if({NEVER_PLAYED})")
    )
    return (
        with_release_dates(
            deduplicate_games(
                catalog, "genre", "released", "is_free", "metacritic_score"
            )
        )
        .join(ownership, "game_id", "left")
        .withColumn(
            "genre", F.explode(F.array_append(parse_genres("genre", NO_GENRE), "ALL"))
        )
        .selectExpr(
            "*", "explode(array(coalesce(year(release_date), 0), -1)) AS release_year"
        )
        .groupBy("genre", "release_year")
        .agg(
            *named_exprs(
                games="count(*)",
                free_games="count_if(is_free)",
                holdings="coalesce(sum(owners), 0)",
                never_played="coalesce(sum(unplayed), 0)",
                mean_critic_score="avg(metacritic_score)",
            )
        )
    )

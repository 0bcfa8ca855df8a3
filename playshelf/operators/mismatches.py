"""Reconcile the recently-played and owned-games responses from the same refresh."""

from pyspark.sql import DataFrame

from playshelf.functions.dates import MICROS_PER_SECOND, period_index_sql
from playshelf.functions.predicates import SUCCEEDED
from playshelf.operators.replies import deduplicate_replies, parse_game_lists
from playshelf.operators.skew import LookupTable, hint_shuffle

# Maximum delay between a refresh's recently-played request and its owned-games request.
REFRESH_WINDOW_SECONDS = 10

_FETCH_DAY = period_index_sql("fetched_at", 86_400)


def extract_playtimes(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per delivery of a non-empty response: its ``games``, their ``minutes`` and the fetch ``day``."""
    games_sql = "transform(games, g -> struct(g.appid AS game_id, coalesce(g.playtime_forever, 0) AS minutes))"
    game_lists = parse_game_lists(responses).filter("games IS NOT NULL")
    return game_lists.selectExpr(
        f"'{endpoint}' AS endpoint",
        "response_id",
        f"{_FETCH_DAY} AS day",
        f"{games_sql} AS games",
    )


def pair_replies(recent: DataFrame, owned: DataFrame) -> DataFrame:
    """Pair recent and owned responses from the same refresh, returning their ids and fetch days. Supports streaming.

    The join key is the user and a time bucket, so a frequently polled user's responses only match those close in time.
    """

    def bucket_by_fetch_time(responses: DataFrame, side: str) -> DataFrame:
        return deduplicate_replies(
            responses.filter(SUCCEEDED).select("response_id", "user_id", "fetched_at")
        ).selectExpr(
            "user_id",
            f"response_id AS {side}_response_id",
            f"unix_micros(fetched_at) AS {side}_at",
            f"{_FETCH_DAY} AS {side}_day",
            f"{period_index_sql('fetched_at', REFRESH_WINDOW_SECONDS)} AS slot",
        )

    recent_buckets = bucket_by_fetch_time(recent, "recent").selectExpr(
        "* EXCEPT (slot)", "explode(array(slot, slot + 1)) AS slot"
    )
    pairs = recent_buckets.join(
        bucket_by_fetch_time(owned, "owned"), ["user_id", "slot"]
    )
    return pairs.filter(
        f"owned_at - recent_at BETWEEN 0 AND {REFRESH_WINDOW_SECONDS * MICROS_PER_SECOND}"
    )


def find_playtime_mismatches(pairs: DataFrame, playtimes: DataFrame) -> DataFrame:
    """Return each pair's recent games that are missing from the owned response or differ in total playtime.

    ``playtimes`` is the ``extract_playtimes`` output for both endpoints. Only the days in ``pairs`` are read.
    """
    days = (
        pairs.selectExpr("explode(array(recent_day, owned_day)) AS day")
        .distinct()
        .collect()
    )
    playtimes = playtimes.filter(playtimes["day"].isin([row.day for row in days]))
    pair_keys = ["recent_response_id", "owned_response_id"]
    paired = pairs
    for side, key in zip(("recent", "owned"), pair_keys):
        games = playtimes.filter(f"endpoint = '{side}'").selectExpr(
            f"response_id AS {key}", f"games AS {side}_games"
        )
        matched_games = LookupTable(pairs.select(key).distinct(), [key]).attach(
            games, "left_semi"
        )
        paired = paired.join(hint_shuffle(matched_games.dropDuplicates([key])), key)
    owned = paired.selectExpr(
        *pair_keys, "inline(owned_games) AS (game_id, owned_minutes)"
    )
    return (
        paired.selectExpr(
            *pair_keys, "user_id", "inline(recent_games) AS (game_id, recent_minutes)"
        )
        .join(hint_shuffle(owned), [*pair_keys, "game_id"], "left")
        .filter("NOT recent_minutes <=> owned_minutes")
        .selectExpr(
            *pair_keys,
            "game_id",
            "user_id",
            "if(owned_minutes IS NULL, 'not_owned', 'playtime') AS problem",
            "recent_minutes",
            "owned_minutes",
        )
    )

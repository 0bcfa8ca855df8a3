"""Jobs that parse raw API responses and manually maintained status lists into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import history, replies
from playshelf.operators.catalog import parse_store_pages
from playshelf.operators.replies import IS_ANSWERED, ICON_BASE_URL
from playshelf.operators.status_lists import parse_status_lines
from playshelf.scratch import run_concurrently, materialize
from playshelf.sources.store import Store


def ingest_owned_games(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Return one row per game in each owned-games response, skipping failed and malformed responses."""
    store = Store(spark, data_dir, store_dir)
    return replies.ingest_game_lists(
        store.read_distinct("owned_responses", "response_id"), icon_base
    )


def ingest_recent_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one row per game in each recently-played response, skipping failed and malformed responses."""
    store = Store(spark, data_dir, store_dir)
    return replies.ingest_game_lists(
        store.read_distinct("recent_responses", "response_id")
    ).drop("icon_url")


def classify_details_responses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each store-page response as successful, permanently rejected or retryable, with the reason."""
    pages = parse_store_pages(
        Store(spark, data_dir, store_dir).read("details_responses")
    )
    return pages.select("response_id", "game_id", "outcome", "reason").distinct()


def ingest_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten each successful store-page response to the catalog schema."""
    pages = parse_store_pages(
        Store(spark, data_dir, store_dir).read_distinct(
            "details_responses", "response_id"
        )
    )
    return pages.filter("reason IS NULL").select("response_id", "game_id", "page.*")


def ingest_player_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one row per player-count response that contains a count."""
    return replies.parse_player_counts(
        Store(spark, data_dir, store_dir).read("player_count_responses")
    )


def read_status_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the users' status lists into one row per line, flagging lines without a valid game ID."""
    return parse_status_lines(Store(spark, data_dir, store_dir).status_files())


def recent_games_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the games each user played in the last two weeks, based on their latest successful response.

    Writes failed responses, with their status, to ``failed_recent_replies``.
    """
    store = Store(spark, data_dir, store_dir)
    game_lists = materialize(
        replies.prune_outdated_lists(
            replies.parse_game_lists(store.read("recent_responses")), IS_ANSWERED
        )
    )
    store.replace(
        "failed_recent_replies", game_lists.filter(f"NOT {IS_ANSWERED}").drop("games")
    )
    games = replies.explode_games(game_lists, "user_id", "fetched_at")
    return games.select(
        "user_id",
        "game_id",
        "name",
        "playtime_2weeks",
        "playtime_forever",
        "fetched_at",
    )


def probe_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive each game's latest raw store-page and player-count payloads, and report its name and count from them.

    Overwrites the JSON Lines tables ``details_archive`` and ``player_count_archive``.
    """
    store = Store(spark, data_dir, store_dir)

    def archive(endpoint: str) -> DataFrame:
        return store.replace(
            f"{endpoint}_archive",
            replies.get_latest_payloads(store.read(f"{endpoint}_responses")),
        )

    return replies.build_probe_report(
        *run_concurrently(
            spark, lambda: archive("details"), lambda: archive("player_count")
        )
    )


def library_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the validity periods of each owned game's name and playtime. Overwrites ``library_history``."""
    store = Store(spark, data_dir, store_dir)
    return store.replace(
        "library_history", history.build_validity_periods(store.read("owned_responses"))
    )

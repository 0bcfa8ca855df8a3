"""Jobs that maintain the catalog table, ``game_details``, and its ``dead_letters``."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.operators import catalog
from playshelf.operators.keys import KeySet
from playshelf.scratch import run_concurrently, materialize, materialize_with_metrics
from playshelf.sources.store import Store


def _read_games_to_backfill(
    store: Store, library: DataFrame, games: KeySet | None = None
) -> DataFrame:
    return catalog.find_games_to_backfill(
        library, store.read("game_details", games), store.read("dead_letters", games)
    )


def _compute_backfill_outcomes(
    store: Store, library: DataFrame, games: KeySet | None = None
) -> DataFrame:
    """Compute the outcome for each game that needs a backfill.

    Regardless of the backfill size, only these games' store pages are parsed, and almost no others are shuffled.
    """
    backfill_keys = KeySet(_read_games_to_backfill(store, library, games), "game_id")
    return catalog.plan_backfill(
        backfill_keys.table, store.read("details_responses", backfill_keys)
    )


def backfill_catalog(
    store: Store, library: DataFrame, games: KeySet | None = None
) -> DataFrame:
    """Append the games in ``library`` that need a backfill to the catalog or dead letters, and return their outcomes.

    For a small subset of the library, pass its keys as ``games`` to avoid a full catalog scan.
    Appended games no longer need a backfill, so a restart processes only the remaining games.
    """
    outcomes, metrics = materialize_with_metrics(
        _compute_backfill_outcomes(store, library, games),
        added="count_if(outcome = 'added')",
        dead="count_if(outcome = 'dead')",
    )
    append_tasks = {
        "added": lambda: store.table("game_details").append(
            catalog.to_catalog_rows(outcomes)
        ),
        "dead": lambda: store.table("dead_letters").append(
            catalog.get_dead_letter_games(outcomes)
        ),
    }
    run_concurrently(
        store.spark,
        *(task for outcome, task in append_tasks.items() if metrics[outcome])
    )
    return outcomes


def backfill_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill details for owned games missing from the catalog, and dead-letter those whose page was rejected.

    Returns each backfill candidate with an outcome of 'added', 'dead' or 'pending'.
    """
    store = Store(spark, data_dir, store_dir)
    return backfill_catalog(store, store.read("owned_games")).select(
        "game_id",
        "outcome",
        "response_id",
        "page.name",
        "page.genre",
        "page.is_free",
        "page.detailed_description",
    )


def missing_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all owned games missing from the catalog, with their owners and whether they were dead-lettered."""
    store = Store(spark, data_dir, store_dir)
    missing_games = catalog.find_missing_details(
        store.read("owned_games"), store.read("game_details")
    )
    dead_letters = (
        store.read("dead_letters").distinct().selectExpr("game_id", "true AS given_up")
    )
    return missing_games.join(dead_letters, "game_id", "left").fillna(
        False, ["given_up"]
    )


def pending_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``pending_details``, the fetch queue, with owned games that have neither details nor a dead letter."""
    store = Store(spark, data_dir, store_dir)
    return store.replace(
        "pending_details", _read_games_to_backfill(store, store.read("owned_games"))
    )


def record_dead_letters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append newly rejected games to the ``dead_letters`` CSV table, preserving all existing entries.

    Returns each dead-lettered game with its entry count and whether this run added it.
    """
    store = Store(spark, data_dir, store_dir)
    dead_letters = store.table("dead_letters")
    if not dead_letters.has_snapshot() and not dead_letters.read().isEmpty():
        dead_letters.compact()
    outcomes = _compute_backfill_outcomes(store, store.read("owned_games"))
    rejected, metrics = materialize_with_metrics(
        catalog.get_dead_letter_games(outcomes), games="count(*)"
    )
    if metrics["games"]:
        dead_letters.append(rejected)
    entry_counts = (
        dead_letters.read().groupBy("game_id").agg(*named_exprs(entries="count(*)"))
    )
    return entry_counts.join(
        rejected.selectExpr("game_id", "true AS is_new"), "game_id", "left"
    ).fillna(False, ["is_new"])


def recover_dead_letters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove dead letters that now have details or a successful response, and deduplicate the rest."""
    store = Store(spark, data_dir, store_dir)
    tables = map(
        store.read, ("dead_letters", "game_details", "details_responses", "owned_games")
    )
    review = materialize(catalog.review_dead_letters(*tables))
    store.replace("dead_letters", review.filter("verdict = 'dead'"))
    return review


def merge_catalog_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each game's latest valid store page into ``game_details``, and report which columns changed."""
    store = Store(spark, data_dir, store_dir)
    merged = catalog.upsert_store_pages(
        store.read("game_details"), store.read("details_responses")
    )
    merged = store.replace("game_details", merged, "action", "changed_columns")
    return merged.select(
        "game_id", "action", "changed_columns", "name", "genre", "metacritic_score"
    )


def parse_release_dates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each game's free-text release date into a date and its precision."""
    games = catalog.deduplicate_games(
        Store(spark, data_dir, store_dir).read("game_details"), "released"
    )
    return catalog.with_release_dates(games)

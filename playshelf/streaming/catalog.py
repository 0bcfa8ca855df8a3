"""Streaming job that backfills the catalog from incoming store pages."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.operators import catalog
from playshelf.operators.keys import KeySet
from playshelf.operators.replies import deduplicate_replies
from playshelf.scratch import run_concurrently
from playshelf.sources.store import Store
from playshelf.streaming.runner import Stream


def stream_details_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Route incoming store pages for games pending backfill to ``game_details`` or ``dead_letters``.

    A successful page deletes any dead letter this stream wrote for the game, and newer pages replace older ones.
    Returns ``backfill_progress``: the current outcome for each pending game that has received a response.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "details_backfill")
    initial_dfs = map(stream.table_at_start, ("game_details", "dead_letters"))
    pending_keys = KeySet(
        catalog.find_games_to_backfill(store.read("owned_games"), *initial_dfs),
        "game_id",
    )

    def write_batch(games_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: store.table("game_details").upsert(
                catalog.to_catalog_rows(games_df)
            ),
            lambda: store.table("dead_letters").upsert(
                catalog.get_dead_letter_games(games_df), clear=games_df
            ),
            lambda: store.table("backfill_progress").upsert(
                games_df.select("*", "page.name", "page.genre")
            ),
        )

    responses_df = store.stream("details_responses", only=pending_keys)
    # Duplicate pages don't affect the outcome, so deduplicate only the IDs, which are used to count responses.
    ids_df = deduplicate_replies(responses_df.select("response_id", "game_id"))
    combined_df = catalog.parse_store_pages(responses_df).unionByName(
        ids_df, allowMissingColumns=True
    )
    stream.run(
        catalog.resolve_game_outcomes(
            combined_df, *named_exprs(replies="count_if(outcome IS NULL)")
        ),
        write_batch,
    )
    return store.read("backfill_progress")

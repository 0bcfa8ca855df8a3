"""Streaming jobs that update the stored library and the recommendations derived from it.

Each batch's users are looked up in a copy of the library that is clustered by user and built once per snapshot.
"""

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.functions.predicates import RESPONSE_SORT_KEY
from playshelf.operators import replies
from playshelf.operators.edits import LIBRARY_EDITABLE_CELLS
from playshelf.operators.keys import KeySet
from playshelf.operators.library import filter_unfinished
from playshelf.operators.matching import Matching
from playshelf.operators.recommend import LIST_LENGTH, select_top_scored
from playshelf.operators.replies import ICON_BASE_URL
from playshelf.operators.seeds import BY_RECENT, explode_strategies, select_seeds
from playshelf.operators.status_lists import with_status_flags, parse_status_lines
from playshelf.plans.texts import load_game_texts
from playshelf.schemas import LIBRARY_KEY
from playshelf.scratch import run_concurrently
from playshelf.sources.store import Store
from playshelf.sources.table import Table
from playshelf.streaming.runner import Stream


def _read_library_for_batch_users(library: Table, batch_df: DataFrame) -> DataFrame:
    library.cluster()
    return library.read(missing_ok=True, only=KeySet(batch_df, "user_id"))


def stream_library_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Upsert incoming owned-games responses into ``owned_games`` without deleting rows, and return the table.

    A game's name and playtimes come from the latest response that lists it. Its stored icon is preserved,
    falling back to the icon from the earliest such response.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "library_upsert")
    library = store.table("owned_games")
    start_version = stream.version_at_start("owned_games")
    run_concurrently(
        spark,
        lambda: library.cluster(start_version),
        store.table("status_files").cluster,
    )

    def write_batch(games_df: DataFrame) -> None:
        user_keys = KeySet(games_df, "user_id")
        status_lines_df = parse_status_lines(store.status_files(user_keys))
        existing_df = library.read(missing_ok=True, as_of=start_version, only=user_keys)
        icons_df = existing_df.selectExpr(*LIBRARY_KEY, "icon_url AS stored_icon")
        merged_df = games_df.join(icons_df, list(LIBRARY_KEY), "left").selectExpr(
            *LIBRARY_KEY, "newest.*", "coalesce(stored_icon, first_icon) AS icon_url"
        )
        library.upsert(with_status_flags(merged_df, status_lines_df))

    game_lists_df = replies.parse_game_lists(store.stream("owned_responses"))
    exploded_df = replies.explode_games(
        game_lists_df, "user_id", "fetched_at", "response_id", icon_base=icon_base
    )
    state_df = exploded_df.groupBy(*LIBRARY_KEY).agg(
        *named_exprs(
            newest=f"max_by(struct(name, playtime_2weeks, playtime_forever), {RESPONSE_SORT_KEY})",
            first_icon=f"min_by(icon_url, {RESPONSE_SORT_KEY})",
        )
    )
    stream.run(state_df, write_batch)
    return store.table("owned_games").read(missing_ok=True)


def stream_cell_edits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply incoming cell edits to ``owned_games`` and return the edited rows. Late edits never override newer ones."""
    store = Store(spark, data_dir, store_dir)
    library = store.table("owned_games")
    edited_keys = store.table("edited_keys")

    def write_batch(edits_df: DataFrame) -> None:
        existing_df = _read_library_for_batch_users(library, edits_df)
        edited_keys.upsert(
            library.upsert(
                LIBRARY_EDITABLE_CELLS.apply_changes(
                    existing_df, edits_df, changed_only=True
                )
            )
        )

    Stream(store, "cell_edits").run(
        LIBRARY_EDITABLE_CELLS.latest(
            LIBRARY_EDITABLE_CELLS.valid(store.stream("cell_edits"))
        ),
        write_batch,
    )
    return library.read().join(edited_keys.read(), list(LIBRARY_KEY), "left_semi")


def stream_recent_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute a user's ``recent_recommendations`` when a recently-played response arrives, and return the table.

    Seeds come from the user's latest successful response. A response with no games clears their recommendations.
    """
    store = Store(spark, data_dir, store_dir)
    recommendations = store.table("recent_recommendations")
    library = store.table("owned_games")
    texts = load_game_texts(store)

    def write_batch(latest_df: DataFrame) -> None:
        seeds_df = select_seeds(
            replies.explode_games(latest_df, "user_id"), [BY_RECENT]
        )
        candidates_df = filter_unfinished(
            _read_library_for_batch_users(library, seeds_df)
        )
        matching = Matching(
            seeds_df, explode_strategies(candidates_df, [BY_RECENT]), texts, [BY_RECENT]
        )
        recommendations.upsert(
            select_top_scored(matching.scores(best=LIST_LENGTH)), clear=latest_df
        )

    game_lists_df = replies.parse_game_lists(store.stream("recent_responses"))
    Stream(store, "recent_recommendations").run(
        replies.get_latest_recent_lists(game_lists_df), write_batch
    )
    return recommendations.read()

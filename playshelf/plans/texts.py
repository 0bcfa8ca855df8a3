"""Text processing jobs over catalog descriptions, independent of user data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import similar_games, terms
from playshelf.operators.catalog import deduplicate_games
from playshelf.operators.keys import KeySet
from playshelf.operators.matching import GameTexts
from playshelf.operators.terms import DESCRIPTION_COLUMN
from playshelf.sources.derived import DerivedTable
from playshelf.sources.store import Store


def get_token_table(
    store: Store, text_column: str = DESCRIPTION_COLUMN
) -> DerivedTable:
    """Return the table of per-game ``tokens`` for a catalog column. Stop words are retained to suit any stop list."""
    tokenize = partial(terms.tokenize, column=text_column)
    folder = f"{store.store_dir}/game_tokens/{text_column}"
    return DerivedTable(
        store.table("game_details"),
        text_column,
        tokenize,
        {"tokens": "array<string>"},
        folder,
    )


def load_documents(
    store: Store,
    text_column: str = DESCRIPTION_COLUMN,
    stop_words: DataFrame | None = None,
    games: KeySet | None = None,
) -> DataFrame:
    """Load the tokens of a catalog column and remove ``stop_words``, which default to the stored list.

    Loading the full catalog updates the stored token table incrementally, tokenizing only new or changed texts.
    Loading a subset of ``games`` reuses the stored tokens but does not update them.
    """
    token_table = get_token_table(store, text_column)
    if games and token_table.table.version():
        tokens = token_table.current(games)
    elif games or store.is_trial:
        tokens = terms.tokenize(
            store.read_distinct("game_details", "game_id", games), text_column
        )
    else:
        token_table.update()
        tokens = token_table.read()
    return terms.remove_stop_words(
        tokens, store.stop_words() if stop_words is None else stop_words
    )


def load_game_texts(
    store: Store,
    text_column: str = DESCRIPTION_COLUMN,
    stop_words: DataFrame | None = None,
    games: KeySet | None = None,
) -> GameTexts:
    """Wrap ``load_documents`` in a ``GameTexts`` for scoring."""
    return GameTexts(
        store.spark, partial(load_documents, store, text_column, stop_words, games)
    )


def update_game_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    text_column: str = DESCRIPTION_COLUMN,
) -> DataFrame:
    """Tokenize new and changed catalog texts into ``game_tokens`` ahead of the next job that needs them.

    Returns the games that were 'added', 'changed' or 'removed', with their token counts in ``tokens``.
    """
    token_table = get_token_table(Store(spark, data_dir, store_dir), text_column)
    changes = token_table.update()
    token_counts = token_table.read(KeySet(changes, "game_id")).selectExpr(
        "game_id", "size(tokens) AS tokens"
    )
    return changes.join(token_counts, "game_id", "left")


def clean_descriptions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    text_column: str = DESCRIPTION_COLUMN,
) -> DataFrame:
    """Convert each game's HTML description to plain text."""
    return terms.html_to_text(
        Store(spark, data_dir, store_dir).read_distinct("game_details", "game_id"),
        text_column,
    )


def description_terms(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    text_column: str = DESCRIPTION_COLUMN,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Count the unigrams and bigrams in each game's description, excluding stop words."""
    return terms.count_terms(
        load_documents(Store(spark, data_dir, store_dir), text_column, stop_words)
    )


def stop_word_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percent: int = 10,
) -> DataFrame:
    """Find candidate stop words: words whose document frequency is too high to distinguish games."""
    return terms.find_common_words(
        load_documents(Store(spark, data_dir, store_dir)), percent
    )


def approx_similar_games(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = 0.5,
    exact: bool = False,
) -> DataFrame:
    """Find up to ten nearest neighbors for each game by description similarity.

    Approximate search misses a few percent of them. ``exact`` finds all, but scales superlinearly with catalog size.
    """
    return similar_games.find_nearest_games(
        load_documents(Store(spark, data_dir, store_dir)), min_similarity, exact=exact
    )


def edition_families(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Group editions and re-releases by near-duplicate descriptions, identifying each family by its lowest game id."""
    store = Store(spark, data_dir, store_dir)
    return similar_games.find_game_families(
        deduplicate_games(store.read("game_details")),
        load_documents(store),
        min_similarity,
    )

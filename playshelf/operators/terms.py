"""Catalog text features, computed once per game and shared by all users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf import settings
from playshelf.functions import named_exprs, text
from playshelf.operators.catalog import deduplicate_games
from playshelf.operators.skew import lookup_join
from playshelf.scratch import materialize_with_metrics

DESCRIPTION_COLUMN = "detailed_description"


def _decode_html_entities(catalog: DataFrame, column: str) -> DataFrame:
    games = deduplicate_games(
        catalog.select("game_id", F.col(column).alias("html")), "html"
    )
    for strip_expr in text.strip_markup_exprs("html"):
        games = games.select("game_id", strip_expr)
    return games.select("game_id", text.decode_entities("html").alias("text"))


def html_to_text(catalog: DataFrame, column: str = DESCRIPTION_COLUMN) -> DataFrame:
    """Convert each game's HTML column to plain ``text``."""
    return _decode_html_entities(catalog, column).select(
        "game_id", text.collapse_whitespace("text").alias("text")
    )


def tokenize(catalog: DataFrame, column: str = DESCRIPTION_COLUMN) -> DataFrame:
    """Convert each game's HTML column to an array of lowercase ``tokens``."""
    return _decode_html_entities(catalog, column).select(
        "game_id", text.tokens_of("text").alias("tokens")
    )


def mask_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace each stop word in the documents with null.

    A stop word list of typical size is inlined in the query as a hash set. Larger lists fall back to a join.
    """
    # Only words that match the token pattern can equal a token, and those need no SQL escaping.
    valid_stop_words = stop_words.filter(
        rf"word RLIKE r'\A{text.TOKEN_PATTERN}\z'"
    ).select("word")
    inline_limit = settings.INLINE_STOP_WORDS.of(documents)
    stop_word_rows = valid_stop_words.take(inline_limit + 1)
    if len(stop_word_rows) <= inline_limit:
        in_list_sql = ", ".join(
            f"'{word}'" for word in sorted({"", *(row.word for row in stop_word_rows)})
        )
        return documents.selectExpr(
            "game_id",
            f"transform(tokens, t -> if(t IN ({in_list_sql}), NULL, t)) AS tokens",
        )

    exploded_tokens = documents.selectExpr(
        "game_id", "posexplode_outer(tokens) AS (position, word)"
    )
    return (
        lookup_join(
            exploded_tokens,
            valid_stop_words.distinct().selectExpr("word", "true AS stop"),
            ["word"],
            "left",
        )
        .groupBy("game_id")
        .agg(
            *named_exprs(
                tokens="sort_array(collect_list(struct(position, if(stop, NULL, word) AS word))).word"
            )
        )
    )


def remove_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words, preserving order and duplicates among the remaining tokens."""
    return mask_stop_words(documents, stop_words).selectExpr(
        "game_id", "array_compact(tokens) AS tokens"
    )


def build_game_documents(
    catalog: DataFrame, stop_words: DataFrame, column: str = DESCRIPTION_COLUMN
) -> DataFrame:
    """Return one row per game with the ``tokens`` used to build text features."""
    return remove_stop_words(tokenize(catalog, column), stop_words)


def count_terms(documents: DataFrame) -> DataFrame:
    """Compute unigram and bigram term frequencies per game. ``documents`` must have one row per game.

    Terms are sorted and counted within each row, so a task holds only one description's terms at a time.
    """
    run_ends_sql = "filter(transform(terms, (term, i) -> if(term = get(terms, i + 1), 0, i + 1)), stop -> stop > 0)"
    run_lengths_sql = "transform(ends, (stop, i) -> struct(terms[stop - 1], bigint(stop - coalesce(get(ends, i - 1), 0))))"
    return (
        documents.select(
            "game_id",
            F.sort_array(text.build_unigrams_and_bigrams("tokens")).alias("terms"),
        )
        .selectExpr("*", f"{run_ends_sql} AS ends")
        .selectExpr("game_id", f"inline({run_lengths_sql}) AS (term, tf)")
        .selectExpr("game_id", "term", "if(contains(term, ' '), 2, 1) AS words", "tf")
    )


def find_common_words(documents: DataFrame, percent: int = 10) -> DataFrame:
    """Return the words that occur in at least ``percent`` percent of the non-empty documents."""
    # Each non-empty document has exactly one word at position 0, so the same pass also counts those documents.
    word_counts, metrics = materialize_with_metrics(
        documents.selectExpr("game_id", "posexplode_outer(tokens) AS (position, word)")
        .groupBy("game_id", "word")
        .agg(*named_exprs(tf="count(*)", leads="count_if(position = 0)"))
        .groupBy("word")
        .agg(*named_exprs(games="count(*)", occurrences="sum(tf)", leads="sum(leads)")),
        games="coalesce(sum(leads), 0)",
    )
    return word_counts.filter(
        f"word IS NOT NULL AND games * 100 >= {metrics['games'] * percent:d}"
    ).selectExpr(
        "word",
        "games",
        "occurrences",
        f"try_divide(games, {metrics['games']}) AS share",
    )

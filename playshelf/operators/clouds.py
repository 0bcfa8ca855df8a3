"""Word cloud data: the most frequent terms in the descriptions of each taste profile's seed games."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.text import singularize_sql
from playshelf.operators.seeds import TASTE_KEY, aggregate_seed_texts
from playshelf.operators.skew import LookupTable, top_n

CLOUD_SIZE = 200

# Dunning's log-likelihood ratio above which a bigram counts as a collocation rather than a chance co-occurrence.
PHRASE_THRESHOLD = 30.0

_NUMBER_PATTERN = r"r'\A[0-9]+\z'"


def _aggregate_seed_words(
    seeds: DataFrame,
    documents: DataFrame,
    count: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Run ``aggregate_seed_texts`` on each seed's ordered ``words``, with numbers and null tokens replaced by ''."""
    text_sql = f"array_join(transform(tokens, word -> if(NOT word RLIKE {_NUMBER_PATTERN}, word, '')), ' ')"
    return aggregate_seed_texts(
        seeds,
        documents.selectExpr("game_id", f"{text_sql} AS text"),
        "octet_length(text)",
        lambda texts, is_colocated: count(
            texts.selectExpr(*TASTE_KEY, "split(text, ' ') AS words"), is_colocated
        ),
    )


def _count_word_stems(texts: DataFrame) -> DataFrame:
    """Count occurrences per taste profile and ``stem``. ``word`` is the singular if it occurs, else the plural."""
    return (
        texts.selectExpr(*TASTE_KEY, "explode_outer(words) AS word")
        .filter("word != ''")
        .selectExpr("*", f"{singularize_sql('word')} AS stem")
        .groupBy(*TASTE_KEY, "stem")
        .agg(*named_exprs(occurrences="count(*)", has_singular="bool_or(word = stem)"))
        .selectExpr(
            *TASTE_KEY,
            "stem",
            "if(has_singular, stem, concat(stem, 's')) AS word",
            "occurrences",
        )
    )


def _largest(term_counts: DataFrame, term_col: str, max_terms: int) -> DataFrame:
    order_by = f"occurrences DESC, {term_col}"
    max_occurrences = (
        f"first(occurrences) OVER (PARTITION BY user_id, strategy ORDER BY {order_by})"
    )
    return top_n(term_counts, TASTE_KEY, order_by, max_terms).selectExpr(
        "*", f"occurrences / {max_occurrences} AS weight"
    )


def compute_word_frequencies(
    seeds: DataFrame, documents: DataFrame, max_terms: int = CLOUD_SIZE
) -> DataFrame:
    """Return each taste profile's top words, weighted relative to the most frequent. Drops numbers and merges plurals."""
    top_words = _aggregate_seed_words(
        seeds,
        documents,
        lambda texts, _: _largest(_count_word_stems(texts), "word", max_terms),
    )
    return top_words.select(*TASTE_KEY, "rank", "word", "occurrences", "weight")


def compute_phrase_frequencies(
    seeds: DataFrame,
    documents: DataFrame,
    max_terms: int = CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return each taste profile's most frequent words and two-word phrases, ranked together.

    ``documents`` must have null in place of stop words, so that only words adjacent in the original text can form
    a phrase. A bigram is a phrase if it occurs more often than expected from its unigram counts, with a
    ``likelihood`` ratio above ``threshold``. Its occurrences are then subtracted from those unigram counts.
    """

    def get_top_terms(texts: DataFrame, is_colocated: bool) -> DataFrame:
        return _largest(
            _entries(_count_stems_and_bigrams(texts, is_colocated), threshold),
            "term",
            max_terms,
        )

    return _aggregate_seed_words(seeds, documents, get_top_terms).select(
        *TASTE_KEY, "rank", "term", "words", "occurrences", "weight", "likelihood"
    )


def _count_stems_and_bigrams(texts: DataFrame, is_colocated: bool) -> DataFrame:
    """Count stems and repeated (``head``, ``tail``) bigrams as ``together``, with the taste profile's ``total`` words.

    A unigram row has ``head = tail``, and its ``has_singular`` indicates whether the singular form occurs.
    """
    total_words = "sum(size(array_remove(words, '')))"
    if is_colocated:
        texts = texts.selectExpr(
            "*", f"{total_words} OVER (PARTITION BY {', '.join(TASTE_KEY)}) AS total"
        )
    else:
        texts = LookupTable(
            texts.groupBy(*TASTE_KEY).agg(*named_exprs(total=total_words)), TASTE_KEY
        ).attach(texts)
    return (
        texts.selectExpr(
            *TASTE_KEY,
            "total",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (one, other)",
        )
        .filter("one != ''")
        .selectExpr(
            "*",
            f"{singularize_sql('one')} AS head",
            f"{singularize_sql('other')} AS next",
        )
        .selectExpr("*", "explode(array(head, nullif(next, head))) AS tail")
        .filter("tail = head OR (tail IS NOT NULL AND other != '')")
        .groupBy(*TASTE_KEY, "total", "head", "tail")
        .agg(*named_exprs(together="count(*)", has_singular="bool_or(one = head)"))
        .filter("head = tail OR together > 1")
    )


def _entries(ngram_counts: DataFrame, threshold: float) -> DataFrame:
    """Return the significant collocations, and the unigram counts that remain after subtracting them.

    Bigrams look up their unigram counts with window functions. Unlike joins, these need no shuffle when each taste
    profile's rows are in a single partition.
    """

    def window_sql(stem_col: str, aggregate: str) -> str:
        return f"{aggregate} OVER (PARTITION BY {', '.join(TASTE_KEY)}, {stem_col})"

    for stem_col in ("head", "tail"):
        has_singular = window_sql(stem_col, "max(head = tail AND has_singular)")
        ngram_counts = ngram_counts.selectExpr(
            "*",
            f"{window_sql(stem_col, 'max(if(head = tail, together, 0))')} AS {stem_col}s",
            f"if({has_singular}, {stem_col}, concat({stem_col}, 's')) AS {stem_col}_word",
        )
    is_positively_associated = (
        "head != tail AND together / heads > try_divide(tails, total)"
    )
    phrase_occurrences = "sum(if(head = tail, 0, together))"
    return (
        ngram_counts.selectExpr(
            "*",
            f"if({is_positively_associated}, round({_log_likelihood_sql()}, 6), NULL) AS likelihood",
        )
        .filter(f"head = tail OR likelihood > {threshold:f}")
        .selectExpr("*", f"{window_sql('tail', phrase_occurrences)} AS in_tails")
        .selectExpr("*", f"{window_sql('head', phrase_occurrences)} AS in_heads")
        .selectExpr(
            *TASTE_KEY,
            "if(head = tail, head_word, concat(head_word, ' ', tail_word)) AS term",
            "if(head = tail, 1, 2) AS words",
            "if(head = tail, together - in_heads - in_tails, together) AS occurrences",
            "likelihood",
        )
        .filter("occurrences > 0")
    )


def _log_likelihood_sql() -> str:
    """Return SQL for the G-statistic of the 2x2 contingency table of a head word and a tail word."""

    def sum_xlogx(*counts: str) -> str:
        return " + ".join(
            f"if({count} > 0, ({count}) * ln({count}), 0)" for count in counts
        )

    cells = sum_xlogx(
        "together",
        "heads - together",
        "tails - together",
        "total - heads - tails + together",
    )
    marginals = sum_xlogx("heads", "total - heads", "tails", "total - tails")
    return f"2 * ({cells} - ({marginals}) + {sum_xlogx('total')})"

"""TF-IDF with one vocabulary per taste profile (user and strategy), implemented with plain DataFrames.

MLlib's vectorizers fit a single vocabulary, so the model here is a table of ``(user_id, strategy, term, idf)``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.predicates import UNFINISHED
from playshelf.functions.text import build_unigrams_and_bigrams
from playshelf.operators.seeds import (
    TASTE_KEY,
    Strategy,
    explode_strategies,
    aggregate_seed_texts,
    with_strategy_params,
)
from playshelf.operators.skew import LookupTable


def fit_tfidf(
    seeds: DataFrame, documents: DataFrame, strategies: Sequence[Strategy]
) -> DataFrame:
    """Fit each profile's vocabulary, with each term's document frequency among the seeds and smoothed ``idf``.

    Seeds without a document still count toward the total number of seeds.
    """
    terms = documents.select(
        "game_id",
        F.array_join(F.array_distinct(build_unigrams_and_bigrams("tokens")), ",").alias(
            "terms"
        ),
    )
    group_cols = [*TASTE_KEY, "seeds", "min_df", "max_df"]

    def compute_idf(seed_texts: DataFrame, _: bool) -> DataFrame:
        return (
            with_strategy_params(seed_texts, strategies)
            .filter("min_df <= max_df AND terms != ''")
            .selectExpr(*group_cols, "explode(split(terms, ',')) AS term")
            .groupBy(*group_cols, "term")
            .agg(*named_exprs(df="count(*)"))
            .filter("df >= min_df AND df <= max_df")
            .selectExpr(
                *TASTE_KEY, "term", "df", "ln((1 + seeds) / (1 + df)) + 1 AS idf"
            )
        )

    return aggregate_seed_texts(seeds, terms, "octet_length(terms)", compute_idf)


def assess_readiness(
    library: DataFrame,
    seeds: DataFrame,
    documents: DataFrame,
    strategies: Sequence[Strategy],
) -> DataFrame:
    """Return seed, candidate and vocabulary counts per user and strategy, with a readiness ``verdict``."""
    has_text_lookup = LookupTable(
        documents.selectExpr("game_id", "size(tokens) > 0 AS has_text"), ["game_id"]
    )
    candidate_counts = (
        has_text_lookup.attach(library, "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                candidates=f"count_if({UNFINISHED})",
                candidates_with_text=f"count_if({UNFINISHED} AND has_text)",
            )
        )
    )
    seed_counts = (
        has_text_lookup.attach(seeds, "left")
        .groupBy(*TASTE_KEY)
        .agg(*named_exprs(seeds="count(*)", seeds_with_text="count_if(has_text)"))
    )
    vocabulary_sizes = (
        fit_tfidf(seeds, documents, strategies)
        .groupBy(*TASTE_KEY)
        .agg(*named_exprs(vocabulary="count(*)"))
    )
    profiles = (
        explode_strategies(candidate_counts, strategies)
        .join(seed_counts, list(TASTE_KEY), "left")
        .join(vocabulary_sizes, list(TASTE_KEY), "left")
        .fillna(0, ["seeds", "seeds_with_text", "vocabulary"])
    )
    return with_strategy_params(profiles, strategies).selectExpr(
        *TASTE_KEY,
        "seeds",
        "seeds_with_text",
        "candidates",
        "candidates_with_text",
        "vocabulary",
        """CASE WHEN candidates = 0 THEN 'no_candidates' WHEN k = 0 THEN 'too_few_seeds'
                WHEN vocabulary = 0 THEN 'no_vocabulary' ELSE 'ready' END AS verdict""",
    )

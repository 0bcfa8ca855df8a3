"""Semantic recommendations: games are similar if their words occur in similar contexts, even with no words in common.

Word vectors come from latent semantic analysis (Deerwester et al., 1990). The leading singular vectors of the
catalog's TF-IDF matrix are computed by subspace iteration, with each matrix product expressed as a join and an
aggregation. The vectors stay in a DataFrame, so even rare words get one and the result is independent of partitioning.

Weights are co-located by game. Vectors of frequent words are broadcast and aggregated map-side, so vectors are
shuffled only for occurrences of rare words.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.kernels.linear import compute_partial_gram, multiply_vectors
from playshelf.learning import RANDOM_SEED
from playshelf.operators.catalog_vectors import catalog_weights
from playshelf.operators.library import completed, filter_unfinished
from playshelf.operators.repeated_joins import HotKeyJoin, StandingRows
from playshelf.operators.skew import (
    NARROW_ROW_BYTES,
    LookupTable,
    lookup_join,
    hint_shuffle,
    top_n,
)
from playshelf.scratch import materialize


def compute_tfidf_weights(documents: DataFrame) -> DataFrame:
    """Compute the TF-IDF matrix over all words in all descriptions."""
    return materialize(catalog_weights(documents, max_df_percent=100).drop("df"))


def fit(weights: DataFrame, dimensions: int = 32, iterations: int = 2) -> DataFrame:
    """Fit a ``vector`` for every ``word``, with each latent direction scaled by its singular value."""
    init_vector_sql = f"transform(sequence(1, {dimensions:d}), i -> xxhash64(game_id, i, {RANDOM_SEED}) / pow(2, 63)) AS vector"
    game_vectors = (
        weights.select("game_id").distinct().selectExpr("game_id", init_vector_sql)
    )
    weights_by_word = HotKeyJoin(weights, "word", _row_bytes(dimensions))
    with StandingRows(weights, "game_id") as weights_by_game:
        word_vectors = _compute_word_vectors(weights_by_game, game_vectors, dimensions)
        for _ in range(iterations):
            word_vectors = _compute_word_vectors(
                weights_by_game,
                _sum_weighted_vectors(
                    weights_by_word.join(word_vectors), "game_id", dimensions
                ),
                dimensions,
            )
    return word_vectors


def recommend(
    words: DataFrame,
    weights: DataFrame,
    library: DataFrame,
    dimensions: int = 32,
    n: int = 10,
) -> DataFrame:
    """Return each user's top ``n`` unfinished games by cosine similarity to the mean of their completed games.

    A game's vector is the weighted sum of its word vectors, so every game with at least one word is included.
    """
    weights_by_word = HotKeyJoin(weights, "word", _row_bytes(dimensions))
    game_vectors = materialize(
        _l2_normalize(
            _sum_weighted_vectors(weights_by_word.join(words), "game_id", dimensions),
            dimensions,
        )
    )
    library_by_game = HotKeyJoin(library, "game_id", _row_bytes(dimensions))
    sum_sql = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
    user_sums = (
        library_by_game.join(game_vectors, completed(library))
        .groupBy("user_id")
        .agg(*named_exprs(vector=f"array({sum_sql})"))
    )
    user_profiles = materialize(
        _l2_normalize(user_sums, dimensions).withColumnRenamed("vector", "taste")
    )
    scores = library_by_game.join(
        game_vectors,
        lookup_join(
            filter_unfinished(library), hint_shuffle(user_profiles), ["user_id"]
        ),
    ).selectExpr(
        "user_id",
        "game_id",
        f"round({_dot_product_sql('taste', 'vector', dimensions)}, 6) AS score",
    )
    return top_n(scores, ["user_id"], "score DESC, game_id", n).select(
        "user_id", "rank", "game_id", "score"
    )


def _row_bytes(dimensions: int) -> int:
    return NARROW_ROW_BYTES + 8 * dimensions


def _compute_word_vectors(
    weights: StandingRows, game_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Orthonormalize the game vectors and return their weighted sum for each word."""
    game_vectors = LookupTable(
        _orthonormalize(game_vectors, dimensions), ["game_id"], f"{8 * dimensions}"
    )
    return materialize(
        _sum_weighted_vectors(
            weights.join(game_vectors.table, game_vectors.is_small), "word", dimensions
        )
    )


def _sum_weighted_vectors(
    weighted_vectors: DataFrame, key: str, dimensions: int
) -> DataFrame:
    """Sum ``weight * vector`` grouped by ``key``, which is the word or game column."""
    sum_sql = ", ".join(f"sum(weight * vector[{i}])" for i in range(dimensions))
    return weighted_vectors.groupBy(key).agg(*named_exprs(vector=f"array({sum_sql})"))


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return the nearest matrix with orthonormal columns. Directions outside the row space stay zero."""
    vectors = materialize(vectors)
    gram = np.zeros(dimensions**2)
    partial_grams = vectors.select("vector").mapInArrow(
        partial(compute_partial_gram, width=dimensions), "cell bigint, value double"
    )
    for cell, value in partial_grams.groupBy("cell").sum("value").collect():
        gram[cell] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    is_nonzero = eigenvalues > 1e-13 * eigenvalues[-1]
    inv_sqrt_gram = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )
    return vectors.mapInArrow(
        partial(multiply_vectors, square=inv_sqrt_gram), vectors.schema
    )


def _dot_product_sql(left: str, right: str, dimensions: int) -> str:
    return " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dimensions))


def _l2_normalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Scale each ``vector`` to unit L2 norm. Zero vectors are left unchanged."""
    with_norm = vectors.selectExpr(
        "*",
        f"explode(array(sqrt({_dot_product_sql('vector', 'vector', dimensions)}))) AS norm",
    )
    return with_norm.selectExpr(
        vectors.columns[0],
        "transform(vector, x -> if(norm > 0, x / norm, 0)) AS vector",
    )

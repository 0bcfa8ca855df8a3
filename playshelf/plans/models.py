"""Jobs that train a model, save it, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.functions.predicates import PLAYED
from playshelf.learning import (
    clustering,
    completion,
    genres,
    held_out,
    preferences,
    topics,
    word_vectors,
)
from playshelf.operators.catalog_vectors import catalog_weights
from playshelf.operators.genres import compute_playtime_shares
from playshelf.plans.texts import load_documents
from playshelf.schemas import LIBRARY_KEY
from playshelf.scratch import run_concurrently, materialize
from playshelf.sources.store import Store


def learn_play_preferences(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    blocks: int = preferences.NUM_BLOCKS,
) -> DataFrame:
    """Train an ALS model on all users' playtime and recommend ten more games per user.

    Overwrites ``user_factors`` and ``game_factors``, and writes holdout metrics to ``preference_quality``.
    ``blocks`` is the number of user and item blocks, each of which should hold at most a few million IDs. It also
    affects random initialization, so it is an explicit parameter and is never derived from the session or the data.
    """
    store = Store(spark, data_dir, store_dir)
    library = store.read("owned_games")
    is_held_out = held_out(*LIBRARY_KEY)
    train_df = library.filter(f"{PLAYED} AND NOT {is_held_out}")
    user_factors, game_factors = preferences.train_als_factors(train_df, blocks=blocks)
    saved_factors = run_concurrently(
        spark,
        lambda: store.replace("user_factors", user_factors),
        lambda: store.replace("game_factors", game_factors),
    )
    recs = materialize(preferences.recommend_top_n(*saved_factors, train_df))
    hits = preferences.count_holdout_hits(
        recs, library.filter(f"{PLAYED} AND {is_held_out}")
    )
    store.replace("preference_quality", hits)
    owned = library.selectExpr(*LIBRARY_KEY, "true AS owned")
    return (
        recs.join(owned, list(LIBRARY_KEY), "left")
        .select(*recs.columns, "owned")
        .fillna(False)
    )


def learn_completion_odds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a user completes each game they have started.

    Saves ``completion_model`` and writes holdout metrics to ``completion_quality``.
    """
    store = Store(spark, data_dir, store_dir)
    examples = materialize(
        completion.build_training_examples(
            store.read("owned_games"), store.read("game_details")
        )
    )
    model = completion.fit(examples)
    predictions = completion.predict(model, examples)
    run_concurrently(
        spark,
        lambda: store.save_model("completion_model", model),
        lambda: store.replace(
            "completion_quality", completion.evaluate_holdout(predictions)
        ),
    )
    return predictions


def learn_genres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict each game's primary genre from its description, including games whose store page lists no genre.

    Saves ``genre_model`` and writes holdout metrics to ``genre_quality``.
    """
    store = Store(spark, data_dir, store_dir)
    games = materialize(
        genres.build_labeled_games(store.read("game_details"), load_documents(store))
    )
    model = genres.fit(games)
    predictions = genres.predict(model, games)
    run_concurrently(
        spark,
        lambda: store.save_model("genre_model", model),
        lambda: store.replace(
            "genre_quality", genres.compute_holdout_accuracy(predictions)
        ),
    )
    return predictions


def build_description_vectors(store: Store) -> DataFrame:
    """Build the catalog's TF-IDF vectors in the schema that ``learning.clustering`` expects."""
    return catalog_weights(load_documents(store)).selectExpr(
        "game_id AS id", "word AS feature", "weight"
    )


def cluster_games(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shelves: int = 20,
) -> DataFrame:
    """Group the catalog's games into ``shelves`` clusters by description similarity.

    Overwrites ``shelf_centers``, the centroids that ``learning.clustering.assign_clusters`` uses to assign new games.
    """
    store = Store(spark, data_dir, store_dir)
    assignments, centroids = clustering.cluster(
        build_description_vectors(store), shelves, 0.93, rough_distance="cosine"
    )
    store.replace("shelf_centers", centroids)
    return assignments.withColumnRenamed("id", "game_id")


def segment_players(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    segments: int = 8,
) -> DataFrame:
    """Cluster users by their share of playtime per genre, and return each user's segment and top genre."""
    store = Store(spark, data_dir, store_dir)
    shares = materialize(
        compute_playtime_shares(store.read("owned_games"), store.read("game_details"))
    )
    vectors = shares.selectExpr("user_id AS id", "genre AS feature", "share AS weight")
    assignments, _ = clustering.cluster(vectors, segments, settled_share=0.97)
    top_genres = shares.groupBy("user_id").agg(
        *named_exprs(top_genre="min_by(genre, struct(-minutes, genre))")
    )
    return top_genres.join(
        assignments.toDF("user_id", "segment_id", "segment_size"), "user_id"
    )


def description_topics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    topic_count: int = 16,
    blocks: int = topics.BLOCKS,
) -> DataFrame:
    """Fit a topic model on all descriptions, and return the topic distribution of each 'game' and 'user' library.

    Each distribution sums to 1. Saves ``topic_model``. Training uses ``blocks`` partitions, one task each, or more
    for a large catalog. The partition count also affects the random seeding of the fit.
    """
    store = Store(spark, data_dir, store_dir)
    documents = materialize(load_documents(store))
    model = topics.fit(documents, topic_count, blocks=blocks)
    topic_shares, _ = run_concurrently(
        spark,
        lambda: topics.compute_topic_shares(
            model, documents, store.read("owned_games")
        ),
        lambda: store.save_model("topic_model", model),
    )
    return topic_shares


def recommend_by_word_vectors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recommend ten unfinished games per user by embedding similarity to their completed games.

    Overwrites ``word_vectors``.
    """
    store = Store(spark, data_dir, store_dir)
    weights = word_vectors.compute_tfidf_weights(load_documents(store))
    embeddings = store.replace("word_vectors", word_vectors.fit(weights))
    return word_vectors.recommend(embeddings, weights, store.read("owned_games"))

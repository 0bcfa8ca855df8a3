"""Topic modeling of game descriptions with latent Dirichlet allocation (LDA)."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.learning import RANDOM_SEED
from playshelf.operators.skew import LookupTable

# Every word is hashed into one of this many features. The model size is this times the number of topics.
NUM_HASH_FEATURES = 2**15

WORDS_PER_THEME = 5

# LDA draws random numbers per partition, so the partition count must not depend on the session config.
BLOCKS = 8

# Games per partition for large catalogs. Each partition adds a model-sized matrix to every iteration.
BLOCK_GAMES = 100_000


def fit(
    documents: DataFrame, topics: int, passes: int = 15, blocks: int = BLOCKS
) -> PipelineModel | None:
    """Fit full-batch LDA, mapping ``tokens`` to a topic distribution ``mix``. Return None if there are no tokens."""
    non_empty_docs = documents.filter("size(tokens) > 0")
    num_games = non_empty_docs.count()
    if not num_games:
        return None
    blocks = max(blocks, math.ceil(num_games / BLOCK_GAMES))
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    lda = LDA(
        k=topics,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=0.01,
        topicConcentration=0.01,
        topicDistributionCol="mix",
        seed=RANDOM_SEED,
    )
    partitioned_docs = non_empty_docs.repartition(
        blocks, "game_id"
    ).sortWithinPartitions("game_id")
    return PipelineModel([hashing_tf, lda.fit(hashing_tf.transform(partitioned_docs))])


def compute_topic_shares(
    model: PipelineModel | None, documents: DataFrame, library: DataFrame
) -> DataFrame:
    """Return the ``share`` of each ``topic`` for every 'game' and 'user', with the topic's top words as ``theme``.

    Every game with at least one token has a topic distribution. A user's distribution is the mean over the user's
    games that have one.
    """
    if model is None:
        return documents.limit(0).select(
            *named_exprs(subject="''", id="game_id", topic="0", theme="''", share="0D")
        )
    topic_labels = _describe_topics(model, documents)
    distributions = model.transform(documents).select(
        "game_id", vector_to_array("mix").alias("mix")
    )
    games = LookupTable(distributions, ["game_id"], f"{8 * len(topic_labels)}")
    means_sql = ", ".join(f"avg(mix[{topic}])" for topic in range(len(topic_labels)))
    users = (
        games.attach(library)
        .filter("mix[0] > 0")
        .groupBy("user_id")
        .agg(*named_exprs(mix=f"array({means_sql})"))
    )
    return (
        games.table.filter("mix[0] > 0")
        .selectExpr("'game' AS subject", "game_id AS id", "mix")
        .unionByName(users.selectExpr("'user' AS subject", "user_id AS id", "mix"))
        .selectExpr("subject", "id", "posexplode(mix) AS (topic, share)")
        .select(
            "subject",
            "id",
            "topic",
            F.get(F.lit(topic_labels), "topic").alias("theme"),
            "share",
        )
    )


def _describe_topics(model: PipelineModel, documents: DataFrame) -> list[str]:
    """Label each topic with its top-weighted features, mapping each hash index to its most frequent word."""
    hashing_tf, lda_model = model.stages
    top_indices = [
        topic.termIndices
        for topic in sorted(lda_model.describeTopics(WORDS_PER_THEME).collect())
    ]
    word_counts = (
        documents.selectExpr("explode(tokens) AS word").groupBy("word").count()
    )
    hashed = hashing_tf.transform(word_counts.selectExpr("*", "array(word) AS tokens"))
    index_to_word = (
        hashed.withColumn("index", F.unwrap_udt("features")["indices"][0])
        .filter(
            F.col("index").isin([index for indices in top_indices for index in indices])
        )
        .groupBy("index")
        .agg(*named_exprs(word="min_by(word, struct(-count, word))"))
    )
    index_to_word = dict(index_to_word.collect())
    return [
        ", ".join(index_to_word[index] for index in indices if index in index_to_word)
        for indices in top_indices
    ]

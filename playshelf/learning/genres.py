"""Naive Bayes classifier that predicts a game's primary genre from its description."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.text import parse_genres
from playshelf.learning import held_out
from playshelf.operators.catalog import deduplicate_games

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**14


def build_labeled_games(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each game that has tokens, with its first genre as ``label`` (null if none) and a ``held_out`` flag."""
    labels = deduplicate_games(catalog, "genre").select(
        "game_id", F.get(parse_genres("genre"), 0).alias("label")
    )
    non_empty_docs = documents.selectExpr(
        "game_id", "explode(array(tokens)) AS tokens"
    ).filter("size(tokens) > 0")
    return non_empty_docs.join(labels, "game_id", "left").selectExpr(
        "*", f"{held_out('game_id')} AS held_out"
    )


def fit(games: DataFrame) -> PipelineModel | None:
    """Fit a pipeline that maps ``tokens`` to ``predicted``. Return None if there are no labeled training games."""
    training = games.filter("label IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return None
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class", smoothing=0.3),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training))


def predict(model: PipelineModel | None, games: DataFrame) -> DataFrame:
    """Return each game with its ``predicted`` genre, which is null if there is no model."""
    predictions = (
        model.transform(games)
        if model
        else games.selectExpr("*", "string(NULL) AS predicted")
    )
    return predictions.select("game_id", "label", "held_out", "predicted")


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labeled held-out ``games`` and the prediction ``accuracy`` on them."""
    holdout = predictions.filter("held_out AND label IS NOT NULL")
    return holdout.select(
        *named_exprs(games="count(*)", accuracy="avg(int(label <=> predicted))")
    )

"""Default stop words for deployments that don't provide their own."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Boilerplate words common to most store descriptions. To exclude your platform's name, add it to a custom list.
STORE_PAGE_STOP_WORDS = """
    app battle com experience feature featuring game gameplay games including like mode new
    play player players playing s store total unique weapon world
""".split()


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words and the store page stop words in a ``word`` column."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *STORE_PAGE_STOP_WORDS]
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(words)).alias("word"))

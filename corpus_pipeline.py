"""From raw documents to training sequences: filter, deduplicate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, regardless of their names.

In every stage, rows with a null ``doc_id`` are dropped, null text is treated as empty, a null language or source
forms its own group, texts are not truncated, and empty input produces empty output. Each stage documents how it
handles ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playshelf.llm.documents import filter_by_doc_ids
from playshelf.llm.near_duplicates import drop_near_duplicates
from playshelf.llm.queries import (
    evaluate_quality,
    pack_for_training,
    table,
    train_toxicity_filter,
)
from playshelf.llm.repeats import apply_repeat_removal
from playshelf.scratch import write_scratch
from playshelf.session import build_session

# A repeated passage is removed if it reaches either threshold: 250 bytes, or 51 words of any length.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold. Duplicate rows are kept."""
    return train_toxicity_filter(docs, table(spark, sf_dir, "labels")).keep(docs)


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose perplexity exceeds their language's threshold. Ties and duplicate rows are kept."""
    return filter_by_doc_ids(
        docs, evaluate_quality(docs, table(spark, sf_dir, "labels")).filter("keep")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, including in duplicate rows, and drop documents left empty."""
    return apply_repeat_removal(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Return one row of token ids per segment."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("quality", filter_low_quality_documents),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new folder to write the packed pieces to")
    given = parser.parse_args()
    run(build_session(), given.data_dir).write.parquet(given.result)

"""Toxicity filtering with a convolutional classifier over full texts and per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import Batches, split_batches_by_bytes
from playshelf.llm.documents import CLEAN_TEXT_SQL, select_texts
from playshelf.llm.text_cnn import TextCNN
from playshelf.llm.words import alphanumeric_mask, hash_words
from playshelf.operators.skew import LookupTable

DEFAULT_THRESHOLD = 0.5

# Hold out one in eight labelled documents from training to calibrate the thresholds.
_IS_CALIBRATION_ROW = "pmod(xxhash64(doc_id, 'calibration'), 8) = 0"

_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the classifier on a sample of the labelled documents, selected by id hash.

    The sample is capped at ``max_documents`` full texts and ``max_bytes`` in total, and excludes texts larger
    than 1/64 of ``max_bytes``. Training runs for at most ``steps`` gradient steps. A language needs
    ``min_examples`` calibration documents per label to get its own threshold. The calibration set is not
    downsampled, and scoring never truncates a text.
    """

    max_documents: int = 20_000
    max_bytes: int = 48 * 2**20
    steps: int = 1000
    min_examples: int = 10
    seed: int = 0


class ToxicityFilter:
    """A classifier and per-language thresholds, trained on the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Other label values, including null, are ignored. A document with multiple labels is toxic if any of them is 1.
    With no labelled documents, nothing is rejected. Scores depend only on the text, whatever its length. Empty and
    null texts are scored too, and a null language is treated as a language of its own. Rows are classified
    independently, so duplicates are preserved; rows with a null ``doc_id`` are dropped. Extra columns never cause
    name collisions, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ):
        valid_labels = (
            labels.filter("CAST(toxic AS int) IN (0, 1)")
            .groupBy("doc_id")
            .agg(*named_exprs(toxic="max(int(toxic))"))
        )
        docs_with_size = select_texts(docs, "CAST(lang AS string) AS lang").selectExpr(
            "*", "octet_length(text) AS size"
        )
        labelled = LookupTable(valid_labels, ["doc_id"]).attach(docs_with_size)
        self.weights = _fit_weights(
            labelled.filter(f"NOT {_IS_CALIBRATION_ROW}"), training
        )
        self._score = _make_score_udf(self.weights)
        calibration = labelled.filter(_IS_CALIBRATION_ROW).select(
            "lang", "toxic", self.score()
        )
        self.thresholds = LookupTable(
            calibrate_thresholds(calibration, training.min_examples),
            ["lang"],
            "octet_length(lang)",
        )

    def score(self) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        return self._score(F.expr(CLEAN_TEXT_SQL)).alias("score")

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` (score >= threshold) for each row."""
        return self._judged(docs).drop("row")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all input columns."""
        return self._judged(docs).filter("NOT rejected").select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        scored = docs.filter("doc_id IS NOT NULL").select(
            *named_exprs(row="struct(*)", doc_id="doc_id", lang="CAST(lang AS string)"),
            self.score(),
        )
        threshold_sql = f"coalesce(threshold, {DEFAULT_THRESHOLD}D)"
        return self.thresholds.attach(scored, "left").selectExpr(
            *scored.columns,
            f"{threshold_sql} AS threshold",
            f"score >= {threshold_sql} AS rejected",
        )


def calibrate_thresholds(scored: DataFrame, min_examples: int) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that maximizes F1 for ``toxic``, in steps of 0.01.

    Ties are broken in favour of the threshold closest to the default.
    """
    histogram = scored.groupBy(
        "lang", "toxic", *named_exprs(grade="floor(score * 100)")
    ).count()
    candidates = (
        histogram.selectExpr("*", "explode(sequence(1, 99)) AS trial")
        .groupBy("lang", "trial")
        .agg(
            *named_exprs(
                positives="sum(count * toxic)",
                negatives="sum(count * (1 - toxic))",
                flagged="sum(if(grade >= trial, count, 0))",
                caught="sum(if(grade >= trial, count * toxic, 0))",
            )
        )
        .filter(f"least(positives, negatives) >= greatest({min_examples:d}, 1)")
    )
    ranking_sql = f"struct(caught / (flagged + positives), -abs(trial - {100 * DEFAULT_THRESHOLD}), trial)"
    return candidates.groupBy("lang").agg(
        *named_exprs(threshold=f"max_by(trial, {ranking_sql}) / 100")
    )


def _fit_weights(labelled: DataFrame, training: TrainingConfig) -> bytes:
    """Train on a size-bounded sample in a single task and return the serialized weights."""
    candidates = labelled.selectExpr(
        "*", f"xxhash64(doc_id, {training.seed:d}) AS draw"
    )
    candidates = candidates.filter(f"size <= {training.max_bytes // 64}")
    lowest_hashes = (
        candidates.select("draw", "size")
        .orderBy("draw", "size")
        .limit(training.max_documents + 1)
        .toArrow()
    )
    sample_size = min(
        training.max_documents,
        np.searchsorted(np.cumsum(lowest_hashes["size"]), training.max_bytes, "right"),
    )
    if sample_size < lowest_hashes.num_rows:
        candidates = candidates.filter(
            F.col("draw") < lowest_hashes["draw"][sample_size].as_py()
        )
    sample = (
        candidates.select("draw", "text", "toxic")
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    weight_rows = sample.mapInArrow(
        partial(_train_partition, training=training), "weights binary"
    ).collect()
    return (
        bytes(weight_rows[0].weights)
        if weight_rows
        else TextCNN(training.seed).to_bytes()
    )


def _train_partition(
    batches: Batches, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    model = TextCNN(training.seed)
    sequences = []
    labels = []
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        hashes, offsets = hash_words(batch["text"], alphanumeric_mask)
        sequences += np.split(hashes.astype(np.uint32), offsets[1:-1])
        labels += batch["toxic"].to_pylist()
    if sequences:
        model.fit(sequences, np.array(labels), training.steps)
        yield pa.record_batch({"weights": [model.to_bytes()]})


def _make_score_udf(weights: bytes):
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TextCNN.from_bytes(weights)
        for texts in text_arrays:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            )
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model.scores(*hash_words(b["text"], alphanumeric_mask))
                            for b in batches
                        ),
                    ]
                )
            )

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and scores every text twice.
    return F.arrow_udf(score, "double").asNondeterministic()

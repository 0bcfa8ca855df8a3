"""Importance resampling toward a target distribution (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. A bucket's log ratio (``gains``) compares its probability in
the target with that in the corpus. The log ratios fit in one small array, so weighting needs no join or shuffle.

Adding Gumbel noise to the weights and taking the top scores samples without replacement (Gumbel top-k). The cutoff
score is found without a global sort: a quantile sketch estimates a score range, exact counts confirm or widen it,
and only the rows in that range are sorted. The sampled documents are then ranked in a separate sort.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from playshelf.llm.documents import CLEAN_TEXT_SQL, filter_by_doc_ids, select_texts
from playshelf.llm.words import split_words
from playshelf.operators.skew import rank_across_partitions
from playshelf.scratch import run_concurrently, materialize_with_metrics

# Log ratios, weights and scores are fixed-point integers, in thousandths of a natural log unit.
SCALE = 1000

# Capped because bucket counts are collected to the driver and their log ratios are broadcast to every task.
MAX_BUCKETS = 2**22

_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features: all n-grams of ``shortest`` to ``longest`` words, space-joined and bucketed by CRC-32.

    Words are runs of lowercased ASCII letters, digits and non-ASCII characters.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Features need 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the buckets of all n-grams and each text's offset into them."""
        for length in range(self.shortest, self.longest + 1):
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            ngrams = words
            if length > 1:
                starts = concat_ranges(offsets[:-1], counts)
                ngrams = pc.binary_join_element_wise(
                    *(words.take(starts + shift) for shift in range(length)), b" "
                )
            ngrams = ngrams.dictionary_encode()
            checksums = np.fromiter(
                map(zlib.crc32, ngrams.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            yield (checksums % self.buckets)[
                ngrams.indices.to_numpy()
            ], lengths_to_offsets(counts)


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> np.ndarray:
    """Compute each bucket's log ratio, rounded down, from all ``text`` in both tables, with add-one smoothing."""

    def collect_counts(df: DataFrame) -> np.ndarray:
        count_fn = partial(_count_buckets, features=features)
        partial_counts = df.selectExpr(f"{CLEAN_TEXT_SQL} AS text").mapInArrow(
            count_fn, "bucket bigint, uses bigint"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(*named_exprs(uses="sum(uses)"))
            .toArrow()
        )
        return (
            np.bincount(
                totals["bucket"].to_numpy(), totals["uses"].to_numpy(), features.buckets
            )
            + 1.0
        )

    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        partial(collect_counts, docs),
        partial(collect_counts, target),
    )
    return np.floor(
        SCALE
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> DataFrame:
    """Compute each document's ``n_words``, ``n_features`` and ``weight``, the sum of its features' log ratios.

    Texts are not truncated. A null or empty text has no features and weight 0. Rows with a null ``doc_id`` are
    ignored, and duplicate rows are each counted and returned. Only ``doc_id`` and ``text`` are read. An empty
    ``target`` is treated as the uniform distribution, and empty ``docs`` produce an empty result.
    """
    log_ratios = compute_bucket_log_ratios(
        docs.filter("doc_id IS NOT NULL"), target, features
    )
    weight_fn = partial(
        _compute_batch_weights,
        features=features,
        gains=docs.sparkSession.sparkContext.broadcast(log_ratios),
    )
    return select_texts(docs).mapInArrow(
        weight_fn, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )


def sample_by_weight(
    weights: DataFrame,
    percent: int,
    min_words: int = 0,
    seed: int = 0,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add a noisy ``score`` to the output of ``compute_importance_weights``, and a ``rank`` for the sampled rows.

    Samples the top ``percent`` (rounded down) by score of the rows with at least ``min_words`` words, breaking ties by
    lower ``doc_id``. The noise is a hash of ``seed`` and ``doc_id``, so duplicate rows tie and get consecutive ranks.
    Unsampled rows have a null rank. The sketch's ``accuracy`` affects the width of the cutoff range, never the result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    uniform_expr = f"(bigint(conv(left(sha2('{seed:d}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    score_expr = f"weight + floor(-{SCALE} * ln(-ln({uniform_expr}))) AS score"
    columns = ["doc_id", "n_words", "n_features", "weight"]
    is_eligible = f"n_words >= {min_words:d}"
    scored, metrics = materialize_with_metrics(
        weights.selectExpr(
            *columns, score_expr, "monotonically_increasing_id() AS repeat"
        ),
        size=f"count_if({is_eligible})",
    )
    sample_size = metrics["size"] * percent // 100
    is_sampled = "false"
    if sample_size:
        cutoff = _find_cutoff_row(
            scored.filter(is_eligible), metrics["size"], sample_size, accuracy
        )
        is_sampled = f"{is_eligible} AND (-score, doc_id, repeat) <= ({-cutoff.score}L, {cutoff.doc_id}L, {cutoff.repeat}L)"
    unsampled = scored.filter(f"NOT ({is_sampled})")
    return (
        _rank_by_score(scored.filter(is_sampled))
        .unionByName(unsampled, allowMissingColumns=True)
        .drop("repeat")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 0,
    seed: int = 0,
    features: Features = Features(),
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is sampled, keeping all columns."""
    ranked = sample_by_weight(
        compute_importance_weights(docs, target, features), percent, min_words, seed
    )
    return filter_by_doc_ids(docs, ranked.filter("rank IS NOT NULL"))


def find_cutoff_bounds(
    scored: DataFrame, num_rows: int, sample_size: int, accuracy: int, margin: float
) -> tuple[int, int, int]:
    """Return bounds on the ``sample_size``-th highest score, and the exact number of rows above the upper bound.

    Starts from the approximate quantiles ``margin`` to either side and widens any bound that fails an exact count check.
    """
    quantile = 1 - (sample_size - 0.5) / num_rows
    lower_margin = margin
    upper_margin = margin
    while True:
        # The sketch's quantiles 0 and 1 are the exact minimum and maximum, so the loop terminates.
        quantiles_sql = f"array({max(quantile - lower_margin, 0.0)!r}D, {min(quantile + upper_margin, 1.0)!r}D)"
        low, high = scored.selectExpr(
            f"approx_percentile(score, {quantiles_sql}, {accuracy:d})"
        ).first()[0]
        num_above, num_below = scored.selectExpr(
            f"count_if(score > {high})", f"count_if(score < {low})"
        ).first()
        if num_above >= sample_size:
            upper_margin *= 4
        elif num_rows - num_below < sample_size:
            lower_margin *= 4
        else:
            return low, high, num_above


def _find_cutoff_row(
    scored: DataFrame, num_rows: int, sample_size: int, accuracy: int
) -> Row:
    low, high, num_above = find_cutoff_bounds(
        scored, num_rows, sample_size, accuracy, margin=2 / accuracy
    )
    return (
        _rank_by_score(scored.filter(f"score BETWEEN {low} AND {high}"))
        .filter(f"rank = {sample_size - num_above}")
        .first()
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank rows across partitions, avoiding single-task skew even if a third of the corpus shares one score."""
    order = [F.desc("score"), F.asc("doc_id"), F.asc("repeat")]
    return rank_across_partitions(
        scored.selectExpr("*", "0 AS everyone"), ["everyone"], order
    ).drop("everyone")


def _words(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        yield batch, *split_words(batch["text"], ascii_lowercase + digits)


def _count_buckets(batches: Batches, features: Features) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for _, words, offsets in _words(batches):
        for buckets, _ in features.of(words, offsets):
            counts += np.bincount(buckets, minlength=features.buckets)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}
    )


def _compute_batch_weights(
    batches: Batches, features: Features, gains: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, words, offsets in _words(batches):
        feature_counts, weights = np.zeros((2, batch.num_rows), np.int64)
        for buckets, ngram_offsets in features.of(words, offsets):
            feature_counts += np.diff(ngram_offsets)
            weights += np.diff(lengths_to_offsets(gains.value[buckets])[ngram_offsets])
        count_cols = {"n_words": np.diff(offsets), "n_features": feature_counts}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **count_cols, "weight": weights}
        )

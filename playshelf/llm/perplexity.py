"""Quality filtering by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no vocabulary or word segmentation, supports every script, and
captures the symbols, casing and spacing that indicate low-quality text. Each n-gram is packed into an integer: its
bytes, earliest in the lowest position, below a marker bit. A right shift by one byte backs off to the next lower order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    sliding_uint64,
    run_offsets,
)
from playshelf.llm.documents import select_texts
from playshelf.llm.words import cache_per_worker
from playshelf.operators.skew import LookupTable, lookup_join, hint_shuffle
from playshelf.scratch import materialize

# Start-of-text and end-of-text markers. These bytes never occur in valid UTF-8.
_START, _END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when an order has too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The most frequent n-grams would skew the join as hot keys, so they are broadcast instead (16 bytes each).
MAX_HOT_NGRAMS = 2**20

_STRIP_BYTES = 2**20
_TASK_GRAMS = 2**20
_SLOT_BITS = 21
_COST_COLUMNS = {"cost": "probability", "left_out_cost": "left_out"}
_CONTEXT_SQL = (
    "gram & (shiftleft(1L, 8 * (n - 1)) - 1) | shiftleft(1L, 8 * (n - 1)) AS context"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """An unpruned n-gram model stored as two distributed DataFrames.

    ``grams`` holds the ``count`` of each observed n-gram. ``contexts`` holds the ``total`` count of each observed
    context and the mass that its order's ``discounts`` have ``reserved`` for the next lower order.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    discounts: list[tuple[float, ...]]

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Return the conditional ``probability`` of the last byte of each distinct highest-order ``gram``.

        ``left_out`` is the leave-one-out probability: the n-gram's count is reduced by one, with the same discounts.
        """
        suffixes = _expand_suffixes(grams, self.order, shortest=1).selectExpr(
            "*", _CONTEXT_SQL
        )
        with_counts = suffixes.join(hint_shuffle(self.grams), "gram", "left").join(
            hint_shuffle(self.contexts), "context", "left"
        )
        terms = materialize(
            with_counts.selectExpr(
                "n", "gram", "coalesce(count, 0) AS count", "total", "reserved"
            )
        )
        # Leave-one-out only reduces the lower order's continuation count when the n-gram occurs exactly once.
        probability_cols = named_exprs(
            probability=self._interpolated("0", "lower"),
            left_out=self._interpolated(
                "least(count, 1)", "if(count = 1, lower_left_out, lower)"
            ),
        )
        uniform_cols = named_exprs(lower="1D / 256", lower_left_out="1D / 256")
        probs = (
            terms.where("n = 1")
            .select("*", *uniform_cols)
            .select("gram", *probability_cols)
        )
        for n in range(2, self.order + 1):
            order_terms = terms.where(f"n = {n}").selectExpr(
                "*", "shiftright(gram, 8) AS suffix"
            )
            joined = order_terms.join(
                hint_shuffle(probs.toDF("suffix", "lower", "lower_left_out")), "suffix"
            )
            probs = joined.select("gram", *probability_cols)
        return probs

    def _interpolated(self, removed: str, lower: str) -> str:
        """Build SQL for an n-gram's probability, given suffix probability ``lower`` and its count less ``removed``."""
        old_discount = _discount_sql(self.discounts, "count")
        new_discount = _discount_sql(self.discounts, f"count - {removed}")
        mass_sql = f"count - {removed} - {new_discount} + (reserved - {old_discount} + {new_discount}) * {lower}"
        return f"coalesce(try_divide({mass_sql}, total - {removed}), {lower})"


class _HotNgramCache:
    """Lookup of hot n-gram ``costs``, most frequent first, with a trailing zero-cost entry for cache misses."""

    def __init__(self, columns: dict[str, np.ndarray]):
        self.costs = {
            cost_col: np.pad(columns[cost_col], (0, 1)) for cost_col in _COST_COLUMNS
        }
        self._grams = np.pad(columns["gram"], (0, 1))
        self._index = pd.Index(columns["gram"])
        self._rows = np.full(2**_SLOT_BITS, -1, np.int32)
        self._rows[_hash_to_slots(columns["gram"])[::-1]] = np.arange(len(self._index))[
            ::-1
        ]

    def rows_of(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index, or -1. The most frequent n-gram per hash slot skips the index lookup."""
        rows = self._rows.take(_hash_to_slots(grams)).astype(np.int64)
        misses = np.flatnonzero(self._grams.take(rows) != grams)
        rows[misses] = self._index.get_indexer(grams[misses])
        return rows


class _NgramCounter:
    """Fixed-size hash table that counts the first n-gram to occupy each slot, which tends to be a frequent one."""

    def __init__(self):
        self.grams, self.counts = np.zeros((2, 2**_SLOT_BITS), np.int64)

    def add(self, grams: np.ndarray) -> np.ndarray:
        """Count the n-grams that match their slot or fill an empty one, and return those that collide."""
        slots = _hash_to_slots(grams)
        np.add.at(self.counts, slots, 1)
        misses = np.flatnonzero(self.grams.take(slots) != grams)
        grams, slots = grams[misses], slots[misses]
        is_empty = self.grams[slots] == 0
        self.grams[slots[is_empty]] = grams[is_empty]
        is_collision = self.grams[slots] != grams
        np.subtract.at(self.counts, slots[is_collision], 1)
        return grams[is_collision]


def train(trusted_docs: DataFrame, order: int = 6) -> KneserNeyModel:
    """Train a model on all n-grams in ``trusted_docs``. Empty input gives a uniform distribution over 256 bytes.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding bytes.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order must be between 2 and 7")
    raw_counts = _count_ngrams(trusted_docs, order)
    suffixes = _expand_suffixes(raw_counts, order, shortest=2)
    continuation_counts = suffixes.groupBy(
        *named_exprs(n="n - 1", gram="shiftright(gram, 8)")
    ).count()
    counts = raw_counts.selectExpr(f"{order} AS n", "gram", "count").union(
        materialize(continuation_counts)
    )

    low_count_rows = (
        counts.where("count <= 4")
        .groupBy("n", "count")
        .agg(*named_exprs(grams="count(*)"))
        .collect()
    )
    count_of_counts = {(n, count): num_grams for n, count, num_grams in low_count_rows}
    discounts_by_order = [
        discounts([count_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)])
        for n in range(1, order + 1)
    ]

    reserved_sql = " + ".join(
        f"count_if(least(count, 3) = {count}) * {_discount_sql(discounts_by_order, count)}"
        for count in "123"
    )
    by_context = counts.selectExpr("*", _CONTEXT_SQL).groupBy("n", "context")
    contexts = by_context.agg(
        *named_exprs(total="sum(count)", reserved=reserved_sql)
    ).drop("n")
    return KneserNeyModel(order, counts.drop("n"), contexts, discounts_by_order)


def discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    max_hot_grams: int = MAX_HOT_NGRAMS,
    trained_on: DataFrame | None = None,
) -> DataFrame:
    """Return the per-byte ``perplexity`` of the full text, with one row per ``doc_id`` and ``lang``.

    Training documents would otherwise score better than unseen ones, so documents whose ``doc_id`` is in
    ``trained_on`` are scored with leave-one-out probabilities.

    The end-of-text marker is also scored, so an empty or null text has a perplexity. Rows with the same id and
    language are aggregated, so duplicate rows do not change the score. Rows with a null id and extra columns are
    ignored. Costs (negative log-probabilities) are summed as integer millionths of a nat, so the result is
    independent of partitioning and ``max_hot_grams``.
    """
    gram_counts = _count_ngrams(docs, model.order)
    cost_exprs = [
        f"int(-1e6 * ln({prob_col}) + 0.5) AS {cost_col}"
        for cost_col, prob_col in _COST_COLUMNS.items()
    ]
    with_probs = gram_counts.join(
        hint_shuffle(model.probabilities(gram_counts)), "gram"
    )
    costs = materialize(
        with_probs.selectExpr("gram", *cost_exprs, "int(4 * log2(count)) AS heat")
    )
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_hot_ngrams(costs, max_hot_grams)
    )
    get_hot_cache = cache_per_worker(
        docs.sparkSession, lambda: _HotNgramCache(hot_broadcast.value)
    )
    partial_sums = materialize(
        select_texts(docs, "CAST(lang AS string) AS lang").mapInArrow(
            partial(_sum_hot_costs, order=model.order, hot=get_hot_cache),
            "doc_id bigint, lang string, symbols bigint, cost bigint, left_out_cost bigint, others array<bigint>",
        )
    )
    cold_costs = lookup_join(
        partial_sums.selectExpr("doc_id", "lang", "explode(others) AS gram"),
        hint_shuffle(costs),
        ["gram"],
    )
    all_costs = partial_sums.drop("others").union(
        cold_costs.selectExpr("doc_id", "lang", "0L", *_COST_COLUMNS)
    )
    mean_costs = all_costs.groupBy("doc_id", "lang").agg(
        *named_exprs(
            **{
                cost_col: f"sum({cost_col}) / sum(symbols)"
                for cost_col in _COST_COLUMNS
            }
        )
    )
    training_ids = (
        (docs.limit(0) if trained_on is None else trained_on)
        .selectExpr("doc_id", "true AS counted")
        .distinct()
    )
    return mean_costs.join(hint_shuffle(training_ids), "doc_id", "left").selectExpr(
        "doc_id", "lang", "exp(if(counted, left_out_cost, cost) / 1e6) AS perplexity"
    )


def judge(
    scored_docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.98,
    margin: float = 1.5,
) -> DataFrame:
    """Add a per-language ``threshold`` and a ``keep`` flag to the output of ``compute_perplexities``.

    The threshold is the perplexity ``quantile`` of the language's n documents whose ``doc_id`` is in ``trusted_ids``,
    times ``margin`` to the power of 1 + 1/n. Untrusted documents therefore cannot shift it, and smaller samples get
    a wider margin. A language with no trusted documents has a null threshold, and all of its documents are kept.
    Quantiles use all trusted documents and are rounded up by at most 0.01%. Documents at or below the threshold
    are kept.
    """
    if margin < 1:
        raise ValueError("margin must be at least 1")
    flagged = scored_docs.join(
        trusted_ids.selectExpr("doc_id", "true AS trusted").distinct(), "doc_id", "left"
    )
    binned = materialize(flagged.selectExpr("*", "ceil(1e4 * ln(perplexity)) AS grade"))
    # Count documents per log-perplexity bin (grade), then take cumulative sums within and across bands of bins.
    band_keys = ["lang", "band"]
    histogram = binned.where("trusted").groupBy(
        "lang", "grade", *named_exprs(band="shiftright(grade, 7)")
    )
    histogram = histogram.agg(*named_exprs(docs="count(*)"))
    lower_band_count_sql = (
        "sum(sum(docs)) OVER (PARTITION BY lang ORDER BY band) - sum(docs)"
    )
    remaining_count_sql = f"{quantile}D * sum(sum(docs)) OVER (PARTITION BY lang) - ({lower_band_count_sql})"
    reached_sql = (
        "sum(docs) OVER (PARTITION BY lang, band ORDER BY grade) >= missing AS reached"
    )
    banded = lookup_join(
        histogram,
        histogram.groupBy(*band_keys).agg(*named_exprs(missing=remaining_count_sql)),
        band_keys,
    ).selectExpr("*", reached_sql)
    max_grade_sql = f"min(if(reached, grade, NULL)) + ceil(1e4 * ln({margin}D) * (1 + 1 / sum(docs)))"
    thresholds = LookupTable(
        banded.groupBy("lang").agg(*named_exprs(worst=max_grade_sql)),
        ["lang"],
        "octet_length(lang)",
    )
    output_exprs = (
        "exp(worst / 1e4) AS threshold",
        "worst IS NULL OR grade <= worst AS keep",
    )
    return thresholds.attach(binned, "left").selectExpr(
        *scored_docs.columns, *output_exprs
    )


def _discount_sql(discounts_by_order: list[tuple[float, ...]], count: str) -> str:
    """Build SQL that looks up the discount for ``count`` at order ``n``. A count of 0 is not discounted."""
    literals = ", ".join(
        f"{value!r}D" for values in discounts_by_order for value in (0, *values)
    )
    return f"array({literals})[int(4 * (n - 1) + least({count}, 3))]"


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(
            partial(_count_partition_ngrams, order=order), "gram bigint, count bigint"
        )
    )
    return materialize(
        partial_counts.groupBy("gram").agg(*named_exprs(count="sum(count)"))
    )


def _expand_suffixes(grams: DataFrame, order: int, shortest: int) -> DataFrame:
    """Return the distinct suffixes of ``grams`` with length ``n`` from ``shortest`` to ``order``, inclusive."""
    with_lengths = grams.selectExpr(
        "gram", f"explode(sequence({shortest}, {order})) AS n"
    )
    return with_lengths.selectExpr(
        "n", f"shiftright(gram, 8 * ({order} - n)) AS gram"
    ).distinct()


def _collect_hot_ngrams(costs: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect up to ``limit`` of the most frequent n-grams and their costs, by descending frequency bucket."""
    cumulative_count, cutoff_bucket = 0, -1
    for frequency_bucket, num_grams in sorted(
        costs.groupBy("heat").count().collect(), reverse=True
    ):
        cumulative_count += num_grams
        if cumulative_count > limit:
            cutoff_bucket = frequency_bucket
            break
    hot_table = (
        costs.where(f"heat > {cutoff_bucket}")
        .toArrow()
        .sort_by([("heat", "descending")])
    )
    return {name: hot_table[name].to_numpy() for name in ("gram", *_COST_COLUMNS)}


def _hash_to_slots(grams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a slot in a fixed-size table."""
    slots = grams.view(np.uint64) * GOLDEN_RATIO_64
    slots >>= np.uint64(64 - _SLOT_BITS)
    return slots.view(np.int64)


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of ``texts`` in bounded-size chunks, each with the offsets of all texts clipped to it."""
    padded = pc.binary_join_element_wise(
        _START * (order - 1), texts.cast(pa.binary()), _END, b""
    )
    data, offsets = flatten_bytes(padded)
    offsets = offsets - (order - 1) * np.arange(len(offsets))
    num_emitted = 0
    for start in range(0, len(data) - order + 1, _STRIP_BYTES):
        chunk = data[start : start + _STRIP_BYTES + order - 1]
        grams = sliding_uint64(chunk)[: 1 - order].view("<i8") & (2 ** (8 * order) - 1)
        grams = grams[chunk[order - 1 :] != _START[0]] | 2 ** (8 * order)
        yield grams, np.clip(offsets - num_emitted, 0, len(grams))
        num_emitted += len(grams)


def _count_partition_ngrams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams. Hash collisions go to a sorted buffer that is flushed when it exceeds a limit."""
    grams = counts = empty = np.empty(0, np.int64)
    counter = _NgramCounter()
    for batch in split_batches_by_bytes(batches, "text", 2 * _STRIP_BYTES):
        for chunk, _ in _iter_ngram_chunks(batch["text"], order):
            chunk = np.sort(counter.add(chunk))
            run_bounds = run_offsets(chunk)
            grams = np.append(grams, chunk[run_bounds[:-1]])
            counts = np.append(counts, np.diff(run_bounds))
            sort_indices = np.argsort(grams, kind="stable")
            run_starts = run_offsets(grams[sort_indices])[:-1]
            grams = grams[sort_indices[run_starts]]
            counts = np.add.reduceat(counts[sort_indices], run_starts)
            if len(grams) > _TASK_GRAMS:
                yield pa.record_batch({"gram": grams, "count": counts})
                grams = counts = empty
    yield pa.record_batch({"gram": grams, "count": counts})
    occupied_slots = np.flatnonzero(counter.counts > 0)
    yield pa.record_batch(
        {"gram": counter.grams[occupied_slots], "count": counter.counts[occupied_slots]}
    )


def _sum_hot_costs(
    batches: Batches, order: int, hot: Callable[[], _HotNgramCache]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and chunk with its symbol count, summed hot n-gram costs and uncached n-grams."""
    costs = hot().costs
    for batch in split_batches_by_bytes(batches, "text", 2 * _STRIP_BYTES):
        for grams, offsets in _iter_ngram_chunks(batch["text"], order):
            doc_rows, offsets = np.flatnonzero(np.diff(offsets)), np.unique(offsets)
            cache_rows = hot().rows_of(grams)
            misses = np.flatnonzero(cache_rows < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_rows),
                    "lang": batch["lang"].take(doc_rows),
                    "symbols": np.diff(offsets),
                    **{
                        cost_col: np.add.reduceat(
                            costs[cost_col][cache_rows], offsets[:-1], dtype=np.int64
                        )
                        for cost_col in _COST_COLUMNS
                    },
                    "others": to_list_array(
                        grams[misses], np.searchsorted(misses, offsets)
                    ),
                }
            )

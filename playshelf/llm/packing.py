"""Sequence packing with a controlled source mixture, using deficit round-robin (Shreedhar and Varghese, 1995).

Each source has one token queue. In each turn (one round over all queues), a queue is credited with its quantum, its
fractional share of a window, and emits as many whole portions as its credit covers. The remainder carries over as
its deficit, so after any number of turns each source is within one portion of its target. The emitted tokens form a
single stream that is split into sequences, so only the last sequence needs padding.

Because documents can be split at any token, a queue's deficit after t turns has a closed form: the fractional part
of t times its quantum. Each task can therefore compute the scheduler state at the start of its documents, regardless
of which partitions hold the earlier ones, and the result matches that of a single sequential scheduler.

The number of queues is unbounded. Initial deficits are staggered so that small sources of similar size are not all
scheduled in the same turn. A chunk is the part of a document emitted in one turn, and two equivalent strategies
compute its position in the stream. With few queues, each task sums the tokens emitted by all other queues. With many,
chunks are sorted by turn and queue, and positions come from a prefix sum across partitions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from playshelf.llm.documents import select_texts
from playshelf.llm.tokens import TextEncoder
from playshelf.operators.skew import (
    LookupTable,
    rank_across_partitions,
    get_shuffle_partitions,
)
from playshelf.scratch import materialize, write_scratch

# Fixed-point scale for quanta and deficits, in units per token.
TOKEN_PARTS = 2**16

# Up to this many queues, chunk positions are computed with one pass per queue instead of a global sort.
FEW_QUEUES = 64

# Step between the initial deficits of consecutive queues. A golden-ratio fraction of a portion spreads them evenly.
_STAGGER_MULTIPLIER = 40503

_DOCUMENT_SCHEMA = "doc_id long, source string, doc_tokens long"
_CHUNK_SCHEMA = f"{_DOCUMENT_SCHEMA}, start long, length long, turn long, queue long, place long, ids binary"
_PIECE_SCHEMA = f"{_DOCUMENT_SCHEMA}, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule defined by each queue's total ``tokens``, per-turn ``quanta`` and initial ``deficits``.

    The arrays are in service order. A queue accumulates deficit until it can emit a multiple of ``portion`` tokens.
    """

    tokens: np.ndarray
    quanta: np.ndarray
    deficits: np.ndarray
    portion: int

    def served(self, queues: np.ndarray | int, turns: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after ``turns`` complete turns."""
        turns = np.minimum(turns, self.turn_of(queues, self.tokens[queues]) + 1)
        num_portions = (turns * self.quanta[queues] + self.deficits[queues]) // (
            TOKEN_PARTS * self.portion
        )
        return np.minimum(num_portions * self.portion, self.tokens[queues])

    def turn_of(self, queues: np.ndarray | int, places: np.ndarray) -> np.ndarray:
        """Return the zero-based turn in which the token at each queue offset in ``places`` is emitted."""
        required_credit = (places // self.portion + 1) * self.portion * TOKEN_PARTS
        return (required_credit - self.deficits[queues] - 1) // self.quanta[queues]

    def servings(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue offset ranges at turn boundaries. Return each chunk's range index, turn, start and size."""
        first_turns = self.turn_of(queues, starts)
        # A queue whose quantum is less than a portion skips turns, so step through it by portion instead.
        extra_portions = (stops - 1) // self.portion - starts // self.portion
        last_steps = np.minimum(
            self.turn_of(queues, stops - 1) - first_turns, extra_portions
        )
        row, step = _expand_inclusive_ranges(np.zeros_like(last_steps), last_steps)
        turns = np.maximum(
            first_turns[row] + step,
            self.turn_of(queues[row], starts[row] + step * self.portion),
        )
        chunk_starts = np.maximum(starts[row], self.served(queues[row], turns))
        return (
            row,
            turns,
            chunk_starts,
            np.minimum(stops[row], self.served(queues[row], turns + 1)) - chunk_starts,
        )

    def stream_positions(self, queues: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Map each queue offset in ``places`` to its position in the merged stream of all queues."""
        turns = self.turn_of(queues, places)
        positions = places.copy()
        for other_queue in range(len(self.tokens)):
            positions += (queues != other_queue) * self.served(
                other_queue, turns + (other_queue < queues)
            )
        return positions


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    sequences_per_window: int = 1,
    portion: int = 1,
) -> DataFrame:
    """Pack every token of ``docs`` exactly once into sequences of ``length``, interleaving evenly by ``source``.

    By default each source's target is its share of all tokens, the only mixture that exhausts no source early.
    ``weights`` scale the shares of the given sources. Once a queue is exhausted, the remaining queues continue in
    proportion. The mixture holds within each window of ``sequences_per_window`` sequences; a larger window splits
    documents less often. Tokens are emitted in multiples of ``portion``, which keeps the pieces of small sources
    long enough to train on. Within a queue, documents are ordered by a hash of their id.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens`` (including the end token), the piece's ``start``
    in the document and its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and ``ids`` as
    little-endian uint32 values. An empty or null text yields only the end token, and a long one spans multiple
    sequences. A null source is treated as a separate source. Duplicate rows are each packed, and rows with a null
    ``doc_id`` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    weights = dict(weights or {})
    if min(length, sequences_per_window, portion) < 1 or not all(
        weight > 0 for weight in weights.values()
    ):
        raise ValueError("Lengths and weights must be positive")
    encoded = encoder.encode(select_texts(docs, "CAST(source AS string) AS source"))
    encoded = write_scratch(
        encoded.selectExpr(
            "*", f"length(ids) DIV {encoder.id_type.itemsize} AS doc_tokens"
        )
    )

    # Bucket each queue by hash range so that no single task has to process all of a large source.
    shift = 64 - (4 * get_shuffle_partitions(docs)).bit_length()
    encoded = encoded.selectExpr("*", f"shiftright(xxhash64(doc_id), {shift}) AS part")
    bucket_sizes = materialize(
        encoded.groupBy("source", "part").agg(*named_exprs(tokens="sum(doc_tokens)"))
    )
    window_tokens = length * sequences_per_window
    queues = _build_source_queues(bucket_sizes, weights, window_tokens)

    bucket_offset_sql = (
        "sum(tokens) OVER (PARTITION BY source ORDER BY part) - tokens AS before"
    )
    buckets = queues.attach(
        bucket_sizes.selectExpr("source", "part", bucket_offset_sql)
    ).drop("tokens", "weight")
    buckets = LookupTable(buckets, ["source", "part"], "octet_length(source)")
    window_spec = "PARTITION BY queue, part ORDER BY xxhash64(doc_id), xxhash64(ids, source) ROWS UNBOUNDED PRECEDING"
    stop_sql = f"before + sum(doc_tokens) OVER ({window_spec}) AS stop"
    queued_docs = buckets.attach(encoded).selectExpr(
        "doc_id", "source", "doc_tokens", "ids", "queue", "quantum", stop_sql
    )
    if queues.rows > FEW_QUEUES:
        return _build_pieces_by_sorting(queued_docs, length, portion, encoder.id_type)

    queue_rows = sorted(queues.table.collect(), key=lambda row: row.queue)
    tokens, quanta = (
        np.array([row[name] for row in queue_rows], np.int64)
        for name in ("tokens", "quantum")
    )
    schedule = plan_round_robin(np.arange(len(queue_rows)), tokens, quanta, portion)
    split_into_pieces = partial(
        _pieces, rotation=schedule, length=length, id_type=encoder.id_type
    )
    return queued_docs.drop("quantum").mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def plan_round_robin(
    queue_ids: np.ndarray, tokens: np.ndarray, quanta: np.ndarray, portion: int
) -> DeficitRoundRobin:
    """Build the schedule for the given queues, staggering their initial deficits by queue id."""
    return DeficitRoundRobin(
        tokens, quanta, queue_ids * _STAGGER_MULTIPLIER % TOKEN_PARTS * portion, portion
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with padded ``ids`` and piece end offsets in ``ends``."""
    grouped = pieces.groupBy("sequence_id").agg(
        *named_exprs(parts="sort_array(collect_list(struct(offset, length, ids)))")
    )
    concat_sql = "aggregate(parts.ids, X'', (done, part) -> done || part)"
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_sql}, {4 * length:d}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "transform(parts, part -> part.offset + part.length) AS ends",
    )


def _build_source_queues(
    bucket_sizes: DataFrame, weights: Mapping[str | None, float], window_tokens: int
) -> LookupTable:
    """Build a lookup of ``tokens``, ``weight``, ``quantum`` and ``queue`` id by ``source``, numbered largest first."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    weighted = bucket_sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(1.0)))
    weighted_total = sum(
        weight * tokens
        for weight, tokens in sorted(weighted.groupBy("weight").sum("tokens").collect())
    )
    source_totals = weighted.groupBy("source", "weight").agg(
        *named_exprs(tokens="sum(tokens)")
    )
    ranked = rank_across_partitions(
        source_totals.selectExpr("*", "0 AS all"),
        ["all"],
        [F.desc("tokens"), F.col("source")],
    )
    quantum_sql = f"greatest(bigint(rint({window_tokens * TOKEN_PARTS:d} * (tokens * weight) / {weighted_total or 1}D)), 1) AS quantum"
    queues = ranked.selectExpr(
        "source", "tokens", "weight", quantum_sql, "rank - 1 AS queue"
    )
    return LookupTable(queues, ["source"], "octet_length(source)")


def _build_pieces_by_sorting(
    queued_docs: DataFrame, length: int, portion: int, id_type: np.dtype
) -> DataFrame:
    """Build pieces by range-partitioning chunks in stream order and passing each task its partition's start offset."""
    sort_keys = ["turn", "queue", "place"]
    chunks = queued_docs.mapInArrow(
        partial(_split_into_chunks, portion=portion, id_type=id_type), _CHUNK_SCHEMA
    )
    sorted_chunks = chunks.repartitionByRange(
        get_shuffle_partitions(queued_docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    stream = materialize(
        sorted_chunks.drop(*sort_keys).selectExpr(
            "*", "spark_partition_id() AS stretch"
        )
    )
    partition_sizes = dict(sorted(stream.groupBy("stretch").sum("length").collect()))
    partition_offsets = dict(
        zip(
            partition_sizes,
            lengths_to_offsets(np.array(list(partition_sizes.values()))),
        )
    )
    return stream.mapInArrow(
        partial(
            _chunks_to_pieces, begins=partition_offsets, length=length, id_type=id_type
        ),
        _PIECE_SCHEMA,
    )


def _split_into_chunks(
    batches: Batches, portion: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split each document at its queue's turn boundaries, independently of the other queues."""
    for batch in split_batches_by_bytes(batches, "ids", 2**19):
        queues, quanta, stops = (
            batch[name].to_numpy() for name in ("queue", "quantum", "stop")
        )
        starts = stops - batch["doc_tokens"].to_numpy()
        row_schedule = plan_round_robin(queues, stops, quanta, portion)
        doc_rows, turns, chunk_starts, sizes = row_schedule.servings(
            np.arange(batch.num_rows), starts, stops
        )
        yield pa.record_batch(
            {
                **_take_document_columns(batch, doc_rows),
                "start": chunk_starts - starts[doc_rows],
                "length": sizes,
                "turn": turns,
                "queue": queues[doc_rows],
                "place": chunk_starts,
                "ids": to_binary_array(
                    flatten_bytes(batch["ids"])[0].view(id_type),
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _chunks_to_pieces(
    batches: Batches, begins: Mapping[int, int], length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Assign stream positions to one partition's sorted chunks and split them at sequence boundaries."""
    tokens_processed = 0
    for batch in split_batches_by_bytes(batches, "ids", 2**21):
        sizes = batch["length"].to_numpy()
        positions = (
            begins[batch["stretch"][0].as_py()]
            + tokens_processed
            + lengths_to_offsets(sizes)[:-1]
        )
        yield _split_at_sequence_boundaries(
            batch,
            np.arange(batch.num_rows),
            batch["start"].to_numpy(),
            sizes,
            positions,
            length,
            id_type,
        )
        tokens_processed += sizes.sum()


def _pieces(
    batches: Batches, rotation: DeficitRoundRobin, length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split each document at its queue's turn boundaries, then at sequence boundaries."""
    for batch in split_batches_by_bytes(batches, "ids", 2**21):
        queues = batch["queue"].to_numpy()
        stops = batch["stop"].to_numpy()
        starts = stops - batch["doc_tokens"].to_numpy()
        doc_rows, _, chunk_starts, sizes = rotation.servings(queues, starts, stops)
        positions = rotation.stream_positions(queues[doc_rows], chunk_starts)
        yield _split_at_sequence_boundaries(
            batch,
            doc_rows,
            chunk_starts - starts[doc_rows],
            sizes,
            positions,
            length,
            id_type,
        )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    length: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split chunks into pieces, given their batch ``rows``, document offsets (``starts``) and stream ``positions``."""
    chunk_indices, sequence_ids = _expand_inclusive_ranges(
        positions // length, (positions + sizes - 1) // length
    )
    piece_positions = np.maximum(positions[chunk_indices], sequence_ids * length)
    piece_lengths = (
        np.minimum((positions + sizes)[chunk_indices], (sequence_ids + 1) * length)
        - piece_positions
    )
    return pa.record_batch(
        {
            **_take_document_columns(batch, rows[chunk_indices]),
            "start": (starts - positions)[chunk_indices] + piece_positions,
            "length": piece_lengths,
            "sequence_id": sequence_ids,
            "offset": piece_positions - sequence_ids * length,
            "ids": to_binary_array(
                flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
        }
    )


def _take_document_columns(
    batch: pa.RecordBatch, rows: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in ("doc_id", "source", "doc_tokens")}


def _expand_inclusive_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode inclusive ``[start, end]`` ranges into parallel arrays of range indices and values."""
    counts = ends - starts + 1
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)

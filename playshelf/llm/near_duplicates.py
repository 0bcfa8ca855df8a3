"""Near-duplicate detection by Order MinHash (Marçais et al., 2019), verified by banded alignment.

A text is represented as its sequence of k-mers: five-word shingles, lowercased and split on whitespace. Each
k-mer is labelled with its occurrence number. A sketch takes the first few labelled k-mers under a random
permutation and lists them in text order, so texts share a sketch only if they share both content *and* order.
Texts with a common sketch form a bucket.

The duplicate classes match those from aligning all pairs in every bucket, but the pairs are never enumerated:

1. Exact duplicates are collapsed. Every text is aligned with the pivot of each of its buckets, the member that
   shares the most sketches with others. This reduces a group of near duplicates of any size to one class.
2. In buckets that still contain multiple classes, texts with too few k-mers in other classes are pruned. This
   removes unrelated texts that only share a passage.
3. The remaining texts are compared in tiles of bounded size, skipping pairs within a bucket's largest class.
   Each pair is aligned in only one tile, which belongs to the lowest bucket they share.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.llm.alignment import is_within_edit_distance
from playshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    mix_hash64,
    align_batches_to_groups,
)
from playshelf.llm.documents import filter_by_doc_ids, select_texts
from playshelf.llm.words import hash_words, non_whitespace_mask
from playshelf.operators.graphs.components import connected_components
from playshelf.operators.skew import fan_out, lookup_join, hint_shuffle, top_n
from playshelf.scratch import materialize, write_scratch

_BATCH_BYTES = 2**20

# Target bytes of text in each of a tile's two blocks.
BLOCK_BYTES = 2**20

_SKETCH_SCHEMA = "doc_id bigint, digest binary, keys array<bigint>"
_KMER_SCHEMA = "doc_id bigint, class_id bigint, kmers array<bigint>"
_EDGE_SCHEMA = "low bigint, high bigint"


@dataclass(frozen=True)
class OrderMinHash:
    """The similarity threshold and sketch parameters for near-duplicate detection.

    Two texts match if the edit distance between their k-mer sequences is at most ``1 - similarity`` times the
    length of the longer one. With these defaults, a pair right at the threshold shares no sketch (a false
    negative) about once in 50,000 times, and more similar pairs far less often.
    """

    words: int = 5
    similarity: float = 0.8
    kmers_per_sketch: int = 3
    sketches: int = 32

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        return is_within_edit_distance(
            left, right, int((1 - self.similarity) * max(len(left), len(right)) + 1e-6)
        )


def find_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``: the lowest id in its connected component of matches.

    A text with fewer than five words is a single k-mer, so it matches only texts with the same words. All
    texts without words, including nulls, form one class. Rows that share a ``doc_id`` are treated as one
    document and should have the same text.
    """
    docs = select_texts(docs)
    sketches = materialize(
        docs.mapInArrow(partial(_compute_sketches, method=method), _SKETCH_SCHEMA)
    )
    unique_docs = write_scratch(top_n(sketches, ["digest"], "doc_id", 1))
    candidates = write_scratch(
        _find_bucket_candidates(unique_docs)
        .join(hint_shuffle(docs), "doc_id")
        .dropDuplicates(["doc_id"])
    )

    pivot_components = connected_components(_find_pivot_edges(candidates, method))
    unresolved = _find_unresolved_candidates(
        _assign_class_ids(candidates, pivot_components), method
    )
    tile_components = connected_components(
        _find_tile_edges(unresolved, method, block_bytes)
    )

    digest_classes = _assign_class_ids(
        unique_docs, pivot_components, tile_components
    ).select("digest", "class_id")
    doc_classes = lookup_join(
        sketches.select("doc_id", "digest"), hint_shuffle(digest_classes), ["digest"]
    )
    return doc_classes.groupBy("doc_id").agg(*named_exprs(class_id="min(class_id)"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per duplicate class, the one with the lowest ``doc_id``, preserving all columns."""
    return filter_by_doc_ids(
        docs, find_duplicate_classes(docs, method).filter("doc_id = class_id")
    ).dropDuplicates(["doc_id"])


def _assign_class_ids(df: DataFrame, *component_mappings: DataFrame) -> DataFrame:
    """Add a ``class_id`` column by passing each ``doc_id`` through the ``node`` to ``root`` mappings in order."""
    df = df.selectExpr("*", "doc_id AS class_id")
    for mapping in component_mappings:
        joined = lookup_join(
            df, mapping.withColumnRenamed("node", "class_id"), ["class_id"], "left"
        )
        df = joined.selectExpr(
            "* EXCEPT (class_id, root)", "coalesce(root, class_id) AS class_id"
        )
    return df


def _find_bucket_candidates(unique_docs: DataFrame) -> DataFrame:
    """Return the texts that share ``buckets`` with others, and their ``centrality``: the total size of those buckets."""
    doc_buckets = unique_docs.selectExpr("doc_id", "explode(keys) AS bucket")
    bucket_sizes = doc_buckets.groupBy("bucket").count().filter("count > 1")
    members = lookup_join(doc_buckets, hint_shuffle(bucket_sizes), ["bucket"])
    return members.groupBy("doc_id").agg(
        *named_exprs(buckets="collect_list(bucket)", centrality="sum(count)")
    )


def _find_pivot_edges(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    members = candidates.selectExpr(
        "doc_id", "centrality", "explode(buckets) AS bucket"
    )
    pivots = members.groupBy("bucket").agg(
        *named_exprs(pivot="min(struct(-centrality, doc_id)).doc_id")
    )
    non_pivots = lookup_join(members, hint_shuffle(pivots), ["bucket"]).filter(
        "doc_id != pivot"
    )
    pairs = (
        non_pivots.groupBy("doc_id")
        .agg(*named_exprs(pivots="collect_set(pivot)"))
        .join(hint_shuffle(candidates), "doc_id")
        .selectExpr("doc_id", "text", "explode(pivots) AS pivot")
    )
    pairs = lookup_join(
        pairs,
        hint_shuffle(candidates.selectExpr("doc_id AS pivot", "text AS pivot_text")),
        ["pivot"],
    )
    return pairs.mapInArrow(partial(_align_pairs, method=method), _EDGE_SCHEMA)


def _find_unresolved_candidates(
    candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the candidates that could still match another class, with only their multi-class ``buckets``.

    A match aligns at least a ``similarity`` fraction of a text's k-mers, so that many must occur in other classes.
    """
    members = candidates.selectExpr("doc_id", "class_id", "explode(buckets) AS bucket")
    multi_class_members = lookup_join(
        members,
        hint_shuffle(_find_multi_class_keys(members, "bucket")),
        ["bucket"],
        "left_semi",
    )
    pending = multi_class_members.groupBy("doc_id").agg(
        *named_exprs(buckets="collect_list(bucket)")
    )
    pending = write_scratch(
        pending.join(
            hint_shuffle(candidates.select("doc_id", "class_id", "text")), "doc_id"
        )
    )

    kmer_lists = pending.mapInArrow(
        partial(_extract_kmers, words=method.words), _KMER_SCHEMA
    )
    kmers = materialize(kmer_lists).selectExpr(
        "doc_id", "class_id", "size(kmers) AS length", "explode(kmers) AS kmer"
    )
    shared_kmers = lookup_join(
        kmers,
        hint_shuffle(_find_multi_class_keys(kmers, "kmer")),
        ["kmer"],
        "left_semi",
    )
    overlap_flags = shared_kmers.groupBy("doc_id").agg(
        *named_exprs(enough=f"count(*) >= {method.similarity} * max(length) - 1e-6")
    )
    return write_scratch(
        pending.join(overlap_flags.filter("enough"), "doc_id", "left_semi")
    )


def _find_multi_class_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(*named_exprs(mixed="min(class_id) < max(class_id)"))
        .filter("mixed")
    )


def _find_tile_edges(
    unresolved: DataFrame, method: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Find edges between classes by comparing the texts outside a bucket's largest class with all of its members."""
    members = unresolved.selectExpr(
        "doc_id", "class_id", "text", "buckets", "explode(buckets) AS bucket"
    )
    members = members.selectExpr(
        "* EXCEPT (buckets)",
        "filter(buckets, other -> other < bucket) AS lower_buckets",
    )
    class_sizes = members.groupBy("bucket", "class_id").agg(
        *named_exprs(size="sum(octet_length(text) + 64)")
    )
    bucket_layouts = class_sizes.groupBy("bucket").agg(
        *named_exprs(
            largest="max_by(class_id, struct(size, class_id))",
            inner_blocks=f"ceil(max(size) / {block_bytes:d})",
            outer_blocks=f"ceil((sum(size) - max(size)) / {block_bytes:d})",
        )
    )
    block_expr = "if(class_id = largest, outer_blocks + pmod(hash(doc_id), inner_blocks), pmod(hash(doc_id), outer_blocks))"
    paired_blocks_expr = (
        "sequence(0, outer_blocks + if(class_id = largest, 0, inner_blocks) - 1)"
    )
    tiled = (
        lookup_join(
            members, hint_shuffle(bucket_layouts.filter("outer_blocks > 0")), ["bucket"]
        )
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS other"
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile", "*"
        )
        .select("tile", "block", "other", "lower_buckets", "class_id", "text")
    )
    return (
        fan_out(tiled, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_align_tiles, method=method), _EDGE_SCHEMA)
    )


def hash_kmers(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the k-mer hashes of each text, in order. Texts with fewer than ``words`` words are padded to one k-mer."""
    hashes, offsets = hash_words(texts, non_whitespace_mask)
    pad_lengths = np.maximum(words - np.diff(offsets), 0)
    hashes, offsets = np.insert(
        hashes, np.repeat(offsets[1:], pad_lengths), 1
    ), offsets + lengths_to_offsets(pad_lengths)
    kmers = hashes[: len(hashes) - words + 1].copy()
    for word_idx in range(1, words):
        kmers *= GOLDEN_RATIO_64
        kmers += hashes[word_idx : word_idx + len(kmers)]
    return [
        kmers[start : stop - words + 1] for start, stop in pairwise(offsets.tolist())
    ]


def compute_sketch_keys(
    sequences: list[np.ndarray], method: OrderMinHash
) -> np.ndarray:
    """Return a matrix of sketch hashes, with one row per k-mer sequence and one column per sketch."""
    multipliers = mix_hash64(
        np.arange(1, method.sketches + 1, dtype=np.uint64)
    ) | np.uint64(1)
    sketch_idx = np.arange(method.sketches)
    sampled_kmers = np.zeros(
        (len(sequences), method.kmers_per_sketch, method.sketches), np.uint64
    )
    for row, kmers in zip(sampled_kmers, sequences):
        labelled_kmers = mix_hash64(kmers + _occurrence_numbers(kmers))
        positions = np.empty((min(len(row), len(kmers)), method.sketches), np.int64)
        for chunk in (
            np.array_split(sketch_idx, len(kmers) // 2**16)
            if len(kmers) > 2**17
            else [sketch_idx]
        ):
            ranks = multipliers[chunk, None] * labelled_kmers
            for min_positions in positions:
                min_positions[chunk] = min_idx = ranks.argmin(axis=1)
                ranks[sketch_idx[: len(chunk)], min_idx] = 2**64 - 1
        row[: len(positions)] = kmers[np.sort(positions, axis=0)]
    keys = multipliers
    for kmer_idx in range(method.kmers_per_sketch):
        keys = mix_hash64(keys + sampled_kmers[:, kmer_idx])
    return keys.view(np.int64)


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray | int:
    """Return the number of earlier occurrences of each k-mer, or a scalar 0 if all are distinct."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return 0
    offsets = run_offsets(sorted_kmers)
    occurrences = np.empty_like(kmers)
    occurrences[np.argsort(kmers, kind="stable")] = np.arange(len(kmers)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return occurrences


def _compute_sketches(
    batches: Batches, method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sequences = hash_kmers(batch["text"], method.words)
        digests = pa.array(
            [xxhash.xxh3_128_digest(kmers) for kmers in sequences], pa.binary()
        )
        keys = to_list_array(
            compute_sketch_keys(sequences, method).ravel(),
            method.sketches * np.arange(len(sequences) + 1),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "keys": keys}
        )


def _extract_kmers(batches: Batches, words: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sequences = hash_kmers(batch["text"], words)
        kmers = to_list_array(
            np.concatenate(sequences).view(np.int64),
            lengths_to_offsets([len(kmers) for kmers in sequences]),
        )
        yield batch.select(["doc_id", "class_id"]).append_column("kmers", kmers)


def _align_pairs(batches: Batches, method: OrderMinHash) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(
        split_batches_by_bytes(batches, "text", _BATCH_BYTES),
        "pivot_text",
        _BATCH_BYTES,
    ):
        is_match = map(
            method.links,
            hash_kmers(batch["text"], method.words),
            hash_kmers(batch["pivot_text"], method.words),
        )
        yield _to_edge_batch(
            compress(
                zip(batch["doc_id"].to_pylist(), batch["pivot"].to_pylist()), is_match
            )
        )


def _align_tiles(batches: Batches, method: OrderMinHash) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(
        split_batches_by_bytes(batches, "text", _BATCH_BYTES), "tile"
    ):
        sequences, tile_ranges = hash_kmers(batch["text"], method.words), pairwise(
            run_offsets(batch["tile"].to_numpy())
        )
        yield _to_edge_batch(
            edge
            for start, stop in tile_ranges
            for edge in _find_merging_edges(
                batch[start:stop], sequences[start:stop], method
            )
        )


def _make_overlap_counter(
    values: np.ndarray, lengths: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Given flattened lists, return a function that counts how many values of each list occur in the list at an index."""
    offsets, (unique_values, codes) = lengths_to_offsets(lengths), np.unique(
        values, return_inverse=True
    )
    codes = np.append(codes, len(unique_values))

    def count_overlaps(list_idx: int) -> np.ndarray:
        is_present = np.zeros(len(unique_values) + 1, np.int32)
        is_present[codes[offsets[list_idx] : offsets[list_idx + 1]]] = 1
        return np.add.reduceat(is_present[codes], offsets[:-1]) * (lengths > 0)

    return count_overlaps


def _find_merging_edges(
    tile: pa.RecordBatch, sequences: list[np.ndarray], method: OrderMinHash
) -> Iterator[tuple]:
    """Yield edges that merge a tile's classes. Only texts in different classes that share enough k-mers are aligned."""
    class_ids, blocks, paired_blocks = (
        tile[name].to_numpy() for name in ("class_id", "block", "other")
    )
    lengths = np.array([len(kmers) for kmers in sequences])
    lower_buckets = tile["lower_buckets"]
    count_shared_kmers = _make_overlap_counter(np.concatenate(sequences), lengths)
    count_shared_lower_buckets = _make_overlap_counter(
        lower_buckets.flatten().to_numpy(), lower_buckets.value_lengths().to_numpy()
    )
    (unique_class_ids, class_sizes), is_pending = np.unique(
        class_ids, return_counts=True
    ), np.ones(len(class_ids), bool)
    for i in np.flatnonzero(class_ids != unique_class_ids[class_sizes.argmax()]):
        is_pending[i] = False
        is_candidate = (
            is_pending
            & (blocks == paired_blocks[i])
            & (count_shared_lower_buckets(i) == 0)
        )
        if is_candidate.any():
            is_candidate &= (
                count_shared_kmers(i)
                >= method.similarity * np.maximum(lengths, lengths[i]) - 1e-6
            )
        for j in np.flatnonzero(is_candidate):
            if class_ids[i] != class_ids[j] and method.links(
                sequences[i], sequences[j]
            ):
                low, high = sorted((class_ids[i], class_ids[j]))
                class_ids = np.where(class_ids == high, low, class_ids)
                yield low, high


def _to_edge_batch(pairs: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(list(pairs), np.int64).reshape(-1, 2)
    return pa.record_batch(
        {"low": endpoints.min(axis=1), "high": endpoints.max(axis=1)}
    )

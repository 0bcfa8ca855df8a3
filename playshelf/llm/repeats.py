"""Suffix-array deduplication: remove every passage of a minimum length that occurs more than once.

A *window* is a fixed number of bytes or whole words starting at some position in a text. Its *anchor* is its minimizer:
the fixed-width substring with the lowest hash, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Spark partitions segments into shards by anchor, which co-locates all occurrences of a window,
and each shard finds its duplicates using a Burrows-Wheeler transform of its own bytes or words (see ``bwt``).

A segment whose anchor occurs only once can't contain a duplicate and is filtered out. Identical segments, identified
by 128 bits of hashes, are shuffled once with a count. If every segment of an anchor has an exact copy, they are
duplicates in full and skip the search. Segments of a hot anchor, one that would overflow a shard, are split again
with a wider anchor. The widest anchor is the whole window, so every group ends up small and no window is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    flatten_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hash64,
    align_batches_to_groups,
)
from playshelf.llm.bwt import occurrences
from playshelf.llm.words import non_whitespace_mask, hash_byte_ranges
from playshelf.operators.skew import fan_out, lookup_join, hint_shuffle
from playshelf.scratch import materialize, materialize_with_metrics

# Target shard size, and the maximum total segment bytes per anchor.
SHARD_BYTES = 2**18

# Number of windows hashed per chunk, and the maximum number of windows per segment in periodic text.
_CHUNK_WINDOWS = 2**15
_PERIODIC_WINDOWS = 512

# Number of anchor widths, from the narrowest to the whole window.
_NUM_LEVELS = 4

_TEXT_BYTES_SQL = "coalesce(CAST(CAST(text AS string) AS binary), X'')"
_SEGMENT_SCHEMA = "id bigint, mark bigint, copies bigint, start int, size int, periodic boolean, anchor bigint, digest bigint"


class _WindowUnits(NamedTuple):
    """The units that make up windows: the concatenated ``values`` of all texts, delimited by ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None

    def bytes_of(
        self, unit_starts: np.ndarray, unit_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to start and stop byte offsets."""
        return (
            (unit_starts, unit_stops)
            if self.starts is None
            else (self.starts[unit_starts], self.stops[unit_stops - 1])
        )


@dataclass(frozen=True)
class _WindowRule:
    """Defines windows of ``length`` units: bytes or, with ``in_words``, word bigrams including their separator.

    Byte and word segments go through the same joins. Word segments are distinguished by negative anchors.
    """

    length: int
    in_words: bool = False

    def width(self, level: int) -> int:
        min_width = 1 + self.length // (6 if self.in_words else 13)
        return (
            min_width,
            1 + self.length // 2,
            self.length - self.length // 12,
            self.length,
        )[level]

    def units(self, data: np.ndarray, offsets: np.ndarray) -> _WindowUnits:
        if not self.in_words:
            return _WindowUnits(data, offsets)
        in_word = non_whitespace_mask(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        has_prev_word = np.ones(len(starts) + 1, bool)
        has_prev_word[np.searchsorted(starts, offsets)] = False
        starts = starts[has_prev_word[1:]]
        stops = stops[has_prev_word[:-1]]
        hashes = hash_byte_ranges(data, starts, stops) + (stops - starts).view(
            np.uint64
        )
        return _WindowUnits(hashes, np.searchsorted(starts, offsets), starts, stops)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    All occurrences are removed, including those that overlap or are in the same document. Matches never cross
    document boundaries and are computed on the original input. Each input row with a ``doc_id`` produces one output
    row, so duplicate rows count as repeats. The output columns are:

    - ``doc_id``, and ``row``, a struct of the input row's columns other than ``text``
    - ``n_bytes``: the UTF-8 length of the text, or 0 if null. Texts shorter than ``min_bytes`` are left intact.
    - ``removed``: the maximal removed spans, as ``start`` and ``stop`` byte offsets
    - ``kept``: the remaining bytes
    - ``text``: the remaining text, without partially removed characters; unchanged, even if null, if nothing is removed

    With ``min_words``, repeats of that many whole words, split on ASCII whitespace, are also removed regardless of
    byte length. ``by_bytes`` still holds the ``removed`` spans and ``kept`` bytes for ``min_bytes`` alone.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        F.struct(*passthrough_cols).alias("row"),
        *named_exprs(id="CAST(doc_id AS bigint)", mark="xxhash64(text)", text="text"),
    )
    rules = [
        _WindowRule(min_bytes),
        *([] if min_words is None else [_WindowRule(min_words - 1, in_words=True)]),
    ]
    spans = _find_repeated_spans(
        keyed_docs.selectExpr(
            "id", "mark", "1L AS copies", f"{_TEXT_BYTES_SQL} AS bytes"
        ),
        rules,
        shard_bytes,
    )
    # Mark the UDF nondeterministic so that Spark doesn't duplicate the call into filters on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, text string"
    ).asNondeterministic()
    remainder_cols = {
        f"rest_{n}": remove_spans_udf(
            F.expr(f"if({n} IS NULL, NULL, {_TEXT_BYTES_SQL})"), n
        )
        for n in ("removed", "by_bytes")
    }
    return (
        lookup_join(keyed_docs, hint_shuffle(spans), ["id", "mark"], "left")
        .withColumns(remainder_cols)
        .selectExpr(
            "id AS doc_id",
            "row",
            "coalesce(octet_length(text), 0) AS n_bytes",
            "coalesce(removed, array()) AS removed",
            f"coalesce(rest_removed.kept, {_TEXT_BYTES_SQL}) AS kept",
            "coalesce(rest_removed.text, text) AS text",
            f"struct(coalesce(by_bytes, array()) AS removed, coalesce(rest_by_bytes.kept, {_TEXT_BYTES_SQL}) AS kept) by_bytes",
        )
    )


def apply_repeat_removal(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return ``docs`` with repeats removed from ``text``, and ``n_chars`` updated if that column exists.

    Documents that consist entirely of repeats are dropped.
    """
    deduped = remove_repeats(docs, min_bytes, min_words=min_words).filter(
        "size(removed) = 0 OR text != ''"
    )
    overrides = {
        "text": "text",
        "n_chars": "if(size(removed) = 0, row.n_chars, char_length(text))",
    }
    return deduped.select(
        *(
            (F.expr(overrides[n]) if n in overrides else deduped["row"][n]).alias(n)
            for n in docs.columns
        )
    )


def _find_repeated_spans(
    sources: DataFrame, rules: list[_WindowRule], shard_bytes: int, level: int = 0
) -> DataFrame:
    """Return the maximal ``removed`` and ``by_bytes`` spans of each source with repeats, keyed by ``id`` and ``mark``."""
    segments = materialize(
        sources.mapInArrow(
            partial(_extract_segments, rules=rules, level=level), _SEGMENT_SCHEMA
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(*named_exprs(recurs="sum(copies) > 1 OR max(periodic)"))
        .filter("recurs")
    )
    segments = materialize(
        lookup_join(segments, hint_shuffle(repeated_anchors), ["anchor"], "left_semi")
    )
    candidates = _find_candidate_segments(
        segments, shard_bytes if level + 1 < _NUM_LEVELS else 2**62
    )
    with_bytes, metrics = materialize_with_metrics(
        _attach_segment_bytes(candidates.filter("NOT all_copies"), sources),
        hot="count_if(hot)",
    )
    shards = fan_out(with_bytes.filter("NOT hot"), "anchor").sortWithinPartitions(
        "anchor"
    )
    search_fn = partial(_search_shards, rules=rules, shard_bytes=shard_bytes)
    spans = shards.mapInArrow(
        search_fn, "anchor bigint, digest bigint, start int, stop int"
    )
    spans = spans.union(
        candidates.filter("all_copies").selectExpr("anchor", "digest", "0", "size")
    )
    if metrics["hot"]:
        hot_segments = fan_out(
            with_bytes.filter("hot").selectExpr(
                "anchor AS id", "digest AS mark", "copies", "bytes"
            ),
            "mark",
        )
        hot_spans = _find_repeated_spans(hot_segments, rules, shard_bytes, level + 1)
        spans = spans.union(hot_spans.selectExpr("id", "mark", "inline(removed)"))
    segment_offsets = segments.selectExpr(
        "id", "mark", "anchor", "digest", "start AS shift"
    )
    source_spans = lookup_join(
        segment_offsets, hint_shuffle(spans), ["anchor", "digest"]
    )
    source_spans = source_spans.selectExpr(
        "id",
        "mark",
        "anchor >= 0 AS in_bytes",
        "shift + start AS start",
        "shift + stop AS stop",
    )
    span_filters = {"removed": "true", "by_bytes": "in_bytes"}
    endpoint_aggs = {
        f"{name}_{endpoint}s": f"sort_array(collect_list({endpoint}) FILTER (WHERE {condition}))"
        for name, condition in span_filters.items()
        for endpoint in ("start", "stop")
    }
    merge_exprs = (
        f"{_merge_spans_sql(f'{name}_starts', f'{name}_stops')} AS {name}"
        for name in span_filters
    )
    return materialize(
        source_spans.distinct()
        .groupBy("id", "mark")
        .agg(*named_exprs(**endpoint_aggs))
        .selectExpr("id", "mark", *merge_exprs)
    )


def _merge_spans_sql(starts: str, stops: str) -> str:
    """Build SQL that merges overlapping or adjacent spans, given independently sorted starts and stops.

    A merged span ends wherever a stop precedes the next start.
    """
    merged_starts = (
        f"filter({starts}, (start, i) -> i = 0 OR start > get({stops}, i - 1))"
    )
    merged_stops = f"filter({stops}, (stop, i) -> i = size({stops}) - 1 OR stop < get({starts}, i + 1))"
    return f"zip_with({merged_starts}, {merged_stops}, (a, b) -> named_struct('start', a, 'stop', b))"


def _find_candidate_segments(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate segments, summing their ``copies`` and adding the per-anchor ``hot`` and ``all_copies`` flags."""
    agg_exprs = named_exprs(copies="sum(copies)", first="min(struct(id, mark, start))")
    deduped = materialize(segments.groupBy("anchor", "digest", "size").agg(*agg_exprs))
    anchor_flags = deduped.groupBy("anchor").agg(
        *named_exprs(hot=f"sum(size) > {shard_bytes:d}", all_copies="min(copies) > 1")
    )
    flagged = lookup_join(deduped, hint_shuffle(anchor_flags), ["anchor"])
    return flagged.selectExpr(
        "first.*", "size", "anchor", "digest", "copies", "hot", "all_copies"
    )


def _attach_segment_bytes(segments: DataFrame, sources: DataFrame) -> DataFrame:
    """Slice each segment's bytes from its source. Sources are deduplicated so that each segment is emitted once."""
    segments_by_source = segments.groupBy("id", "mark").agg(
        *named_exprs(
            wanted="collect_list(struct(start, size, anchor, digest, copies, hot))"
        )
    )
    joined = (
        sources.select("id", "mark", "bytes")
        .dropDuplicates(["id", "mark"])
        .join(hint_shuffle(segments_by_source), ["id", "mark"])
    )
    return joined.mapInArrow(
        _slice_segments,
        "anchor bigint, digest bigint, copies bigint, hot boolean, bytes binary",
    )


def _slice_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", 2**21):
        data, offsets = flatten_bytes(batch["bytes"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["wanted"].value_lengths())
            + segments["start"].to_numpy()
        )
        slices = [
            data[start:stop].tobytes()
            for start, stop in zip(starts, starts + segments["size"].to_numpy())
        ]
        yield segments.drop_columns(["start", "size"]).append_column(
            "bytes", pa.array(slices, pa.binary())
        )


def _remove_spans(strings: pa.Array, removed: pa.Array) -> pa.Array:
    """Return the content outside the removed spans as raw bytes and as valid UTF-8, or null if nothing is removed."""
    remainders = [None] * len(strings)
    for row in np.flatnonzero(removed.is_valid()):
        data, bounds = strings[row].as_py(), [
            0,
            *(endpoint for span in removed[row].as_py() for endpoint in span.values()),
            None,
        ]
        parts = [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        remainders[row] = b"".join(parts), "".join(
            part.decode(errors="ignore") for part in parts
        )
    return pa.array(remainders, pa.struct({"kept": pa.binary(), "text": pa.string()}))


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` positions by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values."""
    prefixes, prefix_width = data, 1
    if data.dtype == np.uint8:
        prefix_width = min(width, 8)
        prefixes = sliding_uint64(data)[: len(data) - prefix_width + 1] & np.uint64(
            2 ** (8 * prefix_width) - 1
        )
    return mix_hash64(
        _sliding_reduce(
            prefixes, prefix_width, width, lambda left, right: mix_hash64(left) + right
        )
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and anchors of the windows whose anchor position differs from the previous window's."""
    starts, anchors = [], []
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        hashes = _window_hashes(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length], width
        )
        keys = hashes & np.uint64(2**64 - 2**32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_reduce(keys, 1, length - width + 1, np.minimum)
        # Chunks overlap by one window, which is reported by the earlier chunk.
        changes = run_offsets(min_keys)[int(chunk_start > 0) : -1]
        starts.append(changes + chunk_start)
        anchors.append(hashes[min_keys[changes].astype(np.uint32)])
    return np.concatenate(starts), np.concatenate(anchors)


def _extract_segments(
    batches: Batches, rules: list[_WindowRule], level: int
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata for each source. In recursive calls, each source is a segment and its id is an anchor."""
    for batch in split_batches_by_bytes(batches, "bytes", 2**20):
        for rule in rules:
            rule_batch = (
                batch.filter((batch["id"].to_numpy() < 0) == rule.in_words)
                if level
                else batch
            )
            yield from _extract_rule_segments(
                rule, rule_batch, rule.width(level), rules[0].length
            )


def _extract_rule_segments(
    rule: _WindowRule, batch: pa.RecordBatch, width: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments for a single rule. A segment is ``periodic`` if its anchor recurs within it."""
    data, offsets = flatten_bytes(batch["bytes"])
    units = rule.units(data, offsets)
    if np.diff(units.offsets).max(initial=0) < rule.length:
        return
    changes, anchors = _find_anchor_changes(units.values, rule.length, width)
    start_limits = np.maximum(units.offsets[1:] - rule.length + 1, units.offsets[:-1])
    boundaries = np.unique(np.concatenate([changes, units.offsets, start_limits]))
    source_idx = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[source_idx]
    starts, stops, source_idx = (
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
        source_idx[in_bounds],
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1] >> np.uint64(
        1
    ) | np.uint64(rule.in_words << 63)

    anchor_runs = run_offsets(source_idx, anchors)
    split_idx = (
        starts - np.repeat(starts[anchor_runs[:-1]], np.diff(anchor_runs))
    ) // _PERIODIC_WINDOWS
    segment_runs = run_offsets(source_idx, anchors, split_idx)
    first_idx = segment_runs[:-1]
    last_idx = segment_runs[1:] - 1
    if rule.in_words:
        # Word windows of at least ``min_bytes`` are already covered by the byte rule.
        short_window_cumsum = lengths_to_offsets(
            units.stops[rule.length - 1 :] - units.starts[: 1 - rule.length or None]
            < min_bytes
        )
        has_short_window = (
            short_window_cumsum[stops[last_idx]]
            > short_window_cumsum[starts[first_idx]]
        )
        first_idx = first_idx[has_short_window]
        last_idx = last_idx[has_short_window]
    (starts, stops), source_idx = (
        units.bytes_of(starts[first_idx], stops[last_idx] + rule.length - 1),
        source_idx[first_idx],
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_64_intdigest(view[a:b])
        for a, b in zip(starts.tolist(), stops.tolist())
    ]
    yield pa.record_batch(
        {
            **{name: batch[name].take(source_idx) for name in ("id", "mark", "copies")},
            "start": (starts - offsets[source_idx]).astype(np.int32),
            "size": (stops - starts).astype(np.int32),
            "periodic": last_idx > first_idx,
            "anchor": anchors[first_idx].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
    )


def _search_shards(
    batches: Batches, rules: list[_WindowRule], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by runs of repeated windows. The input segments must be sorted by anchor."""
    for segments in align_batches_to_groups(
        split_batches_by_bytes(batches, "bytes", shard_bytes), "anchor"
    ):
        for rule in rules:
            rule_segments = segments.filter(
                (segments["anchor"].to_numpy() < 0) == rule.in_words
            )
            if rule_segments and (
                shard := rule_segments.filter(
                    _repeat_candidate_mask(rule_segments, rule)
                )
            ):
                yield _search_shard(shard, rule)


def _repeat_candidate_mask(shard: pa.RecordBatch, rule: _WindowRule) -> np.ndarray:
    """Return a mask of the segments that need the BWT search. Most share only an anchor, not a full window hash."""
    units = rule.units(*flatten_bytes(shard["bytes"]))
    window_counts = np.diff(units.offsets) - rule.length + 1
    hashes = _window_hashes(units.values, rule.length)[
        concat_ranges(units.offsets[:-1], window_counts)
    ]
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_candidate = shard["copies"].to_numpy() > 1
    is_candidate[
        np.searchsorted(
            np.cumsum(window_counts),
            np.flatnonzero(np.bincount(codes)[codes] > 1),
            "right",
        )
    ] = True
    return is_candidate


def _search_shard(shard: pa.RecordBatch, rule: _WindowRule) -> pa.RecordBatch:
    data, offsets = flatten_bytes(shard["bytes"])
    units = rule.units(data, offsets)
    symbols = (
        pa.array(units.values).dictionary_encode().indices.to_numpy()
        if rule.in_words
        else data
    )
    window_counts = np.diff(units.offsets) - rule.length + 1
    weights = np.zeros(len(symbols), np.int64)
    weights[concat_ranges(units.offsets[:-1], window_counts)] = np.repeat(
        shard["copies"].to_numpy(), window_counts
    )
    repeat_starts = np.flatnonzero(
        (weights > 0) & (occurrences(symbols, weights, rule.length) > 1)
    )
    segment_idx = np.searchsorted(units.offsets, repeat_starts, "right") - 1
    runs = run_offsets(segment_idx, repeat_starts - np.arange(len(repeat_starts)))
    starts, stops = units.bytes_of(
        repeat_starts[runs[:-1]], repeat_starts[runs[1:] - 1] + rule.length
    )
    segment_idx = segment_idx[runs[:-1]]
    return pa.record_batch(
        {
            "anchor": shard["anchor"].take(segment_idx),
            "digest": shard["digest"].take(segment_idx),
            "start": (starts - offsets[segment_idx]).astype(np.int32),
            "stop": (stops - offsets[segment_idx]).astype(np.int32),
        }
    )

"""Approximate nearest neighbours by inner product: a graph built by NN-descent (Dong et al., 2011), searched greedily.

The graph is a single edge table over all vectors, and both construction and search are iterative joins. Every task
and intermediate table holds a bounded number of rows per vector or per slot in a query's beam. Vectors are shuffled
as quantized *codes*: a scale and 24-bit integers, which like single precision can distinguish near duplicates. Inner
products of codes are exact, so a pair gets the same score wherever it is computed.

With random initialization, NN-descent takes more iterations and converges to a worse graph as the table grows, and
search must compensate with an ever wider beam. Large tables are therefore initialized from cells of vectors with
similar directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    run_offsets,
    align_batches_to_groups,
)
from playshelf.llm.exact_search import top_inner_products
from playshelf.llm.vectors import VectorTable, to_padded_matrix
from playshelf.operators.skew import (
    NARROW_ROW_BYTES,
    fan_out,
    lookup_join,
    rank_across_partitions,
    hint_shuffle,
    hint_by_size,
    top_n,
)
from playshelf.scratch import materialize, materialize_with_metrics, write_scratch

# Number of queries that also run through exact search, to estimate recall.
SAMPLE_QUERIES = 400

# A search has stalled if doubling the beam leaves at least this fraction of the previous miss rate.
STALL_RATIO = 0.75

# Limits on the cells assigned to one vector, and on the total components of the vectors sampled as cell centers.
MAX_CELLS_PER_NODE = 64
CENTER_COMPONENTS = 2**21

# An edge is marked fresh (new) until it has been used in a join.
_EDGE_SCHEMA = "node bigint, other bigint, score double, fresh boolean"
_NEG_INFINITY = "double('-inf')"
_MAX_ABS_COMPONENT = "array_max(transform(vector, x -> abs(double(x))))"
_BATCH_BYTES = 2**20
_CHUNK_ROWS = 128


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for graph construction.

    Each node keeps ``degree`` neighbours, and receives its top ``proposals`` candidates from every neighbourhood
    it belongs to. NN-descent stops when the fraction of new edges falls to ``settled``, or after ``iterations``.
    Initial neighbours come from cells of about ``cell_size`` vectors, or are random if the table fills only a few.
    """

    degree: int = 32
    proposals: int = 4
    settled: float = 0.25
    iterations: int = 30
    cell_size: int = 2048


class NeighbourGraph:
    """A graph index over ``items``, a table of ``vec_id`` and ``embedding`` read as described in ``VectorTable``.

    Zero vectors are also excluded. Identical vectors are deduplicated into one node, identified by their lowest id.
    """

    def __init__(self, items: DataFrame, config: NNDescentConfig = NNDescentConfig()):
        items = VectorTable(_filter_nonzero_vectors(items))
        self.dimensions = items.dimensions
        self.descent = config
        nodes = items.rows.groupBy("vector").agg(*named_exprs(node="min(id)"))
        self.nodes, metrics = materialize_with_metrics(
            self._with_codes(nodes), count="count(*)", peak=f"max({_MAX_ABS_COMPONENT})"
        )
        self.items = items.rows
        self.size = metrics["count"]
        self.peak = metrics["peak"] or 0.0
        self.codes = self.nodes.select("node", "code")
        self.links = self._descend()
        self.recalls: dict[int, float] = {}

    def search(
        self, queries: DataFrame, k: int = 20, beam: int = 160, min_recall: float = 0.92
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest items, excluding its own id and breaking ties by lowest id.

        Each query keeps its top ``beam`` candidate nodes. Every hop scores the neighbours of the unexpanded
        candidates, until none remain. A query starts at the node with the same vector, or else at the entry point.

        Recall is then estimated on a sample of the queries. Until it is three standard errors above ``min_recall``,
        all queries continue with the beam doubled. If recall barely improves, the graph doesn't lead to the missing
        neighbours, so each query also gets as many random entry points as its beam holds. The sample's exact results
        are only used for evaluation: every output row comes from graph traversal. ``recalls`` records the latest
        search's recall at each beam width tried.

        Columns: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the original vectors.
        """
        query_table = VectorTable(_filter_nonzero_vectors(queries))
        queries = materialize(
            self._with_codes(query_table.rows.withColumnRenamed("id", "node"))
        )
        start_nodes = lookup_join(
            queries,
            hint_shuffle(self.nodes.selectExpr("vector", "node AS other")),
            ["vector"],
            "left",
        )
        candidates = queries.sparkSession.createDataFrame(
            [], f"{_EDGE_SCHEMA}, rank int"
        ).limit(0)
        beam = max(beam, k + 1)
        query_codes = hint_by_size(
            queries.select("node", "code"), query_table.count, self._row_bytes()
        )
        sample = (
            query_table.rows.selectExpr("*", "xxhash64(id, 'recall') AS draw")
            .orderBy("draw")
            .limit(SAMPLE_QUERIES)
        )
        exact = materialize(self._exact(sample, k))
        self.recalls, frontier_size, num_entry_points = {}, query_table.count, 0
        while True:
            candidates = self._walk(
                start_nodes, frontier_size, candidates, query_codes, beam
            )
            results = materialize(self._rescore(candidates, queries, k))
            self.recalls[beam], std_error = _estimate_recall(
                results, exact, query_table.count
            )
            if (
                self.recalls[beam] - 3 * std_error >= min_recall
                or num_entry_points == self.size
            ):
                return results
            # Neighbours that didn't fit in the beam were discarded, so every node in it is expanded again.
            start_nodes = candidates.select("node", "other")
            num_entry_points = 0
            if 1 - self.recalls[beam] >= STALL_RATIO * (
                1 - self.recalls.get(beam // 2, 0)
            ):
                num_entry_points = min(2 * beam, self.size)
                start_nodes = start_nodes.union(
                    self._entries(queries, num_entry_points)
                )
            frontier_size = query_table.count * (beam + num_entry_points)
            beam = 2 * beam

    def _entries(self, queries: DataFrame, count: int) -> DataFrame:
        """Sample ``count`` distinct random entry points for each query."""
        index_expr = f"(pmod(xxhash64(node, 'entry'), {self.size}) + step) % {self.size} + 1 AS lot"
        sampled_indices = queries.selectExpr(
            "node", f"explode(sequence(1, {count})) AS step"
        ).selectExpr("node", index_expr)
        return lookup_join(
            sampled_indices, hint_by_size(self._lots, self.size), ["lot"]
        ).select("node", "other")

    @cached_property
    def _lots(self) -> DataFrame:
        """A random permutation of the nodes, with each node's 1-based index in ``lot``."""
        nodes = self.codes.selectExpr(
            "node AS other", "xxhash64(node) AS draw", "0 AS everyone"
        )
        ranked = rank_across_partitions(
            nodes, ["everyone"], [F.asc("draw"), F.asc("other")]
        )
        return ranked.selectExpr("other", "rank AS lot")

    def _exact(self, queries: DataFrame, k: int) -> DataFrame:
        columns = "id AS vec_id", "CAST(vector AS array<double>) AS embedding"
        return top_inner_products(
            queries.selectExpr(*columns), self.items.selectExpr(*columns), k
        )

    def _walk(
        self,
        start_nodes: DataFrame,
        frontier_size: int,
        candidates: DataFrame,
        query_codes: DataFrame,
        beam: int,
    ) -> DataFrame:
        """Run beam search from ``start_nodes`` (at most ``frontier_size`` rows) until every beam is fully expanded."""
        frontier = start_nodes.selectExpr("node", "other", f"{_NEG_INFINITY} AS floor")
        while frontier_size:
            # Once few queries remain active, broadcast them to avoid shuffling the adjacency lists.
            active_queries = hint_by_size(
                lookup_join(frontier, query_codes, ["node"]),
                frontier_size,
                self._row_bytes(),
            )
            expanded = lookup_join(self.links, active_queries, ["other"]).select(
                "node", "code", "floor", "ids", "codes"
            )
            scored = expanded.mapInArrow(
                partial(_score_neighbours, dimensions=self.dimensions), _EDGE_SCHEMA
            )
            candidates, frontier_size = _merge_edges(candidates, scored, beam)
            frontier = candidates.filter("fresh").select("node", "other", "floor")
        return candidates

    def _descend(self) -> DataFrame:
        """Let the neighbours of each node meet, again and again, and return the final ``_links``."""
        degree = self.descent.degree
        spark = self.codes.sparkSession
        num_buckets = max(1, self.size // degree)
        random_buckets_expr = f"transform(array(0, 1), deal -> 2 * pmod(xxhash64(node, deal), {num_buckets}) + deal)"
        members = self.codes.selectExpr(
            "*",
            f"explode({random_buckets_expr}) AS pivot",
            "true AS fresh",
            f"{_NEG_INFINITY} AS floor",
        )
        use_cells = self.size > 4 * self.descent.cell_size
        random_edges = self._meet(members, 2 if use_cells else degree)
        edges, num_new_edges = _merge_edges(
            spark.createDataFrame([], _EDGE_SCHEMA).limit(0), random_edges, degree
        )
        long_range_edges = edges.filter("rank <= 2")
        if use_cells:
            edges, num_new_edges = _merge_edges(edges, self._meet_in_cells(), degree)
        for iteration in range(self.descent.iterations):
            if num_new_edges <= self.descent.settled * degree * self.size:
                break
            neighbourhoods = _build_neighbourhoods(
                edges, 2 * degree, f"xxhash64(node, pivot, {iteration})"
            )
            # Write to a table, because self-joining a checkpoint in a loop squares Spark's size estimate.
            node_state = write_scratch(
                edges.filter("rank = 1")
                .select("node", "floor")
                .join(self._sized(self.codes), "node")
            )
            members = lookup_join(neighbourhoods, self._sized(node_state), ["node"])
            edges, num_new_edges = _merge_edges(
                edges, self._meet(members, self.descent.proposals), degree
            )
        return self._links(edges, long_range_edges)

    def _meet_in_cells(self) -> DataFrame:
        """Find each node's best candidates in the cells of its nearest centers. Oversized cells are split by salting."""
        cell_size = self.descent.cell_size
        dimensions = self.dimensions
        # Even for unstructured vectors, this many cells puts about 90% of true neighbours in a shared cell.
        cells_per_node = min(
            ceil(4 * (self.size / cell_size) ** 0.4), MAX_CELLS_PER_NODE
        )
        num_cells = min(
            cells_per_node * self.size // cell_size,
            max(CENTER_COMPONENTS // dimensions, cells_per_node),
            self.size,
        )
        sample = (
            self.codes.selectExpr("node", "xxhash64(node, 'center') AS draw")
            .orderBy("draw")
            .limit(num_cells)
        )
        sample = (
            self.codes.join(hint_by_size(sample, num_cells), "node")
            .toArrow()
            .sort_by("draw")
        )
        quantized = _decode_vectors(sample["code"].combine_chunks(), dimensions)[1]
        unit_vectors = (
            quantized / np.maximum(np.linalg.norm(quantized, axis=1, keepdims=True), 1)
        ).astype(np.float32)
        centers = self.codes.sparkSession.sparkContext.broadcast(unit_vectors)

        assign_cells = partial(
            _assign_cells, centers=centers, joined=min(cells_per_node, num_cells)
        )
        assignments = materialize(
            self.codes.mapInArrow(
                assign_cells, "node bigint, code binary, cells array<bigint>"
            )
        )
        members = assignments.selectExpr("node", "code", "explode(cells) AS cell")
        salt_counts = members.groupBy("cell").agg(
            *named_exprs(parts=f"ceil(count(*) / {2 * cell_size})")
        )
        salted_key_expr = (
            f"cell + {num_cells} * pmod(xxhash64(node, cell), parts) AS pivot"
        )
        salted_members = lookup_join(
            members, hint_by_size(salt_counts, num_cells), ["cell"]
        ).selectExpr("node", "code", salted_key_expr)
        local_join = partial(
            _join_within_cells, dimensions=dimensions, proposals=self.descent.proposals
        )
        return (
            fan_out(salted_members, "pivot")
            .sortWithinPartitions("pivot", "node")
            .mapInArrow(local_join, _EDGE_SCHEMA)
        )

    def _links(self, edges: DataFrame, long_range_edges: DataFrame) -> DataFrame:
        """Build adjacency lists: per node ``other``, the ``ids`` and ``codes`` of itself and its neighbours.

        Storing the codes inline makes each hop a single join. A few edges from the random initialization connect
        clusters. The entry point is a null node that links to a fixed sample.
        """
        neighbourhoods = _build_neighbourhoods(
            edges, 2 * self.descent.degree, "score DESC, node"
        ).select("pivot", "node")
        sample = (
            self.codes.selectExpr("node", "xxhash64(node) AS draw")
            .orderBy("draw")
            .limit(8 * self.descent.degree)
        )
        pairs = (
            neighbourhoods.union(long_range_edges.select("node", "other"))
            .union(self.codes.select("node", "node"))
            .union(sample.selectExpr("NULL", "node"))
        )
        pairs_with_codes = lookup_join(pairs, self._sized(self.codes), ["node"])
        adjacency = pairs_with_codes.groupBy("pivot").agg(
            *named_exprs(near="collect_list(struct(node, string(code) AS code))")
        )
        codes_expr = "binary(concat_ws('', near.code)) AS codes"
        return materialize(
            adjacency.selectExpr("pivot AS other", "near.node AS ids", codes_expr)
        )

    def _rescore(self, candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Rerank, using the original vectors, all candidates within quantization error of a beam's top ``k + 1``."""
        ids_by_vector = top_n(self.items, ["vector"], "id", k + 1).groupBy("vector")
        ids_by_vector = ids_by_vector.agg(
            *named_exprs(other="min(id)", ids="collect_list(id)")
        )
        # Each component of a code is off by at most half a quantization step, and two scores are compared.
        tolerance_expr = f"{_MAX_ABS_COMPONENT} * {2 * self.dimensions / _max_quantized_value(self.dimensions) * self.peak!r}D AS slack"
        query_vectors = hint_shuffle(
            queries.selectExpr("node", "vector AS asked", tolerance_expr)
        )
        pairs = candidates.selectExpr(
            "node", "other", "score", f"{_score_at_rank_sql(k + 1)} AS needed"
        ).join(query_vectors, "node")
        pairs = pairs.filter("score + slack >= needed").select("node", "other", "asked")
        score_expr = "aggregate(zip_with(asked, vector, (x, y) -> coalesce(double(x) * y, 0)), 0D, (total, z) -> total + z)"
        scored = lookup_join(pairs, hint_shuffle(ids_by_vector), ["other"]).selectExpr(
            "node AS query_id", f"{score_expr} AS score", "ids"
        )
        results = scored.selectExpr(
            "query_id", "score", "explode(ids) AS vec_id"
        ).filter("vec_id != query_id")
        return top_n(results, ["query_id"], "score DESC, vec_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _meet(self, members: DataFrame, proposals: int) -> DataFrame:
        sorted_members = members.repartition("pivot").sortWithinPartitions(
            "pivot", "node", "fresh"
        )
        return sorted_members.mapInArrow(
            partial(
                _join_within_neighbourhoods,
                dimensions=self.dimensions,
                proposals=proposals,
            ),
            _EDGE_SCHEMA,
        )

    def _sized(self, per_node_df: DataFrame) -> DataFrame:
        return hint_by_size(per_node_df, self.size, self._row_bytes())

    def _with_codes(self, df: DataFrame) -> DataFrame:
        schema = df.selectExpr("*", "CAST(NULL AS binary) AS code").schema
        return df.mapInArrow(partial(_encode, dimensions=self.dimensions), schema)

    def _row_bytes(self) -> int:
        return NARROW_ROW_BYTES + _quantized_dtype(self.dimensions).itemsize


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "embedding").filter("exists(embedding, x -> x != 0)")


def _estimate_recall(
    results: DataFrame, exact: DataFrame, num_queries: int
) -> tuple[float, float]:
    """Return mean recall and its standard error, treating the queries in ``exact`` as a sample of ``num_queries``."""
    join_keys = ["query_id", "vec_id"]
    exact_with_hits = exact.select(*join_keys).join(
        hint_shuffle(results.selectExpr(*join_keys, "1 AS hit")), join_keys, "left"
    )
    query_counts = (
        exact_with_hits.groupBy("query_id")
        .agg(*named_exprs(hits="count(hit)", wanted="count(*)"))
        .drop("query_id")
        .collect()
    )
    if not query_counts:
        return 1.0, 0.0
    hits, expected = np.array(query_counts).T
    return float(hits.sum() / expected.sum()), float(
        np.std(hits / expected) * np.sqrt(1 / len(hits) - 1 / num_queries)
    )


def _build_neighbourhoods(
    edges: DataFrame, max_size: int, reverse_order_by: str
) -> DataFrame:
    """Return up to ``max_size`` rows per ``pivot``: its neighbours first, then its reverse neighbours.

    NN-descent samples the reverse neighbours, because a hub can have arbitrarily many.
    """
    bidirectional = edges.selectExpr(
        "score",
        "fresh",
        "stack(2, node, other, 0, other, node, 1) AS (pivot, node, reverse)",
    )
    selected = top_n(bidirectional, ["pivot"], f"reverse, {reverse_order_by}", max_size)
    # Mutual neighbours are selected twice. Deduplicate them so that their codes are only shuffled once.
    return selected.groupBy("pivot", "node").agg(*named_exprs(fresh="max(fresh)"))


def _merge_edges(
    edges: DataFrame, candidate_edges: DataFrame, max_edges: int
) -> tuple[DataFrame, int]:
    """Merge existing and candidate edges, and return each node's top ``max_edges`` and the number of new edges.

    Each edge carries its ``rank`` and its node's ``floor``: the score threshold for further candidates.
    """
    all_edges = edges.selectExpr("node", "other", "score", "false AS fresh").union(
        candidate_edges
    )
    ranked = all_edges.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY node ORDER BY score DESC, other) AS rank"
    )
    top_edges = (
        ranked.filter(f"rank <= {max_edges:d}")
        .groupBy("node", "other", "score", "rank")
        .agg(*named_exprs(fresh="min(fresh)"))
    )
    top_edges, metrics = materialize_with_metrics(
        top_edges.selectExpr("*", f"{_score_at_rank_sql(max_edges)} AS floor"),
        fresh="count_if(fresh)",
    )
    return top_edges, metrics["fresh"]


def _score_at_rank_sql(rank: int) -> str:
    return f"max(if(rank = {rank:d}, score, {_NEG_INFINITY})) OVER (PARTITION BY node)"


def _max_quantized_value(dimensions: int) -> int:
    """Return the largest value that fits in 24 bits and keeps inner products within a double's 53-bit significand."""
    return min(2**23 - 1, isqrt(2**53 // dimensions))


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [("scale", "<f8"), ("high", "<i2", (dimensions,)), ("low", "u1", (dimensions,))]
    )


def _decode_vectors(codes: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    records = flatten_bytes(codes)[0].view(_quantized_dtype(dimensions))
    quantized = np.left_shift(records["high"], 8, dtype=np.int32)
    quantized |= records["low"]
    return records["scale"], quantized.astype(np.float64)


def _encode(batches: Batches, dimensions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_length = max(
            dimensions, batch["vector"].value_lengths().to_numpy().max(initial=0)
        )
        vectors = to_padded_matrix(batch["vector"], max_length)[:, :dimensions].astype(
            np.float64
        )
        codes = np.empty(len(vectors), _quantized_dtype(dimensions))
        codes["scale"] = np.maximum(
            np.abs(vectors).max(axis=1) / _max_quantized_value(dimensions),
            np.finfo(float).tiny,
        )
        codes["high"], codes["low"] = np.divmod(
            np.round(vectors / codes["scale"][:, None]), 256
        )
        yield batch.append_column(
            "code",
            to_binary_array(
                codes.view(np.uint8), codes.itemsize * np.arange(len(codes) + 1)
            ),
        )


def _assign_cells(
    batches: Batches, centers: Broadcast, joined: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column with the indices of each node's ``joined`` nearest centers by cosine similarity."""
    for batch in batches:
        for chunk_start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk = batch.slice(chunk_start, _CHUNK_ROWS)
            similarities = (
                _decode_vectors(chunk["code"], centers.value.shape[1])[1].astype(
                    np.float32
                )
                @ centers.value.T
            )
            cells = np.argpartition(similarities, -joined)[:, -joined:]
            yield chunk.append_column(
                "cells",
                to_list_array(cells.ravel(), joined * np.arange(len(cells) + 1)),
            )


def _join_within_cells(
    batches: Batches, dimensions: int, proposals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's best candidate edges per cell. They are selected in single precision, then scored exactly."""
    for batch in align_batches_to_groups(
        split_batches_by_bytes(batches, "code", _BATCH_BYTES), "pivot"
    ):
        for start, stop in pairwise(run_offsets(batch["pivot"].to_numpy())):
            cell = batch.slice(start, stop - start)
            nodes, (scales, quantized) = cell["node"].to_numpy(), _decode_vectors(
                cell["code"], dimensions
            )
            sources = quantized.astype(np.float32)
            targets = (quantized.T * (scales / scales.max())).astype(
                np.float32, order="C"
            )
            neighbours_by_rank = np.empty(
                (min(proposals, len(nodes) - 1), len(nodes)), np.int64
            )
            for chunk_start in range(0, len(nodes), _CHUNK_ROWS):
                scores = sources[chunk_start : chunk_start + _CHUNK_ROWS] @ targets
                rows = np.arange(len(scores))
                excluded_idx = chunk_start + rows
                for neighbour_idx in neighbours_by_rank:
                    scores[rows, excluded_idx] = -np.inf
                    neighbour_idx[chunk_start + rows] = excluded_idx = scores.argmax(
                        axis=1
                    )
            for neighbour_idx in neighbours_by_rank:
                exact_scores = np.einsum(
                    "pd,pd->p", quantized, quantized[neighbour_idx]
                ) * (scales * scales[neighbour_idx])
                yield _build_new_edge_batch(nodes, nodes[neighbour_idx], exact_scores)


def _join_within_neighbourhoods(
    batches: Batches, dimensions: int, proposals: int
) -> Iterator[pa.RecordBatch]:
    """Score each neighbourhood's members pairwise, and yield each member's best candidate edges above its ``floor``.

    Pairs in which neither member is ``fresh`` are skipped, because they have already been compared.
    """
    for batch in align_batches_to_groups(
        split_batches_by_bytes(batches, "code", _BATCH_BYTES), "pivot"
    ):
        batch = batch.take(
            run_offsets(batch["pivot"].to_numpy(), batch["node"].to_numpy())[1:] - 1
        )
        offsets = run_offsets(batch["pivot"].to_numpy())
        padded_idx = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        is_valid, padded_idx = padded_idx < offsets[1:, None], np.minimum(
            padded_idx, batch.num_rows - 1
        )
        scales, quantized = (
            values[padded_idx] for values in _decode_vectors(batch["code"], dimensions)
        )
        nodes, is_new, thresholds = (
            np.asarray(batch[name])[padded_idx] for name in ("node", "fresh", "floor")
        )

        scores = (
            quantized
            @ quantized.transpose(0, 2, 1)
            * (scales[:, :, None] * scales[:, None])
        )
        is_new_pair = (
            (is_new[:, :, None] | is_new[:, None])
            & is_valid[:, None]
            & ~np.eye(padded_idx.shape[1], dtype=bool)
        )
        group_idx, _ = np.nonzero(is_valid)
        scores = np.where(is_new_pair, scores, -np.inf)[is_valid]
        rows = np.arange(len(group_idx))
        edge_batches = []
        for _ in range(proposals):
            best_idx = scores.argmax(axis=1)
            best_scores, scores[rows, best_idx] = scores[rows, best_idx], -np.inf
            above_threshold = best_scores > thresholds[is_valid]
            edge_batches.append(
                _build_new_edge_batch(
                    nodes[is_valid][above_threshold],
                    nodes[group_idx, best_idx][above_threshold],
                    best_scores[above_threshold],
                )
            )
        yield pa.concat_batches(edge_batches)


def _score_neighbours(batches: Batches, dimensions: int) -> Iterator[pa.RecordBatch]:
    """Score each query against the visited node's adjacency list, and yield the edges at or above its ``floor``."""
    for batch in split_batches_by_bytes(batches, "codes", _BATCH_BYTES):
        query_idx = np.repeat(
            np.arange(batch.num_rows), batch["ids"].value_lengths().to_numpy()
        )
        query_scales, query_quantized = _decode_vectors(batch["code"], dimensions)
        scales, quantized = _decode_vectors(batch["codes"], dimensions)
        scores = np.einsum("pd,pd->p", query_quantized[query_idx], quantized) * (
            query_scales[query_idx] * scales
        )
        edges = _build_new_edge_batch(
            batch["node"].to_numpy()[query_idx],
            batch["ids"].flatten().to_numpy(),
            scores,
        )
        yield edges.filter(scores >= batch["floor"].to_numpy()[query_idx])


def _build_new_edge_batch(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": nodes,
            "other": neighbours,
            "score": scores,
            "fresh": np.ones(len(nodes), bool),
        }
    )

"""Exact top-k maximum inner product search, pruned by norm and by SVD-rotated partial products (Li et al., 2017).

Items are sorted by descending norm and split into blocks. By Cauchy-Schwarz, a query can stop at the first block
where the maximum item norm times the query norm is below its current k-th best score. Within a block, vectors
are rotated onto the items' singular vectors, which concentrates most of their energy in the leading coordinates.
The inner product over those coordinates, plus the product of the two residual norms, is an upper bound on the
score, and only pairs whose bound reaches the k-th best score are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import Batches
from playshelf.llm.vectors import VectorTable, to_padded_matrix
from playshelf.operators.skew import fan_out, rank_across_partitions, top_n
from playshelf.scratch import materialize

# Number of vector components per item block. A query group holds a quarter as many.
BLOCK_CELLS = 2**19

# Each round multiplies the total number of blocks searched by this factor, pruning with earlier rounds' thresholds.
_WAVE_GROWTH = 8

_SLAB_ITEMS = 512

# Bounds are relaxed by this fraction of the product of the two norms, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SvdRotation:
    """Rotation onto the items' right singular vectors.

    The columns of ``basis`` are ordered by descending singular value. The first ``head`` are used for partial products.
    """

    basis: np.ndarray
    head: int

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Reduce vectors to leading coordinates, residual norm and slack, whose inner products upper-bound scores."""
        rotated = vectors @ self.basis
        slack = np.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(rotated, axis=1)
        return np.column_stack(
            [
                rotated[:, : self.head],
                np.linalg.norm(rotated[:, self.head :], axis=1),
                slack,
            ]
        )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 20,
    energy: float = 0.85,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return up to ``k`` items with the largest inner product for each query, breaking ties by lowest id.

    Both inputs have ``vec_id`` and ``embedding`` columns and are read as described in ``VectorTable``. Items with the
    same id as the query are excluded. Zero vectors are included. Output columns: ``query_id``, 1-based ``rank``,
    ``vec_id`` and ``score``, which is an exact 64-bit integer if both inputs are integral, and a double otherwise.
    ``energy`` is the fraction of the items' squared norm covered by the partial products; it affects only performance.
    """
    queries = VectorTable(queries)
    items = VectorTable(items)
    dimensions = max(queries.dimensions, items.dimensions)
    score_type = "double"
    if queries.integral and items.integral:
        score_type = "bigint"
    block_rows = max(4, block_cells // dimensions)
    num_blocks = max(1, -(-items.count // block_rows))
    num_groups = max(1, -(-4 * queries.count // block_rows))
    norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))) AS norm"
    ranked_items = rank_across_partitions(
        items.rows.selectExpr("*", norm_sql, "0 AS all"),
        ["all"],
        [F.desc("norm"), F.col("id")],
    )
    ranked_items = materialize(
        ranked_items.selectExpr(
            "id", "vector", "norm", f"(rank - 1) DIV {block_rows} AS block"
        )
    )
    bucketed_queries = queries.rows.selectExpr(
        "*",
        norm_sql,
        f"pmod(xxhash64(id), {num_groups}) AS group",
        "double('-inf') AS floor",
    )

    search = partial(
        _search_tile,
        rotation=_compute_svd_rotation(items.rows, dimensions, energy),
        k=k,
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    top_k = items.rows.sparkSession.createDataFrame([], schema)
    start_block = 0
    while start_block < num_blocks:
        stop_block = min(num_blocks, max(1, start_block * _WAVE_GROWTH))
        round_items = ranked_items.filter(
            f"block >= {start_block} AND block < {stop_block}"
        )
        max_norm = round_items.agg(F.max("norm")).first()[0] or 0.0
        thresholds = top_k.groupBy("query_id").agg(
            *named_exprs(reached=f"if(count(*) = {k:d}, double(min(score)), NULL)")
        )
        active_queries = bucketed_queries.join(
            thresholds.withColumnRenamed("query_id", "id"), "id", "left"
        )
        active_queries = active_queries.withColumn(
            "floor", F.coalesce("reached", "floor")
        ).drop("reached")
        active_queries = materialize(
            active_queries.filter(
                ~(F.col("norm") * (max_norm * (1 + _BOUND_TOLERANCE)) < F.col("floor"))
            )
        )
        if active_queries.isEmpty():
            break
        replicated_sides = (
            active_queries.selectExpr(
                "*", f"explode(sequence({start_block}L, {stop_block - 1}L)) AS block"
            ),
            round_items.selectExpr(
                "*", f"explode(sequence(0L, {num_groups - 1}L)) AS group"
            ),
        )
        left, right = (
            fan_out(side, "group", "block").groupBy("group", "block")
            for side in replicated_sides
        )
        candidates = left.cogroup(right).applyInArrow(
            lambda query_group, item_block: search(query_group, item_block), schema
        )
        top_k = materialize(
            top_n(top_k.union(candidates), ["query_id"], "score DESC, vec_id", k).drop(
                "rank"
            )
        )
        start_block = stop_block
    return top_n(top_k, ["query_id"], "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _compute_svd_rotation(
    items: DataFrame, dimensions: int, energy: float
) -> SvdRotation:
    """Compute the items' right singular vectors as the eigenvectors of their Gram matrix, summed across partitions."""

    def compute_partition_gram(batches: Batches) -> Iterator[pa.RecordBatch]:
        matrices = (
            to_padded_matrix(batch["vector"], dimensions).astype(float)
            for batch in batches
        )
        partial_gram = np.ravel(sum(matrix.T @ matrix for matrix in matrices)).astype(
            float
        )
        yield pa.record_batch(
            {"cell": np.arange(len(partial_gram)), "value": partial_gram}
        )

    gram_cells = (
        items.select("vector")
        .mapInArrow(compute_partition_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros(dimensions**2)
    gram[gram_cells["cell"].to_numpy()] = np.nan_to_num(
        gram_cells["sum(value)"].to_numpy(), posinf=0, neginf=0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    return SvdRotation(
        eigenvectors[:, ::-1].copy(),
        1 + int((np.cumsum(eigenvalues[::-1]) < energy * eigenvalues.sum()).sum()),
    )


def _search_tile(
    queries: pa.Table, items: pa.Table, rotation: SvdRotation, k: int
) -> pa.Table:
    """Return the top ``k`` items of one block for each query in one group, omitting scores below its ``floor``."""
    items = items.sort_by([("norm", "descending"), ("id", "ascending")])
    dimensions = len(rotation.basis)
    query_matrix = to_padded_matrix(queries["vector"], dimensions)
    item_matrix = to_padded_matrix(items["vector"], dimensions)
    query_bounds = rotation.bounding(query_matrix)
    item_bounds = rotation.bounding(item_matrix)
    query_ids = queries["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    query_norms = queries["norm"].to_numpy() * (1 + _BOUND_TOLERANCE)
    thresholds = queries["floor"].to_numpy().copy()
    hit_rows = np.empty(0, np.int64)
    hit_ids = np.empty(0, np.int64)
    scores = np.empty(0, np.result_type(query_matrix, item_matrix))

    start = 0
    while start < len(item_matrix):
        # Start with small chunks, since pruning is ineffective until the thresholds have risen.
        stop = start + min(_SLAB_ITEMS, max(start, k + 1))
        active_rows = np.flatnonzero(
            ~(query_norms * items["norm"][start].as_py() < thresholds)
        )
        query_idx, item_idx = np.nonzero(
            ~(
                query_bounds[active_rows] @ item_bounds[start:stop].T
                < thresholds[active_rows, None]
            )
        )
        query_idx = active_rows[query_idx]
        item_idx = item_idx + start
        exact_scores = _pairwise_inner_products(
            query_matrix, query_idx, item_matrix, item_idx
        )
        is_hit = (query_ids[query_idx] != item_ids[item_idx]) & (
            exact_scores >= thresholds[query_idx]
        )
        hit_rows = np.append(hit_rows, query_idx[is_hit])
        hit_ids = np.append(hit_ids, item_ids[item_idx[is_hit]])
        scores = np.append(scores, exact_scores[is_hit])

        order = np.lexsort((hit_ids, -scores, hit_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            hit_rows[order], hit_rows[order]
        )
        kth_idx = order[ranks == k - 1]
        order = order[ranks < k]
        thresholds[hit_rows[kth_idx]] = scores[kth_idx]
        hit_rows = hit_rows[order]
        hit_ids = hit_ids[order]
        scores = scores[order]
        start = stop
    return pa.table(
        {"query_id": query_ids[hit_rows], "vec_id": hit_ids, "score": scores}
    )


def _pairwise_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in chunks to bound memory use."""
    chunk_size = max(1, 2**17 // left.shape[1])
    products = np.empty(len(left_idx), np.result_type(left, right))
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "pd,pd->p", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return products

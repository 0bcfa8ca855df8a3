"""Block-partitioned sparse adjacency matrix for repeated matrix-vector multiplication.

Nodes are hashed into blocks and indexed within them, so values are shuffled as a few long arrays instead of one row
per node. Regardless of graph size, a multiplication shuffles one value per source node and at most one sum per edge.
"""

from math import ceil

from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs

NODE_KEY = ["block", "slot"]

# Blocks are hash-partitioned. Allocating several tasks per block makes collisions less likely.
_TASKS_PER_BLOCK = 3


class BlockPartitioner:
    """Partitions a graph's nodes into blocks that average at most ``BLOCK_LINKS`` edges each."""

    def __init__(self, edges: DataFrame):
        num_edges = edges.count()
        num_cores = edges.sparkSession.sparkContext.defaultParallelism
        parallelism = min(ceil(num_edges / settings.GROUP_ROWS.of(edges)), num_cores)
        # Use at least two blocks, because Spark would reshuffle a single partition for every join.
        self.count = max(
            ceil(num_edges / settings.BLOCK_LINKS.of(edges)), parallelism, 2
        )

    def numbered(self, nodes: DataFrame, key: str) -> DataFrame:
        """Add each node's ``block`` and its zero-based ``slot`` within that block. Expects one row per ``key``."""
        partitioned = self.gathered(
            nodes.selectExpr("*", f"int(pmod(xxhash64({key}), {self.count})) AS block")
        )
        return partitioned.selectExpr(
            "*", f"row_number() OVER (PARTITION BY block ORDER BY {key}) - 1 AS slot"
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by ``block``. Results are co-partitioned and can be grouped together without another shuffle."""
        return df.repartition(_TASKS_PER_BLOCK * self.count, "block")


class BlockMatrix:
    """Sparse matrix of ``edges`` from ``source`` to ``target`` (both ``NODE_KEY`` structs), cached by source block.

    Blocks skewed by a high-degree node are split into pieces by target. ``edges`` should be checkpointed so that
    Spark can recover cached partitions after losing an executor. Exiting the context manager unpersists the cache.
    """

    def __init__(
        self,
        edges: DataFrame,
        source: str,
        target: str,
        weight: str,
        blocks: BlockPartitioner,
    ):
        sizes = dict(edges.groupBy(f"{source}.block").count().collect())
        max_edges = 2 * settings.BLOCK_LINKS.of(edges)
        piece_counts = (
            min(ceil(sizes.get(block, 1) / max_edges), blocks.count)
            for block in range(blocks.count)
        )
        self._blocks = blocks
        self._pieces = f"array({', '.join(map(str, piece_counts))})"
        partition_sql = self._place(
            f"{source}.block", f"{target}.block % {self._pieces}[{source}.block]"
        )
        entries = edges.selectExpr(
            partition_sql,
            f"{source}.slot AS source",
            f"{target}.*",
            f"{weight} AS weight",
        )
        self.links = entries.repartitionById(blocks.count, "place")

    def __enter__(self) -> "BlockMatrix":
        # Spark's planner only uses a cache's partitioning once the cache is materialized.
        self.links.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.links.unpersist()

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by ``vector``, which must have a ``value`` for every source node.

        Returns the weighted sum over each target's incoming edges, partitioned as by ``BlockPartitioner.gathered``.
        """
        source_values = (
            vector.groupBy("block")
            .agg(
                *named_exprs(
                    values="sort_array(collect_list(struct(slot, value))).value"
                )
            )
            .selectExpr(
                "*", f"explode(sequence(0, {self._pieces}[block] - 1)) AS piece"
            )
            .selectExpr(self._place("block", "piece"), "values")
            .repartitionById(self._blocks.count, "place")
            .selectExpr("place", "posexplode_outer(values) AS (source, value)")
        )
        partial_sums = (
            self.links.join(source_values.hint("shuffle_hash"), ["place", "source"])
            .groupBy("place", *NODE_KEY)
            .agg(*named_exprs(value="sum(weight * value)"))
            .groupBy("place", "block")
            .agg(*named_exprs(slots="collect_list(slot)", values="collect_list(value)"))
        )
        exploded = self._blocks.gathered(partial_sums).selectExpr(
            "block", "inline(arrays_zip(slots, values)) AS (slot, value)"
        )
        return exploded.groupBy(*NODE_KEY).agg(*named_exprs(value="sum(value)"))

    def _place(self, block_sql: str, piece_sql: str) -> str:
        """Return SQL for a unique id per block and piece that maps a block's pieces to consecutive partitions."""
        return f"{block_sql} + ({piece_sql}) * {self._blocks.count + 1} AS place"

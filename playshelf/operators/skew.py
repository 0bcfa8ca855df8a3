"""Joins, ranking and pair generation that stay parallel under data skew.

Nearly everyone owns the same free game, and one watched user or collector can have far more rows than the rest,
so no operator may assume that a user's or a game's rows fit in one task.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.scratch import is_local, materialize, materialize_with_metrics

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 96


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``table`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and no later step depends on the join's partitioning. A plain join to a table that was just grouped
    by the same keys has no such shuffle. Null-safe equality partitions by different expressions than a
    grouping does, so this join gets its own shuffles and can be split. Two consecutive lookups on the
    same keys would share a shuffle, so merge their tables instead.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def hint_shuffle(table: DataFrame) -> DataFrame:
    """Prevent broadcasting a join side whose size Spark underestimates, such as parsed or exploded text."""
    return table.hint("merge")


def fits_broadcast(
    table: DataFrame, num_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> bool:
    return num_rows * row_bytes <= settings.BROADCAST_BYTES.of(table)


def hint_by_size(
    table: DataFrame, max_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` rows fit within the broadcast limit, otherwise a sort-merge join."""
    return (
        table.hint("broadcast")
        if fits_broadcast(table, max_rows, row_bytes)
        else hint_shuffle(table)
    )


class LookupTable:
    """A table with one row per key, materialized once with size metrics for joining to much larger DataFrames.

    ``extra_bytes_sql`` is a SQL expression for the size of a row's strings and arrays.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], extra_bytes_sql: str = "0"
    ):
        self.table, metrics = materialize_with_metrics(
            table, rows="count(*)", extra=f"coalesce(sum({extra_bytes_sql}), 0)"
        )
        self.keys, self.rows = keys, metrics["rows"]
        self.row_bytes = NARROW_ROW_BYTES + metrics["extra"] // max(self.rows, 1)
        self.is_small = self.rows * NARROW_ROW_BYTES + metrics[
            "extra"
        ] <= settings.BROADCAST_BYTES.of(table)

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        partition_by: Sequence[str] = (),
        min_tasks: int = 1,
    ) -> DataFrame:
        """Join ``df`` to this table with ``lookup_join``, partitioning the result by ``partition_by``.

        A small table is broadcast-joined after repartitioning, so its values are never shuffled.
        """
        if self.is_small:
            partitioned_df = (
                fan_out(df, *partition_by, min_tasks=min_tasks) if partition_by else df
            )
            return lookup_join(
                partitioned_df, self.table.hint("broadcast"), self.keys, how
            )
        joined_df = lookup_join(df, hint_shuffle(self.table), self.keys, how)
        return (
            fan_out(joined_df, *partition_by, min_tasks=min_tasks)
            if partition_by
            else joined_df
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, defaulting to one per core in local mode."""
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def fan_out(df: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition for full parallelism before a step that is expensive relative to its input size."""
    return df.repartition(max(get_shuffle_partitions(df), min_tasks), *keys)


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order``, ranked from 1.

    Spark applies a constant limit within each task before the shuffle, so hot groups stay small.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order})"
    )
    return df.selectExpr("*", f"{row_number_sql} AS {rank_col}").filter(
        f"{rank_col} <= {n:d}"
    )


def find_hot_groups(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the groups with more than ``limit`` rows and their ``group_size``, or None if there are none."""
    group_sizes = df.groupBy(*group_cols).agg(*named_exprs(group_size="count(*)"))
    hot_groups, metrics = materialize_with_metrics(
        group_sizes.filter(f"group_size > {limit}"), groups="count(*)"
    )
    return hot_groups if metrics["groups"] else None


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    max_group_size: float = inf,
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank`` within each group. ``order`` must be a total ordering.

    Regular groups are ranked with a window function, and hot groups with a distributed sort. Passing a known
    ``max_group_size`` skips hot group detection if it is within the limit.
    """
    limit = settings.GROUP_ROWS.of(df)
    hot_groups = (
        find_hot_groups(df, group_cols, limit) if max_group_size > limit else None
    )
    regular_df = (
        df
        if hot_groups is None
        else lookup_join(df, hot_groups, group_cols, "left_anti")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(*order)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = regular_df.withColumns(
        {
            "rank": F.row_number().over(rank_window).cast("bigint"),
            "group_size": F.count("*").over(unbounded_window),
        }
    )
    if hot_groups is None:
        return ranked_df
    return ranked_df.unionByName(
        rank_across_partitions(
            lookup_join(df, hot_groups, group_cols), group_cols, order
        )
    )


def rank_across_partitions(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``rank`` by range partitioning and sorting, then offsetting by the group's rows in earlier partitions."""
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    cumulative_count_sql = (
        f"sum(count(*)) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _range)"
    )
    offsets = sorted_df.groupBy(*group_cols, "_range").agg(
        *named_exprs(_shift=f"{cumulative_count_sql} - max(_position)")
    )
    return lookup_join(sorted_df, offsets, [*group_cols, "_range"]).selectExpr(
        *df.columns, "_position + _shift AS rank"
    )


def exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key.

    Rows are pre-aggregated by value, so a key's window size depends on its distinct values, not its row count.
    """
    value_counts = df.groupBy(key_col, value_col).agg(*named_exprs(n="count(*)"))
    cumulative_counts = value_counts.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {key_col} ORDER BY {value_col}) AS up_to",
        f"sum(n) OVER (PARTITION BY {key_col}) AS total",
    )
    middle_values = cumulative_counts.filter(
        "2 * up_to >= total AND 2 * (up_to - n) <= total"
    )
    return middle_values.groupBy(key_col).agg(*named_exprs(median=f"avg({value_col})"))


def count_co_occurrences(
    members: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return item pairs ``low < high`` with the number of groups that contain both, as ``shared``.

    ``members`` must be unique by group and item. Each group is split into chunks of bounded size, and pairs of
    chunks are processed in separate tasks. Item pairs are partially aggregated map-side, before they are shuffled.
    """
    chunk_size = settings.CHUNK_ITEMS.of(members)
    group_sizes = (
        members.groupBy(group_col).agg(*named_exprs(size="count(*)")).filter("size > 1")
    )
    chunks = materialize(
        lookup_join(members, group_sizes, [group_col])
        .selectExpr(group_col, item_col, f"ceil(size / {chunk_size}) AS chunks")
        .groupBy(
            group_col,
            "chunks",
            *named_exprs(chunk=f"pmod(xxhash64({item_col}), chunks)"),
        )
        .agg(*named_exprs(items=f"collect_list({item_col})"))
    )
    cross_chunk_pairs = (
        chunks.filter("chunk + 1 < chunks")
        .selectExpr(
            group_col,
            "items AS lefts",
            "explode(sequence(chunk + 1, chunks - 1)) AS chunk",
        )
        .join(hint_shuffle(chunks.filter("chunk > 0")), [group_col, "chunk"])
        .selectExpr("lefts", "items AS rights")
    )
    chunk_pairs = chunks.selectExpr("items AS lefts").unionByName(
        cross_chunk_pairs, allowMissingColumns=True
    )
    return (
        fan_out(chunk_pairs)
        .selectExpr("*", "posexplode(lefts) AS (position, one)")
        .selectExpr(
            "one", "explode(coalesce(rights, slice(lefts, 1, position))) AS other"
        )
        .groupBy(*named_exprs(low="least(one, other)", high="greatest(one, other)"))
        .agg(*named_exprs(shared="count(*)"))
    )

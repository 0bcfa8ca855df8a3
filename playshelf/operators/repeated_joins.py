"""Join one large DataFrame to a series of tables, as in iterative algorithms, without reshuffling it each time."""

from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.skew import LookupTable, fan_out, lookup_join, hint_shuffle
from playshelf.scratch import materialize

_ROW_LOCATOR_COLUMNS = ["_id", "_is_null", "_piece"]


class StandingRows:
    """Rows partitioned once by an integer ``key`` and cached, so that each join shuffles only the other side.

    Hot keys are salted. ``rows`` should be checkpointed so that Spark can recover cached partitions after
    losing an executor. Exiting the ``with`` block unpersists the cache.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._hot = None
        self._cached = None

    def __enter__(self) -> "StandingRows":
        return self

    def __exit__(self, *_) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def join(self, lookup_df: DataFrame, is_small: bool) -> DataFrame:
        """Join a table with one row per key, like ``lookup_join``. If ``is_small``, broadcast it and skip caching."""
        if is_small:
            return lookup_join(self._rows, lookup_df.hint("broadcast"), [self._key])
        if self._cached is None:
            num_salts_sql = f"ceil(count(*) / {settings.GROUP_ROWS.of(lookup_df)})"
            salt_counts = self._rows.groupBy(self._key).agg(
                *named_exprs(_pieces=num_salts_sql)
            )
            self._hot = LookupTable(salt_counts.filter("_pieces > 1"), [self._key])
            salted_rows = self._placed(
                self._rows, "pmod(xxhash64(*), coalesce(_pieces, 1))"
            )
            self._cached = (
                fan_out(salted_rows, *_ROW_LOCATOR_COLUMNS)
                .sortWithinPartitions(*_ROW_LOCATOR_COLUMNS)
                .persist()
            )
            # Materialize the cache, since the planner only uses its partitioning once it is populated.
            self._cached.count()
        salted_lookup = self._placed(
            lookup_df, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
        ).drop(self._key)
        return self._cached.join(
            hint_shuffle(salted_lookup), _ROW_LOCATOR_COLUMNS
        ).drop(*_ROW_LOCATOR_COLUMNS)

    def _placed(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        join_key_exprs = (
            f"coalesce({self._key}, 0) AS _id",
            f"{self._key} IS NULL AS _is_null",
            f"{salt_sql} AS _piece",
        )
        return self._hot.attach(rows, "left").selectExpr(*rows.columns, *join_key_exprs)


class HotKeyJoin:
    """Join rows with a skewed ``key`` to wide lookup values of ``row_bytes`` bytes each.

    Values for the most frequent keys are broadcast, up to the size limit. Only the remaining keys' rows are shuffled.
    """

    def __init__(self, rows: DataFrame, key: str, row_bytes: int):
        key_frequencies = materialize(
            rows.groupBy(key).agg(*named_exprs(heat="int(4 * log2(count(*)))"))
        )
        remaining_bytes = settings.BROADCAST_BYTES.of(rows)
        self._key = key
        self._rows = rows
        self._popular = None
        bucket_sizes = key_frequencies.groupBy("heat").agg(
            *named_exprs(
                size=f"sum({row_bytes} + coalesce(octet_length(string({key})), 0))"
            )
        )
        for frequency_bucket, bucket_bytes in sorted(
            bucket_sizes.collect(), reverse=True
        ):
            remaining_bytes -= bucket_bytes
            if remaining_bytes < 0:
                self._popular = (
                    key_frequencies.filter(f"heat > {frequency_bucket}")
                    .select(key)
                    .hint("broadcast")
                )
                break
        self._used = key_frequencies.select(key)

    def join(self, lookup_df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Join all rows, or ``rows`` derived from a subset of them, to a materialized table with one row per key."""
        rows, keys = self._rows if rows is None else rows, [self._key]
        if self._popular is None:
            return lookup_join(
                rows,
                lookup_join(
                    lookup_df, self._used.hint("broadcast"), keys, "left_semi"
                ).hint("broadcast"),
                keys,
            )
        hot_joined = lookup_join(
            rows,
            lookup_join(lookup_df, self._popular, keys, "left_semi").hint("broadcast"),
            keys,
        )
        cold_rows, cold_values = (
            lookup_join(side, self._popular, keys, "left_anti")
            for side in (rows, lookup_df)
        )
        return hot_joined.unionByName(
            lookup_join(cold_rows, hint_shuffle(cold_values), keys)
        )

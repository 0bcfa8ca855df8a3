"""Cluster Parquet files by id so that selective lookups can skip most files.

Rows are sorted by id and split into files with a bounded row count. An index stores each file's min and max id.
Files are either range-partitioned by id or bucketed by a key that starts with it. Range partitioning puts an id in
one file. Bucketing puts it in one file per bucket, but lets joins on the key avoid shuffling the table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.keys import KeySet
from playshelf.schemas import Columns, to_ddl
from playshelf.sources import files


def write_range_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` range-partitioned by ``column``. Hot keys are split by input partition id to limit skew."""
    partitioned = df.selectExpr(
        "*", "spark_partition_id() AS _task"
    ).repartitionByRange(column, "_task")
    _writer_with_file_limit(
        partitioned.drop("_task").sortWithinPartitions(column)
    ).parquet(path)
    _write_index(df, column, path, always_read=1)


def write_bucketed(
    df: DataFrame, key: Sequence[str], num_buckets: int, path: str
) -> None:
    """Write ``df`` bucketed and sorted by ``key``. Partition it by ``key`` first, or each task writes every bucket."""
    with _temporary_table_name(df.sparkSession) as table_name:
        _writer_with_file_limit(df).bucketBy(num_buckets, *key).sortBy(
            *key
        ).saveAsTable(table_name, "parquet", path=path)
    _write_index(df, key[0], path, always_read=num_buckets)
    files.touch(df.sparkSession, f"{path}/_BUCKETS.{num_buckets}")


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the number of buckets written to ``path``, or None if it is not bucketed."""
    return next(
        (
            int(marker.rpartition(".")[2])
            for marker in files.glob(spark, f"{path}/_BUCKETS.*")
        ),
        None,
    )


def read_bucketed(
    spark: SparkSession,
    columns: Columns,
    key: Sequence[str],
    num_buckets: int,
    path: str,
) -> DataFrame:
    """Read the output of ``write_bucketed`` so that Spark recognizes its bucketing in any session."""
    key_sql = ", ".join(key)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(columns)}) USING parquet
                CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


def union_bucketed(
    bucketed: DataFrame, new_rows: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Union both DataFrames, preserving the bucketing by ``key``. Only ``new_rows`` is shuffled."""
    dfs = bucketed, new_rows.repartition(num_buckets, *key)
    # Spark propagates partitioning through a union only for columns that are freshly aliased on each side.
    for column in key:
        dfs = [df.withMetadata(column, {"buckets": num_buckets}) for df in dfs]
    return dfs[0].unionByName(dfs[1])


def files_with(spark: SparkSession, folders: Sequence[str], keys: KeySet) -> list[str]:
    """Return the files in ``folders`` that may contain any of ``keys``. Unindexed directories are returned unpruned."""
    paths = []
    for folder in folders:
        if files.exists(spark, index_path := f"{folder}/_index/ranges"):
            names, min_ids, max_ids = (
                spark.read.schema("file string, low bigint, high bigint")
                .parquet(index_path)
                .toArrow()
            )
            in_range = keys.ids.searchsorted(
                min_ids.to_numpy()
            ) < keys.ids.searchsorted(max_ids.to_numpy(), "right")
            paths += [f"{folder}/{name}" for name in names.filter(in_range).to_pylist()]
        else:
            paths.append(folder)
    return paths


class ClusteredCopy:
    """A copy of the files at ``source``, range-partitioned by ``column``, for inputs that cannot be rewritten.

    If the source is ``mutable``, each update copies newly arrived files into a new part. A part is valid only while
    all its source files exist unchanged, and files not covered by a valid part are read directly. A stale copy
    therefore slows down reads but never returns stale rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        mutable: bool,
        columns: Columns,
        column: str,
        folder: str,
    ):
        self._spark = spark
        self._source = source
        self._changes = mutable
        self._column = column
        self._folder = folder
        self._schema = to_ddl(columns)

    def update(self) -> DataFrame:
        """Copy uncovered source files into a new part and return their rows. At the part limit, rebuild as one part."""
        parts, pending_files = self._cover()
        if pending_files and len(parts) >= settings.COPY_PARTS.of(self._spark):
            pending_files = self._files
        df = self._spark.read.schema(self._schema).parquet(*pending_files.values())
        if pending_files:
            part_name = f"part-{uuid.uuid4().hex}"
            write_range_partitioned(df, self._column, f"{self._folder}/{part_name}")
            manifest = self._spark.createDataFrame(
                [(part_name, list(pending_files))], "part string, stamps array<bigint>"
            )
            manifest.coalesce(1).write.parquet(
                f"{self._folder}/{part_name}/_index/sources"
            )
            files.touch(self._spark, f"{self._folder}/{part_name}/_DONE")
        return df

    def files_with(self, keys: KeySet) -> list[str]:
        """Return paths that together contain every source row matching ``keys`` exactly once."""
        parts, pending_files = self._cover() if self._finished else ([], {})
        return [
            *files_with(self._spark, parts or [self._source], keys),
            *(pending_files.values() if parts else ()),
        ]

    @cached_property
    def _finished(self) -> list[str]:
        return [
            marker.removesuffix("/_DONE")
            for marker in files.glob(self._spark, f"{self._folder}/part-*/_DONE")
        ]

    @cached_property
    def _files(self) -> dict[int, str]:
        if not self._changes:
            return {0: self._source}
        return files.get_file_globs_by_fingerprint(
            self._spark.read.schema(self._schema).parquet(self._source)
        )

    def _cover(self) -> tuple[list[str], dict[int, str]]:
        """Return valid, non-overlapping parts, largest first, and the source files they do not cover."""
        parts, pending_files = [], dict(self._files)
        if self._finished:
            manifests = self._spark.read.parquet(
                *(f"{part}/_index/sources" for part in self._finished)
            ).collect()
            for part_name, fingerprints in sorted(
                manifests, key=lambda row: -len(row.stamps)
            ):
                if pending_files.keys() >= set(fingerprints):
                    parts.append(f"{self._folder}/{part_name}")
                    pending_files = {
                        fp: pending_files[fp]
                        for fp in pending_files.keys() - fingerprints
                    }
        return parts, pending_files


def _writer_with_file_limit(df: DataFrame) -> DataFrameWriter:
    return df.write.option("maxRecordsPerFile", settings.MAX_ROWS_PER_FILE.of(df))


def _write_index(df: DataFrame, column: str, path: str, always_read: int) -> None:
    """Write a per-file min/max index if ``path`` has more than the ``always_read`` files every lookup must scan."""
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    if len(written.inputFiles()) > always_read:
        by_file = written.filter(f"{column} IS NOT NULL").groupBy(
            *named_exprs(file="_metadata.file_name")
        )
        by_file.agg(
            *named_exprs(low=f"min({column})", high=f"max({column})")
        ).write.parquet(f"{path}/_index/ranges")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for the external table Spark needs for bucketed I/O. Dropping it on exit leaves the files intact."""
    table_name = f"spark_catalog.default.playshelf_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

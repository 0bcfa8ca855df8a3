"""Jobs that import, export, compact and cluster stored tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.scratch import run_concurrently
from playshelf.sources.external import read_external, write_external
from playshelf.sources.store import LAYOUTS, Store


def load_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str,
    source: str,
    options: Mapping[str, str],
    user_id: int | None = None,
) -> DataFrame:
    """Append rows from a Spark data source, such as a JDBC database, to a stored table.

    Pass ``user_id`` to set the owner when loading a single-user library that has no such column.
    """
    target = Store(spark, data_dir, store_dir).table(table)
    df = read_external(spark, source, options, target.layout.columns or {})
    return target.append(
        df if user_id is None else df.withColumn("user_id", F.lit(user_id))
    )


def publish_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str,
    source: str,
    options: Mapping[str, str],
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a stored table's current rows to a Spark data source for external consumers."""
    df = Store(spark, data_dir, store_dir).read(table)
    write_external(df, source, options, mode)
    return df


def compact_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, table: str
) -> DataFrame:
    """Compact a table's appends and upserts into a single snapshot to avoid merge-on-read."""
    return Store(spark, data_dir, store_dir).table(table).compact()


def cluster_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the tables read by user-filtered runs, so that each user or game is stored in roughly one file.

    Input files land in arrival order and are not modified. This job maintains copies of them, and of the bucketed
    library, range-partitioned by ID. It copies only the files added since its last run and returns the number of
    rows copied per table. Files that land later are read unclustered until the next run.
    """
    store = Store(spark, data_dir, store_dir)

    def cluster_table(name: str) -> DataFrame:
        label_exprs = (
            f"'{name}' AS table_name",
            f"'{LAYOUTS[name].cluster_by}' AS clustered_by",
        )
        return (
            store.table(name)
            .cluster()
            .selectExpr(*label_exprs, "count(*) AS copied_rows")
        )

    tasks = (
        partial(cluster_table, name)
        for name, layout in LAYOUTS.items()
        if layout.cluster_by
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))

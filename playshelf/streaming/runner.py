"""Runner for streaming queries that write to stored tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playshelf import settings
from playshelf.operators.skew import get_shuffle_partitions
from playshelf.scratch import materialize_with_metrics
from playshelf.sources import files
from playshelf.sources.store import Store

# Without a watermark, state outgrows the heap, so store it on disk in RocksDB unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream:
    """A named streaming query whose progress and state are checkpointed in the store, alongside its output tables."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.folder = f"{store.store_dir}/streams/{name}"

    def version_at_start(self, name: str) -> int:
        """Return the table version pinned at the stream's first run, so restarts don't see the stream's own writes."""
        marker_prefix = f"{self.folder}/{name}.version="
        if marker_paths := files.glob(self.store.spark, f"{marker_prefix}*"):
            return int(marker_paths[0].rpartition("=")[2])
        version = self.store.table(name).version()
        files.touch(self.store.spark, f"{marker_prefix}{version}")
        return version

    def table_at_start(self, name: str) -> DataFrame:
        return self.store.table(name).read(
            missing_ok=True, as_of=self.version_at_start(name)
        )

    def run(
        self,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame], object],
        output_mode: str = "update",
    ) -> None:
        """Pass each non-empty micro-batch to ``write_fn`` until caught up or, with a trigger interval, until stopped."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            # Materialize the batch once; otherwise every action on it would reload and recommit the state.
            materialized_df, metrics = materialize_with_metrics(
                batch_df, rows="count(*)"
            )
            if metrics["rows"]:
                write_fn(_rebind_to_session(materialized_df, self.store.spark))

        interval = settings.STREAM_INTERVAL.of(stream_df)
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(stream_df))
        }
        with _temporary_conf_defaults(
            self.store.spark, STATE_STORE_DEFAULTS | shuffle_conf
        ):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        query.awaitTermination()


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind the batch to ``spark``. The stream's own session has AQE disabled, so it won't split skewed partitions."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries started within the context retain them."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It gets a temporary folder that goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playshelf-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/playshelf-{uuid.uuid4().hex}"


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _CONF_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` whose shuffle files are removed right after execution, so loops don't fill the disks."""
    get_checkpoint_dir(df.sparkSession)
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return df.selectExpr("*")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results that are reused or iterated on."""
    return _with_shuffle_cleanup(df).checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the given SQL aggregates over all rows in the same pass."""
    return _checkpoint_with_metrics(
        _with_shuffle_cleanup(df.observe("measures", *named_exprs(**aggregates)))
    )


def materialize_preserving_partitioning(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but preserve the partitioning to avoid a shuffle in the next iteration.

    Checkpointing an adaptive plan loses its partitioning, so ``df`` is planned with AQE disabled.
    """
    observed = _with_shuffle_cleanup(df.observe("measures", *named_exprs(**aggregates)))
    with _temporary_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        observed._jdf.queryExecution().executedPlan()
    return _checkpoint_with_metrics(observed)


def _checkpoint_with_metrics(observed: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    checkpointed = observed.checkpoint()
    # An Observation would wait on the listener bus, which drops events under heavy load on large clusters.
    metrics = observed._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed, json.loads(metrics.json())


def write_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that the actual file size replaces Spark's size estimate.

    A checkpoint retains the estimate, which quickly grows to millions of digits in iterative self-joins.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start a Spark action in a background thread and return its future."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order. Waits for all before raising."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]

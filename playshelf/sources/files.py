"""File system operations that DataFrame readers and writers don't provide."""

import re
import threading
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# File creation is not atomic on the local file system: it checks for existence, then creates the file.
_CLAIM_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_file_globs_by_fingerprint(df: DataFrame) -> dict[int, str]:
    """Return a glob for each input file of ``df``, keyed by a hash of its path, size and modification time."""
    if not (paths := df.inputFiles()):
        return {}
    listing = df.sparkSession.read.format("binaryFile").load(
        [_uri_to_escaped_glob(path) for path in paths]
    )
    fingerprints = listing.selectExpr(
        "xxhash64(path, length, modificationTime)", "_metadata.file_path"
    ).collect()
    return {
        fingerprint: _uri_to_escaped_glob(path) for fingerprint, path in fingerprints
    }


def _uri_to_escaped_glob(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so the pattern matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Raises if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it already exists, and return whether this call created it."""
    try:
        with _CLAIM_LOCK:
            touch(spark, path)
    except Py4JJavaError:
        if not exists(spark, path):
            raise
        return False
    return True

"""Path and filesystem helpers for tasks that read and write custom file formats directly."""

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme Spark would use. Without a scheme, tasks would treat it as a local path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem for a URI or local path, and the path within that filesystem."""
    scheme, separator, remainder = uri.partition(":")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{remainder}" if scheme == "s3a" else uri)

"""Read and write tables in external systems through any Spark data source, such as ``jdbc``."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playshelf.schemas import Columns


def _normalize_column_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


def read_external(
    spark: SparkSession, data_source: str, options: Mapping[str, str], columns: Columns
) -> DataFrame:
    """Read a table and map its column names to ``columns``, ignoring case and punctuation ('Playtime (2 weeks)')."""
    df = spark.read.format(data_source).options(**options).load()
    canonical_names = {_normalize_column_name(name): name for name in columns}
    return df.toDF(
        *(
            canonical_names.get(_normalize_column_name(name), name)
            for name in df.columns
        )
    )


def write_external(
    df: DataFrame, data_source: str, options: Mapping[str, str], mode: str
) -> None:
    """Write ``df`` with the given Spark save mode. Overwrite is allowed only for JDBC tables, never for files."""
    if mode.lower() == "overwrite" and data_source != "jdbc":
        raise ValueError("Files are never overwritten. Write to a new path.")
    df.write.format(data_source).options(**options).mode(mode).save()

"""Reader for status lists stored as one CSV file per user and status."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.schemas import FLAGS


def read_status_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder/user_id=<id>/<status>*.csv`` into rows of ``user_id, status, content``.

    Files are read whole, because their line numbers are reported back to the people who edit them.
    """
    reader = spark.read.schema("value string, user_id bigint")
    files_df = reader.text(
        folder, wholetext=True, pathGlobFilter=f"{{{','.join(FLAGS)}}}*.csv"
    )
    return files_df.selectExpr(
        "user_id",
        f"regexp_extract(_metadata.file_name, '^({'|'.join(FLAGS)})') AS status",
        "value AS content",
    )

"""Access to a deployment's tables by name."""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from playshelf import schemas, settings
from playshelf.operators.keys import KeySet
from playshelf.scratch import new_scratch_path
from playshelf.sources import files
from playshelf.sources.commits import list_completed_commits, write_commit
from playshelf.sources.formats import CSV, JSON_LINES
from playshelf.sources.status_folder import read_status_folder
from playshelf.sources.stop_words import load_default_stop_words
from playshelf.sources.table import SNAPSHOT, Layout, Table

# The user column comes last, where status lists ignore it, so an exported line can be pasted into a status list.
_EXPORT_COLUMNS = {name: schemas.HOLDING[name] for name in schemas.CSV_HEADERS}

# Unlisted tables, such as reports, default to Parquet with the schema of their latest snapshot.
LAYOUTS = {
    "owned_games": Layout(
        schemas.LIBRARY,
        schemas.LIBRARY_KEY,
        required=tuple(schemas.LIBRARY.keys() - {"name"}),
        cluster_by="user_id",
        bucketed=True,
    ),
    "game_details": Layout(
        schemas.CATALOG,
        ("game_id",),
        optional=True,
        required=("game_id", "genre"),
        cluster_by="game_id",
    ),
    "dead_letters": Layout(schemas.DEAD_LETTERS, ("game_id",), CSV, optional=True),
    "owned_responses": Layout(schemas.USER_REPLIES, cluster_by="user_id"),
    "recent_responses": Layout(schemas.USER_REPLIES),
    "details_responses": Layout(schemas.GAME_REPLIES, cluster_by="game_id"),
    "player_count_responses": Layout(schemas.GAME_REPLIES),
    "status_files": Layout(schemas.STATUS_FILES, cluster_by="user_id"),
    "cell_edits": Layout(schemas.CELL_EDITS),
    "stop_words": Layout(schemas.STOP_WORDS),
    "library_export": Layout(_EXPORT_COLUMNS, file_format=CSV),
    "details_archive": Layout(schemas.ARCHIVE, file_format=JSON_LINES),
    "player_count_archive": Layout(schemas.ARCHIVE, file_format=JSON_LINES),
    "recommendations": Layout(schemas.RECOMMENDATIONS, ("user_id",), optional=True),
    "completed_recommendations": Layout(
        {**schemas.RANKED_GAMES, "basis": "bigint"}, ("user_id",), optional=True
    ),
    "recent_recommendations": Layout(schemas.RANKED_GAMES, ("user_id",), optional=True),
    "edited_keys": Layout(
        dict.fromkeys(schemas.LIBRARY_KEY, "bigint"), schemas.LIBRARY_KEY, optional=True
    ),
    "backfill_progress": Layout(schemas.BACKFILL_PROGRESS, ("game_id",), optional=True),
    "player_count_hours": Layout(
        schemas.PLAYER_COUNT_HOURS, ("game_id", "hour_start"), optional=True
    ),
    "failure_slots": Layout(
        schemas.FAILURE_SLOTS, ("endpoint", "game_id", "slot"), optional=True
    ),
    "reply_playtimes": Layout(schemas.RESPONSE_PLAYTIMES, optional=True),
    "reply_mismatches": Layout(
        schemas.RESPONSE_MISMATCHES,
        ("recent_response_id", "owned_response_id", "game_id"),
        optional=True,
    ),
}

_RAW_TABLES = {
    "owned_responses",
    "recent_responses",
    "details_responses",
    "player_count_responses",
    "status_files",
}
_SMALL_SCAN_SPLITS = 4


class Store:
    """Read-only input tables in ``data_dir``, overlaid with job outputs in ``store_dir``.

    Jobs that share a ``store_dir`` see each other's writes. If it is omitted, the job gets a new,
    empty directory under ``spark.checkpoint.dir``, which makes it a dry run against the inputs only.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.is_trial = not store_dir
        self.store_dir = (
            str(store_dir).rstrip("/") if store_dir else new_scratch_path(spark)
        )
        if not files.exists(spark, self.data_dir):
            raise FileNotFoundError(f"No input folder at {self.data_dir}")

    def table(self, name: str) -> Table:
        layout = LAYOUTS.get(name, Layout())
        return Table(
            self.spark, f"{self.store_dir}/{name}", layout, f"{self.data_dir}/{name}"
        )

    def read(self, name: str, only: KeySet | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``only``."""
        df = self.table(name).read(only=only)
        return (
            self._shared_out(name, df)
            if name in _RAW_TABLES and not (only and only.is_short)
            else df
        )

    def read_distinct(
        self, name: str, key: str, only: KeySet | None = None
    ) -> DataFrame:
        """Read a table for parsing, deduplicated by ``key``. Assumes that rows with the same key are identical."""
        df = self.table(name).read(only=only)
        return (
            df if only and only.is_short else self._shared_out(name, df, key)
        ).dropDuplicates([key])

    def replace(self, name: str, df: DataFrame, *metadata_columns: str) -> DataFrame:
        return self.table(name).replace(df, *metadata_columns)

    def status_files(self, only: KeySet | None = None) -> DataFrame:
        """Read status lists from per-user CSV files if their directory exists, otherwise from ``status_files``."""
        status_dir = f"{self.data_dir}/status_lists"
        if files.exists(self.spark, status_dir):
            status_df = read_status_folder(self.spark, status_dir)
            return only.narrow(status_df) if only else status_df
        return self.read("status_files", only)

    def stop_words(self) -> DataFrame:
        try:
            return self.read("stop_words")
        except FileNotFoundError:
            return load_default_stop_words(self.spark)

    def stream(self, name: str, only: KeySet | None = None) -> DataFrame:
        """Read an input table as a Parquet file stream, optionally filtered to the keys in ``only``."""
        reader = self.spark.readStream.schema(schemas.to_ddl(LAYOUTS[name].columns))
        reader = reader.option(
            "maxFilesPerTrigger", settings.STREAM_BATCH_FILES.of(self.spark)
        )
        if not files.exists(self.spark, f"{self.data_dir}/{name}.parquet"):
            raise FileNotFoundError(f"No table at {self.data_dir}/{name}.parquet")
        # The file source requires a directory or a glob. The braces turn a single file path into a glob.
        df = reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")
        return self._shared_out(name, only.narrow(df) if only else df)

    def save_model(self, name: str, model: MLWritable | None) -> None:
        """Save a new model version. If ``model`` is None (no training data), the previous version stays current."""
        if model is not None:
            write_commit(
                self.spark,
                f"{self.store_dir}/{name}",
                SNAPSHOT,
                lambda commit: model.save(commit.path),
            )

    def model_path(self, name: str) -> str:
        """Return the path of the model's latest committed version, to pass to the model class's ``load``."""
        commits = list_completed_commits(self.spark, f"{self.store_dir}/{name}")
        if not commits:
            raise FileNotFoundError(f"No model at {self.store_dir}/{name}")
        return commits[-1].path

    def _shared_out(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` across all cores if the table's files are too small for Spark to split.

        Text compresses so well that even a small file can be expensive to parse on a single core.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, *keys)
            if 0 < self.table(name).splits() < min(cores, _SMALL_SCAN_SPLITS)
            else df
        )

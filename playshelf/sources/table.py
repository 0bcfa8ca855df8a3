"""A versioned table that supports replace, append and upsert without overwriting any files.

Every write goes to a new commit directory, so a job can read the table it is replacing, and an
interrupted write leaves the previous version readable. Concurrent writers are not supported.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.keys import KeySet
from playshelf.operators.skew import lookup_join, get_shuffle_partitions
from playshelf.schemas import Columns, to_ddl
from playshelf.scratch import materialize
from playshelf.sources import clustering, files
from playshelf.sources.commits import Commit, list_completed_commits, write_commit
from playshelf.sources.formats import PARQUET, FileFormat

# Commit types. A patch is an upsert that also lists keys whose existing rows are deleted.
SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
PATCH = "patch"

# Prefix for metadata columns that a job stores alongside the table's columns for reporting. Hidden from readers.
_METADATA_PREFIX = "_note_"


@dataclass(frozen=True)
class Layout:
    """A table's schema and storage layout. Without ``columns``, the schema comes from the data that replaces it.

    An ``optional`` table may be missing. The ``required`` columns are non-nullable. Snapshots are range-partitioned
    by the ``cluster_by`` ID column or, if ``bucketed``, bucketed by the table key, which starts with that column.
    """

    columns: Columns | None = None
    key: tuple[str, ...] = ()
    file_format: FileFormat = PARQUET
    optional: bool = False
    required: tuple[str, ...] = ()
    cluster_by: str | None = None
    bucketed: bool = False


@dataclass(frozen=True)
class Table:
    """A table stored in ``folder``. Until its first snapshot, the base data is read from ``origin.<suffix>``."""

    spark: SparkSession
    folder: str
    layout: Layout = Layout()
    origin: str | None = None

    def read(
        self,
        *,
        missing_ok: bool = False,
        as_of: int | None = None,
        only: KeySet | None = None,
    ) -> DataFrame:
        """Read the table at the latest commit or at commit ``as_of``, optionally filtered to the keys in ``only``.

        Filtering on the clustering column skips most files that don't contain those keys.
        """
        snapshot, commits = self._history(as_of)
        base_df = self._base(snapshot, only)
        delta_df = self._scan(commits) if commits else None
        if base_df is None and delta_df is None:
            if missing_ok or self.layout.optional:
                return self.spark.createDataFrame(
                    [], to_ddl(self.layout.columns)
                ).limit(0)
            raise FileNotFoundError(
                f"No table at {self.folder} or {self.origin}.parquet"
            )
        if base_df is None:
            base_df = delta_df.drop("commit").limit(0)
        if delta_df is None:
            return only.narrow(base_df) if only else base_df

        key = list(self.layout.key)
        buckets = None if only else self._buckets(snapshot)
        if only:
            base_df = only.narrow(base_df)
            delta_df = only.narrow(delta_df)
        if upserts := [commit for commit in commits if commit.kind != APPEND]:
            changed_keys_df = self._keys_in(upserts)
            changed_keys_df = (
                only.sieve(changed_keys_df)
                if only and only.column in key
                else changed_keys_df
            )
            latest_df = changed_keys_df.groupBy(*key).agg(
                *named_exprs(newest="max(commit)")
            )
            # A bucketed key is never skewed, and a plain join avoids shuffling the buckets.
            base_df = (
                base_df.join(latest_df, key, "left_anti")
                if buckets
                else lookup_join(base_df, latest_df, key, "left_anti")
            )
            delta_df = (
                lookup_join(delta_df, latest_df, key, "left")
                .filter("commit >= coalesce(newest, 0)")
                .drop("newest")
            )
        delta_df = delta_df.drop("commit")
        return (
            clustering.union_bucketed(base_df, delta_df, key, buckets)
            if buckets
            else base_df.unionByName(delta_df)
        )

    def base(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the origin if there is none, without applying later commits."""
        snapshot, _ = self._history(as_of)
        return self.read(missing_ok=True, as_of=snapshot.number if snapshot else 0)

    def keys_written(self, after: int, until: int) -> DataFrame:
        """Return the keys appended, upserted or deleted in a commit range, which must not contain a snapshot."""
        return self._keys_in(
            [commit for commit in self._history(until)[1] if commit.number > after]
        ).drop("commit")

    def cluster(self, as_of: int | None = None) -> DataFrame:
        """Update the copy of ``base`` range-partitioned by ``cluster_by``, if needed, and return the copied rows."""
        snapshot, _ = self._history(as_of)
        needs_copy = (
            self._buckets(snapshot) if snapshot else self._origin(self.layout.columns)
        )
        return (
            self._copy(snapshot).update() if needs_copy else self.base(as_of).limit(0)
        )

    def replace(
        self, rows: DataFrame, *notes: str, joined_on_key: bool = False
    ) -> DataFrame:
        """Write ``rows`` as a new snapshot and read them back, including the metadata columns named in ``notes``.

        Set ``joined_on_key`` to skip the shuffle when a join on this table's key has already co-partitioned the rows.
        """
        if notes and self.layout.file_format is not PARQUET:
            # These files are read by people, so leave out the metadata columns.
            rows = materialize(rows)
            self._write(SNAPSHOT, rows)
            return rows
        if self.layout.bucketed:
            buckets = get_shuffle_partitions(rows)
            if not (
                joined_on_key and self._buckets(self._history()[0]) in (None, buckets)
            ):
                rows = rows.repartition(buckets, *self.layout.key)
        return self._write(SNAPSHOT, rows, notes=notes)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without checking for duplicate keys, and read them back."""
        return self._write(APPEND, rows)

    def upsert(self, rows: DataFrame, *, clear: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows that match their keys or the keys in ``clear``.

        Only the delta is written; it is merged on read until the next compaction.
        """
        written_df = self._write(UPSERT if clear is None else PATCH, rows, clear)
        if len(self._live_commits()) > settings.MAX_UNCOMPACTED_COMMITS.of(self.spark):
            self.compact()
        return written_df

    def compact(self) -> DataFrame:
        """Compact the base data and all deltas into a single snapshot, and return it."""
        return self.replace(self.read())

    def splits(self) -> int:
        """Return the number of input partitions in a scan of the table's files."""
        commits = self._live_commits()
        scans = [self._scan(commits)] if commits else []
        if not (commits and commits[0].kind == SNAPSHOT):
            scans += self._origin(self.layout.columns)
        return sum(scan.rdd.getNumPartitions() for scan in scans)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._live_commits()), default=0)

    def has_snapshot(self) -> bool:
        return any(commit.kind == SNAPSHOT for commit in self._live_commits())

    def check_schema(self) -> None:
        """Raise ``ValueError`` unless the Parquet files have exactly the declared columns and types."""
        commit_dfs = [
            self.spark.read.parquet(commit.path) for commit in self._live_commits()
        ]
        for df in (
            commit_dfs if self.has_snapshot() else commit_dfs + self._origin(None)
        ):
            if differences := set(_drop_metadata_columns(df).dtypes) ^ set(
                self.layout.columns.items()
            ):
                raise ValueError(
                    f"Columns differ from the declared schema: {sorted(differences)}"
                )

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        clear: DataFrame | None = None,
        notes: tuple = (),
    ) -> DataFrame:
        rows = rows.withColumnsRenamed(
            {name: _METADATA_PREFIX + name for name in notes}
        )
        if self.layout.columns:
            rows = rows.selectExpr(
                *self._typed(*self.layout.columns),
                *(_METADATA_PREFIX + name for name in notes),
            )

        def write_files(commit: Commit) -> None:
            self._save(rows, commit)
            if clear is not None:
                clear.selectExpr(*self._typed(*self.layout.key)).write.parquet(
                    self._cleared_path(commit)
                )

        commit = write_commit(self.spark, self.folder, kind, write_files)
        written_df = self.layout.file_format.load(
            self.spark.read, [commit.path], dict(rows.dtypes)
        )
        return written_df.withColumnsRenamed(
            {_METADATA_PREFIX + name: name for name in notes}
        )

    def _save(self, rows: DataFrame, commit: Commit) -> None:
        cluster_col = self.layout.cluster_by
        if not cluster_col or commit.kind != SNAPSHOT:
            self.layout.file_format.save(
                rows.sortWithinPartitions(cluster_col) if cluster_col else rows,
                commit.path,
            )
        elif self.layout.bucketed:
            clustering.write_bucketed(
                rows, self.layout.key, get_shuffle_partitions(rows), commit.path
            )
        else:
            clustering.write_range_partitioned(rows, cluster_col, commit.path)

    def _typed(self, *names: str) -> list[str]:
        return [
            f"CAST({name} AS {self.layout.columns[name]}) AS {name}" for name in names
        ]

    def _cleared_path(self, commit: Commit) -> str:
        return f"{self.folder}/cleared/commit={commit.number}"

    def _live_commits(self, as_of: int | None = None) -> list[Commit]:
        commits = [
            c
            for c in list_completed_commits(self.spark, self.folder)
            if as_of is None or c.number <= as_of
        ]
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == SNAPSHOT),
            default=0,
        )
        return commits[snapshot_index:]

    def _history(self, as_of: int | None = None) -> tuple[Commit | None, list[Commit]]:
        """Return the latest snapshot, if any, and the commits after it."""
        commits = self._live_commits(as_of)
        return (
            (commits[0], commits[1:])
            if commits and commits[0].kind == SNAPSHOT
            else (None, commits)
        )

    def _base(self, snapshot: Commit | None, only: KeySet | None) -> DataFrame | None:
        """Scan the snapshot or the origin, pruning files by the keys in ``only`` where possible."""
        columns = self.layout.columns
        origin_dfs = [] if snapshot else self._origin(self.layout.columns)
        if not (snapshot or origin_dfs):
            return None
        if only and only.column == self.layout.cluster_by and only.has_ids:
            return PARQUET.load(
                self.spark.read, self._copy(snapshot).files_with(only), columns
            )
        if buckets := self._buckets(snapshot):
            return clustering.read_bucketed(
                self.spark, columns, self.layout.key, buckets, snapshot.path
            )
        return self._scan([snapshot]).drop("commit") if snapshot else origin_dfs[0]

    def _buckets(self, snapshot: Commit | None) -> int | None:
        return (
            clustering.get_bucket_count(self.spark, snapshot.path)
            if snapshot and self.layout.bucketed
            else None
        )

    def _copy(self, snapshot: Commit | None) -> clustering.ClusteredCopy:
        source_path, version = (
            (snapshot.path, snapshot.number)
            if snapshot
            else (f"{self.origin}.parquet", "origin")
        )
        columns = self.layout.columns
        cluster_col = self.layout.cluster_by
        copy_dir = f"{self.folder}/by_{cluster_col}/{version}"
        return clustering.ClusteredCopy(
            self.spark, source_path, snapshot is None, columns, cluster_col, copy_dir
        )

    def _origin(self, columns: Columns | None) -> list[DataFrame]:
        for file_format in (PARQUET, self.layout.file_format):
            path = f"{self.origin}.{file_format.suffix}"
            if self.origin and files.exists(self.spark, path):
                return [file_format.load(self.spark.read, [path], columns)]
        return []

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder)
        df = self.layout.file_format.load(
            reader, [commit.path for commit in commits], self.layout.columns
        )
        return _drop_metadata_columns(df)

    def _keys_in(self, commits: list[Commit]) -> DataFrame:
        """Return the keys written or deleted by each commit, with its number in the ``commit`` column."""
        keys_df = self._scan(commits).select(*self.layout.key, "commit")
        if tombstone_paths := [
            self._cleared_path(commit) for commit in commits if commit.kind == PATCH
        ]:
            reader = self.spark.read.option(
                "basePath", f"{self.folder}/cleared"
            ).schema(keys_df.schema)
            keys_df = keys_df.unionByName(reader.parquet(*tombstone_paths))
        return keys_df


def _drop_metadata_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(
        *(name for name in rows.columns if name.startswith(_METADATA_PREFIX))
    )

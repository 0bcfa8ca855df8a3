"""Derived tables that are computed per key from a source table and refreshed incrementally."""

from collections.abc import Callable
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame

from playshelf.operators.keys import KeySet
from playshelf.operators.skew import fan_out, hint_shuffle, hint_by_size
from playshelf.schemas import Columns
from playshelf.scratch import materialize, materialize_with_metrics
from playshelf.sources import files
from playshelf.sources.table import Layout, Table


class DerivedTable:
    """A table of ``columns`` produced by applying ``transform`` to one ``column`` of ``source``.

    Source rows that share a key are assumed to be duplicates. Each derived row stores a hash of its input value, and
    each update records the source version in a marker file. An unchanged source is not read. After appends and
    upserts, only the affected keys are compared. After a new snapshot or new input files, all hashes are compared.
    In both cases, only keys whose hash differs are recomputed.
    Rows are clustered like the source, so selective lookups can skip most files.
    """

    def __init__(
        self,
        source: Table,
        column: str,
        transform: Callable[[DataFrame], DataFrame],
        columns: Columns,
        folder: str,
    ):
        self._source = source
        self._column = column
        self._compute = transform
        (self._key,) = source.layout.key
        schema = {
            self._key: source.layout.columns[self._key],
            "digest": "bigint",
            **columns,
        }
        layout = Layout(
            schema,
            source.layout.key,
            optional=True,
            cluster_by=source.layout.cluster_by,
        )
        self.table = Table(source.spark, folder, layout)

    def read(self, only: KeySet | None = None) -> DataFrame:
        return self.table.read(only=only).drop("digest")

    def current(self, only: KeySet) -> DataFrame:
        """Return up-to-date rows for the given keys, reusing valid stored rows and computing the rest.

        Nothing is written and no other keys are compared, so any number of small jobs can call this concurrently.
        """
        source_version = self._source.version()
        target_version = self.table.version()
        stored_rows = self.table.read(as_of=target_version, only=only).drop("digest")
        stale_keys = KeySet(
            self._differences(source_version, target_version, only), self._key
        )
        if not stale_keys.size:
            return stored_rows
        valid_rows = stored_rows.join(
            hint_by_size(stale_keys.table, stale_keys.size), self._key, "left_anti"
        )
        return valid_rows.unionByName(self._computed(source_version, stale_keys))

    def update(self) -> DataFrame:
        """Refresh from the source. Returns the affected keys with an ``action`` of 'added', 'changed' or 'removed'."""
        spark, key, source_version, target_version = (
            self.table.spark,
            self._key,
            self._source.version(),
            self.table.version(),
        )
        base_hash = (
            reduce(
                xor,
                files.get_file_globs_by_fingerprint(self._source.base(source_version)),
                0,
            )
            % 2**64
        )
        marker_prefix = f"{self.table.folder}/versions/{base_hash:x}"
        synced_version = max(
            (
                int(path.rpartition(".")[2])
                for path in files.glob(spark, f"{marker_prefix}.{target_version}.*")
            ),
            default=None,
        )
        if synced_version == source_version:
            return self.read().selectExpr(key, "'' AS action").limit(0)

        candidate_keys = (
            None
            if synced_version is None
            else KeySet(self._source.keys_written(synced_version, source_version), key)
        )
        changes, metrics = materialize_with_metrics(
            self._differences(source_version, target_version, candidate_keys),
            keys="count(*)",
        )
        if metrics["keys"]:
            digests = changes.filter("action != 'removed'")
            updates = self._computed(
                source_version, KeySet(digests, key) if target_version else None
            ).join(hint_shuffle(digests), key)
            if target_version:
                self.table.upsert(updates, clear=changes.filter("action = 'removed'"))
            else:
                # Materialize first, or the sampling pass for range partitioning would compute every row twice.
                self.table.replace(materialize(updates))
            target_version += 1
        # Skip the marker if another job wrote concurrently, so the next update compares all hashes.
        if self.table.version() == target_version:
            files.create_if_absent(
                spark, f"{marker_prefix}.{target_version}.{source_version}"
            )
        return changes.drop("digest")

    def _computed(self, source_version: int, keys: KeySet | None) -> DataFrame:
        source_rows = self._source.read(as_of=source_version, only=keys).select(
            self._key, self._column
        )
        return self._compute(
            fan_out(source_rows.dropDuplicates([self._key]), self._key)
        )

    def _differences(
        self, source_version: int, target_version: int, keys: KeySet | None
    ) -> DataFrame:
        source_rows = self._source.read(as_of=source_version, only=keys)
        source_digests = source_rows.selectExpr(
            self._key, f"xxhash64(`{self._column}`) AS digest"
        ).distinct()
        stored_digests = self.table.read(as_of=target_version, only=keys).selectExpr(
            self._key, "digest AS stored"
        )
        action_expr = "CASE WHEN stored IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed' ELSE 'changed' END AS action"
        changes = source_digests.join(stored_digests, self._key, "full").filter(
            "NOT digest <=> stored"
        )
        return changes.selectExpr(self._key, "digest", action_expr)

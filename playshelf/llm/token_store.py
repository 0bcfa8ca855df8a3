"""Store a corpus as a single stream of token ids, in binary shards that can be queried without decoding them.

Spark range-partitions the documents by ``doc_id``. Each task tokenizes its partition and writes size-bounded shards,
one wavelet matrix per file (see ``wavelet``). A manifest table records each file's start position in the stream.
Every task attempt writes unique file names and only files listed in the manifest are read, so executor loss and
speculative execution are safe. Queries filter or join the manifest, so tasks open only the shards they need.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    run_offsets,
    align_batches_to_groups,
)
from playshelf.llm.documents import select_texts
from playshelf.llm.locations import qualify_path, resolve_filesystem
from playshelf.llm.tokens import TextEncoder
from playshelf.llm.wavelet import ShardReader, serialize_shard
from playshelf.operators.skew import (
    LookupTable,
    fan_out,
    lookup_join,
    get_shuffle_partitions,
)
from playshelf.scratch import materialize
from playshelf.sources import files

SHARD_TOKENS = 2**22

_END_OF_STREAM = 2**63 - 1
_BATCH_TOKENS = 2**20
_TOKEN_LOCATION_SCHEMA = "token bigint, position bigint, doc_id bigint, offset bigint"


class TokenStore:
    """A sharded token store in ``folder``. Positions are zero-based across all documents, in ascending ``doc_id`` order.

    ``manifest`` has one row per shard: ``file, start, n_tokens, first_doc_id, last_doc_id, file_bytes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        folder: str,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each ``text`` in full and write a new store to ``folder``, which must not already contain one.

        A shard holds up to ``shard_tokens`` ids, plus the remainder of its last document. A null or empty text is
        stored as just the end id, and rows with a null ``doc_id`` are dropped. Rows with duplicate ids are all stored,
        ordered by text hash. Other columns are ignored, and empty input produces a store with no shards.
        """
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        if shard_tokens < 1:
            raise ValueError("shard_tokens must be at least 1")
        if files.exists(spark, f"{folder}/manifest"):
            raise FileExistsError(f"There is a token store in {folder} already")
        # Salt with the source partition id so that heavily duplicated rows can be split across range partitions.
        rows = select_texts(docs).selectExpr(
            "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
        )
        sorted_docs = (
            rows.repartitionByRange(
                get_shuffle_partitions(rows), "doc_id", "tie", "origin"
            )
            .sortWithinPartitions("doc_id", "tie")
            .selectExpr("spark_partition_id() AS part", "doc_id", "text")
        )
        write_partition = partial(
            _write_shards,
            encode=encoder.for_tasks(spark),
            id_type=encoder.id_type,
            folder=folder,
            limit=shard_tokens,
        )
        stats_schema = "start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, file_bytes bigint"
        shards = materialize(
            sorted_docs.mapInArrow(
                write_partition, f"part int, file string, {stats_schema}"
            )
        )
        # The unpartitioned window is safe here: it has only one row per task.
        part_offsets = shards.groupBy("part").agg(
            *named_exprs(
                shift="sum(sum(n_tokens)) OVER (ORDER BY part) - sum(n_tokens)"
            )
        )
        manifest = lookup_join(shards, part_offsets, ["part"]).selectExpr(
            "file", "shift + start AS start", "* EXCEPT (part, file, start, shift)"
        )
        manifest.write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(
        self, first_id: int = -(2**63), last_id: int = 2**63 - 1
    ) -> DataFrame:
        """Return documents in an inclusive id range, with ``start``, ``n_tokens`` and 32-bit little-endian ``ids``."""
        shards = self.manifest.filter(
            f"last_doc_id >= {first_id:d} AND first_doc_id <= {last_id:d}"
        )
        docs = self._scan(
            shards,
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
        return docs.filter(f"doc_id BETWEEN {first_id:d} AND {last_id:d}")

    def access(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, with its ``doc_id`` and ``offset`` in that document.

        Null and out-of-range positions are dropped.
        """
        # Bin positions by the mean shard length so that the shard lookup is an equi-join instead of a range join.
        bin_size = self.manifest.selectExpr("coalesce(ceil(avg(n_tokens)), 1)").first()[
            0
        ]
        bins_sql = f"explode(sequence(start div {bin_size}, (start + n_tokens - 1) div {bin_size})) AS cell"
        shard_bins = LookupTable(
            self.manifest.selectExpr("file", "start", "n_tokens", bins_sql),
            ["cell"],
            "length(file)",
        )
        distinct_positions = positions.selectExpr(
            "bigint(position) AS position"
        ).distinct()
        candidates = shard_bins.attach(
            distinct_positions.selectExpr("*", f"position div {bin_size} AS cell")
        )
        folder = self.folder

        def look_up_tokens(rows: pa.Table) -> pa.Table:
            start = rows["start"][0].as_py()
            with _open_shard(folder, rows["file"][0].as_py()) as shard:
                local_positions = rows["position"].to_numpy() - start
                return pa.table(
                    _build_location_columns(
                        shard, start, shard.access(local_positions), local_positions
                    )
                )

        matched = candidates.filter("position >= start AND position < start + n_tokens")
        return (
            matched.select("file", "start", "position")
            .groupBy("file")
            .applyInArrow(look_up_tokens, _TOKEN_LOCATION_SCHEMA)
        )

    def count(
        self, tokens: Iterable[int], start: int = 0, stop: int = _END_OF_STREAM
    ) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token`` in the position range ``[start, stop)``."""
        token_ids = sorted(set(tokens))
        schema = "token bigint, occurrences bigint"

        def count_in_shard(shard: ShardReader, shard_start: int) -> Iterator[dict]:
            counts = [
                shard.count(token, start - shard_start, stop - shard_start)
                for token in token_ids
            ]
            yield {
                "token": np.array(token_ids, np.int64),
                "occurrences": np.array(counts, np.int64),
            }

        zero_counts = self.manifest.sparkSession.createDataFrame(
            [(token, 0) for token in token_ids], schema
        )
        counts = self._scan(
            self._overlapping(start, stop), count_in_shard, schema
        ).union(zero_counts)
        return counts.groupBy("token").agg(*named_exprs(occurrences="sum(occurrences)"))

    def occurrences(
        self, tokens: Iterable[int], start: int = 0, stop: int = _END_OF_STREAM
    ) -> DataFrame:
        """Return every occurrence of ``tokens`` in the position range ``[start, stop)``, with the schema of ``access``."""
        token_ids = sorted(set(tokens))

        def find_in_shard(shard: ShardReader, shard_start: int) -> Iterator[dict]:
            for token in token_ids:
                local_positions = shard.occurrences(
                    token, start - shard_start, stop - shard_start
                )
                yield _build_location_columns(
                    shard,
                    shard_start,
                    np.full(len(local_positions), token),
                    local_positions,
                )

        return self._scan(
            self._overlapping(start, stop), find_in_shard, _TOKEN_LOCATION_SCHEMA
        )

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        return self.manifest.filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )

    def _scan(
        self,
        shards: DataFrame,
        read_shard: Callable[[ShardReader, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Call ``read_shard`` with each shard and its start position, and return the output as a DataFrame."""
        folder = self.folder

        def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                with _open_shard(folder, row["file"]) as shard:
                    yield from map(pa.record_batch, read_shard(shard, row["start"]))

        return fan_out(shards.select("file", "start"), "start").mapInArrow(
            scan_partition, schema
        )


def _build_location_columns(
    shard: ShardReader, start: int, tokens: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
    doc_ids = shard.doc_ids[doc_indices]
    offsets = positions - shard.doc_offsets[doc_indices]
    return {
        "token": tokens,
        "position": start + positions,
        "doc_id": doc_ids,
        "offset": offsets,
    }


def _read_documents(shard: ShardReader, start: int) -> Iterator[dict]:
    tokens = shard.tokens()
    for first, end in pairwise(run_offsets(shard.doc_offsets[:-1] // _BATCH_TOKENS)):
        offsets = shard.doc_offsets[first : end + 1]
        ids = to_binary_array(tokens[offsets[0] : offsets[-1]], offsets - offsets[0])
        doc_ids = shard.doc_ids[first:end]
        yield {
            "doc_id": doc_ids,
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }


@contextmanager
def _open_shard(folder: str, name: str) -> Iterator[ShardReader]:
    filesystem, path = resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}") as file:
        yield ShardReader(file)


def _write_shards(
    batches: Batches, encode: Callable, id_type: np.dtype, folder: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition as shards and yield one metadata row per file, with ``start`` relative to the partition."""
    (filesystem, path), start = resolve_filesystem(folder), 0
    filesystem.create_dir(path)
    for shard in _rebatch_by_shard(encode(batches), limit * id_type.itemsize):
        (data, offsets), doc_ids = (
            flatten_bytes(shard["ids"]),
            shard["doc_id"].to_numpy(),
        )
        ids, part = data.view(id_type), shard["part"][:1]
        name = f"{part[0].as_py():06}-{shard['shard'][0].as_py():06}-{uuid.uuid4().hex}.wavelet"
        with filesystem.open_output_stream(f"{path}/{name}") as file:
            file_bytes = file.write(
                serialize_shard(doc_ids, np.diff(offsets) // id_type.itemsize, ids)
            )
        stats = {
            "start": [start],
            "n_tokens": [len(ids)],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
        }
        yield pa.record_batch(
            {"part": part, "file": [name], **stats, "file_bytes": [file_bytes]}
        )
        start += len(ids)


def _rebatch_by_shard(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, merging or splitting the input batches as needed."""
    for batch in align_batches_to_groups(
        _assign_shard_numbers(batches, shard_bytes), "shard"
    ):
        for first, end in pairwise(run_offsets(batch["shard"].to_numpy())):
            yield batch.slice(first, end - first)


def _assign_shard_numbers(
    batches: Batches, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``shard`` column that assigns each document to the shard containing the first byte of its ids."""
    bytes_seen = 0
    for batch in batches:
        _, offsets = flatten_bytes(batch["ids"])
        yield batch.append_column(
            "shard", pa.array((bytes_seen + offsets[:-1]) // shard_bytes)
        )
        bytes_seen += offsets[-1]

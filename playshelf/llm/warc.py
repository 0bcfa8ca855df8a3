"""Read and write WARC archives as a chunked record table, with one row per record id and chunk number.

Payloads are split into chunks at scan time, so no downstream step holds a full payload in memory. The writer streams
chunk rows into one gzip member per record, and the reader streams them back with a running payload digest on each
row. Tasks open the archives through ``pyarrow.fs``, so they must be on a filesystem that it supports.
"""

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from playshelf.functions import named_exprs
from playshelf.llm.arrays import Batches, split_batches_by_bytes
from playshelf.llm.locations import qualify_path, resolve_filesystem
from playshelf.operators.skew import fan_out, lookup_join, hint_shuffle
from playshelf.scratch import materialize

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**30

# Maps record table columns to their header field names in the WARC standard.
HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "http_headers": pa.binary(),
        "payload_bytes": pa.int64(),
        "chunk_number": pa.int64(),
        "chunk": pa.binary(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**20


def build_record_chunks(
    captures: DataFrame, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one chunked record per ``capture_id`` from its ``url``, ``fetched_at``, ``media_type`` and ``payload``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest id becomes a
    response record, and the rest become revisit records that refer to it and have no payload. A null payload is
    treated as empty, a null time defaults to the epoch, and a null URL is omitted from the header. Rows that share
    an id must be exact duplicates, and are written once.
    """
    captures = captures.where("capture_id IS NOT NULL").select(
        "capture_id",
        "url",
        "fetched_at",
        "media_type",
        *named_exprs(
            record_id=record_id("capture_id"), payload="coalesce(payload, X'')"
        ),
    )
    dedup_candidates = captures.where(f"length(payload) >= {min_revisit_bytes:d}")
    digests = materialize(
        dedup_candidates.selectExpr("capture_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(
        *named_exprs(original="min(capture_id)", last="max(capture_id)")
    )
    revisits = lookup_join(
        digests, hint_shuffle(originals.where("original < last")), ["digest"]
    ).where("capture_id > original")
    revisit_refs = revisits.selectExpr(
        f"{record_id('capture_id')} AS record_id",
        f"{record_id('original')} AS refers_to",
    )
    utc_time_sql = "timestampadd(SECOND, coalesce(unix_seconds(timestamp(fetched_at)), 0), timestamp_ntz'1970-01-01')"
    chunks = split_into_chunks(
        captures.selectExpr("*", "sha2(payload, 256) AS digest"), chunk_bytes
    )
    chunks = chunks.join(hint_shuffle(revisit_refs.distinct()), "record_id", "left")
    return chunks.where("refers_to IS NULL OR chunk_number = 0").selectExpr(
        "record_id",
        "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
        f"replace(CAST({utc_time_sql} AS string), ' ', 'T') || 'Z' AS date",
        "url AS target_uri",
        "refers_to",
        f"if(refers_to IS NULL, NULL, '{REVISIT_PROFILE}') AS profile",
        "'sha256:' || digest AS payload_digest",
        "'application/http; msgtype=response' AS content_type",
        r"binary('HTTP/1.1 200 OK\r\n' || coalesce('Content-Type: ' || translate(media_type, '\r\n', '') || '\r\n', '')"
        r" || 'Content-Length: ' || payload_bytes || '\r\n\r\n') AS http_headers",
        "if(refers_to IS NULL, payload_bytes, 0) AS payload_bytes",
        "chunk_number",
        "if(refers_to IS NULL, chunk, X'') AS chunk",
    )


def record_id(capture_id_col: str) -> str:
    """Return a SQL expression that builds a WARC record id from a capture id."""
    return f"'<urn:capture:' || {capture_id_col} || '>'"


def capture_id_sql(record_id_col: str) -> str:
    """Return a SQL expression that extracts the capture id from a record id, or null for ids in other formats."""
    return (
        f"try_cast(regexp_extract({record_id_col}, '^<urn:capture:(.*)>$') AS bigint)"
    )


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's ``payload`` into chunk rows for ``write_archives``. An empty payload yields one empty chunk."""
    chunk_numbers_sql = (
        f"sequence(0, int(greatest(length(payload) - 1, 0) DIV {chunk_bytes:d}))"
    )
    split_sql = f"transform({chunk_numbers_sql}, n -> substring(whole, n * {chunk_bytes:d} + 1, {chunk_bytes:d}))"
    # Every reference to a binary column copies it, so bind the payload to a lambda variable first.
    chunks_sql = f"transform(array(payload), whole -> {split_sql})[0]"
    return records.selectExpr(
        "* EXCEPT (payload)",
        "length(payload) AS payload_bytes",
        f"posexplode({chunks_sql}) AS (chunk_number, chunk)",
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write chunk rows, given in any order, to new ``.warc.gz`` files in ``folder`` and return a record index.

    The index maps each ``record_id`` to the ``path``, ``offset`` and ``length`` of its gzip member. The writer rolls
    over to a new file at ``archive_bytes`` and renames each file to its final name only once it is complete. Task
    retries are idempotent: they write the same files under the same names. Duplicate chunk rows are written once.
    The job fails if a record's chunk sizes don't sum to its ``payload_bytes``.
    """
    valid_chunks = chunks.where("record_id IS NOT NULL").select(
        *CHUNK_SCHEMA.names[:-2]
    )
    sorted_chunks = valid_chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )
    prefix = f"{qualify_path(chunks.sparkSession, folder)}/{uuid.uuid4().hex}"
    write_partition = partial(_write, prefix=prefix, archive_bytes=archive_bytes)
    return materialize(
        sorted_chunks.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the uncompressed or ``.gz`` WARC files listed in the ``path`` column as chunk rows.

    Each row has its record's header fields (null if missing) and ``payload_bytes``. A record's first row also has
    the ``http_headers`` that precede the payload. ``digest_so_far`` is the running SHA-256 of the payload through
    the current ``chunk``, so it is the full digest on the ``is_last`` row. A corrupt or truncated file fails the job.
    """
    paths = fan_out(archives.where("path IS NOT NULL").select("path").distinct())
    return paths.mapInArrow(
        partial(_read_archive_batches, chunk_bytes=chunk_bytes),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def _write(
    batches: Batches, prefix: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist()
        for batch in split_batches_by_bytes(batches, "chunk", _BATCH_BYTES)
    )
    records = groupby(rows, lambda row: row["record_id"])
    task_context = TaskContext.get()
    for file_number, first_record in enumerate(records):
        uri = f"{prefix}-{task_context.partitionId():05d}-{file_number:03d}.warc.gz"
        index = []
        filesystem, path = resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{task_context.taskAttemptId()}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            offset = 0
            for warc_id, record_rows in chain([first_record], records):
                length = sum(
                    file.write(part)
                    for part in _compress_gzip_member(_serialize_record(record_rows))
                )
                index.append(
                    {
                        "record_id": warc_id,
                        "path": uri,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
                if offset >= archive_bytes or len(index) >= 2**18:
                    break
        filesystem.move(temp_path, path)
        yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)


def _compress_gzip_member(parts: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(level=3, wbits=31)
    yield from map(compressor.compress, parts)
    yield compressor.flush()


def _serialize_record(rows: Iterator[dict]) -> Iterator[bytes]:
    """Serialize one WARC record from its chunk rows, which must be sorted by chunk number."""
    first_row = next(rows)
    http_headers = first_row["http_headers"] or b""
    fields = {
        name: first_row[column]
        for column, name in HEADER_FIELDS.items()
        if first_row[column] is not None
    }
    fields["Content-Length"] = str(len(http_headers) + first_row["payload_bytes"])
    header_lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    yield "\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode() + http_headers
    expected_chunk, bytes_written = 0, 0
    for row in chain([first_row], rows):
        if row["chunk_number"] == expected_chunk:
            yield row["chunk"] or b""
            expected_chunk = expected_chunk + 1
            bytes_written = bytes_written + len(row["chunk"] or b"")
    if bytes_written != first_row["payload_bytes"]:
        raise ValueError(
            f"Record {first_row['record_id']} has {bytes_written} of {first_row['payload_bytes']} payload bytes"
        )
    yield b"\r\n\r\n"


def _read_archive_batches(
    batches: Batches, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = resolve_filesystem(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path, compression="detect"), _BATCH_BYTES
        ) as file:
            for row in _parse_archive(file, uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["chunk"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _parse_archive(file: BinaryIO, uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Parse one archive into chunk rows."""
    while line := file.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        fields = _parse_header_fields(_read_header_block(file, _MAX_HEADER_BYTES))
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"{uri} has something other than a WARC record: {line[:40]!r}"
            )
        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        remaining_bytes = int(fields["content-length"])
        http_headers = None
        if fields.get("content-type", "").startswith("application/http"):
            http_headers = _read_header_block(
                file, min(remaining_bytes, _MAX_HEADER_BYTES)
            )
            remaining_bytes -= len(http_headers)
        record["payload_bytes"], digest = remaining_bytes, hashlib.sha256()
        for chunk_number in count():
            chunk = file.read(min(remaining_bytes, chunk_bytes))
            if len(chunk) < min(remaining_bytes, chunk_bytes):
                raise ValueError(f"{uri} ends within the record {record['record_id']}")
            digest.update(chunk)
            remaining_bytes -= len(chunk)
            chunk_metadata = {
                "chunk_number": chunk_number,
                "digest_so_far": digest.hexdigest(),
                "is_last": not remaining_bytes,
            }
            yield {
                **record,
                **chunk_metadata,
                "chunk": chunk,
                "http_headers": None if chunk_number else http_headers,
            }
            if not remaining_bytes:
                break


def _read_header_block(file: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the next blank line, stopping after at most ``limit`` bytes."""
    block = bytearray()
    while line := file.readline(limit - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _parse_header_fields(block: bytes) -> dict[str, str]:
    unfolded = (
        block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}

import gzip
import io
import re
import tracemalloc
from hashlib import sha256
from pathlib import Path

import pytest

from playshelf.llm import warc
from playshelf.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.llm.support import run_sql
from tests.support import assert_same_rows, timestamp_at

CAPTURES_SCHEMA = "capture_id long, url string, fetched_at timestamp, media_type string, payload binary"

# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\xff\x00"


def read(spark, path, chunk_bytes=warc.CHUNK_BYTES):
    return warc.read_archives(
        spark.createDataFrame([(str(path),)], "path string"), chunk_bytes
    ).collect()


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    payloads = [bytes(range(256)) * 4000, WARC_LIKE_PAYLOAD, b"x" * 1000, b"", None]
    rows = [
        (i, f"https://example.com/é/{i}\r\nX: y", timestamp_at(i), "text/html", data)
        for i, data in enumerate(payloads)
    ]
    captures_df = spark.createDataFrame(
        [*rows, rows[0], (None, *rows[1][1:]), (5, None, None, None, b"y")],
        CAPTURES_SCHEMA,
    )
    chunks_df = warc.build_record_chunks(
        captures_df.selectExpr("*", "1 AS record_id", "2 AS digest"), 700
    )
    index_df = warc.write_archives(
        chunks_df.repartition(5), tmp_path.as_uri(), archive_bytes=500
    )
    actual = warc.read_archives(index_df, 1000).orderBy("chunk_number").collect()

    for capture_id, payload in enumerate([*payloads, b"y"]):
        chunks, hasher = [
            row for row in actual if row.record_id == f"<urn:capture:{capture_id}>"
        ], sha256()
        assert b"".join(row.chunk for row in chunks) == (payload or b"")
        for chunk_number, row in enumerate(chunks):
            hasher.update(row.chunk)
            assert (row.chunk_number, row.digest_so_far, row.is_last) == (
                chunk_number,
                hasher.hexdigest(),
                row is chunks[-1],
            )
            assert len(row.chunk) <= 1000 and row.payload_bytes == len(payload or b"")
        assert chunks[0].payload_digest == f"sha256:{hasher.hexdigest()}"
    assert {
        (row.target_uri, row.date) for row in actual if row.record_id[-2] in "15"
    } == {
        ("https://example.com/é/1%0D%0AX: y", "2025-03-01T00:00:01Z"),
        (None, "1970-01-01T00:00:00Z"),
    }

    assert index_df.count() == 6 and not list(tmp_path.glob("*.open"))
    for entry in index_df.collect():
        gzip_member = Path(entry.path.removeprefix("file:")).read_bytes()[
            entry.offset :
        ][: entry.length]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Record-ID: {entry.record_id}\r\n".encode()
        )


def test_revisit_records_refer_to_first_page_with_same_payload(spark, tmp_path):
    bodies = ["é" * 50, "a" * 99, "b" * 200_000, "", None]
    rows = [
        (20 - i, None if i % 2 else f"https://example.com/{i}", bodies[i % 5])
        for i in range(40)
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = archived_pages(spark, str(tmp_path)).toArrow()

    assert_same_rows(result, run_sql(tmp_path, "pages", ARCHIVED_PAGES_SQL))
    assert result["record_type"].to_pylist().count("revisit") == 14


def test_large_page_is_chunked_before_shuffle(spark, tmp_path, plans):
    page_df = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "repeat('0123456789', 3000000 + int(id)) AS html"
    )
    page_df.write.parquet(f"{tmp_path}/pages.parquet")

    result_df = archived_pages(spark, str(tmp_path), str(tmp_path / "archives"))

    assert_same_rows(
        result_df,
        [
            (
                0,
                30_000_000,
                sha256(b"0123456789" * 3_000_000).hexdigest(),
                "response",
                None,
            )
        ],
    )
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans())
    )
    assert (
        "chunk#" in shuffled_columns
        and "payload#" not in shuffled_columns
        and "html#" not in shuffled_columns
    )


def test_archived_pages_match_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"

    assert_same_rows(
        archived_pages(spark, str(data_dir)).toArrow(),
        run_sql(data_dir, "pages", ARCHIVED_PAGES_SQL),
    )


def test_reads_third_party_archives_and_raises_on_truncation(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Target-URI:\r\n urn:folded\r\n"
    warcinfo += b"CONTENT-LENGTH: 4\r\n\r\nabcd\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo * 2)
    # Deliberately truncate the record mid-payload.
    (tmp_path / "cut.warc").write_bytes(warcinfo[:-6])

    rows = read(spark, tmp_path / "plain.warc")
    assert [(row.record_type, row.target_uri, row.chunk) for row in rows] == [
        ("warcinfo", "urn:folded", b"abcd")
    ] * 2
    with pytest.raises(Exception, match="ends within the record"):
        read(spark, tmp_path / "cut.warc")


def test_large_record_is_streamed_with_bounded_memory():
    size = 2**26
    chunk = bytes(warc.CHUNK_BYTES)
    archive = io.BytesIO()
    base_row = {
        **dict.fromkeys(warc.CHUNK_SCHEMA.names),
        "payload_bytes": size,
        "chunk": chunk,
    }
    tracemalloc.start()
    rows = (
        {**base_row, "chunk_number": chunk_number}
        for chunk_number in range(size // len(chunk))
    )
    archive.writelines(warc._compress_gzip_member(warc._serialize_record(rows)))
    archive.seek(0)
    bytes_read = sum(
        len(row["chunk"])
        for row in warc._parse_archive(gzip.open(archive), "memory", warc.CHUNK_BYTES)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert bytes_read == size and peak_memory < size // 16


def test_empty_table(spark, tmp_path):
    index_df = warc.write_archives(
        warc.build_record_chunks(spark.createDataFrame([], CAPTURES_SCHEMA)),
        str(tmp_path),
    )

    assert warc.read_archives(index_df).collect() == []

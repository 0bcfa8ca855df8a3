import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm import repeats
from playshelf.llm.bwt import RunLengthBWT, build_suffix_array
from playshelf.llm.queries import repeats_removed
from playshelf.llm.repeats import remove_repeats, apply_repeat_removal
from tests.llm.support import documents, random_text, vocabulary, add_edge_cases
from tests.support import rows_of

WORDS = vocabulary(500)


def brute_force_removed_runs(
    texts: list[str | None], length: int, min_words: int | None = None
) -> list[list[tuple[int, int]]]:
    """Return the byte ranges to remove from each text by counting occurrences of every window."""
    encoded_texts = [(text or "").encode() for text in texts]

    def get_byte_windows(text: bytes) -> list[tuple[int, int]]:
        return [(start, start + length) for start in range(len(text) - length + 1)]

    def get_word_windows(text: bytes) -> list[tuple[int, int]]:
        words = list(re.finditer(rb"[^\x00- ]+", text))
        return [
            (first.start(), last.end())
            for first, last in zip(words, words[min_words - 1 :])
        ]

    removal_masks = [np.zeros(len(text), bool) for text in encoded_texts]
    for get_windows in (
        (get_byte_windows, get_word_windows) if min_words else (get_byte_windows,)
    ):
        counts = Counter(
            hash(text[start:stop])
            for text in encoded_texts
            for start, stop in get_windows(text)
        )
        for text, mask in zip(encoded_texts, removal_masks):
            for start, stop in get_windows(text):
                if counts[hash(text[start:stop])] > 1:
                    mask[start:stop] = True
    boundaries = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        for mask in removal_masks
    )
    return [list(zip(offsets[::2], offsets[1::2])) for offsets in boundaries]


def split_around_runs(text: str | None, runs) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for run in runs for offset in run), None]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def assert_matches_brute_force(spark, texts, length, min_words=None, **options):
    rows = (
        remove_repeats(documents(spark, texts), length, min_words=min_words, **options)
        .orderBy("doc_id")
        .collect()
    )

    assert [
        [tuple(run) for run in row.removed] for row in rows
    ] == brute_force_removed_runs(texts, length, min_words)
    assert [
        [tuple(run) for run in row.by_bytes.removed] for row in rows
    ] == brute_force_removed_runs(texts, length)
    for row, text in zip(rows, texts, strict=True):
        parts = split_around_runs(text, row.removed)
        assert (row.n_bytes, row.kept) == (len((text or "").encode()), b"".join(parts))
        assert row.text == (
            text and "".join(part.decode(errors="ignore") for part in parts)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(values, limit):
    symbols = np.array([*values, 0], np.uint16)
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    suffix_array = build_suffix_array(symbols)

    assert [symbols[start:].tolist() for start in suffix_array] == suffixes
    expected = [
        0,
        *(min(limit, len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert (
        RunLengthBWT(symbols[suffix_array - 1]).common_prefixes(limit).tolist()
        == expected
    )


@pytest.mark.parametrize("min_words", [None, 2, 20])
def test_removes_shared_passages_duplicates_and_periodic_text(spark, min_words):
    passage = random_text(WORDS, 90, 1)
    short_passage = random_text(WORDS, 200, 2).encode()[:397].decode(errors="ignore")
    texts = [
        *(
            f"{random_text(WORDS, 50, seed)} {passage} {random_text(WORDS, 50, -seed - 100)}"
            for seed in (3, 4, 5)
        ),
        *[random_text(WORDS, 300, 6)] * 3,
        f"1{short_passage}2",
        f"3{short_passage}4",
        f"{random_text(WORDS, 80, 7)} between {random_text(WORDS, 80, 7)}",
        "x" * 400,
        "y" * 401,
        "again " * 2000,
        f"{random_text(WORDS, 30_000, 8)} {passage} {random_text(WORDS, 30_000, 9)}",
        f"é{'ü€' * 90}é",
        f"©{'ü€' * 90}è",
        passage[:300],
        passage[300:],
        "",
        None,
    ]
    assert_matches_brute_force(spark, texts, 400, min_words)


@pytest.mark.parametrize("length", [1, 24])
def test_splitting_skewed_byte_anchors_preserves_all_windows(spark, length):
    rng = random.Random(length)
    base = "".join(rng.choices("ab", k=150))
    edited = [
        "".join(rng.choice("abé") if rng.random() < 0.06 else letter for letter in base)
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, [*edited, "z", base * 3], length, shard_bytes=200)


def test_splitting_skewed_word_anchors_preserves_all_windows(spark):
    rng = random.Random(0)
    base = rng.choices(["a ", "bb ", "a\n", "é  "], k=80)
    edited = [
        "".join("other " if rng.random() < 0.06 else word for word in base)
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*edited, " a", "a bb", "no " * 700], 60, min_words=14, shard_bytes=200
    )


def test_query_reports_results_for_byte_and_word_rules(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    ids, texts = zip(
        *rows_of(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    expected = []
    for doc_id, text, byte_runs, combined_runs in zip(
        ids,
        texts,
        brute_force_removed_runs(texts, 400),
        brute_force_removed_runs(texts, 400, 51),
    ):
        size, retained_bytes, parts = (
            len(text.encode()),
            b"".join(split_around_runs(text, byte_runs)),
            split_around_runs(text, combined_runs),
        )
        combined_result = size - sum(map(len, parts)), "".join(
            part.decode(errors="ignore") for part in parts
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(byte_runs),
                sha256(retained_bytes).hexdigest(),
                *combined_result,
            )
        )

    assert rows_of(repeats_removed(spark, data_dir)) == expected
    assert any(row[5] > row[2] for row in expected)


def test_repeat_removal_matches_brute_force_on_sample_data(
    spark, sample_data, any_limits
):
    rows = spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet").collect()
    assert_matches_brute_force(spark, [row.text for row in rows], 400)


def test_removes_thousands_of_runs_from_long_text(spark):
    blocks = [random.Random(seed).randbytes(250).hex() for seed in range(10_000)]
    result = remove_repeats(documents(spark, ["-".join(blocks), "+".join(blocks)]))

    assert sorted(result.selectExpr("size(removed)", "text").collect()) == [
        (10_000, separator * 9999) for separator in "+-"
    ]


def test_treats_duplicate_rows_as_repeats_and_preserves_other_columns(spark):
    texts = ["the very same row", "abc shared passage", "shared passage, xyz", None]
    docs = add_edge_cases(
        documents(spark, texts), "row", "removed", "id", "a.b"
    ).selectExpr("*", "7L AS n_chars")
    result = apply_repeat_removal(docs, 10)

    assert result.dtypes == docs.dtypes
    assert sorted(result.select("doc_id", "text", "n_chars", "removed").collect()) == [
        (1, "abc ", 4, "extra"),
        (2, ", xyz", 5, "extra"),
        (3, None, 7, "extra"),
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_skips_bwt_for_segments_sharing_only_an_anchor(monkeypatch):
    passage = bytes(range(50, 100))
    segments = [
        b"<" + passage,
        passage + b">",
        *(b"%03d" % n + passage[:47] for n in range(100)),
    ]
    columns = {
        "anchor": [1] * 102,
        "digest": list(range(102)),
        "copies": [1] * 101 + [2],
        "bytes": segments,
    }
    input_sizes = []
    original_occurrences = repeats.occurrences
    monkeypatch.setattr(
        repeats,
        "occurrences",
        lambda data, *args: input_sizes.append(len(data))
        or original_occurrences(data, *args),
    )

    (spans,) = repeats._search_shards(
        [pa.record_batch(columns)], [repeats._WindowRule(50)], 2**18
    )

    assert [tuple(span.values())[1:] for span in spans.to_pylist()] == [
        (0, 1, 51),
        (1, 0, 50),
        (101, 0, 50),
    ]
    assert input_sizes == [51 + 51 + 50]

"""Test wavelet matrix shards against NumPy arrays and the token store against the tokenizer, using synthetic text."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from playshelf.llm import queries
from playshelf.llm.token_store import TokenStore
from playshelf.llm.tokens import TextEncoder
from playshelf.llm.wavelet import ShardReader, serialize_shard
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    tokenizer_path,
    vocabulary,
    add_edge_cases,
)
from tests.support import rows_of

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def stored(spark, encoder, ids_of, tmp_path_factory):
    """Return a store with many small shards and the expected token IDs for each document."""
    words = vocabulary(300)
    texts = [random_text(words, i % 40 + 1, i) for i in range(120)] + [
        None,
        "",
        " \n",
        random_text(words, 30_000, 0),
    ]
    rows = [((-1) ** i * i * 2**50, text, None, None) for i, text in enumerate(texts)]
    docs_df = add_edge_cases(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "ids",
        "part",
        "shard",
        "tie",
        "start",
    )
    store = TokenStore.write(
        docs_df, encoder, str(tmp_path_factory.mktemp("token store")), shard_tokens=200
    )
    return store, sorted(
        (doc_id, ids_of(text)) for doc_id, text, *_ in [*rows, rows[0]]
    )


def build_token_stream(encoded_docs):
    occurrences = [
        (token, doc_id, offset)
        for doc_id, ids in encoded_docs
        for offset, token in enumerate(ids)
    ]
    return [
        (token, position, doc_id, offset)
        for position, (token, doc_id, offset) in enumerate(occurrences)
    ]


@pytest.mark.parametrize(
    "size, symbols",
    [(1, 1), (128, 1), (127, 2), (256, 256), (1000, 257), (150_000, 70_000)],
)
def test_shard_queries_match_numpy_array(size, symbols):
    rng = np.random.default_rng(size)
    ids = (
        rng.permutation(
            np.append(np.arange(symbols), rng.zipf(1.3, size - symbols) % symbols)
        )
        * 3
    )
    shard = ShardReader(
        pa.BufferReader(serialize_shard([7], [size], ids, block_bits=128))
    )
    positions = rng.integers(size, size=300)

    assert np.array_equal(shard.tokens(), ids)
    assert np.array_equal(shard.access(positions), ids[positions])
    for token in [1, 10**9, *ids[positions[:20]]]:
        for start, stop in (
            (0, size),
            (-5, size + 5),
            (size, 0),
            sorted(rng.integers(size + 1, size=2)),
        ):
            expected = [
                position
                for position in np.flatnonzero(ids == token)
                if start <= position < stop
            ]
            assert shard.count(token, start, stop) == len(expected)
            assert shard.occurrences(token, start, stop).tolist() == expected


def test_shard_size_is_near_entropy_bound_and_count_avoids_full_scan():
    ids = np.random.default_rng(0).zipf(1.2, 4_000_000) % 50_000
    content = serialize_shard([1], [len(ids)], ids)
    read_sizes = []
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)

    class TrackingReader:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    assert (
        8 * len(content) / len(ids)
        < 1.2 * -(probabilities * np.log2(probabilities)).sum()
    )
    assert ShardReader(TrackingReader()).count(77, 1000, 3_000_000) == np.count_nonzero(
        ids[1000:3_000_000] == 77
    )
    assert sum(read_sizes) < len(content) / 10


def test_corrupt_shard_raises():
    content = serialize_shard(
        [1], [5000], np.random.default_rng(0).integers(999, size=5000)
    )

    with pytest.raises(ValueError, match="Not a wavelet"):
        ShardReader(pa.BufferReader(b"?" + content[1:]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(
            pa.BufferReader(content[:-99] + bytes([content[-99] ^ 1]) + content[-98:])
        ).tokens()


def test_cached_word_encoding_matches_tokenizer(spark, encoder, ids_of):
    rng = random.Random(3)
    fragments = [
        *"ab sZ.,'1-\n\t",
        "  ",
        "'s",
        "ΟΣ",
        "İ",
        "é",
        "́",
        "\xa0",
        " ",
        "\x1f",
        "\0",
        "😀",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randint(0, 30)))
        for _ in range(3000)
    ]
    encoded = rows_of(encoder.encode(documents(spark, texts)), "doc_id", "ids")

    assert encoder.drops_spaces
    assert [np.frombuffer(ids, encoder.id_type).tolist() for _, ids in encoded] == list(
        map(ids_of, texts)
    )


def test_documents_are_stored_in_doc_id_order(stored):
    store, expected = stored
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    rows = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), start in zip(expected, starts)
    ]

    assert rows_of(store.documents()) == rows
    assert rows_of(store.documents(0, 2**53)) == [
        row for row in rows if 0 <= row[0] <= 2**53
    ]
    assert (
        store.manifest.count() > 10
        and store.manifest.filter("n_tokens > 700").count() == 1
    )


def test_access_count_and_occurrences_across_shards(spark, stored):
    store = stored[0]
    stream = build_token_stream(stored[1])
    positions = [
        (position,)
        for position in (None, -1, 0, len(stream), *range(0, len(stream), 37))
    ]
    tokens = [EOS_TOKEN_ID, stream[5][0], stream[-9][0], 49_000]
    start = 1234
    stop = len(stream) - 700
    expected = sorted(row for row in stream[start:stop] if row[0] in tokens)

    assert rows_of(
        store.access(spark.createDataFrame(positions, "position long"))
    ) == sorted(stream[::37])
    assert rows_of(store.occurrences(tokens, start, stop)) == expected
    assert dict(rows_of(store.count(tokens, start, stop))) == {
        t: sum(row[0] == t for row in expected) for t in tokens
    }
    assert rows_of(store.count([EOS_TOKEN_ID, EOS_TOKEN_ID])) == [
        (EOS_TOKEN_ID, len(stored[1]))
    ]


def test_store_ignores_orphan_files_and_rejects_overwrite(spark, encoder, tmp_path):
    (tmp_path / "000000-000000-lost.wavelet").write_bytes(
        b"what a lost executor left behind"
    )
    TokenStore.write(documents(spark, ["a"]), encoder, str(tmp_path))

    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, ["b c"]), encoder, str(tmp_path))
    assert rows_of(
        TokenStore(spark, tmp_path.as_uri()).documents(), "doc_id", "start", "n_tokens"
    ) == [(0, 0, 2)]


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    store = TokenStore.write(documents(spark, []), encoder, str(tmp_path))

    assert store.documents().isEmpty() and store.occurrences([EOS_TOKEN_ID]).isEmpty()
    assert store.access(spark.range(3).toDF("position")).isEmpty()
    assert rows_of(store.count([EOS_TOKEN_ID])) == [(EOS_TOKEN_ID, 0)]


def test_stored_tokens_query_matches_tokenizer(spark, sample_data, ids_of):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    start = 0
    for doc_id, text in rows_of(
        queries.table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)

    assert (
        rows_of(
            queries.stored_tokens(spark, data_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )

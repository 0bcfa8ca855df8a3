import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playshelf.llm import packing
from playshelf.llm.packing import (
    TOKEN_PARTS,
    pack,
    plan_round_robin,
    assemble_sequences,
)
from playshelf.llm.queries import packed_pieces
from playshelf.llm.tokens import TextEncoder
from tests.llm.support import (
    documents,
    random_text,
    tokenizer_path,
    vocabulary,
    add_edge_cases,
)
from tests.support import temporary_conf

WORDS = vocabulary(500)
TEXTS = [
    *(random_text(WORDS, 5 + 37 * i % 200, i) for i in range(90)),
    random_text(WORDS, 20_000, 0),
    "",
    None,
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=0)


def reference_token_ids(texts, tokenizer_name="byte_bpe_50k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def group_by_sequence(pieces) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset
            == sum(previous.length for previous in sequences[piece.sequence_id])
            and piece.length > 0
        )
        sequences[piece.sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def count_tokens_by_source(pieces) -> Counter:
    return sum((Counter({piece.source: piece.length}) for piece in pieces), Counter())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(2**12, 2**20)), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_schedule_matches_reference_deficit_round_robin(queues, chunk_size):
    token_counts, quanta = np.array(queues).T
    schedule = plan_round_robin(
        np.arange(len(queues)), token_counts, quanta, chunk_size
    )
    served = [0] * len(token_counts)
    deficits = schedule.deficits.tolist()
    stream = []
    while len(stream) < sum(token_counts):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= chunk_size * TOKEN_PARTS
                and served[queue] < token_counts[queue]
            ):
                stream += [
                    (queue, position)
                    for position in range(served[queue], token_counts[queue])[
                        :chunk_size
                    ]
                ]
                served[queue], deficits[queue] = (
                    served[queue] + chunk_size,
                    deficits[queue] - chunk_size * TOKEN_PARTS,
                )

    assert schedule.stream_positions(
        *np.array(stream, int).reshape(-1, 2).T
    ).tolist() == list(range(len(stream)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        "\x1c",
        "'s",
        "a",
        "é",
        "漢",
        "1",
        "!",
        "😀",
    ]
    fragments += [".", ",", "z"]
    texts = [
        "".join(np.random.default_rng(seed).choice(fragments, 40))
        for seed in range(300)
    ]
    texts += ["one <|endoftext|> two  <|endoftext|>", "", " "]
    encoded = (
        TextEncoder(tokenizer_path(name), 0)
        .encode(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    assert [
        np.frombuffer(row.ids, "<u2").tolist() for row in encoded
    ] == reference_token_ids(texts, name)


def test_packs_each_token_once_and_preserves_source_mixture_per_sequence(
    spark, encoder
):
    docs = documents(
        spark, TEXTS, source=lambda i: ["web", "web", "books", None][i % 4]
    )
    pieces = pack(docs, encoder, 128).collect()

    ids = [[] for _ in TEXTS]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == reference_token_ids(TEXTS) and all(
        piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces
    )

    totals = count_tokens_by_source(pieces)
    running_totals = Counter()
    for num_sequences, sequence in enumerate(group_by_sequence(pieces)[:-1], 1):
        counts = count_tokens_by_source(sequence)
        running_totals += counts
        assert counts.total() == 128
        for source, total in totals.items():
            target = 128 * total / totals.total()
            assert (
                abs(counts[source] - target) < 3
                and abs(running_totals[source] - num_sequences * target) < 3
            )


def test_source_weights_apply_until_a_queue_is_exhausted(spark, encoder):
    docs = documents(spark, [TEXTS[3]] * 20, source=lambda i: "ab"[i % 2])
    counts = [
        count_tokens_by_source(sequence)
        for sequence in group_by_sequence(pack(docs, encoder, 64, {"a": 3}).collect())
    ]

    assert counts[:20] == [{"a": 48, "b": 16}] * 20 and counts[-2] == {"b": 64}


def test_packing_many_sources_is_independent_of_partitioning(spark, encoder):
    docs = documents(spark, TEXTS[:90], source=str)
    pieces = pack(docs, encoder, 256, sequences_per_window=8).collect()
    with temporary_conf(
        spark,
        {"spark.sql.shuffle.partitions": "11", "spark.playshelf.broadcastBytes": "0"},
    ):
        repartitioned_pieces = pack(
            docs.repartition(5), encoder, 256, sequences_per_window=8
        ).collect()

    assert group_by_sequence(pieces) == group_by_sequence(repartitioned_pieces)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, reference_token_ids(TEXTS[:90]))
    )


@pytest.mark.parametrize(
    ("large", "length", "weights"), [(0, 1024, {}), (100, 128, {None: 2})]
)
def test_running_totals_track_target_mixture_with_hundreds_of_sources(
    spark, encoder, large, length, weights
):
    texts = [TEXTS[1]] * (200 + large)
    docs = documents(spark, texts, source=lambda i: str(i) if i < 200 else None)
    pieces = pack(docs, encoder, length, weights).collect()

    ids = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(ids[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == reference_token_ids(texts)

    totals, running_totals = count_tokens_by_source(pieces), Counter()
    shares = Counter(
        {source: total * weights.get(source, 1) for source, total in totals.items()}
    )
    targets = {
        source: length * share / shares.total() for source, share in shares.items()
    }
    sequences_until_exhaustion = int(
        min(totals[source] / target for source, target in targets.items())
    )
    for num_sequences, sequence in enumerate(
        group_by_sequence(pieces)[:sequences_until_exhaustion], 1
    ):
        running_totals += count_tokens_by_source(sequence)
        assert running_totals.total() == num_sequences * length
        assert (
            max(
                abs(running_totals[source] - num_sequences * target)
                for source, target in targets.items()
            )
            < 4
        )


def test_500_sources_yield_long_pieces_and_identical_rows_under_both_plans(
    spark, encoder, monkeypatch
):
    docs = documents(
        spark, [TEXTS[3 + i % 2] for i in range(1000)], source=lambda i: str(i % 500)
    )
    pieces = pack(docs, encoder, 1024, portion=64).collect()
    monkeypatch.setattr(packing, "FEW_QUEUES", 500)

    assert group_by_sequence(
        pack(docs, encoder, 1024, portion=64).collect()
    ) == group_by_sequence(pieces)
    assert np.median([piece.length for piece in pieces]) == 64
    totals, running_totals = count_tokens_by_source(pieces), Counter()
    for sequence in group_by_sequence(pieces):
        running_totals += count_tokens_by_source(sequence)
        packed_fraction = running_totals.total() / totals.total()
        # A sequence may end partway through a round, and each round credits every source about two tokens.
        assert (
            max(
                abs(running_totals[source] - packed_fraction * total)
                for source, total in totals.items()
            )
            < 64 + 3
        )


def test_edge_case_rows_and_padding(spark, encoder):
    docs = add_edge_cases(documents(spark, ["a"]), "ids", "queue", "length")
    (sequence,) = assemble_sequences(pack(docs, encoder, 6), 6, pad_id=9).collect()

    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(["a"])[0] * 2,
        9,
        9,
    ] and sequence.ends == [2, 4]
    assert pack(docs.limit(0), encoder).collect() == []


def test_query_returns_checksum_for_each_piece(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = dict(zip(texts, reference_token_ids(texts.values())))
    packed_counts = Counter()

    for piece in (
        piece
        for sequence in group_by_sequence(packed_pieces(spark, data_dir).collect())
        for piece in sequence
    ):
        token_ids = np.array(ids[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        ) and piece.offset + piece.length <= 1024
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }

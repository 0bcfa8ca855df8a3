import random
from itertools import groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from playshelf.llm.lattice import UNKNOWN_PENALTY
from playshelf.llm.queries import best_segmentations
from playshelf.llm.segmentation import Segmenter
from tests.llm.support import (
    documents,
    random_text,
    tokenizer_path,
    vocabulary,
    add_edge_cases,
)

WORDS = vocabulary(300)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(tokenizer_path("piece_bpe_32k.model"))


def reference_nbest_scores(model, get_score, text: str, n: int) -> list[float]:
    """Compute the n-best scores by dynamic programming, keeping the top n at each character position."""
    normalized = model.normalize(text)
    unknown_score = get_score(model.piece_to_id("▁")) - UNKNOWN_PENALTY
    best_scores = [[0.0]]
    for stop in range(1, len(normalized) + 1):
        scores = []
        for start in range(max(0, stop - 20), stop):
            piece_id = model.piece_to_id(normalized[start:stop])
            if not (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_byte(piece_id)
            ):
                scores += [score + get_score(piece_id) for score in best_scores[start]]
            elif start == stop - 1:
                scores += [score + unknown_score for score in best_scores[start]]
        best_scores.append(sorted(scores, reverse=True)[:n])
    return best_scores[-1]


@pytest.mark.parametrize("n", [1, 4, 12])
def test_nbest_segmentations_match_reference_and_round_trip(spark, model, segmenter, n):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "the",
        "ing",
        "a",
        "é",
        "漢",
        "𓀀",
        "<s>",
        "<0x41>",
        "7",
        ".",
        "\x00",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 20))
        for seed in range(60)
    ]
    texts += [
        *(random_text(WORDS, 30, seed) for seed in range(10)),
        "again " * 50,
        "a" * 3000,
        "a",
        None,
    ]
    encoded_df = segmenter.encode(documents(spark, texts), n).withColumn(
        "text", segmenter.decode("ids")
    )
    rows_by_doc = [
        list(rows)
        for _, rows in groupby(
            encoded_df.orderBy("doc_id", "rank").collect(), lambda row: row.doc_id
        )
    ]

    for rows, text in zip(rows_by_doc, [text or "" for text in texts], strict=True):
        assert [row.score for row in rows] == reference_nbest_scores(
            model, model.get_score, text, n
        )
        assert [row.rank for row in rows] == list(
            range(1, len({tuple(row.ids) for row in rows}) + 1)
        )
        for row in rows:
            assert row.text == model.decode(row.ids) == text and row.round_trip
            assert any(map(model.is_byte, row.ids)) or row.score == sum(
                map(model.get_score, row.ids)
            )


def test_merge_rank_scores_are_normalized_and_nbest_matches_reference(spark, model):
    ranked_segmenter = Segmenter(tokenizer_path("piece_bpe_32k.model"), ranked=True)
    scores = ranked_segmenter.pieces.scores
    texts = ["", "a  𓀀 é\n", *(random_text(WORDS, 30, seed) for seed in range(10))]
    rows = (
        ranked_segmenter.encode(documents(spark, texts), 4)
        .orderBy("doc_id", "rank")
        .collect()
    )
    expected = [
        score
        for text in texts
        for score in reference_nbest_scores(model, scores.item, text, 4)
    ]

    assert np.exp(scores[scores < 0]).sum() == pytest.approx(1, abs=1e-3)
    assert [row.score for row in rows] == expected and all(
        row.round_trip for row in rows
    )


def test_token_count_is_close_to_sentencepiece_bpe_on_sample_documents(
    spark, model, sample_data
):
    data_dir = sample_data / "sf0.001"
    texts = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("text")
        .dropna()
        .collect()
    )
    token_count = (
        best_segmentations(spark, str(data_dir))
        .filter("rank = 1")
        .selectExpr("sum(size(ids))")
        .first()[0]
    )

    assert token_count == pytest.approx(
        sum(len(model.encode(text)) for text, in texts), rel=0.03
    )


def test_very_long_text_round_trips(spark, segmenter):
    text = random_text(WORDS, 400_000, 0)
    decoded_df = segmenter.encode(
        documents(spark, [text, "short"]).coalesce(1), 2
    ).select(segmenter.decode("ids"))

    assert [row[0] for row in decoded_df.collect()] == [text, text, "short", "short"]


def test_encode_handles_edge_cases(spark, segmenter):
    docs_df = add_edge_cases(
        documents(spark, ["again and again"]), "ids", "rank", "score"
    )
    rows = segmenter.encode(docs_df, 2).orderBy("rank").collect()

    assert len(rows) == 4 and rows[0] == rows[1] != rows[2] == rows[3]
    assert not segmenter.encode(documents(spark, ["a▁b"])).first().round_trip
    assert segmenter.encode(docs_df.limit(0)).collect() == []


def test_decode_skips_control_and_invalid_ids(spark, model, segmenter):
    ids = [
        [model.bos_id(), *model.encode("hello world"), None, -5, 10**6, model.eos_id()],
        [],
        None,
    ]
    ids_df = spark.createDataFrame([(row,) for row in ids], "ids array<int>").coalesce(
        1
    )

    assert [row[0] for row in ids_df.select(segmenter.decode("ids")).collect()] == [
        "hello world",
        "",
        None,
    ]

"""Test the pipeline on a small corpus with one case per stage. The toxic and low-quality texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playshelf.scratch import write_scratch
from tests.llm.support import (
    documents,
    random_text,
    tokenizer_path,
    vocabulary,
    add_edge_cases,
)

WORDS = vocabulary(300)


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    passage = random_text(WORDS, 55, 1000)
    clean = [random_text(WORDS, 60, seed) for seed in range(200)]
    with_shared_passage = [
        f"{random_text(WORDS, 60, seed)} {passage}" for seed in (300, 301)
    ]
    duplicates = [clean[1], f"{clean[2]} {WORDS[0]}"]
    low_quality = [
        random_text(WORDS, 60, seed).upper().replace(" ", "!! ")
        for seed in range(400, 422)
    ]
    toxic = [f"{random_text(WORDS, 60, seed)} zorgle" for seed in range(500, 530)]
    texts = [*clean, *with_shared_passage, *duplicates, *low_quality, *toxic]
    docs = add_edge_cases(
        documents(spark, texts, source=lambda i: ["web", None][i % 2]),
        "score",
        "keep",
        "removed",
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (i, int(text not in low_quality), int(text in toxic))
        for i, text in enumerate(texts)
        if i % 3
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(write_scratch(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_scratch", capture_stage_output)
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )

    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    texts_by_stage = [
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs[:-1]
    ]
    assert [sorted(stage) for stage in texts_by_stage] == [
        list(range(count)) for count in (226, 204, 202, 202)
    ]
    final_texts = [text for _, text in sorted(texts_by_stage[-1].items())]
    assert final_texts[:200] == clean
    assert all(
        0 < len(text) <= len(original) - len(passage)
        for text, original in zip(final_texts[200:], with_shared_passage)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = [
        token for text in final_texts for token in (*tokenizer.encode(text).ids, 0)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark, tmp_path):
    repeated, unique, fifty_words = (
        random_text(list("abcdefgh"), num_words, seed)
        for seed, num_words in enumerate([51, 70, 50])
    )
    long_passage = random_text(WORDS, 60, 0)
    expected_by_text = {
        repeated: "",
        f"x {repeated} y": "x  y",
        "no " * 60: " ",
        f"{long_passage} {repeated}": " ",
        long_passage: "",
    }
    unchanged = [unique, f"x {fifty_words}", f"{fifty_words} y", "", None]
    docs = documents(spark, [*expected_by_text, *unchanged])
    rows = (
        corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in rows] == [
        *filter(None, expected_by_text.values()),
        *unchanged,
    ]


@pytest.mark.parametrize(
    "texts",
    [[None, "", random_text(WORDS, 50_000, 0), "tie", "tie"], []],
    ids=["odd", "empty"],
)
def test_edge_case_and_empty_corpora_without_labels(spark, tmp_path, texts):
    documents(spark, texts, lang=None, source=None).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert dict(token_counts) == {
        i: len(tokenizer.encode(texts[i] or "").ids) + 1 for i in (0, 2, 3) if texts
    }

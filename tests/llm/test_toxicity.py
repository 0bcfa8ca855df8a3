import random

import numpy as np
import pyarrow as pa
import pytest

from playshelf.llm.arrays import lengths_to_offsets
from playshelf.llm.queries import toxicity_scores
from playshelf.llm.text_cnn import TextCNN, _pad_embedding_rows
from playshelf.llm.toxicity import ToxicityFilter, TrainingConfig, calibrate_thresholds
from playshelf.llm.words import alphanumeric_mask, hash_words
from tests.llm.support import documents, random_text, vocabulary, add_edge_cases

WORDS = vocabulary(300)
FAST_TRAINING = TrainingConfig(steps=150)

# Made-up insults.
INSULTS = ["zorgle", "blatwick", "snurf"]


def make_labelled_corpus(spark, size=400):
    """Build documents and labels where every fifth document contains an insult and is labelled toxic."""
    insults = [INSULTS[i % 3] if i % 5 == 0 else "" for i in range(size)]
    texts = [
        f"{random_text(WORDS, 20, i)} {insult}, {random_text(WORDS, 20, i + size)}"
        for i, insult in enumerate(insults)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(size)], "doc_id long, toxic int"
    )
    return documents(spark, texts), labels_df


@pytest.fixture(scope="module")
def toxicity(spark):
    docs_df, labels_df = make_labelled_corpus(spark)
    dirty_labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (2, 7), (None, 1), (10**6, 1)], labels_df.schema
    )
    return ToxicityFilter(docs_df, labels_df.union(dirty_labels_df), FAST_TRAINING)


def test_hash_words_uses_full_word_and_ignores_case_and_punctuation():
    texts = pa.array(
        ["skipped", "Éclair, “éclair”!", "", "a" * 30 + "b " + "a" * 30 + "c", "ÉCLAIR"]
    )[1:]
    hashes, offsets = hash_words(texts, alphanumeric_mask)

    assert offsets.tolist() == [0, 2, 2, 4, 5]
    assert hashes[0] == hashes[1] == hashes[4] and len(set(hashes)) == 3


def test_scores_match_naive_convolution():
    model, rng = TextCNN(), np.random.default_rng(0)
    model.embeddings[:-1] = rng.normal(size=model.embeddings[:-1].shape)
    texts = [rng.integers(0, 2**63, size, np.uint64) for size in (0, 1, 7, 5000)]

    def reference_score(text: np.ndarray) -> float:
        rows, (_, num_windows) = _pad_embedding_rows(text, np.array([0, len(text)]))
        vectors = model.embeddings[rows].reshape(len(rows), -1)
        windows = [
            sum(taps @ vector for taps, vector in zip(model.filters, vectors[i:]))
            for i in range(num_windows)
        ]
        features = np.maximum(np.max(windows, axis=0) + model.filter_biases, 0)
        return 1 / (1 + np.exp(-(features @ model.weights + model.bias[0])))

    scores = model.scores(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    assert scores == pytest.approx([reference_score(text) for text in texts], rel=1e-4)


def test_gradients_match_finite_differences():
    model, rng = TextCNN(), np.random.default_rng(0)
    texts = [rng.integers(0, 2**63, size, np.uint64) for size in (6, 9)]
    labels = np.array([0, 1])
    model.embeddings = rng.normal(size=model.embeddings.shape)
    model.filters = model.filters.astype(float)

    def estimate_gradient(parameter, index):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            parameter[index] += delta
            losses.append(-np.log(np.abs(1 - labels - compute_scores())).mean())
        return (losses[0] - losses[1]) / 2e-6

    def compute_scores():
        return model.scores(np.concatenate(texts), lengths_to_offsets([6, 9]))

    dense_grads, rows, embedding_grads = model.gradients(texts, labels)
    assert dense_grads[0][2, -1, 3] == pytest.approx(
        estimate_gradient(model.filters, (2, -1, 3)), rel=1e-3
    )
    assert embedding_grads[rows == rows[0], 1].sum() == pytest.approx(
        estimate_gradient(model.embeddings, (rows[0], 1)), rel=1e-3
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.array([rng.random() < 0.5 for _ in range(1200)], int)
    bigrams = ["you are", "are you"]
    vocab = WORDS[:20]
    texts = [
        f"{random_text(vocab, 5, i)} {bigrams[label]} {random_text(vocab, 5, i + 5000)}"
        for i, label in enumerate(labels)
    ]
    hashes, offsets = hash_words(pa.array(texts), alphanumeric_mask)
    model = TextCNN()
    model.fit(np.split(hashes, offsets[1:-1])[:1000], labels[:1000], steps=600)

    assert ((model.scores(hashes, offsets) >= 0.5) == labels)[1000:].mean() > 0.95


def test_spuriously_correlated_rare_words_do_not_cause_false_positives():
    rare_words = vocabulary(30_000)
    labels = (np.arange(1300) % 8 == 0).astype(int)
    # Half of the toxic texts contain no learnable signal.
    texts = [
        f"{random_text(rare_words, 50 + 100 * (i % 7), i)} {INSULTS[0] if i % 16 == 0 else ''}"
        for i in range(1300)
    ]
    hashes, offsets = hash_words(pa.array(texts), alphanumeric_mask)
    model = TextCNN()
    model.fit(np.split(hashes, offsets[1:-1])[:300], labels[:300], steps=400)
    flagged = model.scores(hashes, offsets) >= 0.5

    assert flagged[304::16].all() and flagged[300:][labels[300:] == 0].mean() < 0.01


def test_detects_insult_at_any_position(spark, toxicity):
    long_text = random_text(WORDS, 300_000, 1)
    texts = [
        random_text(WORDS, 30, 9000),
        "SNURF!",
        long_text,
        f"{long_text} zorgle",
        "",
        None,
    ]
    rows = (
        toxicity.judge(documents(spark, texts, lang=None)).orderBy("doc_id").collect()
    )

    assert [row.rejected for row in rows] == [False, True, False, True, False, False]
    assert all(0 <= row.score <= 1 for row in rows) and rows[-1].score == rows[-2].score


def test_filter_preserves_input_columns(spark, toxicity):
    docs_df = add_edge_cases(
        documents(spark, [WORDS[0], "blatwick"]),
        "score",
        "threshold",
        "rejected",
        "row",
    )

    assert toxicity.keep(docs_df).collect() == docs_df.filter("doc_id = 0").collect()
    assert toxicity.keep(docs_df.limit(0)).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df, labels_df = make_labelled_corpus(spark)
    config = TrainingConfig(max_documents=50, steps=20)
    weights, repartitioned_weights = (
        ToxicityFilter(df, labels_df, config).weights
        for df in (docs_df, docs_df.repartition(7))
    )
    unbounded_weights = ToxicityFilter(
        docs_df, labels_df, TrainingConfig(steps=20)
    ).weights

    assert weights == repartitioned_weights != unbounded_weights


def test_rejects_nothing_without_labels(spark):
    docs_df, labels_df = make_labelled_corpus(spark, 10)

    assert ToxicityFilter(docs_df, labels_df.limit(0)).keep(docs_df).count() == 10


def test_calibrates_thresholds_per_language(spark):
    scores = {"shy": (0.1, 0.305), "loud": (0.705, 0.9), None: (0.2, 0.8)}
    rows = [
        (lang, label, score)
        for lang, pair in scores.items()
        for label, score in enumerate(pair)
    ] * 3
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 1, 0.1), ("rare", 0, 0.0)],
        "lang string, toxic int, score double",
    )

    assert dict(calibrate_thresholds(scored_df, min_examples=3).collect()) == {
        "shy": 0.3,
        "loud": 0.71,
        None: 0.5,
    }


def test_held_out_accuracy_on_sample_documents(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/sf0.1/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, f"{sample_data}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )

    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_false_positive_rate_stays_low_with_few_labels(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/sf0.01/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, f"{sample_data}/sf0.01")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )

    assert positive_rate_by_label[0] < 0.02 < positive_rate_by_label[1]

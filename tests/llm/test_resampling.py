"""Test importance resampling against a pure-Python reference that uses a full sort. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from playshelf.llm import queries
from playshelf.llm.resampling import (
    Features,
    find_cutoff_bounds,
    sample_by_weight,
    compute_importance_weights,
    resample,
)
from tests.llm.support import documents, random_text, vocabulary, add_edge_cases
from tests.support import assert_same_rows, rows_of

WEIGHTS_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_weights(docs, targets, features=Features()):
    def hash_ngrams(text):
        words = words_of(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            b" ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram) % features.buckets for ngram in ngrams]

    def compute_log_ratio(bucket):
        ratio = (
            (target_counts[bucket] + 1)
            * (source_total + features.buckets)
            / ((source_counts[bucket] + 1) * (target_total + features.buckets))
        )
        return math.floor(1000 * math.log(ratio))

    doc_buckets = [hash_ngrams(text) for _, text in docs]
    source_counts = Counter(b for buckets in doc_buckets for b in buckets)
    target_counts = Counter(b for text in targets for b in hash_ngrams(text))
    source_total = source_counts.total()
    target_total = target_counts.total()
    return [
        (
            doc_id,
            len(words_of(text)),
            len(buckets),
            sum(map(compute_log_ratio, buckets)),
        )
        for (doc_id, text), buckets in zip(docs, doc_buckets)
    ]


def gumbel_noise(seed, doc_id):
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def reference_sample(weights, percent, min_words, seed):
    scored = sorted(
        ((*row, row[3] + gumbel_noise(seed, row[0])) for row in weights),
        key=lambda row: (-row[4], row[0]),
    )
    eligible = [row for row in scored if row[1] >= min_words]
    ranked = [
        (*row, rank if rank <= len(eligible) * percent // 100 else None)
        for rank, row in enumerate(eligible, 1)
    ]
    return ranked + [(*row, None) for row in scored if row[1] < min_words]


@pytest.mark.parametrize(
    "features", [Features(), Features(1, 2, 97), Features(3, 3, 1000)]
)
def test_weights_and_ranks_match_reference(spark, features):
    words = vocabulary(200)
    texts = [random_text(words[n % 100 :], n % 30, n) for n in range(1, 200)] + [
        random_text(words, 100_000, 0)
    ]
    texts += [None, "", "--", "ÉCOLE École R2D2 a_b İK\0x😀y a\xa0b"] + [texts[20]] * 90
    targets = [random_text(words[:50], 40, n) for n in range(20)] + [None]
    docs = add_edge_cases(documents(spark, texts), "weight", "score", "rank", "repeat")
    weights = reference_weights([*enumerate(texts), (0, texts[0])], targets, features)

    result = sample_by_weight(
        compute_importance_weights(docs, documents(spark, targets), features),
        30,
        min_words=1,
        seed=5,
    )

    assert_same_rows(result, reference_sample(weights, 30, 1, 5))


@pytest.mark.parametrize(
    "percent, accuracy", [(0, 100), (1, 2), (37, 10_000), (50, 10), (100, 100)]
)
def test_cutoff_is_exact_with_tied_scores_and_duplicate_rows(spark, percent, accuracy):
    weights = [(n, 9, 9, n % 3 - gumbel_noise(0, n)) for n in range(-300, 300)] + [
        (1, 9, 9, 1 - gumbel_noise(0, 1))
    ] * 300

    result = sample_by_weight(
        spark.createDataFrame(weights, WEIGHTS_SCHEMA), percent, accuracy=accuracy
    )

    assert_same_rows(result, reference_sample(weights, percent, 0, 0))


@pytest.mark.parametrize("wanted", [1, 700, 4321, 9300, 10_000])
def test_cutoff_bounds_widen_on_miss_and_stay_tight_at_high_accuracy(spark, wanted):
    scored = spark.range(10_000).selectExpr("id * 7919 % 10000 AS score")
    cutoff = 10_000 - wanted

    low, high, count_above = find_cutoff_bounds(
        scored, 10_000, wanted, accuracy=5, margin=0.001
    )
    assert low <= cutoff <= high and count_above == 9999 - high
    low, high, count_above = find_cutoff_bounds(
        scored, 10_000, wanted, accuracy=1000, margin=0.002
    )
    assert low <= cutoff <= high < low + 70 and count_above == 9999 - high


def test_sampled_documents_match_target_distribution(spark):
    target_words = vocabulary(100, seed=1)
    other_words = vocabulary(100, seed=2)
    docs = documents(
        spark,
        [
            random_text(other_words if n % 5 else target_words, 50, n)
            for n in range(200)
        ],
    )

    sampled = resample(
        docs, documents(spark, [random_text(target_words, 50_000, 0)]), percent=10
    )

    assert sampled.columns == docs.columns
    assert [doc_id % 5 for doc_id, in rows_of(sampled, "doc_id")] == [0] * 20


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, ["a b"])

    assert sample_by_weight(
        compute_importance_weights(empty_docs, single_doc), 10
    ).isEmpty()
    assert rows_of(
        compute_importance_weights(single_doc, empty_docs)
    ) == reference_weights([(0, "a b")], [])


def test_query_matches_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    docs = rows_of(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    targets = [
        text for text, in rows_of(queries.table(spark, data_dir, "benchmark"), "text")
    ]
    result = queries.resampled_documents(spark, data_dir)

    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(
        result,
        [
            (row[0], *row[2:])
            for row in reference_sample(reference_weights(docs, targets), 10, 20, 2024)
        ],
    )

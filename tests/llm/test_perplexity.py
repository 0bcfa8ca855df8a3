import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from playshelf.llm import perplexity
from playshelf.llm.queries import document_quality, evaluate_quality
from tests.llm.support import documents, random_text, vocabulary, add_edge_cases

WORDS = vocabulary(400)
TRUSTED_TEXTS = [*(random_text(WORDS, 60, seed) for seed in range(12)), "", None]


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, left_out=()):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ) - Counter(left_out)
        for n in range(order, 0, -1):
            t = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(t[c] for c in (1, 2, 3, 4)):
                y = t[1] / (t[1] + 2 * t[2])
                estimated = [
                    1 - 2 * y * t[2] / t[1],
                    2 - 3 * y * t[3] / t[2],
                    3 - 4 * y * t[4] / t[3],
                ]
                self.discounts[n] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(c, 3)] for c in counts.values())
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text) -> float:
        ngrams = extract_ngrams(text, self.order)
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(ngrams).items()
        )
        return math.exp(-log_likelihood / len(ngrams))


@pytest.mark.parametrize(("order", "hot_grams"), [(2, 0), (6, 1000), (7, 10**6)])
def test_perplexities_match_reference_model(spark, order, hot_grams):
    texts = [
        TRUSTED_TEXTS[0],
        random_text(WORDS, 80, 99),
        "!! $$ 漢字 \x00",
        "",
        None,
        "a very long text " * 150_000,
    ]
    model = perplexity.train(documents(spark, TRUSTED_TEXTS), order)
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    docs = add_edge_cases(documents(spark, texts), "gram", "cost", "perplexity")
    rows = (
        perplexity.compute_perplexities(docs, model, hot_grams)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.perplexity for row in rows] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-5
    )


def test_training_documents_use_leave_one_out_ngram_scores(spark):
    texts = [
        *(random_text(WORDS[:60], 25, seed) for seed in range(6)),
        "漢 once",
        "",
        None,
    ]
    order = 4
    full_model = ReferenceKneserNey(texts, order)
    docs = documents(spark, texts)

    def leave_one_out_cost(ngram: bytes) -> float:
        reduced_model = ReferenceKneserNey(texts, order, left_out=[ngram])
        reduced_model.discounts = full_model.discounts
        return -math.log(reduced_model.probability(ngram))

    expected = [
        math.exp(fmean(map(leave_one_out_cost, extract_ngrams(text, order))))
        for text in texts[1:]
    ]
    scored = perplexity.compute_perplexities(
        docs, perplexity.train(docs, order), 100, trained_on=docs.filter("doc_id > 0")
    )

    actual = [row.perplexity for row in scored.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [full_model.perplexity(texts[0]), *expected], rel=1e-5
    )


def test_quality_filter_drops_few_documents_from_clean_corpus(spark):
    words = vocabulary(5000)
    docs = documents(spark, [random_text(words, 60, seed) for seed in range(1000)])
    labels = spark.range(400).selectExpr("id AS doc_id", "1 AS quality")

    assert evaluate_quality(docs, labels).filter("NOT keep").count() < 40


def test_conditional_probabilities_sum_to_one(spark):
    contexts = [TRUSTED_TEXTS[0].encode()[:2], b"\xfe\xfe", b"?e", b"??"]
    ngrams = [
        (int.from_bytes(context + bytes([byte, 1]), "little"),)
        for context in contexts
        for byte in range(256)
    ]
    probabilities = perplexity.train(documents(spark, TRUSTED_TEXTS), 3).probabilities(
        spark.createDataFrame(ngrams, "gram long")
    )
    sums = (
        probabilities.groupBy(probabilities.gram % 2**16).sum("probability").collect()
    )

    assert [total for _, total in sums] == pytest.approx([1] * len(contexts))


def test_quantile_threshold_is_computed_per_language(spark):
    rows = [(i, "en", 1.0 + i) for i in range(20)]
    rows += [(100 + i, None, 100.0 + i) for i in range(10)]
    rows += [(200 + i, "tied", 5.0) for i in range(10)]
    rows += [(300 + i, "untrusted", 1.0 + 100 * i) for i in range(10)]
    scored = spark.createDataFrame(rows, "doc_id long, lang string, perplexity double")
    trusted = spark.createDataFrame(
        [(0,), (None,), *((i,) for i in range(300))], "doc_id long"
    )
    classified = perplexity.judge(scored, trusted, quantile=0.9, margin=1).collect()

    assert sorted(row.doc_id for row in classified if not row.keep) == [18, 19, 109]
    thresholds = {row.lang: row.threshold for row in classified}
    assert len(classified) == 50 and thresholds.pop("untrusted") is None
    assert thresholds == pytest.approx({"en": 18, None: 108, "tied": 5}, rel=2e-4)


def test_drops_same_low_quality_documents_regardless_of_trusted_set_size(spark):
    values = [
        *(4 + i * 37 % 200 / 100 for i in range(200)),
        *(20.0 + i for i in range(100)),
    ]
    rows = [
        (1000 * n + i, str(n), value)
        for n in (1, 2, 9, 10, 100)
        for i, value in enumerate(values)
    ]
    scored = spark.createDataFrame(rows, "doc_id long, lang string, perplexity double")
    classified = perplexity.judge(
        scored, scored.filter("doc_id % 1000 < int(lang)")
    ).collect()

    assert len(classified) == len(rows) and all(
        row.keep == (row.perplexity < 20) for row in classified
    )


def test_low_quality_documents_do_not_raise_threshold(spark):
    clean = [4 + i / 100 for i in range(100)]
    low_quality = {
        "none": [],
        "a third": [20.0 + i for i in range(50)],
        "copies": [9.0, 12.0, *[300.0] * 400],
    }
    rows = [
        (lang, value)
        for lang, values in low_quality.items()
        for value in (*clean, *values)
    ]
    scored = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "doc_id long, lang string, perplexity double",
    )
    classified = perplexity.judge(scored, scored.filter("perplexity < 4.395")).collect()

    assert Counter(row.lang for row in classified if row.keep) == dict.fromkeys(
        low_quality, len(clean)
    )
    assert [row.threshold for row in classified] == pytest.approx(
        [1.5 ** (1 + 1 / 40) * 4.39] * len(rows), rel=2e-4
    )


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    model = perplexity.train(empty_docs, 3)

    assert perplexity.compute_perplexities(
        documents(spark, ["any"]), model
    ).first().perplexity == pytest.approx(256)
    assert (
        perplexity.judge(
            perplexity.compute_perplexities(empty_docs, model), empty_docs
        ).collect()
        == []
    )


def test_drops_low_quality_documents_and_keeps_prose_on_sample_data(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr(
        "doc_id", r"regexp_count(text, r'!!|%%%| \| ') > 5 AS junk"
    )
    classified = document_quality(spark, data_dir).join(labels, "doc_id")
    keep_rates = dict(
        classified.selectExpr("junk", "int(keep)").groupBy("junk").avg().collect()
    )

    assert keep_rates[False] > 0.97 and keep_rates[True] < 0.25


def test_ngram_counts_and_lookups_are_exact_under_hash_collisions(monkeypatch):
    for name, value in {
        "_SLOT_BITS": 6,
        "_STRIP_BYTES": 500,
        "_TASK_GRAMS": 100,
    }.items():
        monkeypatch.setattr(perplexity, name, value)
    batch = pa.record_batch(
        {"text": [random_text(vocabulary(50), 300, seed) for seed in range(4)]}
    )
    ngrams = np.concatenate(
        [chunk for chunk, _ in perplexity._iter_ngram_chunks(batch["text"], 3)]
    )

    counts = pa.concat_batches(list(perplexity._count_partition_ngrams([batch], 3)))
    assert Counter(
        np.repeat(counts["gram"].to_numpy(), counts["count"].to_numpy())
    ) == Counter(ngrams)

    row_by_ngram = {
        ngram: row for row, (ngram, _) in enumerate(Counter(ngrams).most_common(150))
    }
    cache = perplexity._HotNgramCache(
        dict.fromkeys(("gram", "cost", "left_out_cost"), np.array(list(row_by_ngram)))
    )
    assert cache.rows_of(ngrams).tolist() == [
        row_by_ngram.get(ngram, -1) for ngram in ngrams
    ]

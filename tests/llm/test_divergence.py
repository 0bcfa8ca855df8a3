"""Test the source audit against a dense reference that evaluates every term for every pair. All text is synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from playshelf.llm import divergence, queries
from playshelf.llm.divergence import audit_sources
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    run_sql,
    vocabulary,
    add_edge_cases,
)
from tests.support import assert_same_rows, rows_of


def reference_audit(rows, min_docs=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, source_counts in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        lang_shares = compute_smoothed_shares(
            sum(source_counts.values(), Counter()), vocab
        )
        source_shares = {
            source: compute_smoothed_shares(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            pairs = {
                s.encode(): sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for s, q in source_shares.items()
                if s != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_shares.items()
                if source_counts[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                for rank, item in enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item))[:limit], 1
                ):
                    yield lang, source, part, item.decode(), scores[item], rank


@pytest.fixture(scope="module")
def corpus(spark):
    rng, words = random.Random(1), vocabulary(60)
    sources = ["hot"] * 4 + ["a", "B", "é", "😀", "￮", "", None]
    texts = [
        random_text(words[n % 20 : 30 + n % 30], rng.randint(0, 25), n)
        for n in range(150)
    ]
    texts += [texts[3]] * 70 + [
        None,
        "",
        "12 _-",
        "ÉCOLE École école İK\0x1y😀z a\xa0b",
    ] * 4
    rows = [
        (n, text, rng.choice(["en", "en", "de", "", None]), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    rows += [
        (900, random_text(words, 200_000, 1), "en", "long"),
        (901, None, "en", "silent"),
        (902, "one", "fr", "alone"),
    ]
    rows += [(903, "rare", "es", "x"), (904, "rarer", "es", "y")]
    return add_edge_cases(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "digest",
        "member",
        "term",
        "rank",
        "value",
    )


@pytest.mark.parametrize("block_sources", [256, 3])
def test_sparse_audit_matches_dense_reference(corpus, any_limits, block_sources):
    expected = list(
        reference_audit(rows_of(corpus, "text", "lang", "source"), top_terms=7)
    )

    assert_same_rows(
        audit_sources(corpus, top_terms=7, block_sources=block_sources), expected
    )
    assert ("es", "x", "pair", "y", 0, 1) in expected
    assert not any(lang == "fr" for lang, *_ in expected)


def test_audit_matches_hand_computed_values(spark):
    docs_df = documents(
        spark, ["x", "X", "x y", "y", "y"], source=lambda n: "ab"[n > 2]
    )

    # The smoothed shares of x and y are 4/6 and 2/6 for source a, 1/4 and 3/4 for b, and 1/2 each for the language.
    assert rows_of(audit_sources(docs_df)) == [
        ("en", "a", "pair", "b", 694_444_439 + 231_481_481, 1),
        ("en", "a", "term", "x", 55_555_555, 1),
        ("en", "b", "pair", "a", 260_416_665 + 520_833_333, 1),
        ("en", "b", "term", "y", 124_999_999, 1),
    ]


def test_duplicate_texts_are_tokenized_once_per_language(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_count_terms = divergence._count_terms

    def count_terms_spy(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield from original_count_terms([batch])

    monkeypatch.setattr(divergence, "_count_terms", count_terms_spy)
    docs_df = documents(
        spark,
        ["the same words"] * 600,
        lambda n: ["en", "de"][n % 2],
        lambda n: f"source {n % 7}",
    )

    assert audit_sources(docs_df).filter("part = 'pair'").count() == 2 * 7 * 6
    assert rows_processed.value == 2


def test_smoothed_shares_are_exact_when_intermediates_exceed_64_bits(spark):
    cases = [
        (count, 3 * count + 7)
        for count in (0, 9_223_372_035, 9_223_372_036, 10**15 + 1, 2**61)
    ]
    shares_df = spark.createDataFrame(cases, "uses long, mass long").selectExpr(
        "*", divergence.smoothed_share_sql("uses", "mass")
    )

    assert rows_of(shares_df) == [
        (count, total, 1 + 10**9 * (count + 1) // total) for count, total in cases
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_returns_no_rows_without_terms_or_second_source(spark, texts):
    result_df = audit_sources(documents(spark, texts))

    assert result_df.isEmpty()
    assert result_df.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    expected = run_sql(data_dir, "documents", queries.SOURCE_DIVERGENCES_SQL)

    assert_same_rows(queries.source_divergences(spark, str(data_dir)), expected)

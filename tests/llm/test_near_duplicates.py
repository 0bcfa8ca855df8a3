import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm.alignment import banded_edit_distance, is_within_edit_distance
from playshelf.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_duplicate_classes,
    hash_kmers,
    compute_sketch_keys,
)
from tests.llm.support import documents, random_text, vocabulary, add_edge_cases

WORDS = vocabulary(3000)
SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def edit_distance(left, right) -> int:
    right, columns = np.array(right), np.arange(len(right) + 1)
    row = columns
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row[-1]


def brute_force_classes(texts: list[str | None]) -> list[int]:
    words = [(text or "").lower().split() for text in texts]
    kmers = [
        [hash(tuple(text[i : i + 5])) for i in range(max(1, len(text) - 4))]
        for text in words
    ]
    kmer_sets, classes = [set(sequence) for sequence in kmers], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if classes[a] != classes[b] and kmer_sets[a] & kmer_sets[b]:
            if 5 * edit_distance(kmers[a], kmers[b]) <= max(
                len(kmers[a]), len(kmers[b])
            ):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if label == high else label for label in classes]
    return classes


def collect_class_ids(docs, **options) -> list[int]:
    return [
        row.class_id
        for row in find_duplicate_classes(docs, **options).orderBy("doc_id").collect()
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 2)
        )
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 25))
def test_banded_edit_distance_is_exact_within_band(left, right, slack):
    shorter, longer = sorted((left, right), key=len)
    band = len(longer) - len(shorter) + slack
    distance = edit_distance(left, right)

    assert min(banded_edit_distance(longer, shorter, band), band + 1) == min(
        distance, band + 1
    )
    assert is_within_edit_distance(np.array(left), np.array(right), slack) == (
        distance <= slack
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [random_text(WORDS, 200, seed) for seed in range(6)]
    texts = [
        " ".join(parts),
        apply_random_edits(" ".join(parts), 5, 0),
        " ".join(reversed(parts)),
        " ".join(parts * 3),
    ]
    keys = compute_sketch_keys(
        hash_kmers(pa.array(texts), 5), OrderMinHash(sketches=512)
    )
    lightly_edited, reordered, repeated = (keys[1:] == keys[0]).mean(axis=1)

    assert lightly_edited > 0.8 and reordered < 0.1 and repeated < 0.1


@pytest.mark.parametrize("block_bytes", [3000, 2**20])
def test_duplicate_classes_match_brute_force(spark, block_bytes):
    base = random_text(WORDS, 200, 1)
    long_text = random_text(WORDS, 4000, 2)
    passage = random_text(WORDS, 100, 3)
    edit_chain = [random_text(WORDS, 200, 4)]
    for seed in range(6):
        edit_chain.append(apply_random_edits(edit_chain[-1], 6, seed))
    halves = random_text(WORDS, 100, 5), random_text(WORDS, 100, 6)
    texts = [
        *(apply_random_edits(base, seed % 14, seed) for seed in range(40)),
        *edit_chain,
        long_text,
        apply_random_edits(long_text, 100, 0),
        base.upper().replace(" ", "\n "),
        *(
            f"{passage} {random_text(WORDS, 15 + seed, seed + 50)}"
            for seed in range(25)
        ),
        *(
            apply_random_edits(" ".join(halves[:: (-1) ** seed]), 1, seed)
            for seed in range(8)
        ),
        *[
            "",
            None,
            " \n",
            "two words",
            "Two  words",
            "words two",
            "again " * 50,
            "again " * 55,
            "again " * 200,
        ],
    ]
    random.Random(0).shuffle(texts)

    assert collect_class_ids(
        documents(spark, texts), block_bytes=block_bytes
    ) == brute_force_classes(texts)


def test_reordered_texts_that_share_many_buckets_are_aligned_once(spark):
    paragraphs = [random_text(WORDS, 40, seed) for seed in range(20)]
    alignment_count = spark.sparkContext.accumulator(0)
    texts = [
        " ".join(random.Random(seed).sample(paragraphs, 20)) for seed in range(100)
    ]

    class CountingOrderMinHash(OrderMinHash):
        def links(self, left, right):
            alignment_count.add(1)
            return OrderMinHash.links(self, left, right)

    assert collect_class_ids(
        documents(spark, texts), method=CountingOrderMinHash(), block_bytes=30_000
    ) == list(range(100))
    num_pairs = 100 * 99 // 2
    max_pivot_alignments = 100 * OrderMinHash.sketches
    assert num_pairs / 2 < alignment_count.value <= num_pairs + max_pivot_alignments


def test_duplicate_classes_match_brute_force_on_sample_data(spark, sample_data):
    docs = spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet")
    texts = [row.text for row in docs.collect()]

    assert collect_class_ids(documents(spark, texts)) == brute_force_classes(texts)


def test_long_texts_are_compared_without_truncation(spark):
    prefix = random_text(WORDS, 100_000, 1)
    text, other_text = (
        f"{prefix} {random_text(WORDS, 60_000, seed)}" for seed in (2, 3)
    )

    assert collect_class_ids(
        documents(spark, [text, apply_random_edits(text, 20, 0), other_text])
    ) == [0, 0, 2]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = random_text(WORDS, 100, 1)
    docs = add_edge_cases(
        documents(spark, [text, f"{text} more", "other"]),
        "class_id",
        "chosen_id",
        "rank",
        "mark",
    )
    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.select("doc_id", "class_id").collect()) == [
        (0, "extra"),
        (2, "extra"),
    ]


def test_empty_table(spark):
    assert collect_class_ids(documents(spark, [])) == []

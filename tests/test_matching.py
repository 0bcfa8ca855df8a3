"""Check scores, pairs and contributions against a brute-force reference, with and without tile splitting."""

import random

import pyarrow as pa
import pytest

from playshelf import settings
from playshelf.kernels import taste as kernels
from playshelf.kernels.words import pack_ids, unpack_ids
from playshelf.operators.library import filter_unfinished
from playshelf.operators.matching import GameTexts, Matching, TermDictionary
from playshelf.operators.recommend import recommend, score_unfinished, select_top_scored
from playshelf.operators.seeds import (
    BY_COMPLETED,
    BY_RECENT,
    make_playtime_strategy,
    explode_strategies,
    select_seeds,
)
from playshelf.operators.terms import build_game_documents
from playshelf.schemas import FLAGS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_df,
    make_holding,
    rows_of,
    make_stop_word_rows,
)

STOP_WORDS = ("the", "and", "of", "game")
STRATEGIES = (make_playtime_strategy(20), BY_COMPLETED, BY_RECENT)


@pytest.fixture(scope="module")
def world():
    """Generate users on both sides of every seed-count threshold, and games with missing, empty and duplicate texts."""
    rng = random.Random(5)
    words = [f"word{i}" for i in range(25)] + list(STOP_WORDS)
    texts = {
        game_id: " ".join(rng.choices(words, k=rng.randint(0, 9)))
        for game_id in range(90)
        if game_id % 6
    }
    texts |= dict.fromkeys(range(70, 80), "word1 word2 word3") | {
        7: None,
        8: "nowhere else",
    }
    library = []
    for user_id, seed_count in enumerate([0, 1, 2, 9, 10, 11, 20, 61]):
        game_ids = rng.sample(range(95), max(50, seed_count + 12))
        recent_ids = set(rng.sample(game_ids, seed_count))
        for position, game_id in enumerate(game_ids):
            flags = {
                "completed": int(position < seed_count),
                "selected": int(rng.random() < 0.1),
            }
            library.append(
                make_holding(
                    user_id,
                    game_id,
                    rng.choice([0, 0, 5, 60]),
                    -1 if game_id in recent_ids else 0,
                    **flags,
                )
            )
    library += [make_holding(20, 1, recent=5), make_holding(21, 1, completed=1)]
    library += [
        make_holding(22, game_id, completed=int(game_id > 3))
        for game_id in (1, 2, 3, *range(100, 160))
    ]
    return library, texts


def make_game_texts(documents_df) -> GameTexts:
    return GameTexts(documents_df.sparkSession, lambda: documents_df)


def brute_force_taste_profiles(library, texts):
    term_counts = {
        game_id: brute_force.count_terms(text, set(STOP_WORDS))
        for game_id, text in texts.items()
    }
    for user_id in {row["user_id"] for row in library}:
        rows = [row for row in library if row["user_id"] == user_id]
        rows.sort(key=lambda row: (-row["playtime_forever"], row["game_id"]))
        candidate_ids = [
            row["game_id"] for row in rows if not any(row[flag] for flag in FLAGS)
        ]
        for strategy, seeds, profile_params in (
            ("playtime", rows[: len(rows) // 5], (10, 80)),
            ("completed", [row for row in rows if row["completed"]], (5, 50)),
            ("recent", [row for row in rows if row["playtime_2weeks"]], (5, 50, 1)),
        ):
            if seeds or strategy != "recent":
                profile = brute_force.TasteProfile(
                    [row["game_id"] for row in seeds], term_counts, *profile_params
                )
                yield from (
                    ((user_id, strategy, game_id), profile) for game_id in candidate_ids
                )


def test_matching_equals_brute_force(spark, world, any_limits):
    library, texts = world
    catalog = [make_game_details(game_id, text) for game_id, text in texts.items()]
    documents_df = build_game_documents(
        make_df(spark, "game_details", catalog + catalog[:9]),
        make_df(spark, "stop_words", make_stop_word_rows(*STOP_WORDS)),
    )
    owned_df = make_df(spark, "owned_games", library)
    candidates_df = explode_strategies(filter_unfinished(owned_df), STRATEGIES)
    matching = Matching(
        select_seeds(owned_df, STRATEGIES),
        candidates_df,
        make_game_texts(documents_df),
        STRATEGIES,
    )
    expected_profiles = list(brute_force_taste_profiles(library, texts))

    scores_df = matching.scores()
    assert_same_rows(
        scores_df,
        [(*key, *profile.score(key[2])) for key, profile in expected_profiles],
    )
    assert_same_rows(
        select_top_scored(matching.scores(best=3), 3),
        select_top_scored(scores_df, 3),
        tolerance=0,
    )
    assert_same_rows(
        matching.pairs(),
        [
            (*key, seed, similarity / 1e6, rank)
            for key, profile in expected_profiles
            for rank, (seed, similarity) in enumerate(profile.ranked_seeds(key[2]), 1)
            if similarity
        ],
    )
    assert_same_rows(
        matching.contributions(),
        [
            (*key, *entry)
            for key, profile in expected_profiles
            for entry in profile.contributions(key[2]).items()
        ],
    )
    assert_same_rows(
        matching.vectors().filter("NOT is_seed"),
        [
            (*key, False, *entry)
            for key, profile in expected_profiles
            for entry in profile.vector(key[2]).items()
        ],
    )


def test_scores_match_hand_computed_values(spark):
    texts = {
        1: "Space horror game",
        2: "space strategy",
        3: "the farm and the farm",
        10: "Horror of space horror",
        11: "farm strategy",
        12: "racing",
    }
    library = [
        make_holding(1, game_id, recent=9, endless=1) for game_id in (1, 2, 3, 4)
    ]
    library += [make_holding(1, game_id) for game_id in (10, 11, 12)]
    documents_df = build_game_documents(
        make_df(
            spark,
            "game_details",
            [make_game_details(game_id, text) for game_id, text in texts.items()],
        ),
        make_df(spark, "stop_words", make_stop_word_rows(*STOP_WORDS)),
    )

    assert rows_of(
        recommend(
            make_df(spark, "owned_games", library),
            make_game_texts(documents_df),
            [BY_RECENT],
        )
    ) == [
        (1, 1, 10, "1", 0.943381, "recent"),
        (1, 2, 11, "3", 0.632456, "recent"),
        (1, 3, 12, "1", 0.0, "recent"),
    ]


def make_tokens_df(spark, texts: dict[int, str]):
    rows = [(game_id, text.split()) for game_id, text in texts.items()]
    return spark.createDataFrame(rows, "game_id long, tokens array<string>")


def test_dictionary_assigns_dense_word_ids_and_derives_bigram_ids(spark, any_limits):
    dictionary = TermDictionary(
        make_tokens_df(spark, {1: "bb cc bb", 2: "cc aa", 3: ""})
    )
    terms_df = spark.createDataFrame(
        [("cc",), ("bb",), ("bb cc",), ("cc bb",)], "term string"
    )

    assert rows_of(dictionary.entries) == [(0, "cc", 2), (1, "aa", 1), (2, "bb", 1)]
    assert dict(rows_of(dictionary.with_term_ids(terms_df))) == {
        "cc": 0,
        "bb": 2**33,
        "bb cc": 2**33 + 1,
        "cc bb": 3,
    }


def test_large_catalog_is_encoded_with_seed_vocabulary_only(spark):
    texts = make_game_texts(
        make_tokens_df(
            spark, {1: "aa bb", 2: "xx aa yy zz bb bb", 3: "xx", 4: "", 5: "aa"}
        )
    )
    games_df = spark.range(1, 5).toDF("game_id")

    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "0"}):
        encoded_texts = texts.wording(
            games_df, games_df.filter("game_id = 1")
        ).table.table

    assert rows_of(encoded_texts) == [(1, bytes([1, 2])), (2, bytes([1, 0, 2, 2]))]


def test_pack_ids_round_trips_ids_of_every_width():
    id_lists = pa.array(
        [
            [],
            [0, None, 126, 127, 128],
            [],
            [16_382, 16_383, 2**21, 2**28, 2**31 - 1],
            [None],
        ]
    )

    packed = pack_ids(id_lists.flatten(), id_lists.offsets.to_numpy())

    assert [len(value) for value in packed.to_pylist()] == [0, 7, 0, 19, 1]
    assert unpack_ids(packed).to_pylist() == id_lists.to_pylist()


@pytest.mark.parametrize("n", [1, 10])
def test_candidate_pruning_preserves_recommendations(spark, world, monkeypatch, n):
    library, texts = world
    catalog_df = make_df(
        spark,
        "game_details",
        [make_game_details(game_id, text) for game_id, text in texts.items()],
    )
    game_texts = make_game_texts(
        build_game_documents(
            catalog_df, make_df(spark, "stop_words", make_stop_word_rows(*STOP_WORDS))
        )
    )
    owned_df = make_df(spark, "owned_games", library)
    monkeypatch.setattr(kernels, "_FIRST_STRIP_ROWS", 1)

    expected_df = select_top_scored(
        score_unfinished(owned_df, game_texts, STRATEGIES), n
    )
    assert_same_rows(
        recommend(owned_df, game_texts, STRATEGIES, n), expected_df, tolerance=0
    )


@pytest.fixture(scope="module")
def collector(spark):
    """Return the library and texts of a user whose owned games span 40 themes and whose completed games span 4."""
    rng = random.Random(2)

    def make_text(theme: int) -> str:
        theme_words = [f"theme{theme}word{rng.randrange(12)}" for _ in range(30)]
        return " ".join(theme_words + [f"common{rng.randrange(60)}" for _ in range(3)])

    texts = make_game_texts(
        make_tokens_df(
            spark,
            {
                game_id: make_text(game_id % (4 if game_id < 200 else 40))
                for game_id in range(2000)
            },
        )
    )
    return (
        make_df(
            spark,
            "owned_games",
            [
                make_holding(1, game_id, completed=int(game_id < 200))
                for game_id in range(2000)
            ],
        ),
        texts,
    )


def test_split_profile_keeps_only_top_n_candidates_after_one_pass(spark, collector):
    expected_df = select_top_scored(score_unfinished(*collector, [BY_COMPLETED]))

    with temporary_conf(
        spark, {settings.TILE_SEEDS.key: "64", settings.TILE_ROWS.key: "256"}
    ):
        shortlist_df = score_unfinished(*collector, [BY_COMPLETED], best=10)

    assert_same_rows(select_top_scored(shortlist_df), expected_df, tolerance=0)
    assert shortlist_df.count() < 1800 / 10


def test_pruning_skips_most_candidates_in_large_library(spark, collector, monkeypatch):
    owned_df, texts = collector
    scored_pairs = spark.sparkContext.accumulator(0)
    original_sums = kernels._sums

    def counting_sums(pack, strip):
        scored_pairs.add(strip.similarity.size)
        return original_sums(pack, strip)

    monkeypatch.setattr(kernels, "_sums", counting_sums)
    expected = rows_of(
        select_top_scored(score_unfinished(owned_df, texts, [BY_COMPLETED]))
    )
    total_pairs = scored_pairs.value

    assert rows_of(recommend(owned_df, texts, [BY_COMPLETED])) == expected
    assert (
        total_pairs == 1800 * 200
        and 0 < scored_pairs.value - total_pairs < total_pairs / 4
    )

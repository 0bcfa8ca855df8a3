"""Check game similarity, user similarity and co-occurrence against brute-force all-pairs comparisons."""

import random
from functools import partial
from itertools import combinations

import pytest

from playshelf import settings
from playshelf.expected import load_expected_sql
from playshelf.jobs import JOBS
from playshelf.operators import similar_games
from playshelf.operators.similar_users import find_overlapping_users
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_df,
    make_holding,
    write_input_tables,
    rows_of,
    run_sql,
    make_stop_word_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write inputs where a third of the games share one text, others overlap in a chain, and one user completes 60 games."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(14)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 8))) for _ in range(50)]
    texts += ["same old text word1"] * 40 + [
        "same old text word1 word2",
        "the",
        None,
        "alone",
    ]
    texts += [
        " ".join(f"link{i}" for i in range(start, start + 12)) for start in range(25)
    ]
    texts += [f"sequel {'saga ' * (i % 3 * 2)}title{i}" for i in range(15)] + [
        "sequel saga saga"
    ]
    rng.shuffle(texts)
    catalog = [
        make_game_details(game_id, text and f"{text} everywhere")
        for game_id, text in enumerate(texts)
    ]
    library = [
        make_holding(user_id, game_id, completed=1)
        for user_id in range(25)
        for game_id in rng.sample(range(16), rng.randint(1, 9))
    ]
    library += [
        make_holding(99, game_id, completed=1, broken=int(game_id == 3))
        for game_id in range(60)
    ]
    tables = {
        "game_details": catalog + catalog[:5],
        "owned_games": library,
        "stop_words": make_stop_word_rows("the"),
    }
    return write_input_tables(tmp_path_factory.mktemp("similarity"), **tables)


EXACT_JOBS = {
    **JOBS,
    "most_similar_games": partial(JOBS["approx_similar_games"], exact=True),
}


@pytest.mark.parametrize(
    "job",
    [
        "most_similar_games",
        "edition_families",
        "co_completed_games",
        "frequent_game_sets",
    ],
)
def test_exact_jobs_match_reference_sql(spark, folder, job, any_limits):
    assert_same_rows(
        EXACT_JOBS[job](spark, folder), run_sql(folder, load_expected_sql(job))
    )


@pytest.mark.parametrize("catalog", ["sample", "copies and chains"])
def test_word_sampling_finds_similar_games_with_high_recall(
    spark, folder, sample_data, catalog
):
    folder = str(sample_data / "sf0.01") if catalog == "sample" else folder
    columns = "game_id", "other_id", "similarity"
    approx_pairs = set(rows_of(JOBS["approx_similar_games"](spark, folder), *columns))
    exact_pairs = set(
        rows_of(run_sql(folder, load_expected_sql("most_similar_games")), *columns)
    )

    assert len(approx_pairs & exact_pairs) >= 0.95 * len(exact_pairs)
    assert (
        len(approx_pairs) <= len(exact_pairs)
        and min(similarity for *_, similarity in approx_pairs) >= 0.5
    )


def test_recall_stays_high_for_games_without_shared_rare_words(
    spark, folder, any_limits, monkeypatch
):
    monkeypatch.setattr(similar_games, "RARE_GAMES", 3)
    columns = "game_id", "other_id", "similarity"
    approx_pairs = set(rows_of(JOBS["approx_similar_games"](spark, folder), *columns))
    exact_pairs = set(
        rows_of(run_sql(folder, load_expected_sql("most_similar_games")), *columns)
    )

    assert len(approx_pairs & exact_pairs) >= 0.95 * len(exact_pairs) and len(
        approx_pairs
    ) <= len(exact_pairs)


def test_vectors_are_shuffled_once_per_pack_not_per_bucket(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    texts = [" ".join(f"word{i}" for i in rng.sample(range(20), 8)) for _ in range(900)]
    folder = write_input_tables(
        tmp_path,
        game_details=[
            make_game_details(game_id, text) for game_id, text in enumerate(texts)
        ],
    )
    shuffled_vectors = spark.sparkContext.accumulator(0)
    original_search = similar_games.kernels.best_partners_in_pack

    def counting_search(games, **kwargs):
        shuffled_vectors.add(len(games))
        return original_search(games, **kwargs)

    monkeypatch.setattr(similar_games.kernels, "best_partners_in_pack", counting_search)
    actual = rows_of(JOBS["approx_similar_games"](spark, folder))

    assert_same_rows(
        actual, rows_of(run_sql(folder, load_expected_sql("most_similar_games")))
    )
    assert 0 < shuffled_vectors.value <= 8 * len(texts)


def test_large_overlapping_libraries_avoid_pair_explosion(spark, tmp_path):
    library = [
        make_holding(user_id, game_id, completed=1)
        for user_id in (1, 2, 3)
        for game_id in range(0, 60_000, 1 + user_id // 3)
    ]
    neighbors_df = JOBS["co_completed_games"](
        spark, write_input_tables(tmp_path, owned_games=library)
    )

    assert rows_of(
        neighbors_df.filter("game_id IN (2, 59999)"),
        "game_id",
        "other_id",
        "shared",
        "similarity",
    ) == [
        *((2, other_id, 3, 1.0) for other_id in range(0, 22, 2) if other_id != 2),
        *((59999, other_id, 2, 1.0) for other_id in range(1, 21, 2)),
    ]


@pytest.mark.parametrize("job", ["most_similar_games", "edition_families"])
@pytest.mark.parametrize("tile_rows", ["50", "500"])
def test_large_near_duplicate_cluster_matches_reference_sql(
    spark, tmp_path, job, tile_rows
):
    shared_text = " ".join(f"core{i}" for i in range(60))
    texts = [f"{shared_text} edition{i % 29} region{i % 17}" for i in range(450)] + [
        None
    ] * 500
    folder = write_input_tables(
        tmp_path,
        game_details=[
            make_game_details(game_id, text) for game_id, text in enumerate(texts)
        ],
    )

    with temporary_conf(spark, {settings.TILE_ROWS.key: tile_rows}):
        assert_same_rows(
            EXACT_JOBS[job](spark, folder), run_sql(folder, load_expected_sql(job))
        )


def brute_force_similar_pairs(libraries: dict[int, set[int]]) -> set[tuple]:
    eligible_user_ids = sorted(
        user_id for user_id, game_ids in libraries.items() if len(game_ids) >= 10
    )
    overlaps = (
        (a, b, libraries[a] & libraries[b], libraries[a] | libraries[b])
        for a, b in combinations(eligible_user_ids, 2)
    )
    return {
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
        if 2 * len(intersection) >= len(union)
    }


def test_overlapping_users_have_exact_scores_and_high_recall(spark, any_limits):
    rng = random.Random(6)
    libraries = {
        user_id: {0, *rng.sample(range(1, 22), rng.randint(7, 14))}
        for user_id in range(40)
    }
    libraries |= {user_id: set(range(12)) for user_id in range(40, 60)} | {
        60: set(range(300))
    }
    rows = [
        make_holding(user_id, game_id)
        for user_id, game_ids in libraries.items()
        for game_id in game_ids
    ]

    actual = rows_of(find_overlapping_users(make_df(spark, "owned_games", rows)))
    expected = brute_force_similar_pairs(libraries)

    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)

"""Check that peak memory during scoring stays bounded regardless of the size of a pack or text batch."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from playshelf.kernels import pack, taste
from playshelf.kernels import words as wording
from playshelf.operators.matching import GameTexts, Matching, tiles
from playshelf.operators.seeds import BY_COMPLETED


def measure_peak_memory_mb(action: Callable) -> float:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def word_ids(num_games: int, words: int) -> pa.ListArray:
    ids = np.random.default_rng(0).integers(0, 200, num_games * words, np.int32)
    return pa.ListArray.from_arrays(
        words * np.arange(num_games + 1, dtype=np.int32), ids
    )


def make_tile_pack(users: int, seeds: int, words: int) -> pa.Table:
    """Build a pack with one tile per user, each with equal numbers of candidates and seeds."""
    ids = np.arange(2 * users * seeds)
    constants = dict.fromkeys(
        ("strategy", "candidate_block", "seed_block", "floor", "idf"), 0
    )
    constants |= {
        "seeds": seeds,
        "min_df": seeds // 20,
        "max_df": seeds // 2,
        "k": seeds // 10,
        "k_if_seed": seeds // 10,
    }
    columns = {name: np.full(len(ids), value) for name, value in constants.items()}
    columns |= {"user_id": ids // (2 * seeds), "game_id": ids, "role": ids % 2}
    tile_assignments = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1), pa.record_batch(columns).to_struct_array()
    )
    return pa.table({"places": tile_assignments, "words": word_ids(len(ids), words)})


def test_finding_shared_terms_of_many_neighbors_uses_bounded_memory():
    (batch,), totals = pack.lots(make_tile_pack(users=1, seeds=1000, words=60)), []

    peak_mb = measure_peak_memory_mb(
        lambda: totals.extend(
            chunk["product"].to_numpy().sum()
            for chunk in taste.find_shared_terms(batch)
        )
    )

    (sums,) = taste.compute_neighbor_sums(batch)
    assert (
        np.isclose(sum(totals), sums["total"].to_numpy().sum() / 1e6) and peak_mb < 50
    )


def test_counting_terms_of_full_pack_uses_bounded_memory():
    ids, term_counts = word_ids(20_000, 100), []
    packed_ids = wording.pack_ids(ids.flatten(), ids.offsets.to_numpy())
    games = pa.table({"words": packed_ids, "term_words": pa.nulls(len(ids), ids.type)})
    all_games_mask = np.ones(len(ids), bool)

    peak_mb = measure_peak_memory_mb(
        lambda: term_counts.append(
            wording.TermCounts(
                wording.get_word_lists(games), all_games_mask, ~all_games_mask
            )
        )
    )

    assert term_counts[0].counts.sum() == 20_000 * 199 and peak_mb < 100


def test_encoding_full_text_batch_uses_bounded_memory():
    ids, encoded = word_ids(20_000, 100), []
    games = pa.table(
        {
            "game_id": range(len(ids)),
            "text": [
                " ".join(map(str, game_word_ids)) for game_word_ids in ids.to_pylist()
            ],
        }
    )
    vocabulary = pa.table(
        {
            "word": list(map(str, range(200))),
            "word_id": pa.array(range(200), pa.int32()),
        }
    )

    peak_mb = measure_peak_memory_mb(
        lambda: encoded.append(wording.encode_word_ids(games, vocabulary))
    )

    assert (
        wording.unpack_ids(encoded[0]["words"].combine_chunks()) == ids and peak_mb < 30
    )


def test_scoring_all_candidates_of_full_pack_uses_bounded_memory():
    games = make_tile_pack(users=100, seeds=100, words=100)
    scored_counts = []
    chunk_sizes = (
        len(sums)
        for batch in pack.lots(games)
        for sums in taste.compute_neighbor_sums(batch)
    )

    peak_mb = measure_peak_memory_mb(lambda: scored_counts.extend(chunk_sizes))

    assert sum(scored_counts) == 100 * 100 and peak_mb < 100


def test_pack_row_count_is_bounded_for_short_texts(spark, monkeypatch):
    def split_with_size_check(games: pa.Table):
        row_count = len(games["places"].combine_chunks().flatten())
        assert row_count < 50_000, f"{row_count} rows in one pack"
        return pack.lots(games)

    monkeypatch.setattr(tiles, "lots", split_with_size_check)
    documents_df = spark.range(200).selectExpr(
        "id AS game_id", "array('genre' || id % 7) AS tokens"
    )
    games_df = spark.range(300_000).selectExpr(
        "id div 200 AS user_id", "'completed' AS strategy", "id % 200 AS game_id"
    )
    seeds_df = games_df.filter("game_id < 14")
    candidates_df = games_df.filter("game_id >= 14")

    scores_df = Matching(
        seeds_df, candidates_df, GameTexts(spark, lambda: documents_df), [BY_COMPLETED]
    ).scores()

    assert scores_df.filter("score = 1").count() == 1500 * 186

"""Tests for incremental token table updates: which rows are retokenized after each kind of catalog change."""

from pathlib import Path

import pytest

from playshelf import settings
from playshelf.operators import terms
from playshelf.operators.keys import KeySet
from playshelf.plans import catalog, libraries, recommendations, texts
from playshelf.scratch import run_concurrently
from playshelf.sources.store import Store
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_cell_edit,
    make_df,
    make_holding,
    write_input_tables,
    append_input_file,
    make_store_page_body,
    make_response,
    rows_of,
    make_stop_word_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    tables = {
        "game_details": [
            make_game_details(1, "<b>one</b> game"),
            make_game_details(1, "<b>one</b> game"),
            make_game_details(2, "two"),
            make_game_details(3),
        ],
        "owned_games": [make_holding(1, 4)],
        "details_responses": [
            make_response(
                1, 4, make_store_page_body(4, detailed_description="four &amp; more")
            )
        ],
        "cell_edits": [
            make_cell_edit(1, 0, 2, "detailed_description", "two again"),
            make_cell_edit(2, 0, 1, "name", "renamed"),
        ],
    }
    return Store(
        spark, write_input_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )


def run(job, store, **options):
    return job(store.spark, store.data_dir, store.store_dir, **options)


def test_only_new_and_changed_descriptions_are_tokenized(store, monkeypatch):
    tokenize, tokenized_ids = terms.tokenize, []

    def tokenize_spy(df, column):
        tokenized_ids.extend(game_id for game_id, in rows_of(df, "game_id"))
        return tokenize(df, column)

    def update_and_verify() -> list[tuple]:
        tokenized_ids.clear()
        changes = rows_of(run(texts.update_game_tokens, store))
        assert tokenized_ids == [
            game_id for game_id, action, _ in changes if action != "removed"
        ]
        assert rows_of(texts.get_token_table(store).read()) == rows_of(
            tokenize(store.read("game_details"))
        )
        return changes

    monkeypatch.setattr(terms, "tokenize", tokenize_spy)
    assert update_and_verify() == [(1, "added", 2), (2, "added", 1), (3, "added", 0)]
    assert update_and_verify() == []

    run(catalog.backfill_details, store)
    assert update_and_verify() == [(4, "added", 2)]
    run(libraries.edit_stored_table, store)
    assert update_and_verify() == [(2, "changed", 2)]

    append_input_file(
        Path(store.data_dir), "game_details", [make_game_details(5, "five")]
    )
    assert update_and_verify() == [(5, "added", 1)]
    store.replace("game_details", store.read("game_details").filter("game_id != 1"))
    assert update_and_verify() == [(1, "removed", None)]


def games(store, *game_ids):
    return KeySet(
        make_df(
            store.spark,
            "game_details",
            [make_game_details(game_id) for game_id in game_ids],
        ),
        "game_id",
    )


def test_filtered_load_tokenizes_only_stale_games_without_writing(
    store, monkeypatch, any_limits
):
    tokenize = terms.tokenize
    tokenized_ids = []
    empty_stop_words_df = make_df(store.spark, "stop_words", [])

    def tokenize_spy(df, column):
        tokenized_ids.extend(game_id for game_id, in rows_of(df, "game_id"))
        return tokenize(df, column)

    def load_and_get_tokenized_ids(*game_ids: int) -> list[int]:
        tokenized_ids.clear()
        game_keys = games(store, *game_ids)
        expected_df = terms.remove_stop_words(
            tokenize(store.read("game_details", game_keys)), empty_stop_words_df
        )
        assert rows_of(
            texts.load_documents(store, stop_words=empty_stop_words_df, games=game_keys)
        ) == rows_of(expected_df)
        return tokenized_ids

    texts.get_token_table(store).update()
    updates_df = make_df(
        store.spark,
        "game_details",
        [
            make_game_details(2, "two again"),
            make_game_details(4, "four"),
            make_game_details(5, "five"),
        ],
    )
    store.table("game_details").upsert(updates_df, clear=games(store, 3).table)
    monkeypatch.setattr(terms, "tokenize", tokenize_spy)

    assert load_and_get_tokenized_ids(1) == []
    assert load_and_get_tokenized_ids(1, 2, 3, 4, 99) == [2, 4]
    assert texts.get_token_table(store).table.version() == 1


def test_single_game_lookup_reads_one_file(store):
    append_input_file(
        Path(store.data_dir),
        "game_details",
        [make_game_details(10 + i * 37 % 100, "text") for i in range(100)],
    )
    token_table = texts.get_token_table(store)
    with temporary_conf(store.spark, {settings.MAX_ROWS_PER_FILE.key: "20"}):
        token_table.update()

    tokens_df = token_table.current(games(store, 2))
    assert rows_of(tokens_df) == [(2, ["two"])]
    assert len(tokens_df.inputFiles()) == 1 < 5 <= len(token_table.read().inputFiles())
    assert token_table.current(games(store)).isEmpty()


def test_concurrent_jobs_share_token_table_regardless_of_stop_words(store):
    def get_unigrams(*stop_words: str) -> list[str]:
        stop_words_df = make_df(
            store.spark, "stop_words", make_stop_word_rows(*stop_words)
        )
        counts_df = run(texts.description_terms, store, stop_words=stop_words_df)
        return [term for term, in rows_of(counts_df.filter("words = 1"), "term")]

    assert run_concurrently(
        store.spark, get_unigrams, lambda: get_unigrams("game")
    ) == [["game", "one", "two"], ["one", "two"]]
    version = texts.get_token_table(store).table.version()
    assert get_unigrams("one", "two") == ["game"]
    assert texts.get_token_table(store).table.version() == version

    run(catalog.backfill_details, store)
    assert get_unigrams("one", "two") == ["four", "game", "more"]


def test_user_subset_recommendations_are_unaffected_by_partially_stale_tokens(
    spark, sample_data, tmp_path
):
    store = Store(spark, str(sample_data / "sf0.001"), str(tmp_path / "out"))
    completion_counts_df = (
        store.read("owned_games").filter("completed = 1").groupBy("user_id").count()
    )
    user_ids = [
        row.user_id for row in completion_counts_df.orderBy("count", "user_id").tail(2)
    ]
    catalog_df = store.read("game_details")
    store.replace("game_details", catalog_df.filter("xxhash64(game_id) > 0"))
    run(texts.update_game_tokens, store)
    store.table("game_details").append(catalog_df.filter("xxhash64(game_id) <= 0"))

    incremental, recomputed = run_concurrently(
        spark,
        lambda: run(
            recommendations.recommend_by_completed, store, users=user_ids
        ).toArrow(),
        lambda: recommendations.recommend_by_completed(
            spark, store.data_dir, users=user_ids
        ).toArrow(),
    )

    assert_same_rows(incremental, recomputed)
    assert max(incremental["score"].to_pylist()) > 0

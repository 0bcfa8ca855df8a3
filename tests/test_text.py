"""Tests for HTML cleaning, tokenization, word clouds and release date parsing. Edge-case strings are synthetic."""

import math
import random
import re
import time
from datetime import date
from html.entities import name2codepoint

from playshelf import settings
from playshelf.functions.text import MARKUP_PATTERN
from playshelf.operators import clouds, terms
from playshelf.operators.catalog import with_release_dates
from playshelf.plans.texts import description_terms
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_df,
    write_input_tables,
    rows_of,
    count_shuffled_rows,
    make_stop_word_rows,
)

HTML_CASES = {
    None: "",
    "<p>One</p><P class='x'>two<br/>three": "One two three",
    "a <!-- hidden <b> --> b <!-- open": "a b <!-- open",
    "a<SCRIPT type=x>if (1<b) {}\n</script >b<style>p{}</style>c": "a b c",
    "<style-guide>keep me</style-guide> text <style>x</style> end": "keep me text end",
    "a <script> never closed": "a never closed",
    "<!doctype html><?xml v?>1 < 2 <3 and <unclosed": "1 < 2 <3 and <unclosed",
    "&lt;b&gt; &amp;lt; R&D &amp &bogus; &&amp;": "<b> &lt; R&D &amp &bogus; &&",
    "&#39;&#x2122;&#X1F3B2;&#0000000065; &#0; &#xD800; &#99999999999;": "'™🎲A &#0; &#xD800; &#99999999999;",
    " \t a&nbsp;\u00a0\u2003\r\nb\u3000": "a b",
}

VALID_DATES = {
    "7 Mar, 2019": (date(2019, 3, 7), "day"),
    " 07 MAR, 2019 ": (date(2019, 3, 7), "day"),
    "dec 31, 9999": (date(9999, 12, 31), "day"),
    "29 Feb, 2024": (date(2024, 2, 29), "day"),
    "Mar 2019": (date(2019, 3, 1), "month"),
    "1900": (date(1900, 1, 1), "year"),
}
INVALID_DATES = (
    None,
    "",
    "29 Feb, 2023",
    "0 Jan, 2020",
    "1899",
    "7  Mar, 2019",
    "March 2019",
    "2019\n",
    "２０１９",
    "Q3 2025",
)


def make_catalog_df(spark, *descriptions):
    return make_df(
        spark,
        "game_details",
        [
            make_game_details(game_id, description)
            for game_id, description in enumerate(descriptions)
        ],
    )


def make_seeds_df(spark, count):
    rows = [(1, "completed", game_id) for game_id in range(count)]
    return spark.createDataFrame(
        rows, "user_id bigint, strategy string, game_id bigint"
    )


def test_converts_html_to_plain_text(spark):
    assert rows_of(terms.html_to_text(make_catalog_df(spark, *HTML_CASES))) == list(
        enumerate(HTML_CASES.values())
    )


def test_all_named_entities_are_decoded(spark):
    html = "|".join(f"&{name};" for name in name2codepoint)
    expected = re.sub(r"\s", " ", "|".join(map(chr, name2codepoint.values())))

    assert rows_of(terms.html_to_text(make_catalog_df(spark, html))) == [(0, expected)]


def test_long_html_is_not_truncated(spark):
    html = "<b>word</b> &amp; " * 20_000 + "<!--" + "x" * 200_000 + "--> last"
    ((_, text),) = rows_of(terms.html_to_text(make_catalog_df(spark, html)))

    assert text == "word & " * 20_000 + "last"


def test_unclosed_markup_handling_matches_single_pass_regex(spark):
    fragments = [
        "<!--",
        "-->",
        "<script",
        "</script>",
        "<STYLE",
        "</style >",
        "<b",
        "<",
        ">",
        "-",
        "/",
        " ",
        "é",
        "text",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 16))
        for seed in range(3000)
    ]
    expected = [" ".join(re.sub(MARKUP_PATTERN, " ", text).split()) for text in texts]

    assert rows_of(terms.html_to_text(make_catalog_df(spark, *texts))) == list(
        enumerate(expected)
    )


def test_large_unclosed_markup_is_cleaned_within_time_limit(spark):
    expected_by_html = {
        "x <y ": "x <y ",
        "x <!-- > ": "x <!-- > ",
        "x <script> ": "x ",
        "x <style a> <style ": "x ",
    }
    expected = [(text * 200_000).strip() for text in expected_by_html.values()]
    expected[-1] = "x <style"
    catalog_df = make_catalog_df(spark, *(html * 200_000 for html in expected_by_html))
    start_time = time.monotonic()

    assert rows_of(terms.html_to_text(catalog_df)) == list(enumerate(expected))
    assert time.monotonic() - start_time < 60


def test_stop_words_are_removed_before_building_bigrams(spark, any_limits):
    catalog_df = make_catalog_df(
        spark,
        "The Ёж's co-op, of <i>CO</i>-op x 3_d",
        "the of",
        None,
        "cafe\u0301 ミサ",
    )
    stop_words_df = make_df(
        spark, "stop_words", make_stop_word_rows("the", "of", "the", "it's", "${x}")
    )

    assert_same_rows(
        terms.count_terms(terms.build_game_documents(catalog_df, stop_words_df)),
        [(0, "ёж", 1, 1), (0, "co", 1, 2), (0, "op", 1, 2), (0, "3_d", 1, 1)]
        + [
            (0, "ёж co", 2, 1),
            (0, "co op", 2, 2),
            (0, "op co", 2, 1),
            (0, "op 3_d", 2, 1),
        ]
        + [(3, "cafe", 1, 1), (3, "ミサ", 1, 1), (3, "cafe ミサ", 2, 1)],
    )


def test_stop_words_default_to_english_and_domain_lists(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        without=("stop_words",),
        game_details=[make_game_details(1, "The unique gameplay of chess")],
    )

    assert rows_of(description_terms(spark, input_dir), "term") == [("chess",)]


def test_word_cloud_normalizes_plurals_and_drops_numbers(spark):
    documents_df = terms.tokenize(
        make_catalog_df(spark, "ships ship boss bos 1990s 1990", "ships maps")
    )

    assert rows_of(
        clouds.compute_word_frequencies(make_seeds_df(spark, 3), documents_df),
        "rank",
        "word",
        "occurrences",
        "weight",
    ) == [
        (1, "ship", 3, 1.0),
        (2, "1990s", 1, 1 / 3),
        (3, "bos", 1, 1 / 3),
        (4, "boss", 1, 1 / 3),
        (5, "maps", 1, 1 / 3),
    ]


def test_only_collocations_become_phrases(spark):
    texts = [
        f"one{n} tower defense two{n} king of hill three{n} rare{n} pair{n}"
        for n in range(8)
    ]
    texts += ["towers defense tower"]
    documents_df = terms.mask_stop_words(
        terms.tokenize(make_catalog_df(spark, *texts)),
        make_df(spark, "stop_words", make_stop_word_rows("of")),
    )
    rows_by_term = {
        row.term: row
        for row in clouds.compute_phrase_frequencies(
            make_seeds_df(spark, 9), documents_df
        ).collect()
    }

    contingency_table = {(10, 9): 9, (10, 66): 1, (65, 66): 65}
    log_likelihood_ratio = 2 * sum(
        count * math.log(count * 75 / (row_total * column_total))
        for (row_total, column_total), count in contingency_table.items()
    )
    assert [term for term in rows_by_term if " " in term] == ["tower defense"]
    assert rows_by_term["tower defense"][2:] == (
        1,
        "tower defense",
        2,
        9,
        1.0,
        round(log_likelihood_ratio, 6),
    )
    assert (rows_by_term["tower"].occurrences, rows_by_term["king"].occurrences) == (
        1,
        8,
    )
    assert "defense" not in rows_by_term


def test_parses_release_dates(spark):
    raw_dates_df = spark.createDataFrame(
        [(text,) for text in (*VALID_DATES, *INVALID_DATES)], "released string"
    )
    expected = [(text, *parsed) for text, parsed in VALID_DATES.items()] + [
        (text, None, "unknown") for text in INVALID_DATES
    ]

    assert_same_rows(with_release_dates(raw_dates_df), expected)


def test_count_terms_does_not_shuffle(spark):
    rows = [(1, ["b", "a", "b", "a", "b"]), (2, ["a"]), (3, []), (4, None)]
    counts_df = terms.count_terms(
        spark.createDataFrame(rows, "game_id bigint, tokens array<string>")
    )

    assert count_shuffled_rows(counts_df) == 0
    assert_same_rows(
        counts_df,
        [
            (1, "a", 1, 2),
            (1, "b", 1, 3),
            (1, "a b", 2, 2),
            (1, "b a", 2, 2),
            (2, "a", 1, 1),
        ],
    )


def test_one_large_library_does_not_shuffle_terms_for_all_users(spark):
    document_rows = [
        (
            game_id,
            [
                *["tower", "defenses", None] * 9,
                *(f"word{game_id}x{n}" for n in range(300)),
            ],
        )
        for game_id in range(8)
    ]
    document_rows += [
        (game_id, ["so", "so", None, "deck", "builder"]) for game_id in range(8, 60)
    ]
    documents_df = spark.createDataFrame(
        document_rows, "game_id bigint, tokens array<string>"
    )
    seed_rows = [
        (game_id + 1 if game_id < 8 else 0, "completed", game_id)
        for game_id in range(60)
    ]
    seeds_df = spark.createDataFrame(
        seed_rows, "user_id bigint, strategy string, game_id bigint"
    )
    frequencies_df = clouds.compute_phrase_frequencies(seeds_df, documents_df)

    assert count_shuffled_rows(frequencies_df) < 300
    assert {row.term for row in frequencies_df.collect() if row.words == 2} == {
        "tower defenses",
        "deck builder",
    }
    with temporary_conf(spark, {settings.TILE_SEEDS.key: "0"}):
        assert_same_rows(
            clouds.compute_phrase_frequencies(seeds_df, documents_df), frequencies_df
        )

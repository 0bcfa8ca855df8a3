"""Tests for ingesting API responses and status lists. The malformed bodies and lines are synthetic."""

import json
import random

import pytest

from playshelf import settings
from playshelf.expected import load_expected_sql
from playshelf.operators import history, replies
from playshelf.operators.catalog import parse_store_pages
from playshelf.operators.status_lists import parse_status_lines
from playshelf.plans.ingest import read_status_lists
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    timestamp_at,
    temporary_conf,
    make_df,
    make_game,
    make_games_body,
    write_input_tables,
    make_store_page_body,
    make_response,
    rows_of,
    run_sql,
    make_status_file,
)


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def make_malformed_variants(body: dict) -> list[str]:
    """Return every prefix, suffix and one-character deletion of a body, plus random insertions and edge cases."""
    text, rng = json.dumps(body), random.Random(3)
    offsets = range(len(text) + 1)
    variants = (
        [text[:i] for i in offsets]
        + [text[i:] for i in offsets]
        + [text[:i] + text[i + 1 :] for i in offsets]
    )
    variants += [
        text[:i] + rng.choice(',"{}[]:\\\n0') + text[i:]
        for i in rng.choices(offsets, k=600)
    ]
    variants += [
        f"{text}{suffix}" for suffix in (" x", text, f",{text}", "}", "]", " \n")
    ]
    variants += [
        text + suffix
        for suffix in ('],"x":[1', '],"end_of_body":true}<html>', ',{"seal":""}]}')
    ]
    variants += [f'{text}],"parts":[{{"seal":""}},{text}']
    return variants + [
        f"[{text}]",
        text.replace('"', "'"),
        "null",
        "1",
        '"text"',
        '{"a": NaN}',
        "{}",
        "<html>",
    ]


def test_only_well_formed_json_objects_are_accepted(spark):
    list_bodies = make_malformed_variants(
        make_games_body(make_game(1, 20, tags=[1, {}]), make_game(2))
    )
    page_bodies = make_malformed_variants(make_store_page_body(7, genres=[{"id": "1"}]))
    owned_df = make_df(
        spark,
        "owned_responses",
        [make_response(i, 1, text) for i, text in enumerate(list_bodies)],
    )
    details_df = make_df(
        spark,
        "details_responses",
        [make_response(i, i, text) for i, text in enumerate(page_bodies)],
    )

    def get_valid_ids(bodies):
        return [(i,) for i, text in enumerate(bodies) if is_json_object(text)]

    assert rows_of(
        replies.parse_game_lists(owned_df).filter("NOT problem <=> 'bad_json'"),
        "response_id",
    ) == get_valid_ids(list_bodies)
    assert rows_of(
        parse_store_pages(details_df).filter("NOT reason <=> 'bad_json'"), "response_id"
    ) == get_valid_ids(page_bodies)
    assert rows_of(
        replies.get_latest_payloads(details_df), "response_id"
    ) == get_valid_ids(page_bodies)


def test_ingest_applies_defaults_and_keeps_first_entry_per_game_id(spark):
    body = make_games_body(
        {"appid": 9, "name": " Two ", "playtime_2weeks": -3, "img_icon_url": ""},
        None,
        {"name": "no id"},
        {"appid": 2**40, "name": None, "playtime_forever": None, "Name": "other case"},
        make_game(9, 50),
    )
    rows = [make_response(1, 5, body)] * 3 + [
        make_response(2, 5, body, status=500),
        make_response(3, 5, body, status=None),
    ]

    assert rows_of(
        replies.ingest_game_lists(
            make_df(spark, "owned_responses", rows), "https://it's.example/"
        )
    ) == [
        (1, 9, 5, timestamp_at(0), " Two ", -3, 0, "https://it's.example/9/.jpg"),
        (
            1,
            2**40,
            5,
            timestamp_at(0),
            "N/A",
            0,
            0,
            f"https://it's.example/{2**40}/None.jpg",
        ),
    ]


def test_empty_response_clears_recent_games_but_not_library(spark):
    rows = [
        make_response(3, 1, make_games_body(make_game(3)), seconds=10),
        make_response(2, 1, make_games_body(make_game(2)), seconds=10),
        make_response(9, 1, make_games_body(make_game(9)), seconds=5),
        make_response(4, 1, make_games_body({"name": "no id"}), seconds=20),
        make_response(5, 1, make_games_body(make_game(5)), seconds=30, status=429),
    ]
    parsed_df = replies.parse_game_lists(make_df(spark, "owned_responses", rows))

    assert rows_of(
        replies.explode_games(replies.get_latest_libraries(parsed_df)), "game_id"
    ) == [(3,)]
    assert rows_of(replies.get_latest_recent_lists(parsed_df)) == [
        (1, None, timestamp_at(20))
    ]


def test_older_response_is_parsed_only_if_newer_ones_are_invalid(spark):
    valid_body = make_games_body(make_game(1))
    bodies = {
        1: [valid_body] * 9,
        2: [valid_body, valid_body, "{cut", make_games_body()],
        3: [valid_body, "null", "", make_games_body({})],
    }
    rows = [
        make_response(10 * user + i, user, body, i)
        for user in bodies
        for i, body in enumerate(bodies[user])
    ]
    rows += [
        make_response(100 + i, 1, valid_body, 100 + i, status=503) for i in range(9)
    ]

    parsed_df = replies.parse_latest_game_lists(
        make_df(spark, "owned_responses", rows * 3), depth=3
    )

    assert rows_of(parsed_df.filter("http_status = 200"), "response_id", "problem") == [
        (18, None),
        (21, None),
        (22, "bad_json"),
        (23, "no_games"),
        (31, "bad_json"),
        (32, "bad_json"),
        (33, "no_games"),
    ]


@pytest.mark.parametrize("depth", ["1", "3"])
def test_parsing_latest_responses_first_matches_full_parse(spark, any_limits, depth):
    rng, rows = random.Random(4), []
    for i in range(600):
        body = rng.choice(
            [
                make_games_body(make_game(i), make_game(i, 1)),
                make_games_body(),
                "<html>",
                None,
            ]
        )
        user = rng.choice([0, rng.randrange(60)])
        status = rng.choice([200, 200, 200, 429, None])
        rows += [make_response(i, user, body, rng.randrange(9), status)] * rng.randint(
            1, 2
        )
    responses_df = make_df(spark, "owned_responses", rows)

    with temporary_conf(spark, {settings.LATEST_RESPONSES.key: depth}):
        actual_df = replies.build_current_libraries(responses_df)

    assert sorted(actual_df.collect()) == sorted(
        replies.get_latest_libraries(replies.parse_game_lists(responses_df)).collect()
    )


def test_store_pages_are_classified_by_first_matching_rule(spark):
    cases = [
        (make_store_page_body(7), 503, "retry", "http"),
        (None, 200, "rejected", "bad_json"),
        (make_store_page_body(8), 200, "rejected", "wrong_id"),
        ({"7": None}, 200, "rejected", "wrong_id"),
        ({"7": {}}, 200, "rejected", "no_data"),
        ({"7": {"data": []}}, 200, "rejected", "no_data"),
        (make_store_page_body(7, is_free=None), 200, "rejected", "no_data"),
        (
            make_store_page_body(7, genres=[{"description": "A"}, {"id": "1"}]),
            200,
            "rejected",
            "bad_genre",
        ),
        (make_store_page_body(7, genres=[None]), 200, "rejected", "bad_genre"),
        (
            {
                "note": [1],
                "ok": False,
                **make_store_page_body(7, genres=[{"description": ""}]),
            },
            200,
            "ok",
            None,
        ),
        (
            make_store_page_body(7, metacritic=[], platforms="", genres={}),
            200,
            "ok",
            None,
        ),
    ]
    rows = [
        make_response(i, 7, body, status=status)
        for i, (body, status, *_) in enumerate(cases)
    ]

    assert rows_of(
        parse_store_pages(make_df(spark, "details_responses", rows)),
        "response_id",
        "outcome",
        "reason",
    ) == [(i, *case[2:]) for i, case in enumerate(cases)]


def test_empty_page_values_become_null_but_false_and_zero_are_preserved(spark):
    body = make_store_page_body(
        7,
        name="",
        reviews=" <b>é🎲</b>\n",
        genres=[],
        platforms={"windows": True, "mac": False},
        metacritic={"score": 0, "url": ""},
        release_date={"date": ""},
    )
    page = (
        parse_store_pages(
            make_df(spark, "details_responses", [make_response(1, 7, body)])
        )
        .first()
        .page.asDict()
    )

    assert {name: value for name, value in page.items() if value is not None} == {
        "genre": "",
        "is_free": False,
        "windows": True,
        "metacritic_score": 0,
        "metacritic_url": "",
        "reviews": " <b>é🎲</b>\n",
    }


def test_parse_status_lines_handles_csv_edge_cases(spark):
    expected_by_line = {
        '1,"A, ""b"" \\",2,3,u,extra': (1, 'A, "b" \\', 2, 3, "u"),
        '" 007 ", É\rx ,-1,1.5,""\r': (7, " É\rx ", None, None, None),
        "": None,
        "   ": None,
        CSV_HEADER: (None, "Name", None, None, "Icon URL"),
        f"{'9' * 19},,{'9' * 18},１２": (None, None, 10**18 - 1, None, None),
        "\t": (None,) * 5,
        "6" + "," * 30_000: (6, None, None, None, None),
        '8,"' + '""x' * 30_000 + '"': (8, '"x' * 30_000, None, None, None),
    }
    files = [
        make_status_file(1, "broken", *expected_by_line),
        {"user_id": 2, "status": "broken", "content": ""},
    ]

    assert rows_of(parse_status_lines(make_df(spark, "status_files", files))) == [
        (1, "broken", line_no, *values, values[0] is not None)
        for line_no, values in enumerate(expected_by_line.values(), 2)
        if values
    ]


def test_reads_status_lists_from_per_user_csv_files(spark, tmp_path):
    user_dir = tmp_path / "status_lists" / "user_id=5200000000007"
    user_dir.mkdir(parents=True)
    (user_dir / "completed.csv").write_bytes(
        f'\ufeff{CSV_HEADER}\r\n\r\n4,Ré\r\n5,"never closed'.encode()
    )
    (user_dir / "notes.csv").write_text("header\n9")

    assert rows_of(
        read_status_lists(spark, str(tmp_path)),
        "user_id",
        "status",
        "line_no",
        "game_id",
    ) == [
        (5200000000007, "completed", 3, 4),
        (5200000000007, "completed", 4, 5),
    ]


@pytest.fixture(scope="module")
def watched_user():
    """Many responses for a few users, with tied timestamps, disappearing games and decreasing playtime totals."""
    rng = random.Random(11)
    return [
        make_response(
            response_id,
            rng.choice([1, 1, 1, 2]),
            make_games_body(
                *(
                    make_game(n, rng.choice([5] * 6 + [3, 9]))
                    for n in range(3)
                    if rng.random() < 0.9
                ),
                make_game(3, 1),
            ),
            seconds=rng.randrange(50) * 9_000,
        )
        for response_id in range(60)
    ]


def test_history_of_frequently_polled_user_matches_reference_sql(
    spark, tmp_path, watched_user, any_limits
):
    expected = run_sql(
        write_input_tables(tmp_path, owned_responses=watched_user),
        load_expected_sql("library_history"),
    )

    assert_same_rows(
        history.build_validity_periods(
            make_df(spark, "owned_responses", watched_user * 2)
        ),
        expected,
    )


def test_daily_playtime_counts_only_increases_over_running_max(spark):
    totals = [
        (0, 100),
        (10, 130),
        (20, 90),
        (86_400, 120),
        (86_410, 135),
        (2 * 86_400, 135),
    ]
    rows = [
        make_response(i, 1, make_games_body(make_game(7, total)), seconds)
        for i, (seconds, total) in enumerate(totals)
    ]

    assert rows_of(
        history.compute_daily_playtime(make_df(spark, "owned_responses", rows))
    ) == [
        (7, timestamp_at(0).date(), 30, 1),
        (7, timestamp_at(86_400).date(), 5, 1),
    ]

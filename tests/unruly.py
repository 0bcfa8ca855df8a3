"""Generate small synthetic input tables with a high density of edge cases that are rare in real data.

Covers negative and very large IDs, tied timestamps on both sides of the Unix epoch, and unusual or malformed strings.
"""

import json
import random
from datetime import timedelta

from playshelf.schemas import FLAGS, MUTABLE_COLUMNS
from tests.support import (
    CSV_HEADER,
    timestamp_at,
    make_game_details,
    make_cell_edit,
    make_games_body,
    make_holding,
    make_store_page_body,
    make_response,
    make_stop_word_rows,
)

USERS = [-3, 0, 1, 2, 7, 2**40, 2**62]
GAMES = [-9, 0, *range(5, 520), 2**33, 10**17]

NAMES = [
    None,
    "",
    " ",
    "N/A",
    "n/a",
    ' A, "b" ',
    "back\\slash\\",
    "two\nlines",
    "É🎲",
    "'; --",
    "${x}",
    "null",
]
WORDS = """ship ships shipss boss Boss BOSS map maps 42 42s x_1 é ÉTÉ ёж ミサ co-op don't the of it a <b> </p> <br/>
    <!-- --> <script> </script> <style> </STYLE> < > & &amp; &lt;b&gt; &#66;&#x42; &nbsp;
    &eacute;t&eacute; x² １２""".split()
GENRES = [
    "Action",
    "action ",
    " RPG",
    "",
    " ",
    "Free to Play",
    "ALL",
    "Stratégie",
    "Ships & Maps",
]
DATES = [
    None,
    "",
    "2019",
    " Mar 2019",
    "31 Feb, 2020",
    "1 jan, 1900",
    "DEC 31, 2019",
    "1 Jan, 2019",
    "1899",
    "soon",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"response":null}',
    '{"response":{}}',
    '{"response":{"ga',
    "{} {}",
]
MINUTES = [0, 0, 0, 1, 2, 2, 60, -5, 10**12]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    common_game_ids = GAMES[:14] + GAMES[-2:]

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def random_text() -> str | None:
        words = rng.choices(
            WORDS + [f"word{rng.randrange(30)}" for _ in range(30)],
            k=rng.randint(0, 14),
        )
        return choice([None, *[" ".join(words)] * 9])

    def random_flags() -> dict:
        return {
            flag: int(rng.random() < (0.4 if flag == "completed" else 0.1))
            for flag in FLAGS
        }

    def random_games_body(_) -> dict:
        games = [
            sample_fields(
                appid=choice([None, *common_game_ids]),
                name=choice(NAMES[:3]),
                playtime_2weeks=choice([None, *MINUTES]),
                playtime_forever=choice(MINUTES),
                img_icon_url=choice([None, "", "a", "b"]),
            )
            for _ in range(rng.randint(0, 14))
        ]
        return make_games_body(*games)

    def random_store_page_body(game_id: int) -> dict:
        data = sample_fields(
            name=choice(NAMES),
            is_free=choice([True, False, False, None]),
            detailed_description=random_text(),
            genres=[
                sample_fields(description=choice(GENRES))
                for _ in range(rng.randint(0, 2))
            ],
            platforms=sample_fields(windows=True, mac=False, linux=None),
            metacritic=sample_fields(score=choice([0, 80]), url=""),
            release_date=sample_fields(date=choice(DATES)),
        )
        return make_store_page_body(choice([game_id] * 5 + [game_id + 1]), **data)

    def random_responses(ids: list[int], make_body, count: int) -> list[dict]:
        rows = []
        for response_id in rng.sample(range(-50, 500), count):
            seconds = choice([-8, -1, 0, 0, 0, 6, 7]) * 86_400 + choice(
                [-1, 0, 0, 9, 10, 1799, 1800, 3600]
            )
            content = json.dumps(
                make_body(requested_id := choice(ids)),
                ensure_ascii=choice([True, False]),
                indent=choice([None, 1]),
            )
            content = choice([content] * 5 + [choice(MALFORMED_BODIES)])
            row = make_response(
                response_id,
                requested_id,
                content,
                seconds - timestamp_at(0).timestamp(),
                choice([200] * 8 + [None, 429, 500]),
            )
            row["landed_at"] = row["fetched_at"] + timedelta(
                seconds=choice([0, 3600, 3600.001])
            )
            rows += [row] * choice([1, 1, 3])
        return rows

    def random_status_csv() -> str:
        ids = [
            choice(["{}", "{}", '"{}"', " {} ", "0{}", "{}.0", "x{}", ""]).format(
                choice(common_game_ids)
            )
            for _ in range(9)
        ]
        lines = [
            id_field + choice(["", ',"a, ""b""",1, 2 ,u,more', ",,x,-1", ", \\ "])
            for id_field in ids
        ]
        return choice(["\n", "\r\n"]).join([choice([CSV_HEADER, "5", ""]), *lines])

    owned_games = [
        make_holding(
            user_id,
            game_id,
            choice(MINUTES),
            choice([0] * 9 + MINUTES),
            name=choice(NAMES),
            **random_flags(),
        )
        for user_id, size in zip(USERS, [1, 12, 45, 50, 110, len(GAMES) - 2])
        for game_id in {*rng.sample(GAMES[: size + 4], size), choice(common_game_ids)}
    ]
    game_details = [
        make_game_details(
            game_id,
            random_text(),
            ",".join(rng.choices(GENRES, k=rng.randint(0, 3))),
            released=choice(DATES),
        )
        | sample_fields(
            name=choice(NAMES),
            is_free=choice([True, False]),
            metacritic_score=choice([0, 55]),
        )
        for game_id in GAMES
        if rng.random() < (0.4 if game_id in common_game_ids else 0.9)
    ]
    edit_values = [None, "", "0", "1", "2", " 1", "01", "-1", "9" * 18, "9" * 19, "x'y"]
    cell_edits = [
        make_cell_edit(
            edit_id,
            choice(USERS),
            choice(common_game_ids),
            choice([*MUTABLE_COLUMNS, "Name", "icon_url"]),
            choice(edit_values),
            choice([0, 1]),
        )
        for edit_id in range(900)
    ]
    return {
        "owned_games": owned_games,
        "game_details": game_details + rng.choices(game_details, k=60),
        "dead_letters": [{"game_id": choice(common_game_ids)} for _ in range(3)] * 2,
        "owned_responses": random_responses(USERS[1:], random_games_body, 70),
        "recent_responses": random_responses(USERS, random_games_body, 70),
        "details_responses": random_responses(
            common_game_ids + GAMES[14:120], random_store_page_body, 300
        ),
        "player_count_responses": random_responses(
            common_game_ids[:3],
            lambda _: {"response": sample_fields(player_count=choice(MINUTES))},
            200,
        ),
        "status_files": [
            {"user_id": user_id, "status": flag, "content": random_status_csv()}
            for user_id in USERS
            for flag in rng.sample(FLAGS, 2)
        ],
        "cell_edits": cell_edits + cell_edits[:40],
        "stop_words": make_stop_word_rows("the", "of", "it", "don't")
        + [{"word": "the", "origin": "domain"}],
    }

"""Schemas for the tables and their source JSON payloads."""

Columns = dict[str, str]

LIBRARY_KEY = ("user_id", "game_id")

# Manually maintained status lists. Each sets the library flag of the same name.
FLAGS = ("completed", "broken", "endless", "selected")

HOLDING: Columns = {
    "user_id": "bigint",
    "game_id": "bigint",
    "name": "string",
    "playtime_2weeks": "bigint",
    "playtime_forever": "bigint",
    "icon_url": "string",
}
LIBRARY: Columns = {**HOLDING, **dict.fromkeys(FLAGS, "int")}

# Columns that a sync or an edit may update. The icon is set only on insert.
MUTABLE_COLUMNS = ("name", "playtime_2weeks", "playtime_forever", *FLAGS)

CATALOG: Columns = {
    "game_id": "bigint",
    "name": "string",
    "genre": "string",
    "controller_support": "string",
    "is_free": "boolean",
    "released": "string",
    "windows": "boolean",
    "mac": "boolean",
    "linux": "boolean",
    "metacritic_score": "int",
    "metacritic_url": "string",
    "reviews": "string",
    "short_description": "string",
    "about_the_game": "string",
    "detailed_description": "string",
    "header_image": "string",
    "capsule_image": "string",
    "capsule_imagev5": "string",
    "website": "string",
}
CATALOG_FIELDS = tuple(column for column in CATALOG if column != "game_id")


def _reply_schema(request_key: str) -> Columns:
    return {
        "response_id": "bigint",
        request_key: "bigint",
        "fetched_at": "timestamp",
        "landed_at": "timestamp",
        "http_status": "int",
        "body": "string",
    }


USER_REPLIES = _reply_schema("user_id")
GAME_REPLIES = _reply_schema("game_id")
STATUS_FILES: Columns = {"user_id": "bigint", "status": "string", "content": "string"}
DEAD_LETTERS: Columns = {"game_id": "bigint"}
STOP_WORDS: Columns = {"word": "string", "origin": "string"}
CELL_EDITS: Columns = {
    "edit_id": "bigint",
    "user_id": "bigint",
    "game_id": "bigint",
    "column_name": "string",
    "new_value": "string",
    "edited_at": "timestamp",
}

ARCHIVE: Columns = {"game_id": "bigint", "response_id": "bigint", "payload": "string"}
RANKED_GAMES: Columns = {
    "user_id": "bigint",
    "rank": "int",
    "game_id": "bigint",
    "similar_to": "string",
    "score": "double",
}
RECOMMENDATIONS: Columns = {
    "user_id": "bigint",
    "strategy": "string",
    "rank": "int",
    "game_id": "bigint",
    "name": "string",
    "similar_to": "string",
    "score": "double",
}
BACKFILL_PROGRESS: Columns = {
    "game_id": "bigint",
    "outcome": "string",
    "replies": "bigint",
    "response_id": "bigint",
    "name": "string",
    "genre": "string",
}
PLAYER_COUNT_HOURS: Columns = {
    "game_id": "bigint",
    "hour_start": "timestamp",
    "readings": "bigint",
    "low": "bigint",
    "peak": "bigint",
    "mean_players": "double",
    "last_players": "bigint",
}
FAILURE_SLOTS: Columns = {
    "endpoint": "string",
    "game_id": "bigint",
    "slot": "bigint",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "failures": "bigint",
    "throttled": "bigint",
}
RESPONSE_PLAYTIMES: Columns = {
    "endpoint": "string",
    "response_id": "bigint",
    "day": "bigint",
    "games": "array<struct<game_id:bigint,minutes:bigint>>",
}
RESPONSE_MISMATCHES: Columns = {
    "recent_response_id": "bigint",
    "owned_response_id": "bigint",
    "game_id": "bigint",
    "user_id": "bigint",
    "problem": "string",
    "recent_minutes": "bigint",
    "owned_minutes": "bigint",
}

# Column headers of the user-editable CSV files: status lists, exports and dead letters.
CSV_HEADERS = {
    "game_id": "Game ID",
    "name": "Name",
    "playtime_2weeks": "Playtime (2 weeks)",
    "playtime_forever": "Playtime (forever)",
    "icon_url": "Icon URL",
    "user_id": "User ID",
}

GAME_LIST_PAYLOAD = """struct<response: struct<games: array<struct<
    appid: bigint, name: string, playtime_2weeks: bigint, playtime_forever: bigint,
    img_icon_url: string>>>>"""

PLAYER_COUNT_PAYLOAD = "struct<response: struct<player_count: bigint>>"

# A store page response nests this payload in a JSON object keyed by game id.
STORE_PAGE_PAYLOAD = """struct<data: struct<
    name: string, is_free: boolean, controller_support: string, reviews: string,
    short_description: string, about_the_game: string, detailed_description: string,
    header_image: string, capsule_image: string, capsule_imagev5: string, website: string,
    genres: array<struct<description: string>>,
    platforms: struct<windows: boolean, mac: boolean, linux: boolean>,
    metacritic: struct<score: int, url: string>,
    release_date: struct<date: string>>>"""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

"""Parse raw API responses for users' games and player counts into typed rows.

Duplicate deliveries, failed requests and malformed bodies are tolerated and never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf import schemas, settings
from playshelf.functions import named_exprs
from playshelf.functions.json import (
    validate_json_object,
    parse_object_generator,
    parse_object_sql,
    get_parsed_schema,
    parse_store_page,
)
from playshelf.functions.predicates import FAILED, RESPONSE_SORT_KEY, SUCCEEDED
from playshelf.kernels.repeats import deduplicate_within_batches
from playshelf.operators.keys import KeySet
from playshelf.operators.skew import top_n
from playshelf.scratch import materialize, materialize_with_metrics

ICON_BASE_URL = "https://media.example.com/apps"

# Placeholders for a name or icon hash missing from a response.
MISSING_NAME = "N/A"
MISSING_ICON_HASH = "None"

# Ignore the body of a failed request, even if it looks valid.
BODY_IF_SUCCEEDED = f"if({SUCCEEDED}, body, NULL)"

# Predicate on ``parse_game_lists`` output: the response was valid, whether or not it lists any games.
IS_ANSWERED = "(problem IS NULL OR problem = 'no_games')"

_METADATA_COLUMNS = ("response_id", "user_id", "fetched_at", "http_status")

# Sort to make duplicate ids adjacent, then keep the first occurrence. Most responses have none and skip the sort.
_DEDUPLICATED_GAMES = """
    if(size(array_distinct(games.appid)) = size(games), games, transform(
        array(sort_array(transform(games, (game, i) -> struct(game.appid AS id, i AS i, game AS game)))),
        sorted -> filter(sorted, (entry, i) -> NOT entry.id <=> get(sorted, i - 1).id).game)[0])"""


def deduplicate_replies(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Streaming input should first be projected to a few numeric columns."""
    if responses.isStreaming:
        # Deduplicate locally first: unlike a batch query, a stream would shuffle every duplicate to the same task.
        responses = responses.mapInArrow(
            lambda batches: deduplicate_within_batches(batches, "response_id"),
            responses.schema,
        )
    return responses.dropDuplicates(["response_id"])


def parse_game_lists(responses: DataFrame) -> DataFrame:
    """Parse each owned-games or recently-played response into a deduplicated ``games`` array.

    If there are no games, ``games`` is null and ``problem`` is 'http', 'bad_json' or 'no_games'.
    """
    return _extract_game_lists(
        responses.select(
            *_METADATA_COLUMNS,
            parse_object_generator(BODY_IF_SUCCEEDED, schemas.GAME_LIST_PAYLOAD).alias(
                "payload"
            ),
        )
    )


def parse_latest_game_lists(responses: DataFrame, depth: int) -> DataFrame:
    """Parse each user's distinct responses like ``parse_game_lists``, newest first, until one lists a game.

    At most the latest ``depth`` successful and ``depth`` failed responses are considered, selected by metadata
    alone. Only their bodies are shuffled, and only those included in the result are parsed.
    """
    metadata = responses.selectExpr(
        "user_id", "fetched_at", "response_id", f"{SUCCEEDED} AS succeeded"
    ).distinct()
    latest_ids = KeySet(
        top_n(
            metadata,
            ["user_id", "succeeded"],
            "fetched_at DESC, response_id DESC",
            depth,
        ),
        "response_id",
    )
    sorted_responses_sql = f"sort_array(collect_set(struct(fetched_at, response_id, http_status, {BODY_IF_SUCCEEDED} AS body)), false)"
    payloads_sql = f"""aggregate(
        stack.body,
        CAST(array() AS array<{get_parsed_schema(schemas.GAME_LIST_PAYLOAD)}>),
        (parsed, body) -> if(exists(try_element_at(parsed, -1).response.games, game -> game.appid IS NOT NULL),
                             parsed, concat(parsed, array({parse_object_sql("body", schemas.GAME_LIST_PAYLOAD)}))))"""
    responses_by_user = (
        latest_ids.narrow(responses)
        .groupBy("user_id")
        .agg(*named_exprs(stack=sorted_responses_sql))
    )
    parsed = responses_by_user.selectExpr(
        "*", f"posexplode({payloads_sql}) AS (place, payload)"
    )
    metadata_exprs = (
        name if name == "user_id" else f"stack[place].{name} AS {name}"
        for name in _METADATA_COLUMNS
    )
    return _extract_game_lists(parsed.selectExpr(*metadata_exprs, "payload"))


def _extract_game_lists(payloads: DataFrame) -> DataFrame:
    return payloads.selectExpr(
        *_METADATA_COLUMNS,
        "payload IS NULL AS unreadable",
        "filter(payload.response.games, game -> game.appid IS NOT NULL) AS games",
    ).selectExpr(
        *_METADATA_COLUMNS,
        f"""CASE WHEN {FAILED} THEN 'http'
                     WHEN unreadable THEN 'bad_json'
                     WHEN games IS NULL OR size(games) = 0 THEN 'no_games' END AS problem""",
        f"explode(array(if(size(games) > 0, {_DEDUPLICATED_GAMES}, NULL))) AS games",
    )


def explode_games(
    game_lists: DataFrame, *passthrough_columns: str, icon_base: str = ICON_BASE_URL
) -> DataFrame:
    """Explode ``games`` into one row per game, keeping ``passthrough_columns`` and defaulting missing fields."""
    icon_path_sql = f"concat('/', string(appid), '/', coalesce(img_icon_url, '{MISSING_ICON_HASH}'), '.jpg')"
    return game_lists.selectExpr(*passthrough_columns, "inline(games)").select(
        *passthrough_columns,
        *named_exprs(
            game_id="appid",
            name=f"coalesce(name, '{MISSING_NAME}')",
            playtime_2weeks="coalesce(playtime_2weeks, 0)",
            playtime_forever="coalesce(playtime_forever, 0)",
        ),
        F.concat(F.lit(icon_base.rstrip("/")), F.expr(icon_path_sql)).alias("icon_url"),
    )


def ingest_game_lists(
    responses: DataFrame, icon_base: str = ICON_BASE_URL
) -> DataFrame:
    """Flatten owned-games or recently-played responses into one row per distinct response and game."""
    game_lists = parse_game_lists(deduplicate_replies(responses))
    games = explode_games(
        game_lists, "response_id", "user_id", "fetched_at", icon_base=icon_base
    )
    return games.selectExpr("response_id", "game_id", "* EXCEPT (response_id, game_id)")


def prune_outdated_lists(
    game_lists: DataFrame, is_usable: str = "problem IS NULL"
) -> DataFrame:
    """Keep each user's latest parsed response matching ``is_usable``, plus one narrow row per unusable response."""
    return (
        game_lists.groupBy(
            "user_id", *named_exprs(failure=f"if({is_usable}, NULL, response_id)")
        )
        .agg(
            *named_exprs(
                reply=f"max_by(struct({', '.join(game_lists.columns)}), {RESPONSE_SORT_KEY})"
            )
        )
        .select("reply.*")
    )


def get_latest_libraries(game_lists: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``games`` from each user's latest non-empty response, or null if there is none.

    Failed, private and empty responses carry no library data, so they never override an earlier response.
    """
    return game_lists.groupBy("user_id").agg(
        *named_exprs(
            games=f"max_by(games, if(games IS NOT NULL, {RESPONSE_SORT_KEY}, NULL))",
            last_fetched_at="max(fetched_at)",
            last_problem=f"max_by(problem, {RESPONSE_SORT_KEY})",
        ),
        *aggregates,
    )


def build_current_libraries(responses: DataFrame) -> DataFrame:
    """Materialize ``get_latest_libraries`` for all responses, parsing older bodies only if newer ones are unusable.

    The cost therefore scales with the number of users, not history length. If all of a user's latest responses
    are unusable, the full history is parsed without shuffling it first, since it may be too large for one task.
    """
    depth = settings.LATEST_RESPONSES.of(responses)
    exhausted_exprs = named_exprs(
        exhausted=f"count(games) = 0 AND count_if({SUCCEEDED}) = {depth}"
    )
    libraries, metrics = materialize_with_metrics(
        get_latest_libraries(
            parse_latest_game_lists(responses, depth), *exhausted_exprs
        ),
        exhausted="count_if(exhausted)",
    )
    resolved = libraries.filter("NOT exhausted").drop("exhausted")
    if not metrics["exhausted"]:
        return resolved
    histories = KeySet(libraries.filter("exhausted"), "user_id").narrow(responses)
    return resolved.unionByName(
        materialize(get_latest_libraries(parse_game_lists(histories)))
    )


def get_latest_recent_lists(game_lists: DataFrame) -> DataFrame:
    """Return ``games`` from each user's latest valid response. An empty one is valid and means nothing was played."""
    return (
        game_lists.filter(IS_ANSWERED)
        .groupBy("user_id")
        .agg(
            *named_exprs(
                games=f"max_by(games, {RESPONSE_SORT_KEY})",
                fetched_at="max(fetched_at)",
            )
        )
    )


def parse_player_counts(responses: DataFrame) -> DataFrame:
    """Return one reading per distinct response that contains a player count. Supports batch and streaming."""
    payload = parse_object_generator("body", schemas.PLAYER_COUNT_PAYLOAD).alias(
        "payload"
    )
    readings = (
        responses.filter(SUCCEEDED)
        .select("response_id", "game_id", "fetched_at", payload)
        .selectExpr("* EXCEPT (payload)", "payload.response.player_count")
    )
    return deduplicate_replies(readings.filter("player_count IS NOT NULL"))


def get_latest_payloads(responses: DataFrame) -> DataFrame:
    """Return the id and raw body of each game's latest successful response that is a valid JSON object."""
    return (
        responses.filter(SUCCEEDED)
        .select("*", validate_json_object("body").alias("object"))
        .filter("object IS NOT NULL")
        .groupBy("game_id")
        .agg(
            *named_exprs(
                newest=f"max_by(struct(response_id, body AS payload), {RESPONSE_SORT_KEY})"
            )
        )
        .select("game_id", "newest.*")
    )


def build_probe_report(
    page_payloads: DataFrame, count_payloads: DataFrame
) -> DataFrame:
    """Return each game's name and current player count from archived store-page and player-count payloads."""
    page = parse_store_page(
        "from_json(payload, 'map<string, string>')",
        "struct<data: struct<name: string>>",
    )
    names = page_payloads.select(
        "game_id", *named_exprs(details_response_id="response_id"), page.alias("page")
    )
    player_counts = count_payloads.selectExpr(
        "game_id",
        "response_id AS count_response_id",
        f"from_json(payload, '{schemas.PLAYER_COUNT_PAYLOAD}').response.player_count AS player_count",
    )
    return names.join(player_counts, "game_id", "full").select(
        "game_id",
        "details_response_id",
        "count_response_id",
        "page.data.name",
        "player_count",
    )

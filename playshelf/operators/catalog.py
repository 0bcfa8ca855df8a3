"""Store catalog transformations: store page validation, backfills, upserts and dead-letter handling."""

from pyspark.sql import Column, DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.dates import detect_date_granularity, parse_period_start
from playshelf.functions.json import parse_object_generator, parse_store_page
from playshelf.functions.predicates import FAILED, RESPONSE_SORT_KEY
from playshelf.operators.keys import KeySet
from playshelf.operators.replies import BODY_IF_SUCCEEDED
from playshelf.operators.skew import hint_shuffle
from playshelf.schemas import CATALOG_FIELDS, STORE_PAGE_PAYLOAD

# Catalog columns that don't map directly to a string field of the same name in the store page.
_SPECIAL_FIELDS = {
    "genre": "coalesce(array_join(member.data.genres.description, ', '), '')",
    "is_free": "member.data.is_free",
    "released": "nullif(member.data.release_date.date, '')",
    "windows": "nullif(member.data.platforms.windows, false)",
    "mac": "nullif(member.data.platforms.mac, false)",
    "linux": "nullif(member.data.platforms.linux, false)",
    "metacritic_score": "member.data.metacritic.score",
    "metacritic_url": "member.data.metacritic.url",
}

_FAILURE_REASON = f"""CASE
    WHEN {FAILED} THEN 'http'
    WHEN members IS NULL THEN 'bad_json'
    WHEN try_element_at(members, string(game_id)) IS NULL THEN 'wrong_id'
    WHEN member.data.is_free IS NULL THEN 'no_data'
    WHEN exists(member.data.genres, genre -> genre.description IS NULL) THEN 'bad_genre' END"""


def deduplicate_games(catalog: DataFrame, *exprs: str) -> DataFrame:
    """Return one row per game with the given SQL expressions. Catalog appends don't enforce key uniqueness."""
    return catalog.selectExpr("game_id", *exprs).dropDuplicates(["game_id"])


def parse_store_pages(responses: DataFrame) -> DataFrame:
    """Parse each store page response into an ``outcome``, a failure ``reason`` and, if it is 'ok', a ``page``.

    Failed requests are marked 'retry'. Responses without a usable page are permanently 'rejected'.
    ``page`` is a struct of the catalog's columns.
    """
    field_exprs = (
        f"{_SPECIAL_FIELDS.get(name, _text_field_sql(name))} AS {name}"
        for name in CATALOG_FIELDS
    )
    return (
        responses.select(
            "*",
            parse_object_generator(BODY_IF_SUCCEEDED, "map<string, string>").alias(
                "members"
            ),
        )
        .select("*", parse_store_page("members", STORE_PAGE_PAYLOAD).alias("member"))
        .selectExpr("*", f"{_FAILURE_REASON} AS reason")
        .selectExpr(
            "response_id",
            "game_id",
            "fetched_at",
            "CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'http' THEN 'retry' ELSE 'rejected' END AS outcome",
            "reason",
            f"if(reason IS NULL, struct({', '.join(field_exprs)}), NULL) AS page",
        )
    )


def _text_field_sql(name: str) -> str:
    return f"nullif(member.data.{name}, '')"


def resolve_game_outcomes(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the output of ``parse_store_pages`` into one outcome per game, regardless of arrival order.

    ``outcome`` is 'added' with the latest 'ok' ``page`` and its ``response_id``, else 'dead' if any response was
    rejected, else 'pending'. ``last_reason`` is the reason for the latest rejection.
    """
    return (
        pages.groupBy("game_id")
        .agg(
            *named_exprs(
                newest=f"max_by(struct(response_id, page), if(outcome = 'ok', {RESPONSE_SORT_KEY}, NULL))",
                last_reason=f"max_by(reason, if(outcome = 'rejected', {RESPONSE_SORT_KEY}, NULL))",
            ),
            *aggregates,
        )
        .selectExpr(
            "* EXCEPT (newest)",
            "newest.*",
            """CASE WHEN newest IS NOT NULL THEN 'added'
                    WHEN last_reason IS NOT NULL THEN 'dead' ELSE 'pending' END AS outcome""",
        )
    )


def to_catalog_rows(outcomes: DataFrame) -> DataFrame:
    """Return catalog rows for the games that have a valid store page."""
    return outcomes.filter("outcome = 'added'").select("game_id", "page.*")


def get_dead_letter_games(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("outcome = 'dead'").select("game_id")


def find_missing_details(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the owned games that are missing from the catalog, with their number of ``owners``."""
    owner_counts = library.groupBy("game_id").agg(*named_exprs(owners="count(*)"))
    return owner_counts.join(deduplicate_games(catalog), "game_id", "left_anti")


def find_games_to_backfill(
    library: DataFrame, catalog: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return the games from ``find_missing_details`` that have not been dead-lettered."""
    return find_missing_details(
        library, catalog.select("game_id").unionByName(dead_letters)
    )


def plan_backfill(backfill_games: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve the outcome of each game to backfill from its ``responses``. Games without one stay 'pending'."""
    return backfill_games.join(
        hint_shuffle(resolve_game_outcomes(parse_store_pages(responses))),
        "game_id",
        "left",
    ).selectExpr(
        "game_id", "coalesce(outcome, 'pending') AS outcome", "response_id", "page"
    )


def upsert_store_pages(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each game's latest valid page into the catalog, reporting the ``action`` and ``changed_columns``."""
    existing_pages = deduplicate_games(
        catalog, f"struct({', '.join(CATALOG_FIELDS)}) AS stored"
    )
    latest_pages = (
        resolve_game_outcomes(parse_store_pages(responses))
        .filter("outcome = 'added'")
        .select("game_id", "page")
    )
    changed_columns_sql = ", ".join(
        f"if(stored.{name} <=> page.{name}, NULL, '{name}')"
        for name in sorted(CATALOG_FIELDS)
    )
    return (
        existing_pages.join(latest_pages, "game_id", "full")
        .selectExpr(
            "game_id",
            "coalesce(page, stored) AS merged",
            """CASE WHEN stored IS NULL THEN 'inserted' WHEN page IS NULL THEN 'kept'
                    WHEN stored <=> page THEN 'unchanged' ELSE 'updated' END AS action""",
            f"if(stored IS NULL OR page IS NULL, '', concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
        .select("game_id", "merged.*", "action", "changed_columns")
    )


def review_dead_letters(
    dead_letters: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    library: DataFrame,
) -> DataFrame:
    """Assign each dead-lettered game a ``verdict``: already 'cataloged', 'recoverable' from a valid response, or 'dead'."""
    entry_counts = dead_letters.groupBy("game_id").agg(*named_exprs(entries="count(*)"))
    return (
        entry_counts.join(
            library.groupBy("game_id").agg(*named_exprs(owners="count(*)")),
            "game_id",
            "left",
        )
        .join(deduplicate_games(catalog, "true AS cataloged"), "game_id", "left")
        .join(
            resolve_game_outcomes(
                parse_store_pages(KeySet(dead_letters, "game_id").narrow(responses))
            ),
            "game_id",
            "left",
        )
        .selectExpr(
            "game_id",
            "entries",
            "coalesce(owners, 0) AS owners",
            """CASE WHEN cataloged THEN 'cataloged'
                    WHEN outcome = 'added' THEN 'recoverable' ELSE 'dead' END AS verdict""",
            "last_reason",
        )
    )


def with_release_dates(games: DataFrame) -> DataFrame:
    """Add the ``release_date`` parsed from ``released`` and its ``grain``, or null and 'unknown' if unparseable."""
    return (
        games.withColumn("grain", detect_date_granularity("released"))
        .withColumn("release_date", parse_period_start("released", "grain"))
        .selectExpr(
            *games.columns,
            "release_date",
            "if(release_date IS NULL, 'unknown', grain) AS grain",
        )
    )

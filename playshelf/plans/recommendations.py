"""Jobs that recommend which unfinished games each user should play next.

Jobs that accept ``users``, as IDs or as a DataFrame with a ``user_id`` column, process only those users' games.
After ``cluster_tables`` has run, they read only the files that contain those users and games.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playshelf.functions.dates import period_index_sql
from playshelf.operators import recommend
from playshelf.operators.keys import KeySet
from playshelf.operators.library import (
    TOP_PLAYTIME_PERCENT,
    pick_unplayed,
    with_details,
)
from playshelf.operators.matching import GameTexts
from playshelf.operators.replies import ICON_BASE_URL
from playshelf.operators.seeds import (
    BY_COMPLETED,
    STRATEGIES,
    Strategy,
    make_playtime_strategy,
    get_strategy,
)
from playshelf.operators.skew import LookupTable
from playshelf.operators.sync import merge_library
from playshelf.operators.terms import DESCRIPTION_COLUMN
from playshelf.plans.catalog import backfill_catalog
from playshelf.plans.libraries import build_fresh_library, refresh_users
from playshelf.plans.texts import load_game_texts
from playshelf.schemas import FLAGS, LIBRARY_KEY
from playshelf.scratch import run_concurrently, materialize
from playshelf.sources.store import Store

# Evaluation grid: catalog text columns and (min, max) document frequency bounds, as percentages of the seed games.
EVALUATED_COLUMNS = (DESCRIPTION_COLUMN, "genre")
EVALUATED_BOUNDS = ((5, 50), (10, 80))

Users = Iterable[int] | DataFrame | None


def _to_user_key_set(spark: SparkSession, users: Iterable[int] | DataFrame) -> KeySet:
    if not isinstance(users, DataFrame):
        users = spark.createDataFrame(
            pa.table({"user_id": pa.array(users, pa.int64())})
        )
    return KeySet(users, "user_id")


def _read_library(store: Store, users: Users) -> DataFrame:
    if users is None:
        return store.read("owned_games")
    return materialize(store.read("owned_games", _to_user_key_set(store.spark, users)))


def _get_game_filter(rows: DataFrame, users: Users) -> KeySet | None:
    """Return the game keys to filter the catalog by, or None to read it in full when running for all users."""
    return None if users is None else KeySet(rows, "game_id")


def _load_library_and_texts(
    store: Store, users: Users, text_column: str = DESCRIPTION_COLUMN
) -> tuple[DataFrame, GameTexts]:
    library = _read_library(store, users)
    return library, load_game_texts(
        store, text_column, games=_get_game_filter(library, users)
    )


def _recommend_top_ten(
    store: Store,
    users: Users,
    strategy: Strategy,
    text_column: str = DESCRIPTION_COLUMN,
) -> DataFrame:
    return recommend.recommend(
        *_load_library_and_texts(store, users, text_column), [strategy]
    ).drop("strategy")


def _build_all_recommendations(
    library: DataFrame, texts: GameTexts, salt: str
) -> DataFrame:
    recs = recommend.recommend(library, texts, STRATEGIES).unionByName(
        recommend.recommend_unplayed(library, salt)
    )
    return recs.join(library, list(LIBRARY_KEY))


def recommend_by_completed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: Users = None,
) -> DataFrame:
    """Recommend ten unfinished games per user by description similarity to their completed games."""
    return _recommend_top_ten(Store(spark, data_dir, store_dir), users, BY_COMPLETED)


def recommend_by_playtime(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percent: int = TOP_PLAYTIME_PERCENT,
    users: Users = None,
) -> DataFrame:
    """Recommend ten unfinished games per user by description similarity to their most-played games."""
    return _recommend_top_ten(
        Store(spark, data_dir, store_dir), users, make_playtime_strategy(percent)
    )


def recommend_by_recent(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    salt: str = "",
    users: Users = None,
) -> DataFrame:
    """Recommend ten unfinished games per user by similarity to recent plays, falling back to one unplayed game."""
    return recommend.recommend_recent_or_unplayed(
        *_load_library_and_texts(Store(spark, data_dir, store_dir), users), salt
    )


def recommend_genre_by_completed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: Users = None,
) -> DataFrame:
    """Recommend ten unfinished games per user by genre similarity to their completed games."""
    return _recommend_top_ten(
        Store(spark, data_dir, store_dir), users, BY_COMPLETED, "genre"
    )


def recommend_genre_by_playtime(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percent: int = 10,
    users: Users = None,
) -> DataFrame:
    """Recommend ten unfinished games per user by genre similarity to their most-played games (top 10% by default)."""
    return _recommend_top_ten(
        Store(spark, data_dir, store_dir),
        users,
        make_playtime_strategy(percent),
        "genre",
    )


def recommend_by_release_date(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: Users = None,
) -> DataFrame:
    """Recommend each user's ten oldest and ten newest unfinished games by release date."""
    store = Store(spark, data_dir, store_dir)
    library = _read_library(store, users)
    return recommend.by_release_date(
        library, store.read("game_details", _get_game_filter(library, users))
    )


def pick_never_played(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    salt: str = "",
    users: Users = None,
) -> DataFrame:
    """Return one unfinished game per user with its details: a random unplayed game, or else the least played."""
    store = Store(spark, data_dir, store_dir)
    picks = pick_unplayed(_read_library(store, users), salt)
    details = store.read("game_details", _get_game_filter(picks, users))
    return with_details(picks, details, "genre", "short_description").drop(
        "has_details"
    )


def recommend_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stop_words: DataFrame | None = None,
    salt: str = "",
) -> DataFrame:
    """Run all three recommendation strategies and pick an unplayed game per user. Overwrites ``recommendations``."""
    store = Store(spark, data_dir, store_dir)
    recs = _build_all_recommendations(
        store.read("owned_games"), load_game_texts(store, stop_words=stop_words), salt
    )
    return store.replace("recommendations", recs)


def run_for_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: Users = None,
    stop_words: DataFrame | None = None,
    salt: str = "",
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Run the full pipeline for selected users: refresh libraries, backfill game details and build recommendations.

    ``users`` defaults to those whose library was requested on the latest day (UTC) in ``owned_responses``.
    Only their rows in ``owned_games`` and ``recommendations`` change. Users without a usable response keep their
    library and are written to ``users_not_refreshed``. Returns the recommendations with a ``refreshed`` flag.
    """
    store = Store(spark, data_dir, store_dir)
    user_keys = _to_user_key_set(
        spark, _get_latest_requested_users(store) if users is None else users
    )
    library = refresh_users(store, user_keys, icon_base)
    game_keys = KeySet(library, "game_id")
    backfill_catalog(store, library, game_keys)
    recs = _build_all_recommendations(
        library, load_game_texts(store, stop_words=stop_words, games=game_keys), salt
    )
    upserted_recs = store.table("recommendations").upsert(recs, clear=user_keys.table)
    return upserted_recs.join(
        library.select("user_id", "refreshed").distinct(), "user_id"
    )


def _get_latest_requested_users(store: Store) -> DataFrame:
    requests = (
        store.table("owned_responses")
        .read()
        .selectExpr("user_id", f"{period_index_sql('fetched_at', 86_400)} AS day")
    )
    return requests.filter(
        requests["day"] == requests.selectExpr("max(day)").first()[0]
    )


def recommend_blended(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: Users = None,
) -> DataFrame:
    """Blend the playtime, completed and recent recommendations into one list per user."""
    return recommend.blend_recommendations(
        recommend.recommend(
            *_load_library_and_texts(Store(spark, data_dir, store_dir), users),
            STRATEGIES,
        )
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strategy: str = "completed",
    users: Users = None,
) -> DataFrame:
    """Return the five words or phrases that contribute most to each recommendation's score."""
    store = Store(spark, data_dir, store_dir)
    return recommend.explain(
        *_load_library_and_texts(store, users), get_strategy(strategy)
    )


def recommend_after_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rescore users whose completed or unfinished games change in the pending sync, and diff their recommendations.

    Run this before ``upsert_library``, as it previews that job's merge. Each list in ``completed_recommendations``
    is stored with a fingerprint of its input games and texts, so it is also recomputed if another job has changed
    those inputs, and a rerun returns the same rows. All other lists are left unchanged.
    """
    store = Store(spark, data_dir, store_dir)
    old_library = store.read("owned_games")
    table = store.table("completed_recommendations")
    texts = load_game_texts(store)
    stored_recs = table.read()
    new_library = materialize(
        merge_library(old_library, build_fresh_library(store)).select(
            *LIBRARY_KEY, "playtime_forever", *FLAGS
        )
    )
    affected_users = LookupTable(
        recommend.find_users_to_rescore(old_library, new_library), ["user_id"]
    )
    join_keys = ["user_id", "basis"]
    stored_fingerprints = materialize(stored_recs.select(*join_keys).distinct())

    def rescore(library: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the library's input fingerprints, and recommendations for the fingerprints not already stored."""
        fingerprints = materialize(recommend.fingerprint_list_inputs(library, texts))
        users_to_score = LookupTable(
            fingerprints.join(stored_fingerprints, join_keys, "left_anti"), ["user_id"]
        )
        recs = recommend.recommend(
            users_to_score.attach(library, "left_semi"), texts, [BY_COMPLETED]
        ).drop("strategy")
        return fingerprints, users_to_score.attach(recs)

    (old_fingerprints, old_recs), (new_fingerprints, new_recs) = run_concurrently(
        spark,
        lambda: rescore(affected_users.attach(old_library, "left_semi")),
        lambda: rescore(new_library),
    )
    table.upsert(
        new_recs,
        clear=stored_fingerprints.join(new_fingerprints, join_keys, "left_anti"),
    )
    old_recs = old_recs.unionByName(
        stored_recs.join(old_fingerprints, join_keys, "left_semi")
    )
    return recommend.diff_recommendations(
        old_recs, affected_users.attach(table.read(), "left_semi")
    )


def recommendation_uptake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure, per recommender, whether users played and completed recommended games more than their other games.

    Recommendations are built from the stored library; later activity comes from the latest responses and status lists.
    """
    store = Store(spark, data_dir, store_dir)
    library = store.read("owned_games")
    configs = {
        "recommend_by_": (DESCRIPTION_COLUMN, STRATEGIES),
        "recommend_genre_by_": ("genre", (make_playtime_strategy(10), BY_COMPLETED)),
    }

    def build_recs(prefix: str) -> DataFrame:
        text_column, strategies = configs[prefix]
        recs = recommend.recommend(
            library, load_game_texts(store, text_column), strategies
        )
        return recs.filter("score > 0").selectExpr(
            *LIBRARY_KEY, f"'{prefix}' || strategy AS recommender"
        )

    all_recs = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(build_recs, prefix) for prefix in configs)),
    )
    recommender_names = [
        prefix + strategy.name
        for prefix, (_, strategies) in configs.items()
        for strategy in strategies
    ]
    return recommend.measure_uptake(
        all_recs, library, build_fresh_library(store), recommender_names
    )


def evaluate_recommenders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate each combination of text column and document frequency bounds.

    Measures how highly a held-out completed game ranks among the user's unfinished games.
    """
    store = Store(spark, data_dir, store_dir)
    library = store.read("owned_games")
    holdout = materialize(recommend.select_holdout_seeds(library))
    strategies = [
        replace(
            BY_COMPLETED,
            name=f"from_{min_pct}_to_{max_pct}",
            min_df_pct=min_pct,
            max_df_pct=max_pct,
        )
        for min_pct, max_pct in EVALUATED_BOUNDS
    ]

    def evaluate(column: str) -> DataFrame:
        ranks = recommend.rank_holdout_games(
            library, holdout, load_game_texts(store, column), strategies
        )
        return recommend.summarize_ranks(ranks, strategies).selectExpr(
            f"'{column}' AS text_source", "*"
        )

    results = run_concurrently(
        spark, *(partial(evaluate, column) for column in EVALUATED_COLUMNS)
    )
    return reduce(DataFrame.unionByName, results)

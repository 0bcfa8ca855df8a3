"""Jobs that analyze games and users based on ownership, playtime and completions across all users."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import baskets, engagement, recommend
from playshelf.operators.graphs.influence import compute_influence
from playshelf.operators.graphs.propagation import propagate_genre_labels
from playshelf.operators.similar_users import find_overlapping_users
from playshelf.sources.store import Store


def co_completed_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each game, return the ten games most often completed by the same users."""
    return baskets.find_co_completed_games(
        Store(spark, data_dir, store_dir).read("owned_games")
    )


def recommend_unowned(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recommend ten unowned games per user, based on co-completion with the games they have completed."""
    library = Store(spark, data_dir, store_dir).read("owned_games")
    return baskets.recommend_unowned_games(
        library, baskets.find_co_completed_games(library)
    )


def frequent_game_sets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_users: int = 3,
    min_share: float = 0.002
) -> DataFrame:
    """Return frequent itemsets of two or three completed games, with their lift."""
    return baskets.find_frequent_itemsets(
        Store(spark, data_dir, store_dir).read("owned_games"), min_users, min_share
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find pairs of users with ten or more games whose libraries have a Jaccard similarity of at least 0.5."""
    return find_overlapping_users(Store(spark, data_dir, store_dir).read("owned_games"))


def game_influence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each played game's influence in the user-game playtime graph, as a ranking for users without seeds."""
    return compute_influence(Store(spark, data_dir, store_dir).read("owned_games"))


def recommend_by_influence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recommend each user's ten most influential unfinished games. Requires no seeds, as most users have too few."""
    library = Store(spark, data_dir, store_dir).read("owned_games")
    return recommend.recommend_by_game_weight(
        library, compute_influence(library).selectExpr("game_id", "influence AS score")
    )


def suggest_list_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest a status (broken, endless or completed) for unfinished games, based on other users' status lists."""
    return engagement.suggest_statuses(
        Store(spark, data_dir, store_dir).read("owned_games")
    )


def propagate_genres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Infer a genre distribution for games without genres or details by label propagation from co-played games."""
    store = Store(spark, data_dir, store_dir)
    return propagate_genre_labels(store.read("owned_games"), store.read("game_details"))

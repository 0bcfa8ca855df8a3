"""Jobs that expose the intermediate recommender steps, from selecting seed games to scoring unfinished games."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import clouds, terms, tfidf
from playshelf.operators.keys import KeySet
from playshelf.operators.library import filter_unfinished
from playshelf.operators.matching import Matching, TermDictionary
from playshelf.operators.recommend import score_unfinished
from playshelf.operators.seeds import (
    STRATEGIES,
    TASTE_KEY,
    count_seeds,
    explode_strategies,
    select_seeds,
    get_strategy,
)
from playshelf.operators.skew import lookup_join
from playshelf.plans.texts import load_documents, load_game_texts
from playshelf.schemas import LIBRARY_KEY
from playshelf.scratch import materialize
from playshelf.sources.store import Store


def _load_seeds_and_documents(store: Store) -> tuple[DataFrame, DataFrame]:
    seeds = select_seeds(store.read("owned_games"))
    return seeds, load_documents(store, games=KeySet(seeds, "game_id"))


def seed_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select the seed games that represent each user's taste: most played, completed and recently played."""
    seeds = select_seeds(Store(spark, data_dir, store_dir).read("owned_games"))
    return lookup_join(seeds, count_seeds(seeds), TASTE_KEY)


def seed_dictionary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the vocabulary of all seed games, with a dense id and document frequency for each word."""
    _, documents = _load_seeds_and_documents(Store(spark, data_dir, store_dir))
    return TermDictionary(documents).entries


def fit_taste_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit one TF-IDF vocabulary per user and strategy on the seed games. Overwrites ``taste_models``."""
    store = Store(spark, data_dir, store_dir)
    return store.replace(
        "taste_models", tfidf.fit_tfidf(*_load_seeds_and_documents(store), STRATEGIES)
    )


def taste_vectors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strategy: str = "completed"
) -> DataFrame:
    """Return each user's seeds and unfinished games as L2-normalized vectors over that user's vocabulary."""
    store = Store(spark, data_dir, store_dir)
    strategies = [get_strategy(strategy)]
    library = store.read("owned_games")
    seeds = select_seeds(library, strategies)
    candidates = explode_strategies(
        filter_unfinished(library).join(seeds, list(LIBRARY_KEY), "left_anti"),
        strategies,
    )
    vectors = Matching(seeds, candidates, load_game_texts(store), strategies).vectors()
    return vectors.selectExpr(
        "user_id",
        "game_id",
        "term",
        "if(is_seed, 'seed', 'candidate') AS role",
        "weight",
    )


def candidate_seed_similarity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strategy: str = "recent"
) -> DataFrame:
    """Compute pairwise similarity between each user's unfinished games and seeds. Omitted pairs have similarity 0."""
    store = Store(spark, data_dir, store_dir)
    strategies = [get_strategy(strategy)]
    library = store.read("owned_games")
    candidates = explode_strategies(filter_unfinished(library), strategies)
    matching = Matching(
        select_seeds(library, strategies),
        candidates,
        load_game_texts(store),
        strategies,
    )
    return matching.pairs().drop("strategy")


def candidate_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strategy: str = "completed"
) -> DataFrame:
    """Score all of each user's unfinished games, without limiting the result to the top ten."""
    store = Store(spark, data_dir, store_dir)
    return score_unfinished(
        store.read("owned_games"), load_game_texts(store), [get_strategy(strategy)]
    ).drop("strategy")


def recommender_readiness(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report whether the recommender has enough data for each user and strategy, with the reason if it does not."""
    store = Store(spark, data_dir, store_dir)
    library = store.read("owned_games")
    return tfidf.assess_readiness(
        library, select_seeds(library), materialize(load_documents(store)), STRATEGIES
    )


def taste_word_cloud(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 200 most frequent words in the seed descriptions per user and strategy, with their weights."""
    return clouds.compute_word_frequencies(
        *_load_seeds_and_documents(Store(spark, data_dir, store_dir))
    )


def taste_cloud_phrases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build word clouds in which each collocation is a single entry, weighted relative to the other entries."""
    store = Store(spark, data_dir, store_dir)
    seeds = select_seeds(store.read("owned_games"))
    tokens = terms.tokenize(
        store.read_distinct("game_details", "game_id", KeySet(seeds, "game_id"))
    )
    return clouds.compute_phrase_frequencies(
        seeds, terms.mask_stop_words(tokens, store.stop_words())
    )

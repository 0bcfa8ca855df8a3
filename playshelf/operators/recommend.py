"""Recommend what to play next by ranking each user's unfinished games by similarity to their seed games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.functions.predicates import COMPLETED, UNFINISHED
from playshelf.operators.catalog import deduplicate_games, with_release_dates
from playshelf.operators.library import (
    completed,
    pick_unplayed,
    filter_recently_played,
    filter_unfinished,
)
from playshelf.operators.matching import GameTexts, Matching
from playshelf.operators.seeds import (
    BY_RECENT,
    TASTE_KEY,
    Strategy,
    explode_strategies,
    select_seeds,
)
from playshelf.operators.skew import LookupTable, lookup_join, hint_shuffle, top_n
from playshelf.schemas import LIBRARY_KEY, RANKED_GAMES
from playshelf.scratch import materialize

LIST_LENGTH = 10
NUM_EXPLANATION_TERMS = 5

# Holding out one seed must leave the ten required for scoring.
MIN_SEEDS_TO_EVALUATE = 11

_ROLE = f"CASE WHEN {COMPLETED} THEN 'seed' WHEN {UNFINISHED} THEN 'candidate' END"


def score_unfinished(
    library: DataFrame,
    texts: GameTexts,
    strategies: Sequence[Strategy],
    best: int | None = None,
) -> DataFrame:
    """Compute ``Matching.scores`` for every user's unfinished games under each strategy."""
    candidates = explode_strategies(filter_unfinished(library), strategies)
    return Matching(
        select_seeds(library, strategies), candidates, texts, strategies
    ).scores(best)


def select_top_scored(scores: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` games per taste profile. Null scores sort last, and ties are broken by lowest id."""
    return top_n(scores, TASTE_KEY, "score DESC NULLS LAST, game_id", n).select(
        *RANKED_GAMES, "strategy"
    )


def recommend(
    library: DataFrame,
    texts: GameTexts,
    strategies: Sequence[Strategy],
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` unfinished games per user and strategy."""
    return select_top_scored(score_unfinished(library, texts, strategies, best=n), n)


def recommend_unplayed(library: DataFrame, salt: str = "") -> DataFrame:
    """Return ``pick_unplayed`` results in the recommendation schema, with strategy 'never_played'."""
    return pick_unplayed(library, salt).selectExpr(
        "user_id",
        "1 AS rank",
        "game_id",
        "'' AS similar_to",
        "double(NULL) AS score",
        "'never_played' AS strategy",
    )


def recommend_recent_or_unplayed(
    library: DataFrame, texts: GameTexts, salt: str = ""
) -> DataFrame:
    """Recommend based on recent play, falling back to one unplayed game for users with no recent activity."""
    active_users = filter_recently_played(library).select("user_id").distinct()
    fallback = recommend_unplayed(library, salt).join(
        active_users, "user_id", "left_anti"
    )
    return recommend(library, texts, [BY_RECENT]).unionByName(fallback)


def blend_recommendations(
    recommendations: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Merge each user's per-strategy lists by Borda count. Positive-score entries get 10 points down to 1 by rank."""
    votes = (
        recommendations.filter("score > 0")
        .groupBy(*LIBRARY_KEY)
        .agg(
            *named_exprs(
                points=f"sum({LIST_LENGTH + 1} - rank)",
                strategies="array_join(sort_array(collect_list(strategy)), ',')",
            )
        )
    )
    top_games = top_n(votes, ["user_id"], "points DESC, game_id", n)
    return top_games.select("user_id", "rank", "game_id", "points", "strategies")


def explain(library: DataFrame, texts: GameTexts, strategy: Strategy) -> DataFrame:
    """Return the top contributing terms for each recommendation with a positive score."""
    seeds = select_seeds(library, [strategy])
    matching = Matching(
        seeds,
        explode_strategies(filter_unfinished(library), [strategy]),
        texts,
        [strategy],
    )
    recommendations = materialize(
        select_top_scored(matching.scores(best=LIST_LENGTH).filter("score > 0"))
    )
    terms = (
        Matching(seeds, recommendations, texts, [strategy])
        .contributions()
        .filter("contribution > 0")
    )
    return (
        top_n(
            terms,
            LIBRARY_KEY,
            "contribution DESC, term",
            NUM_EXPLANATION_TERMS,
            "term_rank",
        )
        .join(recommendations.select(*LIBRARY_KEY, "rank"), list(LIBRARY_KEY))
        .select(*LIBRARY_KEY, "term_rank", "rank", "term", "contribution")
    )


def find_users_to_rescore(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return users whose set of completed or unfinished games is changed by a row in ``after``."""
    return (
        after.selectExpr(*LIBRARY_KEY, f"{_ROLE} AS new_role")
        .join(
            before.selectExpr(*LIBRARY_KEY, f"{_ROLE} AS old_role"),
            list(LIBRARY_KEY),
            "left",
        )
        .filter("NOT old_role <=> new_role")
        .select("user_id")
        .distinct()
    )


def fingerprint_list_inputs(library: DataFrame, texts: GameTexts) -> DataFrame:
    """Hash all inputs of the completed-games recommendations into ``basis``, per user with an unfinished game."""
    content_hashes = LookupTable(
        texts.documents.selectExpr("game_id", "xxhash64(tokens) AS contents"),
        ["game_id"],
    )
    return (
        content_hashes.attach(
            library.selectExpr(*LIBRARY_KEY, f"{_ROLE} AS role").filter(
                "role IS NOT NULL"
            ),
            "left",
        )
        .groupBy("user_id")
        .agg(
            *named_exprs(
                basis="bit_xor(xxhash64(game_id, role, contents))",
                gets_list="bool_or(role = 'candidate')",
            )
        )
        .filter("gets_list")
        .drop("gets_list")
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of the same users' lists, labeling each game 'entered', 'left', 'moved' or 'same'."""
    return (
        old.selectExpr(*LIBRARY_KEY, "rank AS old_rank", "score AS old_score")
        .join(
            new.selectExpr(*LIBRARY_KEY, "rank AS new_rank", "score AS new_score"),
            list(LIBRARY_KEY),
            "full",
        )
        .selectExpr(
            *LIBRARY_KEY,
            "old_rank",
            "new_rank",
            "old_score",
            "new_score",
            """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                    WHEN old_rank = new_rank THEN 'same' ELSE 'moved' END AS movement""",
        )
    )


def measure_uptake(
    recommendations: DataFrame,
    old_library: DataFrame,
    new_library: DataFrame,
    recommenders: Sequence[str],
) -> DataFrame:
    """Count recommendations later played and finished per ``recommender``, with lift over a random baseline.

    Only games that are unfinished in ``old_library`` and still present in ``new_library`` are considered. The
    baseline is each user's play rate or finish rate across all of those games.
    """
    new_progress = new_library.selectExpr(
        *LIBRARY_KEY, "playtime_forever AS later", f"int({COMPLETED}) AS finished"
    )
    outcomes = materialize(
        filter_unfinished(old_library)
        .join(hint_shuffle(new_progress), list(LIBRARY_KEY))
        .selectExpr(
            *LIBRARY_KEY,
            "finished",
            "if(later > playtime_forever, later - playtime_forever, 0) AS gain",
        )
    )
    baseline_rates = outcomes.groupBy("user_id").agg(
        *named_exprs(play_rate="avg(int(gain > 0))", finish_rate="avg(finished)")
    )
    aggregates = dict(
        offers="count(*)",
        played="count_if(gain > 0)",
        finished="sum(finished)",
        minutes="sum(gain)",
    )
    by_user = (
        recommendations.join(outcomes, list(LIBRARY_KEY))
        .groupBy("recommender", "user_id")
        .agg(*named_exprs(**aggregates))
    )
    totals = (
        by_user.join(baseline_rates, "user_id")
        .groupBy("recommender")
        .agg(
            *named_exprs(
                users="count(*)", **{name: f"sum({name})" for name in aggregates}
            ),
            *named_exprs(
                expected_played="sum(offers * play_rate)",
                expected_finished="sum(offers * finish_rate)",
            ),
        )
    )
    all_recommenders = old_library.sparkSession.range(1).select(
        F.explode(F.lit(list(recommenders))).alias("recommender")
    )
    lift_exprs = (
        "try_divide(played, expected_played) AS play_lift",
        "try_divide(finished, expected_finished) AS finish_lift",
    )
    return (
        all_recommenders.join(totals, "recommender", "left")
        .fillna(0)
        .selectExpr("*", *lift_exprs)
    )


def select_holdout_seeds(library: DataFrame) -> DataFrame:
    """Select the highest completed game id as the holdout ``hidden_id`` for each user with enough completed games."""
    counts = (
        completed(library)
        .groupBy("user_id")
        .agg(*named_exprs(seeds="count(*)", hidden_id="max(game_id)"))
    )
    return counts.filter(f"seeds >= {MIN_SEEDS_TO_EVALUATE}").drop("seeds")


def rank_holdout_games(
    library: DataFrame,
    holdouts: DataFrame,
    texts: GameTexts,
    strategies: Sequence[Strategy],
) -> DataFrame:
    """Return the ``rank`` of the held-out completed game among the unfinished games, per user and strategy."""
    eval_library = lookup_join(library, holdouts, ["user_id"])
    seeds = select_seeds(eval_library.filter("game_id != hidden_id"), strategies)
    candidates = explode_strategies(
        eval_library.filter(f"{UNFINISHED} OR game_id = hidden_id"), strategies
    )
    scores = materialize(
        Matching(seeds, candidates, texts, strategies)
        .scores()
        .select(*TASTE_KEY, "game_id", "score")
    )
    holdout_scores = scores.join(
        holdouts.withColumnRenamed("hidden_id", "game_id"), list(LIBRARY_KEY)
    )
    # Compute the rank by counting higher-ranked games, which avoids sorting each user's candidates.
    return (
        lookup_join(
            scores,
            holdout_scores.selectExpr(
                *TASTE_KEY, "game_id AS hidden_id", "score AS mark"
            ),
            TASTE_KEY,
        )
        .groupBy(*TASTE_KEY)
        .agg(
            *named_exprs(
                rank="count_if(score > mark OR (score = mark AND game_id <= hidden_id))"
            )
        )
    )


def summarize_ranks(ranks: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Return document frequency bounds, hits@10 and mean reciprocal rank per strategy, even if it has no users."""

    def build_summary_sql(strategy: Strategy) -> str:
        is_strategy = f"strategy = '{strategy.name}'"
        return f"""struct(
            {strategy.min_df_pct} AS min_df_pct,
            {strategy.max_df_pct} AS max_df_pct,
            count_if({is_strategy}) AS users,
            count_if({is_strategy} AND rank <= {LIST_LENGTH}) AS hits,
            avg(if({is_strategy}, 1 / rank, NULL)) AS mean_reciprocal_rank)"""

    return ranks.selectExpr(
        f"inline(array({', '.join(map(build_summary_sql, strategies))}))"
    )


def by_release_date(
    library: DataFrame, catalog: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's ``n`` oldest ('retro') and newest ('new_release') unfinished games with a release date."""
    release_dates = with_release_dates(deduplicate_games(catalog, "released")).select(
        "game_id", "release_date"
    )
    candidates = lookup_join(
        filter_unfinished(library),
        release_dates.filter("release_date IS NOT NULL"),
        ["game_id"],
    ).selectExpr(
        *LIBRARY_KEY,
        "release_date",
        "stack(2, 'retro', unix_date(release_date), 'new_release', -unix_date(release_date)) AS (strategy, position)",
    )
    return top_n(candidates, TASTE_KEY, "position, game_id", n).select(
        *TASTE_KEY, "rank", "game_id", "release_date"
    )


def recommend_by_game_weight(
    library: DataFrame, weights: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` unfinished games by ``score`` in ``weights``. Missing scores default to 0."""
    scored = lookup_join(
        filter_unfinished(library), weights, ["game_id"], "left"
    ).fillna(0.0, ["score"])
    return top_n(scored, ["user_id"], "score DESC, game_id", n).select(
        "user_id", "rank", "game_id", "score"
    )

"""Implicit-feedback matrix factorization of playtime (Hu, Koren and Volinsky, 2008)."""

from functools import partial

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.kernels.factors import (
    best_games,
    compute_whitened_norms,
    compute_whitening_transforms,
)
from playshelf.kernels.linear import compute_partial_gram
from playshelf.learning import RANDOM_SEED
from playshelf.operators.skew import (
    LookupTable,
    lookup_join,
    rank_across_partitions,
    rank_within_groups,
    get_shuffle_partitions,
    top_n,
)
from playshelf.scratch import run_concurrently, materialize, materialize_with_metrics

_NORM = "sqrt(aggregate(factors, 0D, (sum, x) -> sum + double(x) * x))"
_LATENT_NORM = _NORM.replace("factors", "slice(factors, 1, size(factors) - 1)")
_MIN_SCORE = "-3e38F"

# Weight of a game's popularity relative to the latent factors. Most users have played too few games
# for factorization alone to beat a popularity baseline. This weight and the regularization
# were tuned on a sixth of the training plays, excluding the holdout set.
POPULARITY_WEIGHT = 1.0

# ALS shuffles factors between every pair of blocks, and its random initialization is per block.
NUM_BLOCKS = 8

# Factor vectors are much smaller than descriptions, so a tile holds this many times more rows.
_TILE_SCALE = 8


def _build_id_index(plays: DataFrame, key: str) -> LookupTable:
    """Map each distinct ``key`` value to its ``plays`` count and its sort rank, used as a 32-bit ``id`` for ALS."""
    counts = materialize(
        plays.groupBy(key).agg(*named_exprs(plays="count(*)", everyone="0"))
    )
    ranked = rank_across_partitions(counts, ["everyone"], [F.col(key)])
    return LookupTable(ranked.selectExpr(key, "plays", "int(rank) AS id"), [key])


def train_als_factors(
    plays: DataFrame,
    rank: int = 16,
    iterations: int = 5,
    regularization: float = 0.1,
    blocks: int = NUM_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Train ALS and return the user and game ``factors``. Confidence grows with the log of hours played.

    An appended popularity factor, constant across users, adds the square root of the fraction of users who play
    the game to its score.
    """
    users, games = run_concurrently(
        plays.sparkSession,
        lambda: _build_id_index(plays, "user_id"),
        lambda: _build_id_index(plays, "game_id"),
    )
    if not users.rows:
        return tuple(
            index.table.selectExpr(*index.keys, "array(0F) AS factors")
            for index in (users, games)
        )

    ratings = games.attach(
        users.attach(plays).selectExpr("id AS player", "game_id", "playtime_forever")
    )
    model = ALS(
        userCol="player",
        itemCol="id",
        rank=rank,
        maxIter=iterations,
        regParam=regularization,
        implicitPrefs=True,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=RANDOM_SEED,
    ).fit(
        ratings.selectExpr(
            "player", "id", "float(log1p(playtime_forever / 60)) AS rating"
        )
    )

    def append_factor(
        index: LookupTable, als_factors: DataFrame, factor_sql: str
    ) -> DataFrame:
        return index.table.join(als_factors, "id").selectExpr(
            *index.keys, f"array_append(features, float({factor_sql})) AS factors"
        )

    return (
        append_factor(users, model.userFactors, f"{POPULARITY_WEIGHT}"),
        append_factor(games, model.itemFactors, f"sqrt(plays / {users.rows})"),
    )


def recommend_top_n(
    users: DataFrame, games: DataFrame, plays: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's exact top ``n`` games by inner product, excluding the user's ``plays``.

    Games are split into blocks by descending norm. The first block sets a score threshold for each user, and
    later blocks are searched only for users whose upper bound there reaches that threshold.
    """
    block_rows = _TILE_SCALE * settings.TILE_ROWS.of(games)
    with_norms = games.selectExpr("*", f"{_NORM} AS norm", "size(factors) AS width")
    ranked_by_norm = rank_within_groups(
        with_norms, ["width"], [F.desc("norm"), F.asc("game_id")]
    )
    games, metrics = materialize_with_metrics(
        ranked_by_norm.selectExpr(
            "game_id", "factors", "norm", f"(rank - 1) div {block_rows} AS block"
        ),
        last_block="coalesce(max(block), 0)",
        width="max(size(factors))",
    )
    played = (
        lookup_join(plays, games, ["game_id"])
        .groupBy("user_id", "block")
        .agg(*named_exprs(played="collect_list(game_id)"))
    )
    num_user_blocks = users.count() // block_rows + 1

    def search_blocks(queries: DataFrame, blocks: range) -> DataFrame:
        """Return the top ``n`` games for each user and block in ``queries``."""
        num_parts = max(num_user_blocks, get_shuffle_partitions(users) // len(blocks))
        user_rows = queries.join(played, ["user_id", "block"], "left").selectExpr(
            "* EXCEPT (user_id)",
            f"pmod(xxhash64(user_id), {num_parts}) AS part",
            "true AS is_user",
            "user_id AS id",
        )
        game_rows = games.filter(
            f"block >= {blocks.start} AND block < {blocks.stop}"
        ).selectExpr(
            "* EXCEPT (game_id)",
            f"explode(sequence(0L, {num_parts - 1})) AS part",
            "false AS is_user",
            "game_id AS id",
        )
        # Tiles are few and expensive, so assign them to tasks round-robin instead of hash partitioning them.
        return (
            user_rows.unionByName(game_rows, allowMissingColumns=True)
            .selectExpr(
                "*",
                f"int((block * {num_parts} + part) % {get_shuffle_partitions(users)}) AS task",
            )
            .repartitionById(get_shuffle_partitions(users), "task")
            .groupBy("task", "block", "part")
            .applyInArrow(
                lambda tile: best_games(tile, n),
                "user_id bigint, game_id bigint, score double",
            )
        )

    candidates = search_blocks(
        users.selectExpr("*", "0L AS block", f"{_MIN_SCORE} AS floor"), range(1)
    )
    if metrics["last_block"]:
        candidates = materialize(candidates)
        thresholds = candidates.groupBy("user_id").agg(
            *named_exprs(floor=f"if(count(*) = {n}, float(min(score)), NULL)")
        )
        queries = _find_candidate_blocks(
            users.join(thresholds, "user_id", "left"), games, **metrics
        )
        candidates = candidates.unionByName(
            search_blocks(queries, range(1, metrics["last_block"] + 1))
        )
    return top_n(candidates, ["user_id"], "score DESC, game_id", n).select(
        "user_id", "rank", "game_id", "score"
    )


def _find_candidate_blocks(
    users: DataFrame, games: DataFrame, last_block: int, width: int
) -> DataFrame:
    """Pair each user with every ``block`` after the first whose games could reach the user's ``floor`` score."""
    # Use one upper bound for all games from block 1 onward, one from block 2, 4 and so on, to keep the list short.
    starts = [2**power for power in range(last_block.bit_length())]
    remaining_games = games.filter("block > 0")
    gram = np.zeros(width**2)
    vectors = remaining_games.selectExpr("CAST(factors AS array<double>) AS vector")
    partial_grams = vectors.mapInArrow(
        partial(compute_partial_gram, width=width), "cell bigint, value double"
    )
    for cell, value in partial_grams.groupBy("cell").sum("value").collect():
        gram[cell] = value
    user_transform, game_transform = compute_whitening_transforms(
        gram.reshape(width, width)[:-1, :-1]
    )
    factor_values = remaining_games.withColumn(
        "stretched", _whitened_norm(game_transform)
    ).selectExpr(
        "length(bin(block)) - 1 AS power",
        f"{_LATENT_NORM} AS taste",
        "stretched",
        "posexplode(factors) AS (place, x)",
    )
    bound_aggs = named_exprs(
        low="min(x)", high="max(x)", taste="max(taste)", stretched="max(stretched)"
    )
    bounds = factor_values.groupBy("power", "place").agg(*bound_aggs).collect()
    cutoff_cases = " ".join(
        f"WHEN {_score_upper_bound_sql([row for row in bounds if row.power >= power])} < floor THEN {start - 1}"
        for power, start in enumerate(starts)
    )
    return (
        users.selectExpr(
            "user_id",
            "factors",
            f"{_LATENT_NORM} AS taste",
            f"coalesce(floor, {_MIN_SCORE}) AS floor",
        )
        .withColumn("stretched", _whitened_norm(user_transform))
        .selectExpr(
            "*",
            f"explode(sequence(0L, CASE {cutoff_cases} ELSE {last_block} END)) AS block",
        )
        .filter("block > 0")
        .drop("taste", "stretched")
    )


def _whitened_norm(transform: np.ndarray) -> Column:
    return F.arrow_udf(
        lambda factors: compute_whitened_norms(factors, transform), "double"
    )("factors")


def _score_upper_bound_sql(bounds: list[Row]) -> str:
    """Return SQL for an upper bound on a user's score for games whose factors lie within ``bounds``.

    Each user factor contributes at most its product with the games' maximum in that dimension, or their minimum if
    the factor is negative. The latent factors (all but the last, which is popularity) are also bounded by the product
    of the user and game norms, either plain or whitened (Cauchy-Schwarz).
    """
    terms = []
    max_abs = max(max(-row.low, row.high) for row in bounds)
    for dim in sorted({row.place for row in bounds}):
        dim_bounds = [row for row in bounds if row.place == dim]
        high = max(row.high for row in dim_bounds)
        low = min(row.low for row in dim_bounds)
        terms.append(f"factors[{dim}] * if(factors[{dim}] > 0, {high}D, {low}D)")
    norm_bounds = (
        f"{norm_col} * {max(row[norm_col] for row in bounds)}D"
        for norm_col in ("taste", "stretched")
    )
    latent_bound = f"least({' + '.join(['0', *terms[:-1]])}, {', '.join(norm_bounds)})"
    return f"{latent_bound} + {terms[-1]} + {1e-4 * max_abs}D * (taste + abs(factors[{len(terms) - 1}]))"


def count_holdout_hits(
    recommendations: DataFrame, held_out_plays: DataFrame
) -> DataFrame:
    """Return one row with the number of ``held_out`` plays and how many of them were recommended (``hits``)."""
    joined = held_out_plays.join(recommendations, ["user_id", "game_id"], "left")
    return joined.selectExpr("count(*) AS held_out", "count(rank) AS hits")

"""Similarity matching for all taste profiles. Nearly all fit their seeds in one tile and need no cross-tile merge."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.numbers import from_millionths_sql, to_millionths_sql
from playshelf.kernels.arrays import MILLION
from playshelf.kernels.pack import CANDIDATE, SEED
from playshelf.kernels.taste import compute_top_neighbor_sums
from playshelf.operators.matching import tiles
from playshelf.operators.matching.dictionary import GameTexts
from playshelf.operators.matching.large import LargeTastes
from playshelf.operators.matching.tiles import GAME_KEY, IS_CANDIDATE, IS_SEED, Kernel
from playshelf.operators.seeds import TASTE_KEY, Strategy, with_strategy_params
from playshelf.operators.skew import fits_broadcast, lookup_join, hint_by_size
from playshelf.scratch import materialize, materialize_with_metrics


class Matching:
    """Compare each taste profile's ``candidates`` with its ``seeds``; both have ``user_id, strategy, game_id``.

    Uses the cosine similarity of TF-IDF vectors fitted on the profile's seeds, to six decimal places. A game is
    never compared with itself, and ties are broken by lowest seed id.
    """

    def __init__(
        self,
        seeds: DataFrame,
        candidates: DataFrame,
        texts: GameTexts,
        strategies: Sequence[Strategy],
    ):
        games = seeds.selectExpr(*GAME_KEY, f"{SEED} AS role").unionByName(
            candidates.selectExpr(*GAME_KEY, f"{CANDIDATE} AS role")
        )
        taste_sizes = games.groupBy(*TASTE_KEY).agg(
            *named_exprs(
                seeds=f"count_if({IS_SEED})",
                lowest_seed=f"min(if({IS_SEED}, game_id, NULL))",
            ),
            *named_exprs(**tiles.block_count_aggregates(games)),
        )
        tastes, metrics = materialize_with_metrics(
            with_strategy_params(taste_sizes, strategies).filter("gets_list"),
            tastes="count(*)",
            large="count_if(seed_blocks > 1)",
            tiled_rows="coalesce(sum(if(seed_blocks = 1 AND max_df > 0, tiled_rows, 0)), 0)",
        )
        self._games = lookup_join(
            games, hint_by_size(tastes, metrics["tastes"]), TASTE_KEY
        )
        if not fits_broadcast(tastes, metrics["tastes"]):
            self._games = materialize(self._games)
        games_to_compare = self._games.filter("max_df > 0")
        self._wording = texts.wording(
            games_to_compare,
            games_to_compare.filter(IS_SEED),
            needs_ids=metrics["large"] > 0,
        )
        self._tiled_rows = metrics["tiled_rows"]
        self._large = None
        if metrics["large"]:
            self._large = LargeTastes(
                self._games.filter("seed_blocks > 1"),
                self._wording,
                texts.documents,
                strategies,
            )

    def scores(self, best: int | None = None) -> DataFrame:
        """Score each candidate by its mean similarity to its ``k`` nearest seeds, including zero similarities.

        ``matched`` counts neighbors with positive similarity, and ``similar_to`` lists the first five. If ``best`` is
        set, candidates that cannot reach their profile's top ``best`` (ties broken by lowest id) may be pruned.
        """
        kernel = (
            tiles.NEIGHBOR_SUMS_KERNEL._replace(
                function=partial(compute_top_neighbor_sums, n=best)
            )
            if best
            else tiles.NEIGHBOR_SUMS_KERNEL
        )
        # Skip text processing when there are no neighbors, or a single seed whose terms are all excluded by max_df.
        needs_text = "k > 0 AND (seeds > 1 OR max_df > 0)"
        neighbor_sums = self._run(kernel, needs_text).drop("similarities")
        if self._large:
            neighbor_sums = neighbor_sums.unionByName(
                (self._large.leading(best) if best else self._large).sums()
            )
        text_scores = neighbor_sums.selectExpr(
            *GAME_KEY,
            "k",
            "matched",
            f"if(k > 0, total / (k * {MILLION}D), NULL) AS score",
            "array_join(closest, ',') AS similar_to",
        )
        effective_k = "if(game_id = lowest_seed, k_if_seed, k)"
        default_scores = self._games.filter(
            f"{IS_CANDIDATE} AND NOT ({needs_text})"
        ).selectExpr(
            *GAME_KEY,
            f"{effective_k} AS k",
            "0L AS matched",
            "idle_score AS score",
            f"if({effective_k} > 0, string(lowest_seed), '') AS similar_to",
        )
        return text_scores.unionByName(default_scores)

    def pairs(self) -> DataFrame:
        """Return every (candidate, ``seed_id``) pair with positive ``similarity``, ranked per candidate."""
        pairs = self._run(tiles.RANKED_PAIRS_KERNEL)
        if self._large:
            pairs = pairs.unionByName(self._large.pairs)
        return pairs.selectExpr(
            *GAME_KEY,
            "seed_id",
            f"{from_millionths_sql('similarity')} AS similarity",
            "int(rank) AS rank",
        )

    def contributions(self) -> DataFrame:
        """Return each term's contribution to each candidate's score, to six decimal places."""
        products = self._run(tiles.SHARED_TERMS_KERNEL)
        if self._large:
            products = products.unionByName(self._large.terms())
        contribution_sql = from_millionths_sql(
            to_millionths_sql("sum(product) / max(k)")
        )
        by_term = products.groupBy(*GAME_KEY, "word", "next_word")
        return self._wording.spelled_out(
            by_term.agg(*named_exprs(contribution=contribution_sql))
        )

    def vectors(self) -> DataFrame:
        """Return L2-normalized seed and candidate vectors: a ``weight`` per vocabulary ``term``, plus ``is_seed``."""
        weights = self._run(tiles.TERM_WEIGHTS_KERNEL)
        if self._large:
            weights = weights.unionByName(self._large.run(tiles.TERM_WEIGHTS_KERNEL))
        return self._wording.spelled_out(weights)

    def _run(self, kernel: Kernel, condition: str = "max_df > 0") -> DataFrame:
        tiled_games = tiles.place(
            self._games.filter(f"seed_blocks = 1 AND {condition}")
        )
        return tiles.run(kernel, tiled_games, self._wording, self._tiled_rows)

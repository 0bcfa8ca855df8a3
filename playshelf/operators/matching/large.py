"""Similarity matching for tastes with too many seeds to fit in one tile."""

from collections.abc import Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.kernels.pack import MAX_LISTED_NEIGHBORS, MODEL_TERM
from playshelf.kernels.taste import NUM_BINS, compute_similarity_histograms
from playshelf.operators.matching import tiles
from playshelf.operators.matching.dictionary import EncodedDocuments
from playshelf.operators.matching.tiles import (
    GAME_KEY,
    IS_CANDIDATE,
    IS_SEED,
    RULE_COLUMNS,
    Kernel,
)
from playshelf.operators.seeds import TASTE_KEY, Strategy
from playshelf.operators.skew import (
    fan_out,
    lookup_join,
    rank_within_groups,
    hint_by_size,
    top_n,
)
from playshelf.operators.tfidf import fit_tfidf
from playshelf.scratch import materialize, materialize_with_metrics


class LargeTastes:
    """Splits both candidates and seeds into blocks and merges the per-tile outputs into exact results.

    No tile holds all seeds, so Spark fits the TF-IDF model and replicates it to each tile. A term must appear in a
    minimum fraction of the seeds, which bounds the model size by a multiple of the mean description length. Games
    without text have zero similarity to every game and are excluded from the tiles.
    """

    def __init__(
        self,
        games: DataFrame,
        encoded_docs: EncodedDocuments,
        documents: DataFrame,
        strategies: Sequence[Strategy],
    ):
        games = materialize(games.select(*GAME_KEY, *RULE_COLUMNS, "role"))
        self._wording = encoded_docs
        self._seeds = games.filter(IS_SEED)
        self._candidates = materialize(
            games.filter(IS_CANDIDATE)
            .join(
                self._seeds.selectExpr(*GAME_KEY, "true AS is_seed"), GAME_KEY, "left"
            )
            .selectExpr(
                "* EXCEPT (k, is_seed)",
                "if(is_seed, k_if_seed, k) AS k",
                "k > 0 AS is_scored",
            )
        )

        all_games = self._seeds.unionByName(self._candidates.drop("is_scored"))
        games_with_text = encoded_docs.table.attach(all_games, "left_semi").selectExpr(
            "*", "0L AS floor"
        )
        models = encoded_docs.dictionary.with_term_ids(
            fit_tfidf(self._seeds, documents, strategies)
        )
        self._cut_into_blocks(games_with_text, models)
        self._bin_widths = (NUM_BINS**2, NUM_BINS, 1)

    def leading(self, n: int) -> "LargeTastes":
        """Return these tastes pruned to the candidates that could rank in the top ``n``, for use with ``sums``.

        The coarsest histogram bounds each candidate's mean similarity to within one bin. Candidates that can't reach
        the n-th highest lower bound are excluded from later passes, which reduces the number of tiles.
        """
        if not self._measured["split"]:
            return self
        pruned, width = copy(self), self._bin_widths[0]
        bounds = materialize(self._bounds(self._games, width))
        thresholds = top_n(bounds, TASTE_KEY, "least_mean DESC NULLS LAST", n).filter(
            f"rank = {n:d}"
        )
        thresholds = hint_by_size(
            thresholds.selectExpr(*TASTE_KEY, "least_mean AS bar"),
            self._measured["tastes"],
        )
        pruned._candidates = materialize(
            lookup_join(
                self._candidates.join(bounds, GAME_KEY, "left"),
                thresholds,
                TASTE_KEY,
                "left",
            )
            .filter(f"coalesce(least_mean, 0) + {width} >= coalesce(bar, 0)")
            .select(*self._candidates.columns)
        )
        candidates = self._games.filter(IS_CANDIDATE).join(
            pruned._candidates, GAME_KEY, "left_semi"
        )
        pruned._cut_into_blocks(
            self._games.filter(IS_SEED).unionByName(_raise_bounds(candidates, bounds)),
            self._models,
        )
        pruned._bin_widths = self._bin_widths[1:]
        return pruned

    def run(self, kernel: Kernel, games: DataFrame | None = None) -> DataFrame:
        """Apply ``kernel`` to each tile and return the output rows."""
        models = (
            self._models.selectExpr(
                "*", "explode(sequence(0, candidate_blocks - 1)) AS candidate_block"
            )
            .selectExpr("*", "explode(sequence(0, seed_blocks - 1)) AS seed_block")
            .selectExpr(
                "*", "term_id AS game_id", f"{MODEL_TERM} AS role", "0L AS floor"
            )
        )
        tiled = tiles.place(self._games if games is None else games, "floor")
        tiled = tiled.unionByName(models.select(*tiled.columns))
        return tiles.run(kernel, tiled, self._wording, self._measured["tiled_rows"])

    @cached_property
    def pairs(self) -> DataFrame:
        """The output of ``tiles.RANKED_PAIRS_KERNEL``, ranked across tiles."""
        pairs = self.run(tiles.RANKED_PAIRS_KERNEL)
        if not self._measured["split"]:
            return pairs
        ranked = rank_within_groups(
            materialize(pairs.drop("rank")),
            GAME_KEY,
            [F.desc("similarity"), F.asc("seed_id")],
        )
        return ranked.drop("group_size")

    def terms(self) -> DataFrame:
        """Return the output of ``tiles.SHARED_TERMS_KERNEL`` for each candidate's k nearest seeds across tiles."""
        return self.run(tiles.SHARED_TERMS_KERNEL).join(
            self.pairs.filter("rank <= k"), [*GAME_KEY, "seed_id"], "left_semi"
        )

    def sums(self) -> DataFrame:
        """Aggregate the output of ``tiles.NEIGHBOR_SUMS_KERNEL`` across tiles, for tastes with k > 0.

        Each tile sums the similarities above ``floor``, the candidate's k-th highest similarity. The remaining
        top-k neighbors all have a similarity equal to ``floor``.
        """
        games = self._with_floors() if self._measured["split"] else self._games
        partial_sums = materialize(self.run(tiles.NEIGHBOR_SUMS_KERNEL, games))
        totals_above_floor = partial_sums.groupBy(*GAME_KEY).agg(
            *named_exprs(above="sum(matched)", total="sum(total)")
        )
        neighbors = partial_sums.selectExpr(
            *GAME_KEY, "inline(arrays_zip(similarities, closest)) AS (similarity, id)"
        )
        nearest_ids = _collect_top_ids(
            neighbors.filter("similarity > 0"),
            GAME_KEY,
            "similarity DESC, id",
            "closest",
        )
        padding_ids = _collect_top_ids(
            self._seeds.withColumnRenamed("game_id", "id"), TASTE_KEY, "id", "lowest"
        )
        padded_ids_sql = (
            "array_remove(array_union(coalesce(closest, array()), lowest), game_id)"
        )
        return (
            lookup_join(self._candidates.filter("is_scored"), padding_ids, TASTE_KEY)
            .join(
                games.filter(IS_CANDIDATE).select(*GAME_KEY, "floor"), GAME_KEY, "left"
            )
            .join(totals_above_floor, GAME_KEY, "left")
            .join(nearest_ids, GAME_KEY, "left")
            .fillna(0, ["floor", "above", "total"])
            .selectExpr(
                *GAME_KEY,
                "k",
                "if(floor > 0, k, above) AS matched",
                "total + (k - above) * floor AS total",
                f"slice({padded_ids_sql}, 1, int(least(k, {MAX_LISTED_NEIGHBORS}))) AS closest",
            )
        )

    def _cut_into_blocks(self, games: DataFrame, models: DataFrame) -> None:
        count_aggs = tiles.block_count_aggregates(games)
        blocks, self._measured = materialize_with_metrics(
            games.groupBy(*TASTE_KEY).agg(
                *named_exprs(
                    **count_aggs, **{rule: f"max({rule})" for rule in RULE_COLUMNS}
                )
            ),
            tastes="count(*)",
            split="count_if(seed_blocks > 1)",
            tiled_rows="coalesce(sum(tiled_rows), 0)",
        )
        blocks = hint_by_size(blocks, self._measured["tastes"])
        self._games = materialize(
            fan_out(
                lookup_join(
                    games.drop(*count_aggs), blocks.drop(*RULE_COLUMNS), TASTE_KEY
                ),
                *GAME_KEY,
            )
        )
        self._models = materialize(
            lookup_join(models.drop(*count_aggs, *RULE_COLUMNS), blocks, TASTE_KEY)
        )

    def _with_floors(self) -> DataFrame:
        """Set ``floor`` to each candidate's k-th highest similarity, resolving two digits per histogram pass."""
        games = self._games
        for width in self._bin_widths:
            games = materialize(_raise_bounds(games, self._bounds(games, width)))
        return games

    def _bounds(self, games: DataFrame, width: int) -> DataFrame:
        """Compute lower bounds on each candidate's top-k similarities from bins of ``width`` above its floor.

        ``raised`` bounds the k-th highest similarity, and ``least_mean`` bounds the mean of the top k.
        """
        higher_count_sql = "sum(sum(n)) OVER (PARTITION BY user_id, strategy, game_id ORDER BY edge DESC) - sum(n)"
        mean_bound_sql = "try_divide(sum(edge * least(n, k - higher)), max(k))"
        return (
            self.run(
                Kernel(
                    partial(compute_similarity_histograms, step=width),
                    "k bigint, edge bigint, n bigint",
                ),
                games,
            )
            .repartition(*GAME_KEY)
            .groupBy(*GAME_KEY, "edge")
            .agg(*named_exprs(higher=higher_count_sql, k="max(k)", n="sum(n)"))
            .filter("higher < greatest(k, 1)")
            .groupBy(*GAME_KEY)
            .agg(
                *named_exprs(
                    raised="max(if(higher + n >= k, edge, NULL))",
                    least_mean=mean_bound_sql,
                )
            )
        )


def _raise_bounds(games: DataFrame, bounds: DataFrame) -> DataFrame:
    updated = games.join(bounds, GAME_KEY, "left").withColumn(
        "floor", F.expr("coalesce(raised, floor)")
    )
    return updated.select(*games.columns)


def _collect_top_ids(
    df: DataFrame, group_keys: Sequence[str], order: str, output_column: str
) -> DataFrame:
    """Collect each group's top ``MAX_LISTED_NEIGHBORS`` ids into an array, plus one extra in case of a self-match."""
    top_rows = top_n(df, group_keys, order, MAX_LISTED_NEIGHBORS + 1)
    return top_rows.groupBy(*group_keys).agg(
        *named_exprs(**{output_column: "sort_array(collect_list(struct(rank, id))).id"})
    )

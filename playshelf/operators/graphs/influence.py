"""PageRank of games, using a playtime-weighted random walk on the bipartite game-player graph.

The ranks solve ``(I - (1 - p) * P) x = p / num_games``, where ``p`` is ``TELEPORT_PROBABILITY`` and ``P`` is the
game-to-player-to-game transition matrix. The walk is reversible, so the system is symmetric when games are
weighted by their total minutes. It is therefore solved with the conjugate gradient method, in about a fifth of
the steps that power iteration would take. The Chronopoulos and Gear (1989) variant is used because its inner
products can be computed while each iteration's result is written.
"""

import math

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.predicates import PLAYED
from playshelf.operators.graphs import MAX_ITERATIONS
from playshelf.operators.graphs.blocks import NODE_KEY, BlockMatrix, BlockPartitioner
from playshelf.operators.skew import LookupTable
from playshelf.scratch import materialize, materialize_preserving_partitioning

# Probability that the walk jumps to a random game instead of following an edge.
TELEPORT_PROBABILITY = 0.15

# Convergence threshold for each game's residual, relative to its influence.
TOLERANCE = 1e-4


class _PlaytimeGraph:
    """Bipartite graph of players and played games, with each game's ``total`` minutes.

    The edges are cached twice, ``by_game`` and ``by_user``. Edges and per-game rows keep their partitioning, so an
    iteration shuffles only the values propagated along the edges.
    """

    def __init__(self, library: DataFrame):
        plays = library.filter(PLAYED).selectExpr(
            "user_id", "game_id", "double(playtime_forever) AS minutes"
        )
        self.blocks = BlockPartitioner(plays)
        node_sql = f"struct({', '.join(NODE_KEY)})"
        totals = plays.groupBy("user_id").agg(*named_exprs(total="sum(minutes)"))
        users = LookupTable(self.blocks.numbered(totals, "user_id"), ["user_id"])
        transitions = materialize(
            users.attach(plays).selectExpr(
                "game_id",
                "minutes",
                "minutes / total AS chance",
                f"{node_sql} AS player",
            )
        )
        diagonal_sql = (
            f"1 - {1 - TELEPORT_PROBABILITY}D * sum(minutes * chance) / sum(minutes)"
        )
        totals = transitions.groupBy("game_id").agg(
            *named_exprs(
                players="count(*)", total="sum(minutes)", diagonal=diagonal_sql
            )
        )
        self.games = LookupTable(self.blocks.numbered(totals, "game_id"), ["game_id"])
        edges = materialize(
            self.games.attach(transitions).selectExpr(
                f"{node_sql} AS game", "player", "minutes", "chance"
            )
        )
        self.by_game = BlockMatrix(edges, "game", "player", "minutes", self.blocks)
        self.by_user = BlockMatrix(edges, "player", "game", "chance", self.blocks)

    def multiply(self, state: DataFrame) -> DataFrame:
        """Multiply the system matrix by the ``probe`` column and add it as ``product``. Expects one row per game."""
        visits = self.by_game.times(
            state.selectExpr(*NODE_KEY, "probe / total AS value")
        )
        passthrough_aggs = {
            name: f"max({name})" for name in state.columns if name not in NODE_KEY
        }
        return (
            state.unionByName(self.by_user.times(visits), allowMissingColumns=True)
            .groupBy(*NODE_KEY)
            .agg(
                *named_exprs(
                    **passthrough_aggs,
                    product=f"max(probe) - {1 - TELEPORT_PROBABILITY}D * max(value)",
                )
            )
        )


def compute_influence(library: DataFrame) -> DataFrame:
    """Return each played game's number of ``players`` and its normalized PageRank as ``influence``."""
    graph = _PlaytimeGraph(library)
    with graph.by_game, graph.by_user:
        return _iterate_until_converged(graph)


def _iterate_until_converged(graph: _PlaytimeGraph) -> DataFrame:
    games = graph.blocks.gathered(graph.games.table)
    state = games.select(
        "*",
        *named_exprs(
            residual=f"{TELEPORT_PROBABILITY / max(graph.games.rows, 1)}D",
            influence="0D",
            direction="0D",
            effect="0D",
        ),
    )
    residual_norm_sq, step_size = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_preserving_partitioning(
            graph.multiply(state.selectExpr("*", "residual / diagonal AS probe")),
            size="sum(residual * probe / total)",
            curvature="sum(product * probe / total)",
            mass="coalesce(sum(influence), 1)",
            unsettled=f"count_if(abs(residual) > {TOLERANCE}D * influence)",
        )
        if not metrics["unsettled"]:
            return state.selectExpr(
                "game_id", "players", f"influence / {metrics['mass']}D AS influence"
            )

        beta = metrics["size"] / residual_norm_sq
        residual_norm_sq = metrics["size"]
        step_size = residual_norm_sq / (
            metrics["curvature"] - beta * residual_norm_sq / step_size
        )
        direction_sql = f"(probe + {beta}D * direction)"
        direction_product_sql = f"(product + {beta}D * effect)"
        state = state.selectExpr(
            *games.columns,
            f"residual - {step_size}D * {direction_product_sql} AS residual",
            f"influence + {step_size}D * {direction_sql} AS influence",
            f"{direction_sql} AS direction",
            f"{direction_product_sql} AS effect",
        )
    raise RuntimeError(f"Influence did not settle in {MAX_ITERATIONS} iterations")

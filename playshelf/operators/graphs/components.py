"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.operators.graphs import MAX_ITERATIONS
from playshelf.operators.skew import lookup_join, hint_by_size
from playshelf.scratch import materialize_with_metrics, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``. Edges must satisfy ``low < high``.

    Converges in few iterations even on long paths, and the edge count never grows.
    """
    for _ in range(MAX_ITERATIONS):
        edges = write_scratch(edges.distinct())
        adjacency = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbor)"
        )
        nodes, metrics = materialize_with_metrics(
            adjacency.groupBy("node").agg(
                *named_exprs(root="least(node, min(neighbor))", degree="count(*)")
            ),
            nodes="count(*)",
            unsettled="count_if(root < node AND degree > 1)",
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")

        roots = hint_by_size(nodes.selectExpr("node AS low", "root"), metrics["nodes"])
        large_star = lookup_join(edges, roots, ["low"]).selectExpr(
            "root AS low", "high"
        )
        min_neighbors = hint_by_size(
            large_star.groupBy("high").agg(*named_exprs(root="min(low)")),
            metrics["nodes"],
        )
        edges = lookup_join(large_star, min_neighbors, ["high"]).selectExpr(
            "root AS low", "if(low = root, high, low) AS high"
        )
    raise RuntimeError(f"Components did not settle in {MAX_ITERATIONS} iterations")

import numpy as np
import pytest

from playshelf.llm import exact_search
from playshelf.llm.exact_search import top_inner_products
from playshelf.llm.graph_search import NNDescentConfig, NeighbourGraph
from playshelf.llm.queries import (
    EXACT_NEIGHBOURS_SQL,
    IS_QUERY,
    approximate_neighbours,
    exact_neighbours,
)
from playshelf.llm.vectors import compute_recall
from tests.llm.support import run_sql
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (0, [1.0, 2.0]),
    (1, [3.0]),
    (2, [3.0]),
    (3, [-1.0, 0.5, 9.0]),
    (4, [0.0, -0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [float("nan"), 1.0]),
    (9, [float("-inf"), 1.0]),
    (None, [5.0, 5.0]),
]


def table(spark, vectors: np.ndarray, first_id: int = 0):
    element_type = "long" if vectors.dtype.kind == "i" else "double"
    return spark.createDataFrame(
        list(enumerate(vectors.tolist(), first_id)),
        f"vec_id long, embedding array<{element_type}>",
    )


def make_edge_case_df(spark):
    return spark.createDataFrame(
        EDGE_CASE_VECTORS, "vec_id long, embedding array<float>"
    ).selectExpr("*", "1 AS id", "2 AS vector")


def brute_force_neighbors(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def share_found(result, exact: list[tuple]) -> float:
    retrieved = {(row.query_id, row.vec_id) for row in result.collect()}
    return np.mean(
        [(query_id, vec_id) in retrieved for query_id, _, vec_id, _ in exact]
    )


@pytest.mark.parametrize("shape", ["ties", "lengths"])
def test_exact_search_matches_brute_force_across_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (900, 6))
    if shape == "lengths":
        vectors = (
            rng.normal(size=(900, 6))
            * [9, 5, 3, 1, 1, 1]
            * rng.lognormal(3, 1.5, (900, 1))
        ).astype(int)
    vectors[::3], vectors[20] = vectors[1], 0
    items = table(spark, vectors)

    assert collect_sorted(
        top_inner_products(items.filter(IS_QUERY), items, 7, block_cells=300)
    ) == brute_force_neighbors(vectors, 7)


def test_svd_rotation_gives_tight_upper_bounds_on_inner_products():
    vectors = np.random.default_rng(0).normal(size=(300, 16)) * 0.6 ** np.arange(16)
    bounding_vectors = exact_search.SvdRotation(
        np.linalg.svd(vectors)[2].T, head=4
    ).bounding(vectors)
    slack = bounding_vectors @ bounding_vectors.T - vectors @ vectors.T

    assert slack.min() >= 0 and slack.mean() < 0.05


def test_exact_search_on_edge_case_and_empty_tables(spark):
    items = make_edge_case_df(spark)
    result = top_inner_products(items.filter("vec_id IN (0, 6, 8)"), items)

    assert collect_sorted(result) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, 0.0),
        (0, 4, 4, 0.0),
        (0, 5, 5, 0.0),
    ]
    assert (
        top_inner_products(items, items.limit(0)).isEmpty()
        and top_inner_products(items.limit(0), items).isEmpty()
    )


def test_exact_search_matches_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"

    assert_same_rows(
        exact_neighbours(spark, str(data_dir)),
        run_sql(data_dir, "embeddings", EXACT_NEIGHBOURS_SQL),
    )


def test_graph_search_has_high_recall_for_indexed_and_unseen_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.7, 1.3, (3000, 1))
    vectors[::3] = vectors[1]
    vectors[2:900:3] = vectors[4] + rng.normal(0, 0.01, (300, 24))
    items = table(spark, vectors)
    indexed = items.filter(IS_QUERY)
    unseen = table(spark, rng.normal(size=(50, 24)), first_id=10**12)
    result = NeighbourGraph(items).search(indexed.union(unseen), k=10, beam=40).cache()
    exact = top_inner_products(indexed.union(unseen), items, 10)

    assert (
        compute_recall(result, exact.filter("query_id < 3000")) > 0.95
        and compute_recall(result, exact.filter("query_id > 3000")) > 0.95
    )
    rows = result.filter("query_id < 3000").collect()
    assert len(rows) == 1500 and all(row.query_id != row.vec_id for row in rows)
    assert [row.score for row in rows] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in rows], 1e-12
    )


def test_graph_search_widens_beam_when_recall_is_low(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 32))
    items = table(spark, vectors)
    graph = NeighbourGraph(items, NNDescentConfig(degree=12, iterations=1))
    retrieved = {
        (row.query_id, row.vec_id)
        for row in graph.search(items.filter("vec_id < 500"), k=5, beam=20).collect()
    }

    scores = vectors[:500] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query_id, vec_id)
        for query_id, top_ids in enumerate(np.argsort(-scores)[:, :5].tolist())
        for vec_id in top_ids
    }
    assert len(retrieved) == len(exact) and len(retrieved & exact) / len(exact) > 0.92
    initial_recall, *_, final_recall = graph.recalls.values()
    assert initial_recall < 0.9 and final_recall == pytest.approx(
        len(retrieved & exact) / len(exact), abs=0.02
    )


def test_graph_search_distinguishes_near_duplicates_in_first_pass(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64)) / 8
    vectors[rng.permutation(3000)[:1200]] = vectors[0] + rng.normal(0, 2e-6, (1200, 64))
    items = table(spark, vectors)
    graph = NeighbourGraph(items)

    assert (
        share_found(
            graph.search(items.filter(IS_QUERY)), brute_force_neighbors(vectors, 20)
        )
        > 0.95
    )
    assert len(graph.recalls) == 1


def test_vectors_with_same_quantized_code_are_reranked_at_full_precision(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=8) + rng.normal(0, 1e-10, (60, 8))
    items = table(spark, vectors)

    assert (
        share_found(
            NeighbourGraph(items).search(items.filter(IS_QUERY), k=3),
            brute_force_neighbors(vectors, 3),
        )
        == 1
    )


def test_graph_search_schema_and_recall_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    items = spark.read.parquet(str(data_dir / "embeddings.parquet"))
    result = approximate_neighbours(spark, str(data_dir))

    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(result, top_inner_products(items.filter(IS_QUERY), items, 20))
        > 0.95
    )


def test_graph_search_finds_disconnected_neighbours_via_additional_entry_points(spark):
    vectors = np.random.default_rng(0).integers(-99, 99, (30, 6))
    items = table(spark, vectors)
    graph = NeighbourGraph(items, NNDescentConfig(iterations=0))
    graph.links = graph.codes.selectExpr(
        "node AS other", "array(node) AS ids", "code AS codes"
    )

    assert collect_sorted(
        graph.search(items.filter(IS_QUERY), k=3)
    ) == brute_force_neighbors(vectors, 3)


def test_graph_search_on_edge_case_and_empty_tables(spark, any_limits):
    items = make_edge_case_df(spark)
    result = NeighbourGraph(items).search(items.filter("vec_id IN (0, 4, 6, 8)"))

    assert collect_sorted(result) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, 0.0)]
    assert NeighbourGraph(items.limit(0)).search(items).isEmpty()


def test_cell_initialization_reaches_high_recall_in_one_iteration(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 64))
    vectors[:600] = vectors[0] + rng.normal(0, 0.1, (600, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = NeighbourGraph(
        table(spark, vectors), NNDescentConfig(iterations=1, cell_size=256)
    )

    adjacency = dict(
        graph.links.filter("other % 20 = 0").select("other", "ids").collect()
    )
    assert (
        np.mean(
            [
                vec_id in adjacency[query_id]
                for query_id, _, vec_id, _ in brute_force_neighbors(vectors, 20)
            ]
        )
        > 0.95
    )

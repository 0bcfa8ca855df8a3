"""Tests for the graph algorithms, checked against dense linear algebra reference results."""

import random

import numpy as np
import pytest

from playshelf import settings
from playshelf.operators.graphs import propagation
from playshelf.operators.graphs.blocks import BlockMatrix, BlockPartitioner
from playshelf.operators.graphs.components import connected_components
from playshelf.operators.graphs.influence import compute_influence
from playshelf.operators.recommend import recommend_by_game_weight
from playshelf.plans.community import recommend_by_influence
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_df,
    make_holding,
    write_input_tables,
    get_shuffle_rows_written,
)


@pytest.fixture(scope="module")
def minutes():
    """User-game playtime matrix with a hub game, a hub user, a nearly absorbing pair and an isolated component."""
    rng = np.random.default_rng(8)
    matrix = (rng.random((60, 40)) < 0.06) * rng.integers(1, 3000, (60, 40))
    matrix[:, 0], matrix[0, :] = rng.integers(1, 500, 60), 7
    matrix[:, 38], matrix[1, 38] = 0, 5_000_000
    matrix[59, :], matrix[:, 39], matrix[59, 39] = 0, 0, 3
    return matrix


@pytest.fixture
def library(spark, minutes):
    rows = [
        make_holding(user, game, int(value))
        for (user, game), value in np.ndenumerate(minutes)
        if value
    ]
    return make_df(
        spark, "owned_games", rows + [make_holding(1, 77, 0), make_holding(2, 77, -4)]
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(9).sample(range(300), 300)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        [1000 + leaf, 2000] for leaf in range(50)
    ] * 2

    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "low bigint, high bigint")),
        [(node, 0) for node in range(300)]
        + [(node, 1000) for node in (*range(1000, 1050), 2000)],
    )


def test_influence_matches_exact_pagerank_and_ranks_libraries(library, minutes):
    transition_matrix = (minutes / minutes.sum(axis=1, keepdims=True)).T @ (
        minutes / minutes.sum(axis=0)
    )
    num_games = len(transition_matrix)
    expected = np.linalg.solve(
        np.eye(num_games) - 0.85 * transition_matrix,
        np.full(num_games, 0.15 / num_games),
    )

    expected_rows = zip(
        range(num_games), np.count_nonzero(minutes, axis=0).tolist(), expected.tolist()
    )
    influence_df = compute_influence(library)
    assert_same_rows(influence_df, expected_rows, tolerance=2e-4)

    expected_ranking = sorted(
        np.flatnonzero(minutes[2]).tolist(), key=lambda game: -expected[game]
    ) + [77]
    recommendations_df = recommend_by_game_weight(
        library, influence_df.selectExpr("game_id", "influence AS score")
    )
    assert_same_rows(
        recommendations_df.filter("user_id = 2").select("rank", "game_id"),
        enumerate(expected_ranking, 1),
    )


def test_genre_propagation_matches_reference_after_ten_iterations(
    spark, library, minutes, monkeypatch
):
    monkeypatch.setattr(propagation, "GENRES_PER_ROW", 2)
    genre_names = ["action", "rpg", "sport"]
    raw_genres = ["Action", "RPG, action,, rpg", "", " , ", "Sport"]
    catalog = [
        make_game_details(game, genre=raw_genres[game % 5]) for game in range(1, 30)
    ]
    game_shares = np.zeros((40, 3))
    for row in catalog:
        game_shares[row["game_id"]] = [
            name in row["genre"].lower() for name in genre_names
        ]
    unlabeled = game_shares.sum(axis=1) == 0
    adjacency = minutes > 0
    game_shares[~unlabeled] /= game_shares[~unlabeled].sum(axis=1, keepdims=True)
    for _ in range(10):
        user_shares = adjacency @ game_shares / adjacency.sum(axis=1, keepdims=True)
        game_shares[unlabeled] = (
            adjacency.T @ user_shares / adjacency.sum(axis=0)[:, None]
        )[unlabeled]

    assert_same_rows(
        propagation.propagate_genre_labels(
            library, make_df(spark, "game_details", catalog * 2)
        ),
        [
            (game, genre_names[n], float(share))
            for (game, n), share in np.ndenumerate(game_shares)
            if unlabeled[game] and share
        ],
    )


def test_propagation_skips_broadcast_when_limit_does_not_cover_all_iterations(
    spark, library, plans
):
    catalog_df = make_df(
        spark,
        "game_details",
        [make_game_details(game, genre="Action") for game in range(20)],
    )
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "10000"}):
        propagation.propagate_genre_labels(library, catalog_df, iterations=3)

    assert "Broadcast" not in plans().rpartition("== Physical Plan ==")[2]


def test_large_graph_edges_are_cached_then_unpersisted(spark, library, plans):
    expected_df = compute_influence(library)
    spark.catalog.clearCache()
    with temporary_conf(
        spark, {settings.BROADCAST_BYTES.key: "0", settings.GROUP_ROWS.key: "10"}
    ):
        actual_df = compute_influence(library)

    assert "InMemoryTableScan" in plans().rpartition("== Physical Plan ==")[2]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_influence_recommendations_are_unchanged_with_cached_edges(
    spark, plans, tmp_path
):
    holdings = [
        make_holding(user, game, playtime_forever=1 + user * game)
        for user in range(4)
        for game in range(user + 1)
    ]
    data_dir = write_input_tables(tmp_path, owned_games=holdings)
    expected = recommend_by_influence(spark, data_dir).collect()
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "0"}):
        actual = recommend_by_influence(spark, data_dir).collect()

    assert "InMemoryTableScan" in plans().rpartition("== Physical Plan ==")[2]
    assert len(actual) == len(holdings)
    assert_same_rows(actual, expected)


def test_influence_iteration_shuffles_fewer_rows_than_games(
    spark, library, minutes, monkeypatch
):
    df_class, checkpointed_dfs = type(library), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "0"}):
        compute_influence(library)

    assert 0 < get_shuffle_rows_written(checkpointed_dfs[-1]) < minutes.shape[1]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_block_matrix_splits_hub_edges_across_partitions(spark):
    edges = [(0, target) for target in range(800)] + [
        (source, source % 7) for source in range(1, 201)
    ]
    edges_df = spark.createDataFrame(edges, "one int, other int")
    with temporary_conf(spark, {settings.BLOCK_LINKS.key: "100"}):
        partitioner = BlockPartitioner(edges_df)
        nodes_df = partitioner.numbered(spark.range(800), "id")
        for endpoint in edges_df.columns:
            edges_df = edges_df.join(
                nodes_df.selectExpr(
                    f"id AS {endpoint}", f"struct(block, slot) AS {endpoint}_node"
                ),
                endpoint,
            )
        with BlockMatrix(
            edges_df, "one_node", "other_node", "2D", partitioner
        ) as matrix:
            max_partition_size = max(matrix.links.rdd.glom().map(len).collect())
            sums = (
                matrix.times(nodes_df.selectExpr("*", "id + 1D AS value"))
                .join(nodes_df, ["block", "slot"])
                .collect()
            )

    expected = np.bincount(
        [target for _, target in edges], [2.0 * (source + 1) for source, _ in edges]
    )
    assert_same_rows(
        [(row.id, row.value) for row in sums], enumerate(expected.tolist())
    )
    assert max_partition_size < 300

"""Tests for the ML models: accuracy on held-out data and output invariants."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from playshelf.expected import load_expected_sql
from playshelf.learning import clustering, completion, preferences
from playshelf.plans import models
from playshelf.sources.store import Store
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_df,
    make_holding,
    write_input_tables,
    rows_of,
    run_sql,
)

THEMES = ("space", "farm", "race", "crime")
GAMES, USERS = 400, 240


def get_theme(number: int) -> str:
    return THEMES[number % len(THEMES)]


@pytest.fixture(scope="module")
def world():
    """Synthetic games and users, each biased toward one theme. Completion probability increases with playtime."""
    rng = random.Random(12)
    catalog = []
    for game_id in range(GAMES):
        words = [f"{get_theme(game_id)}{rng.randrange(30)}" for _ in range(25)]
        words += [f"any{rng.randrange(200)}" for _ in range(10)]
        genre = (
            f"{get_theme(game_id).title()}, Tag{game_id % 7}" if game_id % 11 else ""
        )
        catalog.append(
            make_game_details(game_id, " ".join(rng.sample(words, len(words))), genre)
        )
    catalog += [
        make_game_details(GAMES, catalog[1]["detailed_description"]),
        make_game_details(GAMES + 1, "<img>"),
        catalog[2],
    ]
    library = []
    for user in range(USERS):
        for game in {
            *rng.sample(range(user % 4, 160, 4), 14),
            *rng.sample(range(GAMES + 5), 2),
        }:
            minutes = int(rng.lognormvariate(5, 1.5)) * (rng.random() < 0.9)
            library.append(
                make_holding(
                    user,
                    game,
                    minutes,
                    completed=int(rng.random() < minutes / (minutes + 200)),
                )
            )
    return {"game_details": catalog, "owned_games": library}


@pytest.fixture
def store(spark, world, tmp_path):
    return Store(
        spark, write_input_tables(tmp_path / "in", **world), str(tmp_path / "out")
    )


def run(job, store, **options) -> pd.DataFrame:
    return (
        job(store.spark, store.data_dir, store.store_dir, **options)
        .toArrow()
        .to_pandas()
    )


def nearest_centroid_fraction(vectors: pd.DataFrame, clusters: pd.Series) -> float:
    """Return the fraction of vectors assigned to their nearest centroid, allowing ties."""
    centroids = vectors.groupby(clusters).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(vectors)), centroids.index.get_indexer(clusters[vectors.index])
    ]
    return np.mean(assigned_distances <= distances.min(axis=1) + 1e-9)


def test_preference_model_recommends_held_out_plays(store, world):
    plays = {
        (row["user_id"], row["game_id"])
        for row in world["owned_games"]
        if row["playtime_forever"] > 0
    }
    held_out = {play for play in plays if sum(play) % 7 == 0}
    owned = {(row["user_id"], row["game_id"]) for row in world["owned_games"]}

    recommendations = run(models.learn_play_preferences, store)

    recommended_pairs = list(zip(recommendations.user_id, recommendations.game_id))
    random_baseline_hits = (
        len(held_out) * 10 / len({game for _, game in plays - held_out})
    )
    assert len(set(recommended_pairs)) == 10 * USERS and not set(recommended_pairs) & (
        plays - held_out
    )
    assert list(recommendations.owned) == [pair in owned for pair in recommended_pairs]
    assert len(set(recommended_pairs) & held_out) >= 5 * random_baseline_hits
    assert rows_of(store.read("preference_quality")) == [
        (len(held_out), len(set(recommended_pairs) & held_out))
    ]


def test_top_n_recommendations_match_brute_force_dot_products(spark, any_limits):
    rng = np.random.default_rng(3)
    user_factors = rng.integers(-4, 5, (15, 3)).astype(float)
    game_factors = rng.integers(-4, 5, (400, 3)) * 0.5 ** rng.integers(0, 7, (400, 1))
    played = rng.random((15, 400)) < 0.2
    played[0], played[1, :398], user_factors[2] = True, True, 0

    actual_df = preferences.recommend_top_n(
        spark.createDataFrame(
            enumerate(user_factors.tolist()), "user_id bigint, factors array<float>"
        ),
        spark.createDataFrame(
            enumerate(game_factors.tolist()), "game_id bigint, factors array<float>"
        ),
        spark.createDataFrame(
            np.argwhere(played).tolist(), "user_id bigint, game_id bigint"
        ),
        n=3,
    )

    expected = []
    for user, scores in enumerate((user_factors @ game_factors.T).tolist()):
        top_games = sorted(
            np.flatnonzero(~played[user]).tolist(),
            key=lambda game: (-scores[game], game),
        )[:3]
        expected += [
            (user, rank, game, scores[game]) for rank, game in enumerate(top_games, 1)
        ]
    assert_same_rows(actual_df, expected)


def test_completion_model_meets_auc_threshold_on_held_out_examples(store):
    predictions = run(models.learn_completion_odds, store)

    test_set = predictions[predictions.held_out]
    positive_scores, negative_scores = (
        test_set.probability[test_set.completed == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean(positive_scores[:, None] > negative_scores)
    assert predictions.probability.between(0, 1).all()
    assert (
        auc > 0.72
        and abs(test_set.probability.mean() - test_set.completed.mean()) < 0.06
    )
    assert store.read("completion_quality").first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    assert PipelineModel.load(store.model_path("completion_model"))


def test_held_out_labels_do_not_leak_into_features(spark, world):
    completed_rows = [make_holding(user, 999, completed=1) for user in range(USERS)]
    flipped_rows = [
        {
            **row,
            "completed": row["completed"]
            ^ ((row["user_id"] + row["game_id"]) % 7 == 0),
        }
        for row in world["owned_games"]
    ]
    catalog_df = make_df(spark, "game_details", world["game_details"])
    original_df, flipped_df = (
        completion.build_training_examples(
            make_df(spark, "owned_games", library + completed_rows), catalog_df
        ).drop("completed")
        for library in (world["owned_games"], flipped_rows)
    )

    assert_same_rows(original_df, flipped_df)


def test_user_whose_only_completion_is_held_out_does_not_affect_training(spark, world):
    catalog_df = make_df(spark, "game_details", world["game_details"])
    new_user_id = 7 * USERS

    def fit_and_predict(label: int):
        rows = [
            make_holding(new_user_id, 7, 50, completed=label),
            *(make_holding(new_user_id, game, 900) for game in range(1, 7)),
        ]
        examples_df = completion.build_training_examples(
            make_df(spark, "owned_games", world["owned_games"] + rows), catalog_df
        )
        return completion.predict(completion.fit(examples_df), examples_df).where(
            f"user_id != {new_user_id}"
        )

    assert_same_rows(fit_and_predict(0), fit_and_predict(1), tolerance=1e-6)


def test_genres_are_predicted_for_held_out_and_unlabeled_games(store):
    predictions = run(models.learn_genres, store).set_index("game_id")

    unseen = predictions[
        (predictions.held_out | predictions.label.isna()) & (predictions.index < GAMES)
    ]
    assert sorted(predictions.index) == list(range(GAMES + 1))
    assert np.mean(unseen.predicted == unseen.index.map(get_theme)) > 0.95
    assert predictions.predicted[GAMES] == predictions.predicted[1]
    assert store.read("genre_quality").first().accuracy > 0.95


def test_game_clusters_converge_and_saved_centroids_reproduce_assignments(store):
    assignments = run(models.cluster_games, store).set_index("game_id")

    weights = run_sql(store.data_dir, load_expected_sql("catalog_weights")).to_pandas()
    vectors = weights.pivot(index="game_id", columns="term", values="weight").fillna(0)
    clusters = assignments.reset_index().groupby("cluster_id")
    assert (
        sorted(assignments.index) == sorted(vectors.index) and 15 <= len(clusters) <= 20
    )
    assert (clusters.game_id.min() == clusters.size().index).all() and (
        clusters.cluster_size.max() == clusters.size()
    ).all()
    assert assignments.cluster_id[GAMES] == assignments.cluster_id[1]
    assert nearest_centroid_fraction(vectors, assignments.cluster_id) >= 0.93
    predicted_clusters = dict(
        rows_of(
            clustering.assign_clusters(
                models.build_description_vectors(store), store.read("shelf_centers")
            )
        )
    )
    assert (
        np.mean(assignments.index.map(predicted_clusters) == assignments.cluster_id)
        >= 0.93
    )


def test_clusters_converge_despite_hash_collisions(spark):
    points = np.random.default_rng(2).random((60, 5))
    rows = [
        (point_id, f"f{feature}", float(weight))
        for (point_id, feature), weight in np.ndenumerate(points)
    ]
    vectors_df = spark.createDataFrame(rows, "id bigint, feature string, weight double")

    assignments_df, _ = clustering.cluster(
        vectors_df, 3, hashed_size=1, settled_share=0.95
    )

    assert (
        nearest_centroid_fraction(
            pd.DataFrame(points),
            pd.Series(dict(rows_of(assignments_df, "id", "cluster_id"))),
        )
        >= 0.95
    )


def test_player_segments_converge(store):
    segments = run(models.segment_players, store).set_index("user_id")

    profiles = run_sql(
        store.data_dir, load_expected_sql("genre_taste_profile")
    ).to_pandas()
    played = profiles[(profiles.minutes > 0) & (profiles.genre != "(none)")]
    minutes = played.pivot(index="user_id", columns="genre", values="minutes").fillna(0)
    assert segments.top_genre.to_dict() == minutes.idxmax(axis=1).to_dict()
    assert 5 <= segments.segment_id.nunique() <= 8
    assert (
        nearest_centroid_fraction(
            minutes.div(minutes.sum(axis=1), axis=0), segments.segment_id
        )
        >= 0.97
    )


def test_topics_separate_themes_and_user_distributions_average_owned_games(
    store, world
):
    topic_shares = run(models.description_topics, store, topic_count=10)

    game_topics, user_topics = (
        topic_shares[topic_shares.subject == subject].pivot(
            index="id", columns="topic", values="share"
        )
        for subject in ("game", "user")
    )
    theme_counts_by_topic = defaultdict(Counter)
    for game_id, topic in game_topics.idxmax(axis=1).drop(GAMES).items():
        theme_counts_by_topic[topic][get_theme(game_id)] += 1
    first_user_games = [
        row["game_id"] for row in world["owned_games"] if row["user_id"] == 0
    ]
    assert (
        np.allclose(game_topics.sum(axis=1), 1)
        and len(game_topics) == GAMES + 1
        and len(user_topics) == USERS
    )
    assert (
        sum(max(counts.values()) for counts in theme_counts_by_topic.values())
        > 0.9 * GAMES
    )
    assert np.allclose(user_topics.loc[0], game_topics.reindex(first_user_games).mean())


@pytest.mark.parametrize(("games", "blocks"), [(20, 8), (56, 12)])
def test_lda_partition_count_scales_with_catalog_size(
    spark, monkeypatch, games, blocks
):
    fit_calls = []
    original_fit = models.topics.LDA.fit

    def record_fit(lda, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(lda, df)

    monkeypatch.setattr(models.topics, "BLOCK_GAMES", 5)
    monkeypatch.setattr(models.topics.LDA, "fit", record_fit)
    documents_df = spark.range(games).selectExpr(
        "id AS game_id", "array('space', string(id)) AS tokens"
    )

    models.topics.fit(documents_df, topics=2, passes=1)

    assert fit_calls == [(blocks, games)]


def test_word_vectors_match_similar_games_without_shared_words(spark, world, tmp_path):
    descriptions = {
        900: "space1 space2 space3",
        901: "farm4 farm5 farm6",
        902: "space4 space5 space6",
        903: "race1 race2",
    }
    catalog = world["game_details"] + [
        make_game_details(game_id, text) for game_id, text in descriptions.items()
    ]
    library = [
        make_holding(1, game_id, completed=int(game_id == 900))
        for game_id in (*descriptions, GAMES + 1, 999)
    ]

    recommendations_df = models.recommend_by_word_vectors(
        spark, write_input_tables(tmp_path, game_details=catalog, owned_games=library)
    )

    (_, top_game, top_score), *other_rows = rows_of(
        recommendations_df, "rank", "game_id", "score"
    )
    assert top_game == 902 and len(other_rows) == 2
    assert all(score < top_score - 0.3 for *_, score in other_rows)


def test_rare_words_are_kept_in_vocabulary(spark, world, tmp_path):
    rare_word_games = [
        make_game_details(1000 + i, " ".join(f"rare{i}x{word}" for word in range(50)))
        for i in range(100)
    ]
    catalog = [
        *world["game_details"],
        *rare_word_games,
        make_game_details(2000, rare_word_games[0]["detailed_description"]),
    ]
    library = [
        make_holding(1, game_id, completed=int(game_id == 2000))
        for game_id in (1000, 1001, 2000, 5)
    ]
    data_dir = write_input_tables(
        tmp_path, game_details=catalog, owned_games=[*library, make_holding(2, 1099)]
    )

    subjects_with_topics = set(
        rows_of(models.description_topics(spark, data_dir), "subject", "id")
    )
    assert subjects_with_topics >= {
        *(("game", row["game_id"]) for row in rare_word_games),
        ("user", 1),
        ("user", 2),
    }
    top_row, *other_rows = rows_of(
        models.recommend_by_word_vectors(spark, data_dir), "rank", "game_id", "score"
    )
    assert top_row == (1, 1000, 1.0) and len(other_rows) == 2


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (models.learn_play_preferences, ("user_id", "game_id", "score")),
        (models.recommend_by_word_vectors, ("user_id", "game_id", "score")),
        (models.description_topics, ("subject", "id", "topic", "share")),
    ],
)
def test_results_do_not_depend_on_shuffle_partition_count(spark, store, job, columns):
    results = []
    for num_partitions in "14":
        with temporary_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(rows_of(job(spark, store.data_dir), *columns))

    assert_same_rows(*results, tolerance=1e-3)

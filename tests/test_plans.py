"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from playshelf import settings
from playshelf.jobs import JOBS
from playshelf.scratch import materialize_with_metrics
from tests.support import temporary_conf


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(job: str) -> str:
        JOBS[job](spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_flag_filters_are_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of("recommend_by_release_date")

    assert re.search(
        r"PushedFilters: .*EqualTo\(completed,0\).*EqualTo\(selected,0\)", plan
    )
    assert "ReadSchema: struct<game_id:bigint,released:string>" in plan
    assert "icon_url" not in plan


@pytest.mark.parametrize(
    "job",
    ["ingest_owned_games", "ingest_player_counts", "playtime_gains", "changed_cells"],
)
@pytest.mark.usefixtures("plans")
def test_response_body_is_parsed_once_in_jvm(plan_of, job):
    plan = plan_of(job)

    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Arrow" not in plan


def get_shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_scoring_does_not_shuffle_terms_for_small_catalog(plan_of):
    shuffled_columns = get_shuffled_columns(plan_of("recommend_by_completed"))

    assert len(shuffled_columns) == 2
    assert not any(
        columns & {"text", "tokens", "words"} for columns in shuffled_columns
    )


def test_large_catalog_shuffles_word_ids_per_pack_instead_of_text(spark, plan_of):
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "0"}):
        shuffled_columns = get_shuffled_columns(plan_of("recommend_by_completed"))

    assert not any(columns & {"text", "tokens"} for columns in shuffled_columns)
    assert [columns for columns in shuffled_columns if "words" in columns] == [
        {"_table_game_id", "words"},
        {"pack", "game_id", "is_term", "place", "words"},
    ]


def test_word_cloud_shuffles_seeds_once(plan_of):
    assert len(re.findall(r"\) Exchange\n", plan_of("taste_word_cloud"))) == 1


def test_metrics_count_each_row_once(spark):
    _, metrics = materialize_with_metrics(
        spark.range(0, 10, 1, 3), rows="count(*)", third="sum(id) / 135"
    )

    assert metrics == {"rows": 10, "third": 1 / 3}

"""Tests for the skew-handling operators that prevent hot keys from overloading a single task."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playshelf.operators import skew
from tests.support import assert_same_rows, temporary_conf


@pytest.fixture(scope="module")
def values():
    """Generate (key, id, value) rows, with about half on one hot key and many duplicate values."""
    rng = random.Random(1)
    return [
        (max(rng.randint(-12, 12), 0), row_id, rng.randint(-2, 6))
        for row_id in range(90)
    ]


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(values, "key bigint, id bigint, value bigint")


def group_values(values):
    groups = defaultdict(list)
    for row in values:
        groups[row[0]].append(row)
    return groups


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_within_groups_returns_ranks_and_group_sizes(rows, values, any_limits):
    expected = [
        (*row, rank, len(group))
        for group in group_values(values).values()
        for rank, row in enumerate(sorted(group, key=lambda row: (-row[2], row[1])), 1)
    ]

    assert_same_rows(
        skew.rank_within_groups(rows, ["key"], [F.desc("value"), F.asc("id")]), expected
    )


def test_computes_exact_median_per_key(rows, values):
    expected = [
        (key, float(statistics.median(row[2] for row in group)))
        for key, group in group_values(values).items()
    ]

    assert_same_rows(skew.exact_median(rows, "key", "value"), expected)


def test_counts_co_occurrences(rows, values, any_limits):
    groups = [
        sorted({row[2] for row in group}) for group in group_values(values).values()
    ]
    expected = Counter(pair for items in groups for pair in combinations(items, 2))

    assert_same_rows(
        skew.count_co_occurrences(
            rows.select("key", "value").distinct(), "key", "value"
        ),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "xxhash64(id) AS value"
    )
    with temporary_conf(spark, small_partition_conf):
        joined_df = skew.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )

        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(skew.top_n(rows, ["key"], "value DESC, id", 3))

    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")

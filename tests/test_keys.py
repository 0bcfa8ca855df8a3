"""Tests for the key lookup strategies: predicate pushdown, broadcast semi-join and Bloom filter."""

import re

import pytest

from playshelf import settings
from playshelf.operators.keys import BloomFilter, KeySet
from playshelf.sources.store import Store
from playshelf.streaming.runner import Stream
from tests.support import temporary_conf, write_input_tables, make_response, rows_of

LOOKUP_STRATEGY_CONFS = {
    "filter": {},
    "broadcast": {settings.MAX_PUSHDOWN_IDS.key: "-1"},
    "bloom": {settings.MAX_PUSHDOWN_IDS.key: "-1", settings.BROADCAST_BYTES.key: "-1"},
}


@pytest.mark.parametrize("way", LOOKUP_STRATEGY_CONFS)
@pytest.mark.parametrize("wanted", [[], [None, 3, 3, 999, -(2**63), 2**63 - 1]])
def test_all_lookup_strategies_return_same_rows(spark, way, wanted):
    ids = [None, -(2**63), 2**63 - 1, 3, *range(50)]
    df = spark.createDataFrame(list(enumerate(ids)), "row int, id bigint")

    with temporary_conf(spark, LOOKUP_STRATEGY_CONFS[way]):
        actual_df = KeySet(
            spark.createDataFrame([(id,) for id in wanted], "id bigint"), "id"
        ).narrow(df)

    assert rows_of(actual_df) == [
        (row, id) for row, id in enumerate(ids) if id is not None and id in wanted
    ]


@pytest.mark.parametrize(
    "keys_type, rows_type", [("int", "bigint"), ("string", "string")]
)
def test_key_set_supports_narrower_integer_and_string_keys(spark, keys_type, rows_type):
    with temporary_conf(spark, LOOKUP_STRATEGY_CONFS["bloom"]):
        keys = KeySet(spark.range(3).selectExpr(f"CAST(id AS {keys_type}) AS id"), "id")

    df = spark.createDataFrame([(2,), (2**32 + 1,)], "id bigint").selectExpr(
        f"CAST(id AS {rows_type}) AS id"
    )
    assert [int(id) for id, in rows_of(keys.narrow(df))] == [2]


@pytest.mark.parametrize("filter_bytes, most_others", [(2**20, 0.01), (10_000, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, filter_bytes, most_others
):
    with temporary_conf(spark, {settings.BLOOM_FILTER_BYTES.key: str(filter_bytes)}):
        filtered_df = BloomFilter(spark.range(0, 200_000, 10), "id", 20_000).sieve(
            spark.range(200_000)
        )

    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert (
        true_positives == 20_000
        and most_others / 10 < false_positives / 180_000 < most_others
    )


@pytest.mark.parametrize("way", LOOKUP_STRATEGY_CONFS)
def test_all_lookup_strategies_filter_stream_before_first_shuffle(
    spark, tmp_path, capsys, way
):
    responses = [make_response(i, i % 50, "{}") for i in range(100)]
    store = Store(spark, write_input_tables(tmp_path, details_responses=responses))
    output_rows = []

    def collect_batch(batch_df):
        output_rows.extend(rows_of(batch_df, "response_id"))
        spark.streams.active[0].explain()

    with temporary_conf(spark, LOOKUP_STRATEGY_CONFS[way]):
        filtered_df = store.stream(
            "details_responses",
            only=KeySet(spark.range(7, 99, 40).toDF("game_id"), "game_id"),
        )
        Stream(store, "pages").run(filtered_df, collect_batch, "append")

    assert output_rows == [(7,), (47,), (57,), (97,)]
    plan = capsys.readouterr().out
    below_first_shuffle = re.split(
        r"Exchange (?:hash|RoundRobin)", plan[: plan.index("FileScan")]
    )[-1]
    assert {"filter": "IN (7,47,87)", "broadcast": "LeftSemi", "bloom": "_page"}[
        way
    ] in below_first_shuffle

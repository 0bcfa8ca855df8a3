"""Check that repeated joins on the same rows match a plain lookup join while shuffling less data."""

import pytest

from playshelf import settings
from playshelf.operators.repeated_joins import HotKeyJoin, StandingRows
from playshelf.operators.skew import lookup_join
from playshelf.plans.models import recommend_by_word_vectors
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_game_details,
    make_holding,
    write_input_tables,
    rows_of,
    count_shuffled_rows,
)


@pytest.fixture
def sides(spark):
    """Return a DataFrame with 90% of its rows on one key, and a lookup table. Both have null and unmatched keys."""
    skewed_df = spark.range(2000).selectExpr(
        "id", "nullif(if(id % 10 > 0, 0, id % 70), 10) AS key"
    )
    return skewed_df, spark.range(50).selectExpr("nullif(id, 1) AS key", "id AS value")


def test_prepartitioned_rows_are_not_reshuffled(spark, sides):
    skewed_df, lookup_df = sides
    with temporary_conf(spark, {settings.GROUP_ROWS.key: "100"}), StandingRows(
        skewed_df, "key"
    ) as prepartitioned:
        assert_same_rows(
            prepartitioned.join(lookup_df, is_small=False),
            lookup_join(skewed_df, lookup_df, ["key"]),
        )
        assert (
            50
            < count_shuffled_rows(prepartitioned.join(lookup_df, is_small=False))
            < 100
        )


@pytest.mark.parametrize(("room", "most"), [("0", 2050), ("200", 250), ("100000", 0)])
def test_hot_key_join_shuffles_only_rows_with_rare_keys(spark, sides, room, most):
    skewed_df, lookup_df = sides
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: room}):
        joined_df = HotKeyJoin(skewed_df, "key", 100).join(lookup_df)

    assert count_shuffled_rows(joined_df) <= most
    assert_same_rows(joined_df, lookup_join(skewed_df, lookup_df, ["key"]))


def test_word_vector_recommendations_are_independent_of_broadcast_threshold(
    spark, tmp_path
):
    catalog = [
        make_game_details(
            n, f"any few{n % 3} some{n % 7} some{n % 11} rare{n // 2} own{n % 47}"
        )
        for n in range(60)
    ]
    library = [
        make_holding(user_id, n, completed=int(n % 5 == 0))
        for user_id in range(1, 9)
        for n in range(0, 60, user_id)
    ]
    data_dir = write_input_tables(tmp_path, game_details=catalog, owned_games=library)
    expected = rows_of(recommend_by_word_vectors(spark, data_dir))

    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: "4000"}):
        assert_same_rows(recommend_by_word_vectors(spark, data_dir), expected)

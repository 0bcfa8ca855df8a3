"""Streaming jobs that monitor player counts, failed requests and inconsistent responses."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import mismatches, quality
from playshelf.operators.engagement import compute_hourly_statistics
from playshelf.operators.replies import parse_player_counts
from playshelf.sources.store import Store
from playshelf.streaming.runner import Stream


def stream_player_count_hours(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each game's hourly player statistics into ``player_count_hours``, and return the table."""
    store = Store(spark, data_dir, store_dir)
    hourly_table = store.table("player_count_hours")
    player_counts_df = parse_player_counts(store.stream("player_count_responses"))
    Stream(store, "player_count_hours").run(
        compute_hourly_statistics(player_counts_df), hourly_table.upsert
    )
    return hourly_table.read()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect per-game bursts of failed requests at most 30 minutes apart, so that the fetcher can back off.

    The stream maintains ``failure_slots``. Bursts are computed from that table, because a late-arriving
    failure can merge two bursts.
    """
    store = Store(spark, data_dir, store_dir)
    slots_table = store.table("failure_slots")
    response_dfs = {
        endpoint: store.stream(f"{endpoint}_responses")
        for endpoint in ("details", "player_count")
    }
    Stream(store, "failure_bursts").run(
        quality.aggregate_failure_slots(response_dfs), slots_table.upsert
    )
    return quality.detect_failure_bursts(slots_table.read())


def stream_reply_mismatches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record playtime mismatches between a refresh's two responses in ``reply_mismatches``, in any arrival order.

    Streaming state holds only IDs and timestamps. Each response's games are staged in ``reply_playtimes``.
    """
    store = Store(spark, data_dir, store_dir)
    mismatches_table = store.table("reply_mismatches")
    playtimes_table = store.table("reply_playtimes")

    def write_batch(batch_df: DataFrame) -> None:
        playtimes_table.append(
            batch_df.filter("endpoint IS NOT NULL").sortWithinPartitions("day")
        )
        mismatches_table.upsert(
            mismatches.find_playtime_mismatches(
                batch_df.filter("endpoint IS NULL"), playtimes_table.read()
            )
        )

    response_dfs = {
        endpoint: store.stream(f"{endpoint}_responses")
        for endpoint in ("recent", "owned")
    }
    changes_df = mismatches.pair_replies(**response_dfs)
    for endpoint, stream_df in response_dfs.items():
        changes_df = changes_df.unionByName(
            mismatches.extract_playtimes(stream_df, endpoint), allowMissingColumns=True
        )
    Stream(store, "reply_mismatches").run(changes_df, write_batch, "append")
    return mismatches_table.read()

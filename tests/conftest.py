import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from playshelf import settings
from playshelf.session import build_session
from tests.support import temporary_conf

# Thresholds low enough that a few dozen rows trigger the same skew handling as a hot key with millions of rows.
TINY_LIMITS = {
    settings.GROUP_ROWS.key: "4",
    settings.BROADCAST_BYTES.key: "0",
    settings.MAX_PUSHDOWN_IDS.key: "0",
    settings.PACK_WORDS.key: "2000",
    settings.TILE_ROWS.key: "3",
    settings.TILE_SEEDS.key: "7",
    settings.CHUNK_ITEMS.key: "3",
    settings.INLINE_STOP_WORDS.key: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            # Make tests fail on cartesian products or on any dependency on the session time zone.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole", "split"])
def any_limits(request, spark):
    """Run a test twice: with the default limits, and with every group treated as too large for one task."""
    with temporary_conf(spark, TINY_LIMITS if request.param == "split" else {}):
        yield


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Provide a function that returns the query plans of all checkpoints and Parquet writes since its last call."""

    def with_explain(action, get_df):
        def wrapper(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return action(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_explain(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_explain(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return lambda: capsys.readouterr().out

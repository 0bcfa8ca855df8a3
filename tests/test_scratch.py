"""Tests for resolving the checkpoint directory that holds intermediate results."""

import pytest

from playshelf import scratch
from playshelf.operators.skew import get_shuffle_partitions


class _FakeSession:
    """A SparkSession stub with no checkpoint directory set yet."""

    def __init__(self, master: str, conf: dict[str, str]):
        self.master, self.conf, self.sparkContext, self.folder = (
            master,
            conf,
            self,
            None,
        )

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_cluster_uses_configured_checkpoint_dir():
    session = _FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})

    assert scratch.get_checkpoint_dir(session) == session.folder == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(_FakeSession(master, {}))


def test_local_session_creates_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _FakeSession("local[2]", {})

    assert scratch.get_checkpoint_dir(session) == scratch.get_checkpoint_dir(session)
    assert len(list(tmp_path.iterdir())) == 1


def test_local_shuffle_partitions_fall_back_to_default_parallelism(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")

    assert (
        get_shuffle_partitions(session.range(1))
        == spark.sparkContext.defaultParallelism
    )

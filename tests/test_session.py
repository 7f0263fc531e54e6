"""Session helpers: input-sized settings and the shared work folder rule."""

import pytest

from topicfolio.session import NoSharedFolder, scale_conf, work_dir


def test_scale_conf_bounds_partitions():
    big = scale_conf(100 * 2**40, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == str(8 * 8000)
    small = scale_conf(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == str(16)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


class _FakeContext:
    """A stand-in for a cluster context with no checkpoint folder set."""

    master = "yarn"

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        raise AssertionError("must not choose a folder on a cluster")


class _FakeConf:
    def get(self, key, default=None):
        return default


class _FakeSession:
    sparkContext = _FakeContext()
    conf = _FakeConf()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(NoSharedFolder):
        work_dir(_FakeSession())


def test_local_session_gets_a_folder(spark):
    assert work_dir(spark)

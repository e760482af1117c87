"""The folder that driver and executors share."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from civicops.session import is_remote, shared_dir


def session(master: str, **conf: str):
    """A stand-in for a session of some cluster, which a test cannot start."""
    made: list[str] = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=made.append)
    names = {"spark." + k.replace("_", "."): v for k, v in conf.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: names.get(name, default)), sparkContext=context), made


def test_a_cluster_needs_a_shared_folder():
    spark, made = session("yarn", sql_warehouse_dir="file:/home/me/spark-warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(spark)
    assert not made
    assert shared_dir(session("yarn", sql_warehouse_dir="/home/me", checkpoint_dir="/shared/")[0]) == "/shared"
    for master, warehouse in (("yarn", "hdfs://nn/warehouse"), ("local[4]", "file:/tmp/warehouse")):
        spark, made = session(master, sql_warehouse_dir=warehouse)
        assert shared_dir(spark) == f"{warehouse}/_civicops_checkpoints" == made[0]


def test_remote_paths():
    assert [is_remote(p) for p in ("/a/b", "file:/a", "file:///a", "hdfs://nn/a", "s3a://b/a")] == [False, False, False, True, True]

"""Session construction and shared-storage helpers.

Every job in this library assumes UTC for calendar logic, adaptive query
execution for runtime re-planning (skewed joins, coalesced partitions,
broadcast conversion from measured sizes) and a shared checkpoint folder for
lineage cuts and job outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
#: Streams keep their state on the executors' disks, not in their memory, and save only what a batch changed.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "civicops", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all day keys in this library are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_stream_state(spark: SparkSession) -> None:
    """Let streams that start from now on use the disk-based state store; one that resumes keeps the store it began with."""
    for key, value in STREAM_STATE_CONF.items():
        spark.conf.set(key, value)


def is_remote(path: str) -> bool:
    """Whether a path names a file system other than the machine's own."""
    scheme = path.partition(":/")[0] if ":/" in path else "file"
    return scheme != "file"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables under it and cut lineage
    with ``checkpoint()`` into it. When the session names no such folder, one is
    placed under the session's warehouse folder (``spark.sql.warehouse.dir``),
    which a cluster configures as shared storage, and registered as the
    checkpoint folder. On a cluster whose warehouse has a plain local path there is no
    such folder, and this raises an error before any work is done.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and not is_remote(warehouse):
            raise ValueError(f"spark.checkpoint.dir is not set and the warehouse folder {warehouse} is local to one machine: "
                             "name a folder that the driver and all executors share in spark.checkpoint.dir")
        path = f"{warehouse}/_civicops_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/civicops/{job}/{uuid.uuid4().hex}"

"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "shelfwatch") -> SparkSession:
    """Create or fetch a session with adaptive execution and UTC time.

    On a cluster, leave `master` unset and size `shuffle_partitions` to the
    data (roughly input bytes / 128 MB); adaptive execution coalesces small
    partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs that must write tables (rejects, quarantines, saved stages, stream
    state) put them under this folder so every executor can reach them.
    On a cluster the setting is required. In local mode, where the machine's
    disk is shared by every task, a fresh temporary folder is used when the
    setting is absent.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shelfwatch-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that write")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder.

    Each run writes to its own folder, so nothing written earlier is ever
    overwritten or removed.
    """
    return f"{shared_dir(spark)}/shelfwatch/{job}/{uuid.uuid4().hex}"

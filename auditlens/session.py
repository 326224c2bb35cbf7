"""Spark session settings and the shared scratch location for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of small sides,
# partition coalescing, skew-join splitting), UTC session clock, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "auditlens",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or return a session with the recommended settings.

    On a cluster, pass the shared checkpoint folder (or set ``spark.checkpoint.dir``); the
    iterative and write-then-read jobs place their intermediate tables there.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shuffle_partitions_for(shuffle_bytes: int, target_partition_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Starting number of shuffle partitions so each holds about ``target_partition_bytes``.

    Adaptive execution coalesces small partitions at run time, so err on the high side: at
    100 TB of logs, of which the largest job shuffles a few TB of keys and timestamps, this
    gives tens of thousands of partitions of a size that fits executor memory without spilling.
    """
    return max(minimum, -(-shuffle_bytes // target_partition_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or the ``spark.checkpoint.dir`` setting; jobs that cut
    lineage or stage tables cannot run without it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        # A single-machine session has no shared storage to name: its own temporary folder is shared
        # by every executor thread.
        configured = tempfile.mkdtemp(prefix="auditlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for tables one run writes and reads back."""
    return f"{checkpoint_root(spark).rstrip('/')}/auditlens-{label}-{uuid.uuid4().hex}"

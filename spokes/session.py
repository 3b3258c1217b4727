"""Session settings and shared folders.

:func:`build_session` gives a session configured the way the jobs are
designed to run: adaptive execution on (runtime broadcast of sides that
turn out small, partition coalescing, skew-join splitting), UTC session
time, and no web UI.  On a cluster, pass the builder your cluster's
settings; nothing here assumes local mode.

:func:`work_dir` names the shared folder jobs write their intermediate and
output tables to: a sub-folder of the cluster's ``spark.checkpoint.dir``.

Sizing for large inputs: set ``spark.sql.shuffle.partitions`` to roughly
the largest shuffle's bytes divided by 128-256 MB (AQE then coalesces
small partitions back down), and keep ``spark.sql.files.maxPartitionBytes``
near 128-256 MB so scan tasks fit executor memory.  Skewed keys are split
by AQE's skew-join handling; aggregations absorb them by partial
aggregation before the shuffle.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # streaming state (per-order versions, seen line ids) lives in RocksDB on
    # local disk, checkpointed to the shared folder, instead of the JVM heap
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "spokes", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can
    reach).  A local-mode session without it -- everything runs in one
    process -- gets a fresh private folder, set once for the session.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "(or pass an explicit output folder to the job)"
        )
    return d.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/spokes/{job}/{uuid.uuid4().hex}"

"""Session setup and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
`spark.checkpoint.dir`.  On a cluster that setting must point at shared storage;
only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "payrisk", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the engine is tuned for (AQE, UTC clock, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder; a local session without one gets a fresh folder."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage before running on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="payrisk-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

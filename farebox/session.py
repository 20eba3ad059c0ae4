"""Session helpers: a tuned local session and the shared work folder.

Jobs that persist tables write below the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, object store); it is never replaced here. Only a local-mode
session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "farebox",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a new folder is made and registered; on a cluster an unset value is
    an error, since a machine-local folder would not be seen by executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder, one per job run."""
    return f"{work_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"

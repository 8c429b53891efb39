"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pricetrail") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Page bodies are large: keep Arrow batches to the parsing step small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.pricetrail.parseTasks", "8" if master.startswith("local") else "0")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach, so
    a missing one is an error there. Only a local session, whose tasks share one
    disk, gets a temporary folder of its own instead.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        if not spark.conf.get("spark.master", "").startswith("local[") and spark.conf.get("spark.master", "") != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        value = _local_root()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="pricetrail-")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one job's outputs under the shared checkpoint folder.

    Spark's writers make the folder; nothing is created here.
    """
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

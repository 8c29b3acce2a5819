"""Session helpers shared by every job: time zone and work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let JSON objects repeat a key.

    Posting times are instants; staged timestamps, date keys and lake folders are
    their UTC wall-clock values, so every job analyses its plan in UTC. In landed
    JSON the last value of a repeated key counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs write their tables under it so that every executor sees them. Only a
    single-machine (``local``) session without one gets a fresh temporary
    folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/channelmart/{label}-{uuid.uuid4().hex[:12]}"

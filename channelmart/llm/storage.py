"""Files and tables that jobs keep in the cluster's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS, S3 or GCS) and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def attempt_name(prefix: str, suffix: str) -> str:
    """A file name of this task attempt alone, so that retries never meet."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"


def keep(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and read it back: later steps no longer depend on its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Stored message images read straight from a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.media import IMAGE_ROOT


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Image files under ``folder`` as ``image_path, stored_at, content``.

    ``image_path`` is the path as message records write it, relative to the
    project root (it starts at ``data/raw/images/``), however the folder was
    mounted. Spark's binary file reader skips zero-byte files, so empty images
    read as missing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    relative = F.regexp_extract("path", "(" + IMAGE_ROOT.replace(".", r"\.") + ".*)$", 1)
    return files.select(
        relative.alias("image_path"),
        F.col("modificationTime").alias("stored_at"),
        "content",
    ).filter(F.col("image_path") != "")

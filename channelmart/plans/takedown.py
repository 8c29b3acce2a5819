"""Take one channel out of every store on request, and leave everything else as it was.

A store is a Parquet table in folders (one partition column). Folders without anything of the
channel are neither read in full nor written. The others are replaced: what has to stay is
first written to the request's own work folder, then put back. Notes in the work folder tell
how far a request got, so running it again after a stop finishes it, even when a folder of the
store was lost half-way through its replacement. Run it again before other jobs write there.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ..functions import lakejson
from ..session import utc_session
from ..sources import lake

log = logging.getLogger(__name__)

#: Folder of stored images; each channel has one of its own in it.
IMAGE_ROOT = "data/raw/images/"

#: Partition column of every store.
FOLDER = "folder"

#: Adds the columns _gone and _changed to the rows of a store; changed rows hold their new values.
Marker = Callable[[DataFrame], DataFrame]


def write_store(rows: DataFrame, store_dir: str) -> None:
    """Write ``rows``, which name their ``folder``; folders that they don't name stay as they are."""
    rows.repartition(FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(store_dir)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's rows, with the name of their folder as text."""
    found = spark.read.parquet(store_dir).schema
    text = StructField(FOLDER, StringType())
    return spark.read.schema(StructType([f for f in found if f.name != FOLDER] + [text])).parquet(store_dir)


def _is_noted(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema("noted boolean").parquet(path).isEmpty()
    except AnalysisException as exc:
        if not lake.is_missing_path(exc):
            raise
        return False


def _note(spark: SparkSession, path: str) -> None:
    spark.range(1).select(F.lit(True).alias("noted")).write.mode("overwrite").parquet(path)


def rows_where(condition: Column) -> Marker:
    """Rows that meet ``condition`` go; null counts as not met."""
    return lambda rows: rows.withColumn("_gone", F.coalesce(condition, F.lit(False))).withColumn("_changed", F.lit(False))


def files_of(channel: str) -> Marker:
    """Landed files in the channel's folders go; others lose its records, and go if none is left."""

    def mark(files: DataFrame) -> DataFrame:
        parsed = lake.parse_files(lake.json_files(files), lambda o: F.struct(*lakejson.record_fields(o), F.to_json(o).alias("json")))
        others = F.filter("records", lambda r: ~r["channel_name"].eqNullSafe(F.lit(channel)))
        left = parsed.filter(F.col("status") == "ok").filter(F.size(others) < F.size("records"))
        left = left.select("path", F.transform(others, lambda r: r["json"]).alias("_left"))
        in_folder = F.coalesce(lake.folder_columns()[1] == channel, F.lit(False))
        new = F.concat(F.lit("["), F.array_join("_left", ","), F.lit("]")).cast(files.schema["content"].dataType)
        return (
            files.join(left, "path", "left")
            .withColumn("_gone", in_folder | F.coalesce(F.size("_left") == 0, F.lit(False)))
            .withColumn("_changed", F.col("_left").isNotNull())
            .withColumn("content", F.coalesce(new, "content"))
            .select(*files.columns, "_gone", "_changed")
        )

    return mark


def take_out(spark: SparkSession, store_dir: str, mark: Marker, work_dir: str) -> tuple[int, int]:
    """Remove or change the rows that ``mark`` names; returns how many went and how many are left.

    An earlier run with the same ``work_dir`` that stopped after its rows were saved is
    finished first, and its numbers are returned.
    """
    turn = 0
    while _is_noted(spark, f"{work_dir}/{turn}/done"):
        turn += 1
    work = f"{work_dir}/{turn}"
    store = read_store(spark, store_dir)
    if not _is_noted(spark, f"{work}/saved"):
        mark(store).groupBy(FOLDER).agg(
            F.count_if("_gone").alias("gone"),
            F.count_if(~F.col("_gone")).alias("left"),
            F.bool_or(F.col("_gone") | F.col("_changed")).alias("touched"),
        ).write.mode("overwrite").parquet(f"{work}/folders")
        touched = [r[0] for r in spark.read.parquet(f"{work}/folders").filter("touched").select(FOLDER).collect()]
        saved = mark(store.filter(F.col(FOLDER).isin(touched))).filter(~F.col("_gone")).select(*store.columns)
        saved.write.mode("overwrite").parquet(f"{work}/rows")
        _note(spark, f"{work}/saved")
    folders = spark.read.parquet(f"{work}/folders")
    rows = spark.read.schema(store.schema).parquet(f"{work}/rows")
    if not rows.isEmpty():
        write_store(rows, store_dir)
    for (name,) in folders.filter("touched and left = 0").select(FOLDER).collect():  # nothing names these any more
        spark.createDataFrame([], store.drop(FOLDER).schema).write.mode("overwrite").parquet(f"{store_dir}/{FOLDER}={name}")
    _note(spark, f"{work}/done")
    gone, left = folders.agg(F.coalesce(F.sum("gone"), F.lit(0)), F.coalesce(F.sum("left"), F.lit(0))).first()
    log.info("%s: %s gone, %s left", store_dir, gone, left)
    return gone, left


def take_down_channel(spark: SparkSession, stores_dir: str, channel: str, work_dir: str) -> DataFrame:
    """Take ``channel`` out of all stores under ``stores_dir``: what was erased and kept in each.

    The stores are lake (landed files, one row each), raw, fact, channels, dates, images and
    detections. Names are compared exactly. Dates go when no fact row is left on them.
    ``work_dir`` belongs to this request.
    """
    utc_session(spark)
    named = rows_where(F.col("channel_name") == channel)
    pictured = rows_where(F.startswith(F.col("image_path"), F.lit(f"{IMAGE_ROOT}{channel}/")))

    def unused(dates: DataFrame) -> DataFrame:
        used = read_store(spark, f"{stores_dir}/fact").select("date_key", F.lit(True).alias("_used")).distinct()
        return rows_where(F.col("_used").isNull())(dates.join(used, "date_key", "left"))

    marks = {  # in this order: dates depend on what is left of the fact
        "lake": files_of(channel),
        "raw": named,
        "fact": named,
        "channels": named,
        "dates": unused,
        "images": pictured,
        "detections": pictured,
    }
    counts = [(name, *take_out(spark, f"{stores_dir}/{name}", mark, f"{work_dir}/{name}")) for name, mark in marks.items()]
    return spark.createDataFrame(counts, "store string, erased bigint, kept bigint")

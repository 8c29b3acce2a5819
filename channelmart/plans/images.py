"""Jobs over message images: candidates, stored files, detector results, enriched fact."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import detect, enrich, feed, tiles, warehouse
from ..operators.membership import may_be_among
from ..schemas import FACT_COLUMNS, FACT_DDL, IMAGE_FILE
from ..session import new_work_dir, utc_session
from ..sources import lake
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(utc_session(spark), tables_dir, "raw_messages")
    return warehouse.fct_messages(warehouse.stg_messages(raw))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "detector_output")
    classes = read_table(spark, tables_dir, "object_classes")
    return enrich.detection_summary(runs, classes)


def image_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact messages with an image path: the detector's work list."""
    return enrich.image_candidates(_fact(spark, tables_dir))


def image_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct candidates with whether their image file is stored, and its size."""
    images = read_table(spark, tables_dir, "image_files")
    return enrich.image_attach(enrich.image_candidates(_fact(spark, tables_dir)), images)


def undecodable_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored image files that are empty or of no known raster format."""
    return enrich.undecodable_images(read_table(utc_session(spark), tables_dir, "image_files"))


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct object names of each image's latest successful detector run."""
    utc_session(spark)
    return _summary(spark, tables_dir)


def fct_enriched(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply detections to the fact and write both to a new location.

    The detections are kept as a table of their own; the updated fact goes to
    a new folder, never over the table being read. Returns the written fact.
    """
    utc_session(spark)
    target = out_dir or new_work_dir(spark, "enriched")
    detections = _summary(spark, tables_dir)
    detections.write.mode("overwrite").parquet(f"{target}/detections")
    stored = spark.read.parquet(f"{target}/detections")
    enriched = enrich.enrich_fact(_fact(spark, tables_dir), stored)
    enriched.write.mode("overwrite").parquet(f"{target}/fct_messages")
    return spark.read.parquet(f"{target}/fct_messages").select(*FACT_COLUMNS)


def image_health_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: candidate images missing, pending, failed or detected."""
    fact = _fact(spark, tables_dir)
    images = read_table(spark, tables_dir, "image_files")
    runs = read_table(spark, tables_dir, "detector_output")
    return enrich.image_health_by_channel(fact, images, runs, _summary(spark, tables_dir))


def orphan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images that no raw message or landed record refers to."""
    utc_session(spark)
    images = read_table(spark, tables_dir, "image_files")
    raw = read_table(spark, tables_dir, "raw_messages")
    landed = lake.lake_scan(read_table(spark, tables_dir, "landed_files"))
    return enrich.orphan_images(images, raw, landed)


def all_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images, and fetched ones that the store lacks."""
    stored = read_table(spark, tables_dir, "image_files").select(*IMAGE_FILE.names)
    fetched = enrich.newly_fetched(read_table(spark, tables_dir, "image_fetches"), stored)
    return stored.unionByName(fetched.select(*IMAGE_FILE.names))


def run_detector(
    spark: SparkSession,
    tables_dir: str,
    factory: detect.DetectorFactory | None = None,
    already_run: DataFrame | None = None,
) -> DataFrame:
    """Detector runs over every stored candidate image of the fact.

    One row per distinct path, with the smallest candidate message id. Paths in
    ``already_run`` (earlier detector output) are skipped, so a rerun only
    labels new images. Images are filtered and labelled where they are read, and
    only their labels are joined with the candidates: image bytes are never
    shuffled. The filter may let a few other images through, which that join drops.
    Without a ``factory`` the tile detector runs, with the ``detector_weights`` table, and
    fetched images that the store lacks are labelled too.
    """
    paths = (
        enrich.image_candidates(_fact(spark, tables_dir))
        .groupBy("image_path")
        .agg(F.min("message_id").alias("message_id"))
    )
    if already_run is not None:
        paths = paths.join(already_run.select("image_path").distinct(), "image_path", "left_anti")
    nobody = F.lit(None).cast("bigint").alias("message_id")
    images = all_images(spark, tables_dir) if factory is None else read_table(spark, tables_dir, "image_files")
    images = images.select("image_path", nobody, F.current_timestamp().alias("run_at"), "content")
    wanted = may_be_among(images, paths, ["image_path"]).filter("among")
    if factory is None:
        runs = tiles.detect_tiles(wanted, read_table(spark, tables_dir, "detector_weights"))
    else:
        runs = detect.detect_objects(wanted, factory)
    return runs.drop("message_id").join(paths, "image_path").select(*runs.columns)


def image_enrichment(
    spark: SparkSession,
    tables_dir: str,
    factory: detect.DetectorFactory | None = None,
    out_dir: str | None = None,
    earlier_runs: DataFrame | None = None,
) -> DataFrame:
    """Detect objects in every stored candidate image and write labels onto the fact.

    The runs are written once (inference is the costly step), summarised to
    distinct class names per image, kept as the detections table, and applied
    to the fact, which is written to a new folder. Images in ``earlier_runs`` keep
    the results they have there and are not run again. Returns the enriched fact.
    """
    utc_session(spark)
    target = out_dir or new_work_dir(spark, "image-enrichment")
    handled = Observation("detector runs")
    runs_out = run_detector(spark, tables_dir, factory, earlier_runs).observe(
        handled,
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )
    runs_out.write.mode("overwrite").parquet(f"{target}/runs")
    log.info("detector: %s images processed, %s failed", handled.get.get("images"), handled.get.get("failed"))
    runs = spark.read.parquet(f"{target}/runs")
    if earlier_runs is not None:
        runs = runs.unionByName(earlier_runs.select(*runs.columns))
    classes = read_table(spark, tables_dir, "object_classes")
    enrich.detection_summary(runs, classes).write.mode("overwrite").parquet(f"{target}/detections")
    detections = spark.read.parquet(f"{target}/detections")
    enriched = enrich.enrich_fact(_fact(spark, tables_dir), detections)
    enriched.write.mode("overwrite").parquet(f"{target}/fct_messages")
    return spark.read.parquet(f"{target}/fct_messages").select(*FACT_COLUMNS)


def image_store_write(spark: SparkSession, tables_dir: str, added_dir: str | None = None) -> DataFrame:
    """Store fetched images and return the feed's records with the image stored for each.

    ``image_files`` is left as it is: images that it lacks are added to
    ``added_dir``, which belongs to the store from then on. Running it again with
    the same fetches adds nothing.
    """
    utc_session(spark)
    target = added_dir or new_work_dir(spark, "image-store")
    kept = read_table(spark, tables_dir, "image_files").select(*IMAGE_FILE.names)
    fetches = read_table(spark, tables_dir, "image_fetches")
    spark.createDataFrame([], IMAGE_FILE).write.mode("append").parquet(target)
    stored = kept.unionByName(spark.read.schema(IMAGE_FILE).parquet(target))
    enrich.newly_fetched(fetches, stored).select(*IMAGE_FILE.names).write.mode("append").parquet(target)
    stored = kept.unionByName(spark.read.schema(IMAGE_FILE).parquet(target))
    records = feed.feed_normalize(read_table(spark, tables_dir, "feed_messages"))
    return enrich.with_stored_images(records, fetches, stored)


#: Partition column of a labelled fact that takes updates.
MONTH = "posted_month"


def write_labelled_fact(fact: DataFrame, fact_dir: str) -> None:
    """Write ``fact`` in one folder for each month of posting; only months that it holds are replaced."""
    month = F.date_format("date_key", "yyyy-MM")
    (
        fact.select(*FACT_COLUMNS, month.alias(MONTH))
        .repartitionByRange(MONTH, "date_key", "message_id")
        .sortWithinPartitions(MONTH, "date_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(fact_dir)
    )


def read_labelled_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The fact that ``write_labelled_fact`` wrote, with its month of posting as text."""
    return spark.read.schema(f"{FACT_DDL}, {MONTH} string").parquet(fact_dir)


def add_labels(spark: SparkSession, fact_dir: str, detections: DataFrame, staging_dir: str) -> list[str]:
    """Put ``detections`` on the rows of a stored fact that they belong to.

    Only months with such a row are read in full and written again; the files of all
    others stay as they are. Rows whose labels are up to date already do not count, so a
    second run writes nothing. Returns the months written.
    """
    fact = read_labelled_fact(spark, fact_dir)
    labels = detections.select("message_id", "image_path", F.col("detected_objects").alias("_new"))
    stale = fact.join(labels, ["message_id", "image_path"]).filter(~F.col("detected_objects").eqNullSafe(F.col("_new")))
    months = sorted(r[0] for r in stale.select(MONTH).distinct().collect())  # as many as the calendar has
    if months:
        staged = f"{staging_dir}/{uuid.uuid4().hex}"
        enrich.enrich_fact(fact.filter(F.col(MONTH).isin(months)), detections).write.parquet(staged)
        write_labelled_fact(spark.read.parquet(staged), fact_dir)
    return months


def enrich_new_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label the images fetched since the last enrichment, and add their labels to the stored fact.

    The fact with its earlier labels is written first, then updated where a new image belongs
    to one of its rows. Runs, and errors of images that cannot be read, are kept beside it.
    """
    utc_session(spark)
    target = out_dir or new_work_dir(spark, "new-images")
    fact_dir = f"{target}/fct_messages"
    write_labelled_fact(enrich.enrich_fact(_fact(spark, tables_dir), _summary(spark, tables_dir)), fact_dir)
    stored = read_table(spark, tables_dir, "image_files")
    new = enrich.newly_fetched(read_table(spark, tables_dir, "image_fetches"), stored)
    runs = tiles.detect_tiles(new.withColumnRenamed("stored_at", "run_at"), read_table(spark, tables_dir, "detector_weights"))
    runs.write.parquet(f"{target}/runs")
    runs = spark.read.parquet(f"{target}/runs")
    log.warning("%s new images could not be read", runs.filter("error is not null").count())
    enrich.detection_summary(runs, read_table(spark, tables_dir, "object_classes")).write.parquet(f"{target}/detections")
    add_labels(spark, fact_dir, spark.read.parquet(f"{target}/detections"), f"{target}/staging")
    return read_labelled_fact(spark, fact_dir).select(*FACT_COLUMNS)

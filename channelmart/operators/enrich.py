"""Image work: candidates, stored files, detector results and the enriched fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.media import image_defect
from ..schemas import FACT_COLUMNS
from .membership import may_be_among


def _has_path(col: str = "image_path"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def image_candidates(fact: DataFrame) -> DataFrame:
    """Fact rows with an image path, as the detector's work list (repeats included)."""
    return fact.filter(_has_path()).select("message_id", "image_path")


def stored_sizes(images: DataFrame) -> DataFrame:
    """``image_path, bytes`` of stored files; the bytes themselves are not carried on."""
    return images.select("image_path", F.length("content").cast("bigint").alias("bytes"))


def image_attach(candidates: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct candidates with whether their file is stored and its size."""
    distinct = candidates.select("message_id", "image_path").distinct()
    sizes = stored_sizes(images)
    return distinct.join(sizes, "image_path", "left").select(
        "message_id",
        "image_path",
        F.col("bytes").isNotNull().alias("found"),
        "bytes",
    )


def undecodable_images(images: DataFrame) -> DataFrame:
    """Stored files that are empty or carry no known raster signature."""
    flagged = images.select(
        "image_path",
        F.length("content").cast("bigint").alias("bytes"),
        image_defect(F.col("content")).alias("reason"),
    )
    return flagged.filter(F.col("reason").isNotNull())


def named_successful_runs(runs: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per (image, run time) of successful runs: smallest message id and class names.

    Failed runs (error set) are ignored. Distinct class ids are exploded (at
    most one row per class and run), named through the class table
    (ids without a name drop out), and collected per (image, run time); a run
    without boxes gives an empty name set.
    """
    ok = runs.filter(F.col("error").isNull()).select(
        "image_path", "message_id", "run_at", F.array_distinct("class_ids").alias("ids")
    )
    boxes = ok.select("image_path", "message_id", "run_at", F.explode_outer("ids").alias("class_id"))
    named = boxes.join(classes.select("class_id", "class_name"), "class_id", "left")
    return named.groupBy("image_path", "run_at").agg(
        F.min("message_id").alias("message_id"),
        F.collect_set("class_name").alias("names"),
    )


def latest_runs(per_run: DataFrame) -> DataFrame:
    """Per image, the latest run time's smallest message id and merged names.

    Rows sharing (image, run time) are merged first, so inputs may repeat a
    run (for example a stored state plus new runs). Both steps are partial
    aggregates.
    """
    merged = per_run.groupBy("image_path", "run_at").agg(
        F.min("message_id").alias("message_id"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"),
    )
    latest = merged.groupBy("image_path").agg(
        F.max_by(F.struct("run_at", "message_id", "names"), "run_at").alias("r")
    )
    return latest.select("image_path", "r.run_at", "r.message_id", "r.names")


def summarize(latest: DataFrame) -> DataFrame:
    """``image_path, message_id, detected_objects, object_count`` with names sorted."""
    objects = F.array_sort(F.col("names"))
    return latest.select(
        "image_path",
        "message_id",
        objects.alias("detected_objects"),
        F.size(objects).cast("int").alias("object_count"),
    )


def detection_summary(runs: DataFrame, classes: DataFrame) -> DataFrame:
    """Per image: distinct class names of its latest successful run(s) and their number.

    Ties on the latest run time are merged; names are sorted in code-point
    order; three boxes of one class count once; no boxes gives ``[]`` and 0.
    """
    return summarize(latest_runs(named_successful_runs(runs, classes)))


def replace_detections(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """Detection summaries with the rows of ``newer`` in place of those for the same image."""
    return earlier.join(newer.select("image_path"), "image_path", "left_anti").unionByName(newer)


def enrich_fact(fact: DataFrame, detections: DataFrame) -> DataFrame:
    """Fact rows take the labels and count of the detection with their (id, path).

    Unmatched rows keep the labels they have, so a run over some images adds to
    earlier runs; nothing is inserted. Rows whose path is null or empty can never
    match, so they bypass the join instead of piling up on one hot key; the rest is
    a left join on (message_id, image_path). Detections must hold one row per
    (message_id, image_path), which ``detection_summary`` guarantees per path.
    """
    for name, kind in (("detected_objects", "array<string>"), ("object_count", "int")):
        if name not in fact.columns:
            fact = fact.withColumn(name, F.lit(None).cast(kind))
    dets = detections.select(
        "message_id",
        "image_path",
        F.col("detected_objects").alias("_objects"),
        F.col("object_count").cast("int").alias("_count"),
    )
    matched = (
        fact.filter(_has_path())
        .join(dets, ["message_id", "image_path"], "left")
        .withColumn("detected_objects", F.coalesce("_objects", "detected_objects"))
        .withColumn("object_count", F.coalesce("_count", "object_count"))
    )
    bypass = fact.filter(F.col("image_path").isNull() | (F.col("image_path") == ""))
    return matched.select(*FACT_COLUMNS).unionByName(bypass.select(*FACT_COLUMNS))


def image_health_by_channel(
    fact: DataFrame, images: DataFrame, runs: DataFrame, detections: DataFrame
) -> DataFrame:
    """Per channel, candidates by state: missing, pending, failed or detected.

    Every side is reduced to distinct paths with a flag before the joins, so
    the joins carry paths only and share one partitioning by ``image_path``.
    """
    cands = fact.filter(_has_path()).select("channel_name", "message_id", "image_path").distinct()
    stored = images.select("image_path", F.lit(True).alias("stored"))
    processed = runs.select("image_path").distinct().withColumn("processed", F.lit(True))
    detected = detections.select("image_path", F.lit(True).alias("detected"))
    joined = (
        cands.join(stored, "image_path", "left")
        .join(detected, "image_path", "left")
        .join(processed, "image_path", "left")
    )
    state = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("detected").isNotNull(), F.lit("detected"))
        .when(F.col("processed").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    s = joined.select("channel_name", state.alias("state"))
    return s.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "pending").alias("pending"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "detected").alias("detected"),
    )


def orphan_images(images: DataFrame, *referencing: DataFrame) -> DataFrame:
    """Stored files whose path no referencing table's ``image_path`` names."""
    refs = None
    for df in referencing:
        paths = df.select("image_path").filter(F.col("image_path").isNotNull())
        refs = paths if refs is None else refs.unionByName(paths)
    out = images.select(
        "image_path", "stored_at", F.length("content").cast("bigint").alias("bytes")
    )
    if refs is None:
        return out
    return out.join(refs.distinct(), "image_path", "left_anti")


def newly_fetched(fetches: DataFrame, images: DataFrame) -> DataFrame:
    """Images to add to the store: the earliest payload of every path that ``images`` lacks.

    A fetch with a null payload failed. Which fetch counts is decided on paths and times
    alone; only the payloads chosen, one for each new path, are shuffled.
    """
    got = fetches.filter(F.col("payload").isNotNull() & F.col("image_path").isNotNull())
    first = got.groupBy("image_path").agg(F.min("fetched_at").alias("fetched_at"))
    first = first.join(images.select("image_path"), "image_path", "left_anti")
    marked = may_be_among(got, first, ["image_path", "fetched_at"]).filter("among")
    chosen = marked.join(first, ["image_path", "fetched_at"]).groupBy("image_path", "fetched_at")
    return chosen.agg(F.min(F.struct("payload", "message_id")).alias("first")).select(
        "image_path", F.col("fetched_at").alias("stored_at"), F.col("first.payload").alias("content"), "first.message_id"
    )


def with_stored_images(records: DataFrame, fetches: DataFrame, images: DataFrame) -> DataFrame:
    """Message records with ``stored_at`` and ``image_bytes`` of their stored image.

    A record whose image was tried but is not stored keeps its message and loses
    its image_path. Records without a path bypass the join.
    """
    stored = images.select(
        "image_path", "stored_at", F.length("content").cast("bigint").alias("image_bytes"), F.lit(True).alias("_stored")
    ).dropDuplicates(["image_path"])
    tried = fetches.select("image_path").distinct().withColumn("_tried", F.lit(True))
    outcome = stored.join(tried, "image_path", "full")
    found = records.filter(F.col("image_path").isNotNull()).join(outcome, "image_path", "left")
    path = F.when(F.col("_tried").isNull() | F.col("_stored").isNotNull(), F.col("image_path"))
    found = found.withColumn("image_path", path).select(*records.columns, "stored_at", "image_bytes")
    return found.unionByName(records.filter(F.col("image_path").isNull()), allowMissingColumns=True)

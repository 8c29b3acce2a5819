"""Streaming jobs: final tables equal their batch definitions, and restarts add nothing."""

from __future__ import annotations

import glob
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelmart.operators import enrich
from channelmart.streaming.detections import DetectionMerger, start_detection_merge
from channelmart.streaming.feed import FeedDeduplicator, start_feed_dedup


def arrivals(spark, df, time_col, folder, slices):
    """Write ``df`` as ``slices`` files by time range, with file times in that order."""
    df.repartitionByRange(slices, time_col).sortWithinPartitions(time_col).write.parquet(folder)
    base = time.time() - 10_000
    for i, f in enumerate(sorted(glob.glob(f"{folder}/part-*"))):
        os.utime(f, (base + i, base + i))
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 2).parquet(folder)


@pytest.mark.parametrize("slices", [1, 7])
def test_detections_stream_equals_batch_summary(spark, sf001, scratch_dir, slices):
    runs = spark.read.parquet(f"{sf001}/detector_output.parquet")
    classes = spark.read.parquet(f"{sf001}/object_classes.parquet")
    merger = DetectionMerger(spark, f"{scratch_dir}/state", classes)
    stream = arrivals(spark, runs, "run_at", f"{scratch_dir}/in", slices)
    for _ in range(2):
        start_detection_merge(stream, merger, f"{scratch_dir}/ckpt").awaitTermination()
    got = merger.result()
    want = enrich.detection_summary(runs, classes)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_feed_dedup(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    dedup = FeedDeduplicator(spark, f"{scratch_dir}/state")
    stream = arrivals(spark, feed, "fetched_at", f"{scratch_dir}/in", 5)
    for _ in range(2):
        start_feed_dedup(stream, dedup, f"{scratch_dir}/ckpt").awaitTermination()
    got = dedup.result(feed.schema).toPandas()
    pdf = feed.toPandas()
    user = pdf["channel_username"].where(pdf["channel_username"].fillna("") != "", None)
    pdf["channel_name"] = user.fillna(pdf["channel_title"]).str.replace(" ", "_", regex=False).str.lower()
    pdf["_v"] = pdf["views"].fillna(-1)
    want = pdf.sort_values(["fetched_at", "_v"], ascending=[True, False], kind="stable").drop_duplicates(["channel_name", "id"])
    assert len(got) == len(want)
    a = got.set_index(["channel_name", "id"])["fetched_at"].sort_index()
    b = want.set_index(["channel_name", "id"])["fetched_at"].sort_index()
    assert (pd.to_datetime(a.values) == pd.to_datetime(b.values)).all()

"""Brute-force checks for jobs without a SQL statement: feed records, stored-image
decisions, lake manifest and reconciliation, unions, id collisions, enrichment laws
and the detector job."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelmart.operators import detect, enrich
from channelmart.plans import feed, images, quality, reports

SCALES = ["sf0.01", "odd"]


def _t(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _feed_pdf(scale):
    pdf = pd.read_parquet(os.path.join(_t(scale), "feed_messages.parquet"))
    user = pdf["channel_username"].where(pdf["channel_username"].fillna("") != "", None)
    pdf["channel_name"] = user.fillna(pdf["channel_title"]).str.replace(" ", "_", regex=False).str.lower()
    return pdf


@pytest.mark.parametrize("scale", SCALES)
def test_feed_normalize_and_image_store(spark, scale):
    pdf = _feed_pdf(scale)
    with_text = pdf[pdf["body"].notna()]
    got = feed.feed_normalize(spark, _t(scale))
    assert got.count() == len(with_text)
    agg = got.agg(
        F.sum(F.col("has_media").cast("int")).alias("media"),
        F.sum("views").alias("views"),
        F.count_if(F.col("views").isNull() | F.col("forwards").isNull()).alias("nulls"),
    ).first()
    assert agg.media == int(with_text["media_kind"].notna().sum())
    assert agg.views == int(with_text["views"].fillna(0).sum())
    assert agg.nulls == 0
    wanted = {r.image_path for r in got.select("image_path").dropna().distinct().collect()}
    stored = set(pd.read_parquet(os.path.join(_t(scale), "image_files.parquet"))["image_path"])
    decisions = {r.image_path: r.already_stored for r in feed.image_store(spark, _t(scale)).collect()}
    assert decisions == {p: p in stored for p in wanted}


@pytest.mark.parametrize("scale", SCALES)
def test_message_id_collisions(spark, scale):
    raw = pd.read_parquet(os.path.join(_t(scale), "raw_messages.parquet"))
    stg = raw.dropna(subset=["message_id", "channel_name", "message_date"])
    want = {}
    for mid, g in stg.groupby("message_id"):
        chans = sorted(set(g["channel_name"]))
        if len(chans) >= 2:
            want[int(mid)] = (len(chans), chans, len(g))
    got = {r.message_id: (r.channel_count, r.channels, r.rows) for r in quality.message_id_collisions(spark, _t(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_enriched_fact_laws(spark, scale, scratch_dir):
    out = images.fct_enriched(spark, _t(scale), out_dir=f"{scratch_dir}/enriched")
    fact = reports.fct_messages(spark, _t(scale))
    assert out.count() == fact.count()
    assert out.drop("detected_objects", "object_count").exceptAll(fact.drop("detected_objects", "object_count")).count() == 0
    assert out.filter(F.col("object_count") != F.size("detected_objects")).count() == 0
    assert out.filter(F.col("object_count").isNull() != F.col("detected_objects").isNull()).count() == 0
    dets = spark.read.parquet(f"{scratch_dir}/enriched/detections")
    matched = out.filter(F.col("object_count").isNotNull()).count()
    assert matched == fact.join(dets.select("message_id", "image_path"), ["message_id", "image_path"]).count()
    twice = enrich.enrich_fact(out, dets)
    assert twice.exceptAll(out).count() == 0


def _fake_detector():
    # A made-up detector for the test: classes are the bytes after a 3-byte header.
    def run(content: bytes):
        if len(content) < 3:
            raise ValueError("too short")
        return list(content[3:])

    return run


def test_detector_job_isolates_failures(spark):
    rows = [("a.jpg", 1, bytearray(b"hdr\x01\x01\x00")), ("b.jpg", 2, bytearray(b"x")), ("c.jpg", 3, bytearray(b"hdr"))]
    imgs = spark.createDataFrame(rows, "image_path string, message_id long, content binary")
    got = {r.image_path: (r.class_ids, r.error) for r in detect.detect_objects(imgs, _fake_detector).collect()}
    assert got["a.jpg"] == ([1, 1, 0], None)
    assert got["b.jpg"][0] is None and "too short" in got["b.jpg"][1]
    assert got["c.jpg"] == ([], None)


def test_enrichment_job_with_a_detector(spark, sf0001, scratch_dir):
    out = images.image_enrichment(spark, sf0001, _fake_detector, out_dir=f"{scratch_dir}/e")
    runs = spark.read.parquet(f"{scratch_dir}/e/runs")
    files = spark.read.parquet(f"{sf0001}/image_files.parquet")
    cands = enrich.image_candidates(reports.fct_messages(spark, sf0001)).select("image_path").distinct()
    assert runs.count() == files.join(cands, "image_path", "left_semi").count()
    assert out.count() == reports.fct_messages(spark, sf0001).count()
    assert out.filter(F.col("object_count") != F.size("detected_objects")).count() == 0

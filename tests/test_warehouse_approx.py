"""Refresh, lookup and database copy of the fact; approximate reports within their bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelmart.plans import reports

SCALES = ["sf0.01", "odd"]


def _t(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approx_reports_within_bounds(spark, scale):
    fact = reports.fct_messages(spark, _t(scale)).toPandas()
    est = {r.channel_name: r for r in reports.approx_distinct_texts_by_channel(spark, _t(scale)).collect()}
    for name, g in fact.groupby("channel_name"):
        exact = g["message_text"].nunique()
        assert est[name].messages == len(g)
        assert abs(est[name].distinct_texts - exact) <= 0.05 * exact
    q = {r.channel_name: r for r in reports.approx_views_quantiles_by_channel(spark, _t(scale)).collect()}
    for name, g in fact.groupby("channel_name"):
        views = sorted(g["views"])
        n = len(views)
        row = q[name]
        assert row.n == n and row.p50 <= row.p90 <= row.p99
        for qq, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(views) if x == v]
            assert ranks and any(abs(r - qq * n) <= 0.01 * n + 1 for r in ranks)
    fact["month"] = pd.to_datetime(fact["date_key"]).dt.to_period("M")
    act = {(r.year, r.month): r for r in reports.approx_active_channels_monthly(spark, _t(scale)).collect()}
    for m, g in fact.groupby("month"):
        r = act[(m.year, m.month)]
        assert r.messages == len(g)
        assert abs(r.channels - g["channel_name"].nunique()) <= 0.05 * g["channel_name"].nunique()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_products_within_bounds(spark, scale):
    exact = reports.top_products(spark, _t(scale), 10).collect()
    counts = {r.message_text: r["count"] for r in reports.keyword_filter(spark, _t(scale)).groupBy("message_text").count().collect()}
    n = sum(counts.values())
    tenth = exact[-1]["count"] if exact else 0
    got = {r.message_text: r.approx_count for r in reports.approx_top_products(spark, _t(scale)).collect()}
    assert len(got) == min(10, len(counts))
    for text, c in got.items():
        assert abs(c - counts[text]) <= 0.001 * n
        assert counts[text] >= tenth - 0.002 * n
    for text, c in counts.items():
        if c > tenth + 0.002 * n:
            assert text in got


def test_detector_skips_images_already_run(spark, sf0001):
    from channelmart.plans import images

    def detector():
        return lambda content: []

    first = images.run_detector(spark, sf0001, detector)
    assert first.count() > 0
    again = images.run_detector(spark, sf0001, detector, already_run=first)
    assert again.count() == 0


def test_visual_reports_read_a_stored_enriched_fact(spark, sf0001, scratch_dir):
    from channelmart.plans import images

    images.fct_enriched(spark, sf0001, out_dir=f"{scratch_dir}/en")
    stored = reports.channel_visuals(spark, sf0001, fact_dir=f"{scratch_dir}/en/fct_messages")
    assert _same(stored, reports.channel_visuals(spark, sf0001))

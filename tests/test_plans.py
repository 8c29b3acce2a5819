"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from channelmart.plans import feed, images, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_channel_dimension_is_an_aggregate_not_a_window(spark, sf001):
    text = plan(reports.dim_channels(spark, sf001))
    assert "Window" not in text and "HashAggregate" in text


def test_top_products_is_a_top_k_over_partial_counts(spark, sf001):
    text = plan(reports.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert text.count("HashAggregate") >= 2
    scan = text.split("ReadSchema:")[1].splitlines()[0]
    assert "message_text" in scan and "views" not in scan and "image_path" not in scan


@pytest.mark.parametrize("job", [feed.latest_per_channel, reports.top_products_by_channel])
def test_per_group_limits_run_before_the_shuffle(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job",
    [
        reports.top_products,
        reports.channel_visuals,
        reports.trends_daily,
        reports.object_frequency,
        images.detection_summary,
        quality.load_conflicts,
        quality.warehouse_invariants,
        feed.refetch_view_growth,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_fact_is_a_projection_without_shuffle(spark, sf001):
    text = plan(reports.fct_messages(spark, sf001))
    assert "Exchange" not in text and "Join" not in text
    assert "IsNotNull(message_id)" in text


def test_image_sizes_never_carry_bytes_into_the_join(spark, sf001):
    text = plan(images.image_attach(spark, sf001))
    blocks = text.split("\n(")[1:]
    moving = [b for b in blocks if "Exchange" in b.splitlines()[0] or "Join" in b.splitlines()[0]]
    assert moving
    for block in moving:
        for line in block.splitlines():
            if line.startswith(("Input", "Output")):
                assert "content" not in line, block


def test_image_bytes_are_labelled_where_they_are_read(spark, sf001):
    text = plan(images.run_detector(spark, sf001, lambda: lambda content: []))
    exchanges = [b for b in text.split("\n(")[1:] if "Exchange" in b.splitlines()[0]]
    assert exchanges and not any("content" in b for b in exchanges)


def test_key_filter_keeps_every_key(spark):
    from channelmart.operators.membership import may_be_among

    rows = spark.range(5000).selectExpr("if(id = 7, null, id) AS id", "'x' AS other")
    keys = rows.where("id % 10 = 0 OR id IS NULL").select("id")
    marked = may_be_among(rows, keys, ["id"])
    assert marked.where("among AND (id % 10 = 0 OR id IS NULL)").count() == 501
    assert marked.where("among").count() < 520 and marked.count() == 5000
    assert may_be_among(rows, keys.limit(0), ["id"]).where("among").count() == 0

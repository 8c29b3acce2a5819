"""Eight hand-worked raw messages through the warehouse, detections and reports.

The rows are made up for the test. They cover padded, repeated and null text,
a +03:00 offset that moves a message to the previous UTC day, ISO weeks at
year boundaries, both weekend days, a missing image, a run without boxes and a
failed run.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelmart.operators import enrich, reports, warehouse

UTC = dt.timezone.utc
P3 = dt.timezone(dt.timedelta(hours=3))
LOADED = dt.datetime(2027, 2, 1)


def ts(*a, tz=UTC):
    return dt.datetime(*a, tzinfo=tz)


RAW_ROWS = [
    (1, "lobelia_shop", ts(2024, 12, 29, 10), "  Baby CREAM  ", True, "img/1.jpg", 10, 10),
    (2, "lobelia_shop", ts(2024, 12, 30, 9), "Baby CREAM", True, "img/2.jpg", None, None),
    (3, "tikvah_news", ts(2024, 12, 31, 1, 30, tz=P3), "Baby CREAM\n", True, "img/3.jpg", 5, 5),
    (4, "medical_doctor", ts(2024, 12, 2, 12), "New cosmetic", True, "img/4.jpg", 7, 7),
    (5, "ask_a_doctor", ts(2027, 1, 1, 8), "Soft pillow", True, "img/5.jpg", 0, 0),
    (6, "open_board", ts(2027, 1, 2, 8), None, True, "", 3, 3),
    (7, "open_board", None, "Vitamin pills", False, None, 1, 1),
    (8, "lobelia_shop", ts(2027, 1, 2, 23, 59, 59), "መድሃኒት", True, "img/8.jpg", 2, 2),
]

RAW_SCHEMA = (
    "message_id bigint, channel_name string, message_date timestamp, message_text string, "
    "has_media boolean, image_path string, views int, forwards int"
)

CLASSES = [(0, "person"), (1, "bottle"), (6, "chair")]
RUN_AT = dt.datetime(2027, 1, 5, tzinfo=UTC)
RUNS = [
    ("img/1.jpg", 1, RUN_AT, [1, 1, 0], None),
    ("img/2.jpg", 2, RUN_AT, [1], None),
    ("img/3.jpg", 3, RUN_AT, [], None),
    ("img/5.jpg", 5, RUN_AT, [6], None),
    ("img/8.jpg", 8, RUN_AT, None, "cannot decode image"),
]
RUN_SCHEMA = "image_path string, message_id bigint, run_at timestamp, class_ids array<int>, error string"


@pytest.fixture()
def golden(spark):
    raw = spark.createDataFrame(RAW_ROWS, RAW_SCHEMA).withColumn(
        "loaded_at", F.lit(LOADED).cast("timestamp_ntz")
    )
    stg = warehouse.stg_messages(raw)
    fact = warehouse.fct_messages(stg)
    runs = spark.createDataFrame(RUNS, RUN_SCHEMA)
    classes = spark.createDataFrame(CLASSES, "class_id int, class_name string")
    dets = enrich.detection_summary(runs, classes)
    return raw, stg, fact, dets, enrich.enrich_fact(fact, dets)


def test_staged_rows(golden):
    _, stg, _, _, _ = golden
    rows = {r.message_id: r for r in stg.collect()}
    assert len(rows) == 7 and 7 not in rows
    assert rows[6].message_text == ""
    assert rows[2].views == 0 and rows[2].forwards == 0
    assert rows[3].message_timestamp == dt.datetime(2024, 12, 30, 22, 30)
    assert rows[1].message_text == "Baby CREAM"
    assert rows[3].message_text == "Baby CREAM\n"


def test_channel_dimension(golden):
    _, stg, _, _, _ = golden
    rows = {r.channel_name: r for r in warehouse.dim_channels(stg).collect()}
    assert rows["lobelia_shop"].total_messages == 3
    assert rows["medical_doctor"].channel_category == "Medical Education & Tips"
    assert rows["open_board"].channel_category == "Other / Unknown"
    assert rows["ask_a_doctor"].channel_category == "Doctors & Health Announcements"
    assert rows["tikvah_news"].channel_category == "General Promotions & Pharma"


def test_top_products_in_order(golden):
    _, _, fact, _, _ = golden
    got = [tuple(r) for r in reports.top_products(fact, 10).collect()]
    assert got == [("Baby CREAM", 2), ("Baby CREAM\n", 1), ("New cosmetic", 1), ("Soft pillow", 1)]
    labeled = reports.top_products_labeled(fact, 10).collect()
    assert [r.message_text for r in labeled] == ["Baby CREAM", "Baby CREAM\n", "Soft pillow"]
    assert labeled[0].short_text == "Baby CREAM..."


def test_detections(golden):
    _, _, _, dets, enriched = golden
    by_path = {r.image_path: (r.detected_objects, r.object_count) for r in dets.collect()}
    assert by_path == {
        "img/1.jpg": (["bottle", "person"], 2),
        "img/2.jpg": (["bottle"], 1),
        "img/3.jpg": ([], 0),
        "img/5.jpg": (["chair"], 1),
    }
    facts = {r.message_id: (r.detected_objects, r.object_count) for r in enriched.collect()}
    assert facts[4] == (None, None) and facts[6] == (None, None) and facts[8] == (None, None)
    assert facts[3] == ([], 0)


def test_visuals(golden):
    *_, enriched = golden
    got = [tuple(r) for r in reports.channel_visuals(enriched).collect()]
    assert got == [
        ("Cosmetics & Health Products", 3, 1.5, 2),
        ("Doctors & Health Announcements", 1, 1.0, 1),
    ]


def test_monthly_trend(golden):
    _, _, fact, _, _ = golden
    got = [(r.year_month, r["count"]) for r in reports.trends_monthly(fact).collect()]
    assert got == [("2024-12", 4), ("2027-01", 3)]


def test_daily_trend_in_order(golden):
    _, _, fact, _, _ = golden
    got = [tuple(r) for r in reports.trends_daily(fact).collect()]
    assert got == [
        (2024, 12, 1, "Monday   ", False, 2),
        (2024, 12, 49, "Monday   ", False, 1),
        (2024, 12, 52, "Sunday   ", True, 1),
        (2027, 1, 53, "Friday   ", False, 1),
        (2027, 1, 53, "Saturday ", True, 2),
    ]


def test_weekly_trend_uses_iso_years(golden):
    _, _, fact, _, _ = golden
    got = [tuple(r) for r in reports.trends_weekly(fact).collect()]
    assert got[0] == (2024, 49, dt.date(2024, 12, 2), 1)
    assert (2025, 1, dt.date(2024, 12, 30), 2) in got
    assert (2026, 53, dt.date(2026, 12, 28), 3) in got


def test_checks(golden, spark):
    from channelmart.operators import quality

    raw, *_ = golden
    assert quality.check_unique(raw).count() == 0
    nn = {r.column_name: r.failures for r in quality.check_not_null(raw).collect()}
    assert nn == {"message_id": 0, "channel_name": 0, "message_date": 1}


def test_dashboard_forms(golden):
    _, _, fact, _, enriched = golden
    dash = reports.channel_visuals_dashboard(enriched)
    assert dash.columns == ["channel_category", "total_objects", "avg_objects", "messages_with_images"]
    assert [tuple(r) for r in dash.collect()] == [tuple(r) for r in reports.channel_visuals(enriched).collect()]
    with pytest.raises(ValueError):
        reports.top_products_labeled(fact, 4)
    with pytest.raises(ValueError):
        reports.top_products_labeled(fact, 21)


def test_keyword_rules(golden):
    _, _, fact, _, _ = golden
    kept = {r.message_text for r in reports.keyword_filter(fact).collect()}
    assert kept == {"Baby CREAM", "Baby CREAM\n", "New cosmetic", "Soft pillow"}
    mentions = {r.keyword: (r.messages, r.channels) for r in reports.keyword_mentions(fact).collect()}
    assert mentions == {"pill": (1, 1), "cream": (3, 2), "drug": (0, 0), "medicine": (0, 0), "cosmetic": (1, 1)}

"""Daily upkeep of the warehouse, and loads that leave traces of earlier runs alone."""

from __future__ import annotations

import datetime as dt
import glob
import os

from channelmart.operators import warehouse
from channelmart.sources import lake


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def _record(spark, number: int, views: int = 1):
    row = (number, "c", dt.datetime(2024, 1, 1), "text", False, None, views, 0)
    schema = "message_id long, channel_name string, message_date timestamp, message_text string, has_media boolean, image_path string, views int, forwards int"
    return spark.createDataFrame([row], schema)


def test_only_json_is_loaded(spark):
    """Made-up files with what some readers accept as JSON, beside a very long one."""
    bad = ["{'message_id': 1}", '{"message_id": NaN}', '{"message_id": 1, "views": +Infinity}', '{"message_id": Infinity}', "{message_id: 1}"]
    good = ['{"message_id": 7}', '{"message_id": 8, "message_text": "%s"}' % ("x" * 21_000_000)]
    rows = [(f"data/raw/messages/2024-01-01/c/message_{i}.json", dt.datetime(2024, 1, 2), bytearray(t.encode())) for i, t in enumerate(bad + good)]
    landed = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    assert sorted(r.message_id for r in lake.lake_scan(landed).select("message_id").collect()) == [7, 8]
    assert lake.lake_quarantine(landed).count() == len(bad)

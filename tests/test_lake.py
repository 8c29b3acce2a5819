"""The lake scan, quarantine and key-drift report against plain-Python parsing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelmart.functions import lakejson
from channelmart.sources import lake

SCALES = ["sf0.01", "odd"]


def _landed_pdf(tables: str) -> pd.DataFrame:
    pdf = pd.read_parquet(os.path.join(tables, "landed_files.parquet"))
    pdf["modified_at"] = pdf["modified_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return pdf


def _norm_ts(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_hand_made_files(spark):
    # Made-up file contents covering each defect the scan must tell apart.
    rec = {"message_id": 7, "channel_name": "c", "message_date": "2024-01-02T03:04:05+03:00",
           "message_text": "hi", "has_media": False, "image_path": None, "views": "12", "forwards": 1}
    files = [
        ("a.json", json.dumps(rec, indent=2).encode()),
        ("b.json", (json.dumps(rec) + "\n" + json.dumps(rec)).encode()),
        ("c.json", json.dumps([rec, dict(rec, message_id=8)]).encode()),
        ("d.json", b""),
        ("e.json", b"  \n\t"),
        ("f.json", b"\xef\xbb\xbf" + json.dumps(rec).encode()),
        ("g.json", json.dumps(rec)[:-5].encode()),
        ("h.json.tmp", json.dumps(rec).encode()),
        ("_i.json", json.dumps(dict(rec, reactions=3)).encode()),
        ("j.json", b"\xff\xfe\x00"),
        ("k.json", b"[1, 2]"),
        ("l.json", json.dumps(rec).encode() + b"] x"),
    ]
    when = dt.datetime(2027, 1, 1)
    landed = spark.createDataFrame(
        [(p, when, bytearray(c)) for p, c in files], "path string, modified_at timestamp, content binary"
    )
    records = {(r.path, r.message_id): r for r in lake.lake_scan(landed).collect()}
    assert sorted(records) == [("_i.json", 7), ("a.json", 7), ("c.json", 7), ("c.json", 8)]
    assert records[("a.json", 7)].views == 12
    assert records[("a.json", 7)].message_date == dt.datetime(2024, 1, 2, 0, 4, 5)
    reasons = {r.path: r.reason for r in lake.lake_quarantine(landed).collect()}
    assert reasons == {
        "b.json": "malformed", "d.json": "empty", "e.json": "empty", "f.json": "malformed",
        "g.json": "malformed", "j.json": "malformed", "k.json": "malformed", "l.json": "malformed",
    }


def test_landed_folder_reads_like_the_table(spark, scratch_dir):
    # Made-up landed files in the collector's folder layout.
    rec = {"message_id": 5, "channel_name": "shop", "message_date": "2024-01-01T10:00:00+00:00",
           "message_text": "Baby cream", "has_media": False, "image_path": None, "views": 3, "forwards": 0}
    root = os.path.join(scratch_dir, "data", "raw", "messages")
    folder = os.path.join(root, "2024-01-01", "shop")
    os.makedirs(folder)
    with open(os.path.join(folder, "message_5.json"), "w") as f:
        json.dump(rec, f, indent=2)
    with open(os.path.join(folder, "message_6.json"), "w") as f:
        f.write('{"message_id": 6')
    with open(os.path.join(folder, "message_7.json.tmp"), "w") as f:
        json.dump(rec, f)
    landed = lake.read_landed_folder(spark, root)
    paths = sorted(r.path for r in landed.collect())
    assert paths == ["data/raw/messages/2024-01-01/shop/message_5.json", "data/raw/messages/2024-01-01/shop/message_6.json"]
    rows = lake.lake_scan(landed).collect()
    assert [(r.path.rsplit("/", 1)[-1], r.message_id, r.views) for r in rows] == [("message_5.json", 5, 3)]
    bad = [(r.path.rsplit("/", 1)[-1], r.reason) for r in lake.lake_quarantine(landed).collect()]
    assert bad == [("message_6.json", "malformed")]


def test_missing_folders_read_as_empty(spark, scratch_dir):
    landed = lake.read_landed_folder(spark, f"{scratch_dir}/nowhere")
    assert landed.count() == 0 and lake.lake_scan(landed).count() == 0
    assert lake.read_lake(spark, f"{scratch_dir}/no-lake").count() == 0


def test_hot_folder_is_split_across_files(spark, scratch_dir):
    import datetime as dt

    # Made-up records: one busy channel-day and one quiet one.
    day = dt.datetime(2024, 1, 1, 8)
    rows = [(i, "busy", day, "t", False, None, 1, 0) for i in range(40)] + [(1, "quiet", day, "t", False, None, 1, 0)]
    records = spark.createDataFrame(
        rows,
        "message_id long, channel_name string, message_date timestamp, message_text string, "
        "has_media boolean, image_path string, views int, forwards int",
    )
    lake.write_lake(records, f"{scratch_dir}/lake", rows_per_file=10)
    busy = os.listdir(f"{scratch_dir}/lake/message_day=2024-01-01/channel=busy")
    quiet = os.listdir(f"{scratch_dir}/lake/message_day=2024-01-01/channel=quiet")
    assert len([f for f in busy if f.endswith(".json")]) >= 2
    assert len([f for f in quiet if f.endswith(".json")]) == 1
    assert lake.read_lake(spark, f"{scratch_dir}/lake").count() == 41


def test_neighbouring_folders_are_written_together(spark, scratch_dir):
    times = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") % 10 * 86_400)  # ten days
    records = spark.range(400).select(  # made-up records, 20 channels a day
        F.col("id").alias("message_id"),
        F.format_string("channel%02d", (F.col("id") / 10).cast("int") % 20).alias("channel_name"),
        times.alias("message_date"),
        F.lit("t").alias("message_text"),
        F.lit(False).alias("has_media"),
        F.lit(None).cast("string").alias("image_path"),
        F.lit(1).alias("views"),
        F.lit(0).alias("forwards"),
    )
    lake.write_lake(records, f"{scratch_dir}/lake")
    files = [(d, f) for d, _, names in os.walk(f"{scratch_dir}/lake/") for f in names if "message_day=" in d]
    assert len(files) == 200  # one file for each folder and nothing beside it
    tasks_of_days = {(os.path.basename(os.path.dirname(d)), f.split("-")[1]) for d, f in files}
    assert len(tasks_of_days) <= 10 + 8  # each of the 8 tasks shares at most one more day
    assert lake.read_lake(spark, f"{scratch_dir}/lake").exceptAll(records.select(
        F.to_date("message_date").alias("message_day"), *lake.LAKE_COLUMNS[1:])).isEmpty()


def _landed(spark, files):
    when = dt.datetime(2027, 1, 1)
    return spark.createDataFrame(
        [(p, when, bytearray(c.encode())) for p, c in files], "path string, modified_at timestamp, content binary"
    )


def test_very_long_texts_are_read(spark):
    # A made-up record with a text beyond what a variant holds.
    row = """concat('{"message_id": 1, "message_text": "', repeat('x', 21000000), '"}')"""
    landed = spark.range(1).selectExpr("'a.json' AS path", "timestamp'2027-01-01' AS modified_at", f"cast({row} AS binary) AS content")
    got = lake.lake_scan(landed).selectExpr("message_id", "length(message_text)").collect()
    assert [tuple(r) for r in got] == [(1, 21_000_000)]


def test_large_files_follow_the_rules_of_small_ones(spark):
    # Made-up file contents, short ones, parsed as large files are.
    one = '{"a": 1, "b": 2, "a": 3}'
    cases = {one: [{"a": "3", "b": "2"}], f"[{one}, {one}]": [{"a": "3", "b": "2"}] * 2, one + "] x": None,
             one + one: None, f"{one}, {one}": None, one[:-1]: None, "[1, 2]": None, f"[{one}, 2]": None, "[]": None, "3": None}
    texts = spark.createDataFrame([(t,) for t in cases], "t string")
    objects = lakejson.large_file_objects(F.col("t").cast("binary"))
    got = {r.t: r.o and json.loads(r.o) for r in texts.select("t", F.to_json(objects).alias("o")).collect()}
    assert got == {t: want and [{k: int(v) for k, v in o.items()} for o in want] for t, want in cases.items()}


def test_compaction_keeps_records_and_unknown_keys(spark, scratch_dir):
    # Made-up files of two folders.
    root = "data/raw/messages/2024-01-01"
    files = [(f"{root}/shop/message_{i}.json", json.dumps({"message_id": i, "message_text": "a\nb", "odd": [i]})) for i in range(20)]
    files += [(f"{root}/clinic/message_1.json", json.dumps([{"message_id": 1, "views": None}] * 2)), (f"{root}/clinic/bad.json", "{")]
    got = lake.compact_landed(_landed(spark, files), f"{scratch_dir}/one").collect()
    assert sorted((r.channel_folder, r.message_id) for r in got) == [("clinic", 1)] * 2 + [("shop", i) for i in range(20)]
    assert len({r.file for r in got}) == 2 and {r.day_folder for r in got} == {"2024-01-01"}
    assert {(r.channel_folder, *r["keys"]) for r in got} == {("clinic", "message_id", "views"), ("shop", "message_id", "message_text", "odd")}
    assert '"odd":[3]' in "".join(r.value for r in spark.read.text(f"{scratch_dir}/one").collect())
    split = lake.compact_landed(_landed(spark, files), f"{scratch_dir}/two", file_bytes=300)
    assert split.count() == 22 and split.where("channel_folder = 'shop'").select("file").distinct().count() > 1

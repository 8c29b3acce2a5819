"""Data tests, key rules and image jobs against pandas versions of their rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from channelmart.plans import images, quality

from . import brute

SCALES = ["sf0.01", "odd"]


def _tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _raw(scale):
    return pd.read_parquet(os.path.join(_tables(scale), "raw_messages.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_unique_not_null_and_source_checks(spark, scale):
    raw = _raw(scale)
    counts = raw["message_id"].dropna().astype("int64").value_counts()
    dup = {int(k): int(v) for k, v in counts[counts > 1].items()}
    got = {r.message_id: r.occurrences for r in quality.check_unique(spark, _tables(scale)).collect()}
    assert got == dup
    nn = {c: int(raw[c].isna().sum()) for c in ("message_id", "channel_name", "message_date")}
    got_nn = {r.column_name: r.failures for r in quality.check_not_null(spark, _tables(scale)).collect()}
    assert got_nn == nn
    checks = {(r.test_name, r.column_name): (r.failures, r.passed) for r in quality.source_checks(spark, _tables(scale)).collect()}
    assert checks[("unique", "message_id")] == (len(dup), len(dup) == 0)
    for c, n in nn.items():
        assert checks[("not_null", c)] == (n, n == 0)


@pytest.mark.parametrize("scale", SCALES)
def test_run_counts(spark, scale):
    raw = _raw(scale)
    got = {(r.channel_name, r.is_total): r.messages for r in quality.run_counts(spark, _tables(scale)).collect()}
    want = {(k, False): int(v) for k, v in raw["channel_name"].value_counts(dropna=False).items()}
    want = {((None if pd.isna(k[0]) else k[0]), False): v for k, v in want.items()}
    want[(None, True)] = len(raw)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_load_conflicts(spark, scale):
    landed = pd.read_parquet(os.path.join(_tables(scale), "landed_files.parquet"))
    records, _ = brute.lake_records(landed)
    loaded = set(_raw(scale)["message_id"].dropna().astype("int64"))
    ids = pd.Series([r[1] for r in records if r[1] is not None]).value_counts()
    want = []
    for r in records:
        path, mid, chan = r[0], r[1], r[2]
        reason = (
            "null_id" if mid is None else "null_channel" if chan is None
            else "already_loaded" if mid in loaded else "repeated_in_batch" if ids.get(mid, 0) > 1 else None
        )
        if reason:
            want.append((path, mid, chan, reason))
    got = [tuple(r) for r in quality.load_conflicts(spark, _tables(scale)).collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("scale", SCALES)
def test_warehouse_invariants_hold(spark, scale):
    rows = quality.warehouse_invariants(spark, _tables(scale)).collect()
    assert len(rows) == 5 and all(r.passed for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_image_jobs(spark, scale):
    t = _tables(scale)
    raw = _raw(scale)
    ok = raw.dropna(subset=["message_id", "channel_name", "message_date"])
    cands = ok[ok["image_path"].notna() & (ok["image_path"] != "")]
    assert images.image_candidates(spark, t).count() == len(cands)
    files = pd.read_parquet(os.path.join(t, "image_files.parquet"))
    sizes = {p: len(c) for p, c in zip(files["image_path"], files["content"])}
    attach = {(r.message_id, r.image_path): (r.found, r.bytes) for r in images.image_attach(spark, t).collect()}
    want = {(int(m), p): (p in sizes, sizes.get(p)) for m, p in set(zip(cands["message_id"], cands["image_path"]))}
    assert attach == want

    def defect(c: bytes):
        if len(c) == 0:
            return "empty"
        sigs = (b"\xff\xd8\xff", b"\x89PNG\r\n\x1a\n", b"GIF87a", b"GIF89a")
        if any(c.startswith(s) for s in sigs) or (c[:4] == b"RIFF" and c[8:12] == b"WEBP"):
            return None
        return "unknown_format"

    want_bad = {p: (len(c), defect(bytes(c))) for p, c in zip(files["image_path"], files["content"]) if defect(bytes(c))}
    got_bad = {r.image_path: (r.bytes, r.reason) for r in images.undecodable_images(spark, t).collect()}
    assert got_bad == want_bad

    health = images.image_health_by_channel(spark, t).collect()
    assert all(r.candidates == r.missing + r.pending + r.failed + r.detected for r in health)
    assert sum(r.missing for r in health) == sum(1 for k, v in want.items() if not v[0])


@pytest.mark.parametrize("scale", SCALES)
def test_orphan_images(spark, scale):
    t = _tables(scale)
    files = pd.read_parquet(os.path.join(t, "image_files.parquet"))
    landed = pd.read_parquet(os.path.join(t, "landed_files.parquet"))
    records, _ = brute.lake_records(landed)
    refs = set(_raw(scale)["image_path"].dropna()) | {r[6] for r in records if r[6] is not None}
    want = sorted(p for p in files["image_path"] if p not in refs)
    got = sorted(r.image_path for r in images.orphan_images(spark, t).collect())
    assert got == want


def test_image_folder_reader(spark, scratch_dir):
    from channelmart.sources.images import read_image_folder

    # Made-up image files in the collector's folder layout.
    root = os.path.join(scratch_dir, "data", "raw", "images", "shop")
    os.makedirs(root)
    with open(os.path.join(root, "1_20240101_000000.jpg"), "wb") as f:
        f.write(b"\xff\xd8\xff" + b"x" * 10)
    with open(os.path.join(root, "2_20240101_000000.png"), "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n")
    got = {r.image_path: len(r.content) for r in read_image_folder(spark, os.path.join(scratch_dir, "data", "raw", "images")).collect()}
    assert got == {"data/raw/images/shop/1_20240101_000000.jpg": 13, "data/raw/images/shop/2_20240101_000000.png": 8}


def test_run_counts_of_an_empty_table(spark):
    from channelmart.operators import quality as q

    empty = spark.createDataFrame([], "message_id long, channel_name string")
    assert [tuple(r) for r in q.run_counts(empty).collect()] == [(None, True, 0)]


@pytest.mark.parametrize("scale", SCALES)
def test_fetched_images_are_stored_once(spark, scale, scratch_dir):
    t = _tables(scale)
    files = pd.read_parquet(os.path.join(t, "image_files.parquet"))
    sizes = {p: len(c) for p, c in zip(files["image_path"], files["content"])}
    fetches = pd.read_parquet(os.path.join(t, "image_fetches.parquet"))
    good = fetches[fetches["payload"].notna() & fetches["image_path"].notna()].sort_values("fetched_at", kind="stable")
    new = {p: len(c) for p, c in zip(good["image_path"][::-1], good["payload"][::-1]) if p not in sizes}
    got = images.image_store_write(spark, t, f"{scratch_dir}/added").collect()
    added = {r.image_path: len(r.content) for r in spark.read.parquet(f"{scratch_dir}/added").collect()}
    assert added == new
    tried, after = set(fetches["image_path"]), sizes | new
    assert all(r.image_bytes == after.get(r.image_path) and (r.image_path not in tried or r.image_path in after) for r in got if r.image_path)
    from channelmart.plans import feed

    paths = sorted(r.image_path for r in feed.feed_normalize(spark, t).collect() if r.image_path)
    assert sorted(r.image_path for r in got if r.image_path) == [p for p in paths if p not in tried or p in after]
    again = images.image_store_write(spark, t, f"{scratch_dir}/added").collect()
    assert sorted(map(str, again)) == sorted(map(str, got)) and spark.read.parquet(f"{scratch_dir}/added").count() == len(new)

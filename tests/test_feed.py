"""Feed operators against pandas versions of the same rules, at scale 0.01 and on odd rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from channelmart.plans import feed

SCALES = ["sf0.01", "odd"]


def _feed(scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pdf = pd.read_parquet(os.path.join(tables, "feed_messages.parquet"))
    for c in ("posted_at", "fetched_at"):
        pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return tables, pdf


def _name(pdf):
    user = pdf["channel_username"].where(pdf["channel_username"].fillna("") != "", None)
    picked = user.fillna(pdf["channel_title"])
    return picked.str.replace(" ", "_", regex=False).str.lower()


def _nn(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _rows(df):
    return sorted((tuple(_nn(x) for x in r) for r in df.itertuples(index=False)), key=lambda r: tuple((x is None, str(x)) for x in r))


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", SCALES)
def test_feed_scan(spark, scale):
    tables, pdf = _feed(scale)
    watch = pd.read_parquet(os.path.join(tables, "watchlist.parquet"))
    handles = {h.strip().removeprefix("@").lower() for h in watch["handle"]}
    handles.discard("")
    want = pdf[pdf["channel_username"].fillna("").str.lower().isin(handles) & pdf["channel_username"].notna()]
    got = feed.feed_scan(spark, tables)
    assert got.count() == len(want)
    assert _spark_rows(got.select("id", "channel_username", "fetched_at")) == _rows(
        want[["id", "channel_username", "fetched_at"]]
    )


@pytest.mark.parametrize("scale", SCALES)
def test_image_paths(spark, scale):
    tables, pdf = _feed(scale)
    name = _name(pdf)
    out = []
    for i, n, kind, mime, posted in zip(pdf["id"], name, pdf["media_kind"], pdf["mime_type"], pdf["posted_at"]):
        ext = None
        if kind == "photo":
            ext = ".jpg"
        elif kind == "document" and isinstance(mime, str) and mime.startswith("image/"):
            ext = "." + mime.rsplit("/", 1)[-1]
        path = None if ext is None else f"data/raw/images/{n}/{i}_{posted:%Y%m%d_%H%M%S}{ext}"
        out.append((i, n, _nn(kind), _nn(mime), path))
    got = _spark_rows(feed.image_paths(spark, tables))
    assert got == sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", SCALES)
def test_latest_per_channel(spark, scale):
    tables, pdf = _feed(scale)
    pdf = pdf.assign(channel_name=_name(pdf), _v=pdf["views"].fillna(-1))
    pdf = pdf.sort_values(["fetched_at", "_v"], ascending=False, kind="stable")
    one = pdf.drop_duplicates(["channel_name", "id"])
    top = one.sort_values("id", ascending=False).groupby("channel_name").head(100)
    got = feed.latest_per_channel(spark, tables)
    assert _spark_rows(got.select("channel_name", "id", "fetched_at")) == _rows(
        top[["channel_name", "id", "fetched_at"]]
    )


@pytest.mark.parametrize("scale", SCALES)
def test_refetch_view_growth(spark, scale):
    tables, pdf = _feed(scale)
    pdf = pdf.assign(channel_name=_name(pdf))
    rows = []
    for (n, i), g in pdf.groupby(["channel_name", "id"]):
        times = sorted(g["fetched_at"].unique())
        if len(times) < 2:
            continue
        first = g[g["fetched_at"] == times[0]]["views"].max()
        last = g[g["fetched_at"] == times[-1]]["views"].max()
        first, last = _nn(first), _nn(last)
        growth = None if first is None or last is None else int(last - first)
        rows.append((n, i, len(times), first, last, growth))
    got = feed.refetch_view_growth(spark, tables).select(
        "channel_name", "id", "fetches", "first_views", "last_views", "view_growth"
    )
    norm = lambda rs: sorted((tuple(None if x is None else (int(x) if not isinstance(x, str) else x) for x in r) for r in rs), key=str)
    assert norm(tuple(r) for r in got.collect()) == norm(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_channel_aliases_and_duplicates(spark, scale):
    tables, pdf = _feed(scale)
    pdf = pdf.assign(channel_name=_name(pdf))
    aliases = {r.channel_name: r for r in feed.channel_aliases(spark, tables).collect()}
    for n, g in pdf.groupby("channel_name"):
        r = aliases[n]
        assert r.messages == len(g)
        assert r.usernames == sorted(set(g["channel_username"].dropna()))
        assert r.titles == sorted(set(g["channel_title"]))
        assert r.variants == len(set(zip(g["channel_username"].fillna("\0null"), g["channel_title"])))
    raw = pd.read_parquet(os.path.join(tables, "feed_messages.parquet"))
    sizes = raw.astype(str).groupby(list(raw.columns)).size()
    assert sorted(feed.feed_duplicates(spark, tables).toPandas()["copies"]) == sorted(sizes[sizes > 1])

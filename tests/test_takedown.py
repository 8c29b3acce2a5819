"""Taking one channel out of a store, also after a stop half-way."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from channelmart.plans import takedown

ROWS = "folder string, channel_name string, n int"


def _files(folder: str) -> dict[str, float]:
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/folder=*/*.parquet")}


@pytest.fixture()
def store(spark, scratch_dir):
    rows = [("2024-01", "a", 1), ("2024-01", "b", 2), ("2024-02", "b", 3), ("2024-03", "a", 4), ("2024-02", None, 5)]
    takedown.write_store(spark.createDataFrame(rows, ROWS), f"{scratch_dir}/store")
    return f"{scratch_dir}/store"


def test_only_folders_with_the_channel_are_written(spark, scratch_dir, store):
    before = _files(store)
    mark = takedown.rows_where(takedown.F.col("channel_name") == "a")
    assert takedown.take_out(spark, store, mark, f"{scratch_dir}/work") == (2, 3)
    after = _files(store)
    assert {p for p in before if "2024-02" in p} == {p for p in after if before.get(p) == after[p]}
    assert {(n, c) for _, c, n in takedown.read_store(spark, store).select("folder", "channel_name", "n").collect()} == {(2, "b"), (3, "b"), (5, None)}
    assert takedown.take_out(spark, store, mark, f"{scratch_dir}/work") == (0, 3)
    assert _files(store) == after


def test_a_stopped_request_is_finished(spark, scratch_dir, store, monkeypatch):
    mark = takedown.rows_where(takedown.F.col("channel_name") == "a")

    def lose_a_folder(rows, store_dir):
        spark.createDataFrame([], "channel_name string, n int").write.mode("overwrite").parquet(f"{store_dir}/folder=2024-01")
        raise OSError("stopped for this test")

    with monkeypatch.context() as patch:
        patch.setattr(takedown, "write_store", lose_a_folder)
        with pytest.raises(OSError):
            takedown.take_out(spark, store, mark, f"{scratch_dir}/work")
    assert takedown.take_out(spark, store, mark, f"{scratch_dir}/work") == (2, 3)
    assert {r.n for r in takedown.read_store(spark, store).collect()} == {2, 3, 5}


def test_landed_files_lose_the_channels_records(spark):
    """Made-up files: in the channel's folder, with some of its records, with nothing else, and unreadable."""
    one, two = ({"message_id": i, "channel_name": c, "extra": "ü"} for i, c in ((1, "a"), (2, "b")))
    root, when = "data/raw/messages/2024-01-01", dt.datetime(2024, 1, 1)
    content = {
        f"{root}/a/x.txt": "anything",
        f"{root}/b/mixed.json": json.dumps([one, two]),
        f"{root}/b/wrong.json": json.dumps(one),
        f"{root}/b/right.json": json.dumps(two),
        f"{root}/b/broken.json": '{"channel_name": "a"',
    }
    files = spark.createDataFrame([(p, when, bytearray(c.encode())) for p, c in content.items()], "path string, modified_at timestamp, content binary")
    got = {r.path.removeprefix(root): r for r in takedown.files_of("a")(files).collect()}
    assert {p for p, r in got.items() if r["_gone"]} == {"/a/x.txt", "/b/wrong.json"}
    assert {p for p, r in got.items() if r["_changed"] and not r["_gone"]} == {"/b/mixed.json"}
    assert json.loads(bytes(got["/b/mixed.json"].content)) == [two]
    assert bytes(got["/b/right.json"].content).decode() == content[f"{root}/b/right.json"]

"""PNG decoding, tile detection, and labels added to stored facts, against plain Python."""

from __future__ import annotations

import glob
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from channelmart.functions import png
from channelmart.operators import enrich, tiles
from channelmart.plans import images
from channelmart.sources.tables import read_table
from channelmart.streaming.images import ImageLabeller, start_image_labelling
from tests.test_streaming import arrivals


def _png(pixels: np.ndarray, filters: list[int], form=(8, 0, 0, 0, 0)) -> bytes:
    """A made-up PNG file whose rows use the given filters in turn."""
    height, width = pixels.shape
    data, above = bytearray(), [0] * width
    for y in range(height):
        row = pixels[y].tolist()
        kind = filters[y % len(filters)]
        data.append(kind)
        for x, value in enumerate(row):
            left, up, corner = (row[x - 1] if x else 0), above[x], (above[x - 1] if x else 0)
            guess = left + up - corner
            paeth = min((left, up, corner), key=lambda v: abs(guess - v))
            data.append((value - (0, left, up, (left + up) // 2, paeth)[kind]) % 256)
        above = row
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", width, height, *form))]
    packed = zlib.compress(bytes(data))
    chunks += [(b"IDAT", packed[:20]), (b"IDAT", packed[20:]), (b"IEND", b"")]
    return png.SIGNATURE + b"".join(struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b)) for k, b in chunks)


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [4, 3, 2, 1, 0]])
def test_pixels_come_back_from_every_filter(filters):
    pixels = np.random.default_rng(len(filters) + filters[0]).integers(0, 256, (17, 24), dtype=np.uint8)
    assert (png.grey_pixels(_png(pixels, filters)) == pixels).all()


def test_incomplete_and_foreign_files_are_refused():
    whole = _png(np.full((8, 8), 7, np.uint8), [0])
    broken = whole[:45] + bytes([whole[45] ^ 1]) + whole[46:]
    for content in (b"", b"<html>", whole[:-1], whole[:40], whole + b"x", broken, _png(np.zeros((8, 8), np.uint8), [0], (8, 2, 0, 0, 0))):
        with pytest.raises(ValueError):
            png.grey_pixels(content)


def _plain_classes(content: bytes, weights: list) -> list[int]:
    pixels, found = png.grey_pixels(content).tolist(), []
    for top in range(0, len(pixels) - 7, 8):
        for left in range(0, len(pixels[0]) - 7, 8):
            tile = [v for row in pixels[top : top + 8] for v in row[left : left + 8]]
            score, number = max((sum(w * v for w, v in zip(r.weights, tile)), -r.class_id) for r in weights)
            found += [-number] if score > 1000 else []
    return found


@pytest.fixture(scope="module")
def labelled(spark, sf0001):
    """Labels of the newly fetched images by plain Python: path to message id and names."""
    stored = {r.image_path for r in read_table(spark, sf0001, "image_files").select("image_path").collect()}
    weights = read_table(spark, sf0001, "detector_weights").collect()
    names = {r.class_id: r.class_name for r in read_table(spark, sf0001, "object_classes").collect()}
    first = {}
    for r in sorted(read_table(spark, sf0001, "image_fetches").where("payload is not null").collect(), key=lambda r: r.fetched_at):
        if r.image_path not in stored:
            first.setdefault(r.image_path, r)
    out, failed = {}, 0
    for path, r in first.items():
        try:
            out[path] = (r.message_id, sorted({names[c] for c in _plain_classes(bytes(r.payload), weights) if c in names}))
        except ValueError:
            failed += 1
    assert out and failed
    return out


def test_new_labels_reach_their_rows_alone(spark, sf0001, scratch_dir, labelled):
    got = images.enrich_new_images(spark, sf0001, scratch_dir)
    want = Counter()
    for r in images.fct_enriched(spark, sf0001).collect():
        new = labelled.get(r.image_path)
        objects = new[1] if new and new[0] == r.message_id else r.detected_objects
        want[str((*r[:-2], objects, None if objects is None else len(objects)))] += 1
    assert Counter(str(tuple(r)) for r in got.collect()) == want


def test_labels_rewrite_only_the_months_they_belong_to(spark, sf0001, scratch_dir):
    fact_dir, schema = f"{scratch_dir}/fact", "message_id long, image_path string, detected_objects array<string>, object_count int"
    images.write_labelled_fact(images.fct_enriched(spark, sf0001), fact_dir)
    row = images.read_labelled_fact(spark, fact_dir).where("image_path > ''").orderBy("message_timestamp").first()
    new = spark.createDataFrame([(row.message_id, row.image_path, ["made-up label"], 1), (-5, "no such image", [], 0)], schema)

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{fact_dir}/*/*.parquet")}

    before, rows = files(), images.read_labelled_fact(spark, fact_dir).count()
    assert images.add_labels(spark, fact_dir, new, f"{scratch_dir}/staging") == [row[images.MONTH]]
    after = files()
    assert {f for f in before if after.get(f) != before[f]} == {f for f in before if f"={row[images.MONTH]}/" in f}
    fact = images.read_labelled_fact(spark, fact_dir)
    assert fact.count() == rows and fact.where("array_contains(detected_objects, 'made-up label')").count() >= 1
    assert images.add_labels(spark, fact_dir, new, f"{scratch_dir}/staging") == [] and files() == after


@pytest.mark.parametrize("slices", [1, 6])
def test_streamed_labels_equal_plain_ones(spark, sf0001, scratch_dir, labelled, slices):
    classes = read_table(spark, sf0001, "object_classes")
    earlier = enrich.detection_summary(read_table(spark, sf0001, "detector_output"), classes)
    stored, weights = read_table(spark, sf0001, "image_files"), read_table(spark, sf0001, "detector_weights")
    labeller = ImageLabeller(spark, f"{scratch_dir}/state", weights, stored)
    stream = arrivals(spark, read_table(spark, sf0001, "image_fetches"), "fetched_at", f"{scratch_dir}/in", slices)
    for _ in range(2):
        start_image_labelling(stream, labeller, f"{scratch_dir}/ckpt").awaitTermination()
    want = {r.image_path: (r.message_id, r.detected_objects) for r in earlier.collect()} | labelled
    got = labeller.result(earlier, classes).collect()
    assert {r.image_path: (r.message_id, r.detected_objects) for r in got} == want and len(got) == len(want)
    assert all(r.object_count == len(r.detected_objects) for r in got)
    assert labeller.runs().where("error is not null").count() > 0


def test_an_empty_batch_of_images_gives_no_runs(spark, sf0001):
    none = spark.createDataFrame([], "image_path string, message_id long, run_at timestamp, content binary")
    assert tiles.detect_tiles(none, read_table(spark, sf0001, "detector_weights")).count() == 0

"""Batch object detection over stored images, run inside Spark tasks.

The detector is supplied by the caller as a factory: ``factory()`` returns a
callable mapping an image's bytes to the class ids of its boxes (raising on
an image it cannot read). The factory runs once per task, so model weights
load once per task, not per image. Rows go to Python in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Detector = Callable[[bytes], Iterable[int]]
DetectorFactory = Callable[[], Detector]

#: Schema of detector output rows: one row per processed image.
RUN_SCHEMA = (
    "image_path string, message_id bigint, run_at timestamp, class_ids array<int>, error string"
)


def _run_batches(factory: DetectorFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = factory()
        for pdf in batches:
            ids, errors = [], []
            for content in pdf["content"]:
                try:
                    ids.append([int(c) for c in detect(bytes(content))])
                    errors.append(None)
                except Exception as exc:
                    ids.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "image_path": pdf["image_path"],
                    "message_id": pdf["message_id"],
                    "run_at": pdf["run_at"],
                    "class_ids": ids,
                    "error": errors,
                }
            )

    return run


def detect_objects(images: DataFrame, factory: DetectorFactory) -> DataFrame:
    """Run the detector on ``(image_path, message_id, content)`` rows.

    Returns ``image_path, message_id, run_at, class_ids, error``: the class of
    every box in box order, or null ids and the error for an image that fails.
    One failing image never fails the job.
    """
    rows = images.select(
        "image_path", "message_id", "content", F.current_timestamp().alias("run_at")
    )
    return rows.mapInPandas(_run_batches(factory), RUN_SCHEMA)

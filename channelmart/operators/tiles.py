"""Object detection by tile: each 8 by 8 tile of an image is compared with a pattern of every class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..functions.png import grey_pixels
from .detect import RUN_SCHEMA

SIDE = 8
#: Score that a tile has to exceed to show a class.
THRESHOLD = 1000


def image_tiles(pixels: np.ndarray) -> np.ndarray:
    """The whole tiles of an image from the top left, one row of pixels each."""
    down, across = (n // SIDE for n in pixels.shape)
    cut = pixels[: down * SIDE, : across * SIDE].reshape(down, SIDE, across, SIDE)
    return cut.swapaxes(1, 2).reshape(-1, SIDE * SIDE)


def shown_classes(tiles: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class with the highest score for each tile, or -1; ``classes`` ascend, so ties go to the smallest."""
    if not len(tiles) or not len(classes):
        return np.full(len(tiles), -1)
    scores = tiles.astype(np.float64) @ weights.T  # whole numbers far below 2**53: exact
    best = scores.argmax(axis=1)
    return np.where(scores[np.arange(len(tiles)), best] > THRESHOLD, classes[best], -1)


def detect_tiles(images: DataFrame, weights: DataFrame) -> DataFrame:
    """Detector runs over ``images`` (image_path, message_id, run_at, content).

    ``weights`` holds the pattern of each class (class_id, weights), one row for each of the
    detector's classes. All tiles of an Arrow batch are scored by one matrix product. An
    image that cannot be read gives an error and null class ids, and the job carries on.
    """
    model = weights.orderBy("class_id").toPandas()
    classes = model["class_id"].to_numpy(np.int64)
    patterns = np.array(model["weights"].tolist(), np.float64).reshape(-1, SIDE * SIDE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tiles, errors = [], []
            for content in batch["content"]:
                try:
                    tiles.append(image_tiles(grey_pixels(bytes(content or b""))))
                    errors.append(None)
                except ValueError as exc:
                    tiles.append(np.empty((0, SIDE * SIDE), np.uint8))
                    errors.append(str(exc))
            shown = shown_classes(np.concatenate(tiles), classes, patterns) if tiles else np.empty(0)
            ends = np.cumsum([len(t) for t in tiles]).tolist()
            ids = [None if error else [int(c) for c in shown[end - len(t) : end] if c >= 0] for t, end, error in zip(tiles, ends, errors)]
            yield batch[["image_path", "message_id", "run_at"]].assign(class_ids=ids, error=errors)

    return images.select("image_path", "message_id", "run_at", "content").mapInPandas(run, RUN_SCHEMA)

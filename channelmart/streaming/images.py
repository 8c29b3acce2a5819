"""Label images as they are fetched, and keep the latest detections up to date.

The stream brings fetch attempts in the order in which they ended. The first payload of a
path becomes its image, unless the store has one already; later ones are ignored. Each
micro-batch runs the detector on its new images only and writes their runs, failures
included, to a folder of its own. A replayed batch replaces that folder and sees the same
earlier ones, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import enrich
from ..operators.detect import RUN_SCHEMA
from ..operators.tiles import detect_tiles
from ..session import utc_session
from .batches import BatchTables


class ImageLabeller:
    """The ``foreachBatch`` body; ``stored`` holds the image_path of images stored before the stream."""

    def __init__(self, spark: SparkSession, state_dir: str, weights: DataFrame, stored: DataFrame):
        self.spark = spark
        self.tables = BatchTables(spark, state_dir)
        self.weights = weights
        self.stored = stored.select("image_path")
        self.schema = StructType.fromDDL(RUN_SCHEMA)

    def __call__(self, fetches: DataFrame, batch_id: int) -> None:
        utc_session(self.spark)
        known = self.stored.union(self.tables.before("runs", self.schema, batch_id).select("image_path"))
        # the paths of one micro-batch, bounded by the stream's files per trigger, go to the known ones
        fetched = fetches.filter(F.col("payload").isNotNull()).select("image_path").distinct()
        seen = known.join(F.broadcast(fetched), "image_path", "left_semi")
        new = enrich.newly_fetched(fetches, seen).withColumnRenamed("stored_at", "run_at")
        self.tables.write(detect_tiles(new, self.weights), "runs", batch_id)

    def runs(self) -> DataFrame:
        """All detector runs so far; ``error`` tells why an image could not be read."""
        return self.tables.read("runs", self.schema).select(*self.schema.fieldNames())

    def result(self, earlier: DataFrame, classes: DataFrame) -> DataFrame:
        """The ``earlier`` detection summary, with each image labelled here added or in place of its row."""
        labelled = enrich.detection_summary(self.runs(), classes)
        return enrich.replace_detections(earlier, labelled)


def start_image_labelling(
    fetches: DataFrame, labeller: ImageLabeller, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = fetches.writeStream.foreachBatch(labeller).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

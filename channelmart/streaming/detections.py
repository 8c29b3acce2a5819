"""Streaming merge of detector results into the latest-detection table.

Each micro-batch of detector runs is reduced to one row per image (its
latest successful run time, smallest message id and merged names), merged
with the stored rows of the same images only, and written as that batch's
changes. The table is the newest row per image across batches, so its
content does not depend on how runs are split into batches. Failed runs
never replace a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from ..operators import enrich
from ..session import utc_session
from .batches import BATCH_COLUMN, BatchTables

STATE = StructType(
    [
        StructField("image_path", StringType()),
        StructField("run_at", TimestampType()),
        StructField("message_id", LongType()),
        StructField("names", ArrayType(StringType())),
    ]
)


class DetectionMerger:
    """The ``foreachBatch`` body; ``classes`` is the detector's class-name table."""

    def __init__(self, spark: SparkSession, state_dir: str, classes: DataFrame):
        self.spark = spark
        self.tables = BatchTables(spark, state_dir)
        self.classes = classes

    def __call__(self, runs: DataFrame, batch_id: int) -> None:
        utc_session(self.spark)
        fresh = enrich.latest_runs(enrich.named_successful_runs(runs, self.classes)).persist()
        try:
            images = fresh.select("image_path")
            touched = self.tables.before("detections", STATE, batch_id).join(
                images, "image_path", "left_semi"
            )
            merged = enrich.latest_runs(self._current(touched).unionByName(fresh))
            self.tables.write(merged.select(*STATE.fieldNames()), "detections", batch_id)
        finally:
            fresh.unpersist()

    @staticmethod
    def _current(state: DataFrame) -> DataFrame:
        newest = state.groupBy("image_path").agg(
            F.max_by(F.struct(*STATE.fieldNames()), BATCH_COLUMN).alias("s")
        )
        return newest.select("s.*")

    def result(self) -> DataFrame:
        """The detections table: ``image_path, message_id, detected_objects, object_count``."""
        return enrich.summarize(self._current(self.tables.read("detections", STATE)))


def start_detection_merge(
    runs: DataFrame, merger: DetectionMerger, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = runs.writeStream.foreachBatch(merger).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

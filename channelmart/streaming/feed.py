"""Streaming de-duplication of the channel feed: each message's first fetched copy.

A message is a (canonical channel name, id). Each micro-batch picks, per
message, the copy with the earliest ``fetched_at`` (then the most views, null
lowest), and emits it unless an earlier batch emitted the message. Refetches
months later are still recognised: emitted keys are kept without expiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.feed import with_channel_name
from ..session import utc_session
from .batches import BatchTables

KEYS = ["channel_name", "id"]
OUTPUT_COLUMNS = [
    "channel_name",
    "id",
    "posted_at",
    "body",
    "media_kind",
    "mime_type",
    "views",
    "forwards",
    "fetched_at",
]
EMITTED_KEYS = StructType([StructField("channel_name", StringType()), StructField("id", LongType())])


def first_copies(rows: DataFrame) -> DataFrame:
    """Per message, the earliest fetched copy; ties go to the most views (null lowest)."""
    named = with_channel_name(rows)
    rest = [c for c in OUTPUT_COLUMNS if c not in KEYS + ["fetched_at", "views"]]
    order = F.struct(
        F.col("fetched_at"),
        F.col("views").isNull().alias("_no_views"),
        (-F.col("views").cast("bigint")).alias("_neg_views"),
        F.col("views"),
        *rest,
    )
    best = named.groupBy(*KEYS).agg(F.min(order).alias("b"))
    return best.select(*KEYS, "b.*").select(*OUTPUT_COLUMNS)


class FeedDeduplicator:
    """The ``foreachBatch`` body; emitted messages are stored per batch under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.tables = BatchTables(spark, state_dir)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        utc_session(self.spark)
        best = first_copies(rows).persist()
        try:
            keys = best.select(*KEYS)
            emitted = (
                self.tables.before("emitted", self._schema(rows), batch_id)
                .select(*KEYS)
                .join(keys, KEYS, "left_semi")
            )
            self.tables.write(best.join(emitted, KEYS, "left_anti"), "emitted", batch_id)
        finally:
            best.unpersist()

    def _schema(self, rows: DataFrame) -> StructType:
        named = with_channel_name(rows).select(*OUTPUT_COLUMNS)
        return named.schema

    def result(self, feed_schema: StructType) -> DataFrame:
        """Every emitted message, one row each."""
        named = with_channel_name(self.spark.createDataFrame([], feed_schema)).select(*OUTPUT_COLUMNS)
        return self.tables.read("emitted", named.schema).select(*OUTPUT_COLUMNS)


def start_feed_dedup(
    rows: DataFrame, dedup: FeedDeduplicator, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(dedup).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

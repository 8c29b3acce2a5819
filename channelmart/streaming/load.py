"""Incremental load of landed lake files into the raw table.

Landed files arrive as a stream of ``(path, modified_at, content)`` rows in
write order. Each micro-batch:

1. keeps the first arrival of each path not seen in earlier batches;
2. quarantines unreadable ``.json`` files and parses the rest;
3. appends records whose id and channel are set and whose id is neither in
   the raw table nor appended earlier, the first to arrive winning per id;
4. updates running message totals per channel and per posting day.

No record is dropped for its age: there is no watermark. State lives in
tables keyed by batch id (see ``BatchTables``) and in the raw table's
per-batch load folders, so a replayed batch rewrites only its own output.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from ..operators import quality
from ..plans import ingest
from ..schemas import RECORD_FIELDS
from ..session import utc_session
from ..sources import lake
from .batches import BatchTables

SEEN = StructType([StructField("path", StringType()), StructField("modified_at", TimestampType())])
QUARANTINE = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)
CHANNEL_TOTALS = StructType(
    [StructField("channel_name", StringType()), StructField("messages", LongType())]
)
DAILY_TOTALS = StructType(
    [StructField("message_day", DateType()), StructField("messages", LongType())]
)


def _running_totals(previous: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    return (
        previous.select(key, "messages")
        .unionByName(delta.select(key, "messages"))
        .groupBy(key)
        .agg(F.sum("messages").cast("bigint").alias("messages"))
    )


class IncrementalLoader:
    """The ``foreachBatch`` body of the incremental load.

    ``raw_dir`` is the raw table (see ``plans.ingest``); this stream's loads go
    to ``load_batch=<name>-<stream id>-<batch id>`` folders. The stream id is drawn
    once and kept in ``state_dir``, so several streams can load one raw table and a
    restart finds its own folders. Loads are stamped with the batch's time
    on the load clock (``clock_offset_hours`` ahead of UTC). ``state_dir`` holds the seen
    paths, the quarantine and the running totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        state_dir: str,
        name: str = "stream",
        clock_offset_hours: int = quality.LOAD_CLOCK_OFFSET_HOURS,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.tables = BatchTables(spark, state_dir)
        self.name = f"{name}-{self._stream_id(state_dir)}"
        self.clock = f"{'+' if clock_offset_hours >= 0 else '-'}{abs(clock_offset_hours):02d}:00"

    def _stream_id(self, state_dir: str) -> str:
        """The id kept with the stream's state; a new one for new state."""
        folder = f"{state_dir.rstrip('/')}/stream_id"
        try:
            return self.spark.read.text(folder).first()[0]
        except AnalysisException as exc:
            if not lake.is_missing_path(exc):
                raise
        drawn = uuid.uuid4().hex[:12]
        self.spark.createDataFrame([(drawn,)], "value string").coalesce(1).write.text(folder)
        return drawn

    def load_label(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    def __call__(self, arrivals: DataFrame, batch_id: int) -> None:
        spark = self.spark
        utc_session(spark)
        first = arrivals.groupBy("path").agg(F.min(F.struct("modified_at", "content")).alias("v"))
        first = first.select("path", "v.modified_at", "v.content").persist()
        # State lookups touch only this batch's keys and the state's key column.
        seen = (
            self.tables.before("seen_paths", SEEN, batch_id)
            .select("path")
            .join(first.select("path"), "path", "left_semi")
        )
        new = first.join(seen, "path", "left_anti").persist()
        parsed = lake.parse_files(lake.json_files(new)).persist()  # once for the quarantine and the records
        try:
            self.tables.write(new.select("path", "modified_at"), "seen_paths", batch_id)
            self.tables.write(lake.quarantine(parsed), "quarantine", batch_id)
            records = lake.scan_records(parsed)
            loaded = ingest.read_raw(spark, self.raw_dir, with_load=True).filter(
                F.col(ingest.LOAD_COLUMN) != self.load_label(batch_id)
            )
            batch_ids = records.select("message_id").filter(F.col("message_id").isNotNull()).distinct()
            known = loaded.select("message_id").join(batch_ids, "message_id", "left_semi")
            order = [F.col("modified_at"), F.col("path"), F.col("pos")]
            accepted = quality.accept_new_records(records, known, order)
            # Stamped on the raw table's load clock: wall-clock time at its UTC offset.
            stamp = F.convert_timezone(F.lit("UTC"), F.lit(self.clock), F.localtimestamp())
            rows = accepted.select(*RECORD_FIELDS).withColumn("loaded_at", stamp)
            ingest.write_load(rows, self.raw_dir, self.load_label(batch_id))
            appended = ingest.read_raw(spark, self.raw_dir, with_load=True).filter(
                F.col(ingest.LOAD_COLUMN) == self.load_label(batch_id)
            )
            by_channel = appended.groupBy("channel_name").agg(F.count(F.lit(1)).alias("messages"))
            prev_c = self.tables.latest_before("channel_totals", CHANNEL_TOTALS, batch_id)
            self.tables.write(
                _running_totals(prev_c, by_channel, "channel_name"), "channel_totals", batch_id
            )
            by_day = (
                appended.filter(F.col("message_date").isNotNull())
                .groupBy(F.to_date("message_date").alias("message_day"))
                .agg(F.count(F.lit(1)).alias("messages"))
            )
            prev_d = self.tables.latest_before("daily_totals", DAILY_TOTALS, batch_id)
            self.tables.write(_running_totals(prev_d, by_day, "message_day"), "daily_totals", batch_id)
        finally:
            parsed.unpersist()
            new.unpersist()
            first.unpersist()

    # Results -------------------------------------------------------------

    def appended(self) -> DataFrame:
        """Rows this stream appended to the raw table."""
        rows = ingest.read_raw(self.spark, self.raw_dir, with_load=True)
        return rows.filter(F.startswith(F.col(ingest.LOAD_COLUMN), F.lit(f"{self.name}-"))).drop(
            ingest.LOAD_COLUMN
        )

    def quarantined(self) -> DataFrame:
        return self.tables.read("quarantine", QUARANTINE).drop("batch_id")

    def channel_totals(self) -> DataFrame:
        return self.tables.latest_version("channel_totals", CHANNEL_TOTALS)

    def daily_totals(self) -> DataFrame:
        return self.tables.latest_version("daily_totals", DAILY_TOTALS)


#: Schema of Spark's binary file source.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def stream_landed_folder(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Newly landed ``*.json`` files under ``folder`` as a stream of ``(path, modified_at, content)``.

    The file source takes files in modification-time order, at most
    ``files_per_trigger`` per micro-batch, which bounds each batch. It sees
    each file name once: a file rewritten under the same name is not read
    again, as the load requires. Paths are made relative to the project root
    as in ``sources.lake.read_landed_folder``.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder)
    )
    relative = F.regexp_extract("path", "(" + lake.LANDING_ROOT + ".*)$", 1)
    return files.select(
        F.when(relative != "", relative).otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def start_incremental_load(
    arrivals: DataFrame, loader: IncrementalLoader, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the load over a streaming frame of landed files.

    With ``available_now`` the query processes what has arrived, in
    micro-batches bounded by the source's per-trigger limits, then stops.
    """
    writer = arrivals.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

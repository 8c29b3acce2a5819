"""Per-batch output tables for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ..sources.lake import is_missing_path

BATCH_COLUMN = "batch_id"


class BatchTables:
    """Tables under ``root``, one folder ``<table>/batch_id=<n>`` per micro-batch.

    ``write`` replaces only the batch's own folder, so a replay is idempotent;
    ``before`` reads the rows of earlier batches only, which is the state a
    batch (or its replay) must see.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{BATCH_COLUMN}={batch_id}")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All batches of ``table`` with their ``batch_id``; empty when none was written."""
        full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException as exc:
            if not is_missing_path(exc):
                raise
            return self.spark.createDataFrame([], full)

    def before(self, table: str, schema: StructType, batch_id: int) -> DataFrame:
        return self.read(table, schema).filter(F.col(BATCH_COLUMN) < batch_id)

    def latest_before(self, table: str, schema: StructType, batch_id: int) -> DataFrame:
        """Rows of the most recent earlier batch that wrote ``table``.

        The newest batch id is found from the partition folders, a metadata
        lookup, and the rows are then read from that one folder.
        """
        earlier = self.before(table, schema, batch_id)
        last = earlier.agg(F.max(BATCH_COLUMN).alias("m")).first()["m"]
        if last is None:
            return earlier.limit(0).drop(BATCH_COLUMN)
        return earlier.filter(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)

    def latest_version(self, table: str, schema: StructType) -> DataFrame:
        """Rows of the newest batch that wrote ``table``."""
        return self.latest_before(table, schema, 1 << 62)

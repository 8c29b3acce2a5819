"""Daily upkeep of a stored warehouse: each load of the raw table is added once.

``catch_up`` adds what the loads since its last run brought, without reading or writing older
rows. On a new folder it builds the warehouse from all loads so far.

- staged rows and fact rows go to a folder of their own for each load,
- the channel dimension is the sum of message counts per load, the date dimension the
  union of their dates,
- a note is written last. Only noted loads are read, so a run that stopped half-way
  leaves nothing behind, and the next one writes that load's folders again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.calendar import date_attributes
from ..functions.text import channel_category
from ..operators import enrich, warehouse
from ..schemas import FACT_COLUMNS, FACT_DDL
from ..session import utc_session
from ..sources.lake import is_missing_path
from . import ingest

log = logging.getLogger(__name__)

#: Stored tables and their columns. Each has a folder for each load.
TABLES = {
    "stg_messages": "message_id bigint, channel_name string, message_timestamp timestamp_ntz, message_text string, "
    "has_media boolean, image_path string, views int, forwards int, loaded_at timestamp_ntz",
    "fct_messages": FACT_DDL,
    "channel_messages": "channel_name string, messages bigint",
    "dates": "date_key date",
    "loads": "messages bigint",
}
LOAD = ingest.LOAD_COLUMN


def _stored(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    schema = f"{TABLES[table]}, {LOAD} string"
    try:
        return spark.read.schema(schema).parquet(f"{warehouse_dir}/{table}")
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def applied_loads(spark: SparkSession, warehouse_dir: str) -> set[str]:
    """Labels of the loads that the warehouse holds."""
    return {r[0] for r in _stored(spark, warehouse_dir, "loads").select(LOAD).collect()}


def _add_load(rows: DataFrame, warehouse_dir: str, label: str, detections: DataFrame) -> None:
    """Write all tables of one load; its note comes last."""
    spark = rows.sparkSession

    def write(df: DataFrame, table: str) -> DataFrame:
        path = f"{warehouse_dir}/{table}/{LOAD}={label}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(TABLES[table]).parquet(path)

    staged = write(warehouse.stg_messages(rows), "stg_messages")
    fact = enrich.enrich_fact(warehouse.fct_messages(staged), detections)
    write(fact.repartitionByRange("date_key", "message_id").sortWithinPartitions("date_key"), "fct_messages")
    counts = write(staged.groupBy("channel_name").agg(F.count(F.lit(1)).alias("messages")), "channel_messages")
    write(warehouse.dim_dates(staged).select("date_key"), "dates")
    write(counts.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("messages")), "loads")


def catch_up(spark: SparkSession, raw_dir: str, warehouse_dir: str, detections: DataFrame) -> list[str]:
    """Add every load of the raw table that the warehouse lacks; returns their labels.

    New rows take their labels from ``detections``. Rows added before keep theirs.
    """
    utc_session(spark)
    raw = ingest.read_raw(spark, raw_dir, with_load=True)
    known = applied_loads(spark, warehouse_dir)
    missing = sorted(r[0] for r in raw.select(LOAD).distinct().collect() if r[0] and r[0] not in known)
    for label in missing:
        _add_load(raw.filter(F.col(LOAD) == label).drop(LOAD), warehouse_dir, label, detections)
    log.info("warehouse: %s loads added", len(missing))
    return missing


def daily_load(
    spark: SparkSession,
    landed: DataFrame,
    raw_dir: str,
    warehouse_dir: str,
    quarantine_dir: str,
    loaded_at: str | dt.datetime,
    detections: DataFrame,
) -> list[str]:
    """Load newly landed files into the raw table and bring the warehouse up to date."""
    ingest.load_lake_into_raw(spark, landed, raw_dir, quarantine_dir, loaded_at)
    return catch_up(spark, raw_dir, warehouse_dir, detections)


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables stg_messages, fct_messages, dim_channels and dim_dates as the noted loads make them up."""
    loads = sorted(applied_loads(spark, warehouse_dir))
    held = {table: _stored(spark, warehouse_dir, table).filter(F.col(LOAD).isin(loads)).drop(LOAD) for table in TABLES}
    totals = held["channel_messages"].groupBy("channel_name").agg(F.sum("messages").alias("total_messages"))
    return {
        "stg_messages": held["stg_messages"],
        "fct_messages": held["fct_messages"].select(*FACT_COLUMNS),
        "dim_channels": totals.select("channel_name", channel_category(F.col("channel_name")).alias("channel_category"), "total_messages"),
        "dim_dates": held["dates"].distinct().select("date_key", *date_attributes(F.col("date_key"))),
    }

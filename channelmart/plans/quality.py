"""Data tests on the raw table, load key rules, and star-schema invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich, quality, warehouse
from ..session import new_work_dir, utc_session
from ..sources import lake
from ..sources.tables import read_table
from .warehouse import refresh


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(utc_session(spark), tables_dir, "raw_messages")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw message ids that occur more than once."""
    return quality.check_unique(_raw(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the raw table's required columns."""
    return quality.check_not_null(_raw(spark, tables_dir))


def source_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's declared tests with failures and a pass flag."""
    return quality.source_checks(_raw(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per channel and in total."""
    return quality.run_counts(_raw(spark, tables_dir))


def load_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records that would break the raw table's key rules."""
    batch = lake.lake_scan(read_table(utc_session(spark), tables_dir, "landed_files"))
    return quality.load_conflicts(batch, _raw(spark, tables_dir))


def message_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged message ids shared by several channels."""
    return quality.message_id_collisions(warehouse.stg_messages(_raw(spark, tables_dir)))


def warehouse_invariants(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Five checks that the stored tables of a warehouse add up.

    ``warehouse_dir`` names a warehouse written by ``refresh``; without it, one is
    built from the raw table and the detector's runs, and checked.
    """
    raw = _raw(spark, tables_dir)
    if warehouse_dir is None:
        warehouse_dir = new_work_dir(spark, "warehouse")
        runs = read_table(spark, tables_dir, "detector_output")
        classes = read_table(spark, tables_dir, "object_classes")
        refresh(spark, raw, warehouse_dir, enrich.detection_summary(runs, classes))
    tables = ("stg_messages", "dim_channels", "dim_dates", "fct_messages")
    return quality.warehouse_invariants(*[spark.read.parquet(f"{warehouse_dir}/{t}") for t in tables])


def load_lag_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: rows, mean and largest posting-to-load lag in hours, and late rows."""
    return quality.load_lag_by_channel(_raw(spark, tables_dir))

"""The star schema: staged messages, channel and date dimensions, message fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_attributes
from ..functions.text import channel_category, trim_spaces
from ..schemas import FACT_COLUMNS



def stg_messages(raw: DataFrame) -> DataFrame:
    """Staged messages: rows with id, channel and date; cleansed, not de-duplicated.

    ``message_timestamp`` is the UTC wall-clock time of ``message_date`` (the
    session time zone is UTC); text defaults to ``''`` and loses surrounding
    spaces; counters default to 0.
    """
    return raw.filter(
        F.col("message_id").isNotNull()
        & F.col("channel_name").isNotNull()
        & F.col("message_date").isNotNull()
    ).select(
        "message_id",
        "channel_name",
        F.col("message_date").cast("timestamp_ntz").alias("message_timestamp"),
        trim_spaces(F.coalesce(F.col("message_text"), F.lit(""))).alias("message_text"),
        "has_media",
        "image_path",
        F.coalesce(F.col("views"), F.lit(0)).cast("int").alias("views"),
        F.coalesce(F.col("forwards"), F.lit(0)).cast("int").alias("forwards"),
        "loaded_at",
    )


def dim_channels(stg: DataFrame) -> DataFrame:
    """One row per channel: category by ordered name rules and the message total.

    A grouped count (partial aggregation before the shuffle), not a window over
    the channel, which would send each channel's rows to one task.
    """
    counts = stg.groupBy("channel_name").agg(F.count(F.lit(1)).alias("total_messages"))
    return counts.select(
        "channel_name",
        channel_category(F.col("channel_name")).alias("channel_category"),
        "total_messages",
    )


def dim_dates(stg: DataFrame) -> DataFrame:
    """One row per date with a staged message, with its calendar attributes.

    Distinct dates are taken first and the attributes derived from them.
    """
    dates = stg.select(F.to_date("message_timestamp").alias("date_key")).distinct()
    return dates.select("date_key", *date_attributes(F.col("date_key")))


def fct_messages(stg: DataFrame) -> DataFrame:
    """The message fact, one row per staged row, detection columns null.

    The dimensions are keyed by the channel name and the posting date and both
    are built from the same staged rows, so every staged row finds its rows.
    The category and date key are therefore derived in place: the fact is a
    projection of the staged table, with no join and no shuffle.
    """
    return stg.select(
        "message_id",
        "channel_name",
        channel_category(F.col("channel_name")).alias("channel_category"),
        F.to_date("message_timestamp").alias("date_key"),
        "message_timestamp",
        "message_text",
        "has_media",
        "image_path",
        "views",
        "forwards",
        "loaded_at",
        F.lit(None).cast("array<string>").alias("detected_objects"),
        F.lit(None).cast("int").alias("object_count"),
    )


def fct_from_dimensions(stg: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """The message fact by left joins of staged rows to stored dimension tables.

    Used when the dimensions are tables of their own (a refresh). Adaptive
    execution picks each join by the size it finds.
    """
    dc = channels.select("channel_name", "channel_category")
    dd = dates.select("date_key")
    joined = (
        stg.withColumn("_day", F.to_date("message_timestamp"))
        .join(dc, "channel_name", "left")
        .join(dd, F.col("_day") == dd["date_key"], "left")
    )
    return joined.select(
        "message_id",
        "channel_name",
        "channel_category",
        "date_key",
        "message_timestamp",
        "message_text",
        "has_media",
        "image_path",
        "views",
        "forwards",
        "loaded_at",
        F.lit(None).cast("array<string>").alias("detected_objects"),
        F.lit(None).cast("int").alias("object_count"),
    ).select(*FACT_COLUMNS)

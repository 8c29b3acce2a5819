"""Jobs over the exported channel feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed as feed_ops
from ..session import utc_session
from ..sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(utc_session(spark), tables_dir, "feed_messages")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of the channels on the watchlist."""
    watch = read_table(spark, tables_dir, "watchlist")
    return feed_ops.feed_scan(_feed(spark, tables_dir), watch)


def feed_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records of feed rows with text."""
    return feed_ops.feed_normalize(_feed(spark, tables_dir))


def latest_per_channel(spark: SparkSession, tables_dir: str, limit: int = feed_ops.FETCH_LIMIT) -> DataFrame:
    """Each channel's newest ``limit`` messages by id."""
    return feed_ops.latest_per_channel(_feed(spark, tables_dir), limit)


def image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media routing and image path of every feed row."""
    return feed_ops.image_paths(_feed(spark, tables_dir))


def channel_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handles and titles merged into each canonical channel name."""
    return feed_ops.channel_aliases(_feed(spark, tables_dir))


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows exported more than once, identical in every column."""
    return feed_ops.feed_duplicates(_feed(spark, tables_dir))


def refetch_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View growth between first and last fetch of refetched messages."""
    return feed_ops.refetch_view_growth(_feed(spark, tables_dir))


def image_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted image paths of the feed, and whether each is already stored.

    Paths marked ``already_stored = false`` are the ones still to fetch; a
    stored path is reused and never fetched again (an anti join on the store).
    """
    wanted = (
        feed_ops.feed_normalize(_feed(spark, tables_dir))
        .select("image_path")
        .filter(F.col("image_path").isNotNull())
        .distinct()
    )
    stored = read_table(spark, tables_dir, "image_files").select(
        "image_path", F.lit(True).alias("already_stored")
    )
    return wanted.join(stored, "image_path", "left").select(
        "image_path", F.coalesce("already_stored", F.lit(False)).alias("already_stored")
    )

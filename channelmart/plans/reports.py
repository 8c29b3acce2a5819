"""Warehouse models and reports computed from the raw message table.

Every function reads the raw table (and, for visual reports, the detector
output and class names) and returns a lazy DataFrame. Reports over the fact
also take ``fact_dir``: a stored fact (written by ``warehouse_refresh``, or an
enriched one by ``fct_enriched``) is then read instead of being rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, enrich, influence, phrases, prices, products, reports, warehouse
from ..schemas import FACT_COLUMNS
from ..session import new_work_dir, utc_session
from ..sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(utc_session(spark), tables_dir, "raw_messages")


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.stg_messages(_raw(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The message fact: read from ``fact_dir`` when a stored fact is given
    (as ``warehouse_refresh`` writes it), else built from the raw table."""
    if fact_dir:
        return utc_session(spark).read.parquet(fact_dir).select(*FACT_COLUMNS)
    return warehouse.fct_messages(_stg(spark, tables_dir))


def enriched_fact(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The message fact with the latest successful detection of each image applied.

    A stored enriched fact (as ``fct_enriched`` or ``image_enrichment`` write
    it) is read from ``fact_dir`` when given.
    """
    if fact_dir:
        return _fact(spark, tables_dir, fact_dir)
    fact = _fact(spark, tables_dir)
    runs = read_table(spark, tables_dir, "detector_output")
    classes = read_table(spark, tables_dir, "object_classes")
    return enrich.enrich_fact(fact, enrich.detection_summary(runs, classes))


def stg_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged messages: required fields present, UTC wall-clock time, trimmed text."""
    return _stg(spark, tables_dir)


def dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension, ordered by message total (descending) then name."""
    return warehouse.dim_channels(_stg(spark, tables_dir)).orderBy(
        "total_messages", "channel_name", ascending=[False, True]
    )


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension, ordered by date."""
    return warehouse.dim_dates(_stg(spark, tables_dir)).orderBy("date_key")


def fct_messages(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Message fact with empty detection columns."""
    return _fact(spark, tables_dir, fact_dir)


def keyword_filter(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Fact messages mentioning any product keyword: ``message_id, channel_name, message_text``."""
    return reports.keyword_filter(_fact(spark, tables_dir, fact_dir)).select(
        "message_id", "channel_name", "message_text"
    )


def top_products(spark: SparkSession, tables_dir: str, k: int = 10, fact_dir: str | None = None) -> DataFrame:
    """The API's top products report."""
    return reports.top_products(_fact(spark, tables_dir, fact_dir), k)


def top_products_labeled(spark: SparkSession, tables_dir: str, k: int = 10, fact_dir: str | None = None) -> DataFrame:
    """The dashboard's top products chart with 30-character labels."""
    return reports.top_products_labeled(_fact(spark, tables_dir, fact_dir), k)


def top_products_by_channel(spark: SparkSession, tables_dir: str, k: int = 3, fact_dir: str | None = None) -> DataFrame:
    """Each channel's most repeated product texts."""
    return reports.top_products_by_channel(_fact(spark, tables_dir, fact_dir), k)


def product_reposts(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Product texts posted in two or more channels."""
    return reports.product_reposts(_fact(spark, tables_dir, fact_dir))


def keyword_mentions(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages and channels per product keyword."""
    return reports.keyword_mentions(_fact(spark, tables_dir, fact_dir))


def keyword_mentions_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Monthly messages per product keyword."""
    return reports.keyword_mentions_monthly(_fact(spark, tables_dir, fact_dir))


def trends_daily(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Posting volume per day with calendar attributes."""
    return reports.trends_daily(_fact(spark, tables_dir, fact_dir))


def trends_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Posting volume per month with a ``yyyy-MM`` label."""
    return reports.trends_monthly(_fact(spark, tables_dir, fact_dir))


def trends_weekly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Posting volume per ISO week."""
    return reports.trends_weekly(_fact(spark, tables_dir, fact_dir))


def channel_daily_activity(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages, views and forwards per channel per day."""
    return reports.channel_daily_activity(_fact(spark, tables_dir, fact_dir))


def category_message_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels, messages and message share per channel category."""
    return reports.category_message_share(warehouse.dim_channels(_stg(spark, tables_dir)))


def media_mix_by_channel(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages with media and with an image path, per channel."""
    return reports.media_mix_by_channel(_fact(spark, tables_dir, fact_dir))


def engagement_by_channel(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Views and forwards per channel."""
    return reports.engagement_by_channel(_fact(spark, tables_dir, fact_dir))


def engagement_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages, views and forwards per month."""
    return reports.engagement_monthly(_fact(spark, tables_dir, fact_dir))


def top_viewed_messages(spark: SparkSession, tables_dir: str, k: int = 10, fact_dir: str | None = None) -> DataFrame:
    """The ``k`` most viewed messages."""
    return reports.top_viewed_messages(_fact(spark, tables_dir, fact_dir), k)


def posting_hour_profile(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Posting volume by ISO weekday and hour."""
    return reports.posting_hour_profile(_fact(spark, tables_dir, fact_dir))


def channel_visuals(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The API's visual content report per channel category."""
    return reports.channel_visuals(enriched_fact(spark, tables_dir, fact_dir))


def channel_visuals_dashboard(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The dashboard's visual content report per channel category."""
    return reports.channel_visuals_dashboard(enriched_fact(spark, tables_dir, fact_dir))


def visual_stats_by_channel(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Visual content per channel."""
    return reports.visual_stats_by_channel(enriched_fact(spark, tables_dir, fact_dir))


def object_frequency(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages and share per detected object name."""
    return reports.object_frequency(enriched_fact(spark, tables_dir, fact_dir))


def objects_by_category(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Messages per detected object name and channel category."""
    return reports.objects_by_category(enriched_fact(spark, tables_dir, fact_dir))


def approx_distinct_texts_by_channel(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Estimated distinct texts per channel."""
    return approx.approx_distinct_texts_by_channel(_fact(spark, tables_dir, fact_dir))


def approx_views_quantiles_by_channel(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Approximate view percentiles per channel."""
    return approx.approx_views_quantiles_by_channel(_fact(spark, tables_dir, fact_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 10, fact_dir: str | None = None) -> DataFrame:
    """Top product texts by estimated counts."""
    return approx.approx_top_products(_fact(spark, tables_dir, fact_dir), k)


def approx_active_channels_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Estimated posting channels per month."""
    return approx.approx_active_channels_monthly(_fact(spark, tables_dir, fact_dir))


def channel_lifecycle(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """First and last posting day, active days and messages per channel."""
    return reports.channel_lifecycle(_fact(spark, tables_dir, fact_dir))


def price_trends_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Number, minimum, median and maximum of quoted prices per month and product keyword."""
    return prices.price_trends_monthly(_fact(spark, tables_dir, fact_dir))


def price_alerts(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Offers priced far below what the market asked in the 30 days before."""
    return prices.price_alerts(_fact(spark, tables_dir, fact_dir))


def product_mentions(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Product names from ad headlines, with all messages and channels that mention them."""
    return products.product_mentions(_fact(spark, tables_dir, fact_dir), new_work_dir(spark, "products"))


def rising_phrases_monthly(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Phrases whose share of messages rose most in each month."""
    return phrases.rising_phrases_monthly(_fact(spark, tables_dir, fact_dir), new_work_dir(spark, "phrases"))


def channel_influence(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Channels scored by how much others copy their product ads, directly or through others."""
    return influence.channel_influence(_fact(spark, tables_dir, fact_dir), new_work_dir(spark, "influence"))

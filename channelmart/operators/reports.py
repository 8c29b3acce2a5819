"""Reports over the message fact: products, visual content, trends, engagement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions.text import DASHBOARD_KEYWORDS, PRODUCT_KEYWORDS, chart_label, mentioned, mentions_any


def keyword_filter(fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """Fact rows whose text mentions any keyword, ignoring case and word boundaries."""
    return fact.filter(mentions_any(F.col("message_text"), keywords))


def product_text_counts(fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """``message_text, count``: rows per exact text among keyword-matching rows."""
    return (
        keyword_filter(fact.select("message_text"), keywords)
        .groupBy("message_text")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_products(
    fact: DataFrame, k: int = 10, keywords: Sequence[str] = PRODUCT_KEYWORDS
) -> DataFrame:
    """The ``k`` most frequent whole texts that mention a product keyword.

    Grouping is exact (case- and space-sensitive); ties go by text in code-point
    order. Sort plus limit plans as a top-k, so only ``k`` rows per partition
    reach the final task.
    """
    counts = product_text_counts(fact, keywords)
    return counts.orderBy(F.col("count").desc(), F.col("message_text").asc()).limit(k)


def top_products_labeled(fact: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard top products: four keywords, ``k`` in 5..20, and a 30-character label."""
    if not 5 <= k <= 20:
        raise ValueError(f"k must lie between 5 and 20, got {k}")
    top = top_products(fact, k, DASHBOARD_KEYWORDS)
    return top.withColumn("short_text", chart_label(F.col("message_text"))).orderBy(
        F.col("count").desc(), F.col("message_text").asc()
    )


def top_products_by_channel(
    fact: DataFrame, k: int = 3, keywords: Sequence[str] = PRODUCT_KEYWORDS
) -> DataFrame:
    """Each channel's ``k`` most repeated product texts, ranked 1..k.

    Counts per (channel, text) are pre-aggregated; the rank filter lets Spark
    cut each channel to ``k`` rows per partition before the shuffle by channel.
    """
    rows = keyword_filter(fact.select("channel_name", "message_text"), keywords)
    counts = rows.groupBy("channel_name", "message_text").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("channel_name").orderBy(F.col("count").desc(), F.col("message_text"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("channel_name", F.col("rank").cast("int"), "message_text", "count")


def product_reposts(fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """Product texts posted in two or more channels.

    Pre-aggregates per (text, channel) so the distinct-channel count never
    gathers a hot text's rows in one task.
    """
    rows = keyword_filter(
        fact.select("message_text", "channel_name", "message_timestamp"), keywords
    )
    per_channel = rows.groupBy("message_text", "channel_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("message_timestamp").alias("first_seen"),
        F.max("message_timestamp").alias("last_seen"),
    )
    per_text = per_channel.groupBy("message_text").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("n").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_text.filter(F.col("channels") >= 2)


def keyword_mentions(fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """Per keyword: matching rows and distinct channels; one row per keyword, zeros kept.

    Each row is expanded to the keywords it mentions (at most one row per
    keyword), counted per (keyword, channel), then per keyword.
    """
    per_channel = (
        fact.select("channel_name", F.explode(mentioned(F.col("message_text"), keywords)).alias("keyword"))
        .groupBy("keyword", "channel_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_keyword = per_channel.groupBy("keyword").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("channels")
    )
    spark = fact.sparkSession
    all_keywords = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return all_keywords.join(F.broadcast(per_keyword), "keyword", "left").select(
        "keyword",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"),
    )


def keyword_mentions_monthly(
    fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS
) -> DataFrame:
    """Matching rows per (year, month, keyword)."""
    rows = fact.select(
        F.year("date_key").cast("int").alias("year"),
        F.month("date_key").cast("int").alias("month"),
        F.explode(mentioned(F.col("message_text"), keywords)).alias("keyword"),
    )
    return (
        rows.groupBy("year", "month", "keyword")
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy("year", "month", "keyword")
    )


def _with_detections(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("object_count") > 0)


def channel_visuals(enriched: DataFrame) -> DataFrame:
    """Per channel category: total, mean and number of messages with detected objects."""
    agg = (
        _with_detections(enriched)
        .groupBy("channel_category")
        .agg(
            F.sum("object_count").cast("bigint").alias("total_objects"),
            F.count(F.lit(1)).alias("message_count_with_images"),
        )
        .withColumn(
            "avg_objects_per_message",
            F.col("total_objects") / F.col("message_count_with_images"),
        )
    )
    return agg.select(
        "channel_category", "total_objects", "avg_objects_per_message", "message_count_with_images"
    ).orderBy(F.col("total_objects").desc(), F.col("channel_category"))


def channel_visuals_dashboard(enriched: DataFrame) -> DataFrame:
    """The visual content report with the dashboard's column names."""
    return channel_visuals(enriched).withColumnsRenamed(
        {
            "avg_objects_per_message": "avg_objects",
            "message_count_with_images": "messages_with_images",
        }
    )


def visual_stats_by_channel(enriched: DataFrame) -> DataFrame:
    """Per channel: total, mean and number of messages with detected objects."""
    agg = (
        _with_detections(enriched)
        .groupBy("channel_name")
        .agg(
            F.sum("object_count").cast("bigint").alias("total_objects"),
            F.count(F.lit(1)).alias("messages_with_detections"),
        )
        .withColumn("avg_objects", F.col("total_objects") / F.col("messages_with_detections"))
    )
    return agg.select(
        "channel_name", "total_objects", "avg_objects", "messages_with_detections"
    ).orderBy(F.col("total_objects").desc(), F.col("channel_name"))


def object_frequency(enriched: DataFrame) -> DataFrame:
    """Messages showing each object name, and their share of messages with a result.

    Every row with a detection result contributes one marker row (null name)
    plus one row per name, so one grouped count yields both the per-name counts
    and the denominator; the share is then taken over the small per-name result.
    """
    rows = enriched.filter(F.col("detected_objects").isNotNull()).select(
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "detected_objects")).alias(
            "object_name"
        )
    )
    counts = rows.groupBy("object_name").agg(F.count(F.lit(1)).alias("messages"))
    whole = Window.partitionBy()
    total = F.max(F.when(F.col("object_name").isNull(), F.col("messages"))).over(whole)
    return (
        counts.withColumn("share", F.col("messages") / total)
        .filter(F.col("object_name").isNotNull())
        .orderBy(F.col("messages").desc(), F.col("object_name"))
    )


def objects_by_category(enriched: DataFrame) -> DataFrame:
    """Messages showing each object name, per channel category."""
    rows = enriched.filter(F.size("detected_objects") > 0).select(
        "channel_category", F.explode(F.array_distinct("detected_objects")).alias("object_name")
    )
    return rows.groupBy("channel_category", "object_name").agg(
        F.count(F.lit(1)).alias("messages")
    )


def daily_counts(fact: DataFrame) -> DataFrame:
    """``date_key, message_count``: fact rows per date."""
    return fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("message_count"))


def trends_daily(fact: DataFrame) -> DataFrame:
    """Posting volume per day with the date dimension's attributes.

    The fact is counted per date first; the attributes are functions of the
    date, so they are derived from the few per-date rows instead of joining the
    whole fact to the date dimension.
    """
    daily = daily_counts(fact)
    attrs = daily.select("date_key", *calendar.date_attributes(F.col("date_key")), "message_count")
    return attrs.orderBy("year", "month", "week", "date_key").select(
        "year", "month", "week", "day_name", "is_weekend", "message_count"
    )


def trends_monthly(fact: DataFrame) -> DataFrame:
    """Posting volume per calendar month with a ``yyyy-MM`` label."""
    daily = daily_counts(fact)
    monthly = daily.groupBy(
        F.year("date_key").cast("int").alias("year"), F.month("date_key").cast("int").alias("month")
    ).agg(F.sum("message_count").cast("bigint").alias("count"))
    return monthly.withColumn(
        "year_month", calendar.year_month_label(F.col("year"), F.col("month"))
    ).orderBy("year", "month")


def trends_weekly(fact: DataFrame) -> DataFrame:
    """Posting volume per ISO week: week-based year, week number, Monday, count."""
    daily = daily_counts(fact)
    weekly = daily.groupBy(calendar.iso_week_start(F.col("date_key")).alias("week_start")).agg(
        F.sum("message_count").cast("bigint").alias("message_count")
    )
    return weekly.select(
        calendar.iso_week_year(F.col("week_start")).alias("iso_year"),
        F.weekofyear("week_start").cast("int").alias("week"),
        "week_start",
        "message_count",
    ).orderBy("week_start")


def channel_daily_activity(fact: DataFrame) -> DataFrame:
    """Messages, views and forwards per channel per day."""
    return fact.groupBy("channel_name", "date_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.sum("forwards").cast("bigint").alias("total_forwards"),
    )


def category_message_share(channels: DataFrame) -> DataFrame:
    """Channels, messages and share of all messages per category, from the channel dimension."""
    per_cat = channels.groupBy("channel_category").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("total_messages").cast("bigint").alias("messages"),
    )
    whole = Window.partitionBy()
    return per_cat.withColumn(
        "share", F.col("messages") / F.sum("messages").over(whole)
    ).orderBy(F.col("messages").desc(), F.col("channel_category"))


def media_mix_by_channel(fact: DataFrame) -> DataFrame:
    """Per channel: rows, rows with media, rows with an image path, media share."""
    has_image = F.col("image_path").isNotNull() & (F.col("image_path") != "")
    agg = fact.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("has_media")).alias("media_messages"),
        F.count_if(has_image).alias("image_messages"),
    )
    return agg.withColumn("media_share", F.col("media_messages") / F.col("messages"))


def engagement_by_channel(fact: DataFrame) -> DataFrame:
    """Per channel: rows, total views and forwards, mean views, top views."""
    agg = fact.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.sum("forwards").cast("bigint").alias("total_forwards"),
        F.max("views").alias("max_views"),
    )
    return agg.select(
        "channel_name",
        "messages",
        "total_views",
        "total_forwards",
        (F.col("total_views") / F.col("messages")).alias("avg_views"),
        "max_views",
    ).orderBy(F.col("total_views").desc(), F.col("channel_name"))


def engagement_monthly(fact: DataFrame) -> DataFrame:
    """Per calendar month: rows, total views and forwards, mean views."""
    agg = fact.groupBy(
        F.year("date_key").cast("int").alias("year"), F.month("date_key").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.sum("forwards").cast("bigint").alias("total_forwards"),
    )
    return agg.withColumn("avg_views", F.col("total_views") / F.col("messages")).orderBy(
        "year", "month"
    )


def top_viewed_messages(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed messages, a message being a (channel, id) pair.

    The top-k runs over the per-message maxima; it keeps ``k`` rows per
    partition, so no task sees more than that.
    """
    per_message = fact.groupBy("channel_name", "message_id").agg(F.max("views").alias("views"))
    top = per_message.orderBy(
        F.col("views").desc(), F.col("channel_name"), F.col("message_id")
    ).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("channel_name"), F.col("message_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "channel_name", "message_id", "views"
    )


def posting_hour_profile(fact: DataFrame) -> DataFrame:
    """Rows per ISO weekday (1 Monday .. 7 Sunday) and hour of day, UTC."""
    return fact.groupBy(
        calendar.iso_weekday(F.col("message_timestamp")).alias("day_of_week"),
        F.hour("message_timestamp").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def channel_lifecycle(fact: DataFrame) -> DataFrame:
    """Per channel: first and last posting day, days with posts, and messages."""
    return fact.groupBy("channel_name").agg(
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
        F.count_distinct("date_key").alias("active_days"),
        F.count(F.lit(1)).alias("messages"),
    )

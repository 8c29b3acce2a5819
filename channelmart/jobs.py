"""Registry of runnable jobs by name, for the command line and schedulers.

Each entry is a function of ``(spark, tables_dir)`` returning a DataFrame.
Jobs that write to caller-chosen folders are run from Python instead (see
``plans.ingest`` and ``plans.increment``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import feed, images, lake, quality, reports, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "feed_scan": feed.feed_scan,
    "feed_normalize": feed.feed_normalize,
    "latest_per_channel": feed.latest_per_channel,
    "image_paths": feed.image_paths,
    "channel_aliases": feed.channel_aliases,
    "feed_duplicates": feed.feed_duplicates,
    "refetch_view_growth": feed.refetch_view_growth,
    "image_store": feed.image_store,
    "lake_write": lake.lake_write,
    "lake_scan": lake.lake_scan,
    "lake_quarantine": lake.lake_quarantine,
    "lake_partition_manifest": lake.lake_partition_manifest,
    "lake_unknown_keys": lake.lake_unknown_keys,
    "lake_compaction": lake.lake_compaction,
    "lake_raw_reconcile": lake.lake_raw_reconcile,
    "union_batches": lake.union_batches,
    "check_unique": quality.check_unique,
    "check_not_null": quality.check_not_null,
    "source_checks": quality.source_checks,
    "run_counts": quality.run_counts,
    "load_conflicts": quality.load_conflicts,
    "message_id_collisions": quality.message_id_collisions,
    "warehouse_invariants": quality.warehouse_invariants,
    "load_lag_by_channel": quality.load_lag_by_channel,
    "stg_messages": reports.stg_messages,
    "dim_channels": reports.dim_channels,
    "dim_dates": reports.dim_dates,
    "fct_messages": reports.fct_messages,
    "warehouse_refresh": warehouse.warehouse_refresh,
    "message_lookup": warehouse.message_lookup,
    "jdbc_roundtrip": warehouse.jdbc_roundtrip,
    "image_candidates": images.image_candidates,
    "image_attach": images.image_attach,
    "undecodable_images": images.undecodable_images,
    "detection_summary": images.detection_summary,
    "fct_enriched": images.fct_enriched,
    "image_health_by_channel": images.image_health_by_channel,
    "orphan_images": images.orphan_images,
    "image_store_write": images.image_store_write,
    "detect_objects": images.run_detector,
    "image_enrichment": images.image_enrichment,
    "enrich_new_images": images.enrich_new_images,
    "keyword_filter": reports.keyword_filter,
    "top_products": reports.top_products,
    "top_products_labeled": reports.top_products_labeled,
    "top_products_by_channel": reports.top_products_by_channel,
    "product_reposts": reports.product_reposts,
    "keyword_mentions": reports.keyword_mentions,
    "keyword_mentions_monthly": reports.keyword_mentions_monthly,
    "channel_visuals": reports.channel_visuals,
    "channel_visuals_dashboard": reports.channel_visuals_dashboard,
    "visual_stats_by_channel": reports.visual_stats_by_channel,
    "object_frequency": reports.object_frequency,
    "objects_by_category": reports.objects_by_category,
    "trends_daily": reports.trends_daily,
    "trends_monthly": reports.trends_monthly,
    "trends_weekly": reports.trends_weekly,
    "channel_daily_activity": reports.channel_daily_activity,
    "category_message_share": reports.category_message_share,
    "media_mix_by_channel": reports.media_mix_by_channel,
    "engagement_by_channel": reports.engagement_by_channel,
    "engagement_monthly": reports.engagement_monthly,
    "price_trends_monthly": reports.price_trends_monthly,
    "price_alerts": reports.price_alerts,
    "product_mentions": reports.product_mentions,
    "rising_phrases_monthly": reports.rising_phrases_monthly,
    "channel_influence": reports.channel_influence,
    "top_viewed_messages": reports.top_viewed_messages,
    "posting_hour_profile": reports.posting_hour_profile,
    "channel_lifecycle": reports.channel_lifecycle,
    "approx_distinct_texts_by_channel": reports.approx_distinct_texts_by_channel,
    "approx_views_quantiles_by_channel": reports.approx_views_quantiles_by_channel,
    "approx_top_products": reports.approx_top_products,
    "approx_active_channels_monthly": reports.approx_active_channels_monthly,
}

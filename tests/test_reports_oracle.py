"""Reports against DuckDB statements of what they return, at scale 0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from channelmart.plans import images, quality, reports
from channelmart.plans import quality_sql
from channelmart.plans import reports_sql as sql

from .oracle import assert_same_rows, duck

CASES = [
    (reports.stg_messages, sql.STAGED_MESSAGES_SQL, False),
    (reports.dim_channels, sql.CHANNEL_DIMENSION_SQL, True),
    (reports.dim_dates, sql.DATE_DIMENSION_SQL, True),
    (reports.fct_messages, sql.MESSAGE_FACT_SQL, False),
    (reports.keyword_filter, sql.KEYWORD_MATCHES_SQL, False),
    (reports.top_products, sql.TOP_PRODUCTS_SQL, True),
    (reports.top_products_labeled, sql.TOP_PRODUCTS_LABELED_SQL, True),
    (reports.trends_daily, sql.TRENDS_DAILY_SQL, True),
    (reports.trends_monthly, sql.TRENDS_MONTHLY_SQL, True),
    (reports.trends_weekly, sql.TRENDS_WEEKLY_SQL, True),
    (reports.channel_daily_activity, sql.CHANNEL_DAILY_ACTIVITY_SQL, False),
    (reports.category_message_share, sql.CATEGORY_SHARE_SQL, True),
    (reports.keyword_mentions, sql.KEYWORD_MENTIONS_SQL, False),
    (reports.keyword_mentions_monthly, sql.KEYWORD_MENTIONS_MONTHLY_SQL, True),
    (reports.top_products_by_channel, sql.TOP_PRODUCTS_BY_CHANNEL_SQL, False),
    (reports.product_reposts, sql.PRODUCT_REPOSTS_SQL, False),
    (reports.media_mix_by_channel, sql.MEDIA_MIX_SQL, False),
    (reports.engagement_by_channel, sql.ENGAGEMENT_BY_CHANNEL_SQL, True),
    (reports.engagement_monthly, sql.ENGAGEMENT_MONTHLY_SQL, True),
    (reports.top_viewed_messages, sql.TOP_VIEWED_SQL, True),
    (reports.posting_hour_profile, sql.POSTING_HOUR_SQL, False),
    (reports.channel_lifecycle, sql.CHANNEL_LIFECYCLE_SQL, False),
    (quality.load_lag_by_channel, quality_sql.LOAD_LAG_SQL, False),
    (images.detection_summary, sql.DETECTION_SUMMARY_SQL, False),
    (reports.channel_visuals, sql.CHANNEL_VISUALS_SQL, True),
    (reports.visual_stats_by_channel, sql.VISUAL_STATS_BY_CHANNEL_SQL, True),
    (reports.object_frequency, sql.OBJECT_FREQUENCY_SQL, True),
    (reports.objects_by_category, sql.OBJECTS_BY_CATEGORY_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, statement, ordered):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, tables), duck(tables), statement, ordered)

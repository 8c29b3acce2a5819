"""Market prices per product keyword: monthly trends, and offers far below the market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import quoted_prices
from ..functions.text import PRODUCT_KEYWORDS, mentioned

#: Days before a message whose prices make up the market, and how far below it an offer is flagged.
MARKET_DAYS, ALERT_FACTOR = 30, 5


def price_mentions(fact: DataFrame, columns: Sequence[str], keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """``columns`` of the fact with ``keyword`` and ``price``: a row for each keyword of a text and each price in it."""
    text = F.col("message_text")
    priced = fact.select(*columns, quoted_prices(text).alias("prices"), mentioned(text, keywords).alias("keywords"))
    per_keyword = priced.filter(F.size("prices") > 0).select(*columns, "prices", F.explode("keywords").alias("keyword"))
    return per_keyword.select(*columns, "keyword", F.explode("prices").alias("price"))


def price_trends_monthly(fact: DataFrame, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """Number, minimum, median and maximum of the prices per month and keyword.

    Equal prices are counted first. So the exact median needs one entry for each
    different price of a month, however many messages quote it.
    """
    month = [F.year("date_key").cast("int").alias("year"), F.month("date_key").cast("int").alias("month")]
    counts = price_mentions(fact, ["date_key"], keywords).groupBy(*month, "keyword", "price").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy("year", "month", "keyword")
        .agg(
            F.sum("n").alias("prices"),
            F.min("price").alias("min_price"),
            F.percentile("price", 0.5, F.col("n")).alias("median_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy("year", "month", "keyword")
    )


def market_prices(mentions: DataFrame, days: int = MARKET_DAYS) -> DataFrame:
    """``keyword, date_key, market_price``: the median price of the ``days`` days before each date.

    Equal prices of a day are counted once and then handed on to the days that look back on them.
    """
    counts = mentions.groupBy("keyword", "date_key", "price").agg(F.count(F.lit(1)).alias("n"))
    later = F.sequence(F.date_add("date_key", 1), F.date_add("date_key", days))
    ahead = counts.select("keyword", F.explode(later).alias("date_key"), "price", "n")
    return ahead.groupBy("keyword", "date_key").agg(F.percentile("price", 0.5, F.col("n")).alias("market_price"))


def price_alerts(fact: DataFrame, factor: float = ALERT_FACTOR, keywords: Sequence[str] = PRODUCT_KEYWORDS) -> DataFrame:
    """Prices below the market price of their keyword divided by ``factor``.

    One row per message row, keyword and quoted price. Days without a price in the
    ``MARKET_DAYS`` days before them give no alert.
    """
    columns = ["message_id", "channel_name", "message_timestamp", "date_key"]
    offers = price_mentions(fact, columns, keywords)
    market = market_prices(offers.select("keyword", "date_key", "price"))
    low = offers.join(market, ["keyword", "date_key"]).filter(F.lit(factor) * F.col("price") < F.col("market_price"))
    return low.select("message_id", "channel_name", "message_timestamp", "keyword", "price", "market_price")

"""Quoted prices, monthly trends and alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict

import pytest

from channelmart.functions.text import PRODUCT_KEYWORDS
from channelmart.operators import prices
from channelmart.plans import reports

#: Made-up ads: grouped digits, broken numbers, joined currency names and letters with a plain capital only.
TEXTS = [
    "cream 1,200 Birr", "Cream 12.50ETB, pill 7 etb", "pill 1.2.3 birr", "pill .5 birr 5. birr", "pill 10 \r\n\t birrs", "pıll 300 bırr",
    "coſmetic 5 BIRR 5 birr", "drug 10 usd", "20 birr", "cream , birr", "medicine 1,2,3 birr and 40 birr", "drug " + "9," * 5000 + " x", None,
]


def _plain_prices(text):
    found = re.findall(r"([0-9.,]+)[ \t\r\n]*(?:birr|etb)", text)
    plain = [n.replace(",", "") for n in found]
    return [float(n) for n in plain if re.fullmatch(r"[0-9]+(\.[0-9]+)?", n)]


def _plain_mentions(rows):
    for r in rows:
        text = (r.message_text or "").upper().lower()
        for keyword in PRODUCT_KEYWORDS:
            if keyword in text:
                for price in _plain_prices(text):
                    yield r, keyword, price


@pytest.fixture(scope="module")
def fact(spark, sf001):
    rows = [(i, f"c{i % 2}", dt.date(2031, 1, 1 + i), t) for i, t in enumerate(TEXTS)]
    rows += [(900 + i, "c", dt.date(2031, 3, 1 + i % 20), f"cream {100 + i % 7} birr or {i % 13} birr") for i in range(200)]
    made_up = spark.createDataFrame(rows, "message_id long, channel_name string, date_key date, message_text string")
    made_up = made_up.selectExpr("*", "cast(date_key as timestamp_ntz) message_timestamp")
    return made_up.unionByName(reports.fct_messages(spark, sf001).select(*made_up.columns)).cache()


def test_monthly_prices_equal_a_plain_count(fact):
    by_month = defaultdict(list)
    for r, keyword, price in _plain_mentions(fact.collect()):
        by_month[r.date_key.year, r.date_key.month, keyword].append(price)
    want = {(*k, len(v), min(v), statistics.median(v), max(v)) for k, v in by_month.items()}
    got = {tuple(r) for r in prices.price_trends_monthly(fact).collect()}
    assert got == want and len(want) > 20


def test_alerts_equal_a_plain_search(fact):
    mentions = list(_plain_mentions(fact.collect()))
    by_day = defaultdict(list)
    for r, keyword, price in mentions:
        by_day[keyword, r.date_key].append(price)
    want = Counter()
    for r, keyword, price in mentions:
        before = [p for d in range(1, 31) for p in by_day.get((keyword, r.date_key - dt.timedelta(d)), ())]
        if before and 5 * price < statistics.median(before):
            want[r.message_id, r.channel_name, r.message_timestamp, keyword, price, statistics.median(before)] += 1
    assert Counter(tuple(r) for r in prices.price_alerts(fact).collect()) == want
    assert want


def test_letter_case_changes_no_match(spark):
    texts = ["PILL", "pıll", "coſmetic", "KREM"]
    table = spark.createDataFrame([(t,) for t in texts], "message_text string")
    kept = {r[0] for r in reports.reports.keyword_filter(table).collect()}
    assert kept == {"PILL", "pıll", "coſmetic"}

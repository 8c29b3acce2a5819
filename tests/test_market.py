"""Product names, rising phrases and channel influence against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from channelmart.functions.text import PRODUCT_KEYWORDS
from channelmart.operators import influence, phrases, products
from channelmart.plans import reports

#: Made-up ads whose names lie within each other, with odd white space and letters.
TEXTS = [
    "Glow cream\nbest price", " \t\r\nglow cream \r\n x", "new GLOW CREAM PLUS", "the glow cream plus", "pıll", "PILLOW\rpill", "", "\n",
    "no product", "glow  cream", "Ünï cream x", "cream", None,
]


@pytest.fixture(scope="module")
def fact(spark, sf001):
    start = dt.datetime(2030, 1, 31)
    rows = [(f"c{i % 3}", start + dt.timedelta(days=i % 50), t) for i, t in enumerate(TEXTS * 3)]
    made_up = spark.createDataFrame(rows, "channel_name string, at timestamp, message_text string").selectExpr(
        "channel_name", "cast(at as timestamp_ntz) message_timestamp", "to_date(at) date_key", "coalesce(message_text, '') message_text"
    )
    return made_up.unionByName(reports.fct_messages(spark, sf001).select(*made_up.columns)).cache()


@pytest.mark.parametrize("names_at_once", [products.NAMES_AT_ONCE, 3000])
def test_mentions_equal_a_search_for_each_name(fact, scratch_dir, names_at_once):
    rows = [(r.channel_name, r.message_text.upper().lower()) for r in fact.collect()]
    heads = Counter(re.split("[\r\n]", text.strip(" \t\r\n"))[0].strip(" \t\r\n") for _, text in rows)
    names = {name: n for name, n in heads.items() if any(k in name for k in PRODUCT_KEYWORDS)}
    want = set()
    for name, n in names.items():
        hits = [channel for channel, text in rows if name in text]
        want.add((name, n, len(hits), len(set(hits))))
    got = products.product_mentions(fact, scratch_dir, names_at_once=names_at_once).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_rising_phrases_equal_a_plain_count(fact, scratch_dir):
    counts, totals = defaultdict(Counter), Counter()
    for r in fact.collect():
        month = r.date_key.year * 12 + r.date_key.month - 1
        totals[month] += 1
        words = re.findall(r"[^\W_]+", r.message_text.upper().lower())
        counts[month].update({tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)})
    want = set()
    for month in totals:
        if month - 1 not in totals:
            continue
        now, before = counts[month], counts[month - 1]
        covered = {part for p in now if len(p) > 1 for part in (p[1:], p[:-1]) if (now[part], before[part]) == (now[p], before[p])}
        rises = [(-(Fraction(n, totals[month]) - Fraction(before[p], totals[month - 1])), " ".join(p), n, before[p]) for p, n in now.items() if p not in covered]
        for rank, (rise, phrase, n, last) in enumerate(sorted(r for r in rises if r[0] < 0)[:20], 1):
            want.add((month // 12, month % 12 + 1, rank, phrase, n, last))
    assert {tuple(r) for r in phrases.rising_phrases_monthly(fact, scratch_dir).collect()} == want


def test_influence_solves_its_equations(fact, scratch_dir):
    posts = defaultdict(dict)
    for r in fact.collect():
        if any(k in r.message_text.upper().lower() for k in PRODUCT_KEYWORDS):
            own = posts[r.message_text]
            own[r.channel_name] = min(own.get(r.channel_name, r.message_timestamp), r.message_timestamp)
    names = sorted({c for own in posts.values() for c in own})
    at, weight, originated = {c: i for i, c in enumerate(names)}, np.zeros((len(names), len(names))), Counter()
    for own in posts.values():
        source = min(own, key=lambda c: (own[c], c))
        originated[source] += len(own) > 1
        for c in own:
            weight[at[c], at[source]] += c != source
    copied, n = weight.sum(axis=1), len(names)
    flow = np.where(copied[:, None] > 0, weight / np.maximum(copied, 1)[:, None], 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow.T, np.full(n, 0.15 / n))
    got = influence.channel_influence(fact, scratch_dir).collect()
    assert {(r.channel_name, r.originated, r.copied) for r in got} == {(c, originated[c], copied[at[c]]) for c in names} and len(got) == n
    assert all(r.influence == pytest.approx(exact[at[r.channel_name]], rel=1e-4) for r in got)
    assert sum(r.influence for r in got) == pytest.approx(1)

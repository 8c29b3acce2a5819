"""Text rules: canonical channel names, product keywords and channel categories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product keywords of the API's top-products report, matched as case-insensitive substrings.
PRODUCT_KEYWORDS = ("pill", "cream", "drug", "medicine", "cosmetic")

# Product keywords of the dashboard's top-products chart (no "cosmetic").
DASHBOARD_KEYWORDS = ("pill", "cream", "drug", "medicine")

# Channel category rules, tried in order; the first whose substring occurs in the
# channel name (any letter case) gives the category.
CATEGORY_RULES = (
    (("lobelia",), "Cosmetics & Health Products"),
    (("tikvah",), "General Promotions & Pharma"),
    (("medical",), "Medical Education & Tips"),
    (("quora", "doctor"), "Doctors & Health Announcements"),
)

# Category of a channel that no rule matches.
DEFAULT_CATEGORY = "Other / Unknown"


def canonical_channel_name(username: Column, title: Column) -> Column:
    """Username, or the title when the username is null or empty; spaces become ``_``; lower case."""
    picked = F.coalesce(F.nullif(username, F.lit("")), title)
    return F.lower(F.translate(picked, " ", "_"))


def any_case(text: Column) -> Column:
    """``text`` in a form that no change of letter case alters.

    Some letters have a plain capital only (``ı`` and ``ſ`` become I and S), so
    texts are put in upper case first. Spark drops an upper() right inside a lower(),
    so something has to stand between them.
    """
    return F.lower(F.concat(F.upper(text), F.lit("")))


def mentions(text: Column, keyword: str) -> Column:
    """True when ``keyword`` occurs in ``text`` as a literal substring, ignoring letter case.

    The keyword is a literal, so ``_`` and ``%`` carry no wildcard meaning.
    """
    return F.contains(any_case(text), F.lit(keyword.upper().lower()))


def mentions_any(text: Column, keywords: Iterable[str] = PRODUCT_KEYWORDS) -> Column:
    """True when any keyword occurs in ``text``, ignoring case and word boundaries."""
    lowered = any_case(text)
    cond = None
    for k in keywords:
        c = F.contains(lowered, F.lit(k.upper().lower()))
        cond = c if cond is None else (cond | c)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def mentioned(text: Column, keywords: Iterable[str] = PRODUCT_KEYWORDS) -> Column:
    """The keywords that occur in ``text``, as an array."""
    hits = F.array(*[F.when(mentions(text, k), F.lit(k)) for k in keywords])
    return F.filter(hits, lambda k: k.isNotNull())


def channel_category(
    name: Column,
    rules: Sequence[tuple[Sequence[str], str]] = CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of a channel name by ordered substring rules; the first match wins."""
    lowered = any_case(name)
    expr = None
    for patterns, label in rules:
        cond = None
        for p in patterns:
            c = F.contains(lowered, F.lit(p.lower()))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, newlines and no-break spaces stay."""
    return F.trim(text, F.lit(" "))


def chart_label(text: Column, width: int = 30) -> Column:
    """First ``width`` characters followed by ``...``, added even to shorter texts."""
    return F.concat(F.substring(text, 1, width), F.lit("..."))

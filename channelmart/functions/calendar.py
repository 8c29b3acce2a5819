"""Calendar attributes of a date key, as the date dimension defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_name(d: Column) -> Column:
    """English day name right-padded with spaces to 9 characters, e.g. ``'Monday   '``."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def is_weekend(d: Column) -> Column:
    """True for Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def iso_weekday(d: Column) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def iso_week_start(d: Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.date_sub(d, iso_weekday(d) - 1)


def iso_week_year(d: Column) -> Column:
    """ISO week-based year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3)).cast("int")


def date_attributes(date_key: Column) -> list[Column]:
    """The six attribute columns of the date dimension, computed from a date."""
    return [
        F.year(date_key).cast("int").alias("year"),
        F.month(date_key).cast("int").alias("month"),
        F.weekofyear(date_key).cast("int").alias("week"),
        F.dayofmonth(date_key).cast("int").alias("day_of_month"),
        day_name(date_key).alias("day_name"),
        is_weekend(date_key).alias("is_weekend"),
    ]


def year_month_label(year: Column, month: Column) -> Column:
    """``'2024-01'``: four-digit year, dash, zero-padded month."""
    return F.format_string("%04d-%02d", year, month)

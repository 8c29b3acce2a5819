"""Prices quoted in message texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import any_case

#: A whole run of digits, commas and points before a currency name, in lower case.
QUOTED_PRICE = r"(?<![0-9.,])([0-9.,]++)[ \t\r\n]*+(?:birr|etb)"
#: What a price looks like without its commas.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def quoted_prices(text: Column) -> Column:
    """All prices of ``text`` as an array of doubles, repeats included.

    A price is a number before ``birr`` or ``ETB`` in any letter case. Commas group
    digits and are dropped; a number with two points, or with one at an end, is no price.
    """
    found = F.regexp_extract_all(any_case(text), F.lit(QUOTED_PRICE), F.lit(1))
    plain = F.transform(found, lambda n: F.replace(n, F.lit(","), F.lit("")))
    return F.transform(F.filter(plain, lambda n: n.rlike(PLAIN_NUMBER)), lambda n: n.cast("double"))

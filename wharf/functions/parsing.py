"""Typing of landed text: numbers, dates and codes, all as Spark expressions.

Landing files hold every value as text.  These helpers never raise on bad
input (ANSI mode is on): unparsable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# A plain decimal number written with the sign after it, e.g. "12.50-".
TRAILING_MINUS = r"^[0-9]+(\.[0-9]+)?-$"
# An optional sign, digits and an optional decimal part.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, precision: int = 18, scale: int = 2) -> Column:
    """Decimal from text; a trailing '-' marks a negative number; else NULL."""
    t = F.trim(_col(c))
    dtype = DecimalType(precision, scale)
    return (F.when(t.rlike(TRAILING_MINUS), -F.regexp_replace(t, "-$", "").try_cast(dtype))
            .when(t.rlike(PLAIN_NUMBER), t.try_cast(dtype)))


def parse_number(c, trailing_minus: bool = True) -> Column:
    """Double from text (optional sign, digits, decimal part); else NULL.

    NaN, infinities and exponent forms are not numbers here.
    """
    t = F.trim(_col(c))
    plain = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    if not trailing_minus:
        return plain
    return F.when(t.rlike(TRAILING_MINUS), -F.regexp_replace(t, "-$", "").try_cast("double")).otherwise(plain)


def parse_whole(c) -> Column:
    """Integer from text holding only an optional sign and digits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(IntegerType()))


def parse_dmy(c) -> Column:
    """Date from 'dd/MM/yyyy' text naming a real calendar day; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_MONTH_YEAR), F.try_to_date(t, "dd/MM/yyyy"))


def parse_ymd(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(YEAR_MONTH_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def strip_zeros(c) -> Column:
    """Code with leading zeros removed (padded and unpadded codes then match)."""
    return F.ltrim(_col(c), F.lit("0"))


def lower_trim(c) -> Column:
    return F.lower(F.trim(_col(c)))

"""Column expressions that turn exported text into typed values.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation; nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional
# lower-case exponent. Anything else ('$12', '1d', '0x1p3', '') is rejected
# before the cast, because a bare cast accepts more than a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?\z"

# The three date layouts found in exports, tried in this order:
# yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy (one or two digit month/day).
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: str | Column) -> Column:
    """Price text to double: trim blanks, drop every '₹' and ',', then read a
    plain decimal number; anything unreadable or too large for a double is null."""
    cleaned = F.translate(F.trim(_col(c)), "₹,", "")
    value = cleaned.try_cast("double")
    return F.when(cleaned.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_timestamp(c: str | Column) -> Column:
    """Date text to ``timestamp_ntz``.

    The trimmed text must match one of the three layouts and name a real
    calendar date and time; otherwise the result is null. One pattern check
    picks the layout, fixed-position ``substring`` (or a split on '/') takes
    the fields, and ``try_make_timestamp_ntz`` rejects impossible dates, so
    no parser leniency (two-digit years, day overflow) leaks in.
    """
    text = F.trim(_col(c))
    zero = F.lit(0)

    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    us = F.split(text, "/")
    return (
        F.when(text.rlike(ISO_DATE),
               F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), zero, zero, zero))
        .when(text.rlike(ISO_DATETIME),
              F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2),
                                       field(12, 2), field(15, 2), field(18, 2)))
        .when(text.rlike(US_DATE),
              F.try_make_timestamp_ntz(us[2].cast("int"), us[0].cast("int"), us[1].cast("int"),
                                       zero, zero, zero))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' key of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_name(ts: str | Column) -> Column:
    """English three-letter month name ('Jan' .. 'Dec')."""
    return F.date_format(_col(ts), "MMM")

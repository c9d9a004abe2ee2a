"""Display formatting for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(c: str | Column, decimals: int = 2) -> Column:
    """Number as text with ',' between thousands and ``decimals`` places,
    e.g. 1234567.8 -> '1,234,567.80' (negatives get a leading '-')."""
    x = F.col(c) if isinstance(c, str) else c
    return F.format_number(x, decimals)

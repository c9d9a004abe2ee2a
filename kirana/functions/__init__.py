"""Column-level functions: parsing, bands and display formatting."""

from kirana.functions.bands import AGE_EDGES, AGE_LABELS, band_number, band_table, with_age_band
from kirana.functions.display import format_amount
from kirana.functions.parsing import month_name, parse_price, parse_timestamp, year_month

__all__ = [
    "AGE_EDGES", "AGE_LABELS", "band_number", "band_table", "with_age_band",
    "format_amount", "month_name", "parse_price", "parse_timestamp", "year_month",
]

"""Cleaning operators: imputation, constant fill, de-duplication, capping,
column selection and schema checks.

Statistics (medians, means, fences) are computed in one distributed pass and
come back as a handful of numbers; they are then applied as literals, so the
per-row work is a narrow projection that stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.quantiles import approx_quantiles, exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class MissingColumnsError(ValueError):
    """Raised before any job runs when required columns are absent."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer, floating and decimal columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of text columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only numeric columns; numeric-looking text stays out."""
    return df.select(*[F.col(f"`{c}`") for c in numeric_columns(df)])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored. Names may
    contain dots or blanks (``'Phone No.'``)."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every absent column. Only the
    schema is inspected, so no data is read."""
    missing = [c for c in cols if c not in set(df.columns)]
    if missing:
        raise MissingColumnsError(missing)
    return df


def column_presence(df: DataFrame, cols: list[str]) -> list[tuple[str, int, bool]]:
    """(name, 1-based position in ``cols``, present) for each required name."""
    have = set(df.columns)
    return [(c, i + 1, c in have) for i, c in enumerate(cols)]


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows missing any of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def _fill(df: DataFrame, values: dict[str, float | None], to_double: list[str]) -> DataFrame:
    cols = {}
    for c, v in values.items():
        base = F.col(c).cast("double") if c in to_double else F.col(c)
        if v is None:
            cols[c] = base
            continue
        dtype = df.schema[c].dataType
        lit = F.lit(float(v))
        if c not in to_double and isinstance(dtype, INTEGRAL_TYPES):
            lit = lit.cast(dtype)
        cols[c] = F.coalesce(base, lit)
    return df.withColumns(cols)


def impute_median(df: DataFrame, cols: list[str] | None = None,
                  to_double: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Fill nulls with each column's median over all rows.

    ``exact`` uses the interpolated median; otherwise a one-pass approximate
    median (an actual value within 0.1% of rank n/2). Columns in
    ``to_double`` become doubles so a fractional median fits; other integral
    columns keep their type. A column with no values stays null.
    """
    cols = numeric_columns(df) if cols is None else cols
    to_double = list(to_double or [])
    # Only columns that hold nulls need a median; one cheap counting pass
    # spares the quantile work for complete columns (often the widest keys).
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first() if cols else {}
    needed = [c for c in cols if row[c] > 0]
    med: dict[str, float | None] = dict.fromkeys(cols)
    if needed and exact:
        med.update({c: v[0] for c, v in exact_quantiles(df, needed, [0.5]).items()})
    elif needed:
        med.update({c: v[0] for c, v in approx_quantiles(df, needed, [0.5], 10_000).items()})
    return _fill(df, med, to_double)


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with the mean of the column's non-null values."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first()
    return _fill(df, {c: row[c] for c in cols}, [])


def fill_constant(df: DataFrame, value, cols: list[str] | None = None) -> DataFrame:
    """Fill nulls with ``value`` in columns of its type (text for a string,
    numbers for a number); other columns are untouched."""
    if cols is None:
        cols = text_columns(df) if isinstance(value, str) else numeric_columns(df)
    if not cols:
        return df
    return df.na.fill(value, subset=cols)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null, text
    compared exactly). Runs as a hash aggregate with map-side combine, so a
    row repeated a billion times shrinks before the shuffle."""
    return df.dropDuplicates()


def iqr_fences(stats: list[float | None], k: float = 1.5) -> tuple[float | None, float | None]:
    """(Q1 - k*IQR, Q3 + k*IQR) from [Q1, Q3]; (None, None) without values."""
    q1, q3 = stats
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def clamp(c: str | Column, lower: float | None, upper: float | None) -> Column:
    """Clamp to [lower, upper]; null stays null (``least``/``greatest`` would
    turn it into a bound)."""
    x = F.col(c) if isinstance(c, str) else c
    if lower is None or upper is None:
        return x
    return F.when(x > upper, F.lit(float(upper))).when(x < lower, F.lit(float(lower))).otherwise(x)


def cap_iqr(df: DataFrame, cols: list[str], k: float = 1.5, exact: bool = True,
            fence_columns: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Clamp each column to its own IQR fences; columns become doubles.

    ``fence_columns`` maps a column to the names of (lower, upper) columns to
    add with its fences.
    """
    if exact:
        qs = exact_quantiles(df, cols, [0.25, 0.75])
    else:
        qs = approx_quantiles(df, cols, [0.25, 0.75], 1000)
    out = {}
    for c in cols:
        lo, hi = iqr_fences(qs[c], k)
        out[c] = clamp(F.col(c).cast("double"), lo, hi)
        if fence_columns and c in fence_columns:
            lo_name, hi_name = fence_columns[c]
            out[lo_name] = F.lit(lo).cast("double")
            out[hi_name] = F.lit(hi).cast("double")
    return df.withColumns(out)

"""Seeded, partitioning-independent hold-out splits, folds and samples.

Randomness comes from a 64-bit hash of the seed and the row's own values, so
the result does not depend on partitioning, task order or reruns. Splits and
folds keep identical rows together; samples draw each copy on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1_000_000


def row_hash(df: DataFrame, seed: int, cols: list[str] | None = None) -> Column:
    """64-bit hash of the seed and the listed (default: all) columns."""
    cols = df.columns if cols is None else cols
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])


def split_flag(df: DataFrame, test_share: float = 0.3, seed: int = 42,
               cols: list[str] | None = None, name: str = "is_test") -> DataFrame:
    """Add a boolean ``name``: true for about ``test_share`` of the rows."""
    bucket = F.pmod(row_hash(df, seed, cols), F.lit(_SCALE))
    return df.withColumn(name, bucket < F.lit(int(round(test_share * _SCALE))))


def fold_column(df: DataFrame, folds: int = 5, seed: int = 42, cols: list[str] | None = None,
                name: str = "fold") -> DataFrame:
    """Add ``name`` in 1..folds, near-equal sizes, from the row hash."""
    return df.withColumn(name, (F.pmod(row_hash(df, seed + 1, cols), F.lit(folds)) + 1).cast("int"))


def sample_rows(df: DataFrame, n: int = 500, seed: int = 42, cols: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each copy of a repeated
    row drawn on its own.

    Every copy gets a number and a hash of row and number; the n smallest
    hashes win. Only counts per distinct row are shuffled, and the at most n
    winners are joined back to fetch their columns.
    """
    hashed = df.withColumn("_h", row_hash(df, seed, cols))
    counts = hashed.groupBy("_h").agg(F.count("*").alias("_n"))
    copies = counts.select("_h", F.explode(F.sequence(F.lit(1), F.least("_n", F.lit(n)).cast("int"))).alias("_copy"))
    drawn = copies.orderBy(F.xxhash64("_h", "_copy"), "_h", "_copy").limit(n)
    winners = drawn.groupBy("_h").agg(F.count("*").cast("int").alias("_n"))
    fetched = hashed.join(F.broadcast(winners), "_h").groupBy("_h", "_n")
    row = fetched.agg(F.min(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("_row"))
    return row.select(F.explode(F.array_repeat("_row", F.col("_n"))).alias("_row")).select("_row.*")

"""Exact and approximate quantiles of numeric columns.

Exact quantiles use linear interpolation between order statistics (position
``q * (n - 1)`` in the sorted non-null values), the definition pandas and
DuckDB's ``quantile_cont`` use.

Spark's built-in ``percentile`` keeps a map of every distinct value and merges
those maps in one task per group, which does not survive a column with
billions of distinct values. ``exact_quantiles`` sorts nothing and shuffles only
counts. For every wanted rank it knows a range of values that holds it. Each pass
over the rows counts the values in equal parts of all ranges and keeps the part
with the rank, until that part holds a single value. A pass narrows a range a
thousandfold, or to what is left of it without its outliers, so a few passes are
enough for any number of rows.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Parts that each pass cuts a range into. At most this many counts per wanted
#: rank reach the driver.
PARTS = 1024


def _part(v, low: float, high: float, parts: int):
    """The part of [low, high] that a value lies in. Rounding keeps the order of
    values, and the ends never share a part."""
    if math.isinf(high - low):
        v, low, high = v / 2, low / 2, high / 2
    share = (v - F.lit(low)) / F.lit(high - low)
    return F.least(F.floor(share * parts), F.lit(parts - 1)).cast("int")


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], weight: str | None = None,
                    parts: int = PARTS) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column over its non-null values.

    ``weight`` names a column that says how many times each row counts, as for
    rows that stand for several join matches. Returns ``{column: [value per
    prob]}``; a column without values gives ``None`` for every prob. NaN counts
    as null, and infinite values as the largest double.
    """
    if not cols:
        return {}
    largest = sys.float_info.max

    def value(c: str):
        v = F.col(f"`{c}`").cast("double")
        return F.when(v.isNotNull() & ~F.isnan(v), F.greatest(F.least(v, F.lit(largest)), F.lit(-largest)))

    times = F.col(f"`{weight}`").cast("long") if weight else F.lit(1).cast("long")
    rows = df.select(*[value(c).alias(f"v{i}") for i, c in enumerate(cols)], times.alias("w")).where("w > 0").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        whole = rows.agg(*[e for i in range(len(cols)) for e in (
            F.min(f"v{i}"), F.max(f"v{i}"), F.sum(F.when(F.col(f"v{i}").isNotNull(), F.col("w"))))]).first()
        ends = {i: whole[3 * i:3 * i + 3] for i in range(len(cols)) if whole[3 * i + 2]}
        wanted = {(i, r) for i, (_, _, n) in ends.items() for q in probs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))}
        found = _values_at(rows, {(i, low, high): (0, {r for c, r in wanted if c == i}) for i, (low, high, _) in ends.items()}, parts)
    finally:
        rows.unpersist()

    def interpolated(i: int, q: float) -> float:
        k = q * (ends[i][2] - 1)
        a, b = found[i, math.floor(k)], found[i, math.ceil(k)]
        return a if a == b else a + (b - a) * (k - math.floor(k))

    return {c: [interpolated(i, q) if i in ends else None for q in probs] for i, c in enumerate(cols)}


def _values_at(rows: DataFrame, ranges: dict[tuple, tuple], parts: int) -> dict[tuple[int, int], float]:
    """The values at the wanted ranks. ``ranges`` maps (column, lowest, highest)
    to the number of values below that range and the ranks inside it."""
    found: dict[tuple[int, int], float] = {}
    while True:
        for (i, low, high), (_, ranks) in ranges.items():
            if low == high:
                found.update({(i, r): low for r in ranks})
        search = [key for key in ranges if key[1] < key[2]]
        if not search:
            return found
        inside = {}
        for number, (i, low, high) in enumerate(search):
            v = F.col(f"v{i}")
            one = F.struct(F.lit(number).alias("range"), _part(v, low, high, parts).alias("part"), v.alias("v"))
            inside[i] = inside.get(i, F).when(v.between(low, high), one)
        counts = rows.select("w", F.inline(F.array_compact(F.array(*inside.values())))).groupBy("range", "part").agg(
            F.sum("w").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        narrower = {}
        below = [ranges[key][0] for key in search]
        for r in sorted(counts):
            key = search[r.range]
            ranks = {k for k in ranges[key][1] if below[r.range] <= k < below[r.range] + r.n}
            if ranks:
                narrower[key[0], r.low, r.high] = (below[r.range], ranks)
            below[r.range] += r.n
        ranges = narrower


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10000) -> dict[str, list[float | None]]:
    """One-pass approximate quantiles: each value is an actual column value
    whose rank is within ``n / accuracy`` of ``q * n``. Memory per column is
    bounded by ``accuracy``, whatever the row count."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                   for c in cols]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in cols}

"""Customer age bands used by the age reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Band edges (left-closed) and the labels the age reports show for them. The
# labels are kept as published, although 25, 35 and 50 fall in the band whose
# label starts one year later.
AGE_EDGES = [0.0, 18.0, 25.0, 35.0, 50.0, 65.0, 100.0]
AGE_LABELS = ["<18", "18-25", "26-35", "36-50", "51-65", "65+"]


def band_number(age: str | Column, edges: list[float] = AGE_EDGES) -> Column:
    """1-based band holding ``age``; null when age is null or outside
    ``[edges[0], edges[-1])``."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.lit(None).cast("int")
    # Build the chain from the top band down so the first match wins.
    for i in range(len(edges) - 1, 0, -1):
        expr = F.when((a >= edges[i - 1]) & (a < edges[i]), F.lit(i)).otherwise(expr)
    return expr


def with_age_band(df: DataFrame, age: str = "age", edges: list[float] = AGE_EDGES,
                  labels: list[str] = AGE_LABELS) -> DataFrame:
    """Add ``band_no``, ``age_group``, ``lower`` and ``upper`` for ``age``."""
    n = band_number(age, edges)

    def pick(values, dtype):
        out = F.lit(None).cast(dtype)
        for i, v in enumerate(values):
            out = F.when(n == i + 1, F.lit(v)).otherwise(out)
        return out

    return df.withColumns({"age_group": pick(labels, "string"), "band_no": n,
                           "lower": pick([float(x) for x in edges[:-1]], "double"),
                           "upper": pick([float(x) for x in edges[1:]], "double")})


def band_table(spark: SparkSession, edges: list[float] = AGE_EDGES,
               labels: list[str] = AGE_LABELS) -> DataFrame:
    """The fixed band dictionary: one row per band (size is len(labels))."""
    rows = [(labels[i], i + 1, float(edges[i]), float(edges[i + 1])) for i in range(len(labels))]
    return spark.createDataFrame(rows, "age_group string, band_no int, lower double, upper double")

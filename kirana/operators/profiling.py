"""Profiling: column info, null counts, numeric summaries, duplicates and
correlations. Each is a single aggregate over the table, returned in long form
(one row per column or per column pair)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kirana.operators.cleaning import numeric_columns
from kirana.operators.quantiles import exact_quantiles


def _q(c: str):
    return F.col(f"`{c}`")


def column_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """(table_name, column_name, position, data_type, rows, non_null, nulls)
    for every column, from one aggregate pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(_q(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    out = (agg.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
           .select("e.column_name", "e.position", "e.data_type", "rows", "e.non_null")
           .withColumn("nulls", F.col("rows") - F.col("non_null")))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def null_counts(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """(column_name, position, missing) for every column; empty text is not
    missing. ``only_missing`` keeps columns with at least one null."""
    prof = column_profile(df).select("column_name", "position", F.col("nulls").alias("missing"))
    return prof.where(F.col("missing") > 0) if only_missing else prof


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    spark = df.sparkSession
    base = df.agg(*[e for c in cols for e in (
        F.count(_q(c)).alias(f"{c}__count"), F.avg(_q(c)).alias(f"{c}__mean"),
        F.stddev_samp(_q(c)).alias(f"{c}__std"), F.min(_q(c)).cast("double").alias(f"{c}__min"),
        F.max(_q(c)).cast("double").alias(f"{c}__max"))]).first()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = [(c, int(base[f"{c}__count"]), base[f"{c}__mean"], base[f"{c}__std"],
             base[f"{c}__min"], qs[c][0], qs[c][1], qs[c][2], base[f"{c}__max"]) for c in cols]
    return spark.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")


def describe_columns(df: DataFrame, cols: list[str], weight: str) -> DataFrame:
    """count, missing, and for numbers mean, sample std, min, exact quartiles and
    max per column. ``weight`` names the column that says how many times a row counts."""
    spark = df.sparkSession
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    numeric, w = [c for c in numeric_columns(df) if c in cols], _q(weight)
    base = df.agg(F.sum(w).alias("rows"), *[F.sum(F.when(_q(c).isNotNull(), w)).alias(f"{c}__n") for c in cols],
                  *[e for c in numeric for e in (F.sum(_q(c).cast("double") * w).alias(f"{c}__sum"),
                                                 F.min(_q(c)).cast("double").alias(f"{c}__min"), F.max(_q(c)).cast("double").alias(f"{c}__max"))]).first()
    mean = {c: base[f"{c}__sum"] / base[f"{c}__n"] for c in numeric if base[f"{c}__n"]}
    # Squared distances from the known mean keep their digits where sums of squares would not.
    apart = df.agg(F.lit(0), *[F.sum((_q(c) - F.lit(m)) * (_q(c) - F.lit(m)) * w).alias(c) for c, m in mean.items()]).first()
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75], weight=weight)
    df.unpersist()
    rows = []
    for c in cols:
        n = base[f"{c}__n"] or 0
        figures = [None] * 7
        if c in mean:
            std = (apart[c] / (n - 1)) ** 0.5 if n > 1 else None
            figures = [mean[c], std, base[f"{c}__min"], *quartiles[c], base[f"{c}__max"]]
        rows.append((c, n, (base["rows"] or 0) - n, *figures))
    return spark.createDataFrame(rows, "column_name string, count bigint, missing bigint, mean double, std double, "
                                       "min double, p25 double, p50 double, p75 double, max double")


def duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows, removed, duplicated_groups. Grouping on
    all columns treats null as equal to null."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.sum("_n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.count_if(F.col("_n") > 1).alias("duplicated_groups"))
            .select(F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                    (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("removed"),
                    "duplicated_groups"))


def correlation_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair, over rows where both
    values are non-null; r is null for fewer than two rows or a constant
    column.

    Each row is unpivoted into one (pair, x, y) entry per unordered pair and
    a grouped ``regr_*`` aggregate runs per pair; the aggregates skip entries
    with either value null, so each pair gets its own row set. Map-side
    partial aggregation leaves one entry per pair and task to shuffle. The
    mirrored half of the matrix is emitted from the same aggregate.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    items = [F.struct(F.lit(k).alias("p"), _q(b).cast("double").alias("x"),
                      _q(a).cast("double").alias("y")) for k, (a, b) in enumerate(pairs)]
    long = df.select(F.explode(F.array(*items)).alias("e")).select("e.*")
    agg = long.groupBy("p").agg(F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    name_a = F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col("p") + 1)
    name_b = F.element_at(F.array(*[F.lit(b) for _, b in pairs]), F.col("p") + 1)
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(valid, F.when(name_a == name_b, F.lit(1.0))
               .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    forward = F.struct(name_a.alias("col_a"), name_b.alias("col_b"))
    backward = F.struct(name_b.alias("col_a"), name_a.alias("col_b"))
    both = F.when(name_a == name_b, F.array(forward)).otherwise(F.array(forward, backward))
    return (agg.select(F.explode(both).alias("k"), r.alias("r"), F.col("n"))
            .select("k.col_a", "k.col_b", "r", "n"))

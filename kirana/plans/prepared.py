"""The dashboard's pages on the prepared sales table.

In that table an order line repeats once per workbook row with its order number.
The overview never builds those repeats: each line is kept once with the number of
its ``copies``, and counts, means and quantiles are weighted by it. The sales pages
read the written table, sum it up once by all their keys, and draw every page from
that small summary through grouping sets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kirana.functions.bands import AGE_LABELS, with_age_band
from kirana.functions.parsing import parse_price
from kirana.operators.cleaning import clamp, fill_constant, impute_median, iqr_fences, text_columns
from kirana.operators.encoding import label_encode
from kirana.operators.joins import broadcast_if_small
from kirana.operators.profiling import describe_columns
from kirana.operators.quantiles import exact_quantiles
from kirana.plans.cleaning import SALES_CODED, parse_date_columns
from kirana.plans.common import ORDER_LINES_SCHEMA, price_sql, sum_or_zero
from kirana.plans.preparation import ORDER_NUMERIC, PREPARE_ORDER_LINES_SQL, prepare_sales
from kirana.plans.reports import state_figures
from kirana.session import fresh_path
from kirana.sources.tables import read_table

CAPPED = ["price", "qty_ordered", "total"]


def matched_lines(lines: DataFrame, mart: DataFrame) -> DataFrame:
    """Filled, distinct order lines with ``copies``: one per workbook row with
    their order number, and one at least. Order numbers are compared before the
    missing ones are filled, so a missing one matches nothing."""
    filled = impute_median(lines.withColumn("order_key", F.col("order_id")), ORDER_NUMERIC, to_double=["year"])
    filled = fill_constant(filled, "Unknown", text_columns(lines))
    distinct = filled.groupBy(*lines.columns).agg(F.min("order_key").alias("order_key"))
    matches = mart.where("order_id is not null").groupBy(F.col("order_id").alias("order_key")).agg(F.count("*").alias("copies"))
    matched = distinct.join(matches, "order_key", "left").drop("order_key")
    return matched.withColumn("copies", F.coalesce("copies", F.lit(1)))


def prepared_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and summary statistics of every sales column of the prepared
    table, label codes included."""
    lines = matched_lines(read_table(spark, folder, "order_lines"), read_table(spark, folder, "mart_orders"))
    lines = parse_date_columns(lines).withColumn("price", parse_price("price")).persist(StorageLevel.MEMORY_AND_DISK)
    fences = exact_quantiles(lines, CAPPED, [0.25, 0.75], weight="copies")
    capped = label_encode(lines, SALES_CODED).withColumns({c: clamp(c, *iqr_fences(fences[c])) for c in CAPPED})
    overview = describe_columns(capped, [c for c in capped.columns if c != "copies"], "copies")
    lines.unpersist()
    return overview


# --- sales pages ---------------------------------------------------------------------

#: Each page's keys, and how many of its groups it lists.
PAGES = {
    "category": (["category"], None), "year": (["year"], None), "gender": (["gender"], None),
    "age_group": (["age_group"], None), "state": (["state"], None), "best_per_year": (["year", "category"], 1),
    "top_per_gender": (["gender", "category"], 3), "top_per_age_group": (["age_group", "category"], 3),
}
PAGE_KEYS = ["category", "year", "gender", "age_group", "state"]


def sales_pages(prepared: DataFrame, points: DataFrame) -> DataFrame:
    """All sales pages as (report, group_name, rank, category, total_sales).

    Pages with one key rank their groups against each other and have the category
    'all'; the others rank the categories within each group. Largest sum first,
    ties by name. States are those that ``points`` knows.
    """
    states = broadcast_if_small(points.select(F.col("state").alias("known")))
    year = F.when(F.col("year") == F.floor("year"), F.floor("year").cast("string")).otherwise(F.col("year").cast("string"))
    lines = with_age_band(prepared).withColumn("year", year).join(states, F.col("state") == F.col("known"), "left")
    groups = lines.groupBy("category", "year", "gender", "age_group", F.col("known").alias("state")).agg(sum_or_zero("total").alias("sales"))

    sets = groups.groupingSets([[F.col(k) for k in keys] for keys, _ in PAGES.values()], *PAGE_KEYS).agg(
        F.grouping_id(*PAGE_KEYS).alias("id"), sum_or_zero("sales").alias("total_sales"))
    pages = []
    for report, (keys, most) in PAGES.items():
        grouped = sum(1 << i for i, key in enumerate(reversed(PAGE_KEYS)) if key not in keys)
        complete = " and ".join(f"{k} is not null" for k in keys)
        pages.append(F.when((F.col("id") == grouped) & F.expr(complete), F.struct(
            F.lit(report).alias("report"), F.col(keys[0]).alias("group_name"),
            (F.col("category") if most else F.lit("all")).alias("category"), F.lit(most).cast("int").alias("most"))))
    rows = sets.select(F.coalesce(*pages).alias("page"), "total_sales").where("page is not null").select("page.*", "total_sales")

    spark = prepared.sparkSession
    empty = spark.createDataFrame([("age_group", label, "all", None, 0.0) for label in AGE_LABELS], rows.schema)
    rows = rows.union(empty).groupBy("report", "group_name", "category", "most").agg(F.sum("total_sales").alias("total_sales"))
    within = Window.partitionBy("report", F.when(F.col("most").isNotNull(), F.col("group_name"))).orderBy(F.desc("total_sales"), "group_name", "category")
    ranked = rows.withColumn("rank", F.row_number().over(within)).where(F.col("most").isNull() | (F.col("rank") <= F.col("most")))
    return ranked.select("report", "group_name", "rank", "category", "total_sales")


def state_map(prepared: DataFrame, points: DataFrame) -> DataFrame:
    """Sales, buyers and the most frequent category with its code per known state."""
    codes = prepared.groupBy(F.col("category").alias("top_category")).agg(F.min("category_encoded").alias("top_category_code"))
    return state_figures(prepared, points).join(codes, "top_category", "left")


def prepared_sales_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The sales pages of the prepared table: sales per category, year, gender, age
    band and state, with the best categories of each year, gender and age band.

    Writes the prepared table and the map table as ``prepared_sales`` and
    ``state_map`` under ``output``, a new folder by default.
    """
    output = output or fresh_path(spark, "sales-pages")
    prepared = prepare_sales(spark, folder, os.path.join(output, "prepared_sales"))
    points = read_table(spark, folder, "state_points")
    state_map(prepared, points).write.parquet(os.path.join(output, "state_map"))
    return sales_pages(prepared, points)


# --- reference SQL: every repeated line is built ---------------------------------------

def _prepared_sql() -> str:
    fences = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in CAPPED)
    capped = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN least(greatest({c}, {c}_q1 - 1.5 * ({c}_q3 - {c}_q1)), "
                       f"{c}_q3 + 1.5 * ({c}_q3 - {c}_q1)) END AS {c}" for c in CAPPED)
    return (f"s AS ({PREPARE_ORDER_LINES_SQL}), j AS (SELECT s.* REPLACE ({price_sql('s.price')} AS price) "
            "FROM s LEFT JOIN mart_orders m ON s.order_id = m.order_id), "
            f"q AS (SELECT {fences} FROM j), p AS (SELECT j.* REPLACE ({capped}) FROM j, q)")


def _overview_sql() -> str:
    rows = []
    numbers = {"price", *(c for c, t in ORDER_LINES_SCHEMA if t != "string"), *(f"{c}_encoded" for c in SALES_CODED)}
    for c in [c for c, _ in ORDER_LINES_SCHEMA] + [f"{c}_encoded" for c in SALES_CODED]:
        figures = ["avg({})", "stddev_samp({})", "min({})", "quantile_cont({}, 0.25)", "quantile_cont({}, 0.5)", "quantile_cont({}, 0.75)", "max({})"]
        names = ["mean", "std", "min", "p25", "p50", "p75", "max"]
        rows.append(f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing, " + ", ".join(
            (f.format(f"{c}::DOUBLE") if c in numbers else "NULL::DOUBLE") + f" AS {n}" for f, n in zip(figures, names, strict=True)) + " FROM p")
    return f"WITH {_prepared_sql()} " + " UNION ALL ".join(rows)


PREPARED_OVERVIEW_SQL = _overview_sql()

PREPARED_SALES_REPORTS_SQL = f"""
WITH {_prepared_sql()},
b AS (SELECT category, gender, state, total::DECIMAL(38,6) AS t, CASE WHEN year = floor(year) THEN year::INT::VARCHAR ELSE year::VARCHAR END AS y,
             CASE WHEN age < 0 OR age >= 100 THEN NULL WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-25' WHEN age < 35 THEN '26-35'
                  WHEN age < 50 THEN '36-50' WHEN age < 65 THEN '51-65' ELSE '65+' END AS a FROM p),
one AS (SELECT 'category' AS report, category AS g, t FROM b UNION ALL SELECT 'year', y, t FROM b UNION ALL SELECT 'gender', gender, t FROM b
        UNION ALL SELECT 'age_group', a, t FROM b UNION ALL SELECT 'state', state, t FROM b WHERE state IN (SELECT state FROM state_points)
        UNION ALL SELECT 'age_group', unnest(['<18', '18-25', '26-35', '36-50', '51-65', '65+']), 0),
two AS (SELECT 'best_per_year' AS report, y AS g, category, t, 1 AS most FROM b UNION ALL SELECT 'top_per_gender', gender, category, t, 3 FROM b
        UNION ALL SELECT 'top_per_age_group', a, category, t, 3 FROM b)
SELECT report, g AS group_name, (row_number() OVER (PARTITION BY report ORDER BY sum(t) DESC, g))::INT AS rank, 'all' AS category, coalesce(sum(t), 0)::DOUBLE AS total_sales
FROM one WHERE g IS NOT NULL GROUP BY report, g
UNION ALL
SELECT report, g, r::INT, category, s FROM (
  SELECT report, g, category, most, coalesce(sum(t), 0)::DOUBLE AS s, row_number() OVER (PARTITION BY report, g ORDER BY sum(t) DESC, category) AS r
  FROM two WHERE g IS NOT NULL GROUP BY report, g, category, most) WHERE r <= most
"""

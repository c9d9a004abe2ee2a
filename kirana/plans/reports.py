"""Sales reports: totals and counts by category,
year, gender, age band, region, month and state, and the rankings on them.

Every report is a partial-then-final aggregate over the order lines: each
task pre-aggregates its rows, so only one row per group and task is
shuffled, whatever the skew of the keys. Rankings run on the aggregated
groups, never on the fact rows. Group keys are compared exactly (case and
blanks matter); rows with a null key are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.bands import band_table, with_age_band
from kirana.functions.display import format_amount
from kirana.functions.parsing import parse_price, parse_timestamp, year_month
from kirana.operators.encoding import code_dictionary
from kirana.operators.joins import broadcast_if_small
from kirana.operators.ranking import rank_all, top_n_per_group
from kirana.plans.common import PARSED_LINES_SQL, money, order_lines, sum_or_zero, with_parsed
from kirana.sources.tables import read_table

L = PARSED_LINES_SQL


def _sales_by(df: DataFrame, *keys: str) -> DataFrame:
    keep = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(keep).groupBy(*keys).agg(sum_or_zero("total").alias("total_sales"))


def _over_groups():
    """Window over an aggregated table (one row per group, a bounded set)."""
    return Window.partitionBy()


# --- totals by one key -------------------------------------------------------

def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per product group with its rank (largest first)."""
    agg = _sales_by(order_lines(spark, folder), "category")
    return rank_all(agg, "total_sales", "category").select(
        "category", "total_sales", F.col("rank").cast("int"))


SALES_BY_CATEGORY_SQL = """
SELECT category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales,
       (row_number() OVER (ORDER BY coalesce(sum(total::DECIMAL(38,6)), 0) DESC, category))::INT AS rank
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per stored year."""
    return _sales_by(order_lines(spark, folder), "year").select(F.col("year").cast("int"), "total_sales")


SALES_BY_YEAR_SQL = """
SELECT year::INT AS year, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
FROM order_lines WHERE year IS NOT NULL GROUP BY year
"""


def sales_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per gender and its share of all gendered sales."""
    agg = _sales_by(order_lines(spark, folder), "gender")
    # The grand total is summed over the handful of gender groups, not over
    # the fact rows.
    grand = F.sum("total_sales").over(_over_groups())
    return agg.select("gender", "total_sales",
                      F.when(grand != 0, F.col("total_sales") / grand).alias("share"))


SALES_BY_GENDER_SQL = """
WITH g AS (SELECT gender, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
           FROM order_lines WHERE gender IS NOT NULL GROUP BY gender)
SELECT gender, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0 THEN total_sales / sum(total_sales) OVER () END AS share
FROM g
"""


def sales_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per age band; all six bands listed, empty ones with 0."""
    banded = with_age_band(order_lines(spark, folder)).where(F.col("band_no").isNotNull())
    agg = banded.groupBy("band_no").agg(sum_or_zero("total").alias("_sum"))
    return (band_table(spark).join(agg, "band_no", "left")
            .select("age_group", F.col("band_no").cast("int"), "lower", "upper",
                    F.coalesce("_sum", F.lit(0.0)).alias("total_sales")))


AGE_BANDS_SQL_CTE = """
bands(age_group, band_no, lower, upper) AS (VALUES
  ('<18', 1, 0.0, 18.0), ('18-25', 2, 18.0, 25.0), ('26-35', 3, 25.0, 35.0),
  ('36-50', 4, 35.0, 50.0), ('51-65', 5, 50.0, 65.0), ('65+', 6, 65.0, 100.0))
"""

SALES_BY_AGE_GROUP_SQL = f"""
WITH {AGE_BANDS_SQL_CTE},
s AS (SELECT b.band_no, sum(o.total::DECIMAL(38,6))::DOUBLE AS t FROM order_lines o
      JOIN bands b ON o.age >= b.lower AND o.age < b.upper GROUP BY b.band_no)
SELECT b.age_group, b.band_no::INT AS band_no, b.lower::DOUBLE AS lower, b.upper::DOUBLE AS upper,
       coalesce(s.t, 0)::DOUBLE AS total_sales
FROM bands b LEFT JOIN s USING (band_no)
"""


def avg_price_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean parsed unit price per region, lowest first."""
    df = with_parsed(order_lines(spark, folder)).where(F.col("region").isNotNull())
    return (df.groupBy("region")
            .agg(F.avg("price_value").alias("avg_price"), F.count("price_value").alias("n_prices"))
            .orderBy(F.col("avg_price").asc_nulls_last(), "region"))


AVG_PRICE_BY_REGION_SQL = f"""
SELECT region, avg(price_value) AS avg_price, count(price_value) AS n_prices
FROM {L} WHERE region IS NOT NULL GROUP BY region
"""


def orders_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per region, most first."""
    df = order_lines(spark, folder).where(F.col("region").isNotNull())
    return (df.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), "region"))


ORDERS_BY_REGION_SQL = """
SELECT region, count(*) AS lines FROM order_lines WHERE region IS NOT NULL GROUP BY region
"""


# --- time series -------------------------------------------------------------

def _by_date_part(spark: SparkSession, folder: str, key: str, part, *aggs) -> DataFrame:
    """Aggregate order lines by a part of the parsed order date.

    Lines whose date does not parse form a single null group, dropped after
    the aggregation; filtering them row by row first would make Spark parse
    every date twice (once in the filter, once in the grouping key).
    """
    df = order_lines(spark, folder).withColumn(key, part(parse_timestamp("order_date")))
    return df.groupBy(key).agg(*aggs).where(F.col(key).isNotNull()).orderBy(key)


def orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per 'yyyy-MM' of the parsed order date."""
    return _by_date_part(spark, folder, "year_month", year_month, F.count(F.lit(1)).alias("lines"))


ORDERS_OVER_TIME_SQL = f"""
SELECT strftime(order_ts, '%Y-%m') AS year_month, count(*) AS lines
FROM {L} WHERE order_ts IS NOT NULL GROUP BY 1
"""


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per calendar month, years pooled."""
    return _by_date_part(spark, folder, "month", F.month, F.count(F.lit(1)).alias("lines"))


ORDERS_BY_MONTH_SQL = f"""
SELECT month(order_ts)::INT AS month, count(*) AS lines
FROM {L} WHERE order_ts IS NOT NULL GROUP BY 1
"""


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total stored sales per calendar month, years pooled."""
    return _by_date_part(spark, folder, "month", F.month, sum_or_zero("total").alias("total_sales"))


SALES_BY_MONTH_SQL = f"""
SELECT month(order_ts)::INT AS month, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
FROM {L} WHERE order_ts IS NOT NULL GROUP BY 1
"""


def avg_price_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean parsed price per calendar month."""
    return _by_date_part(spark, folder, "month", F.month,
                         F.avg(parse_price("price")).alias("avg_price"))


AVG_PRICE_BY_MONTH_SQL = f"""
SELECT month(order_ts)::INT AS month, avg(price_value) AS avg_price
FROM {L} WHERE order_ts IS NOT NULL GROUP BY 1
"""


def category_sales_by_month(spark: SparkSession, folder: str, category: str = "Books") -> DataFrame:
    """Total sales per calendar month for one product group (exact match).
    The category filter is applied before parsing dates."""
    df = order_lines(spark, folder).where(F.col("category") == F.lit(category))
    df = df.withColumn("month", F.month(parse_timestamp("order_date")))
    return (df.groupBy("month").agg(sum_or_zero("total").alias("total_sales"))
            .where(F.col("month").isNotNull()).orderBy("month"))


CATEGORY_SALES_BY_MONTH_SQL = f"""
SELECT month(order_ts)::INT AS month, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
FROM {L} WHERE order_ts IS NOT NULL AND category = 'Books' GROUP BY 1
"""


def seasonal_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per (calendar month, product group)."""
    df = (order_lines(spark, folder).where(F.col("category").isNotNull())
          .withColumn("month", F.month(parse_timestamp("order_date"))))
    return (df.groupBy("month", "category").agg(sum_or_zero("total").alias("total_sales"))
            .where(F.col("month").isNotNull()))


SEASONAL_CATEGORY_SALES_SQL = f"""
SELECT month(order_ts)::INT AS month, category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
FROM {L} WHERE order_ts IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""


def monthly_metrics(df: DataFrame) -> DataFrame:
    """(year, month, category, total_sales, orders, avg_price) from lines that
    carry ``order_ts`` and ``price_value``."""
    d = (df.where(F.col("category").isNotNull())
         .withColumns({"year": F.year("order_ts"), "month": F.month("order_ts")}))
    # Undated lines form the (null, null) groups, removed after aggregating.
    return d.groupBy("year", "month", "category").agg(
        sum_or_zero("total").alias("total_sales"),
        F.count("order_id").alias("orders"),
        F.avg("price_value").alias("avg_price")).where(F.col("year").isNotNull())


def category_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, line count and mean price per (year, month, product group)."""
    return monthly_metrics(with_parsed(order_lines(spark, folder)))


CATEGORY_MONTHLY_METRICS_SQL = f"""
SELECT year(order_ts)::INT AS year, month(order_ts)::INT AS month, category,
       coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales, count(order_id) AS orders,
       avg(price_value) AS avg_price
FROM {L} WHERE order_ts IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
"""


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean across years of each monthly metric per (month, category), with a
    normal-approximation 95% band (null for fewer than two years)."""
    m = category_monthly_metrics(spark, folder)
    long = m.select("year", "month", "category", F.explode(F.array(
        F.struct(F.lit("total_sales").alias("metric"), F.col("total_sales").cast("double").alias("v")),
        F.struct(F.lit("orders").alias("metric"), F.col("orders").cast("double").alias("v")),
        F.struct(F.lit("avg_price").alias("metric"), F.col("avg_price").alias("v")))).alias("e")
    ).select("year", "month", "category", "e.metric", "e.v")
    agg = long.groupBy("month", "category", "metric").agg(
        F.count("v").alias("years"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("years"))
    ok = F.col("years") >= 2
    return agg.select("month", "category", "metric", "years", "mean",
                      F.when(ok, F.col("mean") - half).alias("lower"),
                      F.when(ok, F.col("mean") + half).alias("upper"))


SEASONAL_PROFILE_SQL = f"""
WITH m AS ({CATEGORY_MONTHLY_METRICS_SQL}),
long AS (
  SELECT month, category, 'total_sales' AS metric, total_sales::DOUBLE AS v FROM m
  UNION ALL SELECT month, category, 'orders', orders::DOUBLE FROM m
  UNION ALL SELECT month, category, 'avg_price', avg_price FROM m),
a AS (SELECT month, category, metric, count(v) AS years, avg(v) AS mean, stddev_samp(v) AS sd
      FROM long GROUP BY 1, 2, 3)
SELECT month, category, metric, years, mean,
       CASE WHEN years >= 2 THEN mean - 1.96 * sd / sqrt(years) END AS lower,
       CASE WHEN years >= 2 THEN mean + 1.96 * sd / sqrt(years) END AS upper
FROM a
"""


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per product group and percent of all lines with a group."""
    agg = (order_lines(spark, folder).where(F.col("category").isNotNull())
           .groupBy("category").agg(F.count(F.lit(1)).alias("lines")))
    grand = F.sum("lines").over(_over_groups())
    return agg.select("category", "lines", (F.lit(100.0) * F.col("lines") / grand).alias("percent"))


CATEGORY_SHARE_SQL = """
SELECT category, count(*) AS lines, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""


# --- rankings -----------------------------------------------------------------

def best_category_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The top-selling product group of each stored year."""
    agg = _sales_by(order_lines(spark, folder), "year", "category")
    return (top_n_per_group(agg, "year", "total_sales", "category", 1)
            .select(F.col("year").cast("int"), "category", "total_sales"))


BEST_CATEGORY_PER_YEAR_SQL = """
WITH s AS (SELECT year, category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
           FROM order_lines WHERE year IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT year::INT AS year, category, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_sales DESC, category) AS rn FROM s)
WHERE rn = 1
"""


def top_categories_by_gender(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n best-selling product groups per gender."""
    agg = _sales_by(order_lines(spark, folder), "gender", "category")
    return (top_n_per_group(agg, "gender", "total_sales", "category", n)
            .select("gender", F.col("rank").cast("int"), "category", "total_sales"))


TOP_CATEGORIES_BY_GENDER_SQL = """
WITH s AS (SELECT gender, category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
           FROM order_lines WHERE gender IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT gender, rn::INT AS rank, category, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY total_sales DESC, category) AS rn FROM s)
WHERE rn <= 3
"""


def top_categories_by_age_group(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n best-selling product groups per age band (observed pairs only)."""
    banded = with_age_band(order_lines(spark, folder)).where(
        F.col("band_no").isNotNull() & F.col("category").isNotNull())
    agg = banded.groupBy("age_group", "category").agg(sum_or_zero("total").alias("total_sales"))
    return (top_n_per_group(agg, "age_group", "total_sales", "category", n)
            .select("age_group", F.col("rank").cast("int"), "category", "total_sales"))


TOP_CATEGORIES_BY_AGE_GROUP_SQL = f"""
WITH {AGE_BANDS_SQL_CTE},
s AS (SELECT b.age_group, o.category, coalesce(sum(o.total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales
      FROM order_lines o JOIN bands b ON o.age >= b.lower AND o.age < b.upper
      WHERE o.category IS NOT NULL GROUP BY 1, 2)
SELECT age_group, rn::INT AS rank, category, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY total_sales DESC, category) AS rn FROM s)
WHERE rn <= 3
"""


def top_categories(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n best-selling product groups overall (a top-k over the groups)."""
    agg = _sales_by(order_lines(spark, folder), "category")
    top = agg.orderBy(F.col("total_sales").desc(), "category").limit(n)
    return rank_all(top, "total_sales", "category").select(
        F.col("rank").cast("int"), "category", "total_sales")


TOP_CATEGORIES_SQL = """
SELECT rank, category, total_sales FROM (
  SELECT category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales,
         (row_number() OVER (ORDER BY coalesce(sum(total::DECIMAL(38,6)), 0) DESC, category))::INT AS rank
  FROM order_lines WHERE category IS NOT NULL GROUP BY category) WHERE rank <= 5
"""


# --- dictionaries and display -------------------------------------------------

def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null product groups, exactly as stored."""
    return (order_lines(spark, folder).select("category")
            .where(F.col("category").isNotNull()).distinct().orderBy("category"))


DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL
"""


def category_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product group beside its code (rank by code point)."""
    return code_dictionary(order_lines(spark, folder), "category").select(
        "category", F.col("code").cast("int"))


CATEGORY_CODE_TABLE_SQL = """
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code
FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)
"""


def format_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per product group as number and display text."""
    agg = _sales_by(order_lines(spark, folder), "category")
    return agg.select("category", "total_sales", format_amount("total_sales").alias("total_text"))


FORMAT_CATEGORY_TOTALS_SQL = """
SELECT category, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales,
       format('{:,.2f}', coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE) AS total_text
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""


# --- geography ----------------------------------------------------------------

def state_figures(lines: DataFrame, points: DataFrame) -> DataFrame:
    """Per state that ``points`` knows: sales, distinct buyers, the most frequent
    category (ties to the smallest name) and coordinates.

    Lines are summed up by state, buyer and category first. All figures follow from
    that, so no task keeps the buyers or categories of a whole state in memory.
    """
    points = broadcast_if_small(points)
    parts = lines.join(points.select("state"), "state", "left_semi").groupBy("state", "cust_id", "category").agg(
        F.sum(money("total")).alias("sales"), F.count("*").alias("lines"))
    buyers = parts.groupBy("state", "cust_id").agg(F.sum("sales").alias("sales")).groupBy("state").agg(
        F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("total_sales"), F.count("cust_id").alias("buyers"))
    categories = parts.where("category is not null").groupBy("state", "category").agg(F.sum("lines").alias("lines"))
    top = categories.groupBy("state").agg(F.min(F.struct(-F.col("lines"), "category")).alias("top"))
    return buyers.join(top, "state", "left").join(points, "state").select(
        "state", "total_sales", "buyers", F.col("top.category").alias("top_category"), "lat", "lon")


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known state: sales, distinct buyers, the most frequent product
    group (ties to the smallest name) with its code, and map coordinates."""
    lines = order_lines(spark, folder)
    codes = code_dictionary(lines, "category", value_name="top_category", code_name="_code")
    return (state_figures(lines, read_table(spark, folder, "state_points")).join(codes, "top_category", "left")
            .select("state", "total_sales", "buyers", "top_category",
                    F.coalesce("_code", F.lit(-1)).cast("int").alias("top_category_code"),
                    "lat", "lon"))


STATE_SUMMARY_SQL = """
WITH ol AS (SELECT * FROM order_lines WHERE state IN (SELECT state FROM state_points)),
tot AS (SELECT state, coalesce(sum(total::DECIMAL(38,6)), 0)::DOUBLE AS total_sales,
               count(DISTINCT cust_id) AS buyers FROM ol GROUP BY state),
cc AS (SELECT state, category, count(*) AS n FROM ol WHERE category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT state, category FROM (
          SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, category) AS rn FROM cc)
        WHERE rn = 1),
codes AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code
          FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL))
SELECT t.state, t.total_sales, t.buyers, top.category AS top_category,
       coalesce(codes.code, -1)::INT AS top_category_code, sp.lat, sp.lon
FROM tot t JOIN state_points sp ON sp.state = t.state
LEFT JOIN top ON top.state = t.state LEFT JOIN codes ON codes.category = top.category
"""


def attach_state_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their state's map point; unknown states drop out."""
    from kirana.operators.joins import attach_coordinates
    lines = order_lines(spark, folder).select("item_id", "state")
    return attach_coordinates(lines, read_table(spark, folder, "state_points")).select(
        "item_id", "state", "lat", "lon")


ATTACH_STATE_COORDINATES_SQL = """
SELECT o.item_id, o.state, s.lat, s.lon FROM order_lines o JOIN state_points s ON o.state = s.state
"""


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line's age band (label, number and edges)."""
    return with_age_band(order_lines(spark, folder).select("item_id", "age")).select(
        "item_id", "age", "age_group", F.col("band_no").cast("int"), "lower", "upper")


AGE_BANDS_SQL = f"""
WITH {AGE_BANDS_SQL_CTE}
SELECT o.item_id, o.age, b.age_group, b.band_no::INT AS band_no, b.lower::DOUBLE AS lower,
       b.upper::DOUBLE AS upper
FROM order_lines o LEFT JOIN bands b ON o.age >= b.lower AND o.age < b.upper
"""


# --- cleaned lines and products -----------------------------------------------------

def cleaned_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and mean price per region, category, month, year-month, and
    month and category, over the lines with a price, a quantity and a date.

    Sales are price times quantity. The lines are summed up once by all four
    keys; every report then adds up that small table.
    """
    lines = with_parsed(order_lines(spark, folder)).where(
        "price_value is not null and qty_ordered is not null and order_ts is not null")
    sales = F.sum(money(F.col("price_value") * F.col("qty_ordered")))
    groups = lines.groupBy("region", "category", year_month("order_ts").alias("year_month")).agg(
        F.count("*").alias("lines"), sales.alias("sales"), F.sum(money("price_value")).alias("prices"))
    month = F.substring("year_month", 6, 2).cast("int").cast("string")
    every = F.lit("all")
    views = {"region": (F.col("region"), every), "category": (F.col("category"), every), "month": (month, every),
             "year_month": (F.col("year_month"), every), "month_category": (month, F.col("category"))}
    view = F.explode(F.array(*[
        F.struct(F.lit(name).alias("report"), group.alias("group_name"), category.alias("category"))
        for name, (group, category) in views.items()]))
    keys = ["report", "group_name", "category"]
    rows = groups.select(view.alias("view"), "lines", "sales", "prices").select("view.*", "lines", "sales", "prices")
    return rows.na.drop(subset=keys).groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("sales").cast("double").alias("total_sales"),
        (F.sum("prices").cast("double") / F.sum("lines")).alias("avg_price"))


CLEANED_SALES_REPORTS_SQL = f"""
WITH l AS (SELECT region, category, price_value AS p, price_value * qty_ordered AS t,
                  month(order_ts)::VARCHAR AS m, strftime(order_ts, '%Y-%m') AS ym
           FROM ({L}) WHERE price_value IS NOT NULL AND qty_ordered IS NOT NULL AND order_ts IS NOT NULL),
v AS (SELECT 'region' AS report, region AS group_name, 'all' AS category, p, t FROM l
      UNION ALL SELECT 'category', category, 'all', p, t FROM l
      UNION ALL SELECT 'month', m, 'all', p, t FROM l
      UNION ALL SELECT 'year_month', ym, 'all', p, t FROM l
      UNION ALL SELECT 'month_category', m, category, p, t FROM l)
SELECT report, group_name, category, count(*) AS lines, sum(t) AS total_sales, avg(p) AS avg_price
FROM v WHERE group_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every catalogue product beside its title, ratings and category.

    Repeated listings count as one product with the largest value of each
    column; repeated order lines count once. Lines without a listed product are
    gathered under 'Unknown', which is always present. Lines are summed up by
    product before the join, so best-sellers meet their listing as one row.
    """
    facts = ["title", "stars", "reviews", "category_id"]
    listings = read_table(spark, folder, "products").where("product_id is not null").groupBy("product_id").agg(
        *[F.max(c).alias(c) for c in facts])
    sold = order_lines(spark, folder).dropDuplicates().groupBy("sku").agg(
        F.count("*").alias("lines"), F.sum(money("qty_ordered")).alias("units"),
        F.sum(money("total")).alias("total_sales"))
    both = listings.join(sold, F.col("product_id") == F.col("sku"), "full").drop("sku")
    unlisted = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in both.schema])
    products = both.union(unlisted).groupBy("product_id").agg(
        *[F.max(c).alias(c) for c in facts], F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        sum_or_zero("units").alias("units"), sum_or_zero("total_sales").alias("total_sales"))
    names = read_table(spark, folder, "categories").select(F.col("id").alias("category_id"), "category_name")
    return products.join(broadcast_if_small(names), "category_id", "left").select(
        F.coalesce("product_id", F.lit("Unknown")).alias("product_id"), "title", "stars", "reviews", "category_id",
        "category_name", "lines", "units", "total_sales")


PRODUCT_PERFORMANCE_SQL = """
WITH p AS (SELECT product_id, max(title) AS title, max(stars) AS stars, max(reviews) AS reviews,
                  max(category_id) AS category_id
           FROM products WHERE product_id IS NOT NULL GROUP BY product_id),
l AS (SELECT p.product_id, qty_ordered, total FROM (SELECT DISTINCT * FROM order_lines) o LEFT JOIN p ON sku = p.product_id),
s AS (SELECT product_id, count(*) AS lines, coalesce(sum(qty_ordered), 0) AS units, coalesce(sum(total), 0) AS total_sales
      FROM l GROUP BY product_id)
SELECT p.product_id, title, stars, reviews, category_id, category_name, coalesce(lines, 0) AS lines,
       coalesce(units, 0) AS units, coalesce(total_sales, 0) AS total_sales
FROM p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN categories c ON c.id = category_id
UNION ALL
SELECT 'Unknown', NULL, NULL, NULL, NULL, NULL, count(*), coalesce(sum(qty_ordered), 0), coalesce(sum(total), 0)
FROM l WHERE product_id IS NULL
"""

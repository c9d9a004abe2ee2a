"""Cleaning jobs: parsing exported text, filling gaps, removing repeats,
capping and trimming outliers, label encoding and combining sources.

Statistics (medians, means, quartiles) are computed by one distributed
aggregate and applied as literals, so the per-row work is a narrow
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.parsing import month_name, parse_price, parse_timestamp, year_month
from kirana.operators.cleaning import (cap_iqr, clamp, column_presence,
                                       drop_columns, drop_duplicate_rows, fill_constant,
                                       iqr_fences, impute_mean, impute_median, numeric_columns,
                                       require_columns, select_numeric)
from kirana.operators.encoding import label_encode
from kirana.operators.joins import left_enrich, union_by_name
from kirana.operators.outliers import filter_iqr, outlier_report, trim_percentile
from kirana.operators.quantiles import approx_quantiles
from kirana.plans.common import ORDER_LINES_SCHEMA, order_lines, price_sql, timestamp_sql
from kirana.session import fresh_path
from kirana.sources.tables import read_table

P = price_sql()


# --- parsing ------------------------------------------------------------------

def parse_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price text beside its parsed number."""
    return order_lines(spark, folder).select(
        "item_id", F.col("price").alias("price_text"), parse_price("price").alias("price"))


PARSE_PRICE_SQL = f"SELECT item_id, price AS price_text, {P} AS price FROM order_lines"


def date_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name contains 'date'."""
    return [c for c in df.columns if "date" in c.lower()]


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Every text column named like a date becomes ``timestamp_ntz``."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.withColumns({c: parse_timestamp(c) for c in date_columns(df) if c in text})


def parse_date_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines' date columns parsed to timestamps."""
    df = parse_date_columns(order_lines(spark, folder))
    return df.select("item_id", *date_columns(df))


PARSE_DATE_COLUMNS_SQL = (f"SELECT item_id, {timestamp_sql('order_date')} AS order_date, "
                          f"{timestamp_sql('sign_in_date')} AS sign_in_date FROM order_lines")


def calendar_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add order_ts, year, month, year_month and month_name from a date column."""
    ts = parse_timestamp(date_col)
    return (df.withColumn("order_ts", ts)
            .withColumns({"year": F.year("order_ts"), "month": F.month("order_ts"),
                          "year_month": year_month("order_ts"), "month_name": month_name("order_ts")}))


def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each order line's order date."""
    return calendar_parts(order_lines(spark, folder).select("item_id", "order_date")).select(
        "item_id", "order_ts", "year", "month", "year_month", "month_name")


CALENDAR_PARTS_SQL = f"""
SELECT item_id, ts AS order_ts, year(ts)::INT AS year, month(ts)::INT AS month,
       strftime(ts, '%Y-%m') AS year_month, strftime(ts, '%b') AS month_name
FROM (SELECT item_id, {timestamp_sql()} AS ts FROM order_lines)
"""


# --- imputation and fill ------------------------------------------------------

def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric nulls filled with exact column medians; year becomes double."""
    df = order_lines(spark, folder)
    return impute_median(df, numeric_columns(df), to_double=["year"])


def _median_fill_sql(col: str, dtype: str) -> str:
    if dtype in ("double", "year"):
        return f"coalesce({col}::DOUBLE, (SELECT quantile_cont({col}::DOUBLE, 0.5) FROM order_lines)) AS {col}"
    return f"coalesce({col}, (SELECT quantile_cont({col}, 0.5) FROM order_lines)::BIGINT) AS {col}"


IMPUTE_MEDIAN_SQL = "SELECT " + ", ".join(
    _median_fill_sql(c, "year" if c == "year" else t) if t in ("double", "bigint", "int") else c
    for c, t in ORDER_LINES_SCHEMA) + " FROM order_lines"


def impute_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed price, discount and total with nulls set to column means."""
    df = order_lines(spark, folder).select("item_id", parse_price("price").alias("price"),
                                           "discount_amount", "total")
    return impute_mean(df, ["price", "discount_amount", "total"])


IMPUTE_MEAN_SQL = f"""
WITH b AS (SELECT item_id, {P} AS price, discount_amount, total FROM order_lines)
SELECT item_id, coalesce(price, avg(price) OVER ()) AS price,
       coalesce(discount_amount, avg(discount_amount) OVER ()) AS discount_amount,
       coalesce(total, avg(total) OVER ()) AS total
FROM b
"""


def fill_unknown_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text null becomes 'Unknown'; numbers untouched."""
    return fill_constant(order_lines(spark, folder), "Unknown")


FILL_UNKNOWN_TEXT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if t == "string" else c
    for c, t in ORDER_LINES_SCHEMA) + " FROM order_lines"


# The CSV export read back: empty text and null both read back as null.
EXPORTED_CSV_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" if t == "string" else c
    for c, t in ORDER_LINES_SCHEMA) + " FROM order_lines"


def drop_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct order line."""
    return drop_duplicate_rows(order_lines(spark, folder))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM order_lines"

# Identifier and personal columns removed before analysis.
PERSONAL_COLUMNS = ["order_id", "user_name", "phone_no", "sign_in_date", "Phone No."]


def drop_personal_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without the order number and personal columns."""
    return drop_columns(order_lines(spark, folder), PERSONAL_COLUMNS)


DROP_PERSONAL_COLUMNS_SQL = """
SELECT * EXCLUDE (order_id, user_name, phone_no, sign_in_date) FROM order_lines
"""


def select_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the numeric columns of the order lines."""
    return select_numeric(order_lines(spark, folder))


SELECT_NUMERIC_COLUMNS_SQL = """
SELECT item_id, qty_ordered, value, discount_amount, total, discount_percent, cust_id, year, age
FROM order_lines
"""

# The columns the revenue model page needs, in the order it reports them.
MODEL_PAGE_COLUMNS = ["age", "qty_ordered", "discount_amount", "price", "total", "category_encoded"]


def require_columns_job(spark: SparkSession, folder: str, strict: bool = False,
                        required: list[str] | None = None) -> DataFrame:
    """Which required columns the order lines have. In strict mode the job
    fails before reading data, naming every absent column."""
    df = order_lines(spark, folder)
    required = required or MODEL_PAGE_COLUMNS
    if strict:
        require_columns(df, required)
    return spark.createDataFrame(column_presence(df, required),
                                 "column_name string, position int, present boolean")


# --- outliers -----------------------------------------------------------------

def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines(spark, folder).select("item_id", parse_price("price").alias("price"))


def cap_outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Price, quantity and total each clamped to their own IQR fences."""
    df = order_lines(spark, folder).select("item_id", parse_price("price").alias("price"),
                                           "qty_ordered", "total")
    return cap_iqr(df, ["price", "qty_ordered", "total"])


def _cap_sql(col: str) -> str:
    return (f"CASE WHEN {col} > q3_{col} + 1.5 * (q3_{col} - q1_{col}) "
            f"THEN q3_{col} + 1.5 * (q3_{col} - q1_{col}) "
            f"WHEN {col} < q1_{col} - 1.5 * (q3_{col} - q1_{col}) "
            f"THEN q1_{col} - 1.5 * (q3_{col} - q1_{col}) ELSE {col} END AS {col}")


CAP_OUTLIERS_IQR_SQL = f"""
WITH b AS (SELECT item_id, {P} AS price, qty_ordered, total FROM order_lines),
q AS (SELECT quantile_cont(price, 0.25) AS q1_price, quantile_cont(price, 0.75) AS q3_price,
             quantile_cont(qty_ordered, 0.25) AS q1_qty_ordered,
             quantile_cont(qty_ordered, 0.75) AS q3_qty_ordered,
             quantile_cont(total, 0.25) AS q1_total, quantile_cont(total, 0.75) AS q3_total FROM b)
SELECT item_id, {_cap_sql('price')}, {_cap_sql('qty_ordered')}, {_cap_sql('total')} FROM b, q
"""


def trim_price_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced at or below the exact 95th percentile."""
    return trim_percentile(_prices(spark, folder), "price", 0.95, "limit")


TRIM_PRICE_P95_SQL = f"""
WITH b AS (SELECT item_id, {P} AS price FROM order_lines),
q AS (SELECT quantile_cont(price, 0.95) AS lim FROM b)
SELECT item_id, price, lim AS "limit" FROM b, q WHERE price <= lim
"""


def filter_price_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose price lies within the IQR fences, bounds included."""
    return filter_iqr(_prices(spark, folder), "price", 1.5, ("lower", "upper"))


FILTER_PRICE_IQR_SQL = f"""
WITH b AS (SELECT item_id, {P} AS price FROM order_lines),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM b)
SELECT item_id, price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM b, q WHERE price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def price_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and removed counts and kept range for the p95 and IQR rules."""
    return outlier_report(_prices(spark, folder), "price", 0.95, 1.5)


PRICE_OUTLIER_REPORT_SQL = f"""
WITH b AS (SELECT item_id, {P} AS price FROM order_lines),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
             quantile_cont(price, 0.95) AS p95 FROM b),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, p95 FROM q)
SELECT 'p95' AS method, count(*) AS original, count(*) FILTER (WHERE price <= p95) AS kept,
       count(*) - count(*) FILTER (WHERE price <= p95) AS removed, NULL::DOUBLE AS lower,
       any_value(p95) AS upper, min(price) FILTER (WHERE price <= p95) AS min_kept,
       max(price) FILTER (WHERE price <= p95) AS max_kept FROM b, f
UNION ALL
SELECT 'iqr', count(*), count(*) FILTER (WHERE price BETWEEN lo AND hi),
       count(*) - count(*) FILTER (WHERE price BETWEEN lo AND hi), any_value(lo), any_value(hi),
       min(price) FILTER (WHERE price BETWEEN lo AND hi),
       max(price) FILTER (WHERE price BETWEEN lo AND hi) FROM b, f
"""


# --- approximate variants for very large inputs ---------------------------------

APPROX_ACCURACY = 10000  # rank error at most n / 10000 = 0.01% of the rows


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, median and 95th percentile of price from one bounded-memory
    sketch pass."""
    df = _prices(spark, folder)
    probs = [0.25, 0.5, 0.75, 0.95]
    row = df.agg(F.percentile_approx("price", probs, APPROX_ACCURACY).alias("v"),
                 F.count("price").alias("n"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z"), "n"
                      ).select(F.col("z.q").cast("double").alias("q"),
                               F.col("z.value").cast("double").alias("value"), "n")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric nulls filled with approximate medians (year as double)."""
    cols = ["qty_ordered", "value", "discount_amount", "total", "discount_percent", "year", "age"]
    df = order_lines(spark, folder).select("item_id", *cols)
    return impute_median(df, cols, to_double=["year"], exact=False).select(
        "item_id", *[F.col(c).cast("double") for c in cols])


def approx_cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Price, quantity and total clamped to fences from approximate
    quartiles; the fences are reported on every row."""
    df = order_lines(spark, folder).select("item_id", parse_price("price").alias("price"),
                                           "qty_ordered", "total")
    qs = approx_quantiles(df, ["price", "qty_ordered", "total"], [0.25, 0.75], APPROX_ACCURACY)
    out = {}
    for c, short in (("price", "price"), ("qty_ordered", "qty"), ("total", "total")):
        lo, hi = iqr_fences(qs[c])
        out[c] = clamp(F.col(c).cast("double"), lo, hi)
        out[f"{short}_lower"] = F.lit(lo).cast("double")
        out[f"{short}_upper"] = F.lit(hi).cast("double")
    return df.withColumns(out).select(
        "item_id", "price", "qty_ordered", "total", "price_lower", "price_upper",
        "qty_lower", "qty_upper", "total_lower", "total_upper")


def approx_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers (HyperLogLog++, about 1% error) and exact
    line counts per state."""
    df = order_lines(spark, folder).where(F.col("state").isNotNull())
    return df.groupBy("state").agg(F.approx_count_distinct("cust_id", 0.01).alias("buyers"),
                                   F.count(F.lit(1)).alias("lines"))


# --- encoding -------------------------------------------------------------------

SALES_CODED = ["status", "category", "payment_method", "region"]
MART_CODED = ["customer_name", "city", "country", "region", "segment", "ship_mode"]


def encode_sales_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes for status, category, payment method and region."""
    df = label_encode(order_lines(spark, folder).select("item_id", *SALES_CODED), SALES_CODED)
    return df.select("item_id", *[x for c in SALES_CODED for x in (c, c + "_encoded")])


def _code_sql(table: str, col: str) -> str:
    return (f"LEFT JOIN (SELECT {col} AS v_{col}, (row_number() OVER (ORDER BY {col}) - 1)::INT AS c_{col} "
            f"FROM (SELECT DISTINCT {col} FROM {table} WHERE {col} IS NOT NULL)) "
            f"ON t.{col} = v_{col}")


ENCODE_SALES_LABELS_SQL = (
    "SELECT item_id, " + ", ".join(f"{c}, coalesce(c_{c}, -1)::INT AS {c}_encoded" for c in SALES_CODED)
    + " FROM order_lines t " + " ".join(_code_sql("order_lines", c) for c in SALES_CODED))


def encode_mart_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes for the workbook's six text columns, including the
    high-cardinality customer names."""
    df = label_encode(read_table(spark, folder, "mart_orders").select("row_id", *MART_CODED), MART_CODED)
    return df.select("row_id", *[c + "_encoded" for c in MART_CODED])


ENCODE_MART_LABELS_SQL = (
    "SELECT row_id, " + ", ".join(f"coalesce(c_{c}, -1)::INT AS {c}_encoded" for c in MART_CODED)
    + " FROM mart_orders t " + " ".join(_code_sql("mart_orders", c) for c in MART_CODED))


# --- combining sources ------------------------------------------------------------

def combine_products_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue listings with their category name (left join on id)."""
    products = read_table(spark, folder, "products")
    categories = read_table(spark, folder, "categories")
    out = left_enrich(products, categories, "category_id", "id")
    return out.select("product_id", "category_id", "category_name", "price", "stars", "reviews")


COMBINE_PRODUCTS_CATEGORIES_SQL = """
SELECT p.product_id, p.category_id, c.category_name, p.price, p.stars, p.reviews
FROM products p LEFT JOIN categories c ON p.category_id = c.id
"""


def combine_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines left-joined to workbook rows on order number."""
    lines = order_lines(spark, folder).select("item_id", "order_id", "total", "region")
    mart = read_table(spark, folder, "mart_orders").select(
        "order_id", "row_id", F.col("region").alias("mart_region"),
        F.col("order_date").alias("mart_order_date"), "segment", "ship_mode", "country",
        "customer_name", "sales")
    return left_enrich(lines, mart, "order_id", "order_id").select(
        "item_id", "order_id", "total", "region", "row_id", "mart_region", "mart_order_date",
        "segment", "ship_mode", "country", "customer_name", "sales")


COMBINE_SALES_MART_SQL = """
SELECT o.item_id, o.order_id, o.total, o.region, m.row_id, m.region AS mart_region,
       m.order_date AS mart_order_date, m.segment, m.ship_mode, m.country, m.customer_name, m.sales
FROM order_lines o LEFT JOIN mart_orders m ON o.order_id = m.order_id
"""

# Output column order of the raw union: shared names first, then each
# source's own columns in its schema order.
UNION_COLUMNS = [
    "source", "order_id", "order_date", "category", "city", "state", "region", "price",
    "item_id", "status", "sku", "qty_ordered", "value", "discount_amount", "total",
    "discount_percent", "payment_method", "cust_id", "year", "gender", "age", "user_name",
    "phone_no", "sign_in_date", "row_id", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "product_id", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit", "title", "product_url", "stars", "reviews",
    "list_price", "category_id", "is_best_seller", "bought_in_last_month",
]


def raw_union(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, workbook rows and catalogue listings in one table."""
    names = ["order_lines", "mart_orders", "products"]
    return union_by_name([read_table(spark, folder, n) for n in names], names)


def union_raw_sources(spark: SparkSession, folder: str) -> DataFrame:
    """UNION ALL of the three raw sources by column name, with their source."""
    return raw_union(spark, folder).select(*UNION_COLUMNS)


UNION_RAW_SOURCES_SQL = f"""
SELECT {', '.join(UNION_COLUMNS)} FROM (
  SELECT 'order_lines' AS source, * FROM order_lines
  UNION ALL BY NAME
  SELECT 'mart_orders' AS source,
         * REPLACE (strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date) FROM mart_orders
  UNION ALL BY NAME
  SELECT 'products' AS source, * FROM products)
"""


def clean_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build and write the cleaned sales table: union the raw sources, parse
    price and date, recompute the line total, drop incomplete rows. The
    table is written as Parquet (to ``output`` or a fresh path under the
    shared folder) and returned as read back."""
    raw = raw_union(spark, folder)
    parsed = raw.withColumns({"price": parse_price("price"), "order_ts": parse_timestamp("order_date")})
    # Plain null tests let the optimizer skip sources that cannot pass them.
    complete = F.col("price").isNotNull() & F.col("qty_ordered").isNotNull() & F.col("order_ts").isNotNull()
    cleaned = (parsed.where(complete)
               .withColumns({"year_month": year_month("order_ts"), "month": F.month("order_ts"),
                             "total": F.col("price") * F.col("qty_ordered")})
               .select("item_id", "order_id", "order_ts", "year_month", "month", "price",
                       "qty_ordered", "total", "status", "category", "cust_id", "gender", "age",
                       "state", "region", "discount_amount"))
    path = output or fresh_path(spark, "cleaned_sales")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLEAN_SALES_SQL = f"""
SELECT item_id, order_id, ts AS order_ts, strftime(ts, '%Y-%m') AS year_month, month(ts)::INT AS month,
       p AS price, qty_ordered, p * qty_ordered AS total, status, category, cust_id, gender, age,
       state, region, discount_amount
FROM (SELECT *, {P} AS p, {timestamp_sql()} AS ts FROM order_lines)
WHERE p IS NOT NULL AND qty_ordered IS NOT NULL AND ts IS NOT NULL
"""

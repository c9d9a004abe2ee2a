"""The nightly preparation job and its stages.

Each raw source is prepared in the same order the original workflow used:
numeric gaps take the column median (over all rows, before de-duplication),
text gaps become 'Unknown', exact repeats are removed, date columns are
parsed and chosen text columns are label-encoded. Stage outputs are written
as Parquet to the shared folder, which also cuts the lineage before the
joins. The full job then combines the order lines with the second
retailer's rows and a per-category catalogue summary, caps outliers and
writes the prepared sales table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kirana.functions.parsing import parse_price
from kirana.operators.cleaning import cap_iqr, drop_duplicate_rows, fill_constant, impute_median
from kirana.operators.encoding import label_encode
from kirana.operators.joins import left_enrich
from kirana.plans.cleaning import MART_CODED, SALES_CODED, parse_date_columns
from kirana.session import fresh_path, shared_dir
from kirana.sources.csv import read_csv_back, write_csv
from kirana.sources.tables import read_table

ORDER_NUMERIC = ["item_id", "qty_ordered", "value", "discount_amount", "total", "discount_percent",
                 "cust_id", "year", "age"]
MART_NUMERIC = ["row_id", "sales", "quantity", "discount", "profit"]
CATALOGUE_NUMERIC = ["stars", "reviews", "category_id", "bought_in_last_month"]


def _stage(spark: SparkSession, df: DataFrame, name: str, output: str | None,
           keep: DataFrame | None = None) -> DataFrame:
    """Write a stage table and read it back; ``keep`` is a persisted input
    released once the table is written."""
    path = output or fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    if keep is not None:
        keep.unpersist()
    return spark.read.parquet(path)


def _deduplicated(df: DataFrame) -> DataFrame:
    """Exact repeats removed, kept (memory, then disk) for the dictionary
    pass and the stage write, which would otherwise each redo the shuffle."""
    return drop_duplicate_rows(df).persist(StorageLevel.MEMORY_AND_DISK)


def prepare_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute, fill, de-duplicate, parse dates and encode the order lines.
    Returns the prepared rows and the persisted de-duplicated rows."""
    df = impute_median(lines, ORDER_NUMERIC, to_double=["year"])
    kept = _deduplicated(fill_constant(df, "Unknown"))
    return label_encode(parse_date_columns(kept), SALES_CODED), kept


def prepare_order_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared shop export, written as a stage table."""
    prepared, kept = prepare_lines(read_table(spark, folder, "order_lines"))
    return _stage(spark, prepared, "prepared_order_lines", output, kept)


def prepare_mart(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute, fill, de-duplicate and encode the workbook rows. Returns the
    prepared rows and the persisted de-duplicated rows."""
    df = impute_median(mart, MART_NUMERIC, to_double=["quantity"])
    kept = _deduplicated(fill_constant(df, "Unknown"))
    return label_encode(kept, MART_CODED), kept


def prepare_mart_orders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared workbook rows, written as a stage table."""
    prepared, kept = prepare_mart(read_table(spark, folder, "mart_orders"))
    df = _stage(spark, prepared, "prepared_mart_orders", output, kept)
    return df.select("row_id", "order_id", "order_date", "ship_date", "customer_name", "region",
                     "sales", "quantity", "profit", *[c + "_encoded" for c in MART_CODED])


def prepare_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Impute, fill and de-duplicate listings, then attach category names."""
    df = impute_median(products, CATALOGUE_NUMERIC,
                       to_double=["reviews", "category_id", "bought_in_last_month"])
    df = drop_duplicate_rows(fill_constant(df, "Unknown"))
    cats = fill_constant(categories, "Unknown", ["category_name"])
    return left_enrich(df, cats, "category_id", "id")


def prepare_catalogue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared catalogue with category names, written as a stage table."""
    df = prepare_products(read_table(spark, folder, "products"), read_table(spark, folder, "categories"))
    df = _stage(spark, df, "prepared_catalogue", output)
    return df.select("product_id", "title", "stars", "reviews", "price", "category_id",
                     "category_name", "bought_in_last_month")


def category_summary(catalogue: DataFrame) -> DataFrame:
    """One row per category name: listings, mean stars, total reviews and
    mean list price. Reducing the catalogue first keeps the join with the
    order lines one-to-one."""
    return (catalogue.where(F.col("category_name").isNotNull())
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("catalogue_listings"),
                 F.avg("stars").alias("catalogue_stars"),
                 F.sum("reviews").alias("catalogue_reviews"),
                 F.avg(parse_price("price")).alias("catalogue_price")))


def prepare_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The nightly job: prepare each source, join, cap and write.

    The order lines are left-joined to the workbook rows on the order number
    (a line matching several workbook rows repeats once per match) and to
    the catalogue summary on the category name. Unit price, quantity and
    line total are then clamped to their IQR fences over the joined rows.
    The result is written as Parquet partitioned by order year, so per-year
    reports read only their partitions.
    """
    lines = prepare_order_lines(spark, folder)
    mart = prepare_mart_orders(spark, folder).select(
        "order_id", F.col("row_id").alias("mart_row_id"), F.col("region").alias("mart_region"),
        F.col("customer_name").alias("mart_customer_name"), F.col("sales").alias("mart_sales"),
        F.col("quantity").alias("mart_quantity"), F.col("profit").alias("mart_profit"),
        "customer_name_encoded", "city_encoded", "country_encoded",
        F.col("region_encoded").alias("mart_region_encoded"), "segment_encoded", "ship_mode_encoded")
    catalogue = category_summary(prepare_catalogue(spark, folder))
    mart = mart.where("order_id != 'Unknown'")  # a missing order number matches nothing
    joined = left_enrich(lines, mart, "order_id", "order_id")
    joined = left_enrich(joined, catalogue, "category", "category_name")
    # The fences need one pass over the joined rows and the write another;
    # keeping the joined rows avoids computing the joins twice.
    joined = joined.withColumn("price", parse_price("price")).persist(StorageLevel.MEMORY_AND_DISK)
    capped = cap_iqr(joined, ["price", "qty_ordered", "total"])
    capped = capped.withColumn("order_year", F.year("order_date"))
    path = output or fresh_path(spark, "prepared_sales")
    capped.write.mode("overwrite").partitionBy("order_year").parquet(path)
    joined.unpersist()
    return spark.read.parquet(path)


def export_csv_path(spark: SparkSession) -> str:
    """Fixed export location under the shared folder; each run replaces it."""
    return os.path.join(shared_dir(spark), "exports", "prepared_csv")


def export_prepared_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the order lines (standing in for the prepared table) as a headed
    CSV folder, replacing any earlier export, and return it read back with
    the input schema."""
    df = read_table(spark, folder, "order_lines")
    path = output or export_csv_path(spark)
    write_csv(df, path)
    return read_csv_back(spark, path, df.schema)


# --- reference SQL for the stages ------------------------------------------------

def _filled_sql(table: str, schema: list[tuple[str, str]], numeric: list[str],
                to_double: list[str]) -> str:
    """Distinct rows after median fill of ``numeric`` and 'Unknown' fill of text."""
    def one(c: str, t: str) -> str:
        if c in numeric and (c in to_double or t == "double"):
            return (f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}::DOUBLE, 0.5) "
                    f"FROM {table})) AS {c}")
        if c in numeric:
            return f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM {table})::BIGINT) AS {c}"
        if t == "string":
            return f"coalesce({c}, 'Unknown') AS {c}"
        return c
    return f"SELECT DISTINCT {', '.join(one(c, t) for c, t in schema)} FROM {table}"


def _codes_sql(cols: list[str]) -> tuple[str, str]:
    select = ", ".join(f"c_{c} AS {c}_encoded" for c in cols)
    joins = " ".join(
        f"LEFT JOIN (SELECT v AS v_{c}, (row_number() OVER (ORDER BY v) - 1)::INT AS c_{c} "
        f"FROM (SELECT DISTINCT {c} AS v FROM f)) ON f.{c} = v_{c}" for c in cols)
    return select, joins


def _prepare_order_lines_sql() -> str:
    from kirana.plans.common import ORDER_LINES_SCHEMA, timestamp_sql
    select, joins = _codes_sql(SALES_CODED)
    return (f"WITH f AS ({_filled_sql('order_lines', ORDER_LINES_SCHEMA, ORDER_NUMERIC, ['year'])}) "
            f"SELECT f.* REPLACE ({timestamp_sql('f.order_date')} AS order_date, "
            f"{timestamp_sql('f.sign_in_date')} AS sign_in_date), {select} FROM f {joins}")


def _prepare_mart_orders_sql() -> str:
    from kirana.plans.ingest import MART_SCHEMA
    select, joins = _codes_sql(MART_CODED)
    return (f"WITH f AS ({_filled_sql('mart_orders', MART_SCHEMA, MART_NUMERIC, ['quantity'])}) "
            "SELECT f.row_id, f.order_id, f.order_date, f.ship_date, f.customer_name, f.region, "
            f"f.sales, f.quantity, f.profit, {select} FROM f {joins}")


def _prepare_catalogue_sql() -> str:
    from kirana.plans.ingest import PRODUCTS_SCHEMA
    filled = _filled_sql("products", PRODUCTS_SCHEMA, CATALOGUE_NUMERIC,
                         ["reviews", "category_id", "bought_in_last_month"])
    return (f"WITH f AS ({filled}), c AS (SELECT id, coalesce(category_name, 'Unknown') AS category_name "
            "FROM categories) SELECT f.product_id, f.title, f.stars, f.reviews, f.price, f.category_id, "
            "c.category_name, f.bought_in_last_month FROM f LEFT JOIN c ON f.category_id = c.id")


PREPARE_ORDER_LINES_SQL = _prepare_order_lines_sql()
PREPARE_MART_ORDERS_SQL = _prepare_mart_orders_sql()
PREPARE_CATALOGUE_SQL = _prepare_catalogue_sql()

"""Shared pieces of the jobs: loading order lines with parsed price and date,
and the equivalent DuckDB SQL fragments used by the reference queries that
tests compare the jobs against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.parsing import parse_price, parse_timestamp
from kirana.sources.tables import read_table


# The order-line export's columns and Spark types, in file order.
ORDER_LINES_SCHEMA = [
    ("item_id", "bigint"), ("order_id", "string"), ("order_date", "string"), ("status", "string"),
    ("sku", "string"), ("qty_ordered", "double"), ("price", "string"), ("value", "double"),
    ("discount_amount", "double"), ("total", "double"), ("discount_percent", "double"),
    ("category", "string"), ("payment_method", "string"), ("cust_id", "bigint"), ("year", "int"),
    ("gender", "string"), ("age", "double"), ("city", "string"), ("state", "string"),
    ("region", "string"), ("user_name", "string"), ("phone_no", "string"), ("sign_in_date", "string"),
]


def ddl(schema: list[tuple[str, str]]) -> str:
    """Schema pairs as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in schema)


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "boolean": T.BooleanType(),
          "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType()}


def struct_type(schema: list[tuple[str, str]]) -> T.StructType:
    """StructType of (name, type name) pairs; every field nullable."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in schema])


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order-line export."""
    return read_table(spark, folder, "order_lines")


def with_parsed(df: DataFrame, price_name: str = "price_value", ts_name: str = "order_ts") -> DataFrame:
    """Add the parsed price (double) and the parsed order date (timestamp)."""
    return df.withColumns({price_name: parse_price("price"), ts_name: parse_timestamp("order_date")})


# Money is summed as a decimal with six places and turned into a double last,
# so totals are exact and do not depend on the order rows are added in. Sums get
# ten more digits than amounts, enough for ten billion of the largest.
MONEY = "decimal(28,6)"


def money(c: str | Column) -> Column:
    """An amount as a decimal. One of 10^22 or more is an error in the data, and
    null, so that it cannot stop a whole report."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(MONEY)


def sum_or_zero(c: str):
    """Sum ignoring nulls, 0 for a group without values."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY)).cast("double")


# --- DuckDB fragments for reference SQL -------------------------------------

def price_sql(col: str = "price") -> str:
    """Price text to DOUBLE in DuckDB, same rule as ``parse_price``."""
    cleaned = f"replace(replace(trim({col}), '₹', ''), ',', '')"
    return (f"(CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+(\\.[0-9]+)?(e[+-]?[0-9]+)?') "
            f"THEN TRY_CAST({cleaned} AS DOUBLE) END)")


def timestamp_sql(col: str = "order_date") -> str:
    """Date text to TIMESTAMP in DuckDB, same rule as ``parse_timestamp``."""
    t = f"trim({col})"
    return ("(CASE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y') END)")


PARSED_LINES_SQL = (f"(SELECT *, {price_sql()} AS price_value, {timestamp_sql()} AS order_ts "
                    "FROM order_lines)")

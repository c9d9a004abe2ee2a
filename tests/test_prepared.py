"""The prepared table's pages on a few hand-made lines."""

import os

from pyspark.sql import functions as F

from kirana.plans import preparation, prepared
from kirana.plans.common import ORDER_LINES_SCHEMA, ddl
from kirana.sources.tables import read_table
from tests.conftest import data_root

LINES = ddl(ORDER_LINES_SCHEMA)
COLUMNS = [c for c, _ in ORDER_LINES_SCHEMA]


def lines(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], LINES)


def test_missing_order_numbers_match_nothing(spark):
    orders = lines(spark, {"item_id": 1, "order_id": "a"}, {"item_id": 1, "order_id": "a"}, {"item_id": 2, "order_id": None},
                   {"item_id": 3, "order_id": "c"}, {"item_id": 4, "order_id": "A"})
    mart = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("c",), ("Unknown",)], "order_id string")
    got = prepared.matched_lines(orders, mart)
    assert {(r.item_id, r.order_id): r.copies for r in got.collect()} == {(1, "a"): 3, (2, "Unknown"): 1, (3, "c"): 1, (4, "A"): 1}


def test_pages_rank_at_their_own_level(spark):
    row = lambda **values: {"gender": "F", "state": "TX", "year": 2020, "age": 30.0, "category": "Toys", "total": 1.0} | values
    sales = lines(spark, row(total=5.0), row(category="Books", total=5.0), row(category="Art", total=1.0, age=100.0), row(category="Games", total=2.0),
                  row(year=2021, gender="M", state="DC", total=50.0), row(total=1e40), row(category="Books", total=None))
    points = spark.createDataFrame([("TX", 1.0, 2.0)], "state string, lat double, lon double")
    got = {}
    for r in prepared.sales_pages(sales.withColumn("year", sales.year.cast("double")), points).collect():
        got.setdefault(r.report, []).append((r.group_name, r["rank"], r.category, r.total_sales))
    assert sorted(got["category"], key=lambda r: r[1]) == [("Toys", 1, "all", 55.0), ("Books", 2, "all", 5.0), ("Games", 3, "all", 2.0), ("Art", 4, "all", 1.0)]
    assert sorted(got["year"]) == [("2020", 2, "all", 13.0), ("2021", 1, "all", 50.0)]
    assert got["state"] == [("TX", 1, "all", 13.0)]
    assert sorted(got["age_group"])[:2] == [("18-25", 2, "all", 0.0), ("26-35", 1, "all", 62.0)] and len(got["age_group"]) == 6
    assert sorted(got["best_per_year"]) == [("2020", 1, "Books", 5.0), ("2021", 1, "Toys", 50.0)]
    assert sorted(got["top_per_gender"]) == [("F", 1, "Books", 5.0), ("F", 2, "Toys", 5.0), ("F", 3, "Games", 2.0), ("M", 1, "Toys", 50.0)]


def test_map_of_states(spark):
    row = lambda **values: {"state": "TX", "cust_id": 1, "category": "Toys", "total": 2.0} | values
    sales = lines(spark, row(), row(category="Art"), row(cust_id=2, category="Art"), row(cust_id=2), row(state="DC"), row(state="NY", category=None))
    points = spark.createDataFrame([("TX", 1.0, 2.0), ("NY", 3.0, 4.0), ("CA", 5.0, 6.0)], "state string, lat double, lon double")
    got = prepared.state_map(sales.withColumn("category_encoded", sales.item_id.cast("int")), points).collect()
    assert sorted((r.state, r.total_sales, r.buyers, r.top_category, r.lat) for r in got) == [("NY", 2.0, 1, None, 3.0), ("TX", 8.0, 2, "Art", 1.0)]


def test_prepared_table_repeats_lines_per_workbook_row(spark):
    folder = os.path.join(data_root(), "odd")
    got = preparation.prepare_sales(spark, folder)
    lines = prepared.matched_lines(read_table(spark, folder, "order_lines"), read_table(spark, folder, "mart_orders"))
    per_line = got.groupBy("item_id", "status").count()
    want = lines.groupBy("item_id", "status").agg(F.sum("copies").alias("count"))
    assert per_line.exceptAll(want).count() == want.exceptAll(per_line).count() == 0
    filled = ["status", "category", "region", "state", "qty_ordered", "total", "age", "status_encoded", "category_encoded"]
    assert got.where(" or ".join(f"{c} is null" for c in filled)).count() == 0
    assert {"catalogue_stars", "catalogue_reviews", "mart_sales", "customer_name_encoded", "order_year"} <= set(got.columns)

"""Streaming jobs on hand-made order lines: files arrive out of order, a
repeat arrives in a later file, and the job is stopped and restarted; the
final tables equal the batch answers."""

import os

from pyspark.sql import functions as F

from kirana.plans.common import ORDER_LINES_SCHEMA, struct_type
from kirana.streaming import jobs

# Made-up order lines; the second file repeats a line of the first exactly,
# and carries a line dated months before the others (a late arrival).
COLS = [c for c, _ in ORDER_LINES_SCHEMA]


def _line(item, date, status, price, qty, total, category, cust, state):
    row = dict.fromkeys(COLS)
    row.update(item_id=item, order_id=str(item), order_date=date, status=status, price=price,
               qty_ordered=qty, total=total, category=category, cust_id=cust, state=state)
    return tuple(row[c] for c in COLS)


FILE_A = [_line(1, "2020-05-01", "complete", "₹1,000.00", 2.0, 2000.0, "Books", 7, "CA"),
          _line(2, "5/3/2020", "complete", "50", 1.0, 50.0, "Toys", 8, "CA"),
          _line(3, "Unknown", "pending", "$12", 1.0, None, None, 9, "DC")]
FILE_B = [_line(1, "2020-05-01", "complete", "₹1,000.00", 2.0, 2000.0, "Books", 7, "CA"),
          _line(1, "2020-05-01", "refund", "₹1,000.00", 2.0, 2000.0, "Books", 7, "CA"),
          _line(4, "2019-12-30 10:00:00", "complete", "10", 3.0, 30.0, "books", 7, "NY")]


def _deliver(spark, rows, source):
    spark.createDataFrame(rows, struct_type(ORDER_LINES_SCHEMA)).coalesce(1).write.mode("append").parquet(source)


def _run_twice(spark, tmp_path, start):
    source, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    for rows in (FILE_B, FILE_A):
        _deliver(spark, rows, source)
        q = start(source, out, ckpt)
        q.awaitTermination()
        q.stop()
    return out


def test_dedup_survives_restart(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s, o, c: jobs.start_dedup_lines(spark, s, o, c))
    got = spark.read.parquet(out)
    want = spark.createDataFrame(FILE_A + FILE_B, struct_type(ORDER_LINES_SCHEMA)).distinct()
    assert got.count() == 5 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_reports_equal_batch(spark, tmp_path):
    out = _run_twice(spark, tmp_path / "a", lambda s, o, c: jobs.start_category_totals(spark, s, o, c))
    got = {(r.category, r.total_sales, r.lines) for r in jobs.read_latest(spark, out).collect()}
    assert got == {("Books", 6000.0, 3), ("Toys", 50.0, 1), ("books", 30.0, 1)}
    out = _run_twice(spark, tmp_path / "b", lambda s, o, c: jobs.start_orders_over_time(spark, s, o, c))
    got = {(r.year_month, r.lines) for r in jobs.read_latest(spark, out).collect()}
    assert got == {("2020-05", 4), ("2019-12", 1)}
    states = spark.createDataFrame([("CA", 1.0, 2.0), ("NY", 3.0, 4.0)], "state string, lat double, lon double")
    out = _run_twice(spark, tmp_path / "c", lambda s, o, c: jobs.start_state_buyers(spark, s, o, c))
    got = {(r.state, r.total_sales, r.buyers) for r in jobs.read_state_buyers(spark, out, states).collect()}
    assert got == {("CA", 6050.0, 2), ("NY", 30.0, 1)}


def test_clean_ingest_appends_once(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s, o, c: jobs.start_clean_ingest(spark, s, o, c))
    got = spark.read.parquet(out)
    assert got.count() == 5
    assert got.where(F.col("item_id") == 2).first().total == 50.0


def test_one_file_per_batch(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    for rows in (FILE_B, FILE_A, FILE_B):
        _deliver(spark, rows, source)
    q = jobs.start_state_buyers(spark, source, out, ckpt, files_per_batch=1)
    q.awaitTermination()
    q.stop()
    states = spark.createDataFrame([("CA", 1.0, 2.0), ("NY", 3.0, 4.0)], "state string, lat double, lon double")
    got = {(r.state, r.total_sales, r.buyers) for r in jobs.read_state_buyers(spark, out, states).collect()}
    assert got == {("CA", 10050.0, 2), ("NY", 60.0, 1)}
    snapshots = [n for n in os.listdir(os.path.join(out, "buyers")) if n.startswith("batch=")]
    assert len(snapshots) == 3

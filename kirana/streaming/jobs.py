"""Structured Streaming jobs over order-line files arriving in a folder.

Every job reads new Parquet files as they land, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any time without
losing or double-counting lines:

* appending jobs (clean ingest, de-duplicated load) use the file sink, whose
  commit log makes each micro-batch's output visible exactly once;
* running reports keep their groups in the state store and publish the whole
  result table after each micro-batch as a snapshot folder named by batch
  id, so a replayed batch rewrites its own snapshot instead of adding to it.

No job sets a watermark: lines arriving weeks late still update their month
or state. The state therefore holds one entry per group (per distinct row, or
per (state, customer) pair, for de-duplication), which is what an exact answer
needs; the RocksDB state store keeps it on local disk rather than in executor
memory, and each micro-batch only touches the keys it carries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.functions.parsing import parse_price, parse_timestamp, year_month
from kirana.operators.joins import broadcast_if_small
from kirana.plans.common import ORDER_LINES_SCHEMA, struct_type, sum_or_zero

# Largest number of new files one micro-batch takes, so a backlog (a restart
# after a long stop, or a first run over history) is worked off in bounded
# batches rather than one huge one.
FILES_PER_BATCH = 1000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SNAPSHOT_PREFIX = "batch="


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (must be set before a query's first run)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def order_line_stream(spark: SparkSession, source: str,
                      files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Order lines from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(struct_type(ORDER_LINES_SCHEMA))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, trigger: dict | None):
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig)


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """The cleaning rule of the batch job, applied row by row."""
    parsed = lines.withColumns({"price": parse_price("price"), "order_ts": parse_timestamp("order_date")})
    return (parsed.where(F.col("price").isNotNull() & F.col("qty_ordered").isNotNull()
                         & F.col("order_ts").isNotNull())
            .select("item_id", "order_id", "order_ts", year_month("order_ts").alias("year_month"),
                    F.month("order_ts").alias("month"), "price", "qty_ordered",
                    (F.col("price") * F.col("qty_ordered")).alias("total"),
                    "category", "cust_id", "state"))


def start_clean_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                       trigger: dict | None = None,
                       files_per_batch: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Append cleaned lines to the Parquet table at ``table``."""
    out = cleaned_lines(order_line_stream(spark, source, files_per_batch))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger).start()


def start_dedup_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: dict | None = None,
                      files_per_batch: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Append each distinct order line once, however late its repeat comes."""
    use_rocksdb_state(spark)
    out = order_line_stream(spark, source, files_per_batch).dropDuplicates()
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger).start()


def _snapshot_writer(result: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        table = finish(batch) if finish else batch
        table.write.mode("overwrite").parquet(os.path.join(result, f"{SNAPSHOT_PREFIX}{batch_id:012d}"))
    return write


def read_latest(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete snapshot of a running report."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.getPath().getName().startswith(SNAPSHOT_PREFIX)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not done:
        raise FileNotFoundError(f"no finished snapshot under {result}")
    return spark.read.parquet(os.path.join(result, done[-1]))


def _start_report(spark: SparkSession, table: DataFrame, result: str, checkpoint: str,
                  trigger: dict | None, finish=None) -> StreamingQuery:
    use_rocksdb_state(spark)
    writer = (table.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(result, finish)))
    return _start(writer, trigger).start()


def start_category_totals(spark: SparkSession, source: str, result: str, checkpoint: str,
                          trigger: dict | None = None,
                       files_per_batch: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Running total sales and line count per product group."""
    lines = order_line_stream(spark, source, files_per_batch).where(F.col("category").isNotNull())
    table = lines.groupBy("category").agg(
        sum_or_zero("total").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
    return _start_report(spark, table, result, checkpoint, trigger)


def _dated(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    lines = order_line_stream(spark, source, files_per_batch)
    return (lines.withColumn("order_ts", parse_timestamp("order_date"))
            .where(F.col("order_ts").isNotNull()))


def start_sales_by_month(spark: SparkSession, source: str, result: str, checkpoint: str,
                         trigger: dict | None = None,
                       files_per_batch: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Running total sales per calendar month."""
    table = (_dated(spark, source, files_per_batch).groupBy(F.month("order_ts").alias("month"))
             .agg(sum_or_zero("total").alias("total_sales")))
    return _start_report(spark, table, result, checkpoint, trigger)


def start_orders_over_time(spark: SparkSession, source: str, result: str, checkpoint: str,
                           trigger: dict | None = None,
                       files_per_batch: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Running line count per year-month; late lines update their month."""
    table = (_dated(spark, source, files_per_batch).groupBy(year_month("order_ts").alias("year_month"))
             .agg(F.count(F.lit(1)).alias("lines")))
    return _start_report(spark, table, result, checkpoint, trigger)


class QueryGroup:
    """Streaming queries that together maintain one report."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _snapshot_before(spark: SparkSession, result: str, batch_id: int) -> DataFrame | None:
    """The newest finished snapshot under ``result`` older than ``batch_id``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    older = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.getPath().getName().startswith(SNAPSHOT_PREFIX)
                   and int(s.getPath().getName()[len(SNAPSHOT_PREFIX):]) < batch_id
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return spark.read.parquet(os.path.join(result, older[-1])) if older else None


def start_state_buyers(spark: SparkSession, source: str, result: str, checkpoint: str,
                       trigger: dict | None = None,
                       files_per_batch: int | None = FILES_PER_BATCH) -> QueryGroup:
    """Running sales and exact distinct buyers per state, as two queries whose
    work per micro-batch grows with the batch, not with the history:

    * sales: a per-state running sum (one state entry per state);
    * buyers: ``dropDuplicates(state, cust_id)`` emits each (state, customer)
      pair the first time it is seen (its state store answers "seen
      before?" for the batch's keys only); each micro-batch adds its new
      pairs to the previous per-state snapshot. The snapshot for batch N is
      derived from the one before N, so a replayed batch rewrites the same
      numbers.

    ``read_state_buyers`` joins the two latest snapshots with the map points.
    """
    use_rocksdb_state(spark)
    lines = order_line_stream(spark, source, files_per_batch).where(F.col("state").isNotNull())
    sales = lines.groupBy("state").agg(sum_or_zero("total").alias("total_sales"))
    q_sales = _start_report(spark, sales, os.path.join(result, "sales"),
                            os.path.join(checkpoint, "sales"), trigger)

    buyers_dir = os.path.join(result, "buyers")

    def add_new_buyers(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("state").agg(F.count(F.lit(1)).alias("_new"))
        before = _snapshot_before(spark, buyers_dir, batch_id)
        if before is None:
            current = new.select("state", F.col("_new").alias("buyers"))
        else:
            current = (before.join(new, "state", "full")
                       .select("state", (F.coalesce("buyers", F.lit(0))
                                         + F.coalesce("_new", F.lit(0))).alias("buyers")))
        current.write.mode("overwrite").parquet(
            os.path.join(buyers_dir, f"{SNAPSHOT_PREFIX}{batch_id:012d}"))

    pairs = lines.where(F.col("cust_id").isNotNull()).select("state", "cust_id").dropDuplicates()
    writer = (pairs.writeStream.outputMode("append")
              .option("checkpointLocation", os.path.join(checkpoint, "buyers"))
              .foreachBatch(add_new_buyers))
    q_buyers = _start(writer, trigger).start()
    return QueryGroup([q_sales, q_buyers])


def read_state_buyers(spark: SparkSession, result: str, states: DataFrame) -> DataFrame:
    """The state-buyer report: latest sales and buyer snapshots, known states
    only, with their map points."""
    points = broadcast_if_small(states.select("state", "lat", "lon"))
    sales = read_latest(spark, os.path.join(result, "sales"))
    try:
        buyers = read_latest(spark, os.path.join(result, "buyers"))
    except FileNotFoundError:
        buyers = spark.createDataFrame([], "state string, buyers bigint")
    return (sales.join(buyers, "state", "left").join(points, "state")
            .select("state", "total_sales", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                    "lat", "lon"))

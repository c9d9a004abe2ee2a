"""Label encoding: integer codes for text categories.

A value's code is its 0-based position among the column's distinct non-null
values sorted by code point (Spark compares strings by UTF-8 bytes, which is
code-point order). Null gets -1.

The values of all columns are numbered together and without pulling them into
one task: they are range-partitioned, sorted, and written to the shared folder
with their partition and their position in it. Codes follow from that stored
order, so they depend neither on the number of values nor on how Spark runs a
later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import fresh_path

# ``monotonically_increasing_id`` keeps the row number in its lower 33 bits.
_ROW_BITS = 33
#: Dictionaries of up to this many bytes are broadcast; the codes are the same either way.
BROADCAST_BYTES = 16 << 20
_BYTES_PER_ENTRY = 64


def code_dictionaries(df: DataFrame, cols: list[str], value_name: str, code_name: str) -> list[DataFrame]:
    """For each of the text columns, (value, code) of every distinct non-null value."""
    spark = df.sparkSession
    items = [F.struct(F.lit(i).alias("c"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(cols)]
    values = df.select(F.explode(F.array(*items)).alias("e")).select("e.*").where("v is not null").distinct()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_path(spark, "label-codes")
    (values.repartitionByRange(partitions, "c", "v").sortWithinPartitions("c", "v")
     .select("c", "v", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("pos"))
     .write.parquet(path))
    numbered = spark.read.parquet(path)

    # One row per partition, and one more wherever a column ends inside a partition.
    ranges = numbered.groupBy("c", "part").agg(
        F.min("pos").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("v")).alias("bytes")).collect()
    before, size, shifts = [0] * len(cols), [0] * len(cols), []
    for r in sorted(ranges):
        shifts.append((r.c, r.part, before[r.c] - r.first))
        before[r.c] += r.n
        size[r.c] += r.bytes + r.n * _BYTES_PER_ENTRY
    shift = F.broadcast(spark.createDataFrame(shifts, "c int, part int, shift long"))
    coded = numbered.join(shift, ["c", "part"])
    out = []
    for i in range(len(cols)):
        one = coded.where(F.col("c") == i).select(
            F.col("v").alias(value_name), (F.col("pos") + F.col("shift")).cast("int").alias(code_name))
        out.append(F.broadcast(one) if size[i] <= BROADCAST_BYTES else one)
    return out


def code_dictionary(df: DataFrame, col: str, value_name: str | None = None, code_name: str = "code") -> DataFrame:
    """(value, code) for each distinct non-null value of the text column ``col``."""
    return code_dictionaries(df, [col], value_name or col, code_name)[0]


def label_encode(df: DataFrame, cols: list[str], suffix: str = "_encoded") -> DataFrame:
    """Add ``<col><suffix>`` codes for each text column, taken over all rows of ``df``."""
    out = df
    for c, codes in zip(cols, code_dictionaries(df, cols, "_kv", "_kc"), strict=True):
        out = (out.join(codes, out[c] == codes["_kv"], "left")
               .withColumn(c + suffix, F.coalesce("_kc", F.lit(-1)))
               .drop("_kv", "_kc"))
    return out

"""Small DataFrame helpers shared by the jobs of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import kirana
from kirana.session import fresh_path, ship_package

Batches = Iterator[pa.RecordBatch]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(frame: DataFrame, function: Callable[[Batches], Iterable[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(frame.sparkSession, kirana)
    return frame.mapInArrow(function, schema)


def add_columns(frame: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append the columns that ``compute`` makes from each batch of rows.

    ``added`` is their DDL. An existing column of the same name is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = frame.select(*[frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken])
    names = kept.columns + new.names

    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names)

    return map_batches(kept, run, StructType(kept.schema.fields + new.fields))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared folder.

    The written copy survives lost executors and ends the lineage.
    """
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

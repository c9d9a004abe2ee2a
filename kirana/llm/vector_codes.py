"""Compress vectors to short codes, one codebook entry per part.

Vectors are cut into equal parts, and every part position has a codebook that is
improved by rounds of assigning parts to their nearest entry and moving entries to
the mean of their parts. Vectors are kept in blocks, each with a metric tree per
part position that is built once and stored. In a round, whole balls of a tree go
to an entry by their stored count and sum, so a task reads single parts only where
entries compete. Counts and sums are whole numbers and add up exactly, whatever
the order of tasks; only they reach the driver, one row per part and entry.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from kirana.llm.frames import Batches, map_batches, stored, table
from kirana.llm.metric_trees import assign, build_tree
from kirana.operators.joins import broadcast_if_small

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are counted in steps of 1 / STEPS.
STEPS = 4096
#: Larger whole numbers are cut to this, so that squared distances stay exact.
LARGEST = 1 << 28
BLOCK_ROWS = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, and of the commonest width."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.withColumn("vector", F.col("vector").cast("array<double>")).where(finite & (F.size("vector") > 0) & F.col("id").isNotNull())
    width = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return kept.where(F.size("vector") == (width.width if width else 0))


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors in whole steps, as (row, part, place); a width that parts do not divide is filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    steps = np.clip(np.floor(values * STEPS), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, -steps.shape[1] % parts))).reshape(len(column), parts, -1)


def tree_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows: each column as a list, and the points and trees of the vectors."""
    others = [f for f in vectors.schema.fields if f.name != "vector"]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(low, BLOCK_ROWS)
                column = lambda name: block.column(block.schema.get_field_index(name))
                points = whole_numbers(column("vector"), parts)
                trees = [build_tree(points[:, part]) for part in range(parts)]
                ends = pa.array([0, block.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([column(f.name)])) for f in others]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps((points, trees), 5)], pa.binary())], [f.name for f in others] + ["trees"])

    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in others]).add("trees", "binary")
    return map_batches(vectors, run, schema)


def entry_sums(blocks: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the parts that are nearest to each codebook entry."""
    parts, entries, width = books.shape

    def run(batches: Batches) -> Batches:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for block in batch.column(0):
                points, trees = pickle.loads(block.as_py())
                for part, tree in enumerate(trees):
                    balls, entry, rows, own = assign(tree, points[:, part], books[part])
                    np.add.at(count[part], entry, tree.last[balls] - tree.first[balls])
                    np.add.at(total[part], entry, tree.total[balls])
                    np.add.at(count[part], own, 1)
                    np.add.at(total[part], own, points[rows, part])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), *map(pa.array, total[part, entry].T)],
                                         ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    sums = [f"s{i}" for i in range(width)]
    found = map_batches(blocks.select("trees"), run, "part long, entry long, n long, " + ", ".join(f"{s} long" for s in sums))
    count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
    for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).collect():
        count[row.part, row.entry], total[row.part, row.entry] = row.n, row[3:]
    return count, total


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, place) that they refer to.

    Needs ``id`` and ``vector``. Components are counted in whole steps, rounded
    down. Codebooks start from the vectors with the smallest ids, fewer than
    ``entries`` if there are fewer. Returns the rows with ``code`` (the entries'
    numbers, two hexadecimal digits each) and ``error`` (squared distance to them,
    in steps) in place of ``vector``; other columns stay. Left out are rows with a
    null id, and with a vector that is null, empty, not finite throughout, or of
    another width than most.
    """
    kept = usable(vectors)
    first = kept.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = np.ascontiguousarray(whole_numbers(first, parts).transpose(1, 0, 2)) if len(first) else np.zeros((parts, 0, 0), np.int64)
    blocks = stored(tree_blocks(kept.drop("code", "error"), parts), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        count, total = entry_sums(blocks, books)
        books = np.where(count[..., None] > 0, total // np.maximum(count, 1)[..., None], books)
    others = [StructField(f.name, f.dataType.elementType) for f in blocks.schema.fields if f.name != "trees"]
    out = StructType([*others, *StructType.fromDDL("code string, error long").fields])

    def run(batches: Batches) -> Batches:
        digits = np.array([f"{i:02x}" for i in range(books.shape[1])])
        for batch in batches:
            for i, block in enumerate(batch.column(batch.num_columns - 1)):
                points, trees = pickle.loads(block.as_py())
                nearest = np.zeros(points.shape[:2], np.int64)
                for part, tree in enumerate(trees):
                    balls, entry, rows, own = assign(tree, points[:, part], books[part])
                    for ball, e in zip(balls, entry, strict=True):
                        nearest[tree.order[tree.first[ball]:tree.last[ball]], part] = e
                    nearest[rows, part] = own
                error = ((points - books[np.arange(parts), nearest]) ** 2).sum(axis=(1, 2))
                code = ["".join(row) for row in digits[nearest].tolist()]
                lists = [column.slice(i, 1).flatten() for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*lists, pa.array(code, pa.string()), pa.array(error)], out.names)

    return map_batches(blocks, run, out), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the summed error of its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    coded, books = compress_vectors(vectors)
    coded = stored(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

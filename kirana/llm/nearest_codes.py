"""Exact nearest neighbours of 64-bit codes by incremental multi-index hashing.

A code is cut into equal segments, and each segment value leads to the codes that
have it. The search radius grows from 0, one segment after another. Once the first j
of s segments are searched to radius r and the others to r - 1, any code not met
yet differs in at least s * r + j bits. A query is finished when its k-th verified
distance is below that: nothing unseen can be closer or as close. Until then that
distance bounds the search, so that codes which cannot be among the k closest
leave the join at once.

Equal codes are searched as one, with the k smallest ids each can contribute, so
a vector stored a million times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, map_batches, stored, table

BITS = 64
NEIGHBOURS = 10


def binary_codes(vectors: DataFrame) -> DataFrame:
    """64-bit codes (id, code) of ``vectors`` (id, vector): on which side of 64
    fixed random planes each vector lies. Null or empty vectors and null ids
    have none; a shorter vector is padded with zeros, and nulls inside count as 0."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    planes = np.random.default_rng(11).normal(size=(max(width, 1), BITS))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            column = batch.column(1)
            values = np.zeros((len(column), len(planes)))
            row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            place = np.arange(len(row)) - np.searchsorted(row, row)
            values[row, place] = column.flatten().fill_null(0).to_numpy(zero_copy_only=False)
            code = np.packbits(values @ planes > 0, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code)], ["id", "code"])

    usable = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where("id is not null and size(vector) > 0")
    return map_batches(usable, run, "id long, code long")


def segment_values(code: Column, segments: int) -> Column:
    """The code's segments as (segment, value) structs."""
    width = BITS // segments
    return F.array(*[F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(code, i * width).bitwiseAND((1 << width) - 1).alias("value"))
                     for i in range(segments)])


def found_first_here(segments: int, radius: int) -> Column:
    """True for one of the ways a code can be met: through the first segment with
    the fewest differing bits. Keeps each code from being verified twice."""
    width, before = BITS // segments, []
    for i in range(segments):
        apart = F.bit_count(F.shiftrightunsigned(F.col("query").bitwiseXOR(F.col("code")), i * width).bitwiseAND((1 << width) - 1))
        before.append((apart > radius) | ((apart == radius) & (F.col("segment") <= i)))
    together = before[0]
    for more in before[1:]:
        together &= more
    return together


def search_steps(segments: int) -> Iterator[tuple[int, list[int]]]:
    """Radius and segments of each step. Segments are searched one by one where most
    queries end: smaller radii lead to few codes, larger ones are needed by few queries."""
    for radius in range(BITS // segments + 1):
        yield from [(radius, [i]) for i in range(segments)] if 2 <= radius <= 4 else [(radius, list(range(segments)))]


def all_codes(few: list[Row], queries: DataFrame) -> DataFrame:
    """The answer where there are fewer codes than neighbours to find: all of them."""
    pairs = F.array(*[F.struct(F.lit(r.id).alias("id"), F.lit(r.code).alias("code")) for r in few]).cast("array<struct<id:long,code:long>>")
    met = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"), F.inline(pairs))
    met = met.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
    closest = Window.partitionBy("query_id", "query").orderBy("distance", "id")
    return met.select("query_id", F.row_number().over(closest).alias("rank"), "id", "distance")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, segments: int = 4) -> DataFrame:
    """The ``k`` rows of ``codes`` (id, code) closest to each row of ``queries``.

    Distance is the number of differing bits; ties go to the smaller id. A query
    that is itself among the codes finds itself. Returns query_id, rank (from 1),
    id and distance, fewer than k rows per query only if there are fewer codes.
    Repeated rows of ``codes`` count once; null ids and codes are skipped.
    ``segments`` must divide 64; buckets are balanced when there are about
    2 ** (64 / segments) codes.
    """
    codes, queries = (stored(x.select("id", "code").dropna().distinct(), "codes") for x in (codes, queries))
    if len(few := codes.head(k)) < k:
        return all_codes(few, queries)
    by_id = Window.partitionBy("code").orderBy("id")
    useful = codes.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    useful = useful.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    index = stored(useful.select("code", "ids", F.inline(segment_values(F.col("code"), segments))), "segments")
    worst = "struct<distance:int,id:long>"
    waiting = queries.select(F.col("code").alias("query"), F.lit(None).cast(worst).alias("worst")).distinct()
    closest = Window.partitionBy("query").orderBy("distance", "id")
    best, finished = None, []
    for radius, searched in search_steps(segments):
        flips = F.lit([sum(1 << bit for bit in bits) for bits in combinations(range(BITS // segments), radius)])
        probes = waiting.select("query", "worst", F.inline(segment_values(F.col("query"), segments))).where(F.col("segment").isin(searched))
        probes = probes.withColumn("flip", F.explode(flips)).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
        apart = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        closer = F.col("worst").isNull() | (F.struct(apart.alias("distance"), F.get("ids", F.lit(0)).alias("id")) < F.col("worst"))
        # Probes outgrow any size estimate, so neither side may be broadcast.
        met = probes.join(index.hint("merge"), ["segment", "value"]).where(found_first_here(segments, radius) & closer)
        new = met.select("query", apart.alias("distance"), F.explode("ids").alias("id"))
        both = new if best is None else new.union(best)
        best = stored(both.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k).drop("rank"), "nearest")
        full = best.groupBy("query").agg(F.max(F.struct("distance", "id")).alias("worst"), F.count("*").alias("n")).where(F.col("n") == k)
        unseen = segments * radius + searched[-1] + 1
        bounded = waiting.select("query").join(full.drop("n"), "query", "left")
        waiting = stored(bounded.where(F.col("worst").isNull() | (F.col("worst.distance") >= unseen)), "waiting")
        finished.append(best.join(waiting, "query", "left_anti"))
        best = best.join(waiting.select("query"), "query", "left_semi")
        if waiting.isEmpty():
            break
    answers = finished[0]
    for more in finished[1:]:
        answers = answers.union(more)
    ranked = answers.withColumn("rank", F.row_number().over(closest))
    named = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    return named.join(ranked, "query").select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, by id, the ten rows with the closest codes."""
    codes = stored(binary_codes(table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))), "codes")
    found = nearest_codes(codes, codes.where("id % 20 = 0"))
    return found.select(F.col("query_id").alias("query_vec_id"), "rank", F.col("id").alias("vec_id"), "distance")

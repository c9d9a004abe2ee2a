"""Draw documents that resemble a target collection, by importance resampling.

Words fall into hashed buckets. How much more common a bucket is in the target
than in the corpus gives its gain, and the mean gain of a document's words its
weight. Gains are one array that tasks look buckets up in, so weighing a document
is an array operation. Adding Gumbel noise to the weights and keeping the largest
sums draws documents without replacement in proportion to their importance.

The largest sums are found by a radix sort that no single task has to hold. The
composite key (score falling, doc_id rising) is sorted digit by digit, the least
significant first. In every pass, rows are counted per digit and block of places;
offsets summed over digits and blocks then tell each row its new place. After the
last pass, places are ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, add_columns, map_batches, stored, table
from kirana.llm.words import LETTERS_AND_DIGITS, Words, word_blocks

BUCKETS = 10_000
#: A pass sorts by at most this many bits, so it has at most 4,096 digits.
DIGIT_BITS = 12
#: Places are counted in blocks of 2 ** BLOCK_BITS, which bounds what a task sorts at once.
BLOCK_BITS = 12
#: Longer words are hashed one by one.
_SHORT_WORD = 64


def _crc_table() -> np.ndarray:
    """The remainders of all bytes under the reversed CRC-32 polynomial."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ (value & np.uint32(1)) * np.uint32(0xEDB88320)
    return value


_CRC = _crc_table()


def word_crc32(words: Words) -> np.ndarray:
    """The CRC-32 of every word's bytes, worked out for all words at once."""
    length = words.end - words.start
    order = np.argsort(-length, kind="stable")
    start, length = words.start[order], length[order]
    value = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for i in range(min(_SHORT_WORD, length[0]) if len(length) else 0):
        longer = np.searchsorted(-length, -i)  # words of more than i bytes come first
        value[:longer] = _CRC[(value[:longer] ^ words.data[start[:longer] + i]) & 255] ^ (value[:longer] >> np.uint32(8))
    out = np.empty_like(value)
    out[order] = ~value
    for at in order[:np.searchsorted(-length, -_SHORT_WORD)]:
        out[at] = zlib.crc32(words.data[words.start[at]:words.end[at]])
    return out


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of the ``text`` column fall into each bucket."""

    def run(batches: Batches) -> Batches:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, words in word_blocks(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                counts += np.bincount(word_crc32(words) % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = map_batches(texts.select(F.col("text").cast("string")), run, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in
    the target, rounded down. Every bucket is given one word more than it has."""
    buckets = len(corpus)
    whole, wanted = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratio = lambda s, t: (t + 1.0) * whole / ((s + 1.0) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def gumbel_noise(seed: int, name: str) -> int:
    """A thousand times the Gumbel-distributed number that belongs to a seed and a name."""
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Add n_features (words), weight (mean gain) and score (weight plus noise).
    A row without a doc_id has no score."""

    def compute(batch: pa.RecordBatch) -> list:
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        sizes, weights = [], []
        for low, high, words in word_blocks(column("text").cast(pa.string()), LETTERS_AND_DIGITS, lower=True):
            sums = np.concatenate([[0], np.cumsum(gains[word_crc32(words) % len(gains)])])
            sizes.append(words.counts)
            weights.append(np.diff(sums[words.first]) // np.maximum(words.counts, 1))
        sizes, weights = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (sizes, weights))
        scores = [None if i is None else w + gumbel_noise(seed, i) for i, w in zip(column("doc_id").to_pylist(), weights.tolist(), strict=True)]
        return [pa.array(sizes), pa.array(weights), pa.array(scores, pa.int64())]

    return add_columns(docs, "n_features long, weight long, score long", compute)


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Order rows by a digit, keeping the order they have: their ``place`` becomes
    the number of rows with a smaller digit, or the same digit and an earlier place."""
    rows = rows.withColumns({"digit": digit, "block": F.shiftright("place", BLOCK_BITS)})
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # one row per digit
    starts = digits.select("digit", before(Window.orderBy("digit")).alias("start"))
    offsets = counts.join(starts, "digit").select(
        "digit", "block", (F.col("start") + before(Window.partitionBy("digit").orderBy("block"))).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    moved = rows.withColumn("inside", inside).join(offsets, ["digit", "block"])
    return moved.withColumn("place", F.col("offset") + F.col("inside")).drop("digit", "block", "inside", "offset")


def radix_ranks(rows: DataFrame, keys: list[tuple[Column, int]]) -> DataFrame:
    """Add ``rank``, from 1, by the key columns, the most significant first.

    Keys are whole numbers read as unsigned, each given with the number of bits it
    can use. Equal keys are ranked in no stated order. Every pass is written to
    the shared folder, so a lost executor costs one pass at most.
    """
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), "placed")
    for key, bits in reversed(keys):
        passes = max(1, math.ceil(bits / DIGIT_BITS))
        width = max(1, math.ceil(bits / passes))
        for i in range(passes):
            digit = F.shiftrightunsigned(key, i * width).bitwiseAND((1 << width) - 1)
            placed = stored(counting_pass(placed, digit), "placed")
    return placed.withColumn("rank", F.col("place") + 1).drop("place")


def rising(name: str, low: int, high: int) -> tuple[Column, int]:
    """A long column between ``low`` and ``high`` as an unsigned sorting key."""
    if high - low < 1 << 63:
        return F.col(name) - F.lit(low), (high - low).bit_length()
    return F.col(name).bitwiseXOR(F.lit(-(1 << 63))), 64


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                   seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Weigh every document against the ``target`` texts and draw ``percent`` of them.

    Needs ``doc_id`` (whole numbers) and ``text`` in ``docs``, and ``text`` in
    ``target``. Words are runs of letters, digits and characters beyond ASCII, with
    A to Z in lower case. Returns doc_id, n_features, weight, score and rank, one
    row per input row; rank is null for documents that are not drawn. Those with
    fewer than ``least_words`` words, null text or a null doc_id never are. The
    share is taken of the others and rounded down; ties go to the smaller doc_id.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = stored(score_documents(source, gains, seed).drop("text"), "scores")
    eligible = F.col("score").isNotNull() & (F.col("n_features") >= least_words)
    some = scored.where(eligible)
    ends = some.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("score", "doc_id") for f in (F.min, F.max)]).first()
    undrawn = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    if not ends.n:
        return undrawn
    falling = F.lit(ends.max_score) - F.col("score"), (ends.max_score - ends.min_score).bit_length()
    ranked = radix_ranks(some, [falling, rising("doc_id", ends.min_doc_id, ends.max_doc_id)])
    drawn = F.when(F.col("rank") <= ends.n * percent // 100, F.col("rank"))
    return ranked.withColumn("rank", drawn).union(undrawn)


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that were drawn, as they are."""
    return docs.join(ranked.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

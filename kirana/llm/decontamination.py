"""Find benchmark passages inside documents by a prefix-filtered set join.

An item-sized window (ten consecutive words of a benchmark item, or the whole
item when it is shorter) occurs in a document only if all its shingles do, so
its rarest shingle is a sufficient prefix: documents are probed for that one
only. Rarity is counted over all documents. A match fixes where the window
would start, which must lie inside the document (positional and length
bounds); then the window's words are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, add_columns, map_batches, table
from kirana.llm.words import LETTERS_AND_DIGITS, Words, mix, word_blocks

WINDOW = 10
SHINGLE = 3
#: Windows held by one index; a larger benchmark is searched in several passes.
WINDOWS_PER_PASS = 200_000
_FILTER_BITS = 22


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's windows: (item_id text, size, words as packed 64-bit hashes)."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column(0)
            for low, high, words in word_blocks(batch.column(1), LETTERS_AND_DIGITS, lower=True):
                rows, sizes, packed = [], [], []
                for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    size = min(window, b - a)
                    for at in range(a, b - size + 1) if size else ():
                        rows.append(low + row)
                        sizes.append(size)
                        packed.append(words.hash[at:at + size].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                    ["item_id", "size", "words"])

    source = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    return map_batches(source, run, "item_id string, size int, words binary").distinct()


@dataclass
class WindowIndex:
    """Windows sorted by their prefix shingle, with what is needed to check a match."""

    items: np.ndarray  # item id of each window, None where the item has none
    sizes: np.ndarray
    words: np.ndarray  # windows x WINDOW word hashes, zero-padded
    shingles: list[np.ndarray]  # per shingle position: hash, or 0 past the window's end
    keys: np.ndarray = None
    offset: np.ndarray = None
    maybe: np.ndarray = None

    @classmethod
    def build(cls, rows: list, window: int) -> WindowIndex:
        sizes = np.array([r["size"] for r in rows], np.int64)
        words = np.zeros((len(rows), window), np.uint64)
        for i, r in enumerate(rows):
            words[i, :r["size"]] = np.frombuffer(r["words"], np.uint64)
        width = np.minimum(SHINGLE, sizes)
        shingles = []
        for at in range(window):
            value = np.zeros(len(rows), np.uint64)
            for i in range(SHINGLE):
                column = words[:, min(at + i, window - 1)]
                value = np.where(i < width, value * np.uint64(0x9E3779B97F4A7C15) + column, value)
            shingles.append(np.where(at + width <= sizes, mix(value + width.astype(np.uint64)), np.uint64(0)))
        return cls(np.array([r["item_id"] for r in rows], object), sizes, words, shingles)

    def distinct_shingles(self) -> np.ndarray:
        return np.setdiff1d(np.concatenate(self.shingles), [np.uint64(0)])

    def order_by_rarity(self, known: np.ndarray, counts: np.ndarray) -> None:
        """Keep each window's rarest shingle as its key, and sort the windows by key."""
        frequency = np.full((len(self.shingles), len(self.sizes)), np.iinfo(np.int64).max)
        for at, hashes in enumerate(self.shingles):
            there = hashes != 0
            frequency[at, there] = counts[np.searchsorted(known, hashes[there])]
        self.offset = frequency.argmin(axis=0)
        self.keys = np.stack(self.shingles)[self.offset, np.arange(len(self.sizes))]
        order = np.argsort(self.keys, kind="stable")
        for name in ("items", "sizes", "words", "offset", "keys"):
            setattr(self, name, getattr(self, name)[order])
        self.shingles = []
        self.maybe = filter_bits(self.keys)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every occurrence in a block of documents."""
        starts, found = [], []
        for width in np.unique(np.minimum(SHINGLE, self.sizes)):
            value, at = words.runs(int(width))
            at, value = select(at, value, self.maybe)
            low, high = np.searchsorted(self.keys, value), np.searchsorted(self.keys, value, side="right")
            at = np.repeat(at, high - low)
            window = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - high, high - low)
            start = at - self.offset[window]
            row = words.rows_of(at)
            fits = (start >= words.first[row]) & (start + self.sizes[window] <= words.first[row + 1])
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):
                inside = i < self.sizes[window]
                same = ~inside
                same[inside] = words.hash[start[inside] + i] == self.words[window[inside], i]
                start, window = start[same], window[same]
            starts.append(start)
            found.append(window)
        return np.concatenate(starts), np.concatenate(found)


def filter_bits(keys: np.ndarray) -> np.ndarray:
    """A fixed-size table that is true wherever a key may be present."""
    bits = np.zeros(1 << _FILTER_BITS, bool)
    bits[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return bits


def select(at: np.ndarray, value: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hit = maybe[value >> np.uint64(64 - _FILTER_BITS)]
    return at[hit], value[hit]


def shingle_counts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each of the sorted shingle hashes occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast((known, filter_bits(known)))

    def run(batches: Batches) -> Batches:
        known, maybe = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for _, _, words in word_blocks(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                for width in range(1, SHINGLE + 1):
                    value, at = words.runs(width)
                    _, value = select(at, value, maybe)
                    place = np.searchsorted(known, value)
                    there = known[np.minimum(place, len(known) - 1)] == value
                    total += np.bincount(place[there], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    counts = np.zeros(len(known), np.int64)
    parts = map_batches(docs.select(F.col("text").cast("string")), run, "shingle long, n long")
    for shingle, n in parts.groupBy("shingle").agg(F.sum("n")).collect():
        counts[shingle] = n
    return counts


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that belong to a benchmark passage.

    Adds ``n_words``, ``n_hit`` (words inside an occurring window), ``hit_words``
    (their marks as packed bits, null if none) and ``hit_items`` (sorted ids of
    the items found), replacing columns of these names. Words are runs of
    letters, digits and non-ASCII characters, ASCII letters compared in lower
    case. Null or empty text has no words; an item without words never occurs;
    an item without id marks words but is not listed; repeated rows of either
    table change nothing. No benchmark rows: nothing is hit.
    """
    spark = docs.sparkSession
    windows = item_windows(benchmark, window)
    passes = -(-windows.count() // WINDOWS_PER_PASS)
    marked = add_columns(docs, "n_words long, n_hit long, hit_words binary, hit_items array<string>", count_words)
    for number in range(passes):
        part = F.pmod(F.xxhash64("words"), F.lit(passes)) == number
        index = WindowIndex.build(windows.where(part).collect(), window)
        known = index.distinct_shingles()
        index.order_by_rarity(known, shingle_counts(docs, known))
        marked = search_pass(marked, spark.sparkContext.broadcast(index))
    return marked


def count_words(batch: pa.RecordBatch) -> list:
    n = np.concatenate([np.zeros(0, np.int64), *(
        words.counts for _, _, words in word_blocks(text_of(batch), LETTERS_AND_DIGITS, lower=True))])
    return [pa.array(n), pa.array(np.zeros_like(n)), pa.nulls(len(n), pa.binary()),
            pa.array([[]] * len(n), pa.list_(pa.string()))]


def text_of(batch: pa.RecordBatch) -> pa.Array:
    return batch.column(batch.schema.get_field_index("text")).cast(pa.string())


def search_pass(marked: DataFrame, shared) -> DataFrame:
    """Add the occurrences of one index to the marks made so far."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, columns = shared.value, {name: batch.column(name).to_pylist() for name in ("n_hit", "hit_words", "hit_items")}
        for low, _, words in word_blocks(text_of(batch), LETTERS_AND_DIGITS, lower=True):
            start, window = index.search(words)
            edges = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + index.sizes[window], -1)
            hit = np.cumsum(edges[:-1]) > 0
            row = words.rows_of(start)
            for r in np.unique(row):
                bits = hit[words.first[r]:words.first[r + 1]]
                if (old := columns["hit_words"][low + r]) is not None:
                    bits = bits | np.unpackbits(np.frombuffer(old, np.uint8), count=len(bits)).astype(bool)
                items = {i for i in index.items[window[row == r]] if i is not None}
                columns["n_hit"][low + r] = int(bits.sum())
                columns["hit_words"][low + r] = np.packbits(bits).tobytes()
                columns["hit_items"][low + r] = sorted(items.union(columns["hit_items"][low + r]))
        for name, values in columns.items():
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
        return batch

    return map_batches(marked, lambda batches: map(compute, batches), marked.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that repeat ten-word windows
    of the benchmark, and a digest of the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_text(docs, table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

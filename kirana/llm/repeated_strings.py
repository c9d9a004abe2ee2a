"""Cut byte strings that repeat an earlier document, by prefix-free parsing.

Texts are parsed into phrases: a phrase begins where the rolling hash of the next
``length`` bytes is a trigger, and ends with the string that triggers the next one.
So every string of that length lies in exactly one phrase, and a phrase that an
earlier document has as well repeats as a whole. In highly repetitive text this
settles most of the corpus without a look at single strings.

What is left is the dictionary: phrases that are new to the corpus. Their suffixes
are compared by their first ``length`` bytes. Equal strings contain equal anchors
(the 16 bytes with the smallest hash), so only stretches whose anchor several
documents have are looked at. Buckets of anchors get a suffix array each, in corpus
order: by text, and equal strings by doc_id. A string repeats if it follows an equal
one of an earlier document. Strings around an anchor that very many documents have
are spread by their own text instead, so that no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import kirana
from kirana.llm.frames import Batches, add_columns, map_batches, table
from kirana.llm.words import byte_sums, mix, row_blocks, span_hashes, text_buffers
from kirana.session import ship_package

LENGTH = 50
ANCHOR = 16
#: One string in so many, a power of two, triggers a new phrase.
PHRASE = 1024
#: Anchors found more often than this are compared by single strings; a bucket
#: with one that is found just as often takes a task about 200 MB.
FREQUENT = 100_000
#: Anchors are known by this many bits. Strings that share one by chance are told apart later.
ANCHOR_BITS = 48
#: Text that one bucket of anchors stands for.
BUCKET_BYTES = 4 << 20
SPANS = "array<struct<at:int,size:int,twin:long>>"


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of rows with their byte offsets, bytes and running sums for hashing."""
    data, offsets = text_buffers(column.cast(pa.string()))
    for low, high in row_blocks(offsets):
        part = offsets[low:high + 1]
        own = data[part[0]:part[-1]]
        yield low, high, part - part[0], own, byte_sums(own)


def string_rows(offsets: np.ndarray, length: int) -> np.ndarray:
    """The row that the string at each byte lies in, -1 if it would cross rows."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = max(0, len(row) - length + 1)
    return np.where(row[:total] == row[len(row) - total:], row[:total], -1)


def stretches(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First string, and string after the last, of all runs with one row and value."""
    new = np.ones(len(row) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:]
    return first[row[first] >= 0], last[row[first] >= 0]


def covered(spans: pa.Array, twins: np.ndarray, offsets: np.ndarray, extra: int) -> np.ndarray:
    """Which bytes of the rows lie in their spans, each ``extra`` longer than its size."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    parts = spans.flatten()
    at, size, twin = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    own = twin == twins[row]
    start = offsets[row[own]] + at[own]
    change = np.bincount(start, minlength=offsets[-1] + 1) - np.bincount(start + size[own] + extra, minlength=offsets[-1] + 1)
    return np.cumsum(change)[:-1] > 0


def phrases(texts: DataFrame, length: int) -> DataFrame:
    """All phrases as (hash1, hash2, doc_id, twin, at, size), size in strings that start in them."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, _, offsets, _, hashing in blocks(batch.column(1)):
                row = string_rows(offsets, length)
                at = np.arange(len(row))
                value = span_hashes(hashing, at, at + length)
                number = np.cumsum(value & np.uint64(PHRASE - 1) == 0)
                first, last = stretches(row, number)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value)])
                own = row[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(hashing, first, last + length - 1).view(np.int64)), pa.array((sums[last] - sums[first]).view(np.int64)),
                     *(batch.column(i).take(pa.array(own + low)) for i in (0, 2)),
                     pa.array((first - offsets[own]).astype(np.int32)), pa.array((last - first).astype(np.int32))],
                    ["hash1", "hash2", "doc_id", "twin", "at", "size"])

    return map_batches(texts, run, "hash1 long, hash2 long, doc_id long, twin long, at int, size int")


def new_strings(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Anchored stretches of strings outside the spans that are known to repeat."""
    twins = batch.column(2).to_numpy(zero_copy_only=False)
    for low, high, offsets, data, hashing in blocks(batch.column(1)):
        row = string_rows(offsets, length)
        if len(row):
            row[covered(batch.column(3).slice(low, high - low), twins[low:high], offsets, 0)[:len(row)]] = -1
            at = np.arange(len(data) - ANCHOR + 1)
            anchor, reach, wanted = span_hashes(hashing, at, at + ANCHOR), 1, length - ANCHOR + 1
            while reach < wanted:  # smallest hash among the anchors inside each string
                step = min(reach, wanted - reach)
                anchor, reach = np.minimum(anchor[:-step], anchor[step:]), reach + step
            first, last = stretches(row, anchor)
            yield low, high, offsets, data, row[first], first, last, anchor[first] >> np.uint64(64 - ANCHOR_BITS)


def anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors (anchor, doc_id) of all new strings."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, _, _, _, row, _, _, anchor in new_strings(batch, length):
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch.column(0).take(pa.array(row + low))], ["anchor", "doc_id"])

    return map_batches(texts, run, "anchor long, doc_id long").where("doc_id is not null")


def shared_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The text of new stretches whose anchor is listed with their document."""
    numbered = lambda value, row: mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, high, offsets, data, row, first, last, anchor in new_strings(batch, length):
                lists = batch.column(4).slice(low, high - low)
                of, shared = np.repeat(np.arange(high - low), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), lists.flatten()
                known = np.sort(numbered(shared.to_numpy(zero_copy_only=False).view(np.uint64), of))
                place = np.searchsorted(known, wanted := numbered(anchor, row))
                found = np.flatnonzero(np.append(known, np.uint64(0))[place] == wanted) if len(known) else np.zeros(0, np.int64)
                data, row, first, last = data.tobytes(), row[found], first[found], last[found] + length - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[found].view(np.int64)), *(batch.column(i).take(pa.array(row + low)) for i in (0, 2)), pa.array((first - offsets[row]).astype(np.int32)),
                     pa.array([data[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())],
                    ["anchor", "doc_id", "twin", "at", "bytes"])

    return map_batches(texts, run, "anchor long, doc_id long, twin long, at int, bytes binary")


def repeats_in_order(stretch: pa.Table, length: int) -> pa.Table:
    """Runs of strings that each follow an equal one of an earlier document in the suffix array."""
    data = stretch["bytes"].combine_chunks()
    offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1].astype(np.int64)
    text = np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    row = string_rows(offsets - offsets[0], length)
    start = np.flatnonzero(row >= 0)
    padded = np.append(text, np.zeros(8, np.uint8))
    # Eight bytes at a time as numbers; the last eight overlap those before.
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    places = [*range(0, length - 7, 8), length - 8]
    doc = stretch["doc_id"].to_numpy()[row[start]]
    # Refined eight bytes at a time: only strings that are equal so far are looked at,
    # and only groups in which the next bytes differ are sorted on.
    order, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    for place in places:
        key = eights[start[order] + place].view(">u8").ravel().astype(np.uint64)
        mixed = np.zeros(len(order) + 1, bool)
        mixed[group[1:][(group[1:] == group[:-1]) & (key[1:] != key[:-1])]] = True
        if len(unsorted := np.flatnonzero(mixed[group])):
            now = unsorted[np.lexsort((key[unsorted], group[unsorted])) if group[-1] else np.argsort(key)]
            order[unsorted], key[unsorted] = order[now], key[now]
        opens = np.ones(len(order) + 1, bool)
        opens[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        several = ~(opens[:-1] & opens[1:])
        order, group = order[several], np.cumsum(opens[:-1][several]) - 1
    now = np.lexsort((doc[order], group))
    order, group = order[now], group[now]
    opens = np.flatnonzero(np.diff(group, prepend=-1))
    earliest = np.repeat(doc[order[opens]], np.diff(np.append(opens, len(order))))
    repeats = np.full(len(row), -1)
    repeats[start[order]] = np.where(doc[order] > earliest, row[start[order]], -1)
    first, last = stretches(repeats, repeats)
    own = row[first]
    inside = (first - (offsets[own] - offsets[0])).astype(np.int32)
    picked = stretch.select(["doc_id", "twin"]).take(pa.array(own))
    return picked.append_column("at", pa.array(stretch["at"].to_numpy()[own] + inside, pa.int32())).append_column("size", pa.array((last - first).astype(np.int32)))


def repeated_strings(rare: DataFrame, frequent: DataFrame, buckets: int, length: int) -> DataFrame:
    """Runs (doc_id, twin, at, size) of strings that an earlier document has too,
    from stretches around rare and frequent anchors."""
    ship_package(rare.sparkSession, kirana)
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")
    rare = rare.select(bucket, "doc_id", "twin", "at", "bytes").groupBy("bucket").applyInArrow(lambda part: repeats_in_order(part, length), "doc_id long, twin long, at int, size int")

    # A stretch that an earlier document has as a whole needs no look at its strings.
    frequent = frequent.select("bytes", "doc_id", "twin", "at")
    frequent = frequent.join(frequent.groupBy("bytes").agg(F.min("doc_id").alias("owner")), "bytes")
    whole = frequent.where("owner < doc_id").select("doc_id", "twin", "at", (F.octet_length("bytes") - length + 1).alias("size"))
    inside = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("inside")
    single = frequent.where("owner = doc_id").select("doc_id", "twin", "at", "bytes", inside).select(
        "doc_id", "twin", (F.col("at") + F.col("inside")).alias("at"), F.expr(f"substring(bytes, inside + 1, {length})").alias("string"))
    first = single.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    parts = single.join(first, "string").where("first < doc_id").select("doc_id", "twin", "at", F.lit(1))
    return rare.union(whole).union(parts)


def listed(spans: DataFrame, name: str) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size", "twin")).alias(name))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut bytes that lie in a ``length``-byte string which a document with a
    smaller doc_id also has.

    Needs ``doc_id`` and ``text``; texts are compared as UTF-8 and as they stand,
    not after removal. Adds n_bytes, n_removed, removed (maximal removed runs as
    first byte and byte after the last) and kept (the other bytes, binary, as a cut
    may part a character). Null text has no bytes; rows without an id, or that
    repeat one, are not compared with each other. Columns of these names are
    replaced. ``length`` must be 16 or more.
    """
    if length < ANCHOR:
        raise ValueError(f"strings must have {ANCHOR} bytes or more")
    # Tells apart texts that repeat a doc_id.
    docs = docs.drop("twin", "cuts").withColumn("twin", F.xxhash64("text").bitwiseAND(0xFFFF))
    with_id, without_id = docs.where("doc_id is not null"), docs.where("doc_id is null")
    texts = with_id.select("doc_id", "text", "twin")  # shuffled once for all joins below
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parsed = phrases(texts, length)
    first = parsed.groupBy("hash1", "hash2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    known = parsed.join(first, ["hash1", "hash2"]).where("first < doc_id").select("doc_id", "at", "size", "twin")

    new = texts.join(listed(known, "known"), "doc_id", "left")
    found = anchors(new, length).repartition("anchor")  # shuffled once, to count and to join
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")

    def stretches_around(chosen: DataFrame) -> DataFrame:
        lists = found.join(chosen, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
        return shared_stretches(new.join(lists, "doc_id"), length)

    # Frequent anchors are few, and their stretches are read several times. Apart from
    # the others, only documents that have one are parsed again for that.
    rare = stretches_around(shared.where(F.col("n") <= FREQUENT).select("anchor"))
    frequent = stretches_around(F.broadcast(shared.where(F.col("n") > FREQUENT).select("anchor")))
    strings = repeated_strings(rare, frequent, 1 + size // BUCKET_BYTES, length).select("doc_id", "at", "size", "twin")

    def compute(batch: pa.RecordBatch) -> list:
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        data, offsets = text_buffers(column("text").cast(pa.string()))
        out: list[list] = [[], [], [], []]
        for low, high in row_blocks(offsets):
            part = offsets[low:high + 1] - offsets[low]
            cut = covered(column("cuts").slice(low, high - low), column("twin").to_numpy(zero_copy_only=False)[low:high], part, length - 1)
            for row in range(high - low):
                own, text = cut[part[row]:part[row + 1]], data[offsets[low + row]:offsets[low + row + 1]]
                out[0].append(len(own))
                out[1].append(int(own.sum()))
                out[2].append(np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist())
                out[3].append(text[~own].tobytes())
        types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()]
        return [pa.array(values, kind) for values, kind in zip(out, types, strict=True)]

    marked = with_id.join(listed(known.union(strings), "cuts"), "doc_id", "left").unionByName(without_id, allowMissingColumns=True)
    return add_columns(marked, "n_bytes long, n_removed long, removed array<array<long>>, kept binary", compute).drop("cuts", "twin")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes or more that an earlier one
    has: how many bytes and runs go, and a digest of the bytes that stay."""
    cut = remove_repeated_strings(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

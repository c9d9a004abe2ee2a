"""Remove passages that repeat an earlier document, by seed and extend.

Seeds are winnowed anchors: of the five-word runs inside every thirteen-word
window, the one with the smallest hash. Equal windows have equal anchors, so a
passage of thirteen words cannot be shared without sharing an anchor, while only
about one word in five starts one. Documents are joined on their anchors. Around
each shared anchor the match is extended to both sides, window by window, and a
window that an earlier document has as well marks its words. Marks that touch
merge into maximal repeats, and these are cut out.

All sides are grouped by hash with the smallest doc_id per value, never paired:
a passage that a million documents share costs a million rows, not their square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, add_columns, map_batches, table
from kirana.llm.words import NOT_BLANK, Words, word_blocks

LENGTH = 13
SEED = 5


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of every window of ``length`` words."""
    value, at = words.runs(length)
    seeds, seed_at = words.runs(SEED)
    by_word = np.zeros(len(words.hash), np.uint64)
    by_word[seed_at] = seeds
    anchor = by_word[at]
    for i in range(1, length - SEED + 1):
        anchor = np.minimum(anchor, by_word[at + i])
    return value.view(np.int64), at, anchor.view(np.int64)


def row_hashes(docs: DataFrame, length: int, near: str | None = None) -> DataFrame:
    """Distinct (hash, doc_id) of every document's anchors, or with ``near``, of
    its windows whose anchor is in that array column. Partitioned by hash, so that
    counting the values and joining the counts back share one shuffle."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for low, high, words in word_blocks(batch.column(1).cast(pa.string()), NOT_BLANK):
                value, at, anchor = windows(words, length)
                edges = np.searchsorted(at, words.first)
                for row in range(high - low):
                    own = slice(edges[row], edges[row + 1])
                    found = anchor[own]
                    if near:
                        if not batch.column(2)[low + row].is_valid:
                            continue
                        found = value[own][np.isin(found, batch.column(2)[low + row].values.to_numpy())]
                    found = np.unique(found)
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.repeat(ids[low + row], len(found))], ["hash", "doc_id"])

    columns = [F.col("doc_id"), F.col("text"), *([F.col(near)] if near else [])]
    return map_batches(docs.select(*columns), run, "hash long, doc_id long").where("doc_id is not null").repartition("hash")


def shared(hashes: DataFrame) -> DataFrame:
    """Hashes that several documents have, with the smallest doc_id."""
    counted = hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return counted.where("first < last").drop("last")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut words that lie in a ``length``-word window which a document with a
    smaller doc_id also has.

    Needs ``doc_id`` and ``text``; words are what stands between blanks. Adds
    n_words, n_removed, repeats (maximal removed runs as first word and word
    after the last) and kept_text (the other words joined by one space). Windows
    are compared as the documents stand, not after removal. Null text has no
    words; rows without an id, or that repeat one, are not compared with each
    other. Columns of these names are replaced.
    """
    texts = docs.select("doc_id", "text")
    anchors = row_hashes(texts, length)
    seeded = anchors.join(shared(anchors), "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("anchors"))
    extended = row_hashes(texts.join(seeded, "doc_id", "left"), length, near="anchors")
    repeated = extended.join(shared(extended), "hash").where("first < doc_id")
    marks = repeated.groupBy("doc_id").agg(F.collect_set("hash").alias("marks"))

    def compute(batch: pa.RecordBatch) -> list:
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        out: list[list] = [[], [], [], []]
        for low, high, words in word_blocks(column("text").cast(pa.string()), NOT_BLANK):
            value, at, _ = windows(words, length)
            edges, data = np.searchsorted(at, words.first), words.data.tobytes()
            for row in range(high - low):
                first, last = words.first[row], words.first[row + 1]
                change = np.zeros(last - first + 1, np.int64)
                if (own := column("marks")[low + row].values) is not None:
                    span = slice(edges[row], edges[row + 1])
                    start = at[span][np.isin(value[span], own.to_numpy())] - first
                    change[start] += 1
                    change[start + length] -= np.bincount(start + length, minlength=len(change))[start + length]
                cut = np.cumsum(change) > 0
                kept = np.flatnonzero(~cut[:-1]) + first
                turns = np.flatnonzero(np.diff(cut, prepend=False))
                out[0].append(last - first)
                out[1].append(last - first - len(kept))
                out[2].append(turns.reshape(-1, 2).tolist())
                out[3].append(b" ".join([data[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)]))
        types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()]
        arrays = [pa.array(values, kind) for values, kind in zip(out, types, strict=True)]
        return [*arrays[:3], arrays[3].cast(pa.string())]

    marked = docs.drop("marks").join(marks, "doc_id", "left")
    return add_columns(marked, "n_words long, n_removed long, repeats array<array<long>>, kept_text string", compute).drop("marks")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier
    one has: how many words go, and a digest of those that stay."""
    cut = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

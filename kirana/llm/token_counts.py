"""Count the tokens of every document without tokenizing every document.

Word frequencies are far smaller than text, and most words repeat. Each block
of documents is turned into an inverted index (word -> which documents, how
often). The indexes meet by word, where a word's pieces are counted once, and
only the sums return to the block of documents they belong to.

A word here is a stretch of text that starts with a space followed by something
visible and runs to the next such space. Byte-level tokenizers always split in
front of such a space, so a text's tokens are the sum of its words' tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.byte_bpe import default_path, encode, load_encoding
from kirana.llm.frames import Batches, map_batches, table
from kirana.llm.words import row_blocks, text_buffers

LIMIT = 1024
#: Text per inverted index. Larger blocks repeat fewer words between them.
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 60_000  # row numbers are 16 bits wide
#: Words whose piece counts a task remembers.
REMEMBERED = 500_000
_WORD_EDGE = re.compile(r"(?= \S)")


def split_words(text: str) -> list[str]:
    """The words of a text; joined together they are the text again."""
    words = _WORD_EDGE.split(text)
    return words if words[0] else words[1:]


def inverted_indexes(docs: DataFrame, parts: int) -> DataFrame:
    """Per block of documents and part of the vocabulary, the words, and for
    each the rows it occurs in and how often. One more line per block, with a
    negative part, holds the rows' ids and sizes."""

    def run(batches: Batches) -> Batches:
        # Numbered by scan partition: the same when a lost task runs again.
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            _, offsets = text_buffers(batch.column(1))
            for low, high in row_blocks(offsets, BLOCK_BYTES):
                for at in range(low, high, BLOCK_ROWS):
                    yield index_block(batch.slice(at, min(high - at, BLOCK_ROWS)), next(numbers), parts)

    schema = ("part long, block long, words array<string>, counts binary, rows binary, times binary, "
              "doc_ids array<long>, n_bytes array<long>")
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)


def index_block(batch: pa.RecordBatch, block: int, parts: int) -> pa.RecordBatch:
    numbered: dict[str, int] = defaultdict(count().__next__)
    lists = [split_words(t or "") for t in batch.column(1).to_pylist()]
    lengths = np.array([len(x) for x in lists])
    word = np.fromiter(map(numbered.__getitem__, chain.from_iterable(lists)), np.int64, lengths.sum())
    del lists
    pairs, times = np.unique(word << 16 | np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
    part = np.array([crc32(w.encode()) % parts for w in numbered], np.int64)
    counts = np.bincount(pairs >> 16, minlength=len(part))
    order = np.argsort(part[pairs >> 16], kind="stable")
    rows, times = (pairs[order] & 0xFFFF).astype("<u2"), times[order].astype("<u4")
    words, by_part = np.array([*numbered, None], object)[:-1], np.argsort(part, kind="stable")
    lines, at, row_at = [], 0, 0
    for p, n in enumerate(np.bincount(part, minlength=parts)):
        own = by_part[at:at + n]
        to = row_at + counts[own].sum()
        if n:
            lines.append({"part": p, "words": words[own].tolist(), "counts": counts[own].astype("<u2").tobytes(),
                          "rows": rows[row_at:to].tobytes(), "times": times[row_at:to].tobytes()})
        at, row_at = at + n, to
    _, offsets = text_buffers(batch.column(1))
    lines.append({"part": -1 - block, "doc_ids": batch.column(0).to_pylist(), "n_bytes": np.diff(offsets).tolist()})
    return pa.RecordBatch.from_pylist([x | {"block": block} for x in lines], INDEX)


INDEX = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("words", pa.list_(pa.string())), ("counts", pa.binary()),
                   ("rows", pa.binary()), ("times", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64()))])


def block_sums(indexes: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the words of each index line by the tokens they add to each row."""

    def run(batches: Batches) -> Batches:
        encoding, pieces = load_encoding(tokenizer), {}
        for batch in batches:
            rows, tokens = [], []
            for line in batch.select(["words", "counts", "rows", "times"]).to_pylist():
                if line["words"] is None:
                    rows.append(None)
                    tokens.append(None)
                    continue
                if len(pieces) > REMEMBERED:
                    pieces.clear()
                for w in line["words"]:
                    if w not in pieces:
                        pieces[w] = len(encode(encoding, w))
                each = np.fromiter(map(pieces.__getitem__, line["words"]), np.int64, len(line["words"]))
                each = np.repeat(each, np.frombuffer(line["counts"], "<u2")) * np.frombuffer(line["times"], "<u4")
                total = np.bincount(np.frombuffer(line["rows"], "<u2"), each).astype("<i8")
                there = np.flatnonzero(total)
                rows.append(there.astype("<u2").tobytes())
                tokens.append(total[there].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), pa.array(rows, pa.binary()), pa.array(tokens, pa.binary()),
                 batch.column("doc_ids"), batch.column("n_bytes")],
                ["block", "rows", "tokens", "doc_ids", "n_bytes"])

    return map_batches(indexes, run, "block long, rows binary, tokens binary, doc_ids array<long>, n_bytes array<long>")


def add_up(lines: pa.Table) -> pa.Table:
    """All lines of one block of documents -> its documents with their tokens."""
    lines = lines.to_pylist()
    own = next(x for x in lines if x["doc_ids"] is not None)
    total = np.zeros(len(own["doc_ids"]), np.int64)
    for line in lines:
        if line["rows"] is not None:
            total[np.frombuffer(line["rows"], "<u2")] += np.frombuffer(line["tokens"], "<u4")
    return pa.table({"doc_id": pa.array(own["doc_ids"], pa.int64()), "n_bytes": pa.array(own["n_bytes"], pa.int64()),
                     "n_tokens": total})


def count_tokens(docs: DataFrame, tokenizer: str, parts: int | None = None) -> DataFrame:
    """Tokens of every document, as the byte-level BPE file ``tokenizer`` gives them.

    Needs ``doc_id`` and ``text``; returns doc_id, n_bytes (UTF-8) and n_tokens,
    one row per input row. Null and empty text has none; repeated rows are
    counted each; other columns are left out. ``parts`` splits the vocabulary
    and defaults to the session's shuffle partitions.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = block_sums(inverted_indexes(docs, parts).repartition("part"), tokenizer)
    return sums.groupBy("block").applyInArrow(add_up, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a
    1,024-token context."""
    counted = count_tokens(table(spark, folder, "documents"), default_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)

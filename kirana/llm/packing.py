"""Pack documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that sum to n (several of the largest allowed length first). Every piece is a
sequence of its own, so no sequence holds text of two documents, and since
lengths are exact powers of two, batches drawn from one length bucket need no
padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.byte_bpe import default_path, encode, load_encoding
from kirana.llm.frames import Batches, map_batches, table

LONGEST = 2048
END_ID = 1
#: Rows per output batch, so that a long text's pieces never stand in memory at once.
PIECES_PER_BATCH = 4096


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, at most ``longest``, that sum to ``tokens``, largest first."""
    rest = tokens % longest
    powers = [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]
    return [longest] * (tokens // longest) + powers


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of every document, its tokens included.

    Needs ``doc_id`` and ``text``. Returns doc_id, start (the document's tokens
    before the piece), length (a power of two, also the bucket to batch by),
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens (with the
    end id), sequence_id, offset (always 0: a piece starts its sequence) and, if
    asked for, ids. Null or empty text is one piece that holds the end id alone;
    repeated rows are packed once each; other columns are left out.
    ``longest`` must be a power of two.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Batches) -> Batches:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(encoding, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[start:start + length]
                    for column, value in zip(rows, (row, start, length, zlib.crc32(piece), len(ids), piece), strict=False):
                        column.append(value)
                    start += length
                    if len(rows[0]) >= PIECES_PER_BATCH:
                        yield piece_batch(batch, rows, names)
                        rows = [[] for _ in names]
            if rows[0]:
                yield piece_batch(batch, rows, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Numbered in scan order, which is the same when a lost task runs again.
    numbered = map_batches(source, run, schema).withColumn("sequence_id", F.monotonically_increasing_id())
    first = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return numbered.select(*first, F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids)


def piece_batch(source: pa.RecordBatch, rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = [source.column(0).take(pa.array(rows[0], pa.int64())), *(pa.array(c, pa.int64()) for c in rows[1:5])]
    if len(names) > 5:
        values = np.concatenate(rows[5]).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(rows[2])]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(offsets, values))
    return pa.RecordBatch.from_arrays(columns, names)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder cut into unpadded sequences of at most 2,048
    tokens, each with a checksum of its ids."""
    return pack_documents(table(spark, folder, "documents"), default_path(), with_ids=False)

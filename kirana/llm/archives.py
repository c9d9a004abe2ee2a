"""Write web pages to dictionary-compressed WARC files, and read them back.

Web pages of one crawl share most of their markup. Each file therefore carries a
Zstandard dictionary trained on its own first records, in a skippable frame at
the very start, and every record is a frame of its own: small, yet readable from
any record's offset. A payload stored before is written as a revisit record that
names the page holding it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, map_batches, stored, table
from kirana.session import fresh_path

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 100
#: What a dictionary is trained on: the file's first records, up to this many bytes.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 112 << 10
DICTIONARY_FRAME = 0x184D2A5D  # skippable-frame number for WARC dictionaries
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROWS_PER_BATCH = 2_000


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def build_record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is given."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_file(out, records: Iterable[bytes]) -> int:
    """Write a dictionary frame and then one frame per record; return their number."""
    records, first, size = iter(records), [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few or too small records to learn from
        trained = None
    if trained is not None:
        content = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor, count = zstandard.ZstdCompressor(dict_data=trained), 0
    while first:
        for record in first:
            out.write(compressor.compress(record))
            count += 1
        first = list(islice(records, 64))
    return count


def read_file(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and the block of every record."""
    dictionary, start = None, source.read(8)
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True))
    while plain.readline():
        headers = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, plain.read(int(headers["Content-Length"]))
        plain.read(4)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add the payload digest, and ``refers_to``: the smallest page_id with the same payload."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    repeated = pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = pages.join(repeated.where("n > 1").drop("n"), "digest", "left")
    return joined.select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; return the table of files.

    One file per task, put in place only when complete, so a task that runs
    again replaces its own file. Null html is an empty payload. Of equal payloads
    of 100 bytes or more the smallest page_id's is stored, also twice if that row
    is repeated. Other columns are left out; no rows give no records.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Batches) -> Batches:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        context = TaskContext.get()
        name = f"{base}/part-{context.partitionId():05d}.warc.zst"
        records = (build_record(*(value.as_py() for value in row), stamp) for batch in batches for row in zip(*batch.columns, strict=True))
        with files.open_output_stream(draft := f"{name}.{context.taskAttemptId()}") as out:
            count = write_file(out, records)
        files.move(draft, name)
        yield pa.RecordBatch.from_pydict({"file": [f"part-{context.partitionId():05d}.warc.zst"], "records": [count]})

    return stored(map_batches(mark_revisits(pages), run, "file string, records long"), "archive-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read every record of the listed files, payload included for responses."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Batches) -> Batches:
        store, base = FileSystem.from_uri(folder)
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            with store.open_input_file(f"{base}/{name}") as source:
                rows, size = [], 0
                for headers, block in read_file(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, number = headers["WARC-Type"], lambda key, h=headers: int(h[key]) if key in h else None
                    if kind == "revisit":
                        length, digest, payload = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].partition(":")[2], None
                    else:
                        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((number("Page-ID"), length, digest, kind, number("Refers-To-Page-ID"), payload))
                    size += len(block)
                    if len(rows) >= ROWS_PER_BATCH or size >= SAMPLE_BYTES:
                        yield record_batch(rows, names)
                        rows, size = [], 0
                yield record_batch(rows, names)

    spread = files.select("file").repartition(max(1, files.count()), "file")
    return map_batches(spread, run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of the folder, then list what the archives hold."""
    target = fresh_path(spark, "archives")
    files = write_archives(table(spark, folder, "pages"), target)
    return read_archives(files, target).drop("payload")

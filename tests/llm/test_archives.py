import hashlib

import pytest
from pyarrow.fs import FileSystem

from kirana.llm import archives
from kirana.session import fresh_path


@pytest.mark.parametrize("sample_bytes", [1 << 22, 20_000])
def test_round_trip(spark, monkeypatch, sample_bytes):
    monkeypatch.setattr(archives, "SAMPLE_BYTES", sample_bytes)
    long = "<p>Grüße</p>" * 20
    pages = [(i, f"http://a.example/{i} x", f"<html><body>{'page ' * 60}{i}</body></html>", "x") for i in range(20, 400)]
    pages += [(5, None, long, "x"), (3, "http://b.example/\r\n", long, "x"), (9, "u", long, "x"), (None, "u", long, "x"),
              (10, "u", "short", "x"), (11, "u", "short", "x"), (12, "u", None, "x"), (13, "u", "", "x"), (3, "u", long, "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    target = fresh_path(spark, "archives")
    files = archives.write_archives(frame.coalesce(2), target)
    rows = archives.read_archives(files, target).collect()
    assert sum(r.records for r in files.collect()) == len(rows) == len(pages)
    expected = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        revisit = html == long and page_id != 3
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                         3 if revisit else None, None if revisit else payload))
    assert sorted(((*r[:5], r[5] and bytes(r[5]) or r[5]) for r in rows), key=str) == sorted(((*e[:5], e[5] or e[5]) for e in expected), key=str)


def test_files_start_with_a_dictionary_and_records_are_frames(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SAMPLE_BYTES", 40_000)
    records = [archives.build_record(i, "u", f"<div class='story'>{i * 7919}</div>" * 9, "0", None, "2020-01-01T00:00:00Z") for i in range(500)]
    with open(tmp_path / "a.warc.zst", "wb") as out:
        assert archives.write_file(out, records) == 500
    content = (tmp_path / "a.warc.zst").read_bytes()
    assert content[:4] == bytes.fromhex("5d2a4d18")
    assert content.count(bytes.fromhex("28b52ffd")) >= 500
    with FileSystem.from_uri(str(tmp_path))[0].open_input_file(str(tmp_path / "a.warc.zst")) as source:
        assert [h["Page-ID"] for h, _ in archives.read_file(source)] == [str(i) for i in range(500)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    target = fresh_path(spark, "archives")
    assert archives.read_archives(archives.write_archives(pages, target), target).count() == 0

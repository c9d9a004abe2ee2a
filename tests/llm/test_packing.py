import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kirana.llm import packing
from kirana.llm.byte_bpe import default_path, encode, load_encoding


@pytest.mark.parametrize("tokens", [1, 2, 2047, 2048, 2049, 10_000])
def test_lengths_are_powers_that_sum_to_the_tokens(tokens):
    lengths = packing.piece_lengths(tokens)
    assert sum(lengths) == tokens and max(lengths) <= 2048
    assert all(n & (n - 1) == 0 for n in lengths)


def test_same_ids_as_the_tokenizers_library():
    path = default_path()
    texts = ["Hello  world\n\n x", "<|endoftext|> a<|endoftext|>", "\x85\x1c é😀 it's 'S", " ", "\t\r\n "]
    expected = Tokenizer.from_file(os.fspath(path)).encode_batch(texts, add_special_tokens=False)
    assert [encode(load_encoding(path), t).tolist() for t in texts] == [e.ids for e in expected]


def test_pieces_rebuild_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BATCH", 5)
    texts = [(1, "the end " * 3000, "a"), (2, None, "b"), (3, "", None), (4, "word", "c"), (4, "word", "c"), (None, "x y", "d")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, default_path()).collect()
    encoding = load_encoding(default_path())
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in {(t[0], t[1]) for t in texts}:
        copies = sum(t[:2] == (doc_id, text) for t in texts)
        ids = [*encode(encoding, text or "").tolist(), 1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [i for r in pieces[::copies] for i in r.ids] == ids
        for r in pieces:
            assert r.length == len(r.ids) and r.doc_tokens == len(ids) and r.offset == 0
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, default_path()).count() == 0

from tokenizers import Tokenizer

from kirana.llm import token_counts
from kirana.llm.byte_bpe import default_path

TEXTS = [None, "", " ", "a", " a b  c\n\n d", "x\n y \n", "it's <|endoftext|> <|endoftext|>b 'll", "the " * 70_000, "é\x85 \x1c z \x00q", "a", "\0 a"]


def test_same_counts_as_the_tokenizers_library(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 30)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 2)] + [(3, "a", "x"), (None, "b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    library = Tokenizer.from_file(default_path())
    expected = sorted(((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows), key=str)
    assert sorted(map(tuple, token_counts.count_tokens(docs, default_path(), 5).collect()), key=str) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, default_path()).count() == 0

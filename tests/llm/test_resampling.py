import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kirana.llm import resampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def expected(rows, target, percent=10, least=20):
    docs = {i: features(t) for i, t in rows}
    corpus, wanted = Counter(b for f in docs.values() for b in f), Counter(b for t in target for b in features(t))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    out = {}
    for i, found in docs.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    order = sorted((-out[i][2], i) for i in out if out[i][0] >= least)
    ranks = {i: r for r, (_, i) in enumerate(order[:len(order) * percent // 100], 1)}
    return sorted((i, *out[i], ranks.get(i)) for i in out)


@pytest.mark.parametrize("block_bits", [12, 2])
def test_ranks_equal_a_plain_sort(spark, monkeypatch, block_bits):
    monkeypatch.setattr(resampling, "BLOCK_BITS", block_bits)
    draw = random.Random(2)
    vocabulary = ["Éa", "b1", "Cat", "dog", "e", "日本", "x" * 70, "y" * 64, "z" * 65, *(f"w{i}" for i in range(300))]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(700)]
    texts += [None, "", " .,! ", "long " * 40_000, *["same words here"] * 5]
    rows = list(zip([-5, *draw.sample(range(10**12), len(texts) - 1)], texts))
    target = ["w1 w2 w3 CAT dog", None, "", "w1 b1!b1"]
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in rows], "doc_id long, text string, rank int, place int")
    got = resampling.rank_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(rows, target)
    assert sorted(r.doc_id for r in resampling.drawn_documents(docs, got).collect()) == [r[0] for r in expected(rows, target) if r[4]]


def test_keys_over_the_whole_range(spark):
    values = [-(1 << 63), (1 << 63) - 1, 0, -1, 1, 5, 5, -(1 << 40)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    got = resampling.radix_ranks(rows, [resampling.rising("v", min(values), max(values))])
    assert [r.v for r in got.orderBy("rank").collect()] == sorted(values)
    assert [r.rank for r in got.orderBy("rank").collect()] == list(range(1, 9))


def test_odd_rows(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (4, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = resampling.rank_documents(docs, none, percent=100).orderBy(F.col("rank").asc_nulls_last(), "doc_id").collect()
    assert [(r.doc_id, r.rank) for r in got] == [(3, 1), (3, 2), (None, None), (4, None)]
    assert resampling.rank_documents(docs.limit(0), none).collect() == []

import random
import re

import pytest

from kirana.llm import decontamination

DOCS = "doc_id long, text string, n_hit string"


def brute_force(docs, items, window=10):
    """Hit words and items of each document by comparing word lists directly."""
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    out = []
    for doc_id, text, _ in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(window, len(item))
            for i in range(len(item) - size + 1) if size else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[i:i + size]:
                        hit.update(range(at, at + size))
                        if item_id is not None:
                            found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("per_pass", [200_000, 7])
def test_marks_equal_direct_comparison(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
    draw = random.Random(4)
    words = ["on", "The", "rare", "é", "x1", "of", "and", "Über"]
    passage = lambda n: " ".join(draw.choices(words, k=n))
    items = [(1, passage(14)), (10, passage(10)), (2, "Rare é"), (3, None), (4, "--"), (None, passage(12)), (2, "Rare é")]
    items = [(i, t) for i, t in items]
    docs = [(i, f"{passage(30)}, {draw.choice(items)[1] or ''}! {passage(9)}", "x") for i in range(40)]
    docs += [(100, None, None), (101, "", "x"), (102, items[0][1], "x"), (102, items[0][1], "x"), (None, items[1][1], "x"),
             (103, f"{passage(20_000)} {items[5][1]}", "x")]
    marked = decontamination.mark_benchmark_text(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r.hit_items) for r in marked.collect()]
    assert sorted(got, key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x")], DOCS), spark.createDataFrame([], "item_id int, text string")
    assert decontamination.mark_benchmark_text(docs, items).first().n_hit == 0
    assert decontamination.mark_benchmark_text(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0

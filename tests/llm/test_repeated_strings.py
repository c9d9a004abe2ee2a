import random
import re

import pytest

from kirana.llm import repeated_strings


def expected(rows, length):
    first, out = {}, []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, b in texts:
        for at in range(len(b) - length + 1):
            s = b[at:at + length]
            first[s] = min(i, first.get(s, i))
    for i, b in texts:
        cut = [False] * len(b)
        for at in range(len(b) - length + 1):
            if first[b[at:at + length]] < i:
                cut[at:at + length] = [True] * length
        runs = [at for at in range(len(b) + 1) if (cut[at] if at < len(b) else False) != (cut[at - 1] if at else False)]
        out.append((i, len(b), sum(cut), [runs[j:j + 2] for j in range(0, len(runs), 2)], bytes(c for c, x in zip(b, cut, strict=True) if not x)))
    return sorted(out)


def invented(draw, size):
    return "".join(draw.choice(["ab", "é", "xyz ", "日", "q", "\n", "lorem", "ipsu"]) for _ in range(size))


@pytest.mark.parametrize("frequent", [1000, 3])
def test_equals_direct_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_strings, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_strings, "BUCKET_BYTES", 10_000)
    draw = random.Random(6)
    passage, long = invented(draw, 60), invented(draw, 3000)
    texts = [long, long, long[:2000] + "!" + long[2001:], None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 400, "ab" * 200, "ab" * 90]
    for _ in range(60):
        a, b = invented(draw, draw.randrange(60)), invented(draw, draw.randrange(60))
        cut = draw.randrange(50)
        texts.append(a + passage[cut:] + b + draw.choice(["", long[500:600], draw.choice(texts) or ""]))
    draw.shuffle(texts)
    rows = list(zip(draw.sample(range(-500, 500), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, cuts int, removed int")
    got = repeated_strings.remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "removed", "kept").collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == expected(rows, 50)


def test_odd_rows(spark):
    text = "a text that is long enough to hold more than fifty bytes in all"
    docs = spark.createDataFrame([(3, text), (3, text), (3, "other " * 20), (None, text), (5, text), (6, "other " * 20)], "doc_id long, text string")
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 0), (3, 0), (3, 0), (5, len(text)), (6, 120)]
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).collect() == []


def test_shared_text_is_cut_out_once_without_frequent_anchors(spark):
    passage = "a passage of more than fifty bytes that every one of these documents has"
    docs = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(20)], "doc_id long, text string")
    cut = repeated_strings.remove_repeated_strings(docs)
    assert sum(r.n_removed > 0 for r in cut.collect()) == 19
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"MapInArrow .*\bat#\d+, bytes#", plan)) == 1

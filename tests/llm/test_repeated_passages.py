import random
import re

from kirana.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, length):
    """Remaining text and number of removed words, by comparing word lists."""
    words = {(i, t): re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for (i, _), w in words.items():
        for at in range(len(w) - length + 1) if i is not None else ():
            key = tuple(w[at:at + length])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, t in rows:
        w, cut = words[i, t], set()
        for at in range(len(w) - length + 1) if i is not None else ():
            if first[tuple(w[at:at + length])] < i:
                cut.update(range(at, at + length))
        out.append((i, len(w), len(cut), " ".join(x for n, x in enumerate(w) if n not in cut)))
    return sorted(out, key=str)


def test_equals_direct_comparison(spark):
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choices(["a", "B", "é", "dd", "e.", "f", "g", "h"], k=n))
    passages = [text(n) for n in (12, 13, 14, 40, 200)]
    rows = [(i, "\n".join([text(draw.randrange(20)), draw.choice(passages), text(5), draw.choice(passages)])) for i in range(80)]
    rows += [(200, None), (201, ""), (202, " \t"), (203, passages[4]), (203, passages[4]), (None, passages[4]), (204, "x " * 20_000), (205, "x " * 30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, marks int")
    got = remove_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=str) == brute_force(rows, 13)
    assert all(sum(b - a for a, b in r.repeats) == r.n_removed and all(b - a >= 13 for a, b in r.repeats) for r in got)
    assert remove_repeated_passages(docs.limit(0)).count() == 0

import random
import re

import pytest

from kirana.llm import near_duplicates
from kirana.llm.components import component_stars


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = smallest_reachable(sets, links)
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def edited_copies(draw, families, copies, words=60):
    """Invented texts: families of copies in which single words are replaced."""
    rows = []
    for _ in range(families):
        text = [f"w{draw.randrange(500)}" for _ in range(words)]
        for _ in range(copies):
            copy = list(text)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(words)] = "changed"
            rows.append(" ".join(copy))
    return rows


@pytest.mark.parametrize("small_node", [64, 4])
def test_groups_equal_direct_comparison(spark, monkeypatch, small_node):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    monkeypatch.setattr(near_duplicates, "DEEPEST", 6 if small_node == 64 else 3)
    draw = random.Random(5)
    texts = edited_copies(draw, 25, 6) + edited_copies(draw, 1, 60) + [None, "", " \t", "One", "one", "a b", "A B", "a b c", "x " * 30_000]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int")
    got = near_duplicates.group_near_duplicates(docs, size=4).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4)


def test_pairs_inside_a_large_family(spark, monkeypatch):
    """Texts of one template, each sharing 80 of 100 words with just one other."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 4)
    template, rows = [f"t{i}" for i in range(78)], []
    for i in range(1600):
        rows.append((i, " ".join([*template, f"p{i // 2}", f"q{i // 2}", *(f"x{i}y{j}" for j in range(10))])))
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, None)], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (7, 3), (7, 3)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (7, 7), (None, 3), (9, 200)]
    draw = random.Random(1)
    draw.shuffle(chain)
    stars = component_stars(spark.createDataFrame(chain, "a long, b long")).collect()
    group = smallest_reachable({v for p in chain for v in p if v}, [p for p in chain if None not in p])
    assert sorted(map(tuple, stars)) == sorted((v, c) for v, c in group.items() if v != c)

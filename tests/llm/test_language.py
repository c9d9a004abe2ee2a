import itertools
import random

import numpy as np
import pyarrow as pa

from kirana.llm import language
from kirana.llm.words import LETTERS_AND_DIGITS, word_blocks

# Invented languages: each has its own syllables, and all share a few words.
SYLLABLES = {"aa": ["the", "ing", "or", "wh"], "bb": ["sch", "ung", "ver", "ei"], "cc": ["ción", "mos", "ñe", "los"]}


def invented_text(draw, lang, words=40):
    make = lambda: "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))
    return " ".join(draw.choice(["a", "in", make(), make(), make()]) for _ in range(words))


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(0)
    evidence, transitions, first = draw.normal(size=(7, 2)), draw.normal(size=(2, 2)), np.array([0, 3, 3, 7])
    chance, expected = language.forward_backward(evidence, transitions, first)
    total = np.zeros((2, 2))
    for low, high in ((0, 3), (3, 7)):
        weights, marks, moves = [], np.zeros((high - low, 2)), np.zeros((2, 2))
        for path in itertools.product(range(2), repeat=high - low):
            weight = np.exp(sum(evidence[low + i, y] for i, y in enumerate(path)) + sum(transitions[p] for p in itertools.pairwise(path)))
            weights.append(weight)
            for i, y in enumerate(path):
                marks[i, y] += weight
            for pair in itertools.pairwise(path):
                moves[pair] += weight
        np.testing.assert_allclose(chance[low:high], marks / sum(weights))
        total += moves / sum(weights)
    np.testing.assert_allclose(expected, total)


def test_held_out_accuracy_and_switches(spark):
    draw = random.Random(1)
    rows = [(i, lang := draw.choice(list(SYLLABLES)), invented_text(draw, lang)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, la) for i, la, t in rows], "doc_id long, text string, lang string")
    field = language.train(docs.where("doc_id < 300"))
    got = language.predict_language(docs.where("doc_id >= 300"), field).collect()
    assert sum(r.lang_pred == r.lang for r in got) / len(got) > 0.97
    mixed = pa.array([invented_text(draw, "aa", 15) + " " + invented_text(draw, "cc", 15)])
    words = next(word_blocks(mixed, LETTERS_AND_DIGITS, lower=True))[2]
    chance, _ = language.forward_backward(field.evidence(words), field.transitions, words.first)
    right = np.array([0] * 15 + [2] * 15) == chance.argmax(axis=1)
    assert right.mean() > 0.85


def test_odd_rows(spark):
    texts = [None, "", "123 --", "the", "é " * 20_000, "the"]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    field = language.fit(["the in wh", "sch ung", ""], ["aa", "bb", "bb"], steps=5)
    got = {r.doc_id: r for r in language.predict_language(docs, field).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[3].lang_pred == got[5].lang_pred
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}
    assert language.train(docs.selectExpr("text", "cast(null as string) lang")) is None
    assert language.predict_language(docs.limit(0), field).count() == 0


def test_copies_are_drawn_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda texts, labels: len(texts))
    copies = spark.range(20_000).selectExpr("id as doc_id", "'the same text' as text", "'en' as lang")
    assert 300 < language.train(copies) < 500

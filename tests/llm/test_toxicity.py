import random

from kirana.llm import toxicity

# Invented words stand in for insults; no real abuse is needed to test the method.
INSULTS = ["grobnik", "flurzel", "snarkwit"]


def invented_rows(n):
    draw, rows = random.Random(2), []
    for i in range(n):
        words = [f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(draw.randint(5, 120))]
        toxic = i % 8 == 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(INSULTS).upper()
        rows.append((i, " ".join(words), toxic, draw.random() < 0.5))
    return rows


def test_separates_held_out_documents(spark):
    rows = invented_rows(3000)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x, known in rows if known], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    truth = {i: x for i, _, x, _ in rows}
    scored = toxicity.score_toxicity(docs.withColumn("held_out", toxicity.held_out()), model).where("held_out").collect()
    right = {kind: [r.predicted == kind for r in scored if truth[r.doc_id] == kind] for kind in (0, 1)}
    assert sum(right[1]) / len(right[1]) > 0.9 and sum(right[0]) / len(right[0]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "w1 grobnik"), (3, "grobnik")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.train(docs, labels.where("toxic = 5")) is None
    assert toxicity.score_toxicity(docs, None).agg({"score": "max"}).first()[0] == 0
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_copies_are_drawn_one_by_one(spark):
    copies = spark.range(20_000).selectExpr("id as doc_id", "'the same text' as text")
    assert 800 < toxicity.sampled(copies, 20_000, 1_000).count() < 1_200

import hashlib

import numpy as np
import pytest

from kirana.llm import metric_trees, vector_codes


def plain_codes(ids, steps, parts, entries, rounds):
    """Every part compared with every entry, one by one."""
    cut = steps.reshape(len(steps), parts, -1)
    books = cut[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if last:
            return nearest, distance.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                if len(own := cut[nearest[:, p] == e, p]):
                    books[p, e] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("leaf", [48, 2])
def test_balls_assign_like_a_full_comparison(monkeypatch, leaf):
    monkeypatch.setattr(metric_trees, "LEAF", leaf)
    draw = np.random.default_rng(4)
    groups = draw.integers(-5000, 5000, (12, 3))
    for points in (draw.integers(-3, 4, (900, 3)), groups[draw.integers(0, 12, 1500)] + draw.integers(-40, 41, (1500, 3)), np.zeros((70, 3), int), np.ones((1, 3), int)):
        tree = metric_trees.build_tree(points)
        entries = np.concatenate([points[:6], points[:2], draw.integers(-4000, 4000, (5, 3))])
        balls, entry, rows, own = metric_trees.assign(tree, points, entries)
        got = np.full(len(points), -1)
        got[rows] = own
        for ball, e in zip(balls, entry, strict=True):
            inside = tree.order[tree.first[ball]:tree.last[ball]]
            assert (got[inside] == -1).all() and (points[inside].sum(axis=0) == tree.total[ball]).all()
            got[inside] = e
        assert (got == metric_trees.squared(points, entries).argmin(axis=1)).all()


def test_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(2500, 16)) / 4
    vectors[100:400] = vectors[7]
    ids = draw.permutation(10_000)[:2500] - 50
    docs = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors, strict=True)], "id long, vector array<double>, code string")
    coded, books = vector_codes.compress_vectors(docs.withColumnRenamed("code", "label"))
    nearest, error, want = plain_codes(ids, np.floor(vectors * 4096).astype(np.int64), 8, 16, 6)
    assert (books == want).all()
    rows = {r.id: (r.code, r.error, r.label) for r in coded.collect()}
    assert rows == {int(i): ("".join(f"{x:02x}" for x in n), int(e), "x") for i, n, e in zip(ids, nearest, error, strict=True)}


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 10, 1), (2, [0.5] * 10, None), (3, None, 1), (4, [nan] + [0.0] * 9, 1), (5, [inf] + [0.0] * 9, 1), (6, [None] + [0.0] * 9, 1),
            (7, [], 1), (8, [1.0], 1), (9, [1e300] + [0.0] * 9, None), (9, [0.5] * 10, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    frame.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = vector_codes.compressed_embeddings(spark, f"{tmp_path}/some").collect()
    assert sorted((r.vec_id, r.error, r.label_error) for r in got) == [(1, 0, 0), (2, 0, 0), (9, 0, 0), (9, 0, 0)]
    assert len({r.code for r in got}) == 2
    assert len({r.codebooks_sha256 for r in got}) == 1 and len(got[0].codebooks_sha256) == len(hashlib.sha256().hexdigest())
    frame.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, f"{tmp_path}/none").collect() == []

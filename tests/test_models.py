"""Model invariants on planted data: least squares against NumPy, metric
formulas, importances, k-means fixed points and the elbow closed form."""

import math

import numpy as np

from kirana.models.regression import (feature_importances, fit_and_score, forest_estimator,
                                      linear_estimator, regression_metrics)
from kirana.models import regression, segmentation
from kirana.models.segmentation import elbow, segment, standardize


def test_metrics_formulas(spark):
    scored = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (4.0, 5.0)], "y double, prediction double")
    m = {r.metric: r.value for r in regression_metrics(scored, "y", 1, 10).collect()}
    assert math.isclose(m["mse"], 1.0) and math.isclose(m["mae"], 1.0)
    assert math.isclose(m["mape"], 37.5) and math.isclose(m["r2"], 0.625)
    assert math.isclose(m["adj_r2"], 0.25) and m["n_test"] == 3 and m["n_train"] == 10
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, prediction double")
    mc = {r.metric: r.value for r in regression_metrics(const, "y", 1, 0).collect()}
    assert mc["r2"] is None and mc["adj_r2"] is None


def _planted(spark, n=2000, seed=3):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.uniform(0, 10, size=n)
    y = 3.0 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(c), bool(i % 4 == 0)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "x1 double, x2 double, y double, is_test boolean"), x1, x2, y


def test_least_squares_matches_numpy(spark):
    df, x1, x2, y = _planted(spark)
    fitted = fit_and_score(spark, df, ["x1", "x2"], "y", linear_estimator("y"))
    train = np.array([i % 4 != 0 for i in range(len(y))])
    a = np.column_stack([np.ones(train.sum()), x1[train], x2[train]])
    coef, *_ = np.linalg.lstsq(a, y[train], rcond=None)
    assert np.allclose([fitted.model.intercept, *fitted.model.coefficients], coef, atol=1e-8)
    m = {r.metric: r.value for r in regression_metrics(fitted.test_scored, "y", 2, fitted.n_train).collect()}
    assert m["r2"] > 0.99


def test_forest_importances_sum_to_one(spark):
    df, *_ = _planted(spark, 600)
    fitted = fit_and_score(spark, df, ["x1", "x2"], "y", forest_estimator("y", trees=10, depth=4))
    imp = feature_importances(spark, fitted).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0)
    assert [r.rank for r in sorted(imp, key=lambda r: -r.importance)] == [1, 2]
    m = {r.metric: r.value for r in regression_metrics(fitted.test_scored, "y", 2, fitted.n_train).collect()}
    assert m["r2"] > 0.5


def test_trees_are_fitted_on_few_large_parts(spark, monkeypatch):
    cores, rows = spark.sparkContext.defaultParallelism, spark.range(0, 1000, 1, 100)
    parts = regression.in_large_parts(rows)
    assert parts.rdd.getNumPartitions() == cores and parts.distinct().count() == 1000
    monkeypatch.setattr(regression, "PART_ROWS", 1 + 999 // (2 * cores))
    assert regression.in_large_parts(rows).rdd.getNumPartitions() == 2 * cores


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, c double")
    z, params = standardize(df, ["a", "c"])
    assert math.isclose(params["a"][1], 1.118033988749895)
    assert [r.z_c for r in z.collect()] == [0.0] * 4


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centers = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows = [(i, float(cx + rng.normal(scale=0.3)), float(cy + rng.normal(scale=0.3)))
            for i in range(800) for cx, cy in [centers[i % 4]]]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    labelled, cents = segment(df, ["a", "b"], 4, 42, 300)
    got = {}
    for r in labelled.collect():
        got.setdefault(r.id % 4, set()).add(r.cluster)
    assert all(len(v) == 1 for v in got.values()) and len({min(v) for v in got.values()}) == 4
    assert cents == sorted(cents)
    z, _ = standardize(df, ["a", "b"])
    zs = {r.id: (r.z_a, r.z_b) for r in z.collect()}
    for r in labelled.collect():
        d = [sum((p - q) ** 2 for p, q in zip(zs[r.id], c)) for c in cents]
        assert r.cluster == int(np.argmin(d))
    wcss = {r.k: r.wcss for r in elbow(spark, df, ["a", "b"], [1, 4]).collect()}
    assert wcss[1] == 800 * 2 and wcss[4] < wcss[1] * 0.05


def test_settling_reads_few_rows_once_centres_move_little(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, 0.45, size=(3000, 2)) for c in ((-1, -1), (1, -1), (-1, 1), (1, 1))])
    data = spark.createDataFrame(points.tolist(), "a double, b double").persist()
    read, whole_pass = [], segmentation.cluster_sums
    monkeypatch.setattr(segmentation, "cluster_sums", lambda rows, *rest: read.append(rows.count()) or whole_pass(rows, *rest))
    monkeypatch.setattr(segmentation, "SAMPLE_ROWS", 500)
    centers, error = segmentation.settle(data, ["a", "b"], [4])[4]
    away = ((points[:, None] - centers) ** 2).sum(axis=2)
    means = np.array([points[away.argmin(axis=1) == i].mean(axis=0) for i in range(4)])
    assert np.allclose(means, centers, atol=1e-11) and math.isclose(error, away.min(axis=1).sum(), rel_tol=1e-9)
    assert min(read) < 6000 and read[-1] == 12000

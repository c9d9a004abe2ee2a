"""The model jobs on the regular tables: hold-out sizes, acceptance bounds,
shared fits and the k-means laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.models.regression import load_newest_model
from kirana.plans import modelling
from kirana.plans.common import struct_type
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_split_share_and_stability(spark, folder):
    flags = modelling.train_test_split(spark, folder)
    share = flags.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 0.01
    again = modelling.train_test_split(spark, folder)
    assert flags.exceptAll(again).count() == 0


def test_linear_demand_close_to_full_fit(spark, folder):
    m = _metrics(modelling.linear_demand(spark, folder))
    assert abs(m["n_test"] / (m["n_test"] + m["n_train"]) - 0.3) <= 0.01
    rows = modelling.model_rows(spark, folder)
    from kirana.operators.cleaning import impute_median
    full = impute_median(rows, modelling.DEMAND_FEATURES + ["qty_ordered"],
                         to_double=["category_encoded", "region_encoded"]).select(
        *modelling.DEMAND_FEATURES, "qty_ordered").toPandas().to_numpy(dtype=float)
    a = np.column_stack([np.ones(len(full)), full[:, :4]])
    coef, *_ = np.linalg.lstsq(a, full[:, 4], rcond=None)
    resid = full[:, 4] - a @ coef
    r2_full = 1 - (resid ** 2).sum() / ((full[:, 4] - full[:, 4].mean()) ** 2).sum()
    assert abs(m["r2"] - r2_full) <= 0.02
    assert {"coef_price", "coef_discount_amount", "coef_category_encoded", "coef_region_encoded",
            "intercept"} <= set(m)


@pytest.mark.parametrize("name,fill", [("linear_demand_basic", "median"), ("linear_demand_zero_fill", 0)])
def test_linear_variants_equal_least_squares(spark, folder, name, fill):
    m = _metrics(getattr(modelling, name)(spark, folder))
    features = ["price", "discount_amount"] if fill == "median" else modelling.DEMAND_FEATURES
    rows = modelling.model_rows(spark, folder).select("is_test", "qty_ordered", *features).toPandas()
    test, rows = rows.is_test, rows.drop(columns="is_test").astype(float)
    if fill == "median":
        rows = rows.fillna(rows.median())
    else:
        labelled = rows.qty_ordered.notna()
        test, rows = test[labelled], rows[labelled].fillna(0)
    a = np.column_stack([np.ones(len(rows)), rows[features]])
    coef, *_ = np.linalg.lstsq(a[~test], rows.qty_ordered[~test], rcond=None)
    assert math.isclose(m["mse"], ((rows.qty_ordered - a @ coef)[test] ** 2).mean(), rel_tol=1e-6)
    assert (m["n_test"], m["n_train"]) == (test.sum(), (~test).sum())


def test_residual_density_encloses_one(spark, folder):
    curve = sorted(modelling.residual_density(spark, folder).collect())
    assert [r.point for r in curve] == list(range(200))
    assert 0.9 < np.trapezoid([r.density for r in curve], [r.x for r in curve]) <= 1.0


def test_folds_cover_all_rows(spark, folder):
    mean, *folds = sorted(modelling.forest_cross_validation(spark, folder).collect())
    scores = [r.r2 for r in folds]
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5] and max(scores) > 0
    assert math.isclose(mean.r2, np.mean(scores)) and math.isclose(mean.sd, np.std(scores))
    eligible = modelling.model_rows(spark, folder).where("qty_ordered is not null").count()
    assert mean.n_rows == sum(r.n_rows for r in folds) == eligible
    assert max(r.n_rows for r in folds) < 1.1 * eligible / 5


def test_residual_tables_share_the_fit(spark, folder):
    m = _metrics(modelling.linear_demand(spark, folder))
    hist = modelling.residual_histogram(spark, folder).collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == m["n_test"]
    pva = modelling.predicted_vs_actual(spark, folder).collect()
    assert len(pva) == min(500, int(m["n_test"]))
    assert all(math.isclose(r.residual, r.actual - r.predicted) and r.lo <= r.actual <= r.hi for r in pva)


def test_forest_beats_mean(spark, folder):
    m = _metrics(modelling.forest_demand(spark, folder))
    assert m["r2"] is not None and m["r2"] > 0
    imp = modelling.forest_importances(spark, folder).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0) and all(0 <= r.importance <= 1 for r in imp)
    hist = modelling.forest_residual_histogram(spark, folder).collect()
    assert sum(r["count"] for r in hist) == m["n_test"]


def test_kmeans_laws(spark, folder):
    labelled = modelling.kmeans_segments(spark, folder)
    eligible = modelling.segment_rows(spark, folder).count()
    prof = modelling.cluster_profile(spark, folder).collect()
    assert sum(r.size for r in prof) == eligible == labelled.count()
    # Every row is nearest its own centroid, and every centroid the mean of its rows.
    rows = labelled.toPandas()
    z = rows[modelling.SEGMENT_FEATURES].astype(float)
    z = ((z - z.mean()) / z.std(ddof=0)).to_numpy()
    means = np.array([z[rows.cluster == k].mean(axis=0) for k in range(4)])
    away = ((z[:, None] - means) ** 2).sum(axis=2)
    assert (away[np.arange(len(z)), rows.cluster] <= away.min(axis=1) + 1e-6).all()
    assert means.tolist() == sorted(means.tolist())
    counts = modelling.cluster_category_counts(spark, folder).agg(F.sum("rows")).first()[0]
    assert counts == eligible
    pivot = modelling.cluster_category_pivot(spark, folder)
    assert pivot.columns == ["category_encoded", "c0", "c1", "c2", "c3"]
    got = {(r.category_encoded, r.cluster): r.total for r in modelling.cluster_category_means(spark, folder).collect()}
    want = rows.groupby(["category_encoded", "cluster"]).total.mean()
    assert len(got) == len(want) and all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in want.items())


def test_cluster_densities_match_numpy(spark, folder, tmp_path):
    curves = {}
    for r in modelling.cluster_feature_densities(spark, folder, f"{tmp_path}/points").collect():
        curves.setdefault((r.feature, r.cluster), {})[r.point] = (r.x, r.density)
    points = spark.read.parquet(f"{tmp_path}/points").toPandas()
    assert len(points) == modelling.segment_rows(spark, folder).count() and len(curves) == 32
    for (feature, cluster), curve in curves.items():
        v = points.loc[points.cluster == cluster, feature].to_numpy(dtype=float)
        h = v.std(ddof=1) * len(v) ** -0.2
        assert sorted(curve) == list(range(200)) and (curve[0][0], curve[199][0]) == (v.min(), v.max())
        for x, density in (curve[0], curve[77], curve[199]):
            want = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi)) if v.min() < v.max() else None
            assert density == want or math.isclose(density, want, rel_tol=1e-9, abs_tol=1e-15)


def test_best_demand_model_is_saved(spark, folder, tmp_path):
    rows = sorted(modelling.choose_demand_model(spark, folder, f"{tmp_path}/models").collect(), key=lambda r: r["rank"])
    by_name = {r.model: r for r in rows}
    assert by_name["linear"].rmse_train <= by_name["linear_basic"].rmse_train + 1e-12
    assert [r.rmse for r in rows] == sorted(r.rmse for r in rows) and len({r.n_test for r in rows}) == 1
    # Another session, as in a later run, loads it and makes the same errors.
    model = load_newest_model(spark.newSession(), f"{tmp_path}/models")
    lines = modelling.cap_iqr(modelling.model_rows(spark, folder).where("qty_ordered is not null"), ["price", "qty_ordered"])
    scored = model.transform(modelling.impute_median(lines, ["price", "discount_amount"]).where("is_test"))
    rmse = scored.agg(F.sqrt(F.avg((F.col("qty_ordered") - F.col("prediction")) ** 2))).first()[0]
    assert math.isclose(rmse, rows[0].rmse, rel_tol=1e-9) and scored.count() == rows[0].n_test


def test_elbow_closed_form(spark, folder):
    curve = {r.k: r.wcss for r in modelling.elbow_curve(spark, folder).collect()}
    z = modelling.standardize_features(spark, folder)
    n = z.count()
    varying = sum(1 for c in z.columns[1:] if z.agg(F.stddev_pop(c)).first()[0] > 0)
    assert curve[1] == n * varying and sorted(curve) == list(range(1, 11))


def _check_predictions(rows, m):
    assert len(rows) == m["n_test"]
    assert math.isclose(sum(r.residual ** 2 for r in rows) / len(rows), m["mse"], rel_tol=1e-9)
    assert {(r.lo, r.hi) for r in rows} == {(min(r.actual for r in rows), max(r.actual for r in rows))}


def test_forest_predictions_and_density(spark, folder):
    rows = modelling.forest_predicted_vs_actual(spark, folder).collect()
    _check_predictions(rows, _metrics(modelling.forest_demand(spark, folder)))
    residuals = np.array([r.residual for r in rows])
    h = residuals.std(ddof=1) * len(residuals) ** -0.2
    curve = sorted(modelling.forest_residual_density(spark, folder).collect())
    assert [r.point for r in curve] == list(range(200))
    assert math.isclose(curve[0].x, residuals.min()) and math.isclose(curve[-1].x, residuals.max())
    for r in curve[::20]:
        want = np.exp(-0.5 * ((r.x - residuals) / h) ** 2).sum() / (len(residuals) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-6, abs_tol=1e-12)


def test_boosted_revenue_explains_capped_totals(spark, folder):
    m = _metrics(modelling.boosted_revenue(spark, folder))
    assert m["r2"] >= 0.9
    _check_predictions(modelling.boosted_predicted_vs_actual(spark, folder).collect(), m)
    imp = modelling.boosted_importances(spark, folder).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0) and len(imp) == 5
    assert sum(r["count"] for r in modelling.boosted_residual_histogram(spark, folder).collect()) == m["n_test"]


def test_linear_revenue_error_bounds(spark, folder):
    """Over all rows, the best coefficients do no worse than these, and no
    better than the training rows alone allow."""
    m = _metrics(modelling.linear_revenue(spark, folder))
    f = modelling.linear_revenue_model(spark, folder)
    raw = modelling.raw_union(spark, folder).select(
        modelling.parse_price("price").alias("price"), "discount_amount", "stars", "total")
    data = modelling.impute_mean(raw, [*f.features, "total"]).toPandas().to_numpy(dtype=float)
    a = np.column_stack([np.ones(len(data)), data[:, :3]])
    best, *_ = np.linalg.lstsq(a, data[:, 3], rcond=None)
    ours = [m["intercept"], *(m[f"coef_{c}"] for c in f.features)]
    error = lambda b: float(((data[:, 3] - a @ b) ** 2).sum())
    train = m["n_train"] * m["mse_train"]
    assert math.isclose(error(ours), train + m["n_test"] * m["mse"], rel_tol=1e-6)
    assert train <= error(best) <= error(ours)


def test_feature_correlation_matches_numpy(spark, folder):
    got = {(r.feature_a, r.feature_b): r.r for r in modelling.feature_correlation(spark, folder).collect()}
    rows = modelling.model_rows(spark, folder).select(*modelling.DEMAND_FEATURES).toPandas().astype(float)
    want = rows.fillna(rows.median()).corr()
    assert len(got) == 16
    assert all(math.isclose(r, want.loc[a, b], abs_tol=1e-9) for (a, b), r in got.items())


def test_product_segments_follow_the_labels(spark, folder):
    labels = modelling.kmeans_labels(spark, folder).where("sku is not null").select("sku", "cluster", "total").toPandas()
    rows = modelling.product_segments(spark, folder).collect()
    counts = labels.groupby("sku").cluster.value_counts().unstack(fill_value=0)
    assert sum(r.lines for r in rows) == len(labels) and len(rows) == len(counts)
    assert all(counts.loc[r.sku].idxmax() == r.cluster for r in rows)
    assert all(math.isclose(r.cluster_share, counts.loc[r.sku].max() / r.lines) for r in rows)
    assert math.isclose(sum(r.total_sales for r in rows), labels.total.sum(), rel_tol=1e-9)


def test_model_rows_keep_lines_that_differ_anywhere(spark, tmp_path):
    line = dict.fromkeys(modelling.LINE_COLUMNS) | {"item_id": 1, "order_id": "7", "price": "1,200", "city": "A"}
    lines = [line, line, line | {"city": "B"}, line | {"price": "1200"}, line | {"city": None, "state": "A"}]
    schema = struct_type(modelling.ORDER_LINES_SCHEMA)
    spark.createDataFrame([tuple(r.values()) for r in lines], schema).write.parquet(f"{tmp_path}/order_lines.parquet")
    rows = modelling.model_rows(spark, str(tmp_path))
    assert rows.count() == 4 and {r.price for r in rows.collect()} == {1200.0}
    assert not {"user_name", "phone_no", "city"} & set(rows.columns)

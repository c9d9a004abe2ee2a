"""Jobs without an exact answer, checked against brute-force versions on the
regular and the odd tables: approximate quantiles and distinct counts stay
within their bounds, samples have the promised size and come from the input."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_price
from kirana.plans import cleaning, modelling
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rank_ok(sorted_vals, value, q, slack):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return lo - slack <= target <= hi + slack


def test_approx_price_quantiles_rank_bound(spark, folder):
    out = {r.q: (r.value, r.n) for r in cleaning.approx_price_quantiles(spark, folder).collect()}
    prices = sorted(r.p for r in spark.read.parquet(f"{folder}/order_lines.parquet")
                    .select(parse_price("price").alias("p")).where("p is not null").collect())
    assert set(out) == {0.25, 0.5, 0.75, 0.95}
    for q, (value, n) in out.items():
        assert n == len(prices) and _rank_ok(prices, value, q, 0.001 * n + 1)


def test_approx_median_impute_rank_bound(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    out = cleaning.approx_median_impute(spark, folder)
    assert out.count() == lines.count()
    for c in ["qty_ordered", "total", "age"]:
        vals = sorted(r[0] for r in lines.select(F.col(c).cast("double")).where(f"{c} is not null").collect())
        nulls = lines.where(F.col(c).isNull()).count()
        before = {r[0]: r[1] for r in lines.groupBy(F.col(c).cast("double")).count().collect()}
        after = {r[0]: r[1] for r in out.groupBy(c).count().collect()}
        assert None not in after or not vals
        grown = {v: after[v] - before.get(v, 0) for v in after if after[v] != before.get(v, 0)}
        if nulls:
            assert len(grown) == 1 and list(grown.values()) == [nulls]
            assert _rank_ok(vals, next(iter(grown)), 0.5, 0.001 * len(vals) + 1)


def test_approx_buyers_within_bound(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").where("state is not null")
    exact = {r.state: (r.b, r.n) for r in lines.groupBy("state").agg(
        F.count_distinct("cust_id").alias("b"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.state: (r.buyers, r.lines) for r in cleaning.approx_buyers_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for s, (b, n) in exact.items():
        assert got[s][1] == n
        assert abs(got[s][0] - b) <= (1 if b < 20 else 0.05 * b)


def test_approx_cap_outliers_fences(spark, folder):
    out = cleaning.approx_cap_outliers(spark, folder).collect()
    assert len(out) == spark.read.parquet(f"{folder}/order_lines.parquet").count()
    for r in out[:2000]:
        if r.price is not None:
            assert r.price_lower - 1e-9 <= r.price <= r.price_upper + 1e-9
        if r.total is not None:
            assert r.total_lower - 1e-9 <= r.total <= r.total_upper + 1e-9


def test_samples_size_and_origin(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    sample = modelling.sample_lines(spark, folder)
    assert sample.count() == min(500, lines.count())
    assert sample.exceptAll(lines.select(*sample.columns)).count() == 0
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, modelling.sample_lines(spark, folder).collect()))
    pts = modelling.scatter_points(spark, folder)
    assert pts.count() == 500 and pts.where("price is null or discount_amount is null").count() == 0

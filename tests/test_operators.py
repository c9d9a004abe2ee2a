"""Edge cases of the building blocks on small hand-made rows."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.functions.bands import with_age_band
from kirana.functions.display import format_amount
from kirana.functions.parsing import parse_price, parse_timestamp
from kirana.operators.cleaning import (MissingColumnsError, cap_iqr, drop_columns,
                                       drop_duplicate_rows, impute_median, require_columns)
from kirana.operators import encoding
from kirana.operators.encoding import code_dictionary, label_encode
from kirana.operators.joins import left_enrich, union_by_name
from kirana.operators.profiling import correlation_long
from kirana.operators.quantiles import approx_quantiles, exact_quantiles
from kirana.operators.sampling import sample_rows, split_flag


def test_parse_price(spark):
    rows = [("₹1,299",), ("1e3",), ("$5",), ("1d",), ("",), (None,), (" 12.50 ",), ("0x1p3",),
            ("₹1,299.00",), ("1,299",), ("-3",)]
    out = [r[0] for r in spark.createDataFrame(rows, "p string").select(parse_price("p")).collect()]
    assert out == [1299.0, 1000.0, None, None, None, None, 12.5, None, 1299.0, 1299.0, -3.0]


def test_parse_timestamp(spark):
    rows = [("2020-10-01",), ("1/2/2020",), ("Unknown",), (" 2019-12-30",), ("0000-00-00",),
            ("13/45/2020",), ("2021-06-15 01:50:21",), ("02/29/2021",), ("02/29/2020",), (None,), ("n/a",)]
    out = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_timestamp("d")).collect()]
    assert out == [dt.datetime(2020, 10, 1), dt.datetime(2020, 1, 2), None, dt.datetime(2019, 12, 30),
                   None, None, dt.datetime(2021, 6, 15, 1, 50, 21), None, dt.datetime(2020, 2, 29),
                   None, None]


def test_age_bands_edges(spark):
    rows = [(17.0,), (18.0,), (25.0,), (65.0,), (100.0,), (-1.0,), (None,), (99.9,)]
    out = with_age_band(spark.createDataFrame(rows, "age double")).collect()
    assert [r.age_group for r in out] == ["<18", "18-25", "26-35", "65+", None, None, None, "65+"]
    assert [r.band_no for r in out] == [1, 2, 3, 6, None, None, None, 6]


def test_format_amount(spark):
    rows = [(1234567.8,), (-1234.5,), (0.0,), (999.999,)]
    out = [r[0] for r in spark.createDataFrame(rows, "x double").select(format_amount("x")).collect()]
    assert out == ["1,234,567.80", "-1,234.50", "0.00", "1,000.00"]


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, rnd.randint(0, 50), rnd.random() * 1000]) for _ in range(3000)]
    values += [7.0] * 1000  # one value holding a quarter of the rows
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]
    want = np.quantile([v for v in values if v is not None], probs)
    for parts in (2, 1024):
        got = exact_quantiles(df, ["x"], probs, parts=parts)["x"]
        assert np.allclose(got, want, rtol=1e-12)


def test_exact_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)],
                               "a double, b double")
    for parts in (2, 10):
        q = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], parts=parts)
        assert q["a"] == [1.75, 2.5, 3.25]
        assert q["b"] == [None, None, None]


def test_weighted_quantiles_equal_repeated_rows(spark):
    draw = np.random.default_rng(3)
    values, times = draw.choice([*draw.normal(size=40), 1e300, -1e-300, 7.0, 0.0], 200), draw.integers(0, 6, 200)
    times[3] = 400  # one row with most of the weight
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, times)] + [(None, 50), (float("nan"), 9)], "x double, w int")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert np.allclose(exact_quantiles(df, ["x"], probs, weight="w")["x"], np.quantile(np.repeat(values, times), probs), rtol=1e-12)


def test_approx_quantiles_rank_bound(spark):
    df = spark.range(10000).select((F.col("id") * 3 % 10007).cast("double").alias("x"))
    got = approx_quantiles(df, ["x"], [0.5], 1000)["x"][0]
    values = sorted(r.x for r in df.collect())
    rank = values.index(got)
    assert abs(rank - 5000) <= 10000 / 1000 + 1


def test_impute_median_fills_and_keeps_types(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, None, None), (4, 4.0, None),
                                (None, 3.0, None)], "i bigint, x double, e double")
    out = impute_median(df, ["i", "x", "e"], to_double=["i"]).collect()
    assert [r.i for r in out] == [1.0, 2.0, 3.0, 4.0, 2.5]
    assert [r.x for r in out] == [1.0, 2.0, 2.5, 4.0, 3.0]
    assert all(r.e is None for r in out)


def test_cap_iqr_keeps_nulls(spark):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,)
                                for v in [1, 2, 3, 4, 100, None]], "x double")
    out = [r.x for r in cap_iqr(df, ["x"]).collect()]
    q1, q3 = np.quantile([1, 2, 3, 4, 100], [0.25, 0.75])
    hi = q3 + 1.5 * (q3 - q1)
    assert out == [1.0, 2.0, 3.0, 4.0, hi, None]


def test_label_encode_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Unknown",), ("a",), (None,), ("B",), ("b",), ("a ",),
                                ("é",), ("z",), ("😀",)], "c string")
    found = {(r.v, r.code) for r in code_dictionary(df, "c", "v").collect()}
    assert found == {(v, i) for i, v in enumerate(["B", "Unknown", "a", "a ", "b", "z", "é", "😀"])}
    df = df.where(F.col("c").isNull() | ~F.col("c").isin("é", "z", "😀"))
    out = [r.c_encoded for r in label_encode(df, ["c"]).orderBy(F.monotonically_increasing_id()).collect()]
    codes = dict(zip(["B", "Unknown", "a", "a ", "b"], range(5)))
    want = [codes.get(v, -1) if v is not None else -1 for v in ["b", "Unknown", "a", None, "B", "b", "a "]]
    assert sorted(out) == sorted(want)
    pairs = {(r.c, r.c_encoded) for r in label_encode(df, ["c"]).collect()}
    assert pairs == {(k, v) for k, v in codes.items()} | {(None, -1)}


@pytest.mark.parametrize("broadcast_bytes", [encoding.BROADCAST_BYTES, 0])
def test_codes_do_not_depend_on_settings_or_size(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        names = [f"name{i:05d}" for i in range(20000)]
        df = spark.createDataFrame([(n, n[-1]) for n in names * 2] + [(None, "x")], "v string, few string")
        codes = {(r.v, r.few, r.v_encoded, r.few_encoded) for r in label_encode(df, ["v", "few"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.exchange.reuse")
    assert codes == {(n, n[-1], i, int(n[-1])) for i, n in enumerate(names)} | {(None, "x", -1, 10)}


def test_label_encode_without_values(spark):
    df = spark.createDataFrame([(None,)], "c string")
    assert [r.c_encoded for r in label_encode(df, ["c"]).collect()] == [-1]
    assert label_encode(df.limit(0), ["c"]).collect() == []


def test_drop_duplicates_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A"), (1, "a ")], "k int, t string")
    out = drop_duplicate_rows(df)
    assert out.count() == 4
    assert drop_duplicate_rows(out).count() == 4


def test_require_columns_names_every_missing(spark):
    df = spark.createDataFrame([(1, 2)], "age int, total int")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["age", "price", "total", "qty_ordered"])
    assert err.value.missing == ["price", "qty_ordered"]
    assert drop_columns(df, ["nope", "Phone No.", "age"]).columns == ["total"]


def test_left_enrich_null_and_multiple_matches(spark):
    left = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "id int, k string")
    right = spark.createDataFrame([("y", 10), ("y", 11), (None, 12)], "k string, v int")
    out = sorted((r.id, r.v) for r in left_enrich(left, right, "k", "k").collect())
    assert out == [(1, None), (2, None), (3, 10), (3, 11)]


def test_union_by_name_types_and_missing(spark):
    a = spark.createDataFrame([("1", "2020-01-01")], "x string, d string")
    b = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5), 7)], "d timestamp_ntz, y int")
    out = union_by_name([a, b], ["a", "b"]).collect()
    assert {(r.source, r.d, r.x, r.y) for r in out} == {("a", "2020-01-01", "1", None),
                                                         ("b", "2020-01-02 03:04:05", None, 7)}
    c = spark.createDataFrame([(1,)], "X int")
    with pytest.raises(ValueError):
        union_by_name([a, c])


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (9.0, None, 5.0), (None, 4.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    r = {(e.col_a, e.col_b): (e.r, e.n) for e in correlation_long(df, ["x", "y", "c"]).collect()}
    assert math.isclose(r[("x", "y")][0], 0.5) and r[("x", "y")][1] == 3
    assert r[("y", "x")] == r[("x", "y")]
    assert r[("x", "c")][0] is None and r[("c", "c")][0] is None
    assert r[("x", "x")][0] == 1.0


def test_split_and_sample_ignore_partitioning(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = {r.id for r in split_flag(df, 0.3, 42).where("is_test").collect()}
    b = {r.id for r in split_flag(df.repartition(13), 0.3, 42).where("is_test").collect()}
    assert a == b and abs(len(a) / 5000 - 0.3) < 0.02
    s1 = sorted(r.id for r in sample_rows(df, 100, 42).collect())
    s2 = sorted(r.id for r in sample_rows(df.repartition(3), 100, 42).collect())
    assert s1 == s2 and len(s1) == 100
    assert sample_rows(df.limit(10), 100, 42).count() == 10

"""Values at the edge of what parsers, samples and boosting must get right."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from kirana.functions.parsing import parse_price, parse_timestamp
from kirana.models.regression import assemble, boosting_estimator
from kirana.operators.sampling import sample_rows


def test_unreadable_dates_and_prices_are_null(spark):
    texts = ["2020-12-31 23:59:60", "2020-12-31\n", "1299.0\n", "1e999", "2020-12-31 24:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t"), parse_price("t")).collect()
    assert all(tuple(r) == (None, None) for r in rows)


def test_copies_are_drawn_separately(spark):
    rows = spark.range(1000).selectExpr("id % 10 as value", "'x' as kind")
    drawn = sample_rows(rows, 100)
    counts = Counter(r.value for r in drawn.collect())
    assert drawn.columns == ["value", "kind"] and sum(counts.values()) == 100
    assert len(counts) == 10 and max(counts.values()) < 30
    assert counts == Counter(r.value for r in sample_rows(rows.repartition(7), 100).collect())
    assert sample_rows(rows, 5000).count() == 1000


def test_each_boosted_tree_moves_a_tenth_of_the_residual(spark):
    rows = spark.createDataFrame([(float(i % 2), 100.0 * (i % 2)) for i in range(40)], "x double, y double")
    data = assemble(rows, ["x"])
    # Later trees fit twice the residual, so half the learning rate is the right weight.
    weights = boosting_estimator("y", trees=3, depth=1).fit(data).treeWeights
    assert weights[0] == 1.0 and all(abs(w - 0.05) < 1e-12 for w in weights[1:])


def test_sample_keeps_every_column_name(spark):
    df = spark.createDataFrame([(i, i) for i in range(20)], "col int, _n2 int")
    assert sample_rows(df, 5).columns == ["col", "_n2"]

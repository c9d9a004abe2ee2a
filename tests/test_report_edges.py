"""Reports on a few hand-made order lines: null keys, all-null totals, ties,
unknown and lower-case states, and undated lines."""

import pytest

from kirana.plans import reports
from kirana.plans.common import ORDER_LINES_SCHEMA, struct_type

COLS = [c for c, _ in ORDER_LINES_SCHEMA]


def _line(item, **values):
    row = dict.fromkeys(COLS)
    row.update(item_id=item, order_id=str(item), cust_id=values.pop("cust_id", item), **values)
    return tuple(row[c] for c in COLS)


# Made-up lines. Category 'a' has only null totals; 'b' and 'c' tie in 2021;
# one state code is lower case and one is not in the lookup.
LINES = [
    _line(1, category="a", total=None, year=2020, gender="F", state="CA", order_date="2020-01-05", age=17.0),
    _line(2, category=None, total=1.0, year=2020, gender="F", state="CA", order_date="2020-01-06", age=18.0),
    _line(3, category="b", total=5.0, year=2021, gender="M", state="CA", order_date="1/7/2021", age=25.0),
    _line(4, category="c", total=5.0, year=2021, gender="M", state="ca", order_date="Unknown", age=100.0),
    _line(5, category="b", total=2.0, year=None, gender=None, state="DC", order_date=" 2021-02-01", age=None),
    _line(6, category="a", total=None, year=2020, gender="F", state="CA", order_date="2020-01-05", age=64.9,
          cust_id=1),
    _line(7, category="c", total=0.5, year=2022, gender="M", state="NY", order_date="2021-02-30", age=-1.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(LINES, struct_type(ORDER_LINES_SCHEMA)).write.parquet(str(root / "order_lines.parquet"))
    spark.createDataFrame([("CA", 1.0, 2.0), ("NY", 3.0, 4.0)], "state string, lat double, lon double") \
        .write.parquet(str(root / "state_points.parquet"))
    return str(root)


def test_sales_by_category_zero_for_all_null(spark, folder):
    got = {(r.category, r.total_sales, r.rank) for r in reports.sales_by_category(spark, folder).collect()}
    assert got == {("b", 7.0, 1), ("c", 5.5, 2), ("a", 0.0, 3)}


def test_best_category_ties_to_smallest(spark, folder):
    got = {(r.year, r.category, r.total_sales) for r in reports.best_category_per_year(spark, folder).collect()}
    assert got == {(2020, "a", 0.0), (2021, "b", 5.0), (2022, "c", 0.5)}


def test_sales_by_age_group_lists_every_band(spark, folder):
    got = {r.age_group: r.total_sales for r in reports.sales_by_age_group(spark, folder).collect()}
    assert got == {"<18": 0.0, "18-25": 1.0, "26-35": 5.0, "36-50": 0.0, "51-65": 0.0, "65+": 0.0}


def test_state_summary_known_states_only(spark, folder):
    got = {r.state: (r.total_sales, r.buyers, r.top_category, r.top_category_code)
           for r in reports.state_summary(spark, folder).collect()}
    # CA lines come from customers 1, 2, 3 and 1 again; 'ca' and 'DC' are not in the lookup.
    assert got == {"CA": (6.0, 3, "a", 0), "NY": (0.5, 1, "c", 2)}


def test_monthly_series_skip_undated(spark, folder):
    got = {(r.year_month, r.lines) for r in reports.orders_over_time(spark, folder).collect()}
    assert got == {("2020-01", 3), ("2021-01", 1), ("2021-02", 1)}


def test_gender_share(spark, folder):
    got = {r.gender: (r.total_sales, r.share) for r in reports.sales_by_gender(spark, folder).collect()}
    assert set(got) == {"F", "M"}
    assert got["F"][0] == 1.0 and got["M"][0] == 10.5
    assert got["F"][1] == pytest.approx(1.0 / 11.5) and got["M"][1] == pytest.approx(10.5 / 11.5)


def test_require_columns_job(spark, folder):
    from kirana.operators.cleaning import MissingColumnsError
    from kirana.plans.cleaning import require_columns_job
    rows = [tuple(r) for r in require_columns_job(spark, folder).collect()]
    assert rows == [("age", 1, True), ("qty_ordered", 2, True), ("discount_amount", 3, True),
                    ("price", 4, True), ("total", 5, True), ("category_encoded", 6, False)]
    with pytest.raises(MissingColumnsError) as err:
        require_columns_job(spark, folder, strict=True, required=["age", "nope", "category_encoded"])
    assert err.value.missing == ["nope", "category_encoded"]

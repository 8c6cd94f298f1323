import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlake.functions import attributes as attr
from creditlake.functions import financials as fin
from creditlake.functions import loans as ln
from creditlake.functions.dates import month_range, parse_feed_date
from creditlake.functions.text import duration_to_months, extract_numeric_prefix, strip_numeric_suffix
from creditlake.operators.asof import latest_as_of
from creditlake.operators.imputation import impute_group_mean, impute_group_median_outside
from creditlake.operators.spine import month_spine
from creditlake.plans import draft


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_date_parsing(spark):
    got = _one(spark, ["2023-01-01", "1/5/2023", "2023-02-30", "n/a", "", None, "31/12/2023", "2023-1-5"], "s string",
               parse_feed_date(F.col("s")))
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 5), None, None, None, None, None, None]


def test_month_spine(spark):
    rows = month_spine(spark, dt.date(2023, 1, 15), dt.date(2023, 3, 1)).collect()
    assert [r[0] for r in rows] == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    assert month_spine(spark, dt.date(2023, 3, 15), dt.date(2023, 2, 1)).count() == 0
    assert month_range(dt.date(2023, 11, 3), dt.date(2024, 2, 1))[-1] == dt.date(2024, 2, 1)


def test_numeric_text(spark):
    assert _one(spark, ["52000.5_", "5__", "-10", "1d", " 12 ", None], "s string",
                strip_numeric_suffix(F.col("s"))) == [52000.5, None, -10.0, None, 12.0, None]
    assert _one(spark, ["52000.5_", "5__", "-10", "1_000", "", "1.2.3", None], "s string",
                extract_numeric_prefix(F.col("s"))) == [52000.5, 5.0, None, 1.0, None, None, None]


def test_duration_to_months(spark):
    values = ["10 Years and 9 Months", "3 Years", "7 Months", "1 Year and 3 Months", "2 Years 3 Months", None, "NA"]
    assert _one(spark, values, "s string", duration_to_months(F.col("s"))) == [129, 36, 7, 3, None, 0, 0]


def test_attribute_formulas(spark):
    assert _one(spark, ["000-12-3456", "junk", None, "000-12-34567"], "s string",
                attr.ssn_valid(F.col("s"))) == [1, 0, 0, 0]
    assert _one(spark, [24.0, 25.0, 64.0, 65.0], "a double", attr.age_bucket(F.col("a"))) == [
        "18-24", "25-34", "55-64", "65+"]
    assert _one(spark, ["Lawyer", "Teacher", "Mechanic", "lawyer", None], "o string",
                attr.occupation_risk_score(F.col("o"))) == [1, 2, 3, 2, 2]


def test_financial_formulas(spark):
    df = spark.createDataFrame([(1000.0, 12000.0), (1000.0, 0.0), (1000.0, None), (None, 12000.0)], "d double, i double")
    assert [r[0] for r in df.select(fin.debt_to_income(F.col("d"), F.col("i"))).collect()] == [1.0, 0.0, 0.0, None]
    assert _one(spark, ["Good", "Bad", "Unknown", None], "s string", fin.credit_mix_score(F.col("s"))) == [2, 0, 1, 1]
    assert _one(spark, ["Auto Loan, Auto Loan, and Payday Loan", "None"], "s string",
                fin.loan_type_count(F.col("s"))) == [3, 0]
    assert _one(spark, ["High_spent_Small_value_payments", "Low_spent_x", "?%!8#@", None], "s string",
                fin.payment_behaviour_score(F.col("s"))) == [3, 1, 0, 0]


def test_loan_health(spark):
    df = spark.createDataFrame([(10.0, 30, 0.0), (10.0, 31, 0.0), (0.0, 0, 1.0)], "o double, d int, r double")
    score = ln.loan_health_score(F.col("o"), F.col("d"), F.col("r"))
    rows = df.select(score.alias("s"), ln.risk_level(score).alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [(2, "High"), (0, "High"), (10, "Low")]


def test_schedule_dpd(spark):
    df = spark.createDataFrame([(dt.date(2023, 4, 1), dt.date(2023, 1, 1), 3, 10.0)], "s date, l date, i int, o double")
    assert df.select(ln.schedule_days_past_due(F.col("s"), F.col("l"), F.col("i"), F.col("o"))).first()[0] == 30


def test_group_mean_imputation(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None), ("a", 3.0, None), ("a", None, float("nan")), ("b", float("nan"), None)],
        "m string, x double, y double",
    )
    out = sorted(map(tuple, impute_group_mean(df, ["x", "y"], "m").collect()), key=str)
    assert out == sorted([("a", 1.0, 0.0), ("a", 3.0, 0.0), ("a", 2.0, 0.0), ("b", 0.0, 0.0)], key=str)


def test_median_imputation(spark):
    df = spark.createDataFrame([("p", v) for v in [-500, 20, 30, 40, 8000, None]] + [("q", None)], "p string, a int")
    out = impute_group_median_outside(df, "a", "p", 18, 100, 30.0)
    assert sorted(r.a for r in out.where("p = 'p'").collect()) == sorted([30.0, 20.0, 30.0, 40.0, 30.0, 30.0])
    assert out.where("p = 'q'").first().a == 30.0


def test_latest_as_of(spark):
    df = spark.createDataFrame(
        [("c", dt.date(2023, 1, 1), "jan"), ("c", dt.date(2023, 3, 1), "mar"), ("c", dt.date(2023, 6, 1), "jun"),
         ("d", dt.date(2023, 5, 20), "late")],
        "k string, snapshot_date date, v string",
    )
    months = month_range(dt.date(2023, 1, 1), dt.date(2023, 7, 1))
    out = {(r.k, r.processing_date): (r.v, r.snapshot_date) for r in latest_as_of(df, ["k"], "snapshot_date", months).collect()}
    assert out[("c", dt.date(2023, 4, 1))] == ("mar", dt.date(2023, 3, 1))
    assert out[("c", dt.date(2023, 6, 1))] == ("jun", dt.date(2023, 6, 1))
    assert ("d", dt.date(2023, 5, 1)) not in out and out[("d", dt.date(2023, 6, 1))][0] == "late"
    assert len([k for k in out if k[0] == "c"]) == 7


def test_previous_month_window(spark):
    df = spark.createDataFrame(
        [("x", "2023-12-01"), ("x", "2023-12-31"), ("x", "2024-01-01"), ("x", "11/30/2023")], "customer_id string, snapshot_date string"
    )
    out = draft.with_run_date(df, [dt.date(2024, 1, 1)])
    assert sorted(r.snapshot_date for r in out.collect()) == [dt.date(2023, 12, 1), dt.date(2023, 12, 31)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi(spark, sf0001, ansi):
    from creditlake import queries
    from tests.oracle import rows_of

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        a = rows_of(queries._silver_financials(spark, sf0001))
        b = rows_of(queries._silver_loans(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    c = rows_of(queries._silver_financials(spark, sf0001))
    d = rows_of(queries._silver_loans(spark, sf0001))
    assert a == c and b == d


def test_exact_truncated_mean(spark):
    from creditlake.functions.clickstream import exact_sum_parts, truncated_mean_of

    rows = [("a", 284.9), ("a", 285.1), ("b", -3.7), ("c", 1.5), ("c", 2.5), ("d", None),
            ("e", 9.0e15), ("e", 9.0e15), ("f", 0.1), ("f", 0.2), ("f", 0.3), ("g", 1.9999999), ("g", 1.9999999),
            ("h", float("nan")), ("h", 7.5), ("i", 1e30), ("i", 1.0), ("j", float("nan")), ("k", -1.99999999999)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = df.groupBy("k").agg(*exact_sum_parts(F.col("v"), "p")).select(
        "k", truncated_mean_of(F.col("p_total"), F.col("p_fit"), F.col("p_n")).alias("m")
    )
    got = {r.k: r.m for r in out.collect()}
    assert got == {"a": 285, "b": -3, "c": 2, "d": None, "e": None, "f": 0, "g": 1, "h": 7, "i": None, "j": None, "k": -1}

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlake import duckdb_sql, queries
from creditlake.plans import portfolio
from tests.oracle import assert_matches_sql

JAN, FEB, MAR = (dt.date(2023, m, 1) for m in (1, 2, 3))


@pytest.mark.parametrize("name", ["loan_balance_breaks", "portfolio_risk_report"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, name, folder):
    landing = request.getfixturevalue(folder)
    assert_matches_sql(getattr(queries, name)(spark, landing), landing, getattr(duckdb_sql, name.upper()))


def test_balances_follow_from_the_month_before(spark):
    rows = [("a", "c", JAN, 5000.0, 0.0), ("a", "c", FEB, 4500.0, 250.0), ("a", "c", FEB, 4500.0, 250.0), ("a", "c", FEB, 4750.05, 250.0),
            ("a", "d", MAR, 1.0, 0.0), ("b", "c", JAN, None, 0.0), ("b", "c", FEB, 9.0, 0.0), ("b", "c", MAR, float("nan"), 0.0)]
    found = portfolio.balance_breaks(spark.createDataFrame(rows, "loan_id string, Customer_ID string, snapshot_date date, balance double, paid_amt double"))
    assert [tuple(r) for r in found.collect()] == [("a", "c", FEB, 5000.0, 250.0, 4500.0, -250.0)]


def test_profile_periods_leave_no_gap(spark, sf001):
    history = queries.customer_profile_history(spark, sf001).cache()
    next_start = F.expr("lead(valid_from) over (partition by Customer_ID order by valid_from)")
    assert history.withColumn("next", next_start).where("not (valid_to <=> date_sub(next, 1))").isEmpty()
    month = F.lit(dt.date(2024, 3, 1))
    current = history.where((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month)))
    as_of = queries.bronze_financials_asof(spark, sf001, [dt.date(2024, 3, 1)])
    assert current.where("financials_date is not null").count() == as_of.count()
    same = current.join(as_of, "Customer_ID").where(current.Interest_Rate.eqNullSafe(as_of.Interest_Rate) & current.Type_of_Loan.eqNullSafe(as_of.Type_of_Loan))
    assert same.count() >= 0.99 * as_of.count()


def test_profile_keeps_the_newest_of_both_histories(spark):
    people = spark.createDataFrame([("c", "A", 30, "s", "x", "2023-01-01"), ("c", "A", 30, "s", "x", "1/1/2023"), ("c", "B", 31, "s", "y", "2023-03-01"),
                                    ("c", "Z", 1, "s", "z", "n/a")], "Customer_ID string, Name string, Age int, SSN string, Occupation string, snapshot_date string")
    money = spark.createDataFrame([("c", "10", "2023-02-01"), ("d", "5", "2023-02-01")], "Customer_ID string, Annual_Income string, snapshot_date string")
    found = portfolio.profile_history(people, money).select("Customer_ID", "valid_from", "valid_to", "attributes_date", "Name", "financials_date", "Annual_Income")
    assert sorted(map(tuple, found.collect())) == [
        ("c", JAN, dt.date(2023, 1, 31), JAN, "A", None, None), ("c", FEB, dt.date(2023, 2, 28), JAN, "A", FEB, "10"),
        ("c", MAR, None, MAR, "B", FEB, "10"), ("d", FEB, None, None, None, FEB, "5")]

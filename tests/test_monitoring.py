import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from creditlake import duckdb_sql, queries, schemas
from creditlake.ml import backtest, scoring
from creditlake.plans import enhanced, monitoring
from tests.oracle import assert_matches_sql

JAN, FEB, MAR, APR = (dt.date(2023, m, 1) for m in range(1, 5))


@pytest.mark.parametrize("name", ["restatement_report", "delinquency_roll_rates", "feature_drift_by_month"])
def test_reports_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(queries, name)(spark, sf001), sf001, getattr(duckdb_sql, name.upper()))


def test_loan_history_matches_sql(spark, sf001):
    found = queries.silver_loan_enhanced(spark, sf001)
    shown = ["loan_id", "Customer_ID", "installment_num", "snapshot_date", "mob", "installments_missed", "first_missed_date", "dpd",
             "processing_date", "installment_completion_pct", "payment_completion_pct", "monthly_installment", "debt_burden_pct",
             "remaining_installments", "paid_to_due_ratio", "loan_health_score"]
    assert_matches_sql(found.select(*shown), sf001, duckdb_sql.SILVER_LOAN_ENHANCED)


def test_every_month_shows_the_loans_known_by_then(spark):
    """Rows made up for the test: two loans, one restated, and a date that can't be read."""
    row = lambda loan, number, overdue, day: (loan, "c", "2022-12-01", 10, number, 1000.0, 100.0, 100.0 - overdue, overdue, 900.0, day)
    raw = spark.createDataFrame(
        [row("a", 0, 0.0, "2022-12-15"), row("a", 1, 50.0, "1/1/2023"), row("b", 2, 0.0, "2023-02-01"), row("b", 2, 0.0, "2023-02-01"),
         row("b", 3, 0.0, "n/a"), row("b", 4, 0.0, "2023-04-01")], schemas.RAW_LOANS)
    found = enhanced.cumulative_loans_enhanced(raw, [FEB, JAN, MAR])
    seen = {m: sorted((r.loan_id, r.installment_num) for r in found.where(F.col("processing_date") == m).collect()) for m in (JAN, FEB, MAR)}
    assert seen[JAN] == [("a", 0), ("a", 1)]
    assert seen[FEB] == seen[MAR] == [("a", 0), ("a", 1), ("b", 2), ("b", 2)]
    first = found.where("loan_id = 'a' and installment_num = 1 and processing_date = '2023-03-01'").first()
    assert (first.dpd, first.schedule_dpd, first.months_diff, first.calendar_mob) == (31, 31, 1.0, 1)
    assert (first.remaining_installments, first.paid_to_due_ratio, first.loan_health_score, first.risk_level) == (9, 0.5, 2, "High")


def test_restatements_name_the_changed_columns(spark):
    nan = float("nan")
    fe = lambda day, *first: ("c", day, *first, *[0.0] * (20 - len(first)))
    clicks = spark.createDataFrame(
        [fe("2023-01-01", 1.0, nan), fe("1/1/2023", 1.0, nan), fe("2023-02-01", 1.0, None), fe("2023-02-01", 1.0, nan),
         fe("2023-02-01", 2.0, None), fe("2023-02-01", 2.0, None), fe("?", 1.0), fe("?", 2.0)], schemas.RAW_CLICKSTREAM)
    found = monitoring.restatements({"clicks": clicks}, {"clicks": "Customer_ID"}).collect()
    assert [tuple(r) for r in found] == [("clicks", "c", FEB, 3, ["fe_1", "fe_2"])]


def test_roll_rates_bridge_no_gap(spark):
    rows = [("a", JAN, 0), ("a", FEB, 1), ("a", FEB, 2), ("b", JAN, 0), ("b", FEB, 0), ("b", APR, 3), ("c", FEB, 0), ("c", MAR, 1)]
    found = monitoring.roll_rates(spark.createDataFrame(rows, "loan_id string, snapshot_date date, installments_missed int")).collect()
    assert sorted(map(tuple, found)) == [(FEB, 0, 0, 1, 0.5), (FEB, 0, 2, 1, 0.5), (MAR, 0, 1, 1, 1.0)]


def test_drift_of_made_up_features(spark):
    """The baseline has 1 to 10 once each; later all are 10, or missing."""
    rows = [(f"2023-01-{k:02}", float(k), 1.0) for k in range(1, 11)] + [("2023-02-01", 10.0, None)] * 4
    counts = monitoring.value_counts(spark.createDataFrame(rows, "snapshot_date string, a double, b double"), ["a", "b"])
    found = {r.feature: r for r in monitoring.feature_drift(counts, (JAN, dt.date(2023, 1, 31)), [FEB, MAR]).collect()}
    moved = lambda e, a: (a - e) * math.log(a / e)
    assert math.isclose(found["a"].psi, moved(0.1, 1) + 9 * moved(0.1, 0.0001))
    assert math.isclose(found["b"].psi, moved(0.0001, 1) + moved(1, 0.0001))
    assert found["a"].rows == 4 and len(found) == 2


def test_leakage_scan_finds_the_outcome_itself(spark, sf001):
    found = {r.feature: r for r in queries.feature_leakage_scan(spark, sf001).collect()}
    assert len(found) == 61 and found["dpd"].auc == 1 and found["mob"].auc == 0.5
    assert all(0 <= r.separation <= 1 for r in found.values())
    rows = queries._silver_loans(spark, sf001).where("mob = 6").selectExpr("int(coalesce(dpd, 0) >= 30) as y", "paid_amt").collect()
    bad, good = ([r.paid_amt for r in rows if r.y == y] for y in (1, 0))
    if found["paid_amt"].n == len(rows):
        won = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
        assert math.isclose(found["paid_amt"].auc, won / len(bad) / len(good))


def test_cutoff_bands_keep_equal_scores_together(spark):
    scores = [0.1] * 3 + [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.7]
    scored = spark.createDataFrame([(s, int(s > 0.55)) for s in scores], "model_predictions double, label int")
    found = scoring.cutoff_table(scored).orderBy("band").collect()
    assert [(r.band, r.loans, r.defaults) for r in found] == [(1, 3, 0), (4, 1, 0), (5, 1, 0), (6, 1, 0), (7, 1, 0), (8, 1, 1), (9, 2, 2)]
    assert found[-1].approved_share == 1 and found[-1].approved_bad_rate == 0.3
    assert (found[0].approved_share, found[0].min_score, found[0].max_score) == (0.3, 0.1, 0.1)


def test_leakage_scan_writes_rows_where_they_are(spark, sf001, monkeypatch):
    write, in_place = queries.Store.write, {}

    def noted(self, df, layer, table, *args, **options):
        in_place[table] = options.get("in_place", False)
        return write(self, df, layer, table, *args, **options)

    monkeypatch.setattr(queries.Store, "write", noted)
    queries.feature_leakage_scan(spark, sf001, [JAN, FEB])
    assert in_place == {"attributes": True, "financials": True}


def test_backtest_rounds_statistics_once_for_each_date(spark):
    features = (F.col("id").cast("double").alias(c) for c in backtest.FEATURES)
    rows = spark.range(3).select(F.lit(0).alias("model"), F.lit(0).alias("fold"), F.lit(1).alias("label"), *features)
    plan = backtest._scaled(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "format_string" in plan
    assert "format_string" not in plan.splitlines()[0]


@pytest.mark.parametrize("report", [scoring.auc_by_month, lambda made, labels: scoring.cutoff_table(scoring.with_outcomes(made, labels))])
def test_score_reports_join_outcomes_once(spark, report):
    """Four predictions made up for the test; each is worked out only once."""
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def predicted(number):
        worked_out.add(1)
        return number / 10.0

    customers = spark.range(4).select(F.col("id").cast("string").alias("Customer_ID"), F.lit(JAN).alias("snapshot_date"), "id")
    labels = customers.select("Customer_ID", "snapshot_date", (F.col("id") % 2).cast("int").alias("label"))
    assert report(customers.withColumn("model_predictions", predicted("id")).drop("id"), labels).count() > 0
    assert worked_out.value == 4

import datetime as dt

from creditlake import queries, duckdb_sql
from tests.oracle import assert_matches_sql


def test_silver_loan_matches_sql(spark, sf001):
    assert_matches_sql(queries.silver_loan(spark, sf001), sf001, duckdb_sql.SILVER_LOAN)


def test_label_store_matches_sql(spark, sf001):
    assert_matches_sql(queries.gold_label_store(spark, sf001), sf001, duckdb_sql.GOLD_LABEL_STORE)


def test_month_spine_matches_sql(spark, sf001):
    assert_matches_sql(queries.month_spine(spark, sf001), sf001, duckdb_sql.MONTH_SPINE)


def test_bronze_loans_match_sql(spark, sf001):
    assert_matches_sql(queries.bronze_loan_backfill(spark, sf001), sf001, duckdb_sql.BRONZE_LOAN_BACKFILL)
    assert_matches_sql(queries.bronze_loan_snapshot(spark, sf001), sf001, duckdb_sql.BRONZE_LOAN_SNAPSHOT)


def test_loan_marts_match_sql(spark, sf001):
    assert_matches_sql(queries.bad_rate_by_mob(spark, sf001), sf001, duckdb_sql.BAD_RATE_BY_MOB)
    assert_matches_sql(queries.matured_loan_outcomes(spark, sf001), sf001, duckdb_sql.MATURED_LOAN_OUTCOMES)
    assert_matches_sql(queries.distinct_mobs(spark, sf001), sf001, duckdb_sql.DISTINCT_MOBS)
    assert_matches_sql(queries.vintage_bad_rate(spark, sf001), sf001, duckdb_sql.VINTAGE_BAD_RATE)

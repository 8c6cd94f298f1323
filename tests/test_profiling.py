import pytest

from creditlake import queries, duckdb_sql
from tests.oracle import assert_matches_sql

CASES = [
    ("table_profile", "TABLE_PROFILE"),
    ("records_per_snapshot", "RECORDS_PER_SNAPSHOT"),
    ("boxplot_outliers", "BOXPLOT_OUTLIERS"),
    ("sample_preview", "SAMPLE_PREVIEW"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_profile_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, sf001), sf001, getattr(duckdb_sql, sql))


@pytest.mark.parametrize("name,sql", [("null_counts", "NULL_COUNTS"), ("numeric_histogram", "NUMERIC_HISTOGRAM"),
                                      ("top_value_counts", "TOP_VALUE_COUNTS")])
def test_column_profiles_match_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, sf001), sf001, getattr(duckdb_sql, sql))


def test_histogram_counts_every_value(spark, sf001):
    hist = queries.numeric_histogram(spark, sf001)
    nulls = queries.null_counts(spark, sf001)
    prof = queries.table_profile(spark, sf001)
    got = {(r.table_name, r.column_name): r.total for r in hist.groupBy("table_name", "column_name").agg({"n": "sum"}).withColumnRenamed("sum(n)", "total").collect()}
    rows = {r.table_name: r.rows for r in prof.select("table_name", "rows").distinct().collect()}
    missing = {(r.table_name, r.column_name): r.missing for r in nulls.collect()}
    for (t, c), total in got.items():
        assert total == rows[t] - missing[(t, c)]
    assert hist.groupBy("table_name", "column_name").count().where("count != 30").count() == 0

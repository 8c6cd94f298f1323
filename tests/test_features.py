from creditlake import queries, duckdb_sql
from tests.oracle import assert_matches_sql


def test_bronze_clickstream_matches_sql(spark, sf001):
    assert_matches_sql(
        queries.bronze_clickstream_backfill(spark, sf001), sf001, duckdb_sql.BRONZE_CLICKSTREAM_BACKFILL
    )


def test_bronze_attributes_match_sql(spark, sf001):
    assert_matches_sql(queries.bronze_attributes_asof(spark, sf001), sf001, duckdb_sql.BRONZE_ATTRIBUTES_ASOF)


def test_bronze_financials_match_sql(spark, sf001):
    assert_matches_sql(queries.bronze_financials_asof(spark, sf001), sf001, duckdb_sql.BRONZE_FINANCIALS_ASOF)


def test_silver_clickstream_matches_sql(spark, sf001):
    assert_matches_sql(queries.silver_clickstream(spark, sf001), sf001, duckdb_sql.SILVER_CLICKSTREAM)


def test_silver_attributes_match_sql(spark, sf001):
    assert_matches_sql(queries.silver_attributes(spark, sf001), sf001, duckdb_sql.SILVER_ATTRIBUTES)


def test_silver_financials_match_sql(spark, sf001):
    assert_matches_sql(queries.silver_financials(spark, sf001), sf001, duckdb_sql.SILVER_FINANCIALS)


def test_feed_cast_audit_matches_sql(spark, sf001):
    assert_matches_sql(queries.feed_cast_audit(spark, sf001), sf001, duckdb_sql.FEED_CAST_AUDIT)


def test_feature_store_matches_sql(spark, sf001):
    df = queries.gold_feature_store(spark, sf001)
    assert len(df.columns) == 71
    assert_matches_sql(df, sf001, duckdb_sql.GOLD_FEATURE_STORE)


def test_store_validation_matches_sql(spark, sf001):
    assert_matches_sql(queries.datamart_backfill(spark, sf001), sf001, duckdb_sql.STORE_VALIDATION)

import pytest

from creditlake import queries, duckdb_sql
from tests.oracle import assert_matches_sql

CASES = [
    ("calendar_mob", "CALENDAR_MOB"),
    ("schedule_dpd", "SCHEDULE_DPD"),
    ("loan_progress", "LOAN_PROGRESS"),
    ("payment_discipline", "PAYMENT_DISCIPLINE"),
    ("loan_health", "LOAN_HEALTH"),
    ("clickstream_row_stats", "CLICKSTREAM_ROW_STATS"),
    ("engagement_indicators", "ENGAGEMENT_INDICATORS"),
    ("silver_clickstream_enhanced", "SILVER_CLICKSTREAM_ENHANCED"),
    ("occupation_life_stage_flags", "OCCUPATION_LIFE_STAGE_FLAGS"),
    ("silver_attributes_enhanced", "SILVER_ATTRIBUTES_ENHANCED"),
    ("extract_numeric_prefix", "EXTRACT_NUMERIC_PREFIX"),
    ("financial_flags_enhanced", "FINANCIAL_FLAGS_ENHANCED"),
    ("loan_type_multi_hot", "LOAN_TYPE_MULTI_HOT"),
    ("proxy_loan_columns", "PROXY_LOAN_COLUMNS"),
    ("financial_health_scores", "FINANCIAL_HEALTH_SCORES"),
    ("latest_state_unbounded", "LATEST_STATE_UNBOUNDED"),
    ("fill_by_type", "FILL_BY_TYPE"),
    ("comprehensive_risk_score", "COMPREHENSIVE_RISK_SCORE"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_enhanced_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, sf001), sf001, getattr(duckdb_sql, sql))


def test_enhanced_store_has_one_schema(spark, sf001):
    df = queries.gold_feature_store_enhanced(spark, sf001)
    names = [c.lower() for c in df.columns]
    assert len(names) == len(set(names))
    assert df.where("mob != 6").count() == 0
    nullable = [c for c, t in df.dtypes if c not in ("Customer_ID", "loan_id", "snapshot_date") and t in ("int", "double", "string")]
    row = df.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in nullable]).first()
    assert all(v == 0 for v in row)

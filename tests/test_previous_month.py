import pytest

from creditlake import queries, duckdb_sql
from tests.oracle import assert_matches_sql

CASES = [
    ("previous_month_filter", "PREVIOUS_MONTH_FILTER"),
    ("monthly_activity_rollup", "MONTHLY_ACTIVITY_ROLLUP"),
    ("draft_profile_snapshot", "DRAFT_PROFILE_SNAPSHOT"),
    ("draft_balance_snapshot", "DRAFT_BALANCE_SNAPSHOT"),
    ("net_worth_savings", "NET_WORTH_SAVINGS"),
    ("draft_silver_loan", "DRAFT_SILVER_LOAN"),
    ("draft_label_store", "DRAFT_LABEL_STORE"),
    ("draft_feature_store", "DRAFT_FEATURE_STORE"),
    ("draft_monthly_backfill", "DRAFT_FEATURE_STORE"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_previous_month_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, sf001), sf001, getattr(duckdb_sql, sql))


def test_backfill_writes_label_store(spark, sf001):
    from creditlake import schemas
    from creditlake.sources.store import Store, job_root
    from tests.oracle import assert_matches_sql

    queries.draft_monthly_backfill(spark, sf001)
    store = Store(spark, job_root(spark, "previous_month", sf001))
    label_schema = schemas.struct(
        [("loan_id", schemas.S), ("customer_id", schemas.S), ("label", schemas.I), ("label_def", schemas.S),
         ("snapshot_date", schemas.DT)]
    )
    stored = store.read("gold", "label_store", label_schema, "snapshot_date", list(queries.ROLLUP_DATES))
    assert_matches_sql(stored, sf001, duckdb_sql.DRAFT_LABEL_STORE)

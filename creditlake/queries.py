"""Named queries: each takes a Spark session and a landing directory of raw
feeds and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that build
tables write them under the session's shared folder
(``spark.checkpoint.dir``), one folder per job and landing directory, and
return the rows they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import config, schemas
from creditlake.functions.dates import month_range, parse_feed_date
from creditlake.ml import backtest, forecast
from creditlake.ml import scoring
from creditlake.ml import splits as ml_splits
from creditlake.ml import training
from creditlake.operators.spine import month_spine as spine
from creditlake.plans import bronze, draft, enhanced, jobs, marts, monitoring, portfolio, profiling, silver, validation
from creditlake.sources.feeds import Feeds
from creditlake.sources.store import Store, job_root
from creditlake.streaming import jobs as streams

BACKFILL_MONTHS = month_range(config.BACKFILL_START, config.BACKFILL_END)


def _store(spark: SparkSession, job: str, landing_dir: str) -> Store:
    return Store(spark, job_root(spark, job, landing_dir))


def _bronze_loans(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    return bronze.bronze_loans(Feeds(spark, landing_dir).loan_daily, months)


def _silver_loans(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    return silver.silver_loans(_bronze_loans(spark, landing_dir, months))


# ---------------------------------------------------------------- sources


def month_spine(
    spark: SparkSession, landing_dir: str, start: dt.date = config.BACKFILL_START, end: dt.date = config.BACKFILL_END
) -> DataFrame:
    """Run months from ``start`` through ``end`` with each month's loan feed row count."""
    months = spine(spark, start, end)
    parsed = parse_feed_date(F.col("snapshot_date"))
    counts = (
        Feeds(spark, landing_dir)
        .loan_daily.select(F.trunc(parsed, "MM").alias("snapshot_date"))
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("loan_rows"))
    )
    return (
        months.join(F.broadcast(counts), "snapshot_date", "left")
        .select("snapshot_date", F.coalesce(F.col("loan_rows"), F.lit(0)).cast("long").alias("loan_rows"))
        .orderBy("snapshot_date")
    )


def bronze_loan_snapshot(spark: SparkSession, landing_dir: str, run_date: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """One month of the loan feed landed as that month's bronze partition."""
    store = _store(spark, "loan_bronze", landing_dir)
    return jobs.write_bronze_loans(store, Feeds(spark, landing_dir), [run_date])


def bronze_loan_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "loan_bronze", landing_dir)
    return jobs.write_bronze_loans(store, Feeds(spark, landing_dir), list(months))


def bronze_clickstream_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "clickstream_bronze", landing_dir)
    df = bronze.bronze_clickstream(Feeds(spark, landing_dir).clickstream_monthly, list(months))
    return store.write(df, "bronze", "clickstream", "snapshot_date", list(months), in_place=True)


def bronze_attributes_asof(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "attributes_bronze", landing_dir)
    df = bronze.bronze_latest_state(Feeds(spark, landing_dir).attribute_history, list(months))
    return store.write(df, "bronze", "attributes", "processing_date", list(months), in_place=True)


def bronze_financials_asof(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "financials_bronze", landing_dir)
    df = bronze.bronze_latest_state(Feeds(spark, landing_dir).financial_history, list(months))
    return store.write(df, "bronze", "financials", "processing_date", list(months), in_place=True)


def feed_cast_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing and unconvertible values per typed column of the four main feeds, written as a table."""
    feeds = Feeds(spark, landing_dir)
    report = validation.cast_audit({name: feeds.stored(name) for name in schemas.MAIN_FEEDS})
    path = job_root(spark, "feed_cast_audit", landing_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- silver and gold


def silver_loan(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "label_store", landing_dir)
    b = jobs.write_bronze_loans(store, Feeds(spark, landing_dir), list(months))
    return jobs.write_silver_loans(store, b, list(months))


def silver_clickstream(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "feature_store", landing_dir)
    b = bronze_clickstream_backfill(spark, landing_dir, months)
    return store.write(silver.silver_clickstream(b), "silver", "clickstream", "snapshot_date", list(months), in_place=True)


def silver_attributes(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "feature_store", landing_dir)
    b = bronze_attributes_asof(spark, landing_dir, months)
    return store.write(silver.silver_attributes(b), "silver", "attributes", "processing_date", list(months), in_place=True)


def silver_financials(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "feature_store", landing_dir)
    b = bronze_financials_asof(spark, landing_dir, months)
    return store.write(silver.silver_financials(b), "silver", "financials", "processing_date", list(months), in_place=True)


def gold_label_store(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    return label_store_backfill(spark, landing_dir, months)


def label_store_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """Raw loans to bronze, silver and the gold label store for the run months."""
    return jobs.label_store_job(spark, landing_dir, _store(spark, "label_store", landing_dir), list(months))


def gold_feature_store(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """The 71-column monthly feature store for the run months."""
    return jobs.feature_store_job(spark, landing_dir, _store(spark, "feature_store", landing_dir), list(months))


def feature_store_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """The feature half of the monthly backfill: the four feeds through bronze and
    silver into the gold feature store, for the run months."""
    return jobs.feature_store_job(spark, landing_dir, _store(spark, "feature_store", landing_dir), list(months))


def datamart_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """Every bronze, silver and gold table for the run months, then the store validation row."""
    return jobs.datamart_job(spark, landing_dir, _store(spark, "datamart", landing_dir), list(months))


def store_validation(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    return datamart_backfill(spark, landing_dir, months)


# ---------------------------------------------------------------- loan marts


def bad_rate_by_mob(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.bad_rate_by_mob(_silver_loans(spark, landing_dir))


def matured_loan_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.matured_loan_outcomes(_silver_loans(spark, landing_dir))


def distinct_mobs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.distinct_mobs(_silver_loans(spark, landing_dir))


def vintage_bad_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.vintage_bad_rate(_silver_loans(spark, landing_dir))


# ---------------------------------------------------------------- enhanced loans


def calendar_mob(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar months on book beside the delivered instalment number."""
    df = enhanced.with_calendar_mob(_bronze_loans(spark, landing_dir))
    return df.select(
        "loan_id", "Customer_ID", "snapshot_date", "loan_start_date", "installment_num", "months_diff",
        F.col("calendar_mob").alias("mob"),
    )


def schedule_dpd(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days past the scheduled due date of a 30-day instalment cycle."""
    df = enhanced.with_schedule_dpd(_bronze_loans(spark, landing_dir), "dpd")
    return df.select("loan_id", "Customer_ID", "snapshot_date", "installment_num", "overdue_amt", "dpd")


def loan_progress(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_loan_progress(_silver_loans(spark, landing_dir))
    return df.select(
        "loan_id", "Customer_ID", "snapshot_date", "installment_completion_pct", "payment_completion_pct",
        "monthly_installment", "debt_burden_pct", "remaining_installments",
    )


def payment_discipline(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_payment_discipline(_silver_loans(spark, landing_dir))
    return df.select(
        "loan_id", "Customer_ID", "snapshot_date", "has_missed_payment", "has_overdue_amt", "paid_to_due_ratio"
    )


def loan_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_loan_health(enhanced.with_payment_discipline(_silver_loans(spark, landing_dir)))
    return df.select("loan_id", "Customer_ID", "snapshot_date", "loan_health_score", "risk_level")


def silver_loan_enhanced(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """For each run month, the enhanced silver loans known by then, written partitioned by run month."""
    loans = enhanced.cumulative_loans_enhanced(Feeds(spark, landing_dir).loan_daily, list(months))
    store = _store(spark, "enhanced_datamart", landing_dir)
    return store.write(loans, "silver", "loan_history_enhanced", "processing_date", list(months))


def _monthly_loans_enhanced(spark: SparkSession, landing_dir: str, months: list) -> DataFrame:
    """The enhanced silver loans with each row in its own month only."""
    store = _store(spark, "enhanced_datamart", landing_dir)
    b = jobs.write_bronze_loans(store, Feeds(spark, landing_dir), list(months))
    return store.write(enhanced.silver_loans_enhanced(b), "silver", "loan_daily_enhanced", "snapshot_date", list(months), in_place=True)


# ---------------------------------------------------------------- enhanced clickstream


def _silver_clickstream(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    b = bronze.bronze_clickstream(Feeds(spark, landing_dir).clickstream_monthly, list(months))
    return silver.silver_clickstream(b)


def clickstream_row_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_row_stats(_silver_clickstream(spark, landing_dir))
    return df.select(
        "Customer_ID", "snapshot_date", "fe_std", "fe_min", "fe_max", "fe_range", "fe_3_4_interaction",
        "fe_sum_positive", "fe_sum_negative", "fe_count_positive", "fe_count_negative",
    )


def engagement_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_engagement(enhanced.with_row_stats(_silver_clickstream(spark, landing_dir)))
    return df.select("Customer_ID", "snapshot_date", "high_engagement", "engagement_variability")


def silver_clickstream_enhanced(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "enhanced_datamart", landing_dir)
    b = store.write(
        bronze.bronze_clickstream(Feeds(spark, landing_dir).clickstream_monthly, list(months)),
        "bronze", "clickstream", "snapshot_date", list(months), in_place=True,
    )
    return store.write(
        enhanced.silver_clickstream_enhanced(b), "silver", "clickstream_enhanced", "snapshot_date", list(months), in_place=True
    )


# ---------------------------------------------------------------- enhanced attributes and financials


def _silver_attributes(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    b = bronze.bronze_latest_state(Feeds(spark, landing_dir).attribute_history, list(months))
    return silver.silver_attributes(b)


def _silver_financials(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    b = bronze.bronze_latest_state(Feeds(spark, landing_dir).financial_history, list(months))
    return silver.silver_financials(b)


OCCUPATION_FLAG_COLUMNS = [
    "is_young_adult", "is_middle_aged", "is_senior", "is_Lawyer", "is_Mechanic", "is_Media_Manager", "is_Doctor",
    "is_Engineer", "is_Teacher", "is_Manager", "occupation_risk_score",
]


def occupation_life_stage_flags(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_life_stage_and_occupation(_silver_attributes(spark, landing_dir))
    return df.select("Customer_ID", "processing_date", *OCCUPATION_FLAG_COLUMNS)


def silver_attributes_enhanced(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "enhanced_datamart", landing_dir)
    b = store.write(
        bronze.bronze_latest_state(Feeds(spark, landing_dir).attribute_history, list(months)),
        "bronze", "attributes", "processing_date", list(months), in_place=True,
    )
    return store.write(
        enhanced.silver_attributes_enhanced(b), "silver", "attributes_enhanced", "processing_date", list(months), in_place=True
    )


def extract_numeric_prefix(spark: SparkSession, landing_dir: str) -> DataFrame:
    from creditlake.functions.text import extract_numeric_prefix as prefix

    df = Feeds(spark, landing_dir).financial_history
    return df.select(
        "Customer_ID", "snapshot_date", "Annual_Income", prefix(F.col("Annual_Income")).alias("annual_income_value")
    )


def financial_flags_enhanced(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_investment_and_delay_flags(_silver_financials(spark, landing_dir))
    return df.select(
        "Customer_ID", "processing_date", "investment_to_income_ratio", "has_overdue_amt", "has_missed_payment"
    )


def loan_type_multi_hot(spark: SparkSession, landing_dir: str) -> DataFrame:
    from creditlake.functions.financials import LOAN_KINDS, loan_kind_column

    df = enhanced.with_loan_kind_flags(_silver_financials(spark, landing_dir))
    return df.select("Customer_ID", "processing_date", *[loan_kind_column(k) for k in LOAN_KINDS])


def proxy_loan_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.proxy_loan_columns(_silver_financials(spark, landing_dir))
    return df.select(
        "Customer_ID", "processing_date", "loan_amt", "installment_num", "overdue_amt", "balance",
        "installments_missed", *[c.lower() for c in enhanced.LOWER_CASE_RENAMES],
    )


def financial_health_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = enhanced.with_financial_health(_silver_financials(spark, landing_dir))
    return df.select(
        "Customer_ID", "processing_date", "financial_stress_score", "credit_diversity_score",
        "payment_reliability_score",
    )


def silver_financials_enhanced(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "enhanced_datamart", landing_dir)
    b = store.write(
        bronze.bronze_latest_state(Feeds(spark, landing_dir).financial_history, list(months)),
        "bronze", "financials", "processing_date", list(months), in_place=True,
    )
    return store.write(
        enhanced.silver_financials_enhanced(b), "silver", "financials_enhanced", "processing_date", list(months), in_place=True
    )


def latest_state_unbounded(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's newest attribute record over the whole history."""
    return enhanced.latest_state_unbounded(Feeds(spark, landing_dir).attribute_history)


def fill_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    from creditlake.operators.fill import fill_by_type as fill

    return fill(_silver_financials(spark, landing_dir))


def comprehensive_risk_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    occupation = enhanced.with_life_stage_and_occupation(_silver_attributes(spark, landing_dir))
    return enhanced.comprehensive_risk_score(_silver_financials(spark, landing_dir), occupation)


# ---------------------------------------------------------------- enhanced gold


def _enhanced_silvers(spark: SparkSession, landing_dir: str, months: list) -> tuple:
    loans = _monthly_loans_enhanced(spark, landing_dir, months)
    click = silver_clickstream_enhanced(spark, landing_dir, months)
    attrs = silver_attributes_enhanced(spark, landing_dir, months)
    fins = silver_financials_enhanced(spark, landing_dir, months)
    return loans, click, attrs, fins


def loan_feature_join(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """Each month's six-month loans with that month's clickstream and as-of attributes and financials."""
    return enhanced.loan_feature_join(*_enhanced_silvers(spark, landing_dir, list(months)))


def gold_feature_store_enhanced(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    store = _store(spark, "enhanced_datamart", landing_dir)
    joined = enhanced.loan_feature_join(*_enhanced_silvers(spark, landing_dir, list(months)))
    gold_df = enhanced.gold_feature_store_enhanced(joined)
    return store.write(gold_df, "gold", "feature_store_enhanced", "snapshot_date", list(months))


def enhanced_datamart_backfill(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """The four raw feeds through the enhanced bronze and silver layers into the
    enhanced feature store, for the run months."""
    return gold_feature_store_enhanced(spark, landing_dir, months)


# ---------------------------------------------------------------- previous-month variant

ROLLUP_DATES = month_range(config.ROLLUP_START, config.ROLLUP_END)


def previous_month_filter(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    """For each run date, the web sessions of the calendar month before it."""
    return draft.previous_month_sessions(Feeds(spark, landing_dir).web_sessions, list(run_dates))


def _activity(spark, landing_dir, run_dates):
    return draft.monthly_activity_rollup(previous_month_filter(spark, landing_dir, run_dates))


def _profiles(spark, landing_dir, run_dates):
    return draft.month_snapshot(Feeds(spark, landing_dir).profile_history, list(run_dates))


def _balances(spark, landing_dir, run_dates):
    return draft.month_snapshot(Feeds(spark, landing_dir).balance_history, list(run_dates))


def _draft_loans(spark, landing_dir, run_dates, store: Store | None = None):
    b = draft.bronze_loans_previous_month(Feeds(spark, landing_dir).loan_daily, list(run_dates))
    if store is not None:
        b = store.write(b, "bronze", "loans", "snapshot_date", list(run_dates))
    return draft.silver_loans_previous_month(b)


def monthly_activity_rollup(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    return store.write(_activity(spark, landing_dir, run_dates), "bronze", "activity", "snapshot_date", list(run_dates))


def draft_profile_snapshot(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    return store.write(_profiles(spark, landing_dir, run_dates), "bronze", "profiles", "snapshot_date", list(run_dates))


def draft_balance_snapshot(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    return store.write(_balances(spark, landing_dir, run_dates), "bronze", "balances", "snapshot_date", list(run_dates))


def net_worth_savings(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    balances = draft_balance_snapshot(spark, landing_dir, run_dates)
    return store.write(draft.net_worth_savings(balances), "silver", "balances", "snapshot_date", list(run_dates))


def draft_silver_loan(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    loans = _draft_loans(spark, landing_dir, run_dates, store)
    return store.write(loans, "silver", "loans", "snapshot_date", list(run_dates))


def draft_label_store(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    store = _store(spark, "previous_month", landing_dir)
    loans = draft_silver_loan(spark, landing_dir, run_dates)
    return store.write(draft.label_store_previous_month(loans), "gold", "label_store", "snapshot_date", list(run_dates))


def _previous_month_gold(spark: SparkSession, landing_dir: str, run_dates, with_labels: bool) -> DataFrame:
    """Every previous-month table for the run dates, each written once; returns the feature store."""
    store = _store(spark, "previous_month", landing_dir)
    loans = draft_silver_loan(spark, landing_dir, run_dates)
    features = draft.feature_store_previous_month(
        loans,
        monthly_activity_rollup(spark, landing_dir, run_dates),
        draft_profile_snapshot(spark, landing_dir, run_dates),
        net_worth_savings(spark, landing_dir, run_dates),
    )
    stored = store.write(features, "gold", "feature_store", "snapshot_date", list(run_dates))
    if with_labels:
        store.write(draft.label_store_previous_month(loans), "gold", "label_store", "snapshot_date", list(run_dates))
    return stored


def draft_feature_store(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    return _previous_month_gold(spark, landing_dir, run_dates, with_labels=False)


def draft_monthly_backfill(spark: SparkSession, landing_dir: str, run_dates=ROLLUP_DATES) -> DataFrame:
    """Raw feeds to bronze, silver and gold by previous-month roll-ups, for the run dates."""
    return _previous_month_gold(spark, landing_dir, run_dates, with_labels=True)


# ---------------------------------------------------------------- profiling


def _main_feeds(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    feeds = Feeds(spark, landing_dir)
    return {name: feeds.stored(name) for name in schemas.MAIN_FEEDS}


def table_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.table_profile(spark, _main_feeds(spark, landing_dir))


def null_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.null_counts(_main_feeds(spark, landing_dir))


def numeric_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.numeric_histogram(_main_feeds(spark, landing_dir))


def top_value_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.top_value_counts(_main_feeds(spark, landing_dir))


def records_per_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.records_per_snapshot(_main_feeds(spark, landing_dir))


def boxplot_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Box-plot summary of annual income with one trailing underscore removed."""
    from creditlake.functions.text import strip_numeric_suffix
    from creditlake.operators.quantiles import box_plot_summary

    incomes = Feeds(spark, landing_dir).stored("financial_history").select(
        strip_numeric_suffix(F.col("Annual_Income")).alias("income")
    )
    return box_plot_summary(incomes, "income")


PREVIEW_COLUMNS = ["loan_id", "Customer_ID", "snapshot_date", "overdue_amt", "dpd"]


def sample_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    return profiling.sample_preview(Feeds(spark, landing_dir).stored("loan_daily"), PREVIEW_COLUMNS, 5)


# ---------------------------------------------------------------- modelling


MODEL_NAME = training.model_version(config.TRAIN_DATE) + ".pkl"
WINDOWS = ml_splits.modelling_windows(config.TRAIN_DATE)


def _bank(spark: SparkSession, landing_dir: str) -> training.ModelBank:
    return training.ModelBank(spark, job_root(spark, "model_bank", landing_dir))


BACKTEST_DATES = month_range(config.BACKTEST_START, config.BACKFILL_END)


# ---------------------------------------------------------------- monitoring


def _report(spark: SparkSession, name: str, landing_dir: str, report: DataFrame) -> DataFrame:
    """The report written as a table and read back."""
    path = os.path.join(job_root(spark, name, landing_dir), "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def feature_leakage_scan(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """How well each numeric feature alone separates defaulted loans from the others."""
    store = _store(spark, "leakage_scan", landing_dir)
    months = list(months)
    attributes = store.write(
        _silver_attributes(spark, landing_dir, months), "silver", "attributes", "processing_date", months, in_place=True
    )
    financials = store.write(
        _silver_financials(spark, landing_dir, months), "silver", "financials", "processing_date", months, in_place=True
    )
    scan = monitoring.feature_separation(
        _silver_loans(spark, landing_dir, months), _silver_clickstream(spark, landing_dir, months), attributes, financials
    )
    return _report(spark, "feature_leakage_scan", landing_dir, scan)


def feature_drift_by_month(spark: SparkSession, landing_dir: str, train_date: dt.date = config.TRAIN_DATE) -> DataFrame:
    """Stability index of each clickstream feature in the months after the training window."""
    window = ml_splits.modelling_windows(train_date)
    counts = monitoring.value_counts(Feeds(spark, landing_dir).clickstream_monthly, config.FEATURE_COLUMNS)
    return monitoring.feature_drift(
        _report(spark, "feature_drift_by_month", landing_dir, counts),
        (window["train_test_start"], window["train_test_end"]),
        month_range(window["oot_start"], config.BACKFILL_END),
    )


RECORD_IDS = {name: "loan_id" if name == "loan_daily" else "Customer_ID" for name in schemas.MAIN_FEEDS}


def restatement_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records that a feed delivered more than once with different values, and the columns that changed."""
    return monitoring.restatements(_main_feeds(spark, landing_dir), RECORD_IDS)


def delinquency_roll_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How loans move from month to month between numbers of missed instalments."""
    return monitoring.roll_rates(_silver_loans(spark, landing_dir))


def loan_balance_breaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loan months whose balance doesn't follow from the month before and the payment."""
    return portfolio.balance_breaks(_bronze_loans(spark, landing_dir))


def portfolio_risk_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outstanding balance and its overdue share by month, loan term and occupation, with subtotals."""
    return portfolio.portfolio_risk(_silver_loans(spark, landing_dir), Feeds(spark, landing_dir).attribute_history)


def customer_profile_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The attribute and financial records of each customer with the period in which they were the newest."""
    feeds = Feeds(spark, landing_dir)
    return portfolio.profile_history(feeds.attribute_history, feeds.financial_history)


# ---------------------------------------------------------------- lending decisions


# ---------------------------------------------------------------- streaming



def _stream_paths(spark: SparkSession, job: str, landing_dir: str) -> tuple[str, str]:
    root = job_root(spark, job, landing_dir)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _span(months) -> str:
    """A name for the months that a stream keeps, so that each choice has progress of its own."""
    return hashlib.sha1(",".join(sorted(m.isoformat() for m in months)).encode()).hexdigest()[:12]


def _feed_source(landing_dir: str, name: str) -> str:
    """The feed as a stream source: a pattern matching exactly ``<name>.parquet``,
    whether that is one file or a folder of appended files."""
    return os.path.join(landing_dir, f"{name}[.]parquet")


def loan_feed_stream_bronze(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    """Streaming ingest of the loan feed into bronze month partitions."""
    sink, ckpt = _stream_paths(spark, f"loan_stream_{_span(months)}", landing_dir)
    streams.loan_bronze_stream(spark, _feed_source(landing_dir, "loan_daily"), sink, ckpt, list(months)).awaitTermination()
    return spark.read.schema(schemas.BRONZE_LOANS).parquet(sink).select(*schemas.column_names(schemas.BRONZE_LOANS))


def label_store_stream(spark: SparkSession, landing_dir: str, months=BACKFILL_MONTHS) -> DataFrame:
    sink, ckpt = _stream_paths(spark, f"label_stream_{_span(months)}", landing_dir)
    streams.label_stream(spark, _feed_source(landing_dir, "loan_daily"), sink, ckpt, list(months)).awaitTermination()
    return spark.read.schema(schemas.LABELS).parquet(sink).select(*schemas.column_names(schemas.LABELS))


def session_rollup_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, "session_stream", landing_dir)
    streams.session_partials_stream(spark, _feed_source(landing_dir, "web_sessions"), sink, ckpt).awaitTermination()
    return streams.session_rollup(spark.read.parquet(sink))

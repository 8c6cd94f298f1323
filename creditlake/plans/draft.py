"""The previous-month roll-up variant.

Each run date D covers the calendar month before it: a record belongs to the
run date that starts the month after its own, so every record belongs to
exactly one run date and no join against a calendar is needed. Roll-ups and
newest-record picks are plain grouped aggregates on (key, run date), which
combine partially before the shuffle, so a key holding a large share of the
rows (such as the house account) does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import config
from creditlake.functions import loans as ln
from creditlake.functions.clickstream import exact_sum_parts, truncated_mean_of
from creditlake.functions.dates import next_month_start, parse_feed_date
from creditlake.operators.hot_keys import join_hot_left
from creditlake.operators.asof import latest_in_month
from creditlake.operators.spine import in_months

RUN = "run_date"


def with_run_date(raw: DataFrame, run_dates: list[dt.date], date_cols: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Parse the dates and keep rows whose month ends just before a run date."""
    df = raw.withColumns({c: parse_feed_date(F.col(c)) for c in date_cols})
    df = df.withColumn(RUN, next_month_start(F.col("snapshot_date")))
    return df.where(in_months(F.col(RUN), run_dates))


def previous_month_sessions(raw_sessions: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    return with_run_date(raw_sessions, run_dates)


def monthly_activity_rollup(sessions: DataFrame) -> DataFrame:
    """Per customer and run date: truncated mean duration, total page views and
    truncated mean time on site over the month's sessions (each NULL when all
    its inputs are NULL). Means are exact, so truncation never flips on a
    rounding error."""
    sums = sessions.groupBy("customer_id", RUN).agg(
        *exact_sum_parts(F.col("session_duration"), "_d"),
        F.sum("page_views").alias("_p"),
        *exact_sum_parts(F.col("time_on_site"), "_t"),
    )
    return sums.select(
        "customer_id",
        truncated_mean_of(F.col("_d_total"), F.col("_d_fit"), F.col("_d_n")).alias("session_duration"),
        F.col("_p").try_cast("int").alias("page_views"),
        truncated_mean_of(F.col("_t_total"), F.col("_t_fit"), F.col("_t_n")).alias("time_on_site"),
        F.col(RUN).alias("snapshot_date"),
    )


def month_snapshot(raw: DataFrame, run_dates: list[dt.date], key: str = "customer_id") -> DataFrame:
    """Per key and run date, the newest update of the month before, re-dated to the run date."""
    rows = with_run_date(raw, run_dates)
    latest = latest_in_month(rows, [key], "snapshot_date", RUN)
    values = [c for c in raw.columns if c not in (key, "snapshot_date")]
    return latest.select(key, *values, F.col(RUN).alias("snapshot_date"))


def net_worth_savings(balances: DataFrame) -> DataFrame:
    income = F.col("monthly_income")
    return balances.select(
        "customer_id", "snapshot_date", "total_assets", "total_liabilities", "monthly_income", "monthly_expenses",
        (F.col("total_assets") - F.col("total_liabilities")).alias("net_worth"),
        F.try_divide(income - F.col("monthly_expenses"), F.when(income != 0, income)).alias("savings_rate"),
    )


def bronze_loans_previous_month(raw_loans: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Each loan's newest row of the month before each run date, re-dated to it."""
    rows = with_run_date(raw_loans, run_dates, ("loan_start_date", "snapshot_date"))
    latest = latest_in_month(rows, ["loan_id", "Customer_ID"], "snapshot_date", RUN)
    values = [c for c in raw_loans.columns if c not in ("loan_id", "Customer_ID", "snapshot_date")]
    return latest.select(
        "loan_id", F.col("Customer_ID").alias("customer_id"), *values, F.col(RUN).alias("snapshot_date")
    )


def silver_loans_previous_month(bronze_loans: DataFrame) -> DataFrame:
    """Delinquency fields on the re-dated loan rows; NULLs are not filled."""
    missed = ln.installments_missed(F.col("overdue_amt"), F.col("due_amt"))
    df = bronze_loans.withColumns({"mob": F.col("installment_num").cast("int"), "installments_missed": missed})
    df = df.withColumn("first_missed_date", ln.first_missed_date(F.col("snapshot_date"), F.col("installments_missed")))
    return df.withColumn(
        "dpd", ln.days_past_due(F.col("snapshot_date"), F.col("first_missed_date"), F.col("overdue_amt"))
    )


def label_store_previous_month(
    silver_loans: DataFrame, dpd: int = config.LABEL_DPD, mob: int = config.LABEL_MOB
) -> DataFrame:
    return silver_loans.where(F.col("mob") == mob).select(
        "loan_id", "customer_id", ln.default_flag(F.col("dpd"), dpd).alias("label"),
        ln.label_definition(dpd, mob).alias("label_def"), "snapshot_date",
    )


FEATURE_COLUMNS = [
    "loan_id", "customer_id", "snapshot_date", "age", "income", "credit_score", "total_assets",
    "total_liabilities", "monthly_income", "monthly_expenses", "net_worth", "savings_rate", "session_duration",
    "page_views", "time_on_site", "loan_amt", "tenure", "mob", "dpd",
]


def feature_store_previous_month(
    loans: DataFrame, activity: DataFrame, profiles: DataFrame, balances: DataFrame
) -> DataFrame:
    """Every re-dated loan left-joined to its run date's activity, profile and
    balance-sheet rows, each unique per customer and run date."""
    keys = ["customer_id", "snapshot_date"]
    return join_hot_left(loans, [profiles, balances, activity], keys).select(*FEATURE_COLUMNS)

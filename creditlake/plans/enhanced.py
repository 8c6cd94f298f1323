"""The enhanced feature set: richer loan, clickstream, attribute and financial
columns and a loan-centred monthly feature store.

Where the enhanced formulas would look into the future (newest records over
all months) or re-read a cumulative loan feed, the store here uses the same
as-of records and the same month's loans as the main store, so a month's
features never depend on later data. :func:`latest_state_unbounded` keeps the
unbounded form as its own operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import config, schemas
from creditlake.functions import attributes as attr
from creditlake.functions import clickstream as cs
from creditlake.functions import financials as fin
from creditlake.functions import loans as ln
from creditlake.functions.attributes import flag
from creditlake.functions.dates import parse_feed_date
from creditlake.functions.text import duration_to_months, extract_numeric_prefix
from creditlake.operators.asof import latest_per_key
from creditlake.operators.fill import fill_by_type
from creditlake.operators.hot_keys import join_hot_left
from creditlake.plans import silver
from creditlake.plans.bronze import parse_dates

# ---------------------------------------------------------------- loans


def with_calendar_mob(loans: DataFrame) -> DataFrame:
    months = ln.calendar_months_diff(F.col("snapshot_date"), F.col("loan_start_date"))
    return loans.withColumn("months_diff", months).withColumn("calendar_mob", ln.calendar_mob(F.col("months_diff")))


def with_schedule_dpd(loans: DataFrame, name: str = "schedule_dpd") -> DataFrame:
    return loans.withColumn(
        name,
        ln.schedule_days_past_due(
            F.col("snapshot_date"), F.col("loan_start_date"), F.col("installment_num"), F.col("overdue_amt")
        ),
    )


def with_loan_progress(loans: DataFrame) -> DataFrame:
    tenure, loan_amt = F.col("tenure"), F.col("loan_amt")
    df = loans.withColumns(
        {
            "installment_completion_pct": F.when(tenure > 0, F.col("installment_num") / tenure * 100).otherwise(
                F.lit(0.0)
            ),
            "payment_completion_pct": F.when(loan_amt > 0, (loan_amt - F.col("balance")) / loan_amt * 100).otherwise(
                F.lit(0.0)
            ),
            "monthly_installment": F.try_divide(loan_amt, F.when(tenure != 0, tenure)),
        }
    )
    return df.withColumns(
        {
            "debt_burden_pct": F.when(loan_amt > 0, F.col("monthly_installment") / loan_amt * 100).otherwise(
                F.lit(0.0)
            ),
            "remaining_installments": (tenure - F.col("installment_num")).cast("int"),
        }
    )


def with_payment_discipline(loans: DataFrame) -> DataFrame:
    due = F.col("due_amt")
    return loans.withColumns(
        {
            "has_missed_payment": flag(F.col("dpd") > 0),
            "has_overdue_amt": flag(F.col("overdue_amt") > 0),
            "paid_to_due_ratio": F.when(due > 0, F.col("paid_amt") / due).otherwise(F.lit(1.0)),
        }
    )


def with_loan_health(loans: DataFrame) -> DataFrame:
    score = ln.loan_health_score(F.col("overdue_amt"), F.col("dpd"), F.col("paid_to_due_ratio"))
    return loans.withColumn("loan_health_score", score).withColumn(
        "risk_level", ln.risk_level(F.col("loan_health_score"))
    )


def silver_loans_enhanced(bronze_loans: DataFrame) -> DataFrame:
    """Main silver loans plus calendar months on book, schedule-based days past
    due, progress ratios, payment discipline and the health score."""
    df = silver.silver_loans(with_schedule_dpd(with_calendar_mob(bronze_loans)))
    return with_loan_health(with_payment_discipline(with_loan_progress(df)))


def cumulative_loans_enhanced(raw_loans: DataFrame, months: list[dt.date]) -> DataFrame:
    """For each run month, the enhanced silver loans of that month and all before it.

    A loan row comes back in every later run month with its values unchanged and
    the month as ``processing_date``, so each month shows the whole book's
    history as known then. Rows without a readable snapshot date are left out.
    """
    dated = parse_dates(raw_loans, ["loan_start_date", "snapshot_date"]).where(F.col("snapshot_date") <= F.lit(max(months)))
    rows = silver_loans_enhanced(dated)
    later = F.filter(F.lit(sorted(months)), lambda month: month >= F.col("snapshot_date"))
    base = [*schemas.column_names(schemas.SILVER_LOANS), "processing_date"]
    return rows.withColumn("processing_date", F.explode(later)).select(*base, *(c for c in rows.columns if c not in base))


# ---------------------------------------------------------------- clickstream


def with_row_stats(click: DataFrame, features: list[str] = config.FEATURE_COLUMNS) -> DataFrame:
    cols = [F.col(c) for c in features]
    df = click.withColumns(
        {
            "fe_std": cs.row_population_std(cols, F.col("fe_mean")),
            "fe_min": F.least(*cols),
            "fe_max": F.greatest(*cols),
        }
    )
    return df.withColumns(
        {
            "fe_range": F.col("fe_max") - F.col("fe_min"),
            "fe_3_4_interaction": F.col("fe_3") * F.col("fe_4"),
            "fe_sum_positive": cs.row_signed_sum(cols, True),
            "fe_sum_negative": cs.row_signed_sum(cols, False),
            "fe_count_positive": cs.row_signed_count(cols, True),
            "fe_count_negative": cs.row_signed_count(cols, False),
        }
    )


def with_engagement(click: DataFrame) -> DataFrame:
    return click.withColumns(
        {
            "high_engagement": cs.high_engagement(F.col("fe_sum"), F.col("fe_mean")),
            "engagement_variability": cs.engagement_variability(F.col("fe_std"), F.col("fe_mean")),
        }
    )


def silver_clickstream_enhanced(bronze_click: DataFrame) -> DataFrame:
    return with_engagement(with_row_stats(silver.silver_clickstream(bronze_click)))


# ---------------------------------------------------------------- attributes


def with_life_stage_and_occupation(attrs: DataFrame) -> DataFrame:
    age, occ = F.col("Age"), F.col("Occupation")
    cols = {
        "is_young_adult": flag(age < 30),
        "is_middle_aged": flag((age >= 30) & (age < 50)),
        "is_senior": flag(age >= 50),
    }
    cols.update({f"is_{o}": flag(occ == o) for o in attr.ENHANCED_OCCUPATIONS})
    cols["occupation_risk_score"] = attr.occupation_risk_score(occ)
    return attrs.withColumns(cols)


def silver_attributes_enhanced(bronze_attrs: DataFrame) -> DataFrame:
    return with_life_stage_and_occupation(silver.clean_attributes(bronze_attrs))


def latest_state_unbounded(raw_history: DataFrame, key: str = "Customer_ID") -> DataFrame:
    parsed = raw_history.withColumn("snapshot_date", parse_feed_date(F.col("snapshot_date")))
    return latest_per_key(parsed, [key], "snapshot_date")


# ---------------------------------------------------------------- financials


def with_investment_and_delay_flags(fin_df: DataFrame, salary: str = "Monthly_Inhand_Salary") -> DataFrame:
    return fin_df.withColumns(
        {
            "investment_to_income_ratio": fin.guarded_divide(F.col("Amount_invested_monthly"), F.col(salary)),
            "has_overdue_amt": flag(F.col("Delay_from_due_date") > 0),
            "has_missed_payment": flag(F.col("Num_of_Delayed_Payment") > 0),
        }
    )


def with_loan_kind_flags(fin_df: DataFrame, source: str = "Type_of_Loan") -> DataFrame:
    return fin_df.withColumns({fin.loan_kind_column(k): flag(F.col(source).contains(k)) for k in fin.LOAN_KINDS})


# Columns the enhanced financials table carries in lower case only.
LOWER_CASE_RENAMES = [
    "Num_Bank_Accounts", "Num_of_Delayed_Payment", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Amount_invested_monthly", "Monthly_Balance",
]


def proxy_loan_columns(fin_df: DataFrame) -> DataFrame:
    """Loan-like columns derived from debt and history, then the six lower-case renames."""
    debt = F.col("Outstanding_Debt")
    df = fin_df.withColumns(
        {
            "loan_amt": debt * 1.2,
            "installment_num": F.col("Credit_History_Months") / 12,
            "overdue_amt": F.when(F.col("Delay_from_due_date") > 0, debt * 0.1).otherwise(F.lit(0.0)),
            "balance": F.col("Monthly_Balance"),
            "installments_missed": F.col("Num_of_Delayed_Payment"),
        }
    )
    return df.withColumnsRenamed({c: c.lower() for c in LOWER_CASE_RENAMES})


def with_financial_health(fin_df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Stress, diversity and reliability scores; NULL terms make a score NULL."""
    n = {
        "debt": "Debt_to_Income", "payment": "Payment_to_Income", "utilisation": "Credit_Utilization_Ratio",
        "cards": "Num_Credit_Card", "types": "Num_Loan_Types", "delayed": "Num_of_Delayed_Payment",
        "min_payment": "Does_Min_Payment",
    }
    n.update(names or {})
    return fin_df.withColumns(
        {
            "financial_stress_score": F.col(n["debt"]) + F.col(n["payment"]) + fin.utilisation_band(F.col(n["utilisation"])),
            "credit_diversity_score": (F.col(n["cards"]) + F.col(n["types"])).cast("double"),
            "payment_reliability_score": F.lit(5.0) - F.col(n["delayed"]) / 5
            + F.when(F.col(n["min_payment"]) == 1, F.lit(2.0)).otherwise(F.lit(0.0)),
        }
    )


def silver_financials_enhanced(bronze_fin: DataFrame) -> DataFrame:
    """Enhanced financials: prefix-extracted income, cleaned placeholders,
    affordability and investment ratios, loan-kind flags, proxy loan columns
    and health scores, in lower-case feature names."""
    df = bronze_fin.withColumns({"_raw_income": F.col("Annual_Income"), "_raw_types": F.col("Type_of_Loan")})
    df = silver.type_financials(df, suffix_stripped=())
    df = df.withColumn("Annual_Income", extract_numeric_prefix(F.col("_raw_income")))
    df = df.withColumns({"Type_of_Loan_Clean": F.col("Type_of_Loan"), "Type_of_Loan": F.col("_raw_types")})
    df = df.drop("_raw_income", "_raw_types")
    df = with_loan_kind_flags(df, "Type_of_Loan_Clean")
    salary, emi = F.col("Monthly_Inhand_Salary"), F.col("Total_EMI_per_month")
    df = df.withColumns(
        {
            "Credit_History_Months": duration_to_months(F.col("Credit_History_Age")),
            "debt_to_income_ratio": fin.debt_to_income(F.col("Outstanding_Debt"), F.col("Annual_Income")),
            "payment_to_income_ratio": fin.guarded_divide(emi, salary),
            "disposable_income": salary - emi,
        }
    )
    df = with_investment_and_delay_flags(df)
    df = proxy_loan_columns(df)
    df = df.withColumns(
        {
            "does_min_payment": fin.does_min_payment(F.col("Payment_of_Min_Amount")),
            "payment_behaviour_score": fin.payment_behaviour_score(F.col("Payment_Behaviour")),
            "num_loan_types": fin.loan_type_count(F.col("Type_of_Loan_Clean")),
            "credit_mix_score": fin.credit_mix_score(F.col("Credit_Mix")),
        }
    )
    return with_financial_health(
        df,
        {
            "debt": "debt_to_income_ratio", "payment": "payment_to_income_ratio", "types": "num_loan_types",
            "delayed": "num_of_delayed_payment", "min_payment": "does_min_payment",
            "utilisation": "credit_utilization_ratio",
        },
    )


def comprehensive_risk_score(financials: DataFrame, occupation: DataFrame) -> DataFrame:
    """Credit-mix plus payment-behaviour plus occupation risk, NULL or missing as 0."""
    # Both sides have a row for each customer and run month, many times what their feeds' size suggests: never broadcast.
    occ = occupation.select("Customer_ID", "processing_date", "occupation_risk_score").hint("merge")
    joined = financials.join(occ, ["Customer_ID", "processing_date"], "left")
    zero = F.lit(0)
    score = (
        F.coalesce(F.col("Credit_Mix_Score"), zero)
        + F.coalesce(F.col("Payment_Behaviour_Score"), zero)
        + F.coalesce(F.col("occupation_risk_score"), zero)
    )
    return joined.select("Customer_ID", "processing_date", score.cast("int").alias("comprehensive_risk_score"))


# ---------------------------------------------------------------- gold

LOAN_BASE = ["loan_id", "Customer_ID", "snapshot_date", "mob", "dpd"]
LOAN_FEATURES = [
    "installment_completion_pct", "payment_completion_pct", "has_missed_payment", "has_overdue_amt",
    "paid_to_due_ratio", "debt_burden_pct", "loan_health_score", "risk_level", "loan_amt", "installment_num",
    "overdue_amt", "balance",
]


def _without_clashes(df: DataFrame, present: list[str], keep: tuple[str, ...]) -> DataFrame:
    taken = {c.lower() for c in present}
    return df.select([c for c in df.columns if c in keep or c.lower() not in taken])


def loan_feature_join(
    loans: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame, mob: int = config.LABEL_MOB
) -> DataFrame:
    """Each run month's loans at ``mob`` with that month's clickstream and the
    customer's attributes and financials as of the month.

    Left joins on customer and month; a column already present on the left
    wins a name clash, compared without case.
    """
    keys = ["Customer_ID", "snapshot_date"]
    df = loans.where(F.col("mob") == mob).select(*LOAN_BASE, *LOAN_FEATURES)
    by_month = lambda table: table.drop("snapshot_date").withColumnRenamed("processing_date", "snapshot_date")
    present, sides = list(df.columns), []
    for side in (clickstream, by_month(attributes), by_month(financials)):
        sides.append(_without_clashes(side, present, tuple(keys)))
        present += [c for c in sides[-1].columns if c not in keys]
    return join_hot_left(df, sides, keys)


def gold_feature_store_enhanced(joined: DataFrame) -> DataFrame:
    """The joined table with the comprehensive risk score, type-based filling
    and the store metadata; one schema for every month."""
    zero = F.lit(0)
    parts = [c for c in ("credit_mix_score", "payment_behaviour_score", "occupation_risk_score") if c in joined.columns]
    score = zero
    for c in parts:
        score = score + F.coalesce(F.col(c), zero)
    df = joined.withColumn("comprehensive_risk_score", score.cast("int"))
    df = fill_by_type(df, excluded=("Customer_ID", "loan_id", "snapshot_date"))
    return df.withColumns(
        {"feature_store_version": F.lit(config.FEATURE_STORE_VERSION), "processing_date": F.col("snapshot_date")}
    )

"""Silver layer: typed, cleaned and enriched rows; one output row per bronze row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import config
from creditlake.functions import attributes as attr
from creditlake.functions import clickstream as cs
from creditlake.functions import financials as fin
from creditlake.functions import loans as ln
from creditlake.functions.text import duration_to_months, strip_numeric_suffix, to_double
from creditlake.operators.imputation import impute_group_mean, impute_group_median_outside

LOAN_NUMBERS = ["tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]


def silver_loans(bronze: DataFrame) -> DataFrame:
    """Months on book, missed instalments, first missed date and days past due.

    NULL numbers become 0 after the missed count is derived, and before the
    dates that depend on it.
    """
    df = bronze.withColumns(
        {
            "mob": F.col("installment_num").cast("int"),
            "installments_missed": ln.installments_missed(F.col("overdue_amt"), F.col("due_amt")),
        }
    )
    df = df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in LOAN_NUMBERS + ["mob", "installments_missed"]}
    )
    df = df.withColumn(
        "first_missed_date", ln.first_missed_date(F.col("snapshot_date"), F.col("installments_missed"))
    )
    return df.withColumn(
        "dpd", ln.days_past_due(F.col("snapshot_date"), F.col("first_missed_date"), F.col("overdue_amt"))
    )


def silver_clickstream(bronze: DataFrame, features: list[str] = config.FEATURE_COLUMNS) -> DataFrame:
    """Missing features filled with that month's column means, plus sum, mean and an interaction."""
    df = impute_group_mean(bronze, features, "snapshot_date")
    total = cs.row_sum([F.col(c) for c in features])
    return df.withColumns(
        {
            "fe_sum": total,
            "fe_mean": total / F.lit(float(len(features))),
            "fe_1_2_interaction": F.col("fe_1") * F.col("fe_2"),
        }
    )


def clean_attributes(bronze: DataFrame) -> DataFrame:
    """Ages imputed by the run's median, SSN validity and the age bucket."""
    df = impute_group_median_outside(
        bronze, "Age", "processing_date", config.AGE_MIN, config.AGE_MAX, config.AGE_FALLBACK
    )
    return df.withColumns({"SSN_valid": attr.ssn_valid(F.col("SSN")), "Age_Bucket": attr.age_bucket(F.col("Age"))})


def silver_attributes(bronze: DataFrame) -> DataFrame:
    df = clean_attributes(bronze)
    return df.withColumns(
        {name: attr.flag(F.col("Occupation") == value) for value, name in attr.MAIN_OCCUPATION_FLAGS}
    )


FINANCIAL_NUMBERS = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance",
]


def type_financials(bronze: DataFrame, suffix_stripped: tuple[str, ...] = ("Annual_Income",)) -> DataFrame:
    """Every numeric column as double; text that is no plain number becomes NULL.

    Columns in ``suffix_stripped`` lose one trailing underscore first.
    """
    types = dict(bronze.dtypes)
    cols = {}
    for c in FINANCIAL_NUMBERS:
        if c in suffix_stripped:
            cols[c] = strip_numeric_suffix(F.col(c))
        else:
            cols[c] = to_double(F.col(c), types[c] == "string")
    cols["Type_of_Loan"] = fin.clean_loan_types(F.col("Type_of_Loan"))
    cols["Credit_Mix"] = fin.clean_credit_mix(F.col("Credit_Mix"))
    return bronze.withColumns(cols)


def silver_financials(bronze: DataFrame) -> DataFrame:
    df = type_financials(bronze)
    salary, emi = F.col("Monthly_Inhand_Salary"), F.col("Total_EMI_per_month")
    return df.withColumns(
        {
            "Credit_History_Months": duration_to_months(F.col("Credit_History_Age")),
            "Debt_to_Income": fin.debt_to_income(F.col("Outstanding_Debt"), F.col("Annual_Income")),
            "Payment_to_Income": fin.guarded_divide(emi, salary),
            "Disposable_Income": salary - emi,
            "Does_Min_Payment": fin.does_min_payment(F.col("Payment_of_Min_Amount")),
            "Payment_Behaviour_Score": fin.payment_behaviour_score(F.col("Payment_Behaviour")),
            "Num_Loan_Types": fin.loan_type_count(F.col("Type_of_Loan")),
            "Credit_Mix_Score": fin.credit_mix_score(F.col("Credit_Mix")),
        }
    )

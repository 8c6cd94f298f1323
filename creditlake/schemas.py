"""Declared schemas of the raw feeds and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.DateType()

FE = [f"fe_{j}" for j in range(1, 21)]


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds as the landing zone receives them: dates are text.
RAW_LOANS = struct(
    [
        ("loan_id", S), ("Customer_ID", S), ("loan_start_date", S), ("tenure", I), ("installment_num", I),
        ("loan_amt", D), ("due_amt", D), ("paid_amt", D), ("overdue_amt", D), ("balance", D), ("snapshot_date", S),
    ]
)
RAW_CLICKSTREAM = struct([("Customer_ID", S), ("snapshot_date", S)] + [(c, D) for c in FE])
RAW_ATTRIBUTES = struct(
    [("Customer_ID", S), ("Name", S), ("Age", I), ("SSN", S), ("Occupation", S), ("snapshot_date", S)]
)
RAW_FINANCIALS = struct(
    [
        ("Customer_ID", S), ("Annual_Income", S), ("Monthly_Inhand_Salary", D), ("Num_Bank_Accounts", I),
        ("Num_Credit_Card", I), ("Interest_Rate", I), ("Num_of_Loan", S), ("Type_of_Loan", S),
        ("Delay_from_due_date", I), ("Num_of_Delayed_Payment", S), ("Changed_Credit_Limit", S),
        ("Num_Credit_Inquiries", D), ("Credit_Mix", S), ("Outstanding_Debt", S), ("Credit_Utilization_Ratio", D),
        ("Credit_History_Age", S), ("Payment_of_Min_Amount", S), ("Total_EMI_per_month", D),
        ("Amount_invested_monthly", S), ("Payment_Behaviour", S), ("Monthly_Balance", S), ("snapshot_date", S),
    ]
)
RAW_WEB_SESSIONS = struct(
    [("customer_id", S), ("snapshot_date", S), ("session_duration", D), ("page_views", I), ("time_on_site", D)]
)
RAW_PROFILES = struct([("customer_id", S), ("snapshot_date", S), ("age", I), ("income", D), ("credit_score", I)])
RAW_BALANCES = struct(
    [
        ("customer_id", S), ("snapshot_date", S), ("total_assets", D), ("total_liabilities", D),
        ("monthly_income", D), ("monthly_expenses", D),
    ]
)

RAW_FEEDS = {
    "loan_daily": RAW_LOANS,
    "clickstream_monthly": RAW_CLICKSTREAM,
    "attribute_history": RAW_ATTRIBUTES,
    "financial_history": RAW_FINANCIALS,
    "web_sessions": RAW_WEB_SESSIONS,
    "profile_history": RAW_PROFILES,
    "balance_history": RAW_BALANCES,
}

MAIN_FEEDS = ["clickstream_monthly", "attribute_history", "financial_history", "loan_daily"]

# Bronze: the same columns with parsed dates.
BRONZE_LOANS = struct(
    [(f.name, DT if f.name.endswith("_date") else f.dataType) for f in RAW_LOANS.fields]
)
BRONZE_CLICKSTREAM = struct([("Customer_ID", S), ("snapshot_date", DT)] + [(c, D) for c in FE])
BRONZE_ATTRIBUTES = struct(
    [(f.name, DT if f.name == "snapshot_date" else f.dataType) for f in RAW_ATTRIBUTES.fields]
    + [("processing_date", DT)]
)
BRONZE_FINANCIALS = struct(
    [(f.name, DT if f.name == "snapshot_date" else f.dataType) for f in RAW_FINANCIALS.fields]
    + [("processing_date", DT)]
)

SILVER_LOANS = struct(
    [(f.name, f.dataType) for f in BRONZE_LOANS.fields]
    + [("mob", I), ("installments_missed", I), ("first_missed_date", DT), ("dpd", I)]
)
LABELS = struct([("loan_id", S), ("Customer_ID", S), ("label", I), ("label_def", S), ("snapshot_date", DT)])

PREDICTIONS = struct(
    [("Customer_ID", S), ("snapshot_date", DT), ("model_name", S), ("model_predictions", D)]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

"""Validation reports: feed conversion audit and store completeness checks.

Each report is a small table built from one aggregate per input; nothing is
printed or collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.dates import parse_feed_date
from creditlake.functions.text import plain_number, strip_numeric_suffix

# Columns audited per feed: dates, and the financial numbers delivered as text.
DATE_COLUMNS = {
    "loan_daily": ["loan_start_date", "snapshot_date"],
    "clickstream_monthly": ["snapshot_date"],
    "attribute_history": ["snapshot_date"],
    "financial_history": ["snapshot_date"],
}
TEXT_NUMBER_COLUMNS = [
    "Annual_Income", "Num_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Outstanding_Debt", "Amount_invested_monthly", "Monthly_Balance",
]


def cast_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, stored NULLs, and non-NULL values that do not convert."""
    parts = []
    for table, df in feeds.items():
        checks = [(c, parse_feed_date(F.col(c))) for c in DATE_COLUMNS.get(table, [])]
        if table == "financial_history":
            for c in TEXT_NUMBER_COLUMNS:
                conv = strip_numeric_suffix(F.col(c)) if c == "Annual_Income" else plain_number(F.col(c))
                checks.append((c, conv))
        if not checks:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (c, conv) in enumerate(checks):
            aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"_n{i}"))
            aggs.append(F.sum(F.when(F.col(c).isNotNull() & conv.isNull(), 1).otherwise(0)).alias(f"_f{i}"))
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', _n{i}, _f{i}" for i, (c, _) in enumerate(checks))
        parts.append(
            one.selectExpr(
                f"'{table}' as table_name",
                "_rows",
                f"stack({len(checks)}, {stack}) as (column_name, _n, _f)",
            ).select(
                "table_name",
                "column_name",
                F.col("_rows").cast("long").alias("rows"),
                F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("null_values"),
                F.coalesce(F.col("_f"), F.lit(0)).cast("long").alias("failed_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def store_validation(spark: SparkSession, features: DataFrame, labels: DataFrame) -> DataFrame:
    """One row of completeness and leakage checks over the feature and label stores.

    The rows that a join of the stores has are counted by key, without making them.
    """
    common = sorted(set(features.columns) & set(labels.columns))
    leakage = sorted(c for c in features.columns if "label" in c.lower() or "default" in c.lower())
    f = features.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.sum(F.when(F.col("mob") == 6, 1).otherwise(0)).cast("long").alias("mob6_rows"),
        F.count("loan_id").alias("loan_rows"),
    ).withColumn("_k", F.lit(1))
    lab = labels.agg(F.count(F.lit(1)).alias("label_rows")).withColumn("_k", F.lit(1))
    keys = ["Customer_ID", "snapshot_date"]
    per_key = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("_f")).join(
        labels.groupBy(*keys).agg(F.count(F.lit(1)).alias("_l")), keys
    )
    j = per_key.agg(F.coalesce(F.sum(F.col("_f") * F.col("_l")), F.lit(0)).alias("joined_rows")).withColumn("_k", F.lit(1))
    out = f.join(lab, "_k").join(j, "_k")
    return out.select(
        "feature_rows",
        F.lit(len(features.columns)).cast("int").alias("feature_columns"),
        "label_rows",
        F.array(*[F.lit(c) for c in common]).cast("array<string>").alias("common_columns"),
        "joined_rows",
        F.coalesce(F.col("mob6_rows"), F.lit(0)).cast("long").alias("mob6_rows"),
        "loan_rows",
        F.array(*[F.lit(c) for c in leakage]).cast("array<string>").alias("leakage_columns"),
    )

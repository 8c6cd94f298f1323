"""Reports on the loan book, the dated customer dimension, and what was known when a loan was applied for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake import config
from creditlake.operators.hot_keys import join_hot_left
from creditlake.plans.bronze import parse_dates
from creditlake.plans.gold import ATTRIBUTE_FEATURES, FINANCIAL_FEATURES

LOAN = ["loan_id", "Customer_ID"]
#: The largest difference that comes from rounding instalments.
ROUNDING = 0.10


def balance_breaks(loans: DataFrame) -> DataFrame:
    """Loan months whose balance isn't that of the month before less the payment.

    Every version of a row is compared with every version of the month before.
    Months without the one before, and missing amounts, are left out.
    """
    known = loans.select(*LOAN, "snapshot_date", *(F.nanvl(c, F.lit(None)).alias(c) for c in ("balance", "paid_amt"))).distinct()
    before = known.where("balance is not null").select(
        *LOAN, F.add_months("snapshot_date", 1).alias("snapshot_date"), F.col("balance").alias("balance_before")
    )
    difference = F.round(F.col("balance") - (F.col("balance_before") - F.col("paid_amt")), 2)
    return (
        known.join(before.distinct(), [*LOAN, "snapshot_date"])
        .select(*LOAN, "snapshot_date", "balance_before", "paid_amt", "balance", difference.alias("difference"))
        .where(F.abs("difference") > ROUNDING)
    )


def _newest_occupations(attribute_history: DataFrame) -> DataFrame:
    """Each customer's occupation and the period in which it is the newest: ``since``, ``until`` (exclusive)."""
    dated = parse_dates(attribute_history, ["snapshot_date"]).where("snapshot_date is not null")
    own = Window.partitionBy("Customer_ID").orderBy("since")
    return (
        dated.groupBy("Customer_ID", F.col("snapshot_date").alias("since"))
        .agg(F.min("Occupation").alias("occupation"))
        .withColumn("until", F.lead("since").over(own))
    )


def portfolio_risk(silver_loans: DataFrame, attribute_history: DataFrame) -> DataFrame:
    """Balance and its overdue share by month, loan term and occupation, with subtotals; NULL stands for all.

    A loan counts once a month, by its worst row. Loans are added up by
    customer first, so a customer with very many loans joins as a few rows.
    """
    balance = F.coalesce(F.nanvl("balance", F.lit(0.0)), F.lit(0.0))
    worst = silver_loans.groupBy(*LOAN, "snapshot_date").agg(
        F.max(F.struct(F.coalesce("dpd", F.lit(0)).alias("dpd"), balance.alias("balance"), "tenure")).alias("row")
    )
    owed = lambda days: F.sum(F.when(F.col("row.dpd") >= days, F.col("row.balance")).otherwise(0.0))
    customers = worst.groupBy("Customer_ID", "snapshot_date", F.col("row.tenure").alias("tenure")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("row.balance").alias("balance"), owed(30).alias("balance_30"), owed(90).alias("balance_90")
    )
    jobs = _newest_occupations(attribute_history).withColumnRenamed("Customer_ID", "customer")
    current = (
        (F.col("customer") == F.col("Customer_ID"))
        & (F.col("since") <= F.col("snapshot_date"))
        & (F.col("until").isNull() | (F.col("until") > F.col("snapshot_date")))
    )
    placed = customers.join(jobs, current, "left").withColumn("occupation", F.coalesce("occupation", F.lit("Unknown")))
    sums = ["loans", "balance", "balance_30", "balance_90"]
    by_group = placed.groupBy("snapshot_date", "tenure", "occupation").agg(*(F.sum(c).alias(c) for c in sums))
    totals = by_group.groupingSets(
        [["snapshot_date", "tenure", "occupation"], ["snapshot_date", "tenure"], ["snapshot_date", "occupation"], ["snapshot_date"]],
        "snapshot_date", "tenure", "occupation",
    ).agg(*(F.sum(c).alias(c) for c in sums))
    share = lambda part: F.when(F.col("balance") != 0, F.col(part) / F.col("balance"))
    return totals.select(
        "snapshot_date", "tenure", "occupation", *sums, share("balance_30").alias("par_30"), share("balance_90").alias("par_90")
    )


def profile_history(attribute_history: DataFrame, financial_history: DataFrame) -> DataFrame:
    """One row for each period of a customer in which neither history has a newer record.

    The row holds the newest record of both histories, as delivered. Of different
    records with one date, the same is taken throughout.
    """
    sides = {"attributes": attribute_history, "financials": financial_history}
    values = {name: [c for c in side.columns if c not in ("Customer_ID", "snapshot_date")] for name, side in sides.items()}
    record = {name: F.struct("snapshot_date", *values[name]) for name in sides}
    dated = {name: parse_dates(side, ["snapshot_date"]).where("snapshot_date is not null") for name, side in sides.items()}
    rows = dated["attributes"].select("Customer_ID", F.col("snapshot_date").alias("valid_from"), record["attributes"].alias("attributes"))
    rows = rows.unionByName(
        dated["financials"].select("Customer_ID", F.col("snapshot_date").alias("valid_from"), record["financials"].alias("financials")),
        allowMissingColumns=True,
    )
    dates = rows.groupBy("Customer_ID", "valid_from").agg(*(F.max(name).alias(name) for name in sides))
    own = Window.partitionBy("Customer_ID").orderBy("valid_from")
    newest = dates.select(
        "Customer_ID", "valid_from", F.date_sub(F.lead("valid_from").over(own), 1).alias("valid_to"),
        *(F.last(name, ignorenulls=True).over(own).alias(name) for name in sides),
    )
    shown = [c for name in sides for c in (F.col(f"{name}.snapshot_date").alias(f"{name}_date"), *(f"{name}.{v}" for v in values[name]))]
    return newest.select("Customer_ID", "valid_from", "valid_to", *shown)


def _other_loans(applied: DataFrame, silver_loans: DataFrame) -> DataFrame:
    """``applied`` with how many other loans the customer had by then, and their worst ``dpd``.

    The loans of a customer are summed up by month: how many are new, and the
    two worst, as one of them may be the loan itself. So a customer with very
    many loans has no more than a few numbers for each month.
    """
    monthly = silver_loans.groupBy(*LOAN, "snapshot_date").agg(F.coalesce(F.max("dpd"), F.lit(0)).alias("dpd"))
    first = monthly.groupBy(*LOAN).agg(F.min("snapshot_date").alias("first_seen"))
    month = ["Customer_ID", "snapshot_date"]
    worst = monthly.groupBy(*month).agg(F.max(F.struct("dpd", "loan_id")).alias("worst"))
    second = (
        monthly.join(worst, month).where("loan_id <> worst.loan_id").groupBy(*month).agg(F.max(F.struct("dpd", "loan_id")).alias("second"))
    )
    new = first.groupBy("Customer_ID", F.col("first_seen").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("new"))
    by_month = worst.join(second, month, "left").join(new, month, "left").groupBy("Customer_ID").agg(
        F.collect_list(F.struct("snapshot_date", "new", "worst", "second")).alias("months")
    )
    placed = join_hot_left(applied.join(first, LOAN, "left"), [by_month], ["Customer_ID"])
    return placed.withColumns({
        "other_loans": F.expr(
            "aggregate(filter(months, m -> m.snapshot_date <= application_date), 0L, (n, m) -> n + coalesce(m.new, 0L))"
            " - if(first_seen <= application_date, 1L, 0L)"
        ),
        "worst_other_dpd": F.expr(
            "aggregate(filter(months, m -> m.snapshot_date <= application_date), 0,"
            " (d, m) -> greatest(d, if(m.worst.loan_id = loan_id, m.second.dpd, m.worst.dpd)))"
        ),
    }).drop("months", "first_seen")


def application_features(
    silver_loans: DataFrame, labels: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame, months: list[dt.date]
) -> DataFrame:
    """What was known about each borrower when the loan started, and the label it got later, if any.

    One row for each loan that started in one of ``months``. Nothing dated
    after the start goes into a feature, and nothing missing is filled.
    """
    start = Window.partitionBy(*LOAN)
    dated = silver_loans.withColumn("application_date", F.min("loan_start_date").over(start)).where(F.col("application_date").isin(months))
    at_start = F.col("snapshot_date") == F.col("application_date")
    applied = dated.groupBy(*LOAN, "application_date").agg(
        F.max(F.when(at_start, F.nanvl("loan_amt", F.lit(None)))).alias("loan_amt"), F.max(F.when(at_start, F.col("tenure"))).alias("tenure")
    )
    applied = _other_loans(applied.join(labels.groupBy(*LOAN).agg(F.max("label").alias("label")), LOAN, "left"), silver_loans)
    key = ["Customer_ID", "application_date"]
    clicks = clickstream.select("Customer_ID", F.col("snapshot_date").alias("clickstream_date"), *config.FEATURE_COLUMNS)
    # One row for each customer and date, however many loans start then.
    newest = (
        applied.select(*key).distinct().join(clicks, "Customer_ID").where("clickstream_date <= application_date")
        .groupBy(*key).agg(F.max(F.struct("clickstream_date", *config.FEATURE_COLUMNS)).alias("click")).select(*key, "click.*")
    )
    as_of = [
        side.select("Customer_ID", F.col("processing_date").alias("application_date"), *columns)
        for side, columns in ((attributes, ATTRIBUTE_FEATURES), (financials, FINANCIAL_FEATURES))
    ]
    return join_hot_left(applied, [newest, *as_of], key).select(
        *LOAN, "application_date", "label", "loan_amt", "tenure", "other_loans", "worst_other_dpd", "clickstream_date",
        *config.FEATURE_COLUMNS, *(F.col(c).cast("double") if c == "Age" else c for c in ATTRIBUTE_FEATURES), *FINANCIAL_FEATURES,
    )

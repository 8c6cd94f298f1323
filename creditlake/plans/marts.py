"""Reporting marts over the silver loans and the label store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import config
from creditlake.functions import loans as ln


def default_rate_by_month(labels: DataFrame) -> DataFrame:
    """Share of labelled loans that defaulted, per snapshot month, in month order."""
    return (
        labels.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("label").cast("long").alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
        .orderBy("snapshot_date")
    )


def bad_rate_by_mob(
    loans: DataFrame, cutoff: dt.date = config.COHORT_CUTOFF, dpd: int = config.LABEL_DPD
) -> DataFrame:
    """Share of rows at least ``dpd`` days past due at each month on book, for loans
    started before ``cutoff``."""
    flag = ln.default_flag(F.col("dpd"), dpd)
    return (
        loans.where(F.col("loan_start_date") < F.lit(cutoff))
        .groupBy("mob")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg(flag).alias("bad_rate"))
        .orderBy("mob")
    )


def matured_loan_outcomes(
    loans: DataFrame,
    cutoff: dt.date = config.COHORT_CUTOFF,
    dpd: int = config.LABEL_DPD,
    instalment: int = config.OUTCOME_INSTALMENT,
) -> DataFrame:
    return loans.where(
        (F.col("loan_start_date") < F.lit(cutoff)) & (F.col("installment_num") == instalment)
    ).select("loan_id", "Customer_ID", "snapshot_date", "dpd", ln.default_flag(F.col("dpd"), dpd).alias("dpd_flag"))


def distinct_mobs(loans: DataFrame) -> DataFrame:
    return loans.select("snapshot_date", "mob").distinct()


def vintage_bad_rate(loans: DataFrame, dpd: int = config.LABEL_DPD) -> DataFrame:
    """Bad rate by loan start month (the vintage) and month on book."""
    flag = ln.default_flag(F.col("dpd"), dpd)
    return (
        loans.where(F.col("loan_start_date").isNotNull())
        .groupBy(F.col("loan_start_date").alias("vintage"), "mob")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg(flag).alias("bad_rate"))
    )

"""Whole monthly jobs: raw feeds through every layer into the table store.

Each layer is written once for all run months and the next layer reads the
written table back, which cuts the lineage between layers: a lost executor
recomputes from the last written layer, not from the raw feeds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import config, schemas
from creditlake.plans import bronze, gold, silver, validation
from creditlake.plans.monitoring import control_totals
from creditlake.sources.feeds import Feeds, read_feed_csv
from creditlake.sources.store import Store

SNAPSHOT = "snapshot_date"
PROCESSING = "processing_date"


#: The loan tables behind the labels and those behind the features.
LABEL_LOANS, FEATURE_LOANS = "loan_daily", "loan_features"


def write_bronze_loans(store: Store, feeds: Feeds, months: list[dt.date], table: str = LABEL_LOANS) -> DataFrame:
    return store.write(bronze.bronze_loans(feeds.loan_daily, months), "bronze", table, SNAPSHOT, months, in_place=True)


def write_silver_loans(store: Store, bronze_loans: DataFrame, months: list[dt.date], table: str = LABEL_LOANS) -> DataFrame:
    return store.write(silver.silver_loans(bronze_loans), "silver", table, SNAPSHOT, months, in_place=True)


def label_store_job(
    spark: SparkSession,
    landing_dir: str,
    store: Store,
    months: list[dt.date],
    dpd: int = config.LABEL_DPD,
    mob: int = config.LABEL_MOB,
) -> DataFrame:
    """Raw loans to bronze, silver and the gold label store for the run months."""
    feeds = Feeds(spark, landing_dir)
    bronze_loans = write_bronze_loans(store, feeds, months)
    silver_loans = write_silver_loans(store, bronze_loans, months)
    return store.write(gold.label_store(silver_loans, dpd, mob), "gold", "label_store", SNAPSHOT, months)


def feature_store_job(
    spark: SparkSession,
    landing_dir: str,
    store: Store,
    months: list[dt.date],
    mob: int = config.LABEL_MOB,
) -> DataFrame:
    """The four feeds through bronze and silver into the gold feature store."""
    feeds = Feeds(spark, landing_dir)
    bronze_loans = write_bronze_loans(store, feeds, months, FEATURE_LOANS)
    silver_loans = write_silver_loans(store, bronze_loans, months, FEATURE_LOANS)
    b_click = store.write(
        bronze.bronze_clickstream(feeds.clickstream_monthly, months), "bronze", "clickstream", SNAPSHOT, months, in_place=True
    )
    b_attr = store.write(
        bronze.bronze_latest_state(feeds.attribute_history, months), "bronze", "attributes", PROCESSING, months, in_place=True
    )
    b_fin = store.write(
        bronze.bronze_latest_state(feeds.financial_history, months), "bronze", "financials", PROCESSING, months, in_place=True
    )
    s_click = store.write(silver.silver_clickstream(b_click), "silver", "clickstream", SNAPSHOT, months, in_place=True)
    s_attr = store.write(silver.silver_attributes(b_attr), "silver", "attributes", PROCESSING, months, in_place=True)
    s_fin = store.write(silver.silver_financials(b_fin), "silver", "financials", PROCESSING, months, in_place=True)
    features = gold.feature_store(s_click, silver_loans, s_attr, s_fin, mob)
    return store.write(features, "gold", "feature_store", SNAPSHOT, months, in_place=True)


def csv_ingest_job(spark: SparkSession, delivery_dir: str, store: Store) -> DataFrame:
    """Lands the main feeds, delivered as headed CSV, in monthly bronze tables.

    Dates are typed, and the delivered text is kept beside them (as
    ``<name>_text``), so that no row is lost over an unreadable date. Returns the
    control totals by feed and date of what has landed, to compare with the
    sender's figures.
    """
    landed = {}
    for name in schemas.MAIN_FEEDS:
        feed = read_feed_csv(spark, os.path.join(delivery_dir, f"{name}.csv"), name)
        dates = bronze.date_columns(feed)
        typed = bronze.parse_dates(feed.withColumns({f"{c}_text": F.col(c) for c in dates}), dates)
        path = store.path("bronze", name)
        typed.hint("rebalance", F.col(SNAPSHOT)).write.mode("overwrite").partitionBy(SNAPSHOT).parquet(path)
        stored = spark.read.schema(typed.schema).parquet(path)
        landed[name] = stored.select(*(F.col(f"{c}_text").alias(c) if c in dates else c for c in feed.columns))
    return control_totals(landed)


def datamart_job(
    spark: SparkSession, landing_dir: str, store: Store, months: list[dt.date]
) -> DataFrame:
    """All twelve tables for the run months, then the validation report.

    They are bronze and silver loans for the labels, bronze and silver tables of
    the four feeds for the features, and the two gold stores.
    """
    labels = label_store_job(spark, landing_dir, store, months)
    features = feature_store_job(spark, landing_dir, store, months)
    report = validation.store_validation(spark, features, labels)
    path = os.path.join(store.root, "reports", "store_validation")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

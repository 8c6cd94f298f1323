"""Streaming ingest, labelling, session roll-up and scoring."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake import schemas
from creditlake.functions.clickstream import exact_sum_parts, truncated_mean_of
from creditlake.functions.dates import parse_feed_date
from creditlake.ml import scoring
from creditlake.ml.boosting import BoostedTrees
from creditlake.plans import bronze, gold, silver


def read_feed_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw feed as a stream of appended Parquet files under ``source``."""
    reader = spark.readStream.schema(schemas.RAW_FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _append(df: DataFrame, sink: str, checkpoint: str, partition_cols: list[str], available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_cols)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loan_bronze_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, months: list[dt.date],
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Loan rows appended into bronze snapshot-month partitions as they arrive.

    Each row lands in its own month whenever it arrives; the transformation
    is row-local, so no state is kept beyond the file sink's commit log.
    """
    raw = read_feed_stream(spark, source, "loan_daily", max_files_per_trigger)
    return _append(bronze.bronze_loans(raw, months), sink, checkpoint, ["snapshot_date"], available_now)


def label_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, months: list[dt.date],
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Six-month default labels emitted from each arriving loan row alone."""
    raw = read_feed_stream(spark, source, "loan_daily", max_files_per_trigger)
    labels = gold.label_store(silver.silver_loans(bronze.bronze_loans(raw, months)))
    return _append(labels, sink, checkpoint, ["snapshot_date"], available_now)


def session_partials_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per micro-batch, mergeable partial sums and counts per customer and month.

    Each batch is aggregated on its own and written to its batch's folder,
    replacing whatever an interrupted attempt of the same batch left there.
    No state grows with the number of customers or months, and a session
    filed long after later months simply adds to its own month's partials.
    """
    raw = read_feed_stream(spark, source, "web_sessions", max_files_per_trigger)
    rows = raw.withColumn("_day", parse_feed_date(F.col("snapshot_date"))).where(F.col("_day").isNotNull())
    rows = rows.withColumn("snapshot_date", F.add_months(F.trunc("_day", "MM"), 1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("customer_id", "snapshot_date").agg(
            *exact_sum_parts(F.col("session_duration"), "duration"),
            F.sum("page_views").alias("page_views_sum"),
            F.count("page_views").alias("page_views_n"),
            *exact_sum_parts(F.col("time_on_site"), "time"),
        )
        partial.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def session_rollup(partials: DataFrame) -> DataFrame:
    """Merge the partials into the monthly roll-up."""
    parts = [
        "duration_total", "duration_fit", "duration_n", "page_views_sum", "page_views_n", "time_total", "time_fit", "time_n",
    ]
    merged = partials.groupBy("customer_id", "snapshot_date").agg(*[F.try_sum(c).alias(c) for c in parts])
    return merged.select(
        "customer_id",
        truncated_mean_of(F.col("duration_total"), F.col("duration_fit"), F.col("duration_n")).alias(
            "session_duration"
        ),
        F.when(F.col("page_views_n") > 0, F.col("page_views_sum")).try_cast("int").alias("page_views"),
        truncated_mean_of(F.col("time_total"), F.col("time_fit"), F.col("time_n")).alias("time_on_site"),
        "snapshot_date",
    )


def scoring_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fitted: BoostedTrees, scaler: dict,
    model_name: str, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score clickstream rows with a saved model as they land."""
    raw = read_feed_stream(spark, source, "clickstream_monthly", max_files_per_trigger)
    rows = raw.withColumn("snapshot_date", parse_feed_date(F.col("snapshot_date"))).where(
        F.col("snapshot_date").isNotNull()
    )
    return _append(scoring.predictions(fitted, scaler, rows, model_name), sink, checkpoint, ["snapshot_date"], available_now)

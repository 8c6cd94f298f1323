"""Reports that watch the feeds, the features and the loan book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import config
from creditlake.functions.dates import parse_feed_date
from creditlake.operators.auc import auc_by_group
from creditlake.operators.ordered import running_sums_before
from creditlake.plans.bronze import date_columns, parse_dates

NUMBERS = (T.IntegerType, T.LongType, T.DoubleType)
#: The least share that a bin counts with in the stability index.
LEAST_SHARE = 0.0001


def control_totals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values, text length and the sum of all numbers of each feed and date.

    Figures that the sender of a feed can compare with its own. Rows whose date
    can't be read share one row with a NULL date. NULL, NaN and empty text are
    missing.
    """
    reports = []
    for name, feed in feeds.items():
        texts = [F.col(f.name) for f in feed.schema if isinstance(f.dataType, T.StringType)]
        numbers = [F.nanvl(F.col(f.name).cast("double"), F.lit(None)) for f in feed.schema if isinstance(f.dataType, NUMBERS)]
        zero = F.lit(0).cast("long")
        missing = sum((F.when(F.coalesce(F.length(c), zero) == 0, 1).otherwise(0) for c in texts), zero)
        missing = sum((F.when(c.isNull(), 1).otherwise(0) for c in numbers), missing)
        reports.append(
            feed.groupBy(parse_feed_date(F.col("snapshot_date")).alias("snapshot_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(missing).alias("missing"),
                F.sum(sum((F.coalesce(F.length(c), zero) for c in texts), zero)).alias("text_characters"),
                F.sum(sum((F.coalesce(c, F.lit(0.0)) for c in numbers), F.lit(0.0))).alias("number_total"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def restatements(feeds: dict[str, DataFrame], record_ids: dict[str, str]) -> DataFrame:
    """Records that a feed delivered with different values, and the columns that changed.

    A record is an id and a snapshot date. NULL equals NULL and NaN equals NaN;
    rows that differ only in how a date is written are the same.
    """
    reports = []
    for name, feed in feeds.items():
        key = [record_ids[name], "snapshot_date"]
        rows = parse_dates(feed, date_columns(feed)).where("snapshot_date is not null").distinct()
        values = sorted(c for c in feed.columns if c not in key)
        n = F.count(F.lit(1))
        changed = [
            F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n)), F.lit(c)).alias(f"changed_{k}")
            for k, c in enumerate(values)
        ]
        versions = rows.groupBy(*key).agg(n.alias("versions"), *changed).where("versions > 1")
        reports.append(
            versions.select(
                F.lit(name).alias("table_name"),
                F.col(key[0]).alias("record_id"),
                "snapshot_date",
                "versions",
                F.array_compact(F.array(*(f"changed_{k}" for k in range(len(values))))).alias("changed_columns"),
            )
        )
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def feature_separation(
    loans: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame,
    dpd: int = config.LABEL_DPD, mob: int = config.LABEL_MOB,
) -> DataFrame:
    """How well each numeric column alone separates the defaulted loans from the others.

    A feature that separates them nearly perfectly was probably recorded after
    the outcome. The silver tables are joined on customer and month, missing
    values count as 0, and the AUC of all columns comes from one pass over the
    counts of their values.
    """
    keys = ["Customer_ID", "snapshot_date"]
    by_month = lambda table: table.drop("snapshot_date").withColumnRenamed("processing_date", "snapshot_date")
    sides = [loans.where(F.col("mob") == mob), clickstream, by_month(attributes), by_month(financials)]
    features = [f.name for side in sides for f in side.schema if isinstance(f.dataType, NUMBERS)]
    label = F.when(F.col("dpd") >= dpd, 1).otherwise(0).alias("label")
    numbers = [side.select(*keys, *(f.name for f in side.schema if isinstance(f.dataType, NUMBERS))) for side in sides]
    joined = numbers[0]
    for side in numbers[1:]:
        joined = joined.join(side, keys, "left")
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in features))
    long = joined.select(label, F.explode(values).alias("v")).select("label", "v.*")
    return auc_by_group(long, "label", "value", ["feature"]).select(
        "feature", "n", "positives", "auc", F.abs(2 * F.col("auc") - 1).alias("separation")
    )


def value_counts(clickstream_raw: DataFrame, features: list[str]) -> DataFrame:
    """How often each feature has each value on each date: ``snapshot_date``, ``feature``, ``value``, ``n``; NaN is NULL."""
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c), F.lit(None)).alias("value")) for c in features))
    dated = clickstream_raw.select(parse_feed_date(F.col("snapshot_date")).alias("snapshot_date"), F.explode(values).alias("v"))
    return dated.select("snapshot_date", "v.*").groupBy("snapshot_date", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(counts: DataFrame, baseline: tuple[dt.date, dt.date], months: list[dt.date], bins: int = 10) -> DataFrame:
    """Population stability index of every feature in each of ``months`` against the baseline dates.

    ``counts`` is a stored result of :func:`value_counts`. Bins hold equal
    shares of the baseline's values, cut at exact quantiles; missing values
    have a bin of their own.
    """
    start, end = baseline
    before = counts.where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
    known = before.where("value is not null").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    totals = known.groupBy("feature").agg(F.sum("n").alias("total"))
    reached = running_sums_before(known, "value", ["n"], ["feature"]).join(F.broadcast(totals), "feature")
    through = (F.col("n_before") + F.col("n")) * bins
    cuts = reached.groupBy("feature").agg(
        F.array_distinct(F.array(*(F.min(F.when(through >= k * F.col("total"), F.col("value"))) for k in range(1, bins)))).alias("cuts")
    )
    # One row for each feature.
    placed = counts.join(F.broadcast(cuts), "feature", "left")
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("value")))
    placed = placed.withColumn("bin", F.when(F.col("value").isNull(), -1).otherwise(below))

    def shares(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        n = rows.groupBy(*by, "bin").agg(F.sum("n").alias("n"))
        whole = F.sum("n").over(Window.partitionBy(*by))
        return n.select(*by, "bin", (F.col("n") / whole).alias(name), whole.alias(f"{name}_rows"))

    base = shares(placed.where(F.col("snapshot_date").between(F.lit(start), F.lit(end))), ["feature"], "e")
    months_of = shares(placed.where(F.col("snapshot_date").isin(months)), ["snapshot_date", "feature"], "a")
    whole = months_of.groupBy("snapshot_date", "feature").agg(F.max("a_rows").alias("rows"))
    # From here on there is one row for each month, feature and bin at most.
    every = whole.join(base, "feature").select("snapshot_date", "feature", "bin").union(months_of.select("snapshot_date", "feature", "bin")).distinct()
    pairs = every.join(base, ["feature", "bin"], "left").join(months_of, ["snapshot_date", "feature", "bin"], "left")
    e, a = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("e", "a"))
    index = pairs.groupBy("snapshot_date", "feature").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))
    return whole.join(index, ["snapshot_date", "feature"]).select("snapshot_date", "feature", "rows", "psi")


def roll_rates(silver_loans: DataFrame) -> DataFrame:
    """How loans move between numbers of missed instalments from one month to the next.

    A loan's repeated or restated rows count once a month, by the worst. A loan
    without a row in the month before is left out of that month.
    """
    monthly = silver_loans.groupBy("loan_id", "snapshot_date").agg(F.max("installments_missed").alias("missed_after"))
    own = Window.partitionBy("loan_id").orderBy("snapshot_date")
    moves = monthly.select(
        "snapshot_date", "missed_after", F.lag("missed_after").over(own).alias("missed_before"),
        F.lag("snapshot_date").over(own).alias("month_before"),
    ).where(F.col("month_before") == F.add_months("snapshot_date", -1))
    counts = moves.groupBy("snapshot_date", "missed_before", "missed_after").agg(F.count(F.lit(1)).alias("loans"))
    together = F.sum("loans").over(Window.partitionBy("snapshot_date", "missed_before"))
    return counts.select("snapshot_date", "missed_before", "missed_after", "loans", (F.col("loans") / together).alias("roll_rate"))

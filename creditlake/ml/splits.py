"""Modelling windows, out-of-time tagging and seeded stratified splits.

The stratified split ranks each class's rows by a seeded hash of the row
itself, so the split depends only on the seed and the data, never on
partitioning or row order. Ranks come from running counts in hash order
over hash buckets (:mod:`creditlake.operators.ordered`), never from a window
over a whole class, which would put half the table into one task.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake import config
from creditlake.functions.dates import add_months
from creditlake.operators.ordered import running_sums_before


def modelling_windows(
    train_date: dt.date, train_test_months: int = config.TRAIN_TEST_MONTHS, oot_months: int = config.OOT_MONTHS
) -> dict[str, dt.date]:
    """Out-of-time window: the ``oot_months`` before the train date; train/test
    pool: the ``train_test_months`` before that. Bounds are inclusive."""
    oot_start = add_months(train_date, -oot_months)
    return {
        "train_test_start": add_months(oot_start, -train_test_months),
        "train_test_end": oot_start - dt.timedelta(days=1),
        "oot_start": oot_start,
        "oot_end": train_date - dt.timedelta(days=1),
    }


def out_of_time_split(df: DataFrame, windows: dict[str, dt.date], date_col: str = "snapshot_date") -> DataFrame:
    d = F.col(date_col)
    split = F.when(d.between(F.lit(windows["train_test_start"]), F.lit(windows["train_test_end"])), "train_test").when(
        d.between(F.lit(windows["oot_start"]), F.lit(windows["oot_end"])), "oot"
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def _ranked_within_class(pool: DataFrame, label_col: str, seed: int) -> DataFrame:
    """Each row with its 0-based rank inside its class by seeded row hash.

    Exact repeats of a row are interchangeable; they are counted once and
    expanded again, each copy with its own rank.
    """
    cols = pool.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    groups = pool.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    groups = groups.withColumn("_h", h).withColumn("_order", F.struct(F.col("_h"), *[F.col(c) for c in cols]))
    ranked = running_sums_before(groups, "_order", ["_copies"], [label_col], key_col="_h")
    return ranked.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).select(
        *cols, (F.col("_copies_before") + F.col("_copy")).alias("_rank")
    )


def _test_quota(pool: DataFrame, label_col: str, fraction: float) -> DataFrame:
    """Per class, how many of its rows go to test.

    The total is ``ceil(fraction x n)``; each class gets the floor of its
    share, and the classes with the largest remainders one more, so every
    class is within one row of its exact share. Integer arithmetic only.
    """
    frac = Fraction(fraction).limit_denominator(10000)
    num, den = frac.numerator, frac.denominator
    counts = pool.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    scaled = F.col("_n") * num
    counts = counts.withColumns({"_base": F.floor(scaled / den).cast("long"), "_rem": (scaled % den).cast("long")})
    everything = Window.partitionBy()
    total = F.floor((F.sum("_n").over(everything) * num + den - 1) / den)
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label_col).asc_nulls_first())
    counts = counts.withColumn("_extra", total - F.sum("_base").over(everything))
    counts = counts.withColumn("_pos", F.row_number().over(order) - 1)
    quota = F.col("_base") + F.when(F.col("_pos") < F.col("_extra"), 1).otherwise(0)
    return counts.select(label_col, quota.alias("_quota"))


def stratified_split(
    df: DataFrame,
    label_col: str = "label",
    fraction: float = config.TEST_FRACTION,
    seed: int = config.SPLIT_SEED,
    pool_split: str = "train_test",
) -> DataFrame:
    """Split the ``pool_split`` rows into train and test, keeping the label mix;
    other rows keep their split."""
    pool = df.where(F.col("split") == pool_split).drop("split")
    rest = df.where(F.col("split") != pool_split)
    ranked = _ranked_within_class(pool, label_col, seed)
    # The quota table has one row per class.
    quota = F.broadcast(_test_quota(pool, label_col, fraction))
    tagged = ranked.join(quota, label_col, "left").withColumn(
        "split", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")
    )
    return tagged.select(*df.columns).unionByName(rest.select(*df.columns))


def stratified_folds(df: DataFrame, label_col: str, folds: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..folds-1, dealing each class's hash-ordered rows round-robin."""
    ranked = _ranked_within_class(df, label_col, seed)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def split_stats(df: DataFrame, label_col: str = "label") -> DataFrame:
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.avg(label_col), 2).alias("label_rate")
    )

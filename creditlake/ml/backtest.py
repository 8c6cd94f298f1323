"""Backtesting the default model: how well would it have done at earlier train dates?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import config
from creditlake.ml import model as mdl
from creditlake.ml import splits, training
from creditlake.ml.boosting import window_scores
from creditlake.operators.auc import auc_by_group

FEATURES = config.FEATURE_COLUMNS
WINDOWS = "model int, train_date date, train_start date, train_end date, oot_start date, oot_end date"


def _in_windows(rows: DataFrame, windows: list[dict]) -> DataFrame:
    """Each row once for every model that it serves, with ``model`` and ``fold`` (0: learnt from, 1: tested on)."""
    day = F.col("snapshot_date")
    uses = [
        F.when(day.between(F.lit(w[start]), F.lit(w[end])), F.struct(F.lit(k).alias("model"), F.lit(fold).alias("fold")))
        for k, w in enumerate(windows)
        for fold, (start, end) in enumerate([("train_test_start", "train_test_end"), ("oot_start", "oot_end")])
    ]
    return rows.withColumn("use", F.explode(F.array_compact(F.array(*uses)))).select("*", "use.*").drop("use")


def _scaled(rows: DataFrame) -> DataFrame:
    """The features standardised with the statistics of each model's own training rows."""
    valid = lambda c: F.when(~F.isnan(c), F.col(c))
    statistics = [f(valid(c)).alias(f"{name}_{c}") for c in FEATURES for name, f in (("m", F.avg), ("s", F.stddev_pop))]
    # Rounded, so that the order in which partitions are added up doesn't show.
    short = lambda name: F.format_string("%.10e", F.coalesce(name, F.lit(0.0))).cast("double").alias(name)
    # One row for each train date.
    fitted = rows.where("fold = 0").groupBy("model").agg(*statistics)
    fitted = F.broadcast(fitted.select("model", *(short(f"{name}_{c}") for c in FEATURES for name in "ms")))
    # Without rows to learn from there are no statistics; values then stay as they are.
    mean, spread = lambda c: F.coalesce(f"m_{c}", F.lit(0.0)), lambda c: F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0))
    scaled = [((valid(c) - mean(c)) / spread(c)).alias(f"{c}_scaled") for c in FEATURES]
    return rows.join(fitted, "model", "left").select("model", "fold", "label", *scaled)


def walk_forward(
    labels: DataFrame,
    clickstream_raw: DataFrame,
    train_dates: list[dt.date],
    setting: mdl.Setting = mdl.DEFAULT_SETTING,
    seed: int = config.SPLIT_SEED,
) -> DataFrame:
    """Refits the default model at each train date and tests it on the two months after its training window.

    Returns one row for each train date: its windows, the number and the mean label
    of the rows in both, and AUC and Gini on the later ones. All models are
    fitted in one run. A date's row depends only on rows before that date.
    """
    windows = [splits.modelling_windows(t) for t in train_dates]
    whole = {"train_test_start": min(w["train_test_start"] for w in windows), "oot_end": max(w["oot_end"] for w in windows)}
    spark = labels.sparkSession
    rows = _scaled(_in_windows(training.training_set(labels, clickstream_raw, whole), windows)).persist()
    scored = window_scores(rows, mdl.SCALED, setting, len(windows), seed)
    chances = scored.withColumn("p_default", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    quality = auc_by_group(chances, "label", "p_default", ["model"]).select("model", F.col("auc").alias("auc_oot"), F.col("gini").alias("gini_oot"))
    sides = [(0, "train"), (1, "oot")]
    counts = rows.groupBy("model").agg(
        *(F.count(F.when(F.col("fold") == fold, 1)).alias(f"{side}_rows") for fold, side in sides),
        *(F.avg(F.when(F.col("fold") == fold, F.col("label"))).alias(f"{side}_label_rate") for fold, side in sides),
    )
    table = [
        (k, t, w["train_test_start"], w["train_test_end"], w["oot_start"], w["oot_end"])
        for k, (t, w) in enumerate(zip(train_dates, windows))
    ]
    return (
        spark.createDataFrame(table, WINDOWS)
        .join(counts, "model", "left")
        .join(quality, "model", "left")
        .select(
            "train_date", "train_start", "train_end", "oot_start", "oot_end",
            *(F.coalesce(f"{side}_rows", F.lit(0)).cast("long").alias(f"{side}_rows") for _, side in sides),
            "train_label_rate", "oot_label_rate", "auc_oot", "gini_oot",
        )
    )

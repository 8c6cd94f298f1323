"""Batch scoring with a saved model and monitoring of scored months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.ml import model as mdl
from creditlake.ml.boosting import BoostedTrees
from creditlake.operators.auc import auc_by_group
from creditlake.operators.ordered import running_sums_before


def predictions(fitted: BoostedTrees, scaler: dict, clickstream: DataFrame, model_name: str) -> DataFrame:
    """One prediction per clickstream row: scaled with the saved train statistics, then scored."""
    scored = mdl.score(fitted, mdl.apply_scaler(clickstream, scaler), "model_predictions")
    return scored.select(
        "Customer_ID", "snapshot_date", F.lit(model_name).alias("model_name"), "model_predictions"
    )


def reasons(fitted: BoostedTrees, scaled: DataFrame) -> DataFrame:
    """For each scaled clickstream row, its prediction and the features that raise it, largest effect first.

    A feature's effect is what the prediction loses if that feature alone takes
    its train mean. Features without an effect above 0 are left out.
    """
    used = fitted.features()
    number = {f"{c}_scaled": k for k, c in enumerate(mdl.FEATURES)}
    named = F.transform(
        F.arrays_zip(F.col("changes").alias("effect"), F.array(*(F.lit(number[c]) for c in used)).cast("array<int>").alias("at")),
        lambda e: F.struct((-e["effect"]).alias("rank"), e["at"].alias("at")),
    )
    raised = F.array_sort(F.filter(named, lambda e: e["rank"] < 0))
    names = F.array(*(F.lit(c) for c in mdl.FEATURES))
    scored = mdl.score(fitted, scaled, "model_predictions").withColumn("changes", fitted.effects(scaled.sparkSession))
    return scored.withColumn("raised", raised).select(
        "Customer_ID", "snapshot_date", "model_predictions",
        F.transform("raised", lambda e: F.get(names, e["at"])).alias("reasons"),
        F.transform("raised", lambda e: -e["rank"]).alias("effects"),
    )


def with_outcomes(predictions_df: DataFrame, labels: DataFrame) -> DataFrame:
    """The predictions whose customer has a label in the same month, with that label."""
    return predictions_df.join(labels.select("Customer_ID", "snapshot_date", "label"), ["Customer_ID", "snapshot_date"])


def auc_by_month(predictions_df: DataFrame, labels: DataFrame) -> DataFrame:
    # Ranking reads the joined rows several times.
    return auc_by_group(with_outcomes(predictions_df, labels).persist(), "label", "model_predictions", ["snapshot_date"])


def cutoff_table(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Bad rate by band of predicted risk, and what approving all bands up to each would mean.

    ``scored`` has ``model_predictions`` and ``label``. Band 1 is the safest; each
    holds about the same number of rows, and equal predictions share a band.
    """
    counts = scored.groupBy("model_predictions").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).persist()
    total = F.broadcast(counts.agg(F.sum("n").alias("total")).withColumn("one", F.lit(1)))
    placed = running_sums_before(counts, "model_predictions", ["n"]).withColumn("one", F.lit(1)).join(total, "one")
    n_bad, score = F.sum("bad"), F.col("model_predictions")
    by_band = placed.groupBy((F.floor(F.col("n_before") * bands / F.col("total")) + 1).cast("int").alias("band")).agg(
        F.sum("n").alias("loans"), n_bad.alias("defaults"), F.min(score).alias("min_score"), F.max(score).alias("max_score")
    )
    # One row for each band.
    safer = Window.orderBy("band")
    approved, everything = F.sum("loans").over(safer), F.sum("loans").over(Window.partitionBy())
    return by_band.select(
        "band", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("bad_rate"), "min_score", "max_score",
        (approved / everything).alias("approved_share"),
        (F.sum("defaults").over(safer) / approved).alias("approved_bad_rate"),
    )

"""Forecasting default for loans that are too young to have an outcome."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import config
from creditlake.ml import model as mdl
from creditlake.ml.boosting import BoostedTrees, fit_trees


def forecast_defaults(applications: DataFrame, run_date: dt.date, seed: int = config.SPLIT_SEED) -> tuple[BoostedTrees, DataFrame]:
    """A model of the labels known on ``run_date``, and its forecasts for the loans of the last six months.

    ``applications`` has what was known when each loan started and the labels
    known on ``run_date``. All its numbers are inputs; missing ones may stay so.
    """
    inputs = [f.name for f in applications.schema if isinstance(f.dataType, T.NumericType) and f.name != "label"]
    rows = applications.select("loan_id", "Customer_ID", "application_date", "label", *(F.col(c).cast("double").alias(c) for c in inputs))
    finished = F.col("application_date") <= F.add_months(F.lit(run_date), -config.LABEL_MOB)
    fitted = fit_trees(rows.where(finished & F.col("label").isNotNull()).select(*inputs, "label"), inputs, mdl.DEFAULT_SETTING, seed)
    young = rows.where(~finished & (F.col("application_date") <= F.lit(run_date)))
    return fitted, mdl.score(fitted, young).select("loan_id", "Customer_ID", "application_date", "p_default")

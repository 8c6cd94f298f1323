"""The month spine that drives every monthly backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """First days of months from ``start``'s month through ``end``, inclusive.

    Empty when ``end`` precedes the first day of ``start``'s month (a plain
    ``sequence`` would raise on reversed bounds).
    """
    first = F.trunc(F.lit(start), "MM")
    last = F.lit(end)
    seq = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return spark.range(1).select(F.explode(seq).alias(name))


def in_months(c: Column, months: list[dt.date]) -> Column:
    """``c`` is one of the run months (a literal list, so it folds into the scan)."""
    return c.isin(list(months))

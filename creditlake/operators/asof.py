"""Latest-record selection: as-of a run month, unbounded, and within a month.

The as-of form answers "each key's newest record dated on or before D" for
every run month D at once, without joining every month to every earlier
record. Records are first reduced to one per key and effective month, which
bounds the rows per key by the calendar rather than by the data; each
survivor then knows when the next one takes over (``lead``) and is expanded
over just the run months it is current for. The output is exactly one row per
key and covered month.

Ties on the newest date are broken by taking the greatest record (values
compared left to right, NULL lowest), so reruns and repartitioning pick the
same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.dates import first_run_month_on_or_after


def latest_as_of(
    history: DataFrame,
    keys: list[str],
    date_col: str,
    months: list[dt.date],
    out_col: str = "processing_date",
) -> DataFrame:
    """For every run month D and key: the newest record dated on or before D.

    ``history`` holds parsed dates; rows with a NULL date are ignored. The
    record keeps its own ``date_col`` and gains ``out_col`` = D.
    """
    if not months:
        return history.limit(0).withColumn(out_col, F.lit(None).cast("date"))
    first, last = min(months), max(months)
    values = [c for c in history.columns if c not in keys and c != date_col]
    effective = first_run_month_on_or_after(F.col(date_col))
    reduced = (
        history.where(F.col(date_col).isNotNull() & (F.col(date_col) <= F.lit(last)))
        .groupBy(*keys, effective.alias("_from"))
        .agg(F.max(F.struct(F.col(date_col), *[F.col(c) for c in values])).alias("_r"))
    )
    w = Window.partitionBy(*keys).orderBy("_from")
    until = F.coalesce(F.add_months(F.lead("_from").over(w), -1), F.lit(last))
    start = F.greatest(F.col("_from"), F.lit(first))
    stop = F.least(F.col("_until"), F.lit(last))
    expanded = (
        reduced.withColumn("_until", until)
        .withColumn(
            out_col,
            F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))),
        )
        .where(F.col(out_col).isin(list(months)))
    )
    return expanded.select(*keys, *[F.col(f"_r.{c}") for c in [date_col] + values], out_col).select(
        *history.columns, out_col
    )


def latest_per_key(history: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Each key's newest record over the whole history, with no date bound."""
    values = [c for c in history.columns if c not in keys and c != date_col]
    return (
        history.where(F.col(date_col).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(date_col), *[F.col(c) for c in values])).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}") for c in [date_col] + values])
        .select(*history.columns)
    )


def latest_in_month(history: DataFrame, keys: list[str], date_col: str, month_col: str) -> DataFrame:
    """Per key and ``month_col`` value, the newest record of that group.

    A plain grouped aggregate: partial aggregation runs before the shuffle,
    so a key holding a large share of the rows costs no more than any other.
    """
    values = [c for c in history.columns if c not in keys and c not in (date_col, month_col)]
    return (
        history.groupBy(*keys, month_col)
        .agg(F.max(F.struct(F.col(date_col), *[F.col(c) for c in values])).alias("_r"))
        .select(*keys, month_col, *[F.col(f"_r.{c}") for c in [date_col] + values])
    )

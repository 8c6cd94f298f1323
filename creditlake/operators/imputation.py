"""Gap filling with per-group statistics.

Statistics are computed by one grouped aggregate over all columns (partial
aggregation before the shuffle) and joined back on the group key. The
statistics table has one row per group value (a month), so it is bounded by
the calendar and is broadcast; no window over a whole month is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """NULL, or NaN in a floating-point column."""
    return c.isNull() | F.isnan(c)


def impute_group_mean(df: DataFrame, columns: list[str], group_col: str) -> DataFrame:
    """Replace NULL or NaN in ``columns`` with that column's mean within the group.

    The mean ignores NULL and NaN and counts every delivered row, repeats
    too; a group with no value gets 0.0.
    """
    means = df.groupBy(group_col).agg(
        *[F.avg(F.when(~is_missing(F.col(c)), F.col(c))).alias(f"_mean_{c}") for c in columns]
    )
    joined = df.join(F.broadcast(means), on=group_col, how="left")
    filled = {
        c: F.when(is_missing(F.col(c)), F.coalesce(F.col(f"_mean_{c}"), F.lit(0.0))).otherwise(F.col(c))
        for c in columns
    }
    return joined.withColumns(filled).select(*df.columns)


def impute_group_median_outside(
    df: DataFrame,
    column: str,
    group_col: str,
    low: float,
    high: float,
    fallback: float,
    accuracy: int = 10000,
) -> DataFrame:
    """Replace values that are NULL or outside ``[low, high]`` with the group median.

    The median is taken over every non-NULL value of the group, out-of-range
    ones included, with ``percentile_approx`` (rank error at most
    1/``accuracy`` of the group size); a group with no value uses
    ``fallback``. The column becomes double.
    """
    medians = df.groupBy(group_col).agg(
        F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias("_median")
    )
    joined = df.join(F.broadcast(medians), on=group_col, how="left")
    value = F.col(column)
    bad = value.isNull() | (value < low) | (value > high)
    replaced = F.when(bad, F.coalesce(F.col("_median"), F.lit(float(fallback)))).otherwise(value.cast("double"))
    return joined.withColumn(column, replaced).select(*df.columns)

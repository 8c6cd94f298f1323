"""Row-wise statistics over the twenty clickstream features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_sum(cols: list[Column]) -> Column:
    """Left-to-right sum, the order the values are listed in."""
    return reduce(lambda a, b: a + b, cols)


def row_population_std(cols: list[Column], mean: Column) -> Column:
    """Square root of the mean squared deviation (divides by the count)."""
    return F.sqrt(row_sum([F.pow(c - mean, 2) for c in cols]) / F.lit(float(len(cols))))


def row_signed_sum(cols: list[Column], positive: bool) -> Column:
    keep = (lambda c: c > 0) if positive else (lambda c: c < 0)
    return row_sum([F.when(keep(c), c).otherwise(F.lit(0.0)) for c in cols])


def row_signed_count(cols: list[Column], positive: bool) -> Column:
    keep = (lambda c: c > 0) if positive else (lambda c: c < 0)
    return row_sum([F.when(keep(c), F.lit(1)).otherwise(F.lit(0)) for c in cols])


def high_engagement(fe_sum: Column, fe_mean: Column) -> Column:
    return F.when(fe_sum > F.lit(1.5) * fe_mean, F.lit(1)).otherwise(F.lit(0))


def engagement_variability(fe_std: Column, fe_mean: Column) -> Column:
    """Standard deviation over the mean, over 1 when the mean is 0."""
    return fe_std / F.when(fe_mean == 0, F.lit(1.0)).otherwise(fe_mean)


def exact_sum_parts(c: Column, prefix: str) -> list[Column]:
    """Aggregates of an exact mean that can be added up over parts of a group.

    ``<prefix>_total`` is the sum of the values as decimals, as they are written,
    so it doesn't depend on the order of the rows. ``<prefix>_n`` counts the
    values and ``<prefix>_fit`` those in the total. NULL and NaN are no values;
    one beyond 1e20 doesn't fit.
    """
    value = F.when(~F.isnan(c), c)
    exact = value.try_cast("decimal(38,18)")
    total = F.try_sum(exact)
    return [
        total.alias(f"{prefix}_total"),
        F.when(total.isNotNull(), F.count(exact)).otherwise(F.lit(0)).alias(f"{prefix}_fit"),
        F.count(value).alias(f"{prefix}_n"),
    ]


def truncated_mean_of(total: Column, fit: Column, count: Column) -> Column:
    """The mean truncated toward zero; NULL without values or if they don't fit.

    Truncating the total first changes nothing, as the count is whole.
    """
    whole, n = total.try_cast("long"), F.when((count > 0) & (fit == count), count)
    return F.round((whole - whole % n) / n).try_cast("int")

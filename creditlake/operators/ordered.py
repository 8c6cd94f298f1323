"""Running sums in a global order, computed without a single-task window.

A window ordered over a whole table (or a whole month) runs in one task.
Here the order is cut into buckets instead: bucket boundaries are
approximate quantiles of a numeric key that ascends with the order, taken by
one aggregate and kept as literals (at most a few hundred numbers), so the
bucket of a row is a pure function of its key and every use of it agrees. A
grouped aggregate gives each bucket's totals (at most one row per bucket and
group), a small window over those gives each bucket's offset, and a window
within each bucket adds the local running sum. Work and memory per task are
bounded by the bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_BUCKETS = 1000


def bucket_of(key: Column, bounds: list) -> Column:
    """The number of ``bounds`` strictly below ``key``: a balanced search of literals."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > F.lit(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds))


def bucket_bounds(df: DataFrame, key_col: str, buckets: int) -> list:
    """Distinct approximate ``1/buckets`` quantiles of ``key_col``."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(key_col), probs, 10000).alias("q")).first()
    return sorted(set(row["q"] or []))


def running_sums_before(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    group_cols: list[str] | None = None,
    key_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same group that come
    strictly earlier by ``order_col``.

    ``key_col`` is a numeric column that never decreases along the order
    (``order_col`` itself when it is numeric). ``df`` must hold one row per
    (group, order value), and ``group_cols`` must have few distinct values
    (months, classes), since the bucket totals are broadcast. ``df`` is read
    three times (bounds, totals, local sums), so pass a table that is cheap
    to recompute: an aggregate over stored or cached data.
    """
    group_cols = list(group_cols or [])
    key_col = key_col or order_col
    spark = df.sparkSession
    n = min(MAX_BUCKETS, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = bucket_bounds(df, key_col, n)
    bucketed = df.withColumn("_bucket", bucket_of(F.col(key_col), bounds))
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[(F.sum(f"_t_{c}").over(wb) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in sum_cols],
    )
    wl = Window.partitionBy("_bucket", *group_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.select("*", *[(F.sum(c).over(wl) - F.col(c)).alias(f"_l_{c}") for c in sum_cols])
    out = local.join(F.broadcast(offsets), on=[*group_cols, "_bucket"], how="inner")
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_before") for c in sum_cols]
    )

"""Exact quantiles and box-plot summaries without collecting a group.

Values are counted per distinct value, and running counts in value order
(:mod:`creditlake.operators.ordered`) give each distinct value the span of
ranks it covers. A quantile at position ``p x (n - 1)`` then reads the values
at the two neighbouring ranks and interpolates linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.ordered import running_sums_before


def box_plot_summary(values: DataFrame, value_col: str, probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """One row: n, q1, median, q3, fences at 1.5 IQR, whiskers and outlier counts.

    NULL values are dropped; repeats count.
    """
    counts = values.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    ranked = running_sums_before(counts, "_v", ["_c"])
    total = counts.agg(F.sum("_c").alias("_n")).withColumn("_k", F.lit(1))
    spans = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    lo_rank = F.col("_c_before")
    hi_rank = F.col("_c_before") + F.col("_c") - 1

    def value_at(rank):
        return F.max(F.when((lo_rank <= rank) & (rank <= hi_rank), F.col("_v")))

    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("_n") - 1)
        aggs += [value_at(k).alias(f"_a{i}"), value_at(k1).alias(f"_b{i}"), F.first(pos - k).alias(f"_f{i}")]
    qs = spans.groupBy().agg(*aggs)
    qcols = []
    for i in range(len(probabilities)):
        a, b, f = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_f{i}")
        qcols.append((a + (b - a) * f).alias(f"_q{i}"))
    qs = qs.select(F.col("_n"), *qcols)
    q1, med, q3 = F.col("_q0"), F.col("_q1"), F.col("_q2")
    fences = qs.select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(1.5) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(1.5) * (q3 - q1)).alias("upper_fence"),
    ).withColumn("_k", F.lit(1))
    v, c = F.col("_v"), F.col("_c")
    tails = counts.withColumn("_k", F.lit(1)).join(F.broadcast(fences), "_k").groupBy("_k").agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        F.sum(F.when(v < F.col("lower_fence"), c).otherwise(0)).cast("long").alias("outliers_low"),
        F.sum(F.when(v > F.col("upper_fence"), c).otherwise(0)).cast("long").alias("outliers_high"),
    )
    out = fences.join(tails, "_k", "left")
    return out.select(
        "n", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high",
        F.coalesce(F.col("outliers_low"), F.lit(0)).cast("long").alias("outliers_low"),
        F.coalesce(F.col("outliers_high"), F.lit(0)).cast("long").alias("outliers_high"),
    )

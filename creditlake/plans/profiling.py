"""Profiles of the raw feeds: shape, missing values, histograms, top values,
rows per date and a box-plot summary.

Every profile is a grouped aggregate over an unpivoted table: one scan per
feed, partial aggregation before the shuffle, and results bounded by the
column count (or by 30 bins, or 10 values, per column).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.dates import parse_feed_date

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): row count, column count, position and stored type."""
    parts = []
    for name, df in tables.items():
        fields = [(name, f.name, i + 1, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
        schema_rows = spark.createDataFrame(
            fields, "table_name string, column_name string, column_position int, data_type string"
        )
        counts = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        parts.append(
            schema_rows.join(F.broadcast(counts), "table_name").select(
                "table_name", "column_name", F.col("rows").cast("long").alias("rows"),
                F.lit(len(fields)).cast("int").alias("columns"), "column_position", "data_type",
            )
        )
    return _union(parts)


def _missing(field: T.StructField):
    c = F.col(field.name)
    cond = c.isNull() | F.isnan(c) if isinstance(field.dataType, FLOATING) else c.isNull()
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows that are NULL, or NaN in a floating-point column."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        one = df.agg(*[_missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
        pairs = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(fields))
        parts.append(
            one.selectExpr(f"'{name}' AS table_name", f"stack({len(fields)}, {pairs}) AS (column_name, missing)")
            .select("table_name", "column_name", F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"))
        )
    return _union(parts)


def _unpivot(df: DataFrame, name: str, fields: list[T.StructField], cast: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast(cast).alias("v")) for f in fields])
    return df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("_p")).select(
        "table_name", F.col("_p.c").alias("column_name"), F.col("_p.v").alias("value")
    )


def numeric_histogram(tables: dict[str, DataFrame], bins: int = 30) -> DataFrame:
    """Equal-width bins from each numeric column's minimum to its maximum.

    A value on an inner edge goes to the upper bin, the maximum to the last
    bin; with min = max the range is widened by 0.5 either way.
    """
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
        if fields:
            parts.append(_unpivot(df, name, fields, "double"))
    values = _union(parts).where(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = ["table_name", "column_name"]
    bounds = values.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    bounds = bounds.select(*keys, lo.alias("_l"), ((hi - lo) / bins).alias("_w"))
    v, low, width = F.col("value"), F.col("_l"), F.col("_w")
    guess = F.floor((v - low) / width).cast("int")

    def edge(b):
        return low + b * width

    exact = (
        F.when(v < edge(F.col("_b")), F.col("_b") - 1)
        .when(v >= edge(F.col("_b") + 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = (
        values.join(F.broadcast(bounds), keys)
        .withColumn("_b", guess)
        .withColumn("bin", F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.select(*keys, "_l", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(binned, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.col("_l") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_l") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def top_value_counts(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` commonest values of each text column, NULL counted as a value.

    Ties are broken by value ascending with NULL first; the rank filter lets
    Spark keep only the top ``k`` per column before the final shuffle.
    """
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if fields:
            parts.append(_unpivot(df, name, fields, "string"))
    keys = ["table_name", "column_name"]
    counts = _union(parts).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int"), "value", F.col("n").cast("long"))
    )


def records_per_snapshot(tables: dict[str, DataFrame], date_col: str = "snapshot_date") -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("table_name"), parse_feed_date(F.col(date_col)).alias("snapshot_date"))
        for name, df in tables.items()
    ]
    return (
        _union(parts)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("table_name", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("table_name", "snapshot_date")
    )


def sample_preview(df: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of the requested columns that exist, ordered by them."""
    present = set(df.columns)
    kept = [c for c in columns if c in present]
    return df.select(*kept).orderBy(*[F.col(c).asc_nulls_first() for c in kept]).limit(n)

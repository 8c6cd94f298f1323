"""Type-driven NULL filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)


def fill_numeric_zero(df: DataFrame, excluded: tuple[str, ...] = ()) -> DataFrame:
    """NULL becomes 0.0 in every int, bigint, float and double column, each widened to double.

    Text and date columns are left as they are. One projection, whatever
    the column count.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)) and f.name not in excluded:
            cols.append(F.coalesce(F.col(f.name).cast("double"), F.lit(0.0)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def fill_by_type(
    df: DataFrame, excluded: tuple[str, ...] = ("Customer_ID", "loan_id", "snapshot_date")
) -> DataFrame:
    """NULL becomes 0 in int, float and double columns and ``'Unknown'`` in text.

    Types are kept. ``excluded`` columns, bigint, date and any other type are
    left as they are; NaN is not NULL and stays.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in excluded:
            cols.append(c)
        elif isinstance(f.dataType, (T.IntegerType, T.FloatType, T.DoubleType)):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("Unknown")).alias(f.name))
        else:
            cols.append(c)
    return df.select(cols)

"""Bronze layer: raw feeds with parsed dates, cut into run months.

Incremental feeds (loans, clickstream) land each row in the month its
snapshot date names. Latest-state feeds (attributes, financials) land, for
each run month, every customer's newest record as of that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.dates import parse_feed_date
from creditlake.operators.asof import latest_as_of
from creditlake.operators.spine import in_months


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: parse_feed_date(F.col(c)) for c in columns})


def date_columns(feed: DataFrame) -> list[str]:
    """The columns of a raw feed that hold dates as text."""
    return [name for name, kind in feed.dtypes if kind == "string" and name.endswith("_date")]


def snapshot_rows(df: DataFrame, months: list[dt.date], date_col: str = "snapshot_date") -> DataFrame:
    """Rows whose parsed date is exactly one of the run months."""
    return df.where(in_months(F.col(date_col), months))


def bronze_loans(raw: DataFrame, months: list[dt.date]) -> DataFrame:
    """Loan rows of the run months, repeats and restatements kept as delivered."""
    return snapshot_rows(parse_dates(raw, ["loan_start_date", "snapshot_date"]), months)


def bronze_clickstream(raw: DataFrame, months: list[dt.date]) -> DataFrame:
    """Clickstream rows of the run months; keys and values exactly as delivered."""
    return snapshot_rows(parse_dates(raw, ["snapshot_date"]), months)


def bronze_latest_state(raw: DataFrame, months: list[dt.date], key: str = "Customer_ID") -> DataFrame:
    """Per run month, each customer's newest record dated on or before it."""
    parsed = parse_dates(raw, ["snapshot_date"])
    return latest_as_of(parsed, [key], "snapshot_date", months, "processing_date")

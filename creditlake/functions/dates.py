"""Date parsing and month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"
US_FORMAT = "M/d/yyyy"


def parse_feed_date(c: Column | str) -> Column:
    """Feed date text to a date: ``yyyy-MM-dd`` or ``M/d/yyyy``, else NULL.

    Impossible days such as ``2023-02-30`` and junk like ``n/a`` give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_to_date(c, ISO_FORMAT), F.try_to_date(c, US_FORMAT))


def next_month_start(c: Column) -> Column:
    """First day of the month after the month of ``c``."""
    return F.add_months(F.trunc(c, "MM"), 1)


def first_run_month_on_or_after(c: Column) -> Column:
    """The first first-of-month date that is on or after ``c``."""
    return F.when(F.dayofmonth(c) == 1, c).otherwise(next_month_start(c))


def month_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of months from ``start``'s month through ``end``, inclusive.

    Empty when ``end`` precedes the first day of ``start``'s month. These are
    run parameters, so the list is small and built without touching data.
    """
    cur = start.replace(day=1)
    out = []
    while cur <= end:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping the day."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))

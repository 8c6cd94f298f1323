"""Cleaning of numbers and durations delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent, surrounding blanks allowed. Spark's own
# string-to-double cast also accepts forms such as "1d", "0x1p3" or "inf",
# which are not numbers in the feeds.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def plain_number(c: Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def to_double(c: Column, is_text: bool) -> Column:
    """A numeric column as double; text goes through :func:`plain_number`."""
    return plain_number(c) if is_text else c.try_cast("double")


def strip_numeric_suffix(c: Column) -> Column:
    """Drop one trailing underscore, then read a plain number."""
    return plain_number(F.regexp_replace(c, r"_\z", ""))


def extract_numeric_prefix(c: Column) -> Column:
    """The leading run of digits and dots as a double.

    NULL when the run is empty or is not a valid number, so a sign or a
    blank at the start gives NULL: ``'5__'`` is 5, ``'-10'`` NULL,
    ``'1.2.3'`` NULL.
    """
    run = F.regexp_extract(c, r"^[0-9.]*", 0)
    return F.when(run.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"), run.try_cast("double"))


def duration_to_months(c: Column) -> Column:
    """``'Y Years and M Months'`` text as a month count.

    Text with ``Years`` gives 12Y plus M from ``and M Months`` (NULL when
    ``Months`` is there in another form, nothing added without ``Months``);
    otherwise text with ``Months`` gives M; anything else, NULL included, 0.
    """

    def num(pattern: str) -> Column:
        return F.regexp_extract(c, pattern, 1).try_cast("int")

    months_after_and = F.when(c.contains("Months"), num(r"and (\d+) Months")).otherwise(F.lit(0))
    years_in_months = F.try_multiply(num(r"(\d+) Years"), F.lit(12))
    return (
        F.when(c.contains("Years"), F.try_add(years_in_months, months_after_and))
        .when(c.contains("Months"), num(r"(\d+) Months"))
        .otherwise(F.lit(0))
    )

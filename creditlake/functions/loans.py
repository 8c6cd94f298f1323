"""Loan delinquency expressions: months on book, missed instalments, days past due."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Ceiling of overdue over due, NULL when due is 0 or an operand is NULL.

    The quotient is rounded to 9 decimals first, so a ratio such as 0.3/0.1
    that lands a hair above a whole number is not pushed to the next one.
    """
    q = F.round(F.try_divide(overdue_amt, F.when(due_amt != 0, due_amt)), 9)
    return F.ceil(q).try_cast("int")


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """Snapshot date minus the missed months, NULL when nothing is missed."""
    return F.when(missed > 0, F.add_months(snapshot_date, -missed))


def days_past_due(snapshot_date: Column, first_missed: Column, overdue_amt: Column) -> Column:
    """Calendar days since the first missed date while an amount is overdue, else 0.

    NULL when overdue but no missed date could be derived (due of 0).
    """
    return F.when(overdue_amt > 0, F.datediff(snapshot_date, first_missed)).otherwise(F.lit(0))


def default_flag(dpd: Column, threshold: int) -> Column:
    """1 when ``dpd`` is at least ``threshold``, else 0; NULL counts as 0."""
    return F.when(dpd >= threshold, F.lit(1)).otherwise(F.lit(0))


def label_definition(dpd: int, mob: int) -> Column:
    return F.lit(f"{dpd}dpd_{mob}mob")


def calendar_months_diff(snapshot_date: Column, loan_start_date: Column) -> Column:
    """Months from loan start to snapshot on the calendar (8 decimals)."""
    return F.months_between(snapshot_date, loan_start_date, roundOff=True)


def calendar_mob(months_diff: Column) -> Column:
    return F.ceil(months_diff).try_cast("int")


def schedule_days_past_due(
    snapshot_date: Column, loan_start_date: Column, installment_num: Column, overdue_amt: Column
) -> Column:
    """Days past the due date of a 30-day instalment cycle while overdue, else 0.

    The due date is ``loan_start_date + 30 x (installment_num - 1)`` days.
    """
    offset = F.try_multiply(F.try_subtract(installment_num, F.lit(1)), F.lit(30))
    due_date = F.date_add(loan_start_date, offset)
    return F.when(overdue_amt > 0, F.datediff(snapshot_date, due_date)).otherwise(F.lit(0))


def loan_health_score(overdue_amt: Column, dpd: Column, paid_to_due: Column) -> Column:
    """10, less 3 when overdue, less 4/2/1 for dpd above 30/15/0, less 3/1 for a
    paid-to-due ratio below 0.5/0.8."""
    overdue_penalty = F.when(overdue_amt > 0, 3).otherwise(0)
    dpd_penalty = F.when(dpd > 30, 4).when(dpd > 15, 2).when(dpd > 0, 1).otherwise(0)
    paid_penalty = F.when(paid_to_due < 0.5, 3).when(paid_to_due < 0.8, 1).otherwise(0)
    return (F.lit(10) - overdue_penalty - dpd_penalty - paid_penalty).cast("int")


def risk_level(score: Column) -> Column:
    return F.when(score >= 8, "Low").when(score >= 5, "Medium").otherwise("High")

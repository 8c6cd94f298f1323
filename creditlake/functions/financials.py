"""Customer financial features: placeholders, ratios and behaviour scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.functions.attributes import flag

# Payment behaviour: the first of these substrings found sets the score.
PAYMENT_BEHAVIOUR_SCORES = [("High_spent", 3), ("Medium_spent", 2), ("Low_spent", 1)]

# Credit mix: named values and their scores; any other value scores 1.
CREDIT_MIX_SCORES = [("Good", 2), ("Standard", 1), ("Bad", 0)]

# Loan kinds flagged by the enhanced financials table.
LOAN_KINDS = [
    "Personal Loan",
    "Home Equity Loan",
    "Credit-Builder Loan",
    "Payday Loan",
    "Mortgage Loan",
    "Student Loan",
    "Auto Loan",
]


def loan_kind_column(kind: str) -> str:
    """``has_`` plus the kind in lower case with blanks and hyphens as underscores."""
    return "has_" + kind.lower().replace(" ", "_").replace("-", "_")


def clean_loan_types(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("None")).otherwise(c)


def clean_credit_mix(c: Column) -> Column:
    return F.when(c == "_", F.lit("Unknown")).otherwise(c)


def guarded_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the divisor is positive, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def debt_to_income(outstanding_debt: Column, annual_income: Column) -> Column:
    return F.when(annual_income > 0, outstanding_debt / (annual_income / 12)).otherwise(F.lit(0.0))


def does_min_payment(c: Column) -> Column:
    return flag(c == "Yes")


def payment_behaviour_score(c: Column) -> Column:
    expr = None
    for needle, score in PAYMENT_BEHAVIOUR_SCORES:
        expr = F.when(c.contains(needle), F.lit(score)) if expr is None else expr.when(c.contains(needle), F.lit(score))
    return expr.otherwise(F.lit(0))


def loan_type_count(c: Column) -> Column:
    """0 for ``'None'``, else the number of comma-separated pieces, repeats included."""
    return F.when(c == "None", F.lit(0)).otherwise(F.size(F.split(c, ",")))


def credit_mix_score(c: Column) -> Column:
    expr = None
    for value, score in CREDIT_MIX_SCORES:
        expr = F.when(c == value, F.lit(score)) if expr is None else expr.when(c == value, F.lit(score))
    return expr.otherwise(F.lit(1))


def utilisation_band(c: Column) -> Column:
    return F.when(c > 80, F.lit(2.0)).when(c > 50, F.lit(1.0)).otherwise(F.lit(0.0))

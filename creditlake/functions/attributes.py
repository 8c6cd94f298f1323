"""Customer attribute features: SSN validity, age buckets, occupation flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"

# Occupations flagged by the main attribute table, with their column names.
MAIN_OCCUPATION_FLAGS = [("Lawyer", "is_Lawyer"), ("Mechanic", "is_Mechanic"), ("Media_Manager", "is_MediaManager")]

# Occupations flagged by the enhanced attribute table.
ENHANCED_OCCUPATIONS = ["Lawyer", "Mechanic", "Media_Manager", "Doctor", "Engineer", "Teacher", "Manager"]

# Occupation risk: low for Lawyer, Doctor, Engineer; high for Mechanic,
# Media_Manager; every other value (Teacher, Manager, others, NULL) medium.
LOW_RISK_OCCUPATIONS = ["Lawyer", "Doctor", "Engineer"]
HIGH_RISK_OCCUPATIONS = ["Mechanic", "Media_Manager"]

# Upper bounds (exclusive) of the age buckets; older ages fall in "65+".
AGE_BUCKETS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ssn_valid(ssn: Column) -> Column:
    return flag(ssn.rlike(SSN_PATTERN))


def age_bucket(age: Column) -> Column:
    expr = None
    for upper, name in AGE_BUCKETS:
        expr = F.when(age < upper, name) if expr is None else expr.when(age < upper, name)
    return expr.otherwise("65+")


def occupation_risk_score(occupation: Column) -> Column:
    return (
        F.when(occupation.isin(LOW_RISK_OCCUPATIONS), F.lit(1))
        .when(occupation.isin(HIGH_RISK_OCCUPATIONS), F.lit(3))
        .otherwise(F.lit(2))
    )

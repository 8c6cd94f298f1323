"""Default parameters of the monthly jobs.

Column lists, thresholds and score tables are parameters of the operators;
the values here are their defaults.
"""

from __future__ import annotations

import datetime as dt

# Run months of the monthly backfill (first days of months, inclusive).
BACKFILL_START = dt.date(2023, 1, 1)
BACKFILL_END = dt.date(2024, 12, 1)

# Run dates of the previous-month roll-up variant: each run date covers the
# calendar month before it.
ROLLUP_START = dt.date(2023, 1, 1)
ROLLUP_END = dt.date(2025, 1, 1)

# Label definition: default when at least LABEL_DPD days past due at LABEL_MOB
# months on book.
LABEL_DPD = 30
LABEL_MOB = 6

# Cohort cut-off and outcome instalment of the bad-rate curves.
COHORT_CUTOFF = dt.date(2024, 1, 1)
OUTCOME_INSTALMENT = 10

# Model training: train date, months of train/test pool and out-of-time window.
TRAIN_DATE = dt.date(2024, 9, 1)
TRAIN_TEST_MONTHS = 12
OOT_MONTHS = 2
TEST_FRACTION = 0.2
SPLIT_SEED = 88
SEARCH_SEED = 42
# First train date of the walk-forward backtest; the last is the last run month.
BACKTEST_START = dt.date(2024, 3, 1)
SEARCH_ITERATIONS = 100
CV_FOLDS = 3

# Scoring window of the prediction backfill and the single-month scoring job.
SCORE_START = dt.date(2024, 9, 1)
SCORE_END = dt.date(2024, 12, 1)
SCORE_MONTH = dt.date(2024, 10, 1)

# Run date of the default forecast for new loans.
FORECAST_DATE = dt.date(2024, 6, 1)

FEATURE_COUNT = 20
FEATURE_COLUMNS = [f"fe_{j}" for j in range(1, FEATURE_COUNT + 1)]

FEATURE_STORE_VERSION = "1.0"

# Fallback age when a run has no age at all, and the valid age range.
AGE_FALLBACK = 30.0
AGE_MIN = 18
AGE_MAX = 100

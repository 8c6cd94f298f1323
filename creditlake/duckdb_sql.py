"""DuckDB statements of what the named queries return.

Each constant is a self-contained statement over the raw feeds registered as
views under their table names. They are written for clarity, not speed, and
serve as the independent statement of the results the Spark plans must
reproduce.
"""

from __future__ import annotations


def parse_date(c: str) -> str:
    """Feed date text to DATE: ``yyyy-MM-dd`` or ``M/d/yyyy``; anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"
    )


def plain_number(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def run_month(c: str, start: str = "2023-01-01", end: str = "2024-12-01") -> str:
    return f"({c} BETWEEN DATE '{start}' AND DATE '{end}' AND day({c}) = 1)"


MONTHS_2023_2024 = (
    "(SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)"
)

BRONZE_LOANS_CTE = f"""
bronze_loans AS (
  SELECT loan_id, Customer_ID, {parse_date('loan_start_date')} AS loan_start_date, tenure, installment_num,
         loan_amt, due_amt, paid_amt, overdue_amt, balance, {parse_date('snapshot_date')} AS snapshot_date
  FROM loan_daily
  WHERE {run_month(parse_date('snapshot_date'))}
)"""

SILVER_LOANS_CTE = f"""{BRONZE_LOANS_CTE},
silver_missed AS (
  SELECT *, installment_num AS mob,
         TRY_CAST(ceil(round(overdue_amt / nullif(due_amt, 0), 9)) AS INTEGER) AS installments_missed
  FROM bronze_loans
),
silver_filled AS (
  SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
         coalesce(installment_num, 0) AS installment_num, coalesce(loan_amt, 0) AS loan_amt,
         coalesce(due_amt, 0) AS due_amt, coalesce(paid_amt, 0) AS paid_amt,
         coalesce(overdue_amt, 0) AS overdue_amt, coalesce(balance, 0) AS balance, snapshot_date,
         coalesce(mob, 0) AS mob, coalesce(installments_missed, 0) AS installments_missed
  FROM silver_missed
),
silver_loans AS (
  SELECT *, CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                 ELSE 0 END AS dpd
  FROM (SELECT *, CASE WHEN installments_missed > 0
                       THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
        FROM silver_filled)
)"""

LABELS_CTE = f"""{SILVER_LOANS_CTE},
labels AS (
  SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
         '30dpd_6mob' AS label_def, snapshot_date
  FROM silver_loans WHERE mob = 6
)"""

BRONZE_LOAN_BACKFILL = f"""WITH {BRONZE_LOANS_CTE}
SELECT * FROM bronze_loans"""

BRONZE_LOAN_SNAPSHOT = f"""
SELECT loan_id, Customer_ID, {parse_date('loan_start_date')} AS loan_start_date, tenure, installment_num,
       loan_amt, due_amt, paid_amt, overdue_amt, balance, {parse_date('snapshot_date')} AS snapshot_date
FROM loan_daily WHERE {parse_date('snapshot_date')} = DATE '2024-06-01'"""

SILVER_LOAN = f"""WITH {SILVER_LOANS_CTE}
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt,
       balance, snapshot_date, mob, installments_missed, first_missed_date, dpd
FROM silver_loans"""

GOLD_LABEL_STORE = f"""WITH {LABELS_CTE}
SELECT * FROM labels"""

DEFAULT_RATE_BY_MONTH = f"""WITH {LABELS_CTE}
SELECT snapshot_date, count(*) AS loans, CAST(sum(label) AS BIGINT) AS defaults,
       sum(label) / count(*) AS default_rate
FROM labels GROUP BY snapshot_date ORDER BY snapshot_date"""

MONTH_SPINE = f"""
SELECT s.m AS snapshot_date, CAST(coalesce(c.n, 0) AS BIGINT) AS loan_rows
FROM {MONTHS_2023_2024} s
LEFT JOIN (SELECT date_trunc('month', {parse_date('snapshot_date')}) AS m, count(*) AS n
           FROM loan_daily GROUP BY 1) c ON c.m = s.m
ORDER BY 1"""

BRONZE_CLICKSTREAM_BACKFILL = f"""
SELECT Customer_ID, {parse_date('snapshot_date')} AS snapshot_date, {', '.join(f'fe_{j}' for j in range(1, 21))}
FROM clickstream_monthly WHERE {run_month(parse_date('snapshot_date'))}"""


def latest_as_of_sql(table: str, values: list[str], key: str = "Customer_ID") -> str:
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    cols = ", ".join(values)
    return f"""
WITH h AS (SELECT {key}, {cols}, {parse_date('snapshot_date')} AS snapshot_date FROM {table}),
ranked AS (
  SELECT h.*, s.m AS processing_date,
         row_number() OVER (PARTITION BY h.{key}, s.m ORDER BY h.snapshot_date DESC, {order}) AS rn
  FROM h JOIN {MONTHS_2023_2024} s ON h.snapshot_date <= s.m
)
SELECT {key}, {cols}, snapshot_date, processing_date FROM ranked WHERE rn = 1"""


ATTRIBUTE_VALUES = ["Name", "Age", "SSN", "Occupation"]
FINANCIAL_VALUES = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age",
    "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour",
    "Monthly_Balance",
]
BRONZE_ATTRIBUTES_ASOF = latest_as_of_sql("attribute_history", ATTRIBUTE_VALUES)
BRONZE_FINANCIALS_ASOF = latest_as_of_sql("financial_history", FINANCIAL_VALUES)

LOAN_MARTS_PREFIX = f"WITH {SILVER_LOANS_CTE}\n"

BAD_RATE_BY_MOB = LOAN_MARTS_PREFIX + """
SELECT mob, count(*) AS loans, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob ORDER BY mob"""

MATURED_LOAN_OUTCOMES = LOAN_MARTS_PREFIX + """
SELECT loan_id, Customer_ID, snapshot_date, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag
FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10"""

DISTINCT_MOBS = LOAN_MARTS_PREFIX + "SELECT DISTINCT snapshot_date, mob FROM silver_loans"

VINTAGE_BAD_RATE = LOAN_MARTS_PREFIX + """
SELECT loan_start_date AS vintage, mob, count(*) AS loans, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM silver_loans WHERE loan_start_date IS NOT NULL GROUP BY 1, 2"""

FE = [f"fe_{j}" for j in range(1, 21)]

BRONZE_CLICKSTREAM_CTE = f"""
bronze_clickstream AS ({BRONZE_CLICKSTREAM_BACKFILL}
)"""

SILVER_CLICKSTREAM_CTE = f"""{BRONZE_CLICKSTREAM_CTE},
click_means AS (
  SELECT snapshot_date, {', '.join(f'avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS m_{c}' for c in FE)}
  FROM bronze_clickstream GROUP BY snapshot_date
),
click_filled AS (
  SELECT b.Customer_ID, b.snapshot_date,
         {', '.join(f'CASE WHEN b.{c} IS NULL OR isnan(b.{c}) THEN coalesce(m.m_{c}, 0.0) ELSE b.{c} END AS {c}' for c in FE)}
  FROM bronze_clickstream b JOIN click_means m USING (snapshot_date)
),
silver_clickstream AS (
  SELECT *, ({' + '.join(FE)}) AS fe_sum, ({' + '.join(FE)}) / 20.0 AS fe_mean, fe_1 * fe_2 AS fe_1_2_interaction
  FROM click_filled
)"""

SILVER_CLICKSTREAM = f"WITH {SILVER_CLICKSTREAM_CTE}\nSELECT * FROM silver_clickstream"


def _cte(name: str, body: str) -> str:
    return f"{name} AS ({body}\n)"


BRONZE_ATTRIBUTES_CTE = _cte("bronze_attributes", BRONZE_ATTRIBUTES_ASOF)
BRONZE_FINANCIALS_CTE = _cte("bronze_financials", BRONZE_FINANCIALS_ASOF)

SILVER_ATTRIBUTES_CTE = f"""{BRONZE_ATTRIBUTES_CTE},
age_medians AS (
  SELECT processing_date, quantile_disc(CAST(Age AS DOUBLE), 0.5) AS med FROM bronze_attributes GROUP BY 1
),
attr_clean AS (
  SELECT a.Customer_ID, a.Name,
         CASE WHEN a.Age IS NULL OR a.Age < 18 OR a.Age > 100 THEN coalesce(m.med, 30.0)
              ELSE CAST(a.Age AS DOUBLE) END AS Age,
         a.SSN, a.Occupation, a.snapshot_date, a.processing_date,
         CASE WHEN regexp_full_match(a.SSN, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN 1 ELSE 0 END AS SSN_valid
  FROM bronze_attributes a JOIN age_medians m USING (processing_date)
),
silver_attributes AS (
  SELECT *,
         CASE WHEN Age < 25 THEN '18-24' WHEN Age < 35 THEN '25-34' WHEN Age < 45 THEN '35-44'
              WHEN Age < 55 THEN '45-54' WHEN Age < 65 THEN '55-64' ELSE '65+' END AS Age_Bucket,
         CASE WHEN Occupation = 'Lawyer' THEN 1 ELSE 0 END AS is_Lawyer,
         CASE WHEN Occupation = 'Mechanic' THEN 1 ELSE 0 END AS is_Mechanic,
         CASE WHEN Occupation = 'Media_Manager' THEN 1 ELSE 0 END AS is_MediaManager
  FROM attr_clean
)"""

SILVER_ATTRIBUTES = f"WITH {SILVER_ATTRIBUTES_CTE}\nSELECT * FROM silver_attributes"

_TEXT_NUMBERS = [
    "Num_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Outstanding_Debt",
    "Amount_invested_monthly", "Monthly_Balance",
]
_FIN_COLUMNS = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance", "snapshot_date", "processing_date",
]


def _typed_financial(c: str) -> str:
    if c == "Annual_Income":
        return plain_number("regexp_replace(Annual_Income, '_$', '')") + " AS Annual_Income"
    if c in _TEXT_NUMBERS:
        return f"{plain_number(c)} AS {c}"
    if c == "Type_of_Loan":
        return "CASE WHEN Type_of_Loan IS NULL OR Type_of_Loan = '' THEN 'None' ELSE Type_of_Loan END AS Type_of_Loan"
    if c == "Credit_Mix":
        return "CASE WHEN Credit_Mix = '_' THEN 'Unknown' ELSE Credit_Mix END AS Credit_Mix"
    if c in ("Customer_ID", "Credit_History_Age", "Payment_of_Min_Amount", "Payment_Behaviour",
             "snapshot_date", "processing_date"):
        return c
    return f"CAST({c} AS DOUBLE) AS {c}"


HISTORY_MONTHS_SQL = """CASE
  WHEN contains(Credit_History_Age, 'Years') THEN
    TRY_CAST(regexp_extract(Credit_History_Age, '(\\d+) Years', 1) AS INTEGER) * 12
    + CASE WHEN contains(Credit_History_Age, 'Months')
           THEN TRY_CAST(regexp_extract(Credit_History_Age, 'and (\\d+) Months', 1) AS INTEGER) ELSE 0 END
  WHEN contains(Credit_History_Age, 'Months') THEN
    TRY_CAST(regexp_extract(Credit_History_Age, '(\\d+) Months', 1) AS INTEGER)
  ELSE 0 END"""

SILVER_FINANCIALS_CTE = f"""{BRONZE_FINANCIALS_CTE},
fin_typed AS (
  SELECT {', '.join(_typed_financial(c) for c in _FIN_COLUMNS)} FROM bronze_financials
),
silver_financials AS (
  SELECT *,
    {HISTORY_MONTHS_SQL} AS Credit_History_Months,
    CASE WHEN Annual_Income > 0 THEN Outstanding_Debt / (Annual_Income / 12) ELSE 0.0 END AS Debt_to_Income,
    CASE WHEN Monthly_Inhand_Salary > 0 THEN Total_EMI_per_month / Monthly_Inhand_Salary ELSE 0.0 END
      AS Payment_to_Income,
    Monthly_Inhand_Salary - Total_EMI_per_month AS Disposable_Income,
    CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 ELSE 0 END AS Does_Min_Payment,
    CASE WHEN contains(Payment_Behaviour, 'High_spent') THEN 3 WHEN contains(Payment_Behaviour, 'Medium_spent') THEN 2
         WHEN contains(Payment_Behaviour, 'Low_spent') THEN 1 ELSE 0 END AS Payment_Behaviour_Score,
    CASE WHEN Type_of_Loan = 'None' THEN 0 ELSE len(string_split(Type_of_Loan, ',')) END AS Num_Loan_Types,
    CASE WHEN Credit_Mix = 'Good' THEN 2 WHEN Credit_Mix = 'Standard' THEN 1 WHEN Credit_Mix = 'Bad' THEN 0
         ELSE 1 END AS Credit_Mix_Score
  FROM fin_typed
)"""

SILVER_FINANCIALS = f"WITH {SILVER_FINANCIALS_CTE}\nSELECT * FROM silver_financials"

_LOAN_FEATURES = [
    "loan_id", "loan_amt", "balance", "overdue_amt", "paid_amt", "due_amt", "tenure", "installment_num", "mob", "dpd",
]
_ATTR_FEATURES = ["Age", "Age_Bucket", "is_Lawyer", "is_Mechanic", "is_MediaManager", "SSN_valid"]
_FIN_FEATURES = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix_Score", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Months", "Does_Min_Payment", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour_Score", "Monthly_Balance", "Debt_to_Income", "Payment_to_Income", "Disposable_Income",
    "Num_Loan_Types",
]
_TEXT_FEATURES = {"loan_id", "Age_Bucket"}


def _zero(c: str) -> str:
    return c if c in _TEXT_FEATURES else f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}"


FEATURE_STORE_CTE = f"""{SILVER_LOANS_CTE},
{SILVER_CLICKSTREAM_CTE},
{SILVER_ATTRIBUTES_CTE},
{SILVER_FINANCIALS_CTE},
joined AS (
  SELECT c.*, {', '.join('l.' + x for x in _LOAN_FEATURES)}, {', '.join('a.' + x for x in _ATTR_FEATURES)},
         {', '.join('f.' + x for x in _FIN_FEATURES)}
  FROM silver_clickstream c
  LEFT JOIN (SELECT * FROM silver_loans WHERE mob = 6) l
    ON l.Customer_ID = c.Customer_ID AND l.snapshot_date = c.snapshot_date
  LEFT JOIN silver_attributes a ON a.Customer_ID = c.Customer_ID AND a.processing_date = c.snapshot_date
  LEFT JOIN silver_financials f ON f.Customer_ID = c.Customer_ID AND f.processing_date = c.snapshot_date
),
derived AS (
  SELECT *,
    coalesce(Credit_Mix_Score, 0) + coalesce(Payment_Behaviour_Score, 0)
      - CASE WHEN coalesce(Num_of_Delayed_Payment, 0) > 0 THEN 1 ELSE 0 END AS Combined_Risk_Score,
    CASE WHEN coalesce(fe_sum, 0) > 0 THEN 1 ELSE 0 END AS Digital_Engagement_Score,
    coalesce(Annual_Income, 0) / CASE WHEN coalesce(Age, 0) > 0 THEN Age ELSE 30.0 END AS Income_to_Age_Ratio,
    CASE WHEN coalesce(loan_amt, 0) > 0 THEN coalesce(balance, 0) / loan_amt ELSE 0.0 END AS loan_utilization_ratio,
    CASE WHEN coalesce(loan_amt, 0) > 0 THEN coalesce(paid_amt, 0) / loan_amt ELSE 0.0 END
      AS payment_completion_ratio
  FROM joined
),
feature_store AS (
  SELECT Customer_ID, snapshot_date,
         {', '.join(_zero(c) for c in FE + ['fe_sum', 'fe_mean', 'fe_1_2_interaction'] + _LOAN_FEATURES + _ATTR_FEATURES + _FIN_FEATURES + ['Combined_Risk_Score', 'Digital_Engagement_Score', 'Income_to_Age_Ratio', 'loan_utilization_ratio', 'payment_completion_ratio'])},
         '1.0' AS feature_store_version, snapshot_date AS processing_date
  FROM derived
)"""

GOLD_FEATURE_STORE = f"WITH {FEATURE_STORE_CTE}\nSELECT * FROM feature_store"

STORE_VALIDATION = f"""WITH {FEATURE_STORE_CTE},
labels AS (
  SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
         '30dpd_6mob' AS label_def, snapshot_date
  FROM silver_loans WHERE mob = 6
)
SELECT (SELECT count(*) FROM feature_store) AS feature_rows,
       71 AS feature_columns,
       (SELECT count(*) FROM labels) AS label_rows,
       ['Customer_ID', 'loan_id', 'snapshot_date'] AS common_columns,
       (SELECT count(*) FROM feature_store f JOIN labels l
          ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date) AS joined_rows,
       (SELECT count(*) FROM feature_store WHERE mob = 6) AS mob6_rows,
       (SELECT count(loan_id) FROM feature_store) AS loan_rows,
       CAST([] AS VARCHAR[]) AS leakage_columns"""


def _audit(table: str, column: str, conv: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) - count({column}) AS null_values, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {conv} IS NULL) AS failed_values FROM {table}"
    )


FEED_CAST_AUDIT = "\nUNION ALL\n".join(
    [_audit("loan_daily", c, parse_date(c)) for c in ("loan_start_date", "snapshot_date")]
    + [_audit(t, "snapshot_date", parse_date("snapshot_date"))
       for t in ("clickstream_monthly", "attribute_history", "financial_history")]
    + [_audit("financial_history", "Annual_Income", plain_number("regexp_replace(Annual_Income, '_$', '')"))]
    + [_audit("financial_history", c, plain_number(c)) for c in _TEXT_NUMBERS if c != "Annual_Income"]
)

# ---------------------------------------------------------------- enhanced

CALENDAR_MOB = f"""WITH {BRONZE_LOANS_CTE}
SELECT loan_id, Customer_ID, snapshot_date, loan_start_date, installment_num,
       CAST(date_diff('month', loan_start_date, snapshot_date) AS DOUBLE) AS months_diff,
       CAST(date_diff('month', loan_start_date, snapshot_date) AS INTEGER) AS mob
FROM bronze_loans"""

SCHEDULE_DPD = f"""WITH {BRONZE_LOANS_CTE}
SELECT loan_id, Customer_ID, snapshot_date, installment_num, overdue_amt,
       CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day',
            CAST(loan_start_date + (30 * (installment_num - 1)) AS DATE), snapshot_date) AS INTEGER)
            ELSE 0 END AS dpd
FROM bronze_loans"""

LOAN_PROGRESS = LOAN_MARTS_PREFIX + """
SELECT loan_id, Customer_ID, snapshot_date,
       CASE WHEN tenure > 0 THEN installment_num / tenure * 100 ELSE 0.0 END AS installment_completion_pct,
       CASE WHEN loan_amt > 0 THEN (loan_amt - balance) / loan_amt * 100 ELSE 0.0 END AS payment_completion_pct,
       loan_amt / nullif(tenure, 0) AS monthly_installment,
       CASE WHEN loan_amt > 0 THEN loan_amt / nullif(tenure, 0) / loan_amt * 100 ELSE 0.0 END AS debt_burden_pct,
       tenure - installment_num AS remaining_installments
FROM silver_loans"""

_DISCIPLINE = """CASE WHEN dpd > 0 THEN 1 ELSE 0 END AS has_missed_payment,
       CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END AS has_overdue_amt,
       CASE WHEN due_amt > 0 THEN paid_amt / due_amt ELSE 1.0 END AS paid_to_due_ratio"""

PAYMENT_DISCIPLINE = LOAN_MARTS_PREFIX + f"""
SELECT loan_id, Customer_ID, snapshot_date, {_DISCIPLINE}
FROM silver_loans"""

LOAN_HEALTH = LOAN_MARTS_PREFIX + f"""
SELECT loan_id, Customer_ID, snapshot_date, loan_health_score,
       CASE WHEN loan_health_score >= 8 THEN 'Low' WHEN loan_health_score >= 5 THEN 'Medium' ELSE 'High' END
         AS risk_level
FROM (
  SELECT *, CAST(10 - CASE WHEN overdue_amt > 0 THEN 3 ELSE 0 END
            - CASE WHEN dpd > 30 THEN 4 WHEN dpd > 15 THEN 2 WHEN dpd > 0 THEN 1 ELSE 0 END
            - CASE WHEN paid_to_due_ratio < 0.5 THEN 3 WHEN paid_to_due_ratio < 0.8 THEN 1 ELSE 0 END AS INTEGER)
            AS loan_health_score
  FROM (SELECT *, {_DISCIPLINE} FROM silver_loans)
)"""

_ROW_STATS = f"""
  sqrt(({' + '.join(f'pow({c} - fe_mean, 2)' for c in FE)}) / 20.0) AS fe_std,
  least({', '.join(FE)}) AS fe_min, greatest({', '.join(FE)}) AS fe_max,
  greatest({', '.join(FE)}) - least({', '.join(FE)}) AS fe_range,
  fe_3 * fe_4 AS fe_3_4_interaction,
  ({' + '.join(f'CASE WHEN {c} > 0 THEN {c} ELSE 0.0 END' for c in FE)}) AS fe_sum_positive,
  ({' + '.join(f'CASE WHEN {c} < 0 THEN {c} ELSE 0.0 END' for c in FE)}) AS fe_sum_negative,
  ({' + '.join(f'CASE WHEN {c} > 0 THEN 1 ELSE 0 END' for c in FE)}) AS fe_count_positive,
  ({' + '.join(f'CASE WHEN {c} < 0 THEN 1 ELSE 0 END' for c in FE)}) AS fe_count_negative"""

ENHANCED_CLICKSTREAM_CTE = f"""{SILVER_CLICKSTREAM_CTE},
click_stats AS (SELECT *, {_ROW_STATS} FROM silver_clickstream),
click_enhanced AS (
  SELECT *, CASE WHEN fe_sum > 1.5 * fe_mean THEN 1 ELSE 0 END AS high_engagement,
         fe_std / CASE WHEN fe_mean = 0 THEN 1.0 ELSE fe_mean END AS engagement_variability
  FROM click_stats
)"""

CLICKSTREAM_ROW_STATS = f"""WITH {ENHANCED_CLICKSTREAM_CTE}
SELECT Customer_ID, snapshot_date, fe_std, fe_min, fe_max, fe_range, fe_3_4_interaction, fe_sum_positive,
       fe_sum_negative, fe_count_positive, fe_count_negative FROM click_enhanced"""

ENGAGEMENT_INDICATORS = f"""WITH {ENHANCED_CLICKSTREAM_CTE}
SELECT Customer_ID, snapshot_date, high_engagement, engagement_variability FROM click_enhanced"""

SILVER_CLICKSTREAM_ENHANCED = f"""WITH {ENHANCED_CLICKSTREAM_CTE}
SELECT * FROM click_enhanced"""

_OCCUPATIONS = ["Lawyer", "Mechanic", "Media_Manager", "Doctor", "Engineer", "Teacher", "Manager"]

ENHANCED_ATTRIBUTES_CTE = f"""{SILVER_ATTRIBUTES_CTE},
attr_enhanced AS (
  SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, processing_date, SSN_valid, Age_Bucket,
         CASE WHEN Age < 30 THEN 1 ELSE 0 END AS is_young_adult,
         CASE WHEN Age >= 30 AND Age < 50 THEN 1 ELSE 0 END AS is_middle_aged,
         CASE WHEN Age >= 50 THEN 1 ELSE 0 END AS is_senior,
         {', '.join(f"CASE WHEN Occupation = '{o}' THEN 1 ELSE 0 END AS is_{o}" for o in _OCCUPATIONS)},
         CASE WHEN Occupation IN ('Lawyer', 'Doctor', 'Engineer') THEN 1
              WHEN Occupation IN ('Mechanic', 'Media_Manager') THEN 3 ELSE 2 END AS occupation_risk_score
  FROM silver_attributes
)"""

OCCUPATION_LIFE_STAGE_FLAGS = f"""WITH {ENHANCED_ATTRIBUTES_CTE}
SELECT Customer_ID, processing_date, is_young_adult, is_middle_aged, is_senior,
       {', '.join(f'is_{o}' for o in _OCCUPATIONS)}, occupation_risk_score FROM attr_enhanced"""

SILVER_ATTRIBUTES_ENHANCED = f"WITH {ENHANCED_ATTRIBUTES_CTE}\nSELECT * FROM attr_enhanced"

EXTRACT_NUMERIC_PREFIX = """
SELECT Customer_ID, snapshot_date, Annual_Income,
       CASE WHEN regexp_full_match(regexp_extract(Annual_Income, '^[0-9.]*', 0), '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(Annual_Income, '^[0-9.]*', 0) AS DOUBLE) END AS annual_income_value
FROM financial_history"""

FINANCIAL_FLAGS_ENHANCED = f"""WITH {SILVER_FINANCIALS_CTE}
SELECT Customer_ID, processing_date,
       CASE WHEN Monthly_Inhand_Salary > 0 THEN Amount_invested_monthly / Monthly_Inhand_Salary ELSE 0.0 END
         AS investment_to_income_ratio,
       CASE WHEN Delay_from_due_date > 0 THEN 1 ELSE 0 END AS has_overdue_amt,
       CASE WHEN Num_of_Delayed_Payment > 0 THEN 1 ELSE 0 END AS has_missed_payment
FROM silver_financials"""

_LOAN_KINDS = [
    "Personal Loan", "Home Equity Loan", "Credit-Builder Loan", "Payday Loan", "Mortgage Loan", "Student Loan",
    "Auto Loan",
]

LOAN_TYPE_MULTI_HOT = f"""WITH {SILVER_FINANCIALS_CTE}
SELECT Customer_ID, processing_date,
       {', '.join(f"CASE WHEN contains(Type_of_Loan, '{k}') THEN 1 ELSE 0 END AS has_{k.lower().replace(' ', '_').replace('-', '_')}" for k in _LOAN_KINDS)}
FROM silver_financials"""

PROXY_LOAN_COLUMNS = f"""WITH {SILVER_FINANCIALS_CTE}
SELECT Customer_ID, processing_date, Outstanding_Debt * 1.2 AS loan_amt,
       Credit_History_Months / 12 AS installment_num,
       CASE WHEN Delay_from_due_date > 0 THEN Outstanding_Debt * 0.1 ELSE 0.0 END AS overdue_amt,
       Monthly_Balance AS balance, Num_of_Delayed_Payment AS installments_missed,
       Num_Bank_Accounts AS num_bank_accounts, Num_of_Delayed_Payment AS num_of_delayed_payment,
       Outstanding_Debt AS outstanding_debt, Credit_Utilization_Ratio AS credit_utilization_ratio,
       Amount_invested_monthly AS amount_invested_monthly, Monthly_Balance AS monthly_balance
FROM silver_financials"""

FINANCIAL_HEALTH_SCORES = f"""WITH {SILVER_FINANCIALS_CTE}
SELECT Customer_ID, processing_date,
       Debt_to_Income + Payment_to_Income + CASE WHEN Credit_Utilization_Ratio > 80 THEN 2.0
            WHEN Credit_Utilization_Ratio > 50 THEN 1.0 ELSE 0.0 END AS financial_stress_score,
       CAST(Num_Credit_Card + Num_Loan_Types AS DOUBLE) AS credit_diversity_score,
       5.0 - Num_of_Delayed_Payment / 5 + CASE WHEN Does_Min_Payment = 1 THEN 2.0 ELSE 0.0 END
         AS payment_reliability_score
FROM silver_financials"""

LATEST_STATE_UNBOUNDED = f"""
WITH h AS (SELECT Customer_ID, Name, Age, SSN, Occupation, {parse_date('snapshot_date')} AS snapshot_date
           FROM attribute_history)
SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC, Name DESC NULLS LAST,
            Age DESC NULLS LAST, SSN DESC NULLS LAST, Occupation DESC NULLS LAST) AS rn
  FROM h WHERE snapshot_date IS NOT NULL) WHERE rn = 1"""

_FILL_TEXT = {"Type_of_Loan", "Credit_Mix", "Credit_History_Age", "Payment_of_Min_Amount", "Payment_Behaviour"}
_FILL_INT = {"Credit_History_Months", "Does_Min_Payment", "Payment_Behaviour_Score", "Num_Loan_Types", "Credit_Mix_Score"}
_SILVER_FIN_OUT = _FIN_COLUMNS + [
    "Credit_History_Months", "Debt_to_Income", "Payment_to_Income", "Disposable_Income", "Does_Min_Payment",
    "Payment_Behaviour_Score", "Num_Loan_Types", "Credit_Mix_Score",
]


def _fill(c: str) -> str:
    if c in ("Customer_ID", "snapshot_date", "processing_date"):
        return c
    if c in _FILL_TEXT:
        return f"coalesce({c}, 'Unknown') AS {c}"
    if c in _FILL_INT:
        return f"coalesce({c}, 0) AS {c}"
    return f"coalesce({c}, 0.0) AS {c}"


FILL_BY_TYPE = f"""WITH {SILVER_FINANCIALS_CTE}
SELECT {', '.join(_fill(c) for c in _SILVER_FIN_OUT)} FROM silver_financials"""

COMPREHENSIVE_RISK_SCORE = f"""WITH {SILVER_FINANCIALS_CTE},
{ENHANCED_ATTRIBUTES_CTE}
SELECT f.Customer_ID, f.processing_date,
       CAST(coalesce(f.Credit_Mix_Score, 0) + coalesce(f.Payment_Behaviour_Score, 0)
            + coalesce(a.occupation_risk_score, 0) AS INTEGER) AS comprehensive_risk_score
FROM silver_financials f LEFT JOIN attr_enhanced a
  ON a.Customer_ID = f.Customer_ID AND a.processing_date = f.processing_date"""

# ---------------------------------------------------------------- previous-month variant


def _run_date_rows(table: str, cols: str, extra_dates: tuple[str, ...] = ()) -> str:
    parsed = ", ".join(f"{parse_date(c)} AS {c}" for c in extra_dates)
    parsed = (parsed + ", ") if parsed else ""
    return f"""(SELECT * FROM (
    SELECT {cols}, {parsed}{parse_date('snapshot_date')} AS snapshot_date,
           CAST(date_trunc('month', {parse_date('snapshot_date')}) + INTERVAL 1 MONTH AS DATE) AS run_date
    FROM {table})
  WHERE run_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01')"""


PREVIOUS_MONTH_FILTER = f"""
SELECT customer_id, snapshot_date, session_duration, page_views, time_on_site, run_date
FROM {_run_date_rows('web_sessions', 'customer_id, session_duration, page_views, time_on_site')}"""

def _exact_trunc_mean(c: str) -> str:
    """Mean truncated toward zero, summed exactly in millionths."""
    s = f"sum(CAST(round({c} * 1000000) AS HUGEINT))"
    d = f"(count({c}) * 1000000)"
    return f"CASE WHEN count({c}) > 0 THEN TRY_CAST(({s} - {s} % {d}) // {d} AS INTEGER) END"


ACTIVITY_CTE = f"""activity AS (
  SELECT customer_id, {_exact_trunc_mean('session_duration')} AS session_duration,
         TRY_CAST(sum(page_views) AS INTEGER) AS page_views,
         {_exact_trunc_mean('time_on_site')} AS time_on_site, run_date AS snapshot_date
  FROM {_run_date_rows('web_sessions', 'customer_id, session_duration, page_views, time_on_site')}
  GROUP BY customer_id, run_date
)"""

MONTHLY_ACTIVITY_ROLLUP = f"WITH {ACTIVITY_CTE}\nSELECT * FROM activity"


def _month_snapshot(table: str, values: list[str], key: str = "customer_id") -> str:
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    return f"""SELECT {key}, {', '.join(values)}, run_date AS snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}, run_date ORDER BY snapshot_date DESC, {order}) AS rn
  FROM {_run_date_rows(table, key + ', ' + ', '.join(values))}) WHERE rn = 1"""


DRAFT_PROFILE_SNAPSHOT = _month_snapshot("profile_history", ["age", "income", "credit_score"])
DRAFT_BALANCE_SNAPSHOT = _month_snapshot(
    "balance_history", ["total_assets", "total_liabilities", "monthly_income", "monthly_expenses"]
)

NET_WORTH_CTE = f"""net_worth AS (
  SELECT customer_id, snapshot_date, total_assets, total_liabilities, monthly_income, monthly_expenses,
         total_assets - total_liabilities AS net_worth,
         (monthly_income - monthly_expenses) / nullif(monthly_income, 0) AS savings_rate
  FROM ({DRAFT_BALANCE_SNAPSHOT})
)"""

NET_WORTH_SAVINGS = f"WITH {NET_WORTH_CTE}\nSELECT * FROM net_worth"

_LOAN_VALUES = ["loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

DRAFT_LOANS_CTE = f"""draft_bronze AS (
  SELECT loan_id, Customer_ID AS customer_id, {', '.join(_LOAN_VALUES)}, run_date AS snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, Customer_ID, run_date
              ORDER BY snapshot_date DESC, {', '.join(v + ' DESC NULLS LAST' for v in _LOAN_VALUES)}) AS rn
    FROM {_run_date_rows('loan_daily', 'loan_id, Customer_ID, ' + ', '.join(_LOAN_VALUES[1:]), ('loan_start_date',))})
  WHERE rn = 1
),
draft_missed AS (
  SELECT *, installment_num AS mob,
         TRY_CAST(ceil(round(overdue_amt / nullif(due_amt, 0), 9)) AS INTEGER) AS installments_missed
  FROM draft_bronze
),
draft_loans AS (
  SELECT *, CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                 ELSE 0 END AS dpd
  FROM (SELECT *, CASE WHEN installments_missed > 0
                       THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
        FROM draft_missed)
)"""

DRAFT_SILVER_LOAN = f"""WITH {DRAFT_LOANS_CTE}
SELECT loan_id, customer_id, {', '.join(_LOAN_VALUES)}, snapshot_date, mob, installments_missed,
       first_missed_date, dpd FROM draft_loans"""

DRAFT_LABEL_STORE = f"""WITH {DRAFT_LOANS_CTE}
SELECT loan_id, customer_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def,
       snapshot_date FROM draft_loans WHERE mob = 6"""

DRAFT_FEATURE_STORE = f"""WITH {DRAFT_LOANS_CTE},
{ACTIVITY_CTE},
profiles AS ({DRAFT_PROFILE_SNAPSHOT}),
{NET_WORTH_CTE}
SELECT l.loan_id, l.customer_id, l.snapshot_date, p.age, p.income, p.credit_score, b.total_assets,
       b.total_liabilities, b.monthly_income, b.monthly_expenses, b.net_worth, b.savings_rate,
       a.session_duration, a.page_views, a.time_on_site, l.loan_amt, l.tenure, l.mob, l.dpd
FROM draft_loans l
LEFT JOIN profiles p ON p.customer_id = l.customer_id AND p.snapshot_date = l.snapshot_date
LEFT JOIN net_worth b ON b.customer_id = l.customer_id AND b.snapshot_date = l.snapshot_date
LEFT JOIN activity a ON a.customer_id = l.customer_id AND a.snapshot_date = l.snapshot_date"""

# ---------------------------------------------------------------- profiling

MAIN_FEEDS = ["clickstream_monthly", "attribute_history", "financial_history", "loan_daily"]

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, c.column_name, (SELECT count(*) FROM {t}) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS columns,
       CAST(c.ordinal_position AS INTEGER) AS column_position,
       lower(CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE c.data_type END)
         AS data_type
FROM information_schema.columns c WHERE c.table_name = '{t}'"""
    for t in MAIN_FEEDS
)

RECORDS_PER_SNAPSHOT = "SELECT table_name, snapshot_date, count(*) AS n FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {parse_date('snapshot_date')} AS snapshot_date FROM {t}" for t in MAIN_FEEDS
) + "\n) WHERE snapshot_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"

BOXPLOT_OUTLIERS = f"""
WITH v AS (SELECT {plain_number("regexp_replace(Annual_Income, '_$', '')")} AS x FROM financial_history),
k AS (SELECT x FROM v WHERE x IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM k),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, median, q3, lower_fence, upper_fence,
       (SELECT min(x) FROM k WHERE x >= lower_fence) AS whisker_low,
       (SELECT max(x) FROM k WHERE x <= upper_fence) AS whisker_high,
       (SELECT count(*) FROM k WHERE x < lower_fence) AS outliers_low,
       (SELECT count(*) FROM k WHERE x > upper_fence) AS outliers_high
FROM f"""

SAMPLE_PREVIEW = """
SELECT loan_id, Customer_ID, snapshot_date, overdue_amt FROM loan_daily
ORDER BY loan_id ASC NULLS FIRST, Customer_ID ASC NULLS FIRST, snapshot_date ASC NULLS FIRST,
         overdue_amt ASC NULLS FIRST
LIMIT 5"""


def _feed_columns() -> dict[str, list[tuple[str, str]]]:
    from creditlake import schemas

    return {t: [(f.name, f.dataType.simpleString()) for f in schemas.RAW_FEEDS[t].fields] for t in MAIN_FEEDS}


NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if ty == "double" else f"count(*) FILTER (WHERE {c} IS NULL)")
    + f" AS missing FROM {t}"
    for t, cols in _feed_columns().items()
    for c, ty in cols
)

_NUMERIC_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {t}"
    for t, cols in _feed_columns().items()
    for c, ty in cols
    if ty in ("int", "double")
)

NUMERIC_HISTOGRAM = f"""
WITH v AS (SELECT * FROM ({_NUMERIC_VALUES}) WHERE value IS NOT NULL AND NOT isnan(value)),
b0 AS (SELECT table_name, column_name, min(value) AS lo, max(value) AS hi FROM v GROUP BY 1, 2),
b AS (SELECT table_name, column_name,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS l,
             ((CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END) - (CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)) / 30 AS w
      FROM b0),
g AS (SELECT v.table_name, v.column_name, v.value, b.l, b.w,
             CAST(floor((v.value - b.l) / b.w) AS INTEGER) AS g FROM v JOIN b USING (table_name, column_name)),
e AS (SELECT table_name, column_name,
             least(greatest(CASE WHEN value < l + g * w THEN g - 1 WHEN value >= l + (g + 1) * w THEN g + 1 ELSE g END,
                            0), 29) AS bin
      FROM g),
c AS (SELECT table_name, column_name, bin, count(*) AS n FROM e GROUP BY 1, 2, 3),
grid AS (SELECT table_name, column_name, l, w, CAST(unnest(range(0, 30)) AS INTEGER) AS bin FROM b)
SELECT grid.table_name, grid.column_name, grid.bin, l + bin * w AS bin_lo, l + (bin + 1) * w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c USING (table_name, column_name, bin)"""

_TEXT_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t, cols in _feed_columns().items()
    for c, ty in cols
    if ty == "string"
)

TOP_VALUE_COUNTS = f"""
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rank
  FROM (SELECT table_name, column_name, value, count(*) AS n FROM ({_TEXT_VALUES}) GROUP BY 1, 2, 3))
WHERE rank <= 10"""

# ---------------------------------------------------------------- modelling

TRAINING_SET_CTE = f"""{LABELS_CTE},
clicks AS (SELECT Customer_ID, {parse_date('snapshot_date')} AS snapshot_date, {', '.join(FE)} FROM clickstream_monthly),
training_set AS (
  SELECT l.loan_id, l.Customer_ID, l.label, l.label_def, l.snapshot_date, {', '.join('c.' + f for f in FE)}
  FROM labels l LEFT JOIN clicks c ON c.Customer_ID = l.Customer_ID AND c.snapshot_date = l.snapshot_date
  WHERE l.snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'
)"""

TRAINING_SET_JOIN = f"WITH {TRAINING_SET_CTE}\nSELECT * FROM training_set"

OUT_OF_TIME_SPLIT = f"""WITH {TRAINING_SET_CTE}
SELECT *, CASE WHEN snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' THEN 'train_test'
               ELSE 'oot' END AS split
FROM training_set
WHERE snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
   OR snapshot_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31'"""

AUC_GINI = f"""WITH {TRAINING_SET_CTE},
s AS (SELECT label, fe_1 AS score FROM training_set WHERE fe_1 IS NOT NULL AND NOT isnan(fe_1)),
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS won
  FROM s p JOIN s n ON p.label = 1 AND n.label = 0
),
counts AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
                  count(*) FILTER (WHERE label = 0) AS negatives FROM s)
SELECT n, positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN won / (positives * negatives) END AS auc,
       round(2 * CASE WHEN positives > 0 AND negatives > 0 THEN won / (positives * negatives) END - 1, 3) AS gini
FROM counts, pairs"""

# ---------------------------------------------------------------- loan history and monitoring

_ANY_EARLIER_DAY = SILVER_LOANS_CTE.replace(
    f"WHERE {run_month(parse_date('snapshot_date'))}", f"WHERE {parse_date('snapshot_date')} <= DATE '2024-12-01'"
)

SILVER_LOAN_ENHANCED = f"""WITH {_ANY_EARLIER_DAY},
enhanced AS (
  SELECT *, installment_completion_base * 100 AS installment_completion_pct,
         CASE WHEN loan_amt > 0 THEN (loan_amt - balance) / loan_amt * 100 ELSE 0 END AS payment_completion_pct,
         loan_amt / nullif(tenure, 0) AS monthly_installment,
         CASE WHEN due_amt > 0 THEN paid_amt / due_amt ELSE 1 END AS paid_to_due_ratio
  FROM (SELECT *, CASE WHEN tenure > 0 THEN installment_num / tenure ELSE 0 END AS installment_completion_base FROM silver_loans)
),
scored AS (
  SELECT *, 10 - CASE WHEN overdue_amt > 0 THEN 3 ELSE 0 END
            - CASE WHEN dpd > 30 THEN 4 WHEN dpd > 15 THEN 2 WHEN dpd > 0 THEN 1 ELSE 0 END
            - CASE WHEN paid_to_due_ratio < 0.5 THEN 3 WHEN paid_to_due_ratio < 0.8 THEN 1 ELSE 0 END AS health
  FROM enhanced
)
SELECT loan_id, Customer_ID, installment_num, snapshot_date, mob, installments_missed, first_missed_date, dpd,
       m AS processing_date, installment_completion_pct, payment_completion_pct, monthly_installment,
       CASE WHEN loan_amt > 0 THEN monthly_installment / loan_amt * 100 ELSE 0 END AS debt_burden_pct,
       tenure - installment_num AS remaining_installments, paid_to_due_ratio, health AS loan_health_score
FROM scored JOIN {MONTHS_2023_2024} ON m >= snapshot_date"""


def _restatements(table: str, record_id: str, columns: list[str]) -> str:
    """Records with more than one different row; values are compared as text, so that NULL and NaN equal themselves."""
    values = sorted(c for c in columns if c not in (record_id, "snapshot_date"))
    text = {c: f"coalesce(CAST({parse_date(c) if c == "loan_start_date" else c} AS VARCHAR), '<null>')" for c in values}
    changed = ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in values)
    return f"""SELECT '{table}' AS table_name, id AS record_id, d AS snapshot_date, count(*) AS versions,
  list_filter([{changed}], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT {record_id} AS id, {parse_date('snapshot_date')} AS d, {', '.join(f'{text[c]} AS {c}' for c in values)} FROM {table})
WHERE d IS NOT NULL GROUP BY id, d HAVING count(*) > 1"""


RESTATEMENT_REPORT = "\nUNION ALL\n".join(
    [
        _restatements("clickstream_monthly", "Customer_ID", ["Customer_ID", "snapshot_date", *FE]),
        _restatements("attribute_history", "Customer_ID", ["Customer_ID", "snapshot_date", *ATTRIBUTE_VALUES]),
        _restatements("financial_history", "Customer_ID", ["Customer_ID", "snapshot_date", *FINANCIAL_VALUES]),
        _restatements(
            "loan_daily", "loan_id",
            ["loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt",
             "overdue_amt", "balance", "snapshot_date"],
        ),
    ]
)

DELINQUENCY_ROLL_RATES = f"""WITH {SILVER_LOANS_CTE},
arrears AS (SELECT loan_id, snapshot_date, max(installments_missed) AS missed FROM silver_loans GROUP BY 1, 2),
moves AS (
  SELECT b.snapshot_date, a.missed AS missed_before, b.missed AS missed_after, count(*) AS loans
  FROM arrears a JOIN arrears b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
  GROUP BY 1, 2, 3
)
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, missed_before) AS roll_rate FROM moves"""

FEATURE_DRIFT_BY_MONTH = f"""WITH cells AS (
  {' UNION ALL '.join(f"SELECT {parse_date('snapshot_date')} AS d, '{c}' AS feature, CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM clickstream_monthly" for c in FE)}
),
base AS (SELECT * FROM cells WHERE d BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'),
ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS place, count(*) OVER (PARTITION BY feature) AS n
  FROM base WHERE v IS NOT NULL
),
cuts AS (SELECT DISTINCT feature, min(v) AS cut FROM ranked, generate_series(1, 9) g(k) WHERE 10 * place >= k * n GROUP BY feature, k),
edges AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
binned AS (
  SELECT d, feature, CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(cuts, lambda c: c < v)) END AS bin FROM cells JOIN edges USING (feature)
),
e AS (
  SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
  FROM binned WHERE d BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' GROUP BY feature, bin
),
a AS (
  SELECT d, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY d, feature) AS share, sum(count(*)) OVER (PARTITION BY d, feature) AS n
  FROM binned WHERE d BETWEEN DATE '2024-07-01' AND DATE '2024-12-01' AND day(d) = 1 GROUP BY d, feature, bin
),
months AS (SELECT DISTINCT d, feature, n FROM a),
bins AS (SELECT feature, bin FROM e UNION SELECT feature, bin FROM a)
SELECT d AS snapshot_date, feature, CAST(n AS BIGINT) AS rows,
       sum((greatest(coalesce(a.share, 0), 0.0001) - greatest(coalesce(e.share, 0), 0.0001))
           * ln(greatest(coalesce(a.share, 0), 0.0001) / greatest(coalesce(e.share, 0), 0.0001))) AS psi
FROM months JOIN bins USING (feature) LEFT JOIN e USING (feature, bin) LEFT JOIN a USING (d, feature, bin, n)
GROUP BY d, feature, n"""

LOAN_BALANCE_BREAKS = f"""WITH {BRONZE_LOANS_CTE}
SELECT DISTINCT b.loan_id, b.Customer_ID, b.snapshot_date, a.balance AS balance_before, b.paid_amt, b.balance,
  round(b.balance - (a.balance - b.paid_amt), 2) AS difference
FROM bronze_loans a JOIN bronze_loans b
  ON a.loan_id = b.loan_id AND a.Customer_ID = b.Customer_ID AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
WHERE NOT isnan(a.balance) AND NOT isnan(b.balance) AND NOT isnan(b.paid_amt)
  AND abs(round(b.balance - (a.balance - b.paid_amt), 2)) > 0.10"""

PORTFOLIO_RISK_REPORT = f"""WITH {SILVER_LOANS_CTE},
owed AS (SELECT *, CASE WHEN isnan(balance) OR balance IS NULL THEN 0 ELSE balance END AS owes, coalesce(dpd, 0) AS late FROM silver_loans),
worst AS (
  SELECT * FROM owed
  QUALIFY row_number() OVER (PARTITION BY loan_id, Customer_ID, snapshot_date ORDER BY late DESC, owes DESC, tenure DESC) = 1
),
history AS (SELECT Customer_ID, {parse_date('snapshot_date')} AS since, Occupation FROM attribute_history),
newest AS (
  SELECT c.Customer_ID, c.snapshot_date, h.Occupation FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM worst) c
  JOIN history h ON h.Customer_ID = c.Customer_ID AND h.since <= c.snapshot_date
  QUALIFY rank() OVER (PARTITION BY c.Customer_ID, c.snapshot_date ORDER BY h.since DESC) = 1
),
placed AS (
  SELECT w.*, coalesce(j.job, 'Unknown') AS occupation FROM worst w
  LEFT JOIN (SELECT Customer_ID, snapshot_date, min(Occupation) AS job FROM newest GROUP BY 1, 2) j USING (Customer_ID, snapshot_date)
)
SELECT snapshot_date, tenure, occupation, count(*) AS loans, sum(owes) AS balance,
  coalesce(sum(owes) FILTER (late >= 30), 0) AS balance_30, coalesce(sum(owes) FILTER (late >= 90), 0) AS balance_90,
  CASE WHEN sum(owes) <> 0 THEN coalesce(sum(owes) FILTER (late >= 30), 0) / sum(owes) END AS par_30,
  CASE WHEN sum(owes) <> 0 THEN coalesce(sum(owes) FILTER (late >= 90), 0) / sum(owes) END AS par_90
FROM placed GROUP BY GROUPING SETS ((snapshot_date, tenure, occupation), (snapshot_date, tenure), (snapshot_date, occupation), (snapshot_date))"""

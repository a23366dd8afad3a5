"""Reference SQL (DuckDB dialect) stating what each report returns.

Used by the test suite as an independent statement of the results: the raw
extracts are registered as views under their table names and each query is
one SELECT.  The silver and gold layers are written as common table
expressions (``LAYERS_SQL``) in plain row-at-a-time SQL, with no attempt at
performance; each report body then reads them.  The regular-expression
guards mirror the accepted text shapes of :mod:`ledgerlake.functions`.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-01'"
LOADED_AT = "TIMESTAMP '2025-01-01 00:00:00'"


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _key(c: str) -> str:
    return f"nullif(upper(trim({c}, ' ')), '')"


def _proper(c: str) -> str:
    t = f"nullif(trim({c}, ' '), '')"
    return f"(upper(left({t}, 1)) || lower(substr({t}, 2)))"


# (strptime format, full-match guard) per accepted date shape, in order.
_DATE_SHAPES = (
    ("%Y-%m-%d", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    ("%d/%m/%Y", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    ("%d.%m.%Y", "[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}"),
    ("%d-%m-%Y", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"),
    ("%d-%b-%Y", "[0-9]{1,2}-[A-Za-z]{3,4}-[0-9]{4}"),
    ("%d %b %Y", "[0-9]{1,2} [A-Za-z]{3,4} [0-9]{4}"),
    ("%d %B %Y", "[0-9]{1,2} [A-Za-z]+ [0-9]{4}"),
)
_SHAPE_NAMES = ("yyyy-M-d", "d/M/yyyy", "d.M.yyyy", "d-M-yyyy", "d-MMM-yyyy", "d MMM yyyy", "d MMMM yyyy")


def _date_try(t: str, fmt: str, guard: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{guard}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"


def _date(c: str) -> str:
    t = _trim(c)
    return "coalesce(" + ", ".join(_date_try(t, f, g) for f, g in _DATE_SHAPES) + ")"


def _date_shape(c: str) -> str:
    t = _trim(c)
    arms = " ".join(f"WHEN {_date_try(t, f, g)} IS NOT NULL THEN '{n}'" for (f, g), n in zip(_DATE_SHAPES, _SHAPE_NAMES))
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'missing' {arms} ELSE 'unparsed' END"


def _num(c: str, p: int = 18, s: int = 2) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"


def _int(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _conform(c: str) -> str:
    return f"min({c}) OVER (PARTITION BY lower({c}))"


def _dedup(table: str, cols: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols[1:])
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_key(cols[0])} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {_key(cols[0])} IS NOT NULL) WHERE rn = 1)"
    )


_BR = ("branch_id", "branch_name", "city", "region", "opening_date")
_CU = ("customer_id", "first_name", "last_name", "gender", "date_of_birth", "email", "phone_number", "address", "city",
       "postcode", "customer_since", "employment_status", "annual_income")
_AC = ("account_id", "customer_id", "account_type", "branch_id", "open_date", "account_status", "current_balance")
_TX = ("transaction_id", "account_id", "transaction_date", "transaction_type", "amount", "merchant_name", "transaction_channel")
_LN = ("loan_id", "customer_id", "loan_type", "loan_amount", "interest_rate", "loan_start_date", "loan_end_date", "loan_status")
_CM = ("complaint_id", "customer_id", "complaint_date", "complaint_category", "complaint_status", "resolution_days", "branch_id")

_TYPE = (
    "CASE upper(trim(transaction_type, ' ')) WHEN 'WDRL' THEN 'Withdrawal' WHEN 'WITHDRAWAL' THEN 'Withdrawal' "
    "WHEN 'DEP' THEN 'Deposit' WHEN 'DEPOSIT' THEN 'Deposit' WHEN 'DBT' THEN 'Debit' WHEN 'DEBIT' THEN 'Debit' "
    "WHEN 'CR' THEN 'Credit' WHEN 'CREDIT' THEN 'Credit' WHEN 'TRF' THEN 'Transfer' WHEN 'TRANSFER' THEN 'Transfer' "
    f"ELSE {_proper('transaction_type')} END"
)


def _clean_transactions(source: str, extra: str = "") -> str:
    """Transaction cleaning (no flag, no conform) of rows from ``source``."""
    return (
        f"SELECT {_key('transaction_id')} AS transaction_id, {_key('account_id')} AS account_id, "
        f"{_date('transaction_date')} AS transaction_date, {_TYPE} AS transaction_type, {_num('amount')} AS amount, "
        f"{_trim('merchant_name')} AS merchant_name, {_trim('transaction_channel')} AS transaction_channel{extra} FROM {source}"
    )


# Clean tables before CONFORM (after dedup, trimming and defaults).
PRE_CONFORM_SQL = f"""
p_branches AS (
  SELECT {_key('branch_id')} AS branch_id, {_trim('branch_name')} AS branch_name, upper({_trim('city')}) AS city,
         {_trim('region')} AS region, {_date('opening_date')} AS opening_date
  FROM {_dedup('bank_branches', _BR)}),
p_customers AS (
  SELECT {_key('customer_id')} AS customer_id, {_proper('first_name')} AS first_name, {_proper('last_name')} AS last_name,
         {_trim('gender')} AS gender, {_date('date_of_birth')} AS date_of_birth, nullif({_trim('email')}, '') AS email,
         coalesce(email LIKE '_%@_%._%' AND NOT contains(email, ' '), false) AS is_email_valid,
         {_trim('phone_number')} AS phone_number, {_trim('address')} AS address, upper({_trim('city')}) AS city,
         upper(replace(postcode, ' ', '')) AS postcode, {_date('customer_since')} AS customer_since,
         {_trim('employment_status')} AS employment_status, {_num('annual_income')} AS annual_income
  FROM {_dedup('bank_customers', _CU)}),
p_accounts AS (
  SELECT {_key('account_id')} AS account_id, {_key('customer_id')} AS customer_id, {_trim('account_type')} AS account_type,
         {_key('branch_id')} AS branch_id, {_date('open_date')} AS open_date, {_trim('account_status')} AS account_status,
         {_num('current_balance')} AS current_balance
  FROM {_dedup('bank_accounts', _AC)}),
p_transactions AS ({_clean_transactions(_dedup('bank_transactions', _TX))}),
p_loans AS (
  SELECT {_key('loan_id')} AS loan_id, {_key('customer_id')} AS customer_id, {_proper('loan_type')} AS loan_type,
         {_num('loan_amount')} AS loan_amount, {_num('interest_rate', 5, 2)} AS interest_rate,
         {_date('loan_start_date')} AS loan_start_date, {_date('loan_end_date')} AS loan_end_date,
         {_trim('loan_status')} AS loan_status
  FROM {_dedup('bank_loans', _LN)}),
p_complaints AS (
  SELECT {_key('complaint_id')} AS complaint_id, {_key('customer_id')} AS customer_id, {_date('complaint_date')} AS complaint_date,
         coalesce(nullif({_trim('complaint_category')}, ''), 'Uncategorized') AS complaint_category,
         {_trim('complaint_status')} AS complaint_status, {_int('resolution_days')} AS resolution_days,
         {_key('branch_id')} AS branch_id
  FROM {_dedup('bank_complaints', _CM)})"""

# The silver and gold layers as CTEs; every report statement starts with these.
LAYERS_SQL = f"""WITH {PRE_CONFORM_SQL},
silver_branches AS (
  SELECT branch_id, {_conform('branch_name')} AS branch_name, city, {_conform('region')} AS region, opening_date,
         {LOADED_AT} AS dwh_create_date FROM p_branches),
silver_customers AS (
  SELECT customer_id, first_name, last_name, gender, date_of_birth, email, is_email_valid, phone_number, address, city,
         postcode, customer_since, {_conform('employment_status')} AS employment_status, annual_income,
         {LOADED_AT} AS dwh_create_date FROM p_customers),
silver_accounts AS (
  SELECT account_id, customer_id, account_type, branch_id, open_date, {_conform('account_status')} AS account_status,
         current_balance, {LOADED_AT} AS dwh_create_date FROM p_accounts),
silver_transactions AS (
  SELECT transaction_id, account_id, transaction_date, transaction_type, amount,
         {_conform('merchant_name')} AS merchant_name, {_conform('transaction_channel')} AS transaction_channel,
         coalesce(account_id IN (SELECT account_id FROM silver_accounts), false) AS is_valid_account,
         {LOADED_AT} AS dwh_create_date FROM p_transactions),
silver_loans AS (
  SELECT loan_id, customer_id, loan_type, loan_amount, interest_rate,
         coalesce(interest_rate BETWEEN 0 AND 100, false) AS is_interest_rate_valid, loan_start_date, loan_end_date,
         {_conform('loan_status')} AS loan_status, {LOADED_AT} AS dwh_create_date FROM p_loans),
silver_complaints AS (
  SELECT complaint_id, customer_id, complaint_date, {_conform('complaint_category')} AS complaint_category,
         {_conform('complaint_status')} AS complaint_status, resolution_days,
         coalesce(resolution_days >= 0, false) AS is_resolution_days_valid, branch_id,
         {LOADED_AT} AS dwh_create_date FROM p_complaints),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS FullDate,
         CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month, monthname(d) AS MonthName,
         CAST(quarter(d) AS INTEGER) AS Quarter, CAST(year(d) AS INTEGER) AS Year, dayname(d) AS WeekdayName
  FROM (SELECT CAST(DATE '2000-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(13150) t(i))),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS CustomerKey, customer_id, first_name, last_name, gender, date_of_birth,
         CAST(year({AS_OF}) - year(date_of_birth)
              - CASE WHEN CAST(date_of_birth + to_years(CAST(year({AS_OF}) - year(date_of_birth) AS INTEGER)) AS DATE) > {AS_OF}
                THEN 1 ELSE 0 END AS INTEGER) AS age,
         email, employment_status, annual_income, city, postcode, customer_since
  FROM silver_customers),
dim_branch AS (
  SELECT row_number() OVER (ORDER BY branch_id) AS BranchKey, branch_id, branch_name, city, region, opening_date
  FROM silver_branches),
dim_account AS (
  SELECT row_number() OVER (ORDER BY a.account_id) AS AccountKey, a.account_id, c.CustomerKey, a.account_type,
         b.BranchKey, a.account_status, a.open_date
  FROM silver_accounts a LEFT JOIN dim_customer c ON a.customer_id = c.customer_id
       LEFT JOIN dim_branch b ON a.branch_id = b.branch_id),
dim_loan AS (
  SELECT row_number() OVER (ORDER BY loan_id) AS LoanKey, loan_id, loan_type, loan_status,
         CASE WHEN is_interest_rate_valid THEN interest_rate END AS interest_rate, loan_start_date, loan_end_date
  FROM silver_loans),
fact_transactions AS (
  SELECT row_number() OVER (ORDER BY t.transaction_id) AS TransactionKey, t.transaction_id, a.CustomerKey, a.AccountKey,
         CAST(year(t.transaction_date) * 10000 + month(t.transaction_date) * 100 + day(t.transaction_date) AS INTEGER) AS DateKey,
         t.amount AS Amount, t.transaction_type AS TransactionType, t.merchant_name AS MerchantName,
         t.transaction_channel AS TransactionChannel
  FROM silver_transactions t JOIN dim_account a ON t.account_id = a.account_id
  WHERE t.is_valid_account AND t.transaction_date IS NOT NULL),
fact_loans AS (
  SELECT row_number() OVER (ORDER BY l.loan_id) AS FactLoanKey, l.loan_id, d.LoanKey, c.CustomerKey,
         CAST(year(l.loan_start_date) * 10000 + month(l.loan_start_date) * 100 + day(l.loan_start_date) AS INTEGER) AS DateKey,
         l.loan_amount AS LoanAmount
  FROM silver_loans l JOIN dim_loan d ON l.loan_id = d.loan_id LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
  WHERE l.loan_start_date IS NOT NULL),
fact_complaints AS (
  SELECT row_number() OVER (ORDER BY x.complaint_id) AS ComplaintKey, x.complaint_id, c.CustomerKey, b.BranchKey,
         CAST(year(x.complaint_date) * 10000 + month(x.complaint_date) * 100 + day(x.complaint_date) AS INTEGER) AS DateKey,
         x.complaint_category AS ComplaintCategory, x.complaint_status AS ComplaintStatus,
         CASE WHEN x.is_resolution_days_valid THEN x.resolution_days END AS ResolutionDays
  FROM silver_complaints x LEFT JOIN dim_customer c ON x.customer_id = c.customer_id
       LEFT JOIN dim_branch b ON x.branch_id = b.branch_id
  WHERE x.complaint_date IS NOT NULL),
cust_rollup AS (
  SELECT c.CustomerKey, c.customer_id, c.first_name, c.last_name, c.age, c.employment_status, c.annual_income, c.city,
         c.customer_since,
         coalesce(a.n, 0) AS total_accounts, CAST(coalesce(a.bal, 0) AS DECIMAL(28,2)) AS total_balance,
         coalesce(t.n, 0) AS total_transactions, CAST(coalesce(t.amt, 0) AS DECIMAL(28,2)) AS total_transaction_amount,
         coalesce(l.n, 0) AS total_loans, CAST(coalesce(l.amt, 0) AS DECIMAL(28,2)) AS total_loan_amount,
         coalesce(k.n, 0) AS total_complaints
  FROM dim_customer c
  LEFT JOIN (SELECT da.CustomerKey, count(*) AS n, sum(sa.current_balance) AS bal
             FROM dim_account da LEFT JOIN silver_accounts sa ON da.account_id = sa.account_id
             WHERE da.CustomerKey IS NOT NULL GROUP BY da.CustomerKey) a ON a.CustomerKey = c.CustomerKey
  LEFT JOIN (SELECT CustomerKey, count(*) AS n, sum(Amount) AS amt FROM fact_transactions
             WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey) t ON t.CustomerKey = c.CustomerKey
  LEFT JOIN (SELECT CustomerKey, count(*) AS n, sum(LoanAmount) AS amt FROM fact_loans
             WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey) l ON l.CustomerKey = c.CustomerKey
  LEFT JOIN (SELECT CustomerKey, count(*) AS n FROM fact_complaints
             WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey) k ON k.CustomerKey = c.CustomerKey),
branch_rollup AS (
  SELECT b.BranchKey, b.branch_id, b.branch_name, b.city, b.region,
         coalesce(a.n, 0) AS total_accounts, coalesce(t.n, 0) AS total_transactions,
         CAST(coalesce(t.amt, 0) AS DECIMAL(28,2)) AS total_transaction_amount,
         coalesce(k.n, 0) AS total_complaints, k.avg_days AS avg_resolution_days
  FROM dim_branch b
  LEFT JOIN (SELECT BranchKey, count(*) AS n FROM dim_account WHERE BranchKey IS NOT NULL GROUP BY BranchKey) a
    ON a.BranchKey = b.BranchKey
  LEFT JOIN (SELECT da.BranchKey, count(*) AS n, sum(f.Amount) AS amt FROM fact_transactions f
             JOIN dim_account da ON f.AccountKey = da.AccountKey WHERE da.BranchKey IS NOT NULL GROUP BY da.BranchKey) t
    ON t.BranchKey = b.BranchKey
  LEFT JOIN (SELECT BranchKey, count(*) AS n, CAST(avg(ResolutionDays) AS DOUBLE) AS avg_days FROM fact_complaints
             WHERE BranchKey IS NOT NULL GROUP BY BranchKey) k ON k.BranchKey = b.BranchKey),
loan_perf AS (
  SELECT d.loan_type, count(*) AS total_loans,
         CAST(round(sum(f.LoanAmount) / count(f.LoanAmount), 6) AS DECIMAL(22,6)) AS avg_loan_amount,
         CAST(round(sum(d.interest_rate) / count(d.interest_rate), 6) AS DECIMAL(9,6)) AS avg_interest_rate,
         count(*) FILTER (WHERE lower(d.loan_status) = 'active') AS active_count,
         count(*) FILTER (WHERE lower(d.loan_status) = 'paid off') AS paid_off_count,
         count(*) FILTER (WHERE lower(d.loan_status) = 'defaulted') AS defaulted_count,
         CAST(count(*) FILTER (WHERE lower(d.loan_status) = 'defaulted') AS DOUBLE) / count(*) AS default_rate
  FROM dim_loan d JOIN fact_loans f ON d.LoanKey = f.LoanKey GROUP BY d.loan_type),
in_cal AS (
  SELECT f.* FROM fact_transactions f WHERE f.DateKey IN (SELECT DateKey FROM dim_date)),
last_act AS (
  SELECT CustomerKey, max(DateKey) AS last_key FROM in_cal GROUP BY CustomerKey),
churn_ref AS (
  SELECT CAST(CAST(strptime(CAST(max(last_key) AS VARCHAR), '%Y%m%d') AS DATE) - INTERVAL 6 MONTH AS DATE) AS cutoff
  FROM last_act)
"""


def _q(body: str) -> str:
    return LAYERS_SQL + body


def _select_all(cte: str) -> str:
    return _q(f"SELECT * FROM {cte}")


# -- silver and gold tables ----------------------------------------------------
SILVER_BRANCHES_SQL = _select_all("silver_branches")
SILVER_CUSTOMERS_SQL = _select_all("silver_customers")
SILVER_ACCOUNTS_SQL = _select_all("silver_accounts")
SILVER_TRANSACTIONS_SQL = _select_all("silver_transactions")
SILVER_LOANS_SQL = _select_all("silver_loans")
SILVER_COMPLAINTS_SQL = _select_all("silver_complaints")
DIM_CUSTOMER_SQL = _select_all("dim_customer")
DIM_BRANCH_SQL = _select_all("dim_branch")
DIM_ACCOUNT_SQL = _select_all("dim_account")
DIM_LOAN_SQL = _select_all("dim_loan")
FACT_TRANSACTIONS_SQL = _select_all("fact_transactions")
FACT_LOANS_SQL = _select_all("fact_loans")
FACT_COMPLAINTS_SQL = _select_all("fact_complaints")

# -- marts ---------------------------------------------------------------------
CUSTOMER_SUMMARY_SQL = _select_all("cust_rollup")
CUSTOMER_SUMMARY_AS_REPORTED_SQL = _q("""
SELECT CustomerKey, customer_id, first_name, last_name, age, employment_status, annual_income, city, customer_since,
       total_accounts, total_balance, total_transactions,
       CAST(total_transaction_amount * greatest(total_accounts, 1) * greatest(total_loans, 1) * greatest(total_complaints, 1)
            AS DECIMAL(38,2)) AS total_transaction_amount,
       total_loans,
       CAST(total_loan_amount * greatest(total_accounts, 1) * greatest(total_transactions, 1) * greatest(total_complaints, 1)
            AS DECIMAL(38,2)) AS total_loan_amount,
       total_complaints
FROM cust_rollup""")
BRANCH_PERFORMANCE_SQL = _select_all("branch_rollup")
BRANCH_PERFORMANCE_AS_REPORTED_SQL = _q("""
SELECT BranchKey, branch_id, branch_name, city, region, total_accounts, total_transactions,
       CAST(total_transaction_amount * greatest(total_complaints, 1) AS DECIMAL(38,2)) AS total_transaction_amount,
       total_complaints, avg_resolution_days
FROM branch_rollup""")
LOAN_PERFORMANCE_SQL = _select_all("loan_perf")
COMPLAINT_ANALYSIS_SQL = _q("""
SELECT b.region, b.branch_name, f.ComplaintCategory, count(*) AS total_complaints,
       CAST(avg(f.ResolutionDays) AS DOUBLE) AS avg_resolution_days,
       count(*) FILTER (WHERE lower(f.ComplaintStatus) = 'open') AS open_count,
       count(*) FILTER (WHERE lower(f.ComplaintStatus) = 'escalated') AS escalated_count,
       count(*) FILTER (WHERE lower(f.ComplaintStatus) = 'resolved') AS resolved_count
FROM fact_complaints f LEFT JOIN dim_branch b ON f.BranchKey = b.BranchKey
GROUP BY b.region, b.branch_name, f.ComplaintCategory""")

# -- business questions ------------------------------------------------------------
ACTIVE_CUSTOMERS_SQL = _q("""
SELECT count(DISTINCT CustomerKey) AS active_customers FROM dim_account
WHERE lower(account_status) = 'active' AND CustomerKey IS NOT NULL""")
VOLUME_BY_AGE_GROUP_SQL = _q("""
SELECT CASE WHEN c.age IS NULL THEN 'Unknown' WHEN c.age < 25 THEN 'Under 25' WHEN c.age < 35 THEN '25-34'
            WHEN c.age < 45 THEN '35-44' WHEN c.age < 55 THEN '45-54' WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_group,
       count(*) AS transaction_count, CAST(sum(f.Amount) AS DECIMAL(28,2)) AS total_transaction_amount
FROM fact_transactions f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY 1 ORDER BY transaction_count DESC, age_group""")
BALANCE_BY_SEGMENT_SQL = _q("""
SELECT c.employment_status, count(DISTINCT a.account_id) AS total_accounts,
       CAST(sum(s.current_balance) AS DECIMAL(28,2)) AS total_balance
FROM dim_customer c JOIN dim_account a ON c.CustomerKey = a.CustomerKey JOIN silver_accounts s ON a.account_id = s.account_id
GROUP BY c.employment_status ORDER BY total_balance DESC NULLS LAST, c.employment_status""")
RETENTION_RATE_SQL = _q(f"""
SELECT CAST((SELECT count(*) FROM dim_customer c
             WHERE c.customer_since <= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)
               AND c.CustomerKey IN (SELECT CustomerKey FROM dim_account WHERE lower(account_status) = 'active'))
            AS DOUBLE) / nullif((SELECT count(*) FROM dim_customer), 0) AS retention_rate""")
RETENTION_RATE_AS_REPORTED_SQL = _q(f"""
SELECT CAST(count(*) FILTER (WHERE c.customer_since <= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)
                               AND lower(a.account_status) = 'active') AS DOUBLE)
       / nullif(count(DISTINCT c.CustomerKey), 0) AS retention_rate
FROM dim_customer c LEFT JOIN dim_account a ON c.CustomerKey = a.CustomerKey""")
CHURN_RISK_CUSTOMERS_SQL = _q("""
SELECT c.CustomerKey, c.customer_id, c.first_name, c.last_name,
       CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) AS last_transaction_date
FROM last_act l JOIN dim_customer c ON l.CustomerKey = c.CustomerKey
WHERE CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) < (SELECT cutoff FROM churn_ref)
ORDER BY last_transaction_date, c.customer_id""")
BRANCH_VOLUME_SQL = _q("""
SELECT branch_id, branch_name, region, total_transactions, total_transaction_amount FROM branch_rollup
ORDER BY total_transactions DESC, branch_id""")
MONTHLY_TRANSACTION_TREND_SQL = _q("""
SELECT d.Year, d.Month, d.MonthName, count(*) AS transaction_count, CAST(sum(f.Amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_transactions f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY d.Year, d.Month, d.MonthName ORDER BY d.Year, d.Month""")
CHANNEL_USAGE_SQL = _q("""
SELECT TransactionChannel, count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_transactions GROUP BY TransactionChannel ORDER BY transaction_count DESC, TransactionChannel""")
AVG_TRANSACTION_BY_REGION_SQL = _q("""
SELECT b.region, CAST(round(sum(f.Amount) / count(f.Amount), 6) AS DECIMAL(22,6)) AS avg_transaction_value,
       count(*) AS transaction_count
FROM fact_transactions f JOIN dim_account a ON f.AccountKey = a.AccountKey JOIN dim_branch b ON a.BranchKey = b.BranchKey
GROUP BY b.region ORDER BY avg_transaction_value DESC NULLS LAST, b.region""")
TOP_MERCHANTS_SQL = _q("""
SELECT MerchantName, count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_transactions WHERE MerchantName IS NOT NULL AND MerchantName <> ''
GROUP BY MerchantName ORDER BY total_amount DESC NULLS LAST, MerchantName LIMIT 20""")
LOAN_REVENUE_BY_TYPE_SQL = _q("""
SELECT d.loan_type, CAST(sum(f.LoanAmount * d.interest_rate * 0.01) AS DECIMAL(38,6)) AS estimated_annual_interest_revenue,
       count(*) AS loan_count
FROM dim_loan d JOIN fact_loans f ON d.LoanKey = f.LoanKey WHERE d.interest_rate IS NOT NULL
GROUP BY d.loan_type ORDER BY estimated_annual_interest_revenue DESC NULLS LAST, d.loan_type""")
AVG_LOAN_SIZE_SQL = _q("""
SELECT CAST(round(sum(LoanAmount) / count(LoanAmount), 6) AS DECIMAL(22,6)) AS overall_avg_loan_size FROM fact_loans""")
AVG_LOAN_SIZE_BY_TYPE_SQL = _q("""
SELECT d.loan_type, CAST(round(sum(f.LoanAmount) / count(f.LoanAmount), 6) AS DECIMAL(22,6)) AS avg_loan_amount
FROM dim_loan d JOIN fact_loans f ON d.LoanKey = f.LoanKey
GROUP BY d.loan_type ORDER BY avg_loan_amount DESC NULLS LAST, d.loan_type""")
LOAN_UPTAKE_BY_REGION_SQL = _q("""
SELECT r.region, count(*) AS loan_count, CAST(sum(f.LoanAmount) AS DECIMAL(28,2)) AS total_loan_amount
FROM fact_loans f
JOIN (SELECT a.CustomerKey, arg_min(b.region, lower(b.region) || chr(1) || b.region) AS region
      FROM dim_account a JOIN dim_branch b ON a.BranchKey = b.BranchKey
      WHERE a.CustomerKey IS NOT NULL GROUP BY a.CustomerKey) r ON f.CustomerKey = r.CustomerKey
GROUP BY r.region ORDER BY loan_count DESC, r.region""")
LOAN_STATUSES_SQL = _q("SELECT DISTINCT loan_status FROM silver_loans")
LOAN_STATUS_MIX_SQL = _q("""
SELECT loan_status, count(*) AS loan_count, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS pct_of_total
FROM silver_loans GROUP BY loan_status ORDER BY loan_count DESC, loan_status""")
DEFAULT_RATE_BY_TYPE_SQL = _q("""
SELECT loan_type, total_loans, defaulted_count, default_rate FROM loan_perf ORDER BY default_rate DESC, loan_type""")
COMPLAINTS_BY_BRANCH_SQL = _q("""
SELECT b.branch_name, b.region, count(*) AS complaint_count
FROM fact_complaints f JOIN dim_branch b ON f.BranchKey = b.BranchKey
GROUP BY b.branch_name, b.region ORDER BY complaint_count DESC, b.branch_name, b.region""")
COMPLAINT_CATEGORIES_SQL = _q("""
SELECT ComplaintCategory, count(*) AS complaint_count FROM fact_complaints
GROUP BY ComplaintCategory ORDER BY complaint_count DESC, ComplaintCategory""")
AVG_RESOLUTION_TIME_SQL = _q("SELECT CAST(avg(ResolutionDays) AS DOUBLE) AS avg_resolution_days FROM fact_complaints")
RESOLUTION_TIME_BY_CATEGORY_SQL = _q("""
SELECT ComplaintCategory, CAST(avg(ResolutionDays) AS DOUBLE) AS avg_resolution_days FROM fact_complaints
WHERE ResolutionDays IS NOT NULL GROUP BY ComplaintCategory ORDER BY avg_resolution_days DESC, ComplaintCategory""")
COMPLAINT_RATE_BY_REGION_SQL = _q("""
SELECT k.region, k.complaint_count, h.customer_count,
       CAST(k.complaint_count AS DOUBLE) / nullif(h.customer_count, 0) AS complaints_per_customer
FROM (SELECT b.region, count(*) AS complaint_count FROM fact_complaints f JOIN dim_branch b ON f.BranchKey = b.BranchKey
      WHERE b.region IS NOT NULL GROUP BY b.region) k
JOIN (SELECT b.region, count(DISTINCT a.CustomerKey) AS customer_count FROM dim_account a
      JOIN dim_branch b ON a.BranchKey = b.BranchKey WHERE b.region IS NOT NULL AND a.CustomerKey IS NOT NULL
      GROUP BY b.region) h ON k.region = h.region
ORDER BY complaints_per_customer DESC NULLS LAST, k.region""")
COMPLAINTS_VS_CHURN_SQL = _q("""
SELECT CASE WHEN c.CustomerKey IN (SELECT CustomerKey FROM fact_complaints WHERE CustomerKey IS NOT NULL)
            THEN 'Has complained' ELSE 'Never complained' END AS complaint_group,
       count(*) AS customer_count,
       count(*) FILTER (WHERE l.last_key IS NULL
                        OR CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) < (SELECT cutoff FROM churn_ref))
         AS churned_count,
       CAST(count(*) FILTER (WHERE l.last_key IS NULL
                        OR CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) < (SELECT cutoff FROM churn_ref))
            AS DOUBLE) / count(*) AS churn_rate
FROM dim_customer c LEFT JOIN last_act l ON c.CustomerKey = l.CustomerKey
GROUP BY 1 ORDER BY 1""")

# -- data quality --------------------------------------------------------------------
DQ_DUPLICATE_CUSTOMERS_SQL = _q(
    "SELECT count(*) - count(DISTINCT customer_id) AS duplicate_customer_rows FROM bank_customers")
DQ_EMAIL_QUALITY_SQL = _q("""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE email IS NULL) AS missing_email_count,
       count(*) FILTER (WHERE NOT is_email_valid) AS invalid_email_count FROM silver_customers""")
DQ_TRANSACTION_QUALITY_SQL = _q("""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE NOT is_valid_account) AS invalid_account_ref_count,
       count(*) FILTER (WHERE transaction_date IS NULL) AS unparseable_date_count,
       count(*) FILTER (WHERE amount IS NULL) AS non_numeric_amount_count FROM silver_transactions""")
DQ_ACCOUNT_RECONCILIATION_SQL = _q("""
SELECT (SELECT count(*) FROM bank_accounts) AS bronze_account_rows, (SELECT count(*) FROM silver_accounts) AS silver_account_rows,
       (SELECT count(*) FROM bank_accounts) - (SELECT count(*) FROM silver_accounts) AS rows_removed_as_duplicates""")
DQ_ORPHAN_ACCOUNTS_SQL = _q("""
SELECT count(*) AS orphan_account_count FROM silver_accounts a
WHERE a.customer_id IS NULL OR a.customer_id NOT IN (SELECT customer_id FROM silver_customers)""")
DQ_INVALID_INTEREST_RATES_SQL = _q(
    "SELECT count(*) FILTER (WHERE NOT is_interest_rate_valid) AS invalid_interest_rate_count FROM silver_loans")
DQ_INVALID_RESOLUTION_DAYS_SQL = _q(
    "SELECT count(*) FILTER (WHERE NOT is_resolution_days_valid) AS negative_resolution_days_count FROM silver_complaints")
DQ_LAYER_ROW_COUNTS_SQL = _q("""
SELECT 'customers' AS entity, (SELECT count(*) FROM bank_customers) AS bronze_rows,
       (SELECT count(*) FROM silver_customers) AS silver_rows, (SELECT count(*) FROM dim_customer) AS gold_rows
UNION ALL SELECT 'accounts', (SELECT count(*) FROM bank_accounts), (SELECT count(*) FROM silver_accounts),
       (SELECT count(*) FROM dim_account)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM bank_transactions), (SELECT count(*) FROM silver_transactions),
       (SELECT count(*) FROM fact_transactions)
UNION ALL SELECT 'loans', (SELECT count(*) FROM bank_loans), (SELECT count(*) FROM silver_loans),
       (SELECT count(*) FROM fact_loans)
UNION ALL SELECT 'complaints', (SELECT count(*) FROM bank_complaints), (SELECT count(*) FROM silver_complaints),
       (SELECT count(*) FROM fact_complaints)
UNION ALL SELECT 'branches', (SELECT count(*) FROM bank_branches), (SELECT count(*) FROM silver_branches),
       (SELECT count(*) FROM dim_branch)""")
ASSERTION_SUITE_SQL = _q("""
SELECT check_id, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 'T1' AS check_id, 'unique_customers' AS check_name,
         (SELECT count(*) FROM (SELECT customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'T2', 'unique_accounts',
         (SELECT count(*) FROM (SELECT account_id FROM silver_accounts GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'T3', 'unique_transactions',
         (SELECT count(*) FROM (SELECT transaction_id FROM silver_transactions GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'T4', 'no_row_growth',
         greatest((SELECT count(*) FROM silver_customers) - (SELECT count(*) FROM bank_customers), 0)
  UNION ALL SELECT 'T5', 'transaction_customers_exist', (SELECT count(*) FROM fact_transactions
         WHERE CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerKey FROM dim_customer))
  UNION ALL SELECT 'T6', 'transaction_accounts_exist', (SELECT count(*) FROM fact_transactions
         WHERE AccountKey IS NOT NULL AND AccountKey NOT IN (SELECT AccountKey FROM dim_account))
  UNION ALL SELECT 'T7', 'complaint_branches_exist', (SELECT count(*) FROM fact_complaints
         WHERE BranchKey IS NOT NULL AND BranchKey NOT IN (SELECT BranchKey FROM dim_branch))
  UNION ALL SELECT 'T8', 'interest_rate_bounds',
         (SELECT count(*) FROM dim_loan WHERE interest_rate IS NOT NULL AND interest_rate NOT BETWEEN 0 AND 100)
  UNION ALL SELECT 'T9', 'resolution_days_non_negative', (SELECT count(*) FROM fact_complaints WHERE ResolutionDays < 0)
  UNION ALL SELECT 'T10', 'marts_not_empty',
         CASE WHEN (SELECT count(*) FROM cust_rollup) = 0 THEN 1 ELSE 0 END
         + CASE WHEN (SELECT count(*) FROM branch_rollup) = 0 THEN 1 ELSE 0 END
         + CASE WHEN (SELECT count(*) FROM loan_perf) = 0 THEN 1 ELSE 0 END
         + CASE WHEN (SELECT count(*) FROM fact_complaints) = 0 THEN 1 ELSE 0 END)""")

# -- profiling -----------------------------------------------------------------------
_RAW = {
    "customers": ("bank_customers", _CU), "accounts": ("bank_accounts", _AC), "transactions": ("bank_transactions", _TX),
    "loans": ("bank_loans", _LN), "complaints": ("bank_complaints", _CM), "branches": ("bank_branches", _BR),
}
_DATES = {
    "customers": ("date_of_birth", "customer_since"), "accounts": ("open_date",), "transactions": ("transaction_date",),
    "loans": ("loan_start_date", "loan_end_date"), "complaints": ("complaint_date",), "branches": ("opening_date",),
}
_NUMBERS = {
    "customers": (("annual_income", 18, 2),), "accounts": (("current_balance", 18, 2),), "transactions": (("amount", 18, 2),),
    "loans": (("loan_amount", 18, 2), ("interest_rate", 5, 2)),
}
_CONFORMED = {
    "branches": ("branch_name", "region"), "customers": ("employment_status",), "accounts": ("account_status",),
    "transactions": ("merchant_name", "transaction_channel"), "loans": ("loan_status",),
    "complaints": ("complaint_category", "complaint_status"),
}


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_LISTING_SQL = _q("SELECT table_name, key_value, sum(n) AS row_count, count(*) AS variant_count FROM (" + _union_all([
    f"SELECT '{e}' AS table_name, {_key(cols[0])} AS key_value, count(*) AS n FROM {t} "
    f"WHERE {_key(cols[0])} IS NOT NULL GROUP BY {_key(cols[0])}, {', '.join(cols)}"
    for e, (t, cols) in _RAW.items()
]) + ") GROUP BY table_name, key_value HAVING sum(n) > 1")

CONFLICTING_DUPLICATES_SQL = _q("SELECT * FROM (" + _union_all([
    f"SELECT '{e}' AS table_name, key_value, '{c}' AS column_name, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values "
    f"FROM (SELECT *, {_key(cols[0])} AS key_value FROM {t}) "
    f"WHERE key_value IN (SELECT {_key(cols[0])} FROM {t} GROUP BY 1 HAVING count(*) > 1) GROUP BY key_value"
    for e, (t, cols) in _RAW.items() if e != "branches" for c in cols[1:]
]) + ") WHERE distinct_values > 1")

DATE_SHAPE_PROFILE_SQL = _q(_union_all([
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, {_date_shape(c)} AS shape, count(*) AS value_count "
    f"FROM {_RAW[e][0]} GROUP BY 3"
    for e, cols in _DATES.items() for c in cols
]))

UNPARSED_VALUE_REPORT_SQL = _q("SELECT table_name, column_name, raw_value, count(*) AS value_count FROM (" + _union_all(
    [f"SELECT '{e}' AS table_name, '{c}' AS column_name, {_trim(c)} AS raw_value, {_date(c)} IS NULL AS bad FROM {_RAW[e][0]}"
     for e, cols in _DATES.items() for c in cols]
    + [f"SELECT '{e}', '{c}', {_trim(c)}, {_num(c, p, s)} IS NULL FROM {_RAW[e][0]}"
       for e, cols in _NUMBERS.items() for c, p, s in cols]
    + [f"SELECT 'complaints', 'resolution_days', {_trim('resolution_days')}, {_int('resolution_days')} IS NULL FROM bank_complaints"]
) + ") WHERE bad AND raw_value IS NOT NULL AND raw_value <> '' GROUP BY table_name, column_name, raw_value")

CATEGORY_SPELLING_VARIANTS_SQL = _q(_union_all([
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, min(spelling) OVER (PARTITION BY lower(spelling)) AS conformed_value, "
    f"spelling, row_count FROM (SELECT {c} AS spelling, count(*) AS row_count FROM p_{e} WHERE {c} IS NOT NULL GROUP BY 1)"
    for e, cols in _CONFORMED.items() for c in cols
]))

_RELATIONS = (
    ("accounts.customer_id", "accounts", "customer_id", "customers", "customer_id"),
    ("accounts.branch_id", "accounts", "branch_id", "branches", "branch_id"),
    ("transactions.account_id", "transactions", "account_id", "accounts", "account_id"),
    ("loans.customer_id", "loans", "customer_id", "customers", "customer_id"),
    ("complaints.customer_id", "complaints", "customer_id", "customers", "customer_id"),
    ("complaints.branch_id", "complaints", "branch_id", "branches", "branch_id"),
)
REFERENTIAL_INTEGRITY_REPORT_SQL = _q(_union_all([
    f"SELECT '{rel}' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE {col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM silver_{parent})) AS orphan_refs, "
    f"count(DISTINCT CASE WHEN {col} NOT IN (SELECT {pk} FROM silver_{parent}) THEN {col} END) AS distinct_orphan_ids "
    f"FROM silver_{child}"
    for rel, child, col, parent, pk in _RELATIONS
]))

TRANSACTIONS_OUTSIDE_CALENDAR_SQL = _q("""
SELECT transaction_id, DateKey, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS transaction_date, Amount
FROM fact_transactions WHERE DateKey NOT IN (SELECT DateKey FROM dim_date)""")

BRANCH_ALIAS_GROUPS_SQL = _q("""
SELECT branch_name, list_sort(list(branch_id)) AS branch_ids, count(*) AS id_count,
       coalesce(list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)), []) AS regions
FROM silver_branches WHERE branch_name IS NOT NULL GROUP BY branch_name HAVING count(*) > 1""")

CUSTOMER_MONTHLY_ACTIVITY_SQL = _q("""
SELECT CustomerKey, Year, Month, transaction_count, total_amount,
       CAST(Year * 12 + Month - lag(Year * 12 + Month) OVER (PARTITION BY CustomerKey ORDER BY Year, Month) AS INTEGER)
         AS months_since_previous
FROM (SELECT CustomerKey, CAST(DateKey // 10000 AS INTEGER) AS Year, CAST(DateKey // 100 % 100 AS INTEGER) AS Month,
             count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount
      FROM in_cal WHERE CustomerKey IS NOT NULL GROUP BY 1, 2, 3)""")

CHANNEL_SHARE_BY_MONTH_SQL = _q("""
SELECT Year, Month, TransactionChannel, transaction_count,
       CAST(transaction_count AS DOUBLE) / sum(transaction_count) OVER (PARTITION BY Year, Month) AS share_of_month
FROM (SELECT CAST(DateKey // 10000 AS INTEGER) AS Year, CAST(DateKey // 100 % 100 AS INTEGER) AS Month,
             TransactionChannel, count(*) AS transaction_count FROM in_cal GROUP BY 1, 2, 3)""")

CUSTOMER_IDENTITY_CLUSTERS_SQL = _q("""
SELECT customer_id, cluster_id, cluster_size FROM (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(email)) AS cluster_id,
         count(*) OVER (PARTITION BY lower(email)) AS cluster_size
  FROM silver_customers WHERE is_email_valid AND email IS NOT NULL)
WHERE cluster_size > 1""")

_WIDTHS = {
    "first_name": 50, "last_name": 50, "gender": 20, "email": 100, "phone_number": 20, "address": 200, "city": 50,
    "postcode": 20, "employment_status": 50, "account_type": 50, "transaction_type": 20, "merchant_name": 100,
    "transaction_channel": 30, "loan_type": 50, "loan_status": 20, "complaint_category": 50, "complaint_status": 20,
    "branch_name": 100, "region": 50,
}
_IDS = ("customer_id", "account_id", "transaction_id", "loan_id", "complaint_id", "branch_id")


def _undeduped(entity: str) -> str:
    """The pre-conform clean select of ``entity`` over every raw row."""
    table, cols = _RAW[entity]
    body = PRE_CONFORM_SQL.split(f"p_{entity} AS (", 1)[1]
    select = body.split("\n  FROM (SELECT * FROM (SELECT *, row_number()", 1)[0]
    if entity == "transactions":
        return _clean_transactions(table)
    return f"{select} FROM {table}"


def _validation(entity: str) -> str:
    table, cols = _RAW[entity]
    clean_cols = [c for c in cols] + (["is_email_valid"] if entity == "customers" else [])
    widths = {c: 20 for c in clean_cols if c in _IDS}
    widths.update({c: w for c, w in _WIDTHS.items() if c in clean_cols})
    long = " OR ".join(f"coalesce(length(trim({c}, ' ')) > {w}, false)" for c, w in widths.items())
    key = cols[0]
    return (
        f"SELECT '{entity}' AS table_name, count(*) FILTER (WHERE {key} IS NULL) AS null_key, "
        f"count({key}) - count(DISTINCT {key}) AS duplicate_key, count(*) FILTER (WHERE {long}) AS too_long "
        f"FROM ({_undeduped(entity)})"
    )


VALIDATE_CLEAN_TABLES_SQL = _q("""
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (""" + _union_all([_validation(e) for e in _RAW]) + """)
UNPIVOT (violations FOR check_name IN (null_key, duplicate_key, too_long))""")

# -- drop files ----------------------------------------------------------------------------
_HEADER = ",".join(_TX)
_PARSED_LINES = r"""
drop_text AS (
  SELECT file_name, line_no, arrived_at, line, regexp_replace(line, '\r$', '') AS txt FROM extract_lines WHERE line_no <> 1),
drop_tokens AS (
  SELECT *, regexp_extract_all(',' || coalesce(txt, ''), ',("(?:[^"]|"")*"|[^,"]*)', 0) AS toks FROM drop_text),
drop_parsed AS (
  SELECT *, array_to_string(toks, '') = ',' || coalesce(txt, '') AS ok,
         list_transform(toks, lambda x: nullif(CASE WHEN starts_with(substr(x, 2), '"')
                                               THEN replace(substr(x, 3, length(x) - 3), '""', '"')
                                               ELSE substr(x, 2) END, '')) AS fields,
         CASE WHEN txt IS NULL OR txt = '' THEN 'empty line'
              WHEN NOT (array_to_string(toks, '') = ',' || coalesce(txt, '')) THEN 'malformed quoting'
              WHEN len(toks) <> 7 THEN 'expected 7 fields, found ' || CAST(len(toks) AS VARCHAR) END AS reason
  FROM drop_tokens),
drop_records AS (
  SELECT file_name, line_no, arrived_at, fields[1] AS transaction_id, fields[2] AS account_id, fields[3] AS transaction_date,
         fields[4] AS transaction_type, fields[5] AS amount, fields[6] AS merchant_name, fields[7] AS transaction_channel
  FROM drop_parsed WHERE reason IS NULL),
drop_clean AS (
  SELECT * FROM (""" + _clean_transactions("drop_records", ", arrived_at, file_name, line_no") + """)
  WHERE transaction_id IS NOT NULL)
"""


def _drops(body: str) -> str:
    return LAYERS_SQL + "," + _PARSED_LINES + body


PARSE_DROP_LINES_SQL = _drops("SELECT * FROM drop_records")

DROP_FILE_AUDIT_SQL = _drops(f"""
SELECT f.file_name, f.arrived_at, f.header_ok, coalesce(g.good_records, 0) AS good_records,
       coalesce(b.bad_lines, 0) AS bad_lines, coalesce(g.late_records, 0) AS late_records,
       coalesce(g.resent_ids, 0) AS resent_ids
FROM (SELECT file_name, max(arrived_at) AS arrived_at,
             coalesce(bool_or(line_no = 1 AND regexp_replace(line, '\\r$', '') = '{_HEADER}'), false) AS header_ok
      FROM extract_lines GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS good_records,
                  count(*) FILTER (WHERE coalesce({_date('transaction_date')} < CAST(arrived_at AS DATE) - 7, false)) AS late_records,
                  count(*) FILTER (WHERE k IS NOT NULL AND rk > 1) AS resent_ids
           FROM (SELECT *, {_key('transaction_id')} AS k,
                        row_number() OVER (PARTITION BY {_key('transaction_id')} ORDER BY arrived_at, file_name, line_no) AS rk
                 FROM drop_records) GROUP BY file_name) g ON f.file_name = g.file_name
LEFT JOIN (SELECT file_name, count(*) AS bad_lines FROM drop_parsed WHERE reason IS NOT NULL GROUP BY file_name) b
  ON f.file_name = b.file_name""")

STREAMING_DROP_INGEST_SQL = _drops("""
SELECT transaction_id, account_id, transaction_date, transaction_type, amount, merchant_name, transaction_channel,
       arrived_at, file_name, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
      FROM drop_clean) WHERE rn = 1""")

STREAMING_DAILY_CHANNEL_TOTALS_SQL = _drops("""
SELECT transaction_date, upper(transaction_channel) AS channel, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, file_name, line_no) AS rn FROM drop_clean
      WHERE transaction_date IS NOT NULL AND arrived_at < CAST(transaction_date + 8 AS TIMESTAMP))
WHERE rn = 1
GROUP BY 1, 2""")

_MERGED_SQL = LAYERS_SQL + "," + _PARSED_LINES.rstrip() + f""",
winners AS (
  SELECT transaction_id, account_id, transaction_date, transaction_type, amount, merchant_name, transaction_channel,
         coalesce(account_id IN (SELECT account_id FROM silver_accounts), false) AS is_valid_account,
         {LOADED_AT} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
        FROM drop_clean) WHERE rn = 1),
merged AS (
  SELECT * FROM silver_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
  UNION ALL SELECT * FROM winners)"""
MERGE_TRANSACTION_DROPS_SQL = _MERGED_SQL + f"""
SELECT transaction_id, account_id, transaction_date, transaction_type, amount,
       {_conform('merchant_name')} AS merchant_name, {_conform('transaction_channel')} AS transaction_channel,
       is_valid_account, dwh_create_date
FROM merged"""

# -- load reports --------------------------------------------------------------------------
_BRONZE_ROWS = _union_all([f"SELECT 'bronze' AS layer, '{e}' AS table_name, count(*) AS row_count FROM {t}" for e, (t, _) in _RAW.items()])
LOAD_BRONZE_EXTRACTS_SQL = _q(_BRONZE_ROWS)
LOAD_SILVER_SQL = _q(_union_all([
    f"SELECT 'silver' AS layer, '{e}' AS table_name, (SELECT count(*) FROM silver_{e}) AS row_count, "
    f"(SELECT count(*) FROM {t} WHERE {_key(cols[0])} IS NULL) AS quarantined_rows"
    for e, (t, cols) in _RAW.items()
]))
_GOLD_ROWS = _union_all([
    f"SELECT 'gold' AS layer, '{name}' AS table_name, (SELECT count(*) FROM {cte}) AS row_count"
    for name, cte in (("DimDate", "dim_date"), ("DimCustomer", "dim_customer"), ("DimBranch", "dim_branch"),
                      ("DimAccount", "dim_account"), ("DimLoan", "dim_loan"), ("FactTransactions", "fact_transactions"),
                      ("FactLoans", "fact_loans"), ("FactComplaints", "fact_complaints"))
])
LOAD_GOLD_SQL = _q(_GOLD_ROWS)
REFRESH_WAREHOUSE_SQL = _q(_BRONZE_ROWS + "\nUNION ALL\n" + _union_all([
    f"SELECT 'silver', '{e}', (SELECT count(*) FROM silver_{e})" for e in _RAW
]) + "\nUNION ALL\n" + _GOLD_ROWS)


def reference_sql(name: str) -> str:
    """The reference statement of the report ``name``."""
    return globals()[f"{name.upper()}_SQL"]

# -- further reports --------------------------------------------------------------------------
TRANSACTION_TYPE_MIX_SQL = _q("""
SELECT Year, Month, TransactionType, transaction_count, total_amount,
       CAST(transaction_count AS DOUBLE) / sum(transaction_count) OVER (PARTITION BY Year, Month) AS share_of_month
FROM (SELECT d.Year, d.Month, f.TransactionType, count(*) AS transaction_count,
             CAST(sum(f.Amount) AS DECIMAL(28,2)) AS total_amount
      FROM fact_transactions f JOIN dim_date d ON f.DateKey = d.DateKey GROUP BY 1, 2, 3)""")

DORMANT_ACCOUNTS_SQL = _q("""
SELECT a.AccountKey, a.account_id, a.CustomerKey, a.BranchKey,
       CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) AS last_transaction_date
FROM dim_account a
LEFT JOIN (SELECT AccountKey, max(DateKey) AS last_key FROM in_cal GROUP BY AccountKey) l ON a.AccountKey = l.AccountKey
WHERE lower(a.account_status) = 'active'
  AND (l.last_key IS NULL
       OR CAST(strptime(CAST(l.last_key AS VARCHAR), '%Y%m%d') AS DATE) < (SELECT cutoff FROM churn_ref))""")

LOAN_MATURITY_PROFILE_SQL = _q("""
SELECT CAST(year(loan_end_date) AS INTEGER) AS maturity_year, loan_type, count(*) AS loan_count,
       CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_loan_amount
FROM silver_loans WHERE lower(loan_status) = 'active' AND loan_end_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2""")

# -- reports over several reports -------------------------------------------------------------
REGIONAL_KPI_SCORECARD_SQL = _q("""
SELECT region, grouping(region) = 1 AS is_total, count(DISTINCT active) AS active_customers,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(28,2)) AS total_balance,
       count(*) FILTER (WHERE kind = 't') AS total_transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_transaction_amount,
       count(*) FILTER (WHERE kind = 'l') AS total_loans, CAST(coalesce(sum(loan), 0) AS DECIMAL(28,2)) AS total_loan_amount,
       CAST(count(*) FILTER (WHERE bad) AS DOUBLE) / nullif(count(*) FILTER (WHERE kind = 'l'), 0) AS default_rate,
       count(*) FILTER (WHERE kind = 'c') AS total_complaints, CAST(avg(days) AS DOUBLE) AS avg_resolution_days
FROM (
  SELECT 'a' AS kind, b.region, CASE WHEN lower(s.account_status) = 'active' THEN a.CustomerKey END AS active, s.current_balance AS balance,
         NULL AS amount, NULL AS loan, NULL AS bad, NULL AS days
  FROM silver_accounts s JOIN dim_account a USING (account_id) LEFT JOIN dim_branch b ON a.BranchKey = b.BranchKey
  UNION ALL
  SELECT 't', b.region, NULL, NULL, f.Amount, NULL, NULL, NULL
  FROM fact_transactions f JOIN dim_account a ON f.AccountKey = a.AccountKey LEFT JOIN dim_branch b ON a.BranchKey = b.BranchKey
  UNION ALL
  SELECT 'l', r.region, NULL, NULL, NULL, f.LoanAmount, lower(d.loan_status) = 'defaulted', NULL
  FROM fact_loans f JOIN dim_loan d ON f.LoanKey = d.LoanKey
  LEFT JOIN (SELECT a.CustomerKey, arg_min(b.region, lower(b.region) || chr(1) || b.region) AS region
             FROM dim_account a JOIN dim_branch b ON a.BranchKey = b.BranchKey GROUP BY a.CustomerKey) r ON f.CustomerKey = r.CustomerKey
  UNION ALL
  SELECT 'c', b.region, NULL, NULL, NULL, NULL, NULL, f.ResolutionDays
  FROM fact_complaints f LEFT JOIN dim_branch b ON f.BranchKey = b.BranchKey)
GROUP BY ROLLUP (region)""")

SINGLE_CUSTOMER_VIEW_SQL = _q("""
SELECT person_id, list(customer_id ORDER BY customer_id) AS customer_ids, count(*) AS customer_count,
       first(first_name ORDER BY customer_id) AS first_name, first(last_name ORDER BY customer_id) AS last_name,
       first(date_of_birth ORDER BY customer_id) AS date_of_birth,
       CAST(sum(total_accounts) AS BIGINT) AS total_accounts, CAST(sum(total_balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions, CAST(sum(total_transaction_amount) AS DECIMAL(28,2)) AS total_transaction_amount,
       CAST(sum(total_loans) AS BIGINT) AS total_loans, CAST(sum(total_loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
       CAST(sum(total_complaints) AS BIGINT) AS total_complaints
FROM (SELECT r.*, s.date_of_birth,
             CASE WHEN s.is_email_valid THEN min(r.customer_id) OVER (PARTITION BY s.is_email_valid, lower(s.email)) ELSE r.customer_id END AS person_id
      FROM cust_rollup r JOIN silver_customers s ON r.customer_id = s.customer_id)
GROUP BY person_id""")

MONTHLY_RESTATEMENT_SQL = _MERGED_SQL + """,
versions AS (
  SELECT * FROM (
    SELECT transaction_id, transaction_date AS d, amount, is_valid_account, 'before' AS version FROM silver_transactions
    UNION ALL SELECT transaction_id, transaction_date, amount, is_valid_account, 'after' FROM merged)
  WHERE is_valid_account AND d IN (SELECT FullDate FROM dim_date)),
pairs AS (
  SELECT coalesce(b.m, a.m) AS m, b.m IS NOT NULL AS was, a.m IS NOT NULL AS is_now, b.amount AS old, a.amount AS new
  FROM (SELECT *, date_trunc('month', d) AS m FROM versions WHERE version = 'before') b
  FULL JOIN (SELECT *, date_trunc('month', d) AS m FROM versions WHERE version = 'after') a ON a.transaction_id = b.transaction_id AND a.m = b.m)
SELECT CAST(year(m) AS INTEGER) AS Year, CAST(month(m) AS INTEGER) AS Month,
       count(*) FILTER (WHERE was) AS transactions_before, CAST(coalesce(sum(old), 0) AS DECIMAL(28,2)) AS amount_before,
       count(*) FILTER (WHERE NOT was) AS added_transactions, count(*) FILTER (WHERE NOT is_now) AS removed_transactions,
       count(*) FILTER (WHERE was AND is_now AND old IS DISTINCT FROM new) AS changed_transactions,
       count(*) FILTER (WHERE is_now) AS transactions_after, CAST(coalesce(sum(new), 0) AS DECIMAL(28,2)) AS amount_after
FROM pairs GROUP BY m"""


def _too_long(entity: str) -> str:
    cols = _RAW[entity][1]
    widths = {c: 20 for c in cols if c in _IDS} | {c: w for c, w in (_WIDTHS | {"account_status": 20}).items() if c in cols}
    return _union_all([
        f"SELECT '{entity}' AS table_name, {cols[0]} AS key_value, '{c}' AS column_name, {w} AS declared_width, length({c}) AS value_length "
        f"FROM silver_{entity} WHERE length({c}) > {w}" for c, w in widths.items()
    ])


ENFORCE_TEXT_WIDTHS_SQL = _q(_union_all([_too_long(e) for e in _RAW]))

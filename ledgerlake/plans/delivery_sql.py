"""Reference SQL (DuckDB dialect) for the reports over dated deliveries.

Each delivery is cleaned on its own, then compared with others row by row.
"""

from __future__ import annotations

from ledgerlake.plans.reference_sql import _AC, _CU, _date, _key, _num, _proper, _trim


def _delivery(table: str, cols: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols[1:])
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivered_on, {_key(cols[0])} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {_key(cols[0])} IS NOT NULL) WHERE rn = 1)"
    )


CLEAN_DELIVERIES_SQL = f"""WITH customers AS (
  SELECT delivered_on, {_key('customer_id')} AS customer_id, {_proper('first_name')} AS first_name, {_proper('last_name')} AS last_name,
         {_trim('gender')} AS gender, {_date('date_of_birth')} AS date_of_birth, nullif({_trim('email')}, '') AS email,
         coalesce(email LIKE '_%@_%._%' AND NOT contains(email, ' '), false) AS is_email_valid,
         {_trim('phone_number')} AS phone_number, {_trim('address')} AS address, upper({_trim('city')}) AS city,
         upper(replace(postcode, ' ', '')) AS postcode, {_date('customer_since')} AS customer_since,
         {_trim('employment_status')} AS employment_status, {_num('annual_income')} AS annual_income
  FROM {_delivery('bank_customer_deliveries', _CU)}),
accounts AS (
  SELECT delivered_on, {_key('account_id')} AS account_id, {_key('customer_id')} AS customer_id, {_trim('account_type')} AS account_type,
         {_key('branch_id')} AS branch_id, {_date('open_date')} AS open_date, {_trim('account_status')} AS account_status,
         {_num('current_balance')} AS current_balance
  FROM {_delivery('bank_account_deliveries', _AC)}),
days AS (
  SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS earlier, lead(delivered_on) OVER (ORDER BY delivered_on) AS later
  FROM (SELECT DISTINCT delivered_on FROM bank_customer_deliveries)),
account_days AS (
  SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS earlier
  FROM (SELECT DISTINCT delivered_on FROM bank_account_deliveries))"""


def _applied(name: str, table: str, cols: tuple[str, ...], days: str, caseless: str) -> str:
    derived = ("is_email_valid",) if name == "customers" else ()
    same = " AND ".join(
        f"upper(n.{c}) IS NOT DISTINCT FROM upper(o.{c})" if c == caseless else f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in (*cols[1:], *derived)
    )
    key = cols[0]
    return f"""
SELECT '{name}' AS table_name, d.delivered_on,
       (SELECT count(*) FROM {name} n WHERE n.delivered_on = d.delivered_on
          AND NOT EXISTS (SELECT 1 FROM {name} o WHERE o.delivered_on = d.earlier AND o.{key} = n.{key})) AS inserted_rows,
       (SELECT count(*) FROM {name} n JOIN {name} o USING ({key}) WHERE n.delivered_on = d.delivered_on AND o.delivered_on = d.earlier AND NOT ({same})) AS updated_rows,
       (SELECT count(*) FROM {name} n JOIN {name} o USING ({key}) WHERE n.delivered_on = d.delivered_on AND o.delivered_on = d.earlier AND {same}) AS unchanged_rows,
       (SELECT count(*) FROM {name} o WHERE o.delivered_on = d.earlier
          AND NOT EXISTS (SELECT 1 FROM {name} n WHERE n.delivered_on = d.delivered_on AND o.{key} = n.{key})) AS removed_rows,
       (SELECT count(*) FROM {table} r WHERE r.delivered_on = d.delivered_on AND {_key('r.' + key)} IS NULL) AS quarantined_rows
FROM {days} d"""


APPLY_EXTRACT_DELIVERIES_SQL = (
    CLEAN_DELIVERIES_SQL + _applied("customers", "bank_customer_deliveries", _CU, "days", "employment_status")
    + " UNION ALL" + _applied("accounts", "bank_account_deliveries", _AC, "account_days", "account_status")
)

_ATTRIBUTES = " UNION ALL ".join(
    f"""SELECT customer_id, '{c}' AS attribute, delivered_on AS changed_on, held AS previous_delivered_on, CAST(old AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value
FROM (SELECT *, lag({c}) OVER w AS old, lag(delivered_on) OVER w AS held FROM customers WINDOW w AS (PARTITION BY customer_id ORDER BY delivered_on))
WHERE held IS NOT NULL AND {f'upper({c}) IS DISTINCT FROM upper(old)' if c == 'employment_status' else f'{c} IS DISTINCT FROM old'}"""
    for c in _CU[1:]
)
CUSTOMER_ATTRIBUTE_HISTORY_SQL = CLEAN_DELIVERIES_SQL + "\n" + _ATTRIBUTES

_PROFILE = ("first_name", "last_name", "gender", "date_of_birth", "email", "employment_status", "annual_income", "city", "postcode", "customer_since")
_EQUAL = " AND ".join(f"upper(c.{c}) IS NOT DISTINCT FROM upper(p.{c})" if c == "employment_status" else f"c.{c} IS NOT DISTINCT FROM p.{c}" for c in _PROFILE)
DIM_CUSTOMER_HISTORY_SQL = CLEAN_DELIVERIES_SQL + f""",
starts AS (
  SELECT c.* FROM customers c JOIN days USING (delivered_on)
  WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id AND p.delivered_on = earlier AND {_EQUAL})),
ends AS (
  SELECT c.customer_id, later AS ended FROM customers c JOIN days USING (delivered_on)
  WHERE later IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id AND p.delivered_on = later AND {_EQUAL})),
versions AS (
  SELECT *, (SELECT min(ended) FROM ends e WHERE e.customer_id = s.customer_id AND e.ended > s.delivered_on) AS valid_to FROM starts s)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY delivered_on) AS INTEGER) AS version, {', '.join(_PROFILE)},
       delivered_on AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions"""

BRANCH_BALANCE_MOVEMENT_SQL = CLEAN_DELIVERIES_SQL + """,
held AS (SELECT delivered_on, account_id, branch_id, coalesce(current_balance, 0) AS balance FROM accounts),
pairs AS (
  SELECT d.delivered_on, n.account_id IS NOT NULL AS is_now, o.account_id IS NOT NULL AS was, n.branch_id AS to_branch, o.branch_id AS from_branch,
         n.balance AS closing, o.balance AS opening
  FROM account_days d JOIN (SELECT DISTINCT account_id FROM held) ids ON d.earlier IS NOT NULL
  LEFT JOIN held n ON n.account_id = ids.account_id AND n.delivered_on = d.delivered_on
  LEFT JOIN held o ON o.account_id = ids.account_id AND o.delivered_on = d.earlier),
parts AS (
  SELECT delivered_on, to_branch AS branch_id, 0 AS opening, CASE WHEN NOT was THEN closing END AS added, 0 AS removed,
         CASE WHEN was AND to_branch IS DISTINCT FROM from_branch THEN opening END AS moved_in, 0 AS moved_out,
         CASE WHEN was THEN closing - opening END AS changed, closing FROM pairs WHERE is_now
  UNION ALL
  SELECT delivered_on, from_branch, opening, 0, CASE WHEN NOT is_now THEN opening END, 0,
         CASE WHEN is_now AND to_branch IS DISTINCT FROM from_branch THEN opening END, 0, 0 FROM pairs WHERE was)
SELECT delivered_on, branch_id,
""" + ", ".join(
    f"CAST(coalesce(sum({part}), 0) AS DECIMAL(28,2)) AS {name}_balance"
    for part, name in (("opening", "opening"), ("added", "new"), ("removed", "removed"), ("moved_in", "moved_in"), ("moved_out", "moved_out"), ("changed", "changed"), ("closing", "closing"))
) + " FROM parts GROUP BY 1, 2"

"""Building blocks of the DuckDB SQL that states what the jobs compute.

The SQL runs over the raw feeds registered as views under their own names. It
is written independently of the Spark plans (plain joins and GROUP BY, no
long-form tricks) so tests can compare the two.
"""

from __future__ import annotations

TIMESTAMP_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
AMOUNT_SHAPE = r"[0-9]+(\.[0-9]{1,2})?"

PARSED_TIMESTAMP = f"CASE WHEN regexp_full_match(timestamp, '{TIMESTAMP_SHAPE}') THEN TRY_CAST(timestamp AS TIMESTAMP) END"
PARSED_AMOUNT = f"CASE WHEN regexp_full_match(amount, '{AMOUNT_SHAPE}') THEN TRY_CAST(amount AS DECIMAL(18,2)) END"

TYPED_CTE = f"""typed AS (
  SELECT transaction_id, account_id, conductor_id, location_id,
    {PARSED_TIMESTAMP} AS timestamp,
    {PARSED_AMOUNT} AS amount,
    transaction_type, is_cash, currency
  FROM transactions)"""

MOVEMENTS_CTE = """movements AS (
  SELECT transaction_id, account_id, conductor_id,
    CAST(timestamp AS DATE) + (CASE isodow(timestamp) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS date,
    CASE transaction_type WHEN 'DEPOSIT' THEN 'Cash-In' ELSE 'Cash-Out' END AS direction,
    amount
  FROM typed
  WHERE is_cash AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL')
    AND timestamp IS NOT NULL AND amount IS NOT NULL)"""

ATTRIBUTED_CTE = """attributed AS (
  SELECT m.transaction_id, m.account_id, o.customer_id AS beneficiary_id, m.conductor_id,
    m.date, m.direction, m.amount
  FROM movements m JOIN account_owners o ON m.account_id = o.account_id)"""

EVIDENCE_CTE = """evidence AS (
  SELECT 'Beneficiary' AS basis, beneficiary_id AS party_id, conductor_id AS counterparty_id,
    date, direction, amount, transaction_id FROM attributed
  UNION ALL
  SELECT 'Conductor', conductor_id, beneficiary_id, date, direction, amount, transaction_id
  FROM attributed)"""

TOTALS_CTE = """totals AS (
  SELECT basis, party_id, date, direction, SUM(amount) AS total_amount
  FROM evidence GROUP BY basis, party_id, date, direction)"""

TRIGGERS_CTE = """triggers AS (
  SELECT sha256(basis || ':' || direction || ':' || strftime(date, '%Y-%m-%d') || ':' || party_id) AS report_id,
    basis, party_id, date, direction, total_amount AS report_amount
  FROM totals WHERE party_id IS NOT NULL AND total_amount > 10000.00)"""

PARTIES_CTE = """trigger_rows AS (
  SELECT t.report_id, t.basis, t.date, t.direction, t.report_amount, t.party_id,
    e.counterparty_id, e.amount, e.transaction_id
  FROM triggers t JOIN evidence e
    ON e.basis = t.basis AND e.party_id = t.party_id AND e.date = t.date AND e.direction = t.direction),
parties AS (
  SELECT report_id, party_id AS customer_id, 'Primary ' || basis AS ctr_role, date, direction,
    report_amount, report_amount AS entity_amount, list_sort(list(transaction_id)) AS transaction_ids
  FROM trigger_rows GROUP BY report_id, party_id, basis, date, direction, report_amount
  UNION ALL
  SELECT report_id, counterparty_id,
    CASE basis WHEN 'Beneficiary' THEN 'Secondary Conductor' ELSE 'Secondary Beneficiary' END,
    date, direction, report_amount, SUM(amount), list_sort(list(transaction_id))
  FROM trigger_rows GROUP BY report_id, counterparty_id, basis, date, direction, report_amount)"""

DIRECTORY_CTE = """directory AS (
  SELECT customer_id, entity_type, first_name, last_name, tin, address, city, state, zip, dob FROM customers
  UNION ALL
  SELECT customer_id, entity_type, first_name, last_name, tin, address, city, state, zip, dob FROM non_customers)"""

REPORT_SELECT = """SELECT p.report_id, p.customer_id, p.ctr_role, p.date, p.direction, p.report_amount,
    p.entity_amount, p.transaction_ids, d.entity_type, d.first_name, d.last_name, d.tin, d.address,
    d.city, d.state, d.zip, d.dob,
    CASE WHEN d.tin IS NULL OR d.address IS NULL THEN 'ACTION_REQUIRED' ELSE 'PENDING_REVIEW' END AS status
  FROM parties p JOIN directory d ON p.customer_id = d.customer_id"""

REPORTS_CTE = f"""reports AS (
  {REPORT_SELECT}
  WHERE NOT EXISTS (SELECT 1 FROM exemptions x WHERE x.customer_id = p.customer_id))"""

DEPOSITS_CTE = """deposits AS (
  SELECT transaction_id, account_id, CAST(timestamp AS DATE) AS date, amount
  FROM typed
  WHERE is_cash AND transaction_type = 'DEPOSIT' AND timestamp IS NOT NULL AND amount IS NOT NULL),
daily AS (
  SELECT account_id, date, SUM(amount) AS daily_amount FROM deposits GROUP BY account_id, date)"""

ALERTS_CTE = """alerts AS (
  SELECT account_id, COUNT(*) AS suspicious_days_count, SUM(daily_amount) AS total_structured_amount,
    list_sort(list(date)) AS suspicious_dates
  FROM daily
  WHERE account_id IS NOT NULL AND daily_amount > 9000.00 AND daily_amount <= 10000.00
  GROUP BY account_id HAVING COUNT(*) >= 2)"""

REPEATS_CTE = """repeats AS (
  SELECT account_id, amount, COUNT(*) AS deposit_count, SUM(amount) AS total_amount,
    list_sort(list(DISTINCT date)) AS deposit_dates
  FROM deposits
  WHERE account_id IS NOT NULL AND amount >= 9000.00 AND amount < 10000.00
  GROUP BY account_id, amount HAVING COUNT(*) >= 2)"""

CLUSTERS_CTE = """clusters AS (
  SELECT e.account_id, e.date AS window_end, SUM(d.daily_amount) AS window_total,
    COUNT(*) AS deposit_days, list_sort(list(d.date)) AS window_dates
  FROM daily e JOIN daily d
    ON d.account_id = e.account_id AND d.date BETWEEN e.date - 2 AND e.date
  WHERE e.account_id IS NOT NULL
  GROUP BY e.account_id, e.date
  HAVING COUNT(*) >= 2 AND MAX(d.daily_amount) <= 10000.00
    AND SUM(d.daily_amount) > 10000.00 AND SUM(d.daily_amount) <= 11000.00)"""

PURCHASES_CTE = """purchases AS (
  SELECT * FROM typed
  WHERE is_cash AND transaction_type = 'MONETARY_INSTRUMENT_PURCHASE'
    AND amount BETWEEN 3000.00 AND 10000.00)"""

INSTRUMENT_LOG_CTE = """instrument_log AS (
  SELECT p.transaction_id, p.timestamp, p.amount, p.location_id, p.conductor_id AS purchaser_id,
    d.first_name, d.last_name, d.tin, d.address, d.city, d.state
  FROM purchases p JOIN directory d ON p.conductor_id = d.customer_id)"""


def ctes(*parts: str) -> str:
    """Joins CTE definitions into one WITH list."""
    return ",\n".join(parts)


TYPED = TYPED_CTE
MOVEMENTS = ctes(TYPED_CTE, MOVEMENTS_CTE)
ATTRIBUTED = ctes(MOVEMENTS, ATTRIBUTED_CTE)
EVIDENCE = ctes(ATTRIBUTED, EVIDENCE_CTE)
TOTALS = ctes(EVIDENCE, TOTALS_CTE)
TRIGGERS = ctes(TOTALS, TRIGGERS_CTE)
PARTIES = ctes(TRIGGERS, PARTIES_CTE)
DIRECTORY = DIRECTORY_CTE
REPORTS = ctes(PARTIES, DIRECTORY_CTE, REPORTS_CTE)
DEPOSITS = ctes(TYPED_CTE, DEPOSITS_CTE)
ALERTS = ctes(DEPOSITS, ALERTS_CTE)
REPEATS = REPEATS_CTE
CLUSTERS = CLUSTERS_CTE
PURCHASES = ctes(TYPED_CTE, PURCHASES_CTE, DIRECTORY_CTE, INSTRUMENT_LOG_CTE)

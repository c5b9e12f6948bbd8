"""DuckDB SQL stating what the report jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import (
    ATTRIBUTED,
    DIRECTORY,
    DIRECTORY_CTE,
    PARTIES,
    PARTIES_CTE,
    REPORT_SELECT,
    REPORTS,
    REPORTS_CTE,
    TOTALS_CTE,
    TRIGGERS_CTE,
    ctes,
)

CASH_REPORTS_SQL = f"WITH {REPORTS} SELECT * FROM reports"

REPORT_PARTIES_SQL = f"WITH {PARTIES} SELECT * FROM parties"

TRIGGER_EVIDENCE_SQL = f"WITH {PARTIES} SELECT report_id, transaction_id, counterparty_id, amount FROM trigger_rows"

ENTITY_DIRECTORY_SQL = f"WITH {DIRECTORY} SELECT * FROM directory"

CASH_REPORTS_HONOUR_EXPIRY_SQL = f"""WITH {PARTIES},
{DIRECTORY}
{REPORT_SELECT}
WHERE NOT EXISTS (
  SELECT 1 FROM exemptions x
  WHERE x.customer_id = p.customer_id AND (x.expiration_date IS NULL OR x.expiration_date >= p.date))"""

FORMS_STRICT_VALIDATION_SQL = f"""WITH {REPORTS},
flagged AS (
  SELECT *, MAX(CASE WHEN tin IS NULL OR trim(tin) = '' OR address IS NULL OR trim(address) = ''
                     THEN 1 ELSE 0 END) OVER (PARTITION BY report_id) AS incomplete
  FROM reports)
SELECT report_id, customer_id, ctr_role, date, direction, report_amount, entity_amount, transaction_ids,
  entity_type, first_name, last_name, tin, address, city, state, zip, dob,
  CASE WHEN incomplete = 1 THEN 'ACTION_REQUIRED' ELSE 'PENDING_REVIEW' END AS status
FROM flagged"""

_SCREENED_EVIDENCE = """evidence_all AS (
  SELECT 'Beneficiary' AS basis, beneficiary_id AS party_id, conductor_id AS counterparty_id,
    date, direction, amount, transaction_id FROM attributed
  UNION ALL
  SELECT 'Conductor', conductor_id, beneficiary_id, date, direction, amount, transaction_id
  FROM attributed),
evidence AS (
  SELECT * FROM evidence_all e
  WHERE NOT EXISTS (SELECT 1 FROM exemptions x WHERE x.customer_id = e.party_id))"""

CASH_REPORTS_EXEMPT_BEFORE_TRIGGER_SQL = "WITH " + ctes(
    ATTRIBUTED, _SCREENED_EVIDENCE, TOTALS_CTE, TRIGGERS_CTE, PARTIES_CTE, DIRECTORY_CTE, REPORTS_CTE
) + " SELECT * FROM reports"

REPORT_STATS_SQL = f"""WITH {PARTIES},
{DIRECTORY},
kept AS (
  SELECT * FROM parties p WHERE NOT EXISTS (SELECT 1 FROM exemptions x WHERE x.customer_id = p.customer_id))
SELECT
  (SELECT COUNT(*) FROM directory) AS total_processed,
  (SELECT COUNT(DISTINCT report_id) FROM kept) AS total_forms,
  (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM kept)) AS total_with_ctrs,
  (SELECT COUNT(*) FROM directory) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM kept)) AS total_without_ctrs,
  (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM kept WHERE direction = 'Cash-In')) AS cash_in_ctrs,
  (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM kept WHERE direction = 'Cash-Out')) AS cash_out_ctrs"""

EXEMPT_PARTY_ROWS_SQL = f"""WITH {PARTIES},
listed AS (
  SELECT customer_id, list_sort(list(DISTINCT phase_type) FILTER (WHERE phase_type IS NOT NULL)) AS phase_types,
    MAX(expiration_date) AS latest_expiration
  FROM exemptions GROUP BY customer_id)
SELECT p.*, l.phase_types, l.latest_expiration FROM parties p JOIN listed l ON l.customer_id = p.customer_id"""

EXPIRED_EXEMPTIONS_APPLIED_SQL = f"""WITH {PARTIES}
SELECT p.report_id, p.customer_id, p.ctr_role, p.date, MAX(x.expiration_date) AS latest_expiration
FROM parties p JOIN exemptions x ON x.customer_id = p.customer_id
GROUP BY p.report_id, p.customer_id, p.ctr_role, p.date
HAVING bool_and(x.expiration_date IS NOT NULL AND x.expiration_date < p.date)"""

UNIDENTIFIED_PARTIES_SQL = f"""WITH {PARTIES},
{DIRECTORY}
SELECT * FROM parties p
WHERE NOT EXISTS (SELECT 1 FROM exemptions x WHERE x.customer_id = p.customer_id)
  AND NOT EXISTS (SELECT 1 FROM directory d WHERE d.customer_id = p.customer_id)"""

FORMS_WITHOUT_PRIMARY_SQL = f"""WITH {REPORTS}
SELECT report_id, COUNT(*) AS entity_count FROM reports GROUP BY report_id
HAVING SUM(CASE WHEN ctr_role IN ('Primary Beneficiary', 'Primary Conductor') THEN 1 ELSE 0 END) = 0"""

FORMS_HIDING_MISSING_DATA_SQL = f"""WITH {REPORTS},
firsts AS (
  SELECT report_id, arg_min(status, customer_id || chr(1) || ctr_role || chr(1) || status) AS status,
    SUM(CASE WHEN status = 'ACTION_REQUIRED' THEN 1 ELSE 0 END) AS rows_missing
  FROM reports GROUP BY report_id)
SELECT report_id, rows_missing FROM firsts WHERE status = 'PENDING_REVIEW' AND rows_missing > 0"""

SORT_REPORTS_SQL = CASH_REPORTS_SQL

_ONCE_PARTIES = """once AS (
  SELECT * FROM movements m WHERE EXISTS (SELECT 1 FROM account_owners o WHERE o.account_id = m.account_id)),
triggers AS (
  SELECT sha256(basis || ':' || direction || ':' || strftime(date, '%Y-%m-%d') || ':' || party_id) AS report_id,
    basis, party_id, date, direction, total_amount AS report_amount
  FROM (
    SELECT 'Beneficiary' AS basis, beneficiary_id AS party_id, date, direction, SUM(amount) AS total_amount
    FROM attributed GROUP BY beneficiary_id, date, direction
    UNION ALL
    SELECT 'Conductor', conductor_id, date, direction, SUM(amount) FROM once GROUP BY conductor_id, date, direction)
  WHERE party_id IS NOT NULL AND total_amount > 10000.00),
parties AS (
  SELECT t.report_id, t.party_id AS customer_id, 'Primary Beneficiary' AS ctr_role, t.date, t.direction,
    t.report_amount, t.report_amount AS entity_amount, list_sort(list(a.transaction_id)) AS transaction_ids
  FROM triggers t JOIN attributed a
    ON t.basis = 'Beneficiary' AND a.beneficiary_id = t.party_id AND a.date = t.date AND a.direction = t.direction
  GROUP BY t.report_id, t.party_id, t.date, t.direction, t.report_amount
  UNION ALL
  SELECT t.report_id, a.conductor_id, 'Secondary Conductor', t.date, t.direction, t.report_amount,
    SUM(a.amount), list_sort(list(a.transaction_id))
  FROM triggers t JOIN attributed a
    ON t.basis = 'Beneficiary' AND a.beneficiary_id = t.party_id AND a.date = t.date AND a.direction = t.direction
  GROUP BY t.report_id, a.conductor_id, t.date, t.direction, t.report_amount
  UNION ALL
  SELECT t.report_id, t.party_id, 'Primary Conductor', t.date, t.direction, t.report_amount, t.report_amount,
    list_sort(list(m.transaction_id))
  FROM triggers t JOIN once m
    ON t.basis = 'Conductor' AND m.conductor_id = t.party_id AND m.date = t.date AND m.direction = t.direction
  GROUP BY t.report_id, t.party_id, t.date, t.direction, t.report_amount
  UNION ALL
  SELECT t.report_id, a.beneficiary_id, 'Secondary Beneficiary', t.date, t.direction, t.report_amount,
    SUM(a.amount), list_sort(list(a.transaction_id))
  FROM triggers t JOIN attributed a
    ON t.basis = 'Conductor' AND a.conductor_id = t.party_id AND a.date = t.date AND a.direction = t.direction
  GROUP BY t.report_id, a.beneficiary_id, t.date, t.direction, t.report_amount)"""

CASH_REPORTS_CONDUCTOR_ONCE_SQL = "WITH " + ctes(ATTRIBUTED, _ONCE_PARTIES, DIRECTORY_CTE, REPORTS_CTE) + " SELECT * FROM reports"

"""DuckDB SQL stating what the review jobs return, used by the tests.

The maker/checker replay here folds each report's actions one by one with
``list_reduce``, a direct statement of the rule that the Spark job evaluates
in closed form.
"""

from __future__ import annotations

from tillwatch.plans.common_sql import REPORTS

_COLUMNS = (
    "report_id",
    "customer_id",
    "ctr_role",
    "date",
    "direction",
    "report_amount",
    "entity_amount",
    "transaction_ids",
    "entity_type",
    "first_name",
    "last_name",
    "tin",
    "address",
    "city",
    "state",
    "zip",
    "dob",
    "status",
)


def _columns(prefix: str, **replaced: str) -> str:
    """The report columns of ``prefix``, with some replaced by expressions."""
    return ", ".join(replaced.get(c, f"{prefix}.{c}") for c in _COLUMNS)


def corrections_cte(src: str, out: str) -> str:
    return f"""{out}_fixes AS (
  SELECT report_id, customer_id,
    arg_max(tin, seq) FILTER (WHERE tin IS NOT NULL AND tin <> '') AS new_tin,
    arg_max(address, seq) FILTER (WHERE address IS NOT NULL AND address <> '') AS new_address
  FROM report_edits WHERE customer_id IS NOT NULL GROUP BY report_id, customer_id),
{out} AS (
  SELECT {_columns('r', tin='coalesce(f.new_tin, r.tin) AS tin', address='coalesce(f.new_address, r.address) AS address')}
  FROM {src} r LEFT JOIN {out}_fixes f ON f.report_id = r.report_id AND f.customer_id = r.customer_id)"""


def decisions_cte(src: str, out: str) -> str:
    return f"""{out}_amounts AS (SELECT report_id, MAX(report_amount) AS amt FROM {src} GROUP BY report_id),
{out}_latest AS (
  SELECT d.report_id, arg_max(d.status, d.seq) AS new_status
  FROM report_decisions d JOIN {out}_amounts a ON a.report_id = d.report_id
  WHERE d.status IS NOT NULL AND d.status <> '' AND (d.report_amount IS NULL OR d.report_amount = a.amt)
  GROUP BY d.report_id),
{out} AS (
  SELECT {_columns('r', status='coalesce(l.new_status, r.status) AS status')}
  FROM {src} r LEFT JOIN {out}_latest l ON l.report_id = r.report_id)"""


def actions_cte(src: str, out: str) -> str:
    return f"""{out}_heads AS (
  SELECT report_id, arg_min(status, customer_id || chr(1) || ctr_role || chr(1) || status) AS start, MAX(report_amount) AS amt
  FROM {src} GROUP BY report_id),
{out}_steps AS (
  SELECT a.report_id, list(a.action ORDER BY a.seq) AS steps
  FROM review_actions a JOIN {out}_heads h ON h.report_id = a.report_id
  WHERE a.report_amount IS NULL OR a.report_amount = h.amt
  GROUP BY a.report_id),
{out}_final AS (
  SELECT h.report_id,
    list_reduce(list_prepend(h.start, s.steps), lambda st, act:
      CASE WHEN st = 'ACTION_REQUIRED' AND act = 'submit' THEN 'PENDING_REVIEW'
           WHEN st = 'PENDING_REVIEW' AND act = 'approve' THEN 'APPROVED'
           ELSE st END) AS new_status
  FROM {out}_heads h JOIN {out}_steps s ON s.report_id = h.report_id),
{out} AS (
  SELECT {_columns('r', status='coalesce(x.new_status, r.status) AS status')}
  FROM {src} r LEFT JOIN {out}_final x ON x.report_id = r.report_id)"""


APPLY_CORRECTIONS_SQL = f"WITH {REPORTS}, {corrections_cte('reports', 'corrected')} SELECT * FROM corrected"

SET_STATUS_SQL = f"WITH {REPORTS}, {decisions_cte('reports', 'decided')} SELECT * FROM decided"

ADVANCE_REVIEW_SQL = f"WITH {REPORTS}, {actions_cte('reports', 'advanced')} SELECT * FROM advanced"

REVIEWED = (
    f"{REPORTS}, {corrections_cte('reports', 'corrected')}, {decisions_cte('corrected', 'decided')}, "
    f"{actions_cte('decided', 'reviewed')}"
)

REVIEWED_REPORTS_SQL = f"WITH {REVIEWED} SELECT * FROM reviewed"

REVIEWED_FORMS_SQL = f"""WITH {REVIEWED}
SELECT report_id, arg_min(status, customer_id || chr(1) || ctr_role || chr(1) || status) AS status, COUNT(*) AS entity_count,
  SUM(CASE WHEN tin IS NULL OR address IS NULL THEN 1 ELSE 0 END) AS missing_count
FROM reviewed GROUP BY report_id"""

LAPSED_REVIEW_WORK_SQL = f"""WITH {REPORTS},
amounts AS (SELECT report_id, MAX(report_amount) AS amount FROM reports GROUP BY report_id),
work AS (
  SELECT 'decision' AS source, * EXCLUDE (status) FROM report_decisions
  UNION ALL BY NAME SELECT 'action' AS source, * EXCLUDE (action) FROM review_actions)
SELECT 'edit', e.seq, e.report_id, CASE WHEN a.report_id IS NULL THEN 'no_report' ELSE 'no_party' END, NULL, a.amount
FROM report_edits e LEFT JOIN amounts a ON a.report_id = e.report_id
WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = e.report_id AND r.customer_id = e.customer_id)
UNION ALL
SELECT w.source, w.seq, w.report_id, CASE WHEN a.report_id IS NULL THEN 'no_report' ELSE 'amount_changed' END, w.report_amount, a.amount
FROM work w LEFT JOIN amounts a ON a.report_id = w.report_id
WHERE a.report_id IS NULL OR w.report_amount <> a.amount"""

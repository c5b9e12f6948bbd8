"""DuckDB SQL stating what the audit jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import PARSED_AMOUNT, PARSED_TIMESTAMP, TRIGGERS

RESENT_ROW_EFFECTS_SQL = f"""WITH {TRIGGERS},
distinct_rows AS (SELECT DISTINCT * FROM transactions),
once_rows AS (
  SELECT account_id, conductor_id, {PARSED_AMOUNT} AS amount, {PARSED_TIMESTAMP} AS ts,
    CASE transaction_type WHEN 'DEPOSIT' THEN 'Cash-In' WHEN 'WITHDRAWAL' THEN 'Cash-Out' END AS direction
  FROM distinct_rows WHERE is_cash),
owned AS (
  SELECT o.customer_id, r.conductor_id, r.direction, r.amount,
    CAST(ts AS DATE) + (CASE isodow(ts) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS date
  FROM once_rows r JOIN account_owners o ON o.account_id = r.account_id WHERE ts IS NOT NULL AND amount IS NOT NULL AND direction IS NOT NULL),
once AS (
  SELECT basis, party_id, date, direction, SUM(amount) AS amount FROM (
    SELECT 'Beneficiary' AS basis, customer_id AS party_id, date, direction, amount FROM owned
    UNION ALL SELECT 'Conductor', conductor_id, date, direction, amount FROM owned) GROUP BY ALL)
SELECT t.report_id, t.basis, t.party_id, t.date, t.direction, t.report_amount, o.amount,
  CASE WHEN o.amount <= 10000.00 THEN 'vanishes' ELSE 'changes' END
FROM triggers t JOIN once o ON o.basis = t.basis AND o.party_id = t.party_id AND o.date = t.date AND o.direction = t.direction
WHERE o.amount <> t.report_amount"""

CLOSING_TIME_EFFECTS_SQL = f"""WITH moves AS (
  SELECT account_id, conductor_id, location_id, {PARSED_AMOUNT} AS amount, {PARSED_TIMESTAMP} AS ts,
    CASE transaction_type WHEN 'DEPOSIT' THEN 'Cash-In' WHEN 'WITHDRAWAL' THEN 'Cash-Out' END AS direction
  FROM transactions WHERE is_cash),
hours AS (
  SELECT location_id, valid_from, MIN(closes) FILTER (WHERE regexp_full_match(closes, '([01][0-9]|2[0-3]):[0-5][0-9]')) AS closes
  FROM closing_times GROUP BY location_id, valid_from),
timed AS (
  SELECT m.*, CAST(ts AS DATE) AS day, h.closes FROM moves m LEFT JOIN hours h ON h.location_id = m.location_id
    AND h.valid_from = (SELECT MAX(valid_from) FROM hours x WHERE x.location_id = m.location_id AND x.valid_from <= CAST(m.ts AS DATE))
  WHERE ts IS NOT NULL AND amount IS NOT NULL AND direction IS NOT NULL),
days AS (SELECT *, day + (CASE WHEN strftime(ts, '%H:%M') >= closes THEN 1 ELSE 0 END) AS closed_day FROM timed),
owned AS (
  SELECT o.customer_id, d.conductor_id, d.direction, d.amount,
    day + (CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS by_date,
    closed_day + (CASE isodow(closed_day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS by_closing
  FROM days d JOIN account_owners o ON o.account_id = d.account_id),
rows AS (
  SELECT 'Beneficiary' AS basis, customer_id AS party_id, direction, amount, by_date, by_closing FROM owned
  UNION ALL SELECT 'Conductor', conductor_id, direction, amount, by_date, by_closing FROM owned),
totals AS (
  SELECT basis, party_id, date, direction, SUM(a) AS a, SUM(b) AS b FROM (
    SELECT basis, party_id, by_date AS date, direction, amount AS a, 0 AS b FROM rows
    UNION ALL SELECT basis, party_id, by_closing, direction, 0, amount FROM rows)
  WHERE party_id IS NOT NULL GROUP BY basis, party_id, date, direction)
SELECT basis, party_id, date, direction, a, b, CASE WHEN a <= 10000.00 THEN 'appears' WHEN b <= 10000.00 THEN 'vanishes' ELSE 'changes' END
FROM totals WHERE a <> b AND greatest(a, b) > 10000.00"""

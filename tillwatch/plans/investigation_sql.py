"""DuckDB SQL stating what the investigation jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import TRIGGERS, TYPED

DEPOSIT_BURSTS_SQL = f"""WITH {TYPED},
paid AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY conductor_id ORDER BY timestamp) AS pause
  FROM typed WHERE is_cash AND transaction_type = 'DEPOSIT' AND timestamp IS NOT NULL AND amount IS NOT NULL AND conductor_id IS NOT NULL),
bursts AS (
  SELECT *, COUNT(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 48 HOURS) OVER (PARTITION BY conductor_id ORDER BY timestamp) AS burst
  FROM paid)
SELECT conductor_id, MIN(timestamp), MAX(timestamp), COUNT(*), COUNT(DISTINCT account_id), COUNT(DISTINCT location_id), SUM(amount)
FROM bursts GROUP BY conductor_id, burst HAVING SUM(amount) > 10000.00 AND MAX(amount) <= 10000.00"""

INDIRECT_BENEFICIARIES_SQL = f"""WITH {TRIGGERS},
pairs AS (
  SELECT DISTINCT a.customer_id AS x, b.customer_id AS y
  FROM account_owners a JOIN account_owners b ON a.account_id = b.account_id AND a.customer_id <> b.customer_id),
one AS (SELECT DISTINCT t.party_id AS s, p.y FROM triggers t JOIN pairs p ON p.x = t.party_id),
two AS (SELECT DISTINCT o.s, p.y FROM one o JOIN pairs p ON p.x = o.y),
three AS (SELECT DISTINCT o.s, p.y FROM two o JOIN pairs p ON p.x = o.y),
near AS (
  SELECT s, y, MIN(d) AS distance
  FROM (SELECT s, y, 1 AS d FROM one UNION ALL SELECT s, y, 2 FROM two UNION ALL SELECT s, y, 3 FROM three)
  WHERE s <> y GROUP BY s, y),
named AS (
  SELECT t.report_id, e.counterparty_id AS customer_id FROM triggers t JOIN evidence e
    ON e.basis = t.basis AND e.party_id = t.party_id AND e.date = t.date AND e.direction = t.direction)
SELECT t.report_id, n.y, n.distance,
  EXISTS (SELECT 1 FROM named m WHERE m.report_id = t.report_id AND m.customer_id = n.y)
FROM triggers t JOIN near n ON n.s = t.party_id"""

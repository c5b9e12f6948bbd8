"""DuckDB SQL stating what the cash jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import ATTRIBUTED, MOVEMENTS, TOTALS, TRIGGERS, TYPED

CASH_ONLY_SQL = f"WITH {TYPED} SELECT * FROM typed WHERE is_cash"

WITH_BUSINESS_DATE_SQL = f"""WITH {TYPED}
SELECT transaction_id, timestamp,
  CAST(timestamp AS DATE) + (CASE isodow(timestamp) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS date
FROM typed"""

WITH_DIRECTION_SQL = """SELECT transaction_id, transaction_type,
  CASE transaction_type WHEN 'DEPOSIT' THEN 'Cash-In' ELSE 'Cash-Out' END AS direction
FROM transactions WHERE transaction_type IN ('DEPOSIT', 'WITHDRAWAL')"""

ATTRIBUTE_TO_OWNERS_SQL = f"WITH {ATTRIBUTED} SELECT * FROM attributed"

DAILY_CASH_TOTALS_SQL = f"WITH {TOTALS} SELECT * FROM totals"


def one_total_sql(basis: str, direction: str) -> str:
    return (
        f"WITH {TOTALS} SELECT party_id, date, total_amount FROM totals "
        f"WHERE basis = '{basis}' AND direction = '{direction}'"
    )


BENEFICIARY_CASH_IN_SQL = one_total_sql("Beneficiary", "Cash-In")
BENEFICIARY_CASH_OUT_SQL = one_total_sql("Beneficiary", "Cash-Out")
CONDUCTOR_CASH_IN_SQL = one_total_sql("Conductor", "Cash-In")
CONDUCTOR_CASH_OUT_SQL = one_total_sql("Conductor", "Cash-Out")

REPORT_TRIGGERS_SQL = f"WITH {TRIGGERS} SELECT * FROM triggers"

UNOWNED_CASH_MOVEMENTS_SQL = f"""WITH {MOVEMENTS}
SELECT transaction_id, account_id, date, direction, amount FROM movements m
WHERE NOT EXISTS (SELECT 1 FROM account_owners o WHERE o.account_id = m.account_id)"""

CONDUCTOR_FANOUT_INFLATION_SQL = f"""WITH {TRIGGERS},
once AS (
  SELECT conductor_id, date, direction, SUM(amount) AS once_amount FROM movements m
  WHERE EXISTS (SELECT 1 FROM account_owners o WHERE o.account_id = m.account_id)
  GROUP BY conductor_id, date, direction)
SELECT t.report_id, t.party_id, t.date, t.direction, t.report_amount, o.once_amount
FROM triggers t JOIN once o ON o.conductor_id = t.party_id AND o.date = t.date AND o.direction = t.direction
WHERE t.basis = 'Conductor' AND o.once_amount <= 10000.00"""

LOCATION_CASH_ACTIVITY_SQL = f"""WITH {TYPED},
placed AS (
  SELECT location_id, conductor_id, amount,
    CAST(timestamp AS DATE) + (CASE isodow(timestamp) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS date,
    CASE transaction_type WHEN 'DEPOSIT' THEN 'Cash-In' ELSE 'Cash-Out' END AS direction
  FROM typed
  WHERE is_cash AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL') AND timestamp IS NOT NULL AND amount IS NOT NULL),
days AS (SELECT location_id, date, direction, SUM(amount) AS total_amount FROM placed GROUP BY ALL),
people AS (
  SELECT location_id, date, direction, conductor_id, SUM(amount) AS moved,
    row_number() OVER (PARTITION BY location_id, date, direction ORDER BY SUM(amount) DESC, conductor_id) AS place
  FROM placed WHERE conductor_id IS NOT NULL GROUP BY location_id, date, direction, conductor_id)
SELECT d.location_id, l.location_name, d.date, d.direction, d.total_amount, p.conductor_id,
  CASE WHEN d.total_amount <> 0 THEN CAST(p.moved AS DOUBLE) / CAST(d.total_amount AS DOUBLE) END
FROM days d LEFT JOIN locations l ON l.location_id = d.location_id
LEFT JOIN people p ON p.place = 1 AND p.location_id IS NOT DISTINCT FROM d.location_id AND p.date = d.date AND p.direction = d.direction"""

THIRD_PARTY_CONDUCTORS_SQL = f"""WITH {MOVEMENTS},
outside AS (
  SELECT * FROM movements m WHERE conductor_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM account_owners o WHERE o.account_id = m.account_id)
    AND NOT EXISTS (SELECT 1 FROM account_owners o WHERE o.account_id = m.account_id AND o.customer_id = m.conductor_id)),
served AS (
  SELECT m.conductor_id, COUNT(DISTINCT o.customer_id) AS owner_count
  FROM outside m JOIN account_owners o ON o.account_id = m.account_id GROUP BY m.conductor_id)
SELECT m.conductor_id, COUNT(DISTINCT m.account_id), any_value(s.owner_count), COUNT(DISTINCT m.date),
  coalesce(SUM(m.amount) FILTER (WHERE m.direction = 'Cash-In'), 0), coalesce(SUM(m.amount) FILTER (WHERE m.direction = 'Cash-Out'), 0)
FROM outside m JOIN served s ON s.conductor_id = m.conductor_id GROUP BY m.conductor_id"""

LINKED_PARTY_CASH_SQL = f"""WITH RECURSIVE {TRIGGERS},
pairs AS (
  SELECT DISTINCT a.customer_id AS x, b.customer_id AS y
  FROM account_owners a JOIN account_owners b ON a.account_id = b.account_id AND a.customer_id <> b.customer_id),
reach AS (
  SELECT x, y FROM pairs
  UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y),
members AS (SELECT x AS customer_id, least(x, MIN(y)) AS group_id FROM reach GROUP BY x),
sizes AS (SELECT group_id, COUNT(*) AS member_count FROM members GROUP BY group_id),
accounts_of AS (SELECT DISTINCT o.account_id, g.group_id FROM account_owners o JOIN members g ON g.customer_id = o.customer_id),
joint AS (
  SELECT a.group_id, m.date, m.direction, SUM(m.amount) AS total_amount, COUNT(DISTINCT m.account_id) AS account_count
  FROM movements m JOIN accounts_of a ON a.account_id = m.account_id GROUP BY a.group_id, m.date, m.direction)
SELECT j.group_id, j.date, j.direction, j.total_amount, s.member_count, j.account_count
FROM joint j JOIN sizes s ON s.group_id = j.group_id
WHERE j.total_amount > 10000.00 AND NOT EXISTS (
  SELECT 1 FROM triggers t JOIN members g ON g.customer_id = t.party_id
  WHERE t.basis = 'Beneficiary' AND g.group_id = j.group_id AND t.date = j.date AND t.direction = j.direction)"""

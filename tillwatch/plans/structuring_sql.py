"""DuckDB SQL stating what the structuring jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import ALERTS, CLUSTERS, DEPOSITS, DIRECTORY, REPEATS

DAILY_ACCOUNT_DEPOSITS_SQL = f"WITH {DEPOSITS} SELECT * FROM daily"

STRUCTURING_ALERTS_SQL = f"WITH {ALERTS} SELECT * FROM alerts"

STRUCTURING_REPORT_SQL = f"""WITH {ALERTS},
{DIRECTORY}
SELECT a.account_id, a.total_structured_amount, a.suspicious_days_count, o.customer_id AS suspect_id,
  d.first_name, d.last_name, d.tin, d.address, d.city, d.state
FROM alerts a JOIN account_owners o ON o.account_id = a.account_id
JOIN directory d ON d.customer_id = o.customer_id"""

STRUCTURING_SUSPECTS_SQL = f"""WITH {ALERTS}
SELECT o.customer_id, COUNT(DISTINCT a.account_id) AS alerted_accounts,
  SUM(a.total_structured_amount) AS total_structured_amount
FROM alerts a JOIN (SELECT DISTINCT account_id, customer_id FROM account_owners) o ON o.account_id = a.account_id
GROUP BY o.customer_id"""

ROLLING_DEPOSITS_SQL = f"""WITH {DEPOSITS}
SELECT e.account_id, e.date, e.daily_amount,
  SUM(d.daily_amount) FILTER (WHERE d.date >= e.date - 2) AS sum_3d,
  SUM(d.daily_amount) AS sum_7d
FROM daily e JOIN daily d ON d.account_id = e.account_id AND d.date BETWEEN e.date - 6 AND e.date
WHERE e.account_id IS NOT NULL
GROUP BY e.account_id, e.date, e.daily_amount"""

REPEATED_AMOUNT_ALERTS_SQL = f"WITH {DEPOSITS}, {REPEATS} SELECT * FROM repeats"

CLUSTER_ALERTS_SQL = f"WITH {DEPOSITS}, {CLUSTERS} SELECT * FROM clusters"

ALERT_FEED_SQL = f"""WITH {ALERTS}, {REPEATS}, {CLUSTERS},
feed AS (
  SELECT account_id, 'structuring' AS alert_type, suspicious_dates AS triggered_dates,
    total_structured_amount AS total_velocity FROM alerts
  UNION ALL SELECT account_id, 'repeated_amount', deposit_dates, total_amount FROM repeats
  UNION ALL SELECT account_id, 'cluster', window_dates, window_total FROM clusters)
SELECT o.customer_id, f.account_id, f.alert_type, f.triggered_dates, f.total_velocity
FROM feed f JOIN account_owners o ON o.account_id = f.account_id"""

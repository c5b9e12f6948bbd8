"""DuckDB SQL stating what the browse jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import (
    ALERTS_CTE,
    DEPOSITS_CTE,
    INSTRUMENT_LOG_CTE,
    PARSED_AMOUNT,
    PARSED_TIMESTAMP,
    PURCHASES_CTE,
    REPORTS,
    ctes,
)

TRANSACTIONS_BY_IDS_SQL = f"""WITH {REPORTS}
SELECT * FROM typed WHERE transaction_id IN (SELECT unnest(transaction_ids) FROM reports)"""

HYDRATE_EVIDENCE_SQL = f"""WITH {REPORTS},
cited AS (SELECT report_id, customer_id, ctr_role, unnest(list_distinct(transaction_ids)) AS transaction_id FROM reports)
SELECT c.report_id, c.customer_id, c.ctr_role, t.transaction_id, t.timestamp, t.transaction_type,
  t.account_id, t.location_id, t.amount
FROM cited c JOIN typed t ON t.transaction_id = c.transaction_id"""

ACCOUNTS_BY_CUSTOMERS_SQL = f"""WITH {REPORTS}
SELECT o.account_id, o.customer_id, o.ownership_type, a.account_type
FROM account_owners o LEFT JOIN accounts a ON a.account_id = o.account_id
WHERE o.customer_id IN (SELECT customer_id FROM reports)"""

PREVIEW_CUSTOMERS_SQL = """SELECT * FROM customers
ORDER BY customer_id NULLS FIRST, entity_type NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
  tin NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST, dob NULLS FIRST
LIMIT 100"""

_RAW_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in (
        "transaction_id",
        "account_id",
        "conductor_id",
        "location_id",
        "timestamp",
        "amount",
        "transaction_type",
        "is_cash",
        "currency",
    )
)

PAGINATE_TRANSACTIONS_SQL = f"""WITH numbered AS (
  SELECT row_number() OVER (ORDER BY {_RAW_ORDER}) AS position,
    CAST(ceil(COUNT(*) OVER () / 50.0) AS BIGINT) AS total_pages,
    transaction_id, account_id, conductor_id, location_id,
    {PARSED_TIMESTAMP} AS parsed_timestamp, {PARSED_AMOUNT} AS parsed_amount,
    transaction_type, is_cash, currency
  FROM transactions)
SELECT position, total_pages, transaction_id, account_id, conductor_id, location_id,
  parsed_timestamp AS timestamp, parsed_amount AS amount, transaction_type, is_cash, currency
FROM numbered WHERE position BETWEEN 101 AND 150"""

DATASET_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, COUNT(*) AS row_count FROM {name}"
    for name in (
        "transactions",
        "customers",
        "non_customers",
        "accounts",
        "account_owners",
        "exemptions",
        "locations",
        "report_edits",
        "report_decisions",
        "review_actions",
    )
)

BLANK_NULLS_SQL = """SELECT coalesce(customer_id, '') AS customer_id, coalesce(entity_type, '') AS entity_type,
  coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name, coalesce(tin, '') AS tin,
  coalesce(address, '') AS address, coalesce(city, '') AS city, coalesce(state, '') AS state,
  coalesce(zip, '') AS zip, dob
FROM customers"""

RESENT_TRANSACTIONS_SQL = """SELECT transaction_id, SUM(n) AS copies, COUNT(*) AS versions FROM (
  SELECT transaction_id, account_id, conductor_id, location_id, timestamp, amount, transaction_type,
    is_cash, currency, COUNT(*) AS n
  FROM transactions
  GROUP BY transaction_id, account_id, conductor_id, location_id, timestamp, amount, transaction_type,
    is_cash, currency)
GROUP BY transaction_id HAVING SUM(n) >= 2"""

CUSTOMER_COMPLIANCE_PROFILE_SQL = f"""WITH {ctes(REPORTS, DEPOSITS_CTE, ALERTS_CTE, PURCHASES_CTE, INSTRUMENT_LOG_CTE)}
SELECT c.customer_id,
  (SELECT COUNT(DISTINCT account_id) FROM account_owners o WHERE o.customer_id = c.customer_id) AS accounts_owned,
  (SELECT COUNT(DISTINCT report_id) FROM reports r WHERE r.customer_id = c.customer_id) AS reports_named,
  (SELECT COUNT(DISTINCT a.account_id) FROM alerts a JOIN account_owners o ON o.account_id = a.account_id
     WHERE o.customer_id = c.customer_id) AS structuring_alerts,
  (SELECT COUNT(*) FROM instrument_log l WHERE l.purchaser_id = c.customer_id) AS instruments_bought
FROM (SELECT DISTINCT customer_id FROM customers) c"""

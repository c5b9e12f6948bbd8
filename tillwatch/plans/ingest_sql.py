"""DuckDB SQL stating what the ingestion jobs return, used by the tests."""

from __future__ import annotations

from tillwatch import model
from tillwatch.plans.common_sql import PARSED_AMOUNT, PARSED_TIMESTAMP, TYPED

INGEST_TRANSACTIONS_SQL = f"WITH {TYPED} SELECT * FROM typed"
LOAD_DATASET_SQL = INGEST_TRANSACTIONS_SQL
INGEST_CUSTOMERS_SQL = "SELECT * FROM customers"
INGEST_NON_CUSTOMERS_SQL = "SELECT * FROM non_customers"
INGEST_ACCOUNTS_SQL = "SELECT * FROM accounts"
INGEST_ACCOUNT_OWNERS_SQL = "SELECT * FROM account_owners"
INGEST_EXEMPTIONS_SQL = "SELECT * FROM exemptions"
INGEST_LOCATIONS_SQL = "SELECT * FROM locations"

INGEST_ALL_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written FROM {name}"
    for name in ("transactions", "customers", "non_customers", "accounts", "account_owners", "exemptions", "locations")
)

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""SELECT transaction_id, raw_timestamp, raw_amount,
  CASE WHEN bad_time AND bad_amount THEN 'both' WHEN bad_time THEN 'timestamp' ELSE 'amount' END AS reason
FROM (
  SELECT transaction_id, timestamp AS raw_timestamp, amount AS raw_amount,
    ({PARSED_TIMESTAMP}) IS NULL AS bad_time, ({PARSED_AMOUNT}) IS NULL AS bad_amount
  FROM transactions)
WHERE bad_time OR bad_amount"""


def _missing(table: str, column: str, known: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, COUNT(*) AS row_count FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ({known}) GROUP BY {column}"
    )


_ACCOUNTS = "SELECT account_id FROM accounts WHERE account_id IS NOT NULL"
_PEOPLE = "SELECT customer_id FROM (SELECT customer_id FROM customers UNION ALL SELECT customer_id FROM non_customers) WHERE customer_id IS NOT NULL"
_PLACES = "SELECT location_id FROM locations WHERE location_id IS NOT NULL"

BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    [
        _missing("transactions", "account_id", _ACCOUNTS),
        _missing("account_owners", "account_id", _ACCOUNTS),
        _missing("transactions", "conductor_id", _PEOPLE),
        _missing("account_owners", "customer_id", _PEOPLE),
        _missing("exemptions", "customer_id", _PEOPLE),
        _missing("transactions", "location_id", _PLACES),
    ]
)

COLUMN_PROFILE_SQL = f"WITH {TYPED} " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS column_type, "
    f"COUNT(*) AS rows_written, COUNT(*) - COUNT({f.name}) AS null_count FROM {'typed' if name == 'transactions' else name}"
    for name in model.INGESTED_FEEDS
    for f in (model.TRANSACTIONS if name == "transactions" else model.RAW_SCHEMAS[name]).fields
)

LOAD_RAW_DATASET_SQL = "SELECT * FROM transactions"

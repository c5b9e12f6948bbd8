"""DuckDB SQL stating what the instrument jobs return, used by the tests."""

from __future__ import annotations

from tillwatch.plans.common_sql import PURCHASES, TYPED

INSTRUMENT_LOG_SQL = f"WITH {PURCHASES} SELECT * FROM instrument_log"

UNREPORTED_LARGE_INSTRUMENTS_SQL = f"""WITH {TYPED}
SELECT transaction_id, conductor_id, account_id, amount FROM typed
WHERE is_cash AND transaction_type = 'MONETARY_INSTRUMENT_PURCHASE' AND amount > 10000.00"""

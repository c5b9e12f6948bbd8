"""DuckDB SQL stating the row counts of the end-of-day run, used by the tests."""

from __future__ import annotations

from tillwatch.plans import cash_sql, ingest_sql, instrument_sql, report_sql, structuring_sql

_DERIVED = {
    "beneficiary_cash_in": cash_sql.BENEFICIARY_CASH_IN_SQL,
    "beneficiary_cash_out": cash_sql.BENEFICIARY_CASH_OUT_SQL,
    "conductor_cash_in": cash_sql.CONDUCTOR_CASH_IN_SQL,
    "conductor_cash_out": cash_sql.CONDUCTOR_CASH_OUT_SQL,
    "cash_reports": report_sql.CASH_REPORTS_SQL,
    "structuring_report": structuring_sql.STRUCTURING_REPORT_SQL,
    "instrument_log": instrument_sql.INSTRUMENT_LOG_SQL,
}

END_OF_DAY_RUN_SQL = " UNION ALL ".join(
    [ingest_sql.INGEST_ALL_FEEDS_SQL, *[f"SELECT '{name}', COUNT(*) FROM ({sql})" for name, sql in _DERIVED.items()]]
)

"""Column expressions used across the jobs; all are built-in Spark functions."""

from tillwatch.functions.calendar import business_date, calendar_date
from tillwatch.functions.identity import report_id
from tillwatch.functions.parsing import parse_amount, parse_timestamp
from tillwatch.functions.text import amount_text, is_missing, xml_escape

__all__ = [
    "amount_text",
    "business_date",
    "calendar_date",
    "is_missing",
    "parse_amount",
    "parse_timestamp",
    "report_id",
    "xml_escape",
]

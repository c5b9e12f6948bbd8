"""Strict parsing of the text fields of the transaction feed.

A value parses only when it has the documented shape; anything else becomes
null rather than being guessed at (``12,000.00``, ``$500.00`` and
``03/05/2024 10:00`` are all rejected). ``try_cast`` keeps the job alive under
ANSI mode and turns impossible times such as February 30 into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.model import AMOUNT

# ISO local time with a 'T', optionally with one to six fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Plain decimal text: digits, optionally a point and one or two decimals.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; null unless well formed and a real time."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c: Column | str) -> Column:
    """Text to ``decimal(18,2)``; null unless plain digits with up to two decimals."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT))

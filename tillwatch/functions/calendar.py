"""Business and calendar dates of a transaction time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a wall-clock time (structuring rules use this)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def business_date(ts: Column | str) -> Column:
    """The business date: weekend activity rolls forward to Monday.

    Saturday adds two days and Sunday one; there is no holiday calendar and no
    cut-off hour, so Friday 23:59:59 stays on Friday.
    """
    day = calendar_date(ts)
    dow = F.dayofweek(day)  # Sunday is 1, Saturday is 7
    shift = F.when(dow == 7, F.lit(2)).when(dow == 1, F.lit(1)).otherwise(F.lit(0))
    return F.date_add(day, shift)

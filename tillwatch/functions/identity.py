"""Stable report identifiers.

A report id is the lower-case hex SHA-256 of ``basis:direction:YYYY-MM-DD:party``.
Because it derives from the trigger key, a rerun over the same feed gives the
same ids, and review work stored against them survives the rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_id(basis: Column, direction: Column, date: Column, party_id: Column) -> Column:
    # A date cast to text is ISO YYYY-MM-DD whatever the session time zone.
    key = F.concat_ws(":", basis, direction, date.cast("string"), party_id)
    return F.sha2(key, 256)

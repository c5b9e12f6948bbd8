"""Text helpers for validation and the filing document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column, blank_counts: bool = False) -> Column:
    """Null, or with ``blank_counts`` also empty or only white space."""
    if not blank_counts:
        return c.isNull()
    return c.isNull() | ~c.rlike(r"\S")


def xml_escape(c: Column) -> Column:
    """Escape ``&`` first, then ``<`` and ``>``; null becomes empty text.

    Control characters that no XML document may hold are left out.
    """
    text = F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "")
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.replace(text, F.lit("<"), F.lit("&lt;"))
    return F.replace(text, F.lit(">"), F.lit("&gt;"))


def amount_text(c: Column) -> Column:
    """A two-place decimal printed with one trailing zero dropped.

    ``11000.00`` prints ``11000.0`` and ``10500.50`` prints ``10500.5``, the
    shortest text a reader of the filing expects for those amounts.
    """
    return F.regexp_replace(c.cast("string"), r"(\.[0-9])0$", "$1")

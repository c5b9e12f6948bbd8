"""Report statistics for any period from small daily summaries.

A day's summary holds its number of forms and sketches of the parties named on them.
Sketches of several days merge into one that counts a person once, so a period needs
its days' summaries only, never the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import model

#: Each sketch has 2 to this power of counters; 14 gives counts within 1% in two of three cases.
SKETCH_BITS = 14
SKETCHES = ("parties", "cash_in_parties", "cash_out_parties")


def daily_summaries(parties: DataFrame) -> DataFrame:
    """One row per business date: its forms, and who is named on them, in all and by direction.

    ``parties`` has ``report_id, customer_id, date, direction``; a report belongs to
    one date. A null party counts as one value.
    """
    # Sketches skip nulls and empty text.
    party = F.coalesce(F.concat(F.lit("="), "customer_id"), F.lit("none"))

    def sketch(name: str, direction: str | None = None):
        value = party if direction is None else F.when(F.col("direction") == direction, party)
        return F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias(name)

    return parties.groupBy("date").agg(
        F.count_distinct("report_id").alias("total_forms"), sketch(SKETCHES[0]), sketch(SKETCHES[1], model.CASH_IN), sketch(SKETCHES[2], model.CASH_OUT)
    )


def period_stats(summaries: DataFrame) -> DataFrame:
    """Statistics of every run of months, from the first month with reports to the last.

    Returns ``month_from, month_to`` (first days of months that have reports),
    ``total_forms`` and the numbers of distinct parties, estimated from the sketches.
    """
    merged = [F.hll_union_agg(s).alias(s) for s in SKETCHES]
    months = summaries.groupBy(F.trunc("date", "month").alias("month")).agg(F.sum("total_forms").alias("total_forms"), *merged)
    # Each month counts in every period from an earlier month, or itself, to a later one.
    ends = months.select(F.min("month").alias("first"), F.max("month").alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    step = F.expr("INTERVAL 1 MONTH")
    periods = months.select("*", F.explode(F.sequence(first, "month", step)).alias("month_from")).select("*", F.explode(F.sequence("month", last, step)).alias("month_to"))
    for end in ("month_from", "month_to"):
        periods = periods.join(months.select(F.col("month").alias(end)), end, "left_semi")
    periods = periods.groupBy("month_from", "month_to")
    return periods.agg(F.sum("total_forms").alias("total_forms"), *merged).select(
        "month_from", "month_to", "total_forms", *(F.hll_sketch_estimate(s).alias(s) for s in SKETCHES)
    )

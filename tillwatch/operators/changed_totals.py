"""Reports that would change if movements were counted or dated otherwise.

Both audits add up only the movements that make a difference, per party, day and
direction, and compare the reports' totals with and without them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.functions import business_date, calendar_date
from tillwatch.operators import cash
from tillwatch.operators.cash import TOTAL_KEY
from tillwatch.sources.feeds import typed_columns

LIMIT = Decimal("10000.00")


def surplus_movements(raw: DataFrame) -> DataFrame:
    """Cash movements that the feed repeats exactly, each with the amount of all its copies but one.

    ``raw`` is the transaction feed as delivered. Only rows whose id occurs more than
    once are compared in all their columns.
    """
    repeated = raw.groupBy("transaction_id").agg(F.count("*").alias("rows")).where("rows > 1")
    again = raw.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
    copies = again.groupBy(*raw.columns).agg((F.count("*") - 1).alias("surplus")).where("surplus > 0")
    typed = copies.select(*typed_columns(), "surplus")
    return cash.cash_movements(typed.withColumn("amount", F.col("amount") * F.col("surplus")))


def resent_row_effects(triggers: DataFrame, surplus: DataFrame, owners: DataFrame, limit: Decimal = LIMIT) -> DataFrame:
    """Reports whose total shrinks when exact copies of feed rows count once.

    ``surplus`` are the movements that shouldn't count (see ``surplus_movements``). Returns the trigger
    with both amounts and whether it ``vanishes`` or ``changes``.
    """
    extra = cash.daily_cash_totals(cash.attribute_to_owners(surplus, owners)).where("total_amount > 0")
    once = (F.col("report_amount") - F.col("total_amount")).cast(model.TOTAL)
    return triggers.join(extra, TOTAL_KEY).select(
        "report_id",
        *TOTAL_KEY,
        F.col("report_amount").cast(model.TOTAL).alias("amount_as_sent"),
        once.alias("amount_once"),
        F.when(once <= F.lit(limit), "vanishes").otherwise("changes").alias("change"),
    )


def closing_time_of(closing_times: DataFrame) -> DataFrame:
    """Per branch its closing times in order of validity: ``location_id, hours``.

    Times that aren't HH:MM are unreadable; of several for one date the earliest counts.
    """
    readable = F.when(F.col("closes").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.col("closes"))
    dated = closing_times.where(F.col("valid_from").isNotNull()).groupBy("location_id", "valid_from").agg(F.min(readable).alias("closes"))
    return dated.groupBy("location_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "closes"))).alias("hours"))


def late_movements(movements: DataFrame, closing_times: DataFrame) -> DataFrame:
    """Movements at or after their branch's closing time whose business date that moves, with the date as ``late_date``.

    ``movements`` need ``location_id`` and ``timestamp``.
    """
    day = calendar_date("timestamp")
    valid = F.try_element_at(F.filter("hours", lambda h: h["valid_from"] <= F.col("day")), F.lit(-1))["closes"]
    known = movements.withColumn("day", day).join(closing_time_of(closing_times), "location_id")
    late = known.where(F.date_format("timestamp", "HH:mm") >= valid)
    return late.withColumn("late_date", business_date(F.date_add("day", 1))).where("late_date <> date")


def closing_time_effects(totals: DataFrame, late: DataFrame, owners: DataFrame, limit: Decimal = LIMIT) -> DataFrame:
    """Party-days whose reports appear, vanish or change when late cash counts for the next business day.

    ``totals`` are the daily totals as reported, ``late`` the movements that would count
    for another date (see ``late_movements``).
    """

    def dated(date: str, amount: Column) -> DataFrame:
        return late.select("transaction_id", "account_id", "conductor_id", F.col(date).alias("date"), "direction", amount.alias("amount"))

    moved = dated("date", -F.col("amount")).union(dated("late_date", F.col("amount")))
    shift = cash.daily_cash_totals(cash.attribute_to_owners(moved, owners)).where("party_id IS NOT NULL AND total_amount <> 0")
    both = shift.withColumnRenamed("total_amount", "shift").join(totals, TOTAL_KEY, "left")
    by_date = F.coalesce("total_amount", F.lit(Decimal("0.00"))).cast(model.TOTAL)
    by_closing = (by_date + F.col("shift")).cast(model.TOTAL)
    change = F.when(by_date <= F.lit(limit), "appears").when(by_closing <= F.lit(limit), "vanishes").otherwise("changes")
    return both.where(F.greatest(by_date, by_closing) > F.lit(limit)).select(
        *TOTAL_KEY, by_date.alias("amount_by_date"), by_closing.alias("amount_by_closing"), change.alias("change")
    )

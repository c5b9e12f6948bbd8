"""Patterns in the times of cash deposits: bursts of one person, lasting rises on one account.

Both rules work on one row per person or account and calendar day, so how busy a day
was makes no difference to how much any task has to sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import model

def deposit_bursts(deposits: DataFrame, gap: str = "48 hours", limit: Decimal = Decimal("10000.00")) -> DataFrame:
    """Sums above ``limit`` that one person paid in by deposits none of which is.

    ``deposits`` are cash deposits with conductor, account, location, time and amount. A burst
    goes on while each deposit comes within ``gap`` of the one before, on whatever
    account or branch. The gap is at least a day: then a person's deposits of one
    day belong together, and days can be summed before they are put in order.
    Deposits without a conductor are left out.
    """
    known = deposits.where(F.col("conductor_id").isNotNull()).withColumn("day", F.to_date("timestamp"))
    days = known.groupBy("conductor_id", "day").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("deposits"), F.sum("amount").alias("amount"), F.max("amount").alias("largest")
    )
    past = Window.partitionBy("conductor_id").orderBy("day")
    starts = F.coalesce(F.col("first") > F.lag("last").over(past) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    days = days.withColumn("burst", F.when(starts, F.col("first")))
    days = days.withColumn("burst", F.last("burst", ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, 0)))
    burst = Window.partitionBy("conductor_id", "burst")
    days = days.withColumn("total", F.sum("amount").over(burst)).withColumn("most", F.max("largest").over(burst))
    split = days.where((F.col("total") > F.lit(limit)) & (F.col("most") <= F.lit(limit)))
    places = known.select("conductor_id", "day", "account_id", "location_id").join(split.select("conductor_id", "day", "burst"), ["conductor_id", "day"])
    spread = places.groupBy("conductor_id", "burst").agg(F.count_distinct("account_id").alias("account_count"), F.count_distinct("location_id").alias("location_count"))
    sums = split.groupBy("conductor_id", "burst").agg(F.max("last").alias("burst_end"), F.sum("deposits").alias("deposit_count"), F.sum("amount").cast(model.TOTAL).alias("total_amount"))
    return sums.join(spread, ["conductor_id", "burst"]).select(
        "conductor_id", F.col("burst").alias("burst_start"), "burst_end", "deposit_count", "account_count", "location_count", "total_amount"
    )


def deposit_shifts(
    daily: DataFrame, first_days: int = 28, slack: Decimal = Decimal("1.5"), day_cap: Decimal = Decimal("10000.00"), alarm: Decimal = Decimal("10000.00")
) -> DataFrame:
    """Accounts whose deposits rose to a lasting higher level, with the day it began.

    ``daily`` has ``account_id, date, daily_amount``. An account's usual level is its
    mean over its first days. From then on an excess grows by each day's amount, up to
    ``day_cap``, and falls by ``slack`` times the usual level, never below 0. Accounts
    end with an excess above ``alarm``, which began after it was last 0.

    The excess is the running sum of gains and losses less its lowest value so far,
    and that value is reached on a day with a deposit or on the eve of one, so days
    without deposits need no rows. All amounts stay exact until the end.
    """
    known = daily.where(F.col("account_id").isNotNull())
    final = known.select(F.max("date")).scalar()
    account = Window.partitionBy("account_id")
    rows = known.withColumn("final", final).withColumn("day", F.datediff("date", F.min("date").over(account)) - (first_days - 1))
    early = F.when(F.col("day") <= 0, F.col("daily_amount"))
    # In units of a cent over the first days, the daily loss is a whole number of hundredths.
    rows = rows.withColumn("loss", (F.coalesce(F.sum(early).over(account), F.lit(0)) * F.lit(slack)).cast("decimal(30,3)"))
    gain = F.when(F.col("day") > 0, F.least("daily_amount", F.lit(day_cap).cast(model.TOTAL)) * first_days).otherwise(0).cast("decimal(30,3)")
    upto = account.orderBy("date")
    rows = rows.withColumn("gain", gain).withColumn("gained", F.sum("gain").over(upto).cast("decimal(34,3)"))

    def point(gained, day):
        return F.struct((gained - F.col("loss") * day).cast("decimal(36,3)").alias("sum"), (-day).alias("before"))

    # The lowest sum, the latest among equals; day 0 starts the count at 0.
    lowest = F.least(point(F.col("gained") - F.col("gain"), F.greatest(F.col("day") - 1, F.lit(0))), point(F.col("gained"), F.greatest("day", F.lit(0))))
    ends = rows.groupBy("account_id").agg(
        F.min(lowest).alias("lowest"), F.max("gained").alias("gained"), F.max("loss").alias("loss"), F.min("date").alias("first"), F.max("final").alias("final")
    )
    ends = ends.withColumn("last_day", F.datediff("final", "first") - (first_days - 1)).where("last_day > 0")
    end = point(F.col("gained"), F.col("last_day"))
    ends = ends.withColumn("excess", end["sum"] - F.least(F.col("lowest"), end)["sum"]).where(F.col("excess") > F.lit(alarm) * first_days)
    ends = ends.withColumn("change_date", F.date_add("first", first_days - F.col("lowest.before")))
    after = ends.join(known, "account_id").where(F.col("date") >= F.col("change_date")).groupBy("account_id").agg(F.sum("daily_amount").cast("double").alias("later"))
    days = F.datediff("final", "change_date") + 1
    return ends.join(after, "account_id").select(
        "account_id",
        "change_date",
        (F.col("loss").cast("double") / float(slack) / first_days).alias("level_before"),
        (F.col("later") / days).alias("level_after"),
        (F.col("excess").cast("double") / first_days).alias("excess"),
    )

"""How long deposited cash stays on an account, and who takes it out.

Withdrawals take the oldest cash first. Laid end to end, the deposits of an account
cover a line of amounts, and so does the cash that withdrawals take; a deposit and a
withdrawal match where their stretches overlap. Both lines come from running sums. What
an account lacks for a withdrawal is the lowest point its running balance has
reached, so no movement has to wait for the one before it.

Sums run within an account's days first and then over the days, so a busy account is
spread by day. An account's list of days is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.sources.workspace import Workspace


def _seconds(ts: str) -> Column:
    """Seconds of a wall-clock time on an even scale, to the microsecond, whatever the session's time zone."""
    whole = F.unix_date(F.to_date(ts)) * F.lit(86400) + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole.cast("decimal(18,6)") + F.expr(f"extract(SECOND FROM {ts})")


def _total(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(model.TOTAL)


def cash_turnover(movements: DataFrame, work: Workspace) -> DataFrame:
    """Pairs of deposit and withdrawal that share cash, with the amount and the time between.

    ``movements`` are cash movements with their ``timestamp``. In order of time, with
    deposits before withdrawals of the same moment, each withdrawal takes the oldest
    cash that none has taken; what that doesn't cover stays unmatched. Returns
    ``account_id, deposit_id, withdrawal_id, depositor_id, withdrawer_id, amount,
    held_seconds``. Movements without an account or an amount above 0 match nothing.
    """
    is_out = F.col("direction") == model.CASH_OUT
    day = ["account_id", "day"]
    order = Window.partitionBy(*day).orderBy("timestamp", "is_out", "transaction_id", "amount", "conductor_id")
    rows = movements.where(F.col("account_id").isNotNull() & (F.col("amount") > 0)).select(
        "account_id", F.to_date("timestamp").alias("day"), "timestamp", is_out.alias("is_out"), "transaction_id", "conductor_id", "amount"
    )
    signed = F.when(F.col("is_out"), -F.col("amount")).otherwise(F.col("amount"))
    rows = rows.withColumn("place", F.row_number().over(order))
    running = Window.partitionBy(*day).orderBy("place")
    rows = rows.withColumn("paid_in", _total(F.sum(F.when(~F.col("is_out"), F.col("amount"))).over(running))).withColumn("balance", _total(F.sum(signed).over(running)))
    earlier = running.rowsBetween(Window.unboundedPreceding, -1)
    rows = work.keep(rows.withColumn("lowest_before", F.min("balance").over(earlier)), "running")

    # The same sums over the days before, which start each day's own.
    days = rows.groupBy(*day).agg(F.max("paid_in").alias("paid_in"), F.max_by("balance", "place").alias("balance"), F.min("balance").alias("lowest"))
    past = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, "paid_in", "lowest", _total(F.sum("paid_in").over(past)).alias("paid_before"), _total(F.sum("balance").over(past)).alias("balance_before"))
    reached = F.min(F.col("balance_before") + F.col("lowest")).over(past)
    days = work.keep(days.select(*day, "paid_in", "paid_before", "balance_before", F.least(F.lit(0).cast(model.TOTAL), reached).alias("lowest_before")), "days")

    starts = days.select(*day, "paid_before", "balance_before", F.col("lowest_before").alias("start_lowest"))
    rows = rows.join(starts, day).withColumn("seconds", _seconds("timestamp"))
    balance = F.col("balance_before") + F.col("balance")
    before = F.least("start_lowest", F.col("balance_before") + F.col("lowest_before"))
    after = F.least(before, balance)
    movement = F.struct("transaction_id", "conductor_id", "seconds")
    deposits = rows.where(~F.col("is_out")).select(
        *day, F.col("paid_before").alias("start"), (F.col("paid_before") + F.col("paid_in")).alias("end"), movement.alias("deposit"), F.lit(None).alias("withdrawal")
    )
    # Taken so far: all paid in, less the balance, less what was never covered.
    taken = F.col("paid_before") + F.col("paid_in") - balance + after
    withdrawals = rows.where("is_out").select(
        "account_id", (taken - F.col("amount") - after + before).alias("start"), taken.alias("end"), movement.alias("withdrawal")
    ).where(F.col("end") > F.col("start"))

    # A withdrawal goes to each day whose deposits it takes from.
    calendar = days.where("paid_in > 0").groupBy("account_id").agg(
        F.collect_list(F.struct("day", F.col("paid_before").alias("start"), (F.col("paid_before") + F.col("paid_in")).alias("end"))).alias("days")
    )
    met = F.filter("days", lambda d: (d["start"] < F.col("end")) & (F.col("start") < d["end"]))
    pieces = withdrawals.join(calendar, "account_id").select("account_id", F.explode(met).alias("d"), "start", "end", "withdrawal")
    pieces = pieces.select("account_id", "d.day", F.greatest("start", "d.start").alias("start"), F.least("end", "d.end").alias("end"), F.lit(None).alias("deposit"), "withdrawal")

    # Between two neighbouring ends lies one deposit and one withdrawal: those that end next.
    down = Window.partitionBy(*day).orderBy(F.desc("end"))
    ends = deposits.unionByName(pieces).select(
        "account_id",
        F.last("deposit", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("deposit"),
        F.last("withdrawal", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("withdrawal"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.min("start").over(Window.partitionBy(*day)))).cast(model.TOTAL).alias("amount"),
    )
    return ends.where("amount > 0 AND deposit IS NOT NULL AND withdrawal IS NOT NULL").select(
        "account_id",
        F.col("deposit.transaction_id").alias("deposit_id"),
        F.col("withdrawal.transaction_id").alias("withdrawal_id"),
        F.col("deposit.conductor_id").alias("depositor_id"),
        F.col("withdrawal.conductor_id").alias("withdrawer_id"),
        "amount",
        (F.col("withdrawal.seconds") - F.col("deposit.seconds")).cast("long").alias("held_seconds"),
    )

"""Structuring rules on daily cash deposits.

All rules start from cash deposits summed per account and **calendar** day (no
weekend roll, unlike the reports). Totals are aggregated before any window, so
a window partition holds one row per account-day with deposits: its size is
bounded by the calendar, not by how busy the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.functions import calendar_date
from tillwatch.model import StructuringRules


def cash_deposits(tx: DataFrame, *more: str) -> DataFrame:
    """Cash deposits with a parsed time and amount, dated by calendar day, and the columns named in ``more``."""
    deposits = tx.filter(
        F.col("is_cash")
        & (F.col("transaction_type") == model.DEPOSIT)
        & F.col("timestamp").isNotNull()
        & F.col("amount").isNotNull()
    )
    return deposits.select("transaction_id", "account_id", calendar_date("timestamp").alias("date"), "amount", *more)


def daily_account_deposits(deposits: DataFrame) -> DataFrame:
    """Deposits summed per account (null is one group) and calendar date."""
    return deposits.groupBy("account_id", "date").agg(F.sum("amount").alias("daily_amount"))


def structuring_alerts(daily: DataFrame, rules: StructuringRules = StructuringRules()) -> DataFrame:
    """Accounts with near-threshold deposit days on at least ``min_days`` days, any distance apart."""
    near = daily.filter(
        F.col("account_id").isNotNull()
        & (F.col("daily_amount") > F.lit(rules.near_low))
        & (F.col("daily_amount") <= F.lit(rules.near_high))
    )
    per_account = near.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("suspicious_days_count"),
        F.sum("daily_amount").cast(model.TOTAL).alias("total_structured_amount"),
        F.array_sort(F.collect_list("date")).alias("suspicious_dates"),
    )
    return per_account.filter(F.col("suspicious_days_count") >= rules.min_days)


def structuring_report(alerts: DataFrame, owners: DataFrame, directory: DataFrame) -> DataFrame:
    """Each alerted account once per owner row and matching profile row."""
    owned = alerts.join(owners.select("account_id", F.col("customer_id").alias("suspect_id")), "account_id")
    profiles = directory.select(
        F.col("customer_id").alias("suspect_id"), "first_name", "last_name", "tin", "address", "city", "state"
    )
    return owned.join(profiles, "suspect_id").select(
        "account_id",
        "total_structured_amount",
        F.col("suspicious_days_count").cast("long").alias("suspicious_days_count"),
        "suspect_id",
        "first_name",
        "last_name",
        "tin",
        "address",
        "city",
        "state",
    )


def structuring_suspects(alerts: DataFrame, owners: DataFrame) -> DataFrame:
    """Distinct owners of alerted accounts, with how many and the amount involved.

    Ownership pairs are de-duplicated first, so each account counts once per
    owner however often the ownership row repeats.
    """
    pairs = owners.select("account_id", "customer_id").distinct()
    owned = alerts.select("account_id", "total_structured_amount").join(pairs, "account_id")
    return owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alerted_accounts"),
        F.sum("total_structured_amount").cast(model.TOTAL).alias("total_structured_amount"),
    )


def _trailing(days: int) -> Window:
    return Window.partitionBy("account_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)


def rolling_deposits(daily: DataFrame, short_days: int = 3, long_days: int = 7) -> DataFrame:
    """Trailing sums of each account's daily deposits over 3 and 7 calendar days."""
    known = daily.filter(F.col("account_id").isNotNull())
    return known.select(
        "account_id",
        "date",
        "daily_amount",
        F.sum("daily_amount").over(_trailing(short_days)).cast(model.TOTAL).alias(f"sum_{short_days}d"),
        F.sum("daily_amount").over(_trailing(long_days)).cast(model.TOTAL).alias(f"sum_{long_days}d"),
    )


def repeated_amount_alerts(deposits: DataFrame, rules: StructuringRules = StructuringRules()) -> DataFrame:
    """Accounts depositing the same sub-limit amount repeatedly (9,000 twice counts)."""
    band = deposits.filter(
        F.col("account_id").isNotNull()
        & (F.col("amount") >= F.lit(rules.repeat_low))
        & (F.col("amount") < F.lit(rules.repeat_high))
    )
    repeats = band.groupBy("account_id", "amount").agg(
        F.count(F.lit(1)).alias("deposit_count"),
        F.sum("amount").alias("total_amount"),
        F.array_sort(F.collect_set("date")).alias("deposit_dates"),
    )
    return repeats.filter(F.col("deposit_count") >= rules.min_repeats)


def cluster_alerts(daily: DataFrame, rules: StructuringRules = StructuringRules()) -> DataFrame:
    """Trailing windows whose daily deposits, each under the limit, add up to just over it.

    One row per account and window end (a date with deposits), when the window
    holds at least two deposit days, none above ``cluster_low``, summing to
    more than ``cluster_low`` and at most ``cluster_high``.
    """
    w = _trailing(rules.cluster_days)
    windows = daily.filter(F.col("account_id").isNotNull()).select(
        "account_id",
        F.col("date").alias("window_end"),
        F.sum("daily_amount").over(w).cast(model.TOTAL).alias("window_total"),
        F.count(F.lit(1)).over(w).alias("deposit_days"),
        F.max("daily_amount").over(w).alias("largest_day"),
        F.collect_list("date").over(w).alias("window_dates"),
    )
    hits = windows.filter(
        (F.col("deposit_days") >= rules.min_cluster_days)
        & (F.col("largest_day") <= F.lit(rules.cluster_low))
        & (F.col("window_total") > F.lit(rules.cluster_low))
        & (F.col("window_total") <= F.lit(rules.cluster_high))
    )
    return hits.select(
        "account_id", "window_end", "window_total", "deposit_days", F.array_sort("window_dates").alias("window_dates")
    )


def alert_feed(structuring: DataFrame, repeated: DataFrame, clusters: DataFrame, owners: DataFrame) -> DataFrame:
    """All structuring alerts in one table, once per owner row of the account."""
    alerts = (
        structuring.select(
            "account_id",
            F.lit("structuring").alias("alert_type"),
            F.col("suspicious_dates").alias("triggered_dates"),
            F.col("total_structured_amount").alias("total_velocity"),
        )
        .unionByName(
            repeated.select(
                "account_id",
                F.lit("repeated_amount").alias("alert_type"),
                F.col("deposit_dates").alias("triggered_dates"),
                F.col("total_amount").alias("total_velocity"),
            )
        )
        .unionByName(
            clusters.select(
                "account_id",
                F.lit("cluster").alias("alert_type"),
                F.col("window_dates").alias("triggered_dates"),
                F.col("window_total").alias("total_velocity"),
            )
        )
    )
    return alerts.join(owners.select("account_id", "customer_id"), "account_id").select(
        "customer_id", "account_id", "alert_type", F.array_sort("triggered_dates").alias("triggered_dates"), "total_velocity"
    )


def deposit_counts(deposits: DataFrame) -> DataFrame:
    """Deposits counted per account, calendar date and exact amount (``deposits``)."""
    return deposits.groupBy("account_id", "date", "amount").agg(F.count(F.lit(1)).alias("deposits"))


def daily_from_counts(counts: DataFrame) -> DataFrame:
    """Daily deposit sums from ``deposit_counts``."""
    total = F.sum(F.col("amount") * F.col("deposits")).cast(model.TOTAL)
    return counts.groupBy("account_id", "date").agg(total.alias("daily_amount"))


def repeated_from_counts(counts: DataFrame, rules: StructuringRules = StructuringRules()) -> DataFrame:
    """``repeated_amount_alerts`` from ``deposit_counts``.

    The amount band is applied inside the aggregates rather than as a filter,
    so the counts keep one plan shared with the daily sums and the feed reads
    its deposits once.
    """
    band = (
        F.col("account_id").isNotNull()
        & (F.col("amount") >= F.lit(rules.repeat_low))
        & (F.col("amount") < F.lit(rules.repeat_high))
    )
    repeats = counts.groupBy("account_id", "amount").agg(
        F.sum(F.when(band, F.col("deposits"))).alias("deposit_count"),
        F.sum(F.when(band, F.col("amount") * F.col("deposits"))).cast(model.TOTAL).alias("total_amount"),
        F.array_sort(F.collect_set(F.when(band, F.col("date")))).alias("deposit_dates"),
    )
    return repeats.filter(F.col("deposit_count") >= rules.min_repeats)


def alert_feed_from_deposits(
    deposits: DataFrame, owners: DataFrame, rules: StructuringRules = StructuringRules()
) -> DataFrame:
    """The alert feed of all three rules from one read of the deposits.

    All rules start from the same per-amount counts, and structuring and
    clusters from the same daily sums, so adaptive execution reuses those
    shuffles instead of scanning and aggregating the deposits three times.
    """
    counts = deposit_counts(deposits)
    daily = daily_from_counts(counts)
    return alert_feed(
        structuring_alerts(daily, rules), repeated_from_counts(counts, rules), cluster_alerts(daily, rules), owners
    )


"""Jobs that check reports: re-sent rows, closing times, statistics of periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cash, changed_totals, period_stats, reports
from tillwatch.plans import context
from tillwatch.sources.workspace import Workspace


def resent_row_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that exist or carry too high an amount only because the feed repeats rows."""
    f = context.feeds(spark, data_dir)
    triggers = cash.report_triggers(context.daily_totals(f))
    return changed_totals.resent_row_effects(triggers, changed_totals.surplus_movements(f.raw_transactions), f.account_owners)


def closing_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that would appear, vanish or change if cash taken after closing time counted for the next day."""
    f = context.feeds(spark, data_dir)
    late = changed_totals.late_movements(cash.cash_movements(f.transactions, "location_id", "timestamp"), f.closing_times)
    return changed_totals.closing_time_effects(context.daily_totals(f), late, f.account_owners)


def period_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics of every period of whole months, from one stored summary per business date."""
    f = context.feeds(spark, data_dir)
    parties = reports.drop_exempt(reports.party_keys(context.written_evidence(f)), f.exemptions)
    return period_stats.period_stats(Workspace(spark, "period_report_stats").keep(period_stats.daily_summaries(parties), "daily"))

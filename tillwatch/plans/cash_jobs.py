"""Jobs over cash movements and their daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.operators import cash, couriers
from tillwatch.plans import context
from tillwatch.sources.feeds import Feeds
from tillwatch.sources.ingest import DAILY_TOTALS, read_written, write_table
from tillwatch.sources.storage import SMALL_TASKS, defaults, run_folder
from tillwatch.sources.workspace import Workspace


def cash_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash transactions of the typed feed."""
    return cash.cash_only(context.feeds(spark, data_dir).transactions)


def with_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its parsed time and business date."""
    tx = context.feeds(spark, data_dir).transactions
    return cash.with_business_date(tx).select("transaction_id", "timestamp", "date")


def with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits and withdrawals with their direction."""
    tx = context.feeds(spark, data_dir).raw_transactions
    return cash.with_direction(tx).select("transaction_id", "transaction_type", "direction")


def attribute_to_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash movements once per owner of the account, with the full amount."""
    return context.attributed(context.feeds(spark, data_dir))


def publish_daily_totals(f: Feeds, folder: str) -> str:
    """Writes the daily totals under ``folder``, partitioned by basis and direction; returns the table's path."""
    path = f"{folder}/daily_totals"
    with defaults(f.spark, SMALL_TASKS):
        write_table(context.daily_totals(f), path, ["basis", "direction"])
    return path


def daily_cash_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The aggregation job: all four daily totals from one read of the feed.

    Written as one table partitioned by basis and direction, whose four
    partitions are the four daily tables, under ``folder`` (a new folder of
    the shared checkpoint folder when not given).
    """
    path = publish_daily_totals(context.feeds(spark, data_dir), folder or run_folder(spark, "daily_cash_totals"))
    return read_written(spark, path, DAILY_TOTALS).select("basis", "party_id", "date", "direction", "total_amount")


def _one_total(spark: SparkSession, data_dir: str, basis: str, direction: str) -> DataFrame:
    attributed = context.attributed(context.feeds(spark, data_dir)).filter(F.col("direction") == direction)
    party = "beneficiary_id" if basis == model.BENEFICIARY else "conductor_id"
    return attributed.groupBy(F.col(party).alias("party_id"), "date").agg(F.sum("amount").alias("total_amount"))


def beneficiary_cash_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash deposited per owner and business day."""
    return _one_total(spark, data_dir, model.BENEFICIARY, model.CASH_IN)


def beneficiary_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash withdrawn per owner and business day."""
    return _one_total(spark, data_dir, model.BENEFICIARY, model.CASH_OUT)


def conductor_cash_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash deposited per conductor and business day, after the owner fan-out."""
    return _one_total(spark, data_dir, model.CONDUCTOR, model.CASH_IN)


def conductor_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash withdrawn per conductor and business day, after the owner fan-out."""
    return _one_total(spark, data_dir, model.CONDUCTOR, model.CASH_OUT)


def report_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-days over the reporting limit, with stable report ids."""
    return cash.report_triggers(context.daily_totals(context.feeds(spark, data_dir)))


def unowned_cash_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash movements no report can cover because their account has no owner."""
    f = context.feeds(spark, data_dir)
    return cash.unowned_movements(context.movements(f), f.account_owners)


def conductor_fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductor reports that exist only because of the per-owner fan-out."""
    f = context.feeds(spark, data_dir)
    once = cash.conductor_once_totals(context.movements(f), f.account_owners)
    return cash.conductor_fanout_inflation(context.daily_totals(f), once)


def location_cash_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash in and out per branch and business day, with the busiest conductor's share."""
    f = context.feeds(spark, data_dir)
    return couriers.location_cash_activity(cash.cash_movements(f.transactions, "location_id"), f.locations)


def third_party_conductors(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who move cash through accounts they don't own, with how many they serve."""
    f = context.feeds(spark, data_dir)
    return couriers.third_party_conductors(context.movements(f), f.account_owners, Workspace(spark, "third_party_conductors"))


def linked_party_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which people linked by shared accounts pass the reporting limit only together."""
    f = context.feeds(spark, data_dir)
    return couriers.linked_party_cash(context.movements(f), f.account_owners, Workspace(spark, "linked_party_cash"))

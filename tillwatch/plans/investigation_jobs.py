"""Jobs that follow people and their cash: identities, joint owners, couriers, patterns of deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cash, courier_rank as ranking, deposit_patterns, joint_owners, persons, reports, structuring, turnover
from tillwatch.plans import context
from tillwatch.sources.workspace import Workspace


def same_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id with the person it belongs to, by what identity checks read."""
    return persons.same_person_profiles(context.feeds(spark, data_dir).identity_checks, Workspace(spark, "same_person_profiles"))


def merged_identity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which people registered under several ids pass the reporting limit only with all of them."""
    f = context.feeds(spark, data_dir)
    work = Workspace(spark, "merged_identity_reports")
    return persons.merged_identity_reports(context.movements(f), f.account_owners, persons.same_person_profiles(f.identity_checks, work), work)


def indirect_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """People up to three shared accounts away from the subject of a report."""
    f = context.feeds(spark, data_dir)
    evidence = context.written_evidence(f)
    triggers = cash.report_triggers(reports.triggers(evidence).withColumnRenamed("report_amount", "total_amount"))
    return joint_owners.indirect_beneficiaries(triggers, reports.party_keys(evidence), f.account_owners, Workspace(spark, "indirect_beneficiaries"))


def cash_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which withdrawals took out which deposits, how much and how soon."""
    f = context.feeds(spark, data_dir)
    return turnover.cash_turnover(cash.cash_movements(f.transactions, "timestamp"), Workspace(spark, "cash_turnover"))


def deposit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large sums that one person paid in by smaller deposits in quick succession."""
    f = context.feeds(spark, data_dir)
    return deposit_patterns.deposit_bursts(structuring.cash_deposits(f.transactions, "timestamp", "conductor_id", "location_id"))


def deposit_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose daily deposits rose to a lasting higher level."""
    deposits = structuring.cash_deposits(context.feeds(spark, data_dir).transactions)
    return deposit_patterns.deposit_shifts(structuring.daily_account_deposits(deposits))


def courier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers and the accounts they serve, by their weight in the network of cash moved for others."""
    f = context.feeds(spark, data_dir)
    return ranking.courier_rank(ranking.third_party_links(context.movements(f), f.account_owners), Workspace(spark, "courier_rank"))

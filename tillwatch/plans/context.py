"""Shared derivations of the jobs: typed feeds, movements, the directory, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.model import ReportRules
from tillwatch.operators import cash, reports
from tillwatch.sources.feeds import Feeds, entity_directory
from tillwatch.sources.ingest import read_written, write_table
from tillwatch.sources.storage import SMALL_TASKS, defaults, run_folder


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


def movements(f: Feeds) -> DataFrame:
    return cash.cash_movements(f.transactions)


def directory(f: Feeds) -> DataFrame:
    return entity_directory(f.customers, f.non_customers)


def attributed(f: Feeds) -> DataFrame:
    return cash.attribute_to_owners(movements(f), f.account_owners)


def daily_totals(f: Feeds) -> DataFrame:
    return cash.daily_cash_totals(attributed(f))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder and read back, for plans that read it more than once."""
    path = run_folder(df.sparkSession, job)
    with defaults(df.sparkSession, SMALL_TASKS):
        write_table(df, path)
    return read_written(df.sparkSession, path, df.schema)


def written_statuses(statuses: DataFrame) -> DataFrame:
    """The statuses that review work gives to reports, a small table beside the reports."""
    return written(statuses, "statuses")


def written_evidence(f: Feeds, rules: ReportRules = ReportRules(), cited: bool = True) -> DataFrame:
    """The cash movements with owners and conductors in long form, from one scan of the feed.

    Unless ``cited``, transaction ids are null and not even read.
    """
    evidence = reports.evidence_rows(movements(f), f.account_owners, f.exemptions, rules)
    if not cited:
        evidence = evidence.withColumn("transaction_id", F.lit(None).cast("string"))
    return written(evidence, "evidence")


def triggered_groups(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """The triggered counterparty groups, with the triggers written once, as finding their evidence reads them twice."""
    triggers = written(reports.triggers(evidence, rules), "triggers")
    return reports.grouped_evidence(reports.evidence_behind(triggers, evidence))


def written_groups(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """The triggered counterparty groups, which give both the primary and the secondary rows."""
    return written(triggered_groups(evidence, rules), "report_groups")


def parties(f: Feeds, rules: ReportRules = ReportRules()) -> DataFrame:
    """Report parties from one scan of the feed, with ids gathered for triggers only."""
    return reports.parties_from_groups(written_groups(written_evidence(f, rules), rules))


def flat_reports(f: Feeds, rules: ReportRules = ReportRules(), cited: bool = True) -> DataFrame:
    """The flat report table; unless ``cited``, its lists of transaction ids are empty.

    Ids are most of what a report holds, so jobs that show none leave them out
    from the start: they are then neither moved nor gathered.
    """
    groups = triggered_groups(written_evidence(f, rules, cited), rules)
    if not cited:
        groups = groups.withColumn("ids", F.array().cast("array<string>"))
    return reports.finish_reports(reports.keyed_parties(written(groups, "report_groups")), f.exemptions, directory(f), rules)

"""Jobs of the currency transaction report and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import model
from tillwatch.model import ReportRules
from tillwatch.operators import forms, reports
from tillwatch.plans import context
from tillwatch.sources.feeds import Feeds
from tillwatch.sources.ingest import read_written, write_json_object, write_table
from tillwatch.sources.storage import SMALL_TASKS, defaults, run_folder


def publish_reports(f: Feeds, folder: str, rules: ReportRules = ReportRules()) -> tuple[str, str]:
    """Writes the flat report table and its statistics under ``folder``; returns both paths.

    The transaction feed is read once: the evidence is written first, then its groups
    behind the triggers, from which both the reports and the statistics are derived.
    That also cuts the lineage a lost executor would otherwise recompute. Report ids derive from
    the trigger key, so a rerun after a stop gives the same rows.
    """
    reports_path, stats_path = f"{folder}/reports", f"{folder}/stats"
    groups = context.written_groups(context.written_evidence(f, rules), rules)
    with defaults(f.spark, SMALL_TASKS):
        write_table(reports.finish_reports(reports.keyed_parties(groups), f.exemptions, context.directory(f), rules), reports_path)
        write_json_object(reports.report_stats(reports.named_parties(groups), f.exemptions, context.directory(f), rules), stats_path)
    return reports_path, stats_path


def run_cash_reports(
    spark: SparkSession, data_dir: str, rules: ReportRules = ReportRules(), folder: str | None = None
) -> tuple[str, str]:
    """The report job over the feeds in ``data_dir``, written under ``folder``, by default a new one."""
    return publish_reports(context.feeds(spark, data_dir), folder or run_folder(spark, "cash_reports"), rules)


def reports_table(spark: SparkSession, data_dir: str, rules: ReportRules = ReportRules()) -> DataFrame:
    """Runs the report job and returns its written table."""
    path, _ = run_cash_reports(spark, data_dir, rules)
    return read_written(spark, path, model.REPORTS)


def written_reports(spark: SparkSession, data_dir: str, rules: ReportRules = ReportRules(), cited: bool = True) -> DataFrame:
    """The flat reports (see ``context.flat_reports``) written once to a new folder, without the statistics.

    Jobs that read the reports more than once start from this table, so the
    transaction feed is scanned once however often the reports are read.
    """
    f = context.feeds(spark, data_dir)
    return context.written(context.flat_reports(f, rules, cited), "reports")


def cash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat report table as written by the report job."""
    return reports_table(spark, data_dir, ReportRules())


def cash_reports_conductor_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where a conductor's movement counts once, not once per owner."""
    return reports_table(spark, data_dir, ReportRules(conductor_once=True))


def cash_reports_exempt_before_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where exempt persons never open a report."""
    return reports_table(spark, data_dir, ReportRules(exempt_before_trigger=True))


def cash_reports_honour_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where an exemption applies only until it expires."""
    return reports_table(spark, data_dir, ReportRules(honour_expiry=True))


def forms_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where any incomplete party flags its whole report, blanks counting as missing."""
    return reports_table(spark, data_dir, ReportRules(strict_validation=True))


def report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job's statistics, written as one JSON object and read back."""
    f = context.feeds(spark, data_dir)
    path = f"{run_folder(spark, 'report_stats')}/stats"
    write_json_object(reports.report_stats(reports.party_keys(context.written_evidence(f)), f.exemptions, context.directory(f)), path)
    return read_written(spark, path, model.REPORT_STATS, "json")


def report_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics with approximate distinct counts (about 1% standard error)."""
    f = context.feeds(spark, data_dir)
    return reports.report_stats(reports.party_keys(context.written_evidence(f)), f.exemptions, context.directory(f), approximate=True)


def report_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every party of every report, before exemptions and identity."""
    return context.parties(context.feeds(spark, data_dir))


def trigger_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions behind each trigger, in long form."""
    f = context.feeds(spark, data_dir)
    return reports.trigger_evidence(context.written_evidence(f))


def entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and non-customers stacked into one directory."""
    return context.directory(context.feeds(spark, data_dir))


def exempt_party_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party rows the exempt-person list removes, with the exemption applied."""
    f = context.feeds(spark, data_dir)
    return reports.exempt_party_rows(context.parties(f), f.exemptions)


def expired_exemptions_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party rows removed by exemptions that had already expired."""
    f = context.feeds(spark, data_dir)
    return reports.expired_exemptions_applied(context.parties(f), f.exemptions)


def unidentified_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party rows dropped because no profile identifies them."""
    f = context.feeds(spark, data_dir)
    return reports.unidentified_parties(context.parties(f), f.exemptions, context.directory(f))


def forms_without_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports left with no primary party."""
    return reports.forms_without_primary(context.flat_reports(context.feeds(spark, data_dir), cited=False))


def forms_hiding_missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms shown as complete whose other parties still lack data."""
    return forms.forms_hiding_missing_data(context.flat_reports(context.feeds(spark, data_dir), cited=False))


def sort_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat report table ordered by party, then role."""
    return reports.sort_reports(context.flat_reports(context.feeds(spark, data_dir)))

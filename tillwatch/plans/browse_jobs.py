"""Jobs behind the reviewers' lookups, listings and the compliance overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.operators import browse, instruments, reports, structuring
from tillwatch.plans import context
from tillwatch.sources.feeds import Feeds, typed_columns


def _citations(f: Feeds) -> DataFrame:
    return browse.reported_citations(reports.cited_transactions(context.written_evidence(f)), f.exemptions, context.directory(f))


def transactions_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions cited as evidence on any report, cash or not."""
    f = context.feeds(spark, data_dir)
    return browse.transactions_by_ids(f.transactions, _citations(f))


def hydrate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report party's evidence ids expanded into transaction details."""
    f = context.feeds(spark, data_dir)
    return browse.hydrate_evidence(_citations(f), f.transactions)


def accounts_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of every person named on a report."""
    f = context.feeds(spark, data_dir)
    named = context.flat_reports(f, cited=False).select("customer_id")
    return browse.accounts_by_customers(f.account_owners, f.accounts, named)


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 customer profiles in key order."""
    return browse.preview(context.feeds(spark, data_dir).customers, 100)


def paginate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (of 50 rows) of the typed transaction feed in id order.

    Rows are ordered by their raw text (id first, then the other columns) and
    shown with their typed values.
    """
    raw = context.feeds(spark, data_dir).table("transactions")
    both = raw.select(*[F.col(c).alias(f"raw_{c}") for c in raw.columns], *typed_columns())
    shown = [field.name for field in model.TRANSACTIONS.fields]
    return browse.paginate(both, [f"raw_{c}" for c in raw.columns], page=3, size=50, keep=shown)


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every input dataset."""
    f = context.feeds(spark, data_dir)
    names = list(model.INGESTED_FEEDS) + ["report_edits", "report_decisions", "review_actions"]
    return browse.row_counts({name: f.table(name) for name in names})


def blank_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles for display, missing text as empty strings."""
    return browse.blank_nulls(context.feeds(spark, data_dir).customers)


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return browse.resent_transactions(context.feeds(spark, data_dir).raw_transactions)


def customer_compliance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: accounts, reports, alerted accounts and instruments bought."""
    f = context.feeds(spark, data_dir)
    tx = f.transactions
    alerts = structuring.structuring_alerts(structuring.daily_account_deposits(structuring.cash_deposits(tx)))
    log = instruments.instrument_log(instruments.instrument_purchases(tx), context.directory(f))
    return browse.customer_compliance_profile(f.customers, f.account_owners, context.flat_reports(f), alerts, log)

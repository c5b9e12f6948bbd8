"""Lookups and listings for reviewers: evidence, accounts, previews, pages and counts.

Each works on whole tables: a lookup by a list of ids is a semi-join against a
DataFrame of ids, never a filter on a list gathered to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reported_citations(cited: DataFrame, exemptions: DataFrame, directory: DataFrame) -> DataFrame:
    """Citations (``reports.cited_transactions``) of the parties that reports name.

    Exempt and unidentified parties drop out as they do from the reports, and a
    party with several profile rows is listed as often.
    """
    kept = cited.join(exemptions.select("customer_id"), "customer_id", "left_anti")
    return kept.join(directory.select("customer_id"), "customer_id")


def transactions_by_ids(tx: DataFrame, ids: DataFrame) -> DataFrame:
    """Transactions whose id is listed; repeated and unknown ids add no rows."""
    return tx.join(ids.select("transaction_id"), "transaction_id", "left_semi")


def hydrate_evidence(cited: DataFrame, tx: DataFrame) -> DataFrame:
    """Each party's citations with transaction details, each id once per party row."""
    details = tx.select("transaction_id", "timestamp", "transaction_type", "account_id", "location_id", "amount")
    return cited.join(details, "transaction_id").select(
        "report_id",
        "customer_id",
        "ctr_role",
        "transaction_id",
        "timestamp",
        "transaction_type",
        "account_id",
        "location_id",
        "amount",
    )


def accounts_by_customers(owners: DataFrame, accounts: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Ownership rows of the given customers with the account type (null if the account is missing)."""
    owned = owners.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    return owned.join(accounts, "account_id", "left").select(
        "account_id", "customer_id", "ownership_type", "account_type"
    )


def _total_order(df: DataFrame, columns: list[str]) -> list:
    return [F.asc_nulls_first(c) for c in columns]


def preview(df: DataFrame, limit: int = 100) -> DataFrame:
    """The first rows in key order (all columns, ascending, nulls first)."""
    return df.orderBy(*_total_order(df, df.columns)).limit(limit)


def paginate(df: DataFrame, order_by: list[str], page: int, size: int = 50, keep: list[str] | None = None) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows in the given total order.

    Adds ``position`` (1-based place in the whole order) and ``total_pages``.
    The page is a top-k with offset, so no task sorts the whole table; the row
    count comes from a scalar subquery.
    """
    start = (page - 1) * size
    rows = df.orderBy(*_total_order(df, order_by)).offset(start).limit(size)
    total_pages = F.ceil(df.select(F.count(F.lit(1))).scalar() / F.lit(size)).cast("long")
    numbered = rows.withColumn(
        "position", (F.row_number().over(Window.orderBy(*_total_order(rows, order_by))) + F.lit(start)).cast("long")
    )
    out = keep if keep is not None else df.columns
    return numbered.select("position", total_pages.alias("total_pages"), *out)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per dataset, repeats included: ``dataset, row_count``."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count") for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def blank_nulls(df: DataFrame) -> DataFrame:
    """Missing text shown as empty strings; other column types untouched."""
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c) for c in df.columns])


def resent_transactions(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: ``copies`` rows, ``versions`` distinct rows.

    Rows compare on all columns exactly as delivered, nulls equal to each other.
    Few ids repeat, so ids alone are counted first, and whole rows are held and
    compared for repeated ids only.
    """
    repeated = raw.groupBy(F.col("transaction_id").alias("repeated_id")).count().filter("count >= 2")
    resent = raw.join(repeated, F.col("transaction_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    versions = resent.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id


def customer_compliance_profile(
    customers: DataFrame,
    owners: DataFrame,
    reports: DataFrame,
    alerts: DataFrame,
    instrument_log: DataFrame,
) -> DataFrame:
    """Per customer: accounts owned, reports naming them, alerted accounts and instruments bought."""
    people = customers.select("customer_id").distinct()
    pairs = owners.select("customer_id", "account_id").distinct()
    owned = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts_owned"))
    named = (
        reports.select("customer_id", "report_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("reports_named"))
    )
    alerted = (
        pairs.join(alerts.select("account_id"), "account_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("structuring_alerts"))
    )
    bought = instrument_log.groupBy(F.col("purchaser_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("instruments_bought")
    )
    profile = people
    for part in (owned, named, alerted, bought):
        profile = profile.join(part, "customer_id", "left")
    counts = ["accounts_owned", "reports_named", "structuring_alerts", "instruments_bought"]
    return profile.select("customer_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])

"""Schemas, value sets and run settings shared by every job.

Money is decimal throughout: feeds carry amounts as text with two places, and a
binary double would let 4923.85 + 4620.21 + 455.94 exceed 10,000.00.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# Raw transaction feed: everything arrives as text except the cash flag.
RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("conductor_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_cash", T.BooleanType()),
        T.StructField("currency", T.StringType()),
    ]
)

# Canonical transactions: branch wall-clock time without zone, exact money.
TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("conductor_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("amount", AMOUNT),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_cash", T.BooleanType()),
        T.StructField("currency", T.StringType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("tin", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("dob", T.DateType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("account_type", T.StringType()),
    ]
)

ACCOUNT_OWNERS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ownership_type", T.StringType()),
    ]
)

EXEMPTIONS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("phase_type", T.StringType()),
        T.StructField("expiration_date", T.DateType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

REPORT_EDITS = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("tin", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

REPORT_DECISIONS = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("report_amount", TOTAL),
        T.StructField("seq", T.LongType()),
    ]
)

REVIEW_ACTIONS = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("report_amount", TOTAL),
        T.StructField("seq", T.LongType()),
    ]
)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in pairs])


# Published outputs.
REPORTS = _fields(
    ("report_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("ctr_role", T.StringType()),
    ("date", T.DateType()),
    ("direction", T.StringType()),
    ("report_amount", TOTAL),
    ("entity_amount", TOTAL),
    ("transaction_ids", T.ArrayType(T.StringType())),
    ("entity_type", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("tin", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("dob", T.DateType()),
    ("status", T.StringType()),
)
REPORT_STATS = _fields(
    ("total_processed", T.LongType()),
    ("total_forms", T.LongType()),
    ("total_with_ctrs", T.LongType()),
    ("total_without_ctrs", T.LongType()),
    ("cash_in_ctrs", T.LongType()),
    ("cash_out_ctrs", T.LongType()),
)
STRUCTURING = _fields(
    ("account_id", T.StringType()),
    ("total_structured_amount", TOTAL),
    ("suspicious_days_count", T.LongType()),
    ("suspect_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("tin", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
)
INSTRUMENT_LOG = _fields(
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("amount", AMOUNT),
    ("location_id", T.StringType()),
    ("purchaser_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("tin", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
)

IDENTITY_CHECKS = _fields(
    ("check_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("dob", T.DateType()),
    ("tin", T.StringType()),
    ("address", T.StringType()),
    ("zip", T.StringType()),
)

FILINGS = _fields(("filing_id", T.LongType()), ("report_id", T.StringType()), ("xml", T.StringType()))

CLOSING_TIMES = _fields(("location_id", T.StringType()), ("valid_from", T.DateType()), ("closes", T.StringType()))

# Declared layout of each feed as it arrives.
RAW_SCHEMAS = {
    "transactions": RAW_TRANSACTIONS,
    "customers": PROFILES,
    "non_customers": PROFILES,
    "accounts": ACCOUNTS,
    "account_owners": ACCOUNT_OWNERS,
    "exemptions": EXEMPTIONS,
    "locations": LOCATIONS,
    "report_edits": REPORT_EDITS,
    "report_decisions": REPORT_DECISIONS,
    "review_actions": REVIEW_ACTIONS,
    "identity_checks": IDENTITY_CHECKS,
    "filings": FILINGS,
    "closing_times": CLOSING_TIMES,
}

# The seven feeds the ingestion job loads, in load order.
INGESTED_FEEDS = (
    "transactions",
    "customers",
    "non_customers",
    "accounts",
    "account_owners",
    "exemptions",
    "locations",
)

# Value sets.
DEPOSIT = "DEPOSIT"
WITHDRAWAL = "WITHDRAWAL"
INSTRUMENT_PURCHASE = "MONETARY_INSTRUMENT_PURCHASE"
CASH_IN = "Cash-In"
CASH_OUT = "Cash-Out"
BENEFICIARY = "Beneficiary"
CONDUCTOR = "Conductor"
PRIMARY_BENEFICIARY = "Primary Beneficiary"
PRIMARY_CONDUCTOR = "Primary Conductor"
SECONDARY_BENEFICIARY = "Secondary Beneficiary"
SECONDARY_CONDUCTOR = "Secondary Conductor"
ACTION_REQUIRED = "ACTION_REQUIRED"
PENDING_REVIEW = "PENDING_REVIEW"
APPROVED = "APPROVED"
INDIVIDUAL = "Individual"

# Column order of the flat report table.
REPORT_COLUMNS = (
    "report_id",
    "customer_id",
    "ctr_role",
    "date",
    "direction",
    "report_amount",
    "entity_amount",
    "transaction_ids",
    "entity_type",
    "first_name",
    "last_name",
    "tin",
    "address",
    "city",
    "state",
    "zip",
    "dob",
    "status",
)

PARTY_COLUMNS = (
    "report_id",
    "customer_id",
    "ctr_role",
    "date",
    "direction",
    "report_amount",
    "entity_amount",
    "transaction_ids",
)

IDENTITY_COLUMNS = (
    "entity_type",
    "first_name",
    "last_name",
    "tin",
    "address",
    "city",
    "state",
    "zip",
    "dob",
)


@dataclass(frozen=True)
class ReportRules:
    """Limits and rule options of the currency transaction report job.

    The defaults reproduce the established behaviour; each flag opts into the
    stricter reading of the regulation.
    """

    threshold: Decimal = Decimal("10000.00")
    # Count a conductor's movement once, not once per owner of the account.
    conductor_once: bool = False
    # Leave exempt persons out of the totals so they never open a report.
    exempt_before_trigger: bool = False
    # Apply an exemption only up to its expiration date.
    honour_expiry: bool = False
    # Flag the whole report when any party lacks a TIN or address, and treat
    # blank text as missing.
    strict_validation: bool = False


@dataclass(frozen=True)
class StructuringRules:
    """Bounds of the structuring rules on daily cash deposits."""

    near_low: Decimal = Decimal("9000.00")
    near_high: Decimal = Decimal("10000.00")
    min_days: int = 2
    repeat_low: Decimal = Decimal("9000.00")
    repeat_high: Decimal = Decimal("10000.00")
    min_repeats: int = 2
    cluster_days: int = 3
    cluster_low: Decimal = Decimal("10000.00")
    cluster_high: Decimal = Decimal("11000.00")
    min_cluster_days: int = 2


@dataclass(frozen=True)
class InstrumentRules:
    """Inclusive cash bounds of the monetary instrument log."""

    low: Decimal = Decimal("3000.00")
    high: Decimal = Decimal("10000.00")

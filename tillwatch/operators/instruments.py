"""Monetary instrument log: cash purchases of instruments within the logging band.

Each purchase is judged alone (never summed) against inclusive bounds, and the
purchaser is the conductor; account ownership plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.model import InstrumentRules


def _cash_purchases(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("is_cash") & (F.col("transaction_type") == model.INSTRUMENT_PURCHASE))


def instrument_purchases(tx: DataFrame, rules: InstrumentRules = InstrumentRules()) -> DataFrame:
    """Cash instrument purchases with ``low <= amount <= high``; the time may be null."""
    return _cash_purchases(tx).filter(F.col("amount").between(F.lit(rules.low), F.lit(rules.high)))


def instrument_log(purchases: DataFrame, directory: DataFrame) -> DataFrame:
    """Purchases with the purchaser's identity, once per matching profile row."""
    profiles = directory.select(
        F.col("customer_id").alias("purchaser_id"), "first_name", "last_name", "tin", "address", "city", "state"
    )
    bought = purchases.select(
        "transaction_id", "timestamp", "amount", "location_id", F.col("conductor_id").alias("purchaser_id")
    )
    return bought.join(profiles, "purchaser_id").select(
        "transaction_id",
        "timestamp",
        "amount",
        "location_id",
        "purchaser_id",
        "first_name",
        "last_name",
        "tin",
        "address",
        "city",
        "state",
    )


def unreported_large_instruments(tx: DataFrame, rules: InstrumentRules = InstrumentRules()) -> DataFrame:
    """Cash instrument purchases above the band: in neither the reports nor the log."""
    return _cash_purchases(tx).filter(F.col("amount") > F.lit(rules.high)).select(
        "transaction_id", "conductor_id", "account_id", "amount"
    )

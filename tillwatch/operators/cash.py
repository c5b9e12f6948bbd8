"""Cash movements and their daily totals.

A cash movement is a cash deposit or withdrawal whose time and amount parse. It
is attributed to every owner of its account with the full amount (the owners
are its beneficiaries) and to the person who performed it (the conductor).
Daily totals are kept per basis (``Beneficiary`` or ``Conductor``), party,
business date and direction; the two directions are never netted.

All four totals come out of one long-form aggregate: each attributed movement is
expanded into a beneficiary row and a conductor row with ``inline``, so the feed
is scanned and joined to the owners once, and the aggregate combines partial
sums map-side before the shuffle (a busy courier's day costs one partial sum per
task, not one row per deposit).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.functions import business_date, report_id

TOTAL_KEY = ["basis", "party_id", "date", "direction"]


def cash_only(tx: DataFrame) -> DataFrame:
    """Rows flagged as cash; false and null flags go."""
    return tx.filter(F.col("is_cash"))


def with_business_date(tx: DataFrame) -> DataFrame:
    """Adds ``date``, the business date of ``timestamp`` (null stays null)."""
    return tx.withColumn("date", business_date("timestamp"))


def direction_of(transaction_type: str = "transaction_type"):
    t = F.col(transaction_type)
    return F.when(t == model.DEPOSIT, F.lit(model.CASH_IN)).when(t == model.WITHDRAWAL, F.lit(model.CASH_OUT))


def with_direction(tx: DataFrame) -> DataFrame:
    """Deposits become ``Cash-In`` and withdrawals ``Cash-Out``; other types go.

    The match is exact: ``deposit`` and ``DEPOSIT `` are not deposits.
    """
    return tx.filter(F.col("transaction_type").isin(model.DEPOSIT, model.WITHDRAWAL)).withColumn(
        "direction", direction_of()
    )


def cash_movements(tx: DataFrame, *more: str) -> DataFrame:
    """Cash deposits and withdrawals with a parsed time and amount.

    Returns ``transaction_id, account_id, conductor_id, date, direction,
    amount`` with the business date, and the columns named in ``more``.
    Repeated feed rows each count.
    """
    moves = cash_only(tx).filter(
        F.col("transaction_type").isin(model.DEPOSIT, model.WITHDRAWAL)
        & F.col("timestamp").isNotNull()
        & F.col("amount").isNotNull()
    )
    return moves.select(
        "transaction_id",
        "account_id",
        "conductor_id",
        business_date("timestamp").alias("date"),
        direction_of().alias("direction"),
        "amount",
        *more,
    )


def attribute_to_owners(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Repeats each movement once per ownership row of its account.

    Every owner (``beneficiary_id``) carries the full amount; accounts with no
    ownership row drop out. The join is left to the planner: the ownership
    table grows with the bank, so it is broadcast only when its measured size
    is under the broadcast threshold, and skewed accounts are split by
    adaptive execution.
    """
    owned = owners.select("account_id", F.col("customer_id").alias("beneficiary_id"))
    return movements.join(owned, "account_id").select(
        "transaction_id", "account_id", "beneficiary_id", "conductor_id", "date", "direction", "amount"
    )


def owned_movements(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Movements of accounts that have at least one owner, each counted once."""
    return movements.join(owners.select("account_id"), "account_id", "left_semi")


def unowned_movements(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Movements whose account is null or has no ownership row."""
    return movements.join(owners.select("account_id"), "account_id", "left_anti").select(
        "transaction_id", "account_id", "date", "direction", "amount"
    )


def party_rows(attributed: DataFrame) -> DataFrame:
    """Long form: each attributed movement once per basis.

    ``(Beneficiary, owner, conductor)`` and ``(Conductor, conductor, owner)``,
    as ``basis, party_id, counterparty_id`` with the movement's date,
    direction, amount and id.
    """
    def side(basis: str, party: str, counterparty: str):
        return F.struct(
            F.lit(basis).alias("basis"),
            F.col(party).alias("party_id"),
            F.col(counterparty).alias("counterparty_id"),
        )

    return attributed.select(
        F.inline(
            F.array(
                side(model.BENEFICIARY, "beneficiary_id", "conductor_id"),
                side(model.CONDUCTOR, "conductor_id", "beneficiary_id"),
            )
        ),
        "date",
        "direction",
        "amount",
        "transaction_id",
    )


def daily_cash_totals(attributed: DataFrame) -> DataFrame:
    """All four daily totals as ``basis, party_id, date, direction, total_amount``.

    A null conductor forms one group. The conductor total is taken after the
    owner fan-out, so a deposit into a two-owner account counts twice.
    """
    return party_rows(attributed).groupBy(*TOTAL_KEY).agg(F.sum("amount").alias("total_amount"))


def one_total(totals: DataFrame, basis: str, direction: str) -> DataFrame:
    """One of the four daily tables: ``party_id, date, total_amount``."""
    return totals.filter((F.col("basis") == basis) & (F.col("direction") == direction)).select(
        "party_id", "date", "total_amount"
    )


def report_triggers(totals: DataFrame, threshold: Decimal = Decimal("10000.00")) -> DataFrame:
    """Totals strictly above the threshold with a non-null party, given a report id."""
    hits = totals.filter(F.col("party_id").isNotNull() & (F.col("total_amount") > F.lit(threshold)))
    return hits.select(
        report_id(F.col("basis"), F.col("direction"), F.col("date"), F.col("party_id")).alias("report_id"),
        "basis",
        "party_id",
        "date",
        "direction",
        F.col("total_amount").alias("report_amount"),
    )


def conductor_once_totals(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Conductor totals counting each movement of an owned account once."""
    return (
        owned_movements(movements, owners)
        .groupBy(F.col("conductor_id").alias("party_id"), "date", "direction")
        .agg(F.sum("amount").alias("once_amount"))
    )


def conductor_fanout_inflation(
    totals: DataFrame, once: DataFrame, threshold: Decimal = Decimal("10000.00")
) -> DataFrame:
    """Conductor triggers that would not exist if each movement counted once."""
    triggers = report_triggers(totals.filter(F.col("basis") == model.CONDUCTOR), threshold)
    joined = triggers.join(once, ["party_id", "date", "direction"])
    return joined.filter(F.col("once_amount") <= F.lit(threshold)).select(
        "report_id", "party_id", "date", "direction", "report_amount", "once_amount"
    )

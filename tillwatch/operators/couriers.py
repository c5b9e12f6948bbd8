"""Who moves cash for whom: branches, third parties and people who share accounts.

Every rule starts from sums per day, which Spark builds in part before it shuffles,
so a courier or branch with a large share of all movements makes no large task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.operators.components import connected_components
from tillwatch.sources.workspace import Workspace

DAY = ["date", "direction"]


def location_cash_activity(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Cash per branch, business date and direction, with its busiest conductor.

    ``movements`` are cash movements with their ``location_id``; those without one
    form a group. The busiest conductor moved the most there that day, the smallest
    id among equals; ``busiest_share`` is their part of the total. Both are null
    if nobody is named, and the share also if the total is zero.
    """
    each = movements.groupBy("location_id", *DAY, "conductor_id").agg(F.sum("amount").alias("moved"))
    # The smallest pair of negative sum and id is the largest sum's smallest id.
    busiest = F.min(F.when(F.col("conductor_id").isNotNull(), F.struct((-F.col("moved")).alias("below"), "conductor_id")))
    days = each.groupBy("location_id", *DAY).agg(F.sum("moved").cast(model.TOTAL).alias("total_amount"), busiest.alias("busiest"))
    share = F.when(F.col("total_amount") != 0, -F.col("busiest.below").cast("double") / F.col("total_amount").cast("double"))
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))
    return days.join(names, "location_id", "left").select(
        "location_id", "location_name", *DAY, "total_amount", F.col("busiest.conductor_id").alias("busiest_conductor_id"), share.alias("busiest_share")
    )


def third_party_conductors(movements: DataFrame, owners: DataFrame, work: Workspace) -> DataFrame:
    """Everyone who moves cash through owned accounts that aren't theirs.

    Returns per conductor the distinct accounts, their distinct owners, the distinct
    business dates and the sums in and out, each movement counted once.
    """
    moved = movements.filter(F.col("conductor_id").isNotNull()).groupBy("conductor_id", "account_id", *DAY).agg(F.sum("amount").alias("moved"))
    own = owners.select("account_id", F.col("customer_id").alias("conductor_id"))
    foreign = moved.join(owners.select("account_id"), "account_id", "left_semi").join(own, ["account_id", "conductor_id"], "left_anti")
    foreign = work.keep(foreign, "third_party")
    served = (
        foreign.select("conductor_id", "account_id")
        .distinct()
        .join(owners.select("account_id", "customer_id").distinct(), "account_id")
        .groupBy("conductor_id")
        .agg(F.countDistinct("account_id").alias("account_count"), F.countDistinct("customer_id").alias("owner_count"))
    )

    def total(direction: str) -> F.Column:
        return F.sum(F.when(F.col("direction") == direction, F.col("moved")).otherwise(F.lit(Decimal("0.00")))).cast(model.TOTAL)

    sums = foreign.groupBy("conductor_id").agg(
        F.countDistinct("date").alias("day_count"), total(model.CASH_IN).alias("cash_in"), total(model.CASH_OUT).alias("cash_out")
    )
    return served.join(sums, "conductor_id").select("conductor_id", "account_count", "owner_count", "day_count", "cash_in", "cash_out")


def linked_parties(owners: DataFrame, work: Workspace) -> DataFrame:
    """Owners linked by shared accounts over any number of steps: customer_id and group_id, the smallest of the group.

    Each account links its owners to the smallest of them, so an account with many
    owners gives as many links, not all pairs.
    """
    first = owners.groupBy("account_id").agg(F.min("customer_id").alias("b"))
    links = owners.join(first, "account_id").filter(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links, work)
    heads = found.select(F.col("root").alias("customer_id"), F.col("root").alias("group_id")).distinct()
    return found.select(F.col("node").alias("customer_id"), F.col("root").alias("group_id")).union(heads)


def linked_party_cash(movements: DataFrame, owners: DataFrame, work: Workspace, threshold: Decimal = Decimal("10000.00")) -> DataFrame:
    """Days on which linked owners together move more than ``threshold``, though none of them does alone.

    A movement counts once for the group that owns its account. A member's own
    total is that of the beneficiary reports: every movement of their accounts, once
    for each ownership row.
    """
    moved = work.keep(movements.groupBy("account_id", *DAY).agg(F.sum("amount").alias("moved")), "account_days")
    members = work.keep(linked_parties(owners, work), "members")
    accounts = owners.join(members, "customer_id").select("account_id", "group_id").distinct()
    joint = moved.join(accounts, "account_id").groupBy("group_id", *DAY).agg(F.sum("moved").cast(model.TOTAL).alias("total_amount"), F.count("*").alias("account_count"))
    alone = moved.join(owners.select("account_id", "customer_id"), "account_id").groupBy("customer_id", *DAY).agg(F.sum("moved").alias("own"))
    reported = alone.filter(F.col("own") > F.lit(threshold)).join(members, "customer_id").select("group_id", *DAY)
    sizes = members.groupBy("group_id").agg(F.count("*").alias("member_count"))
    return (
        joint.filter(F.col("total_amount") > F.lit(threshold))
        .join(reported, ["group_id", *DAY], "left_anti")
        .join(sizes, "group_id")
        .select("group_id", *DAY, "total_amount", "member_count", "account_count")
    )

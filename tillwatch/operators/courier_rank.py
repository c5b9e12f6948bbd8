"""The weight of couriers and accounts in the network of cash moved for others.

A walker follows links between conductors and the accounts they serve, chosen by the
amounts moved, and now and then jumps anywhere. Its time on each conductor and account is
their score. As every link joins a conductor and an account, scores of conductors alone
determine the rest; they come from repeated multiplication with the links, each result
extrapolated from the two before it, which takes a third of the turns of plain repetition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace

#: Largest relative change of a score in the last turn; what remains to change is smaller still.
TOLERANCE = 1e-5


def third_party_links(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Who moved how much cash through which owned account that isn't theirs: ``conductor_id, account_id, amount``."""
    moved = movements.where(F.col("conductor_id").isNotNull() & (F.col("amount") > 0)).groupBy("conductor_id", "account_id").agg(F.sum("amount").alias("amount"))
    own = owners.select("account_id", F.col("customer_id").alias("conductor_id"))
    return moved.join(owners.select("account_id"), "account_id", "left_semi").join(own, ["account_id", "conductor_id"], "left_anti")


def courier_rank(links: DataFrame, work: Workspace, follow: float = 0.85) -> DataFrame:
    """The share of time a walker spends on each conductor and account: ``node_type, node_id, score``.

    ``links`` are as ``third_party_links`` gives them. At each step the walker follows
    a link with probability ``follow``, in proportion to the amounts, or else jumps to any
    conductor or account. Scores add up to 1; without links there are none.
    """
    links = work.keep(links, "amounts")

    def shares(side: str) -> DataFrame:
        return links.groupBy(side).agg(F.sum("amount").cast("double").alias(f"of_{side}"))

    amount = F.col("amount").cast("double")
    out_of = [(amount / F.col(f"of_{side}")).alias(f"of_{side}") for side in ("conductor_id", "account_id")]
    links = work.keep(links.join(shares("conductor_id"), "conductor_id").join(shares("account_id"), "account_id").select("conductor_id", "account_id", *out_of), "links")
    conductors, accounts = links.select(F.count_distinct("conductor_id"), F.count_distinct("account_id")).first()
    jump = (1 - follow) / max(conductors + accounts, 1)

    def dealt(side: str, other: str) -> DataFrame:
        # Every turn joins the links on both sides. They are moved once for each, and
        # then only scores and partial sums travel.
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return links.select(side, other, f"of_{side}").repartition(parts, side).persist(StorageLevel.DISK_ONLY)

    by_conductor, by_account = dealt("conductor_id", "account_id"), dealt("account_id", "conductor_id")

    def to_accounts(scores: DataFrame) -> DataFrame:
        return by_conductor.join(scores.select("conductor_id", "score"), "conductor_id").groupBy("account_id").agg(F.sum(F.col("of_conductor_id") * F.col("score")).alias("flow"))

    def to_conductors(flows: DataFrame) -> DataFrame:
        return by_account.join(flows, "account_id").groupBy("conductor_id").agg(F.sum(F.col("of_account_id") * F.col("flow")).alias("back"))

    base = links.groupBy("conductor_id").agg((jump + follow * jump * F.sum("of_account_id")).alias("base"))
    scores = work.keep(base.select("conductor_id", "base", F.col("base").alias("score"), F.lit(0.0).alias("before")), "turn_0")
    # Going there and back shrinks any error by a factor between 0 and follow squared.
    # The extrapolation weights are those best for this range (Chebyshev's).
    most = follow**2
    middle, spread = 2 / (2 - most), most / (2 - most)
    weight, turn, change = 1.0, 0, 1.0 if conductors else 0.0
    while change > TOLERANCE:
        turn += 1
        ahead = F.col("score") + middle * (F.col("base") + most * F.col("back") - F.col("score"))
        new = F.col("before") + weight * (ahead - F.col("before"))
        moved = scores.join(to_conductors(to_accounts(scores)), "conductor_id").select("conductor_id", "base", new.alias("score"), F.col("score").alias("before"))
        scores = work.keep(moved, f"turn_{turn}")
        work.drop(f"turn_{turn - 1}")
        change = scores.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        weight = 1 / (1 - spread**2 / (2 if turn == 1 else 4 / weight))
    reached = to_accounts(scores).select(F.lit("account").alias("node_type"), F.col("account_id").alias("node_id"), (jump + follow * F.col("flow")).alias("score"))
    nodes = work.keep(scores.select(F.lit("conductor").alias("node_type"), F.col("conductor_id").alias("node_id"), "score").union(reached), "nodes")
    by_conductor.unpersist()
    by_account.unpersist()
    return nodes.select("node_type", "node_id", (F.col("score") / nodes.select(F.sum("score")).scalar()).alias("score"))

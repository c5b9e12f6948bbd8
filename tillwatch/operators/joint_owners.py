"""Who else may have benefited from reported cash: people near a report's subject.

Two people are one step apart if they own an account together. The search goes out
from all subjects at once, a step at a time, and each step reads only the people the
last one found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace


def joint_ownership(owners: DataFrame) -> DataFrame:
    """Distinct owners of accounts that have more than one: ``account_id, customer_id``."""
    pairs = owners.select("account_id", "customer_id").where("account_id IS NOT NULL AND customer_id IS NOT NULL").distinct()
    shared = pairs.groupBy("account_id").agg(F.count("*").alias("owners")).where("owners > 1")
    return pairs.join(shared.select("account_id"), "account_id", "left_semi")


def people_within(subjects: DataFrame, owners: DataFrame, steps: int, work: Workspace) -> DataFrame:
    """Everyone up to ``steps`` shared accounts away from each of ``subjects`` (subject_id).

    Returns ``subject_id, customer_id, distance`` with the smallest distance; the
    subject itself has 0. Accounts are read once per subject, however many of their
    owners a step has reached.
    """
    joint = work.keep(joint_ownership(owners), "joint")
    reached = work.keep(subjects.distinct().select("subject_id", F.col("subject_id").alias("customer_id"), F.lit(0).cast("long").alias("distance")), "step_0")
    frontier, opened = reached, None
    for step in range(1, steps + 1):
        accounts = frontier.select("subject_id", "customer_id").join(joint, "customer_id").select("subject_id", "account_id").distinct()
        if opened is not None:
            accounts = accounts.join(opened, ["subject_id", "account_id"], "left_anti")
        accounts = work.keep(accounts, f"accounts_{step}")
        opened = accounts if opened is None else opened.union(accounts)
        people = accounts.join(joint, "account_id").select("subject_id", "customer_id").distinct()
        new = people.join(reached, ["subject_id", "customer_id"], "left_anti")
        frontier = work.keep(new.withColumn("distance", F.lit(step).cast("long")), f"step_{step}")
        reached = reached.union(frontier)
    return reached


def indirect_beneficiaries(triggers: DataFrame, named: DataFrame, owners: DataFrame, work: Workspace, steps: int = 3) -> DataFrame:
    """People one to ``steps`` shared accounts away from the subject of each report.

    ``triggers`` are the reports with their ``party_id``, ``named`` whom each report
    already lists (report_id, customer_id). Returns ``report_id, customer_id,
    distance, on_report``. Subjects with several reports are searched for once.
    """
    reports = work.keep(triggers.select("report_id", F.col("party_id").alias("subject_id")), "reports")
    near = people_within(reports.select("subject_id"), owners, steps, work).where("distance > 0")
    listed = named.select("report_id", "customer_id").distinct().withColumn("on_report", F.lit(True))
    found = reports.join(near, "subject_id").join(listed, ["report_id", "customer_id"], "left")
    return found.select("report_id", "customer_id", "distance", F.coalesce("on_report", F.lit(False)).alias("on_report"))

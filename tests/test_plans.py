"""Plan shape and invariants: no Python in the plans, one feed scan, pushed filters, stable results."""

from __future__ import annotations

import contextlib
import datetime
import io
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import rows_of_spark
from tillwatch import model
from tillwatch.model import ReportRules
from tillwatch.operators import browse, reports
from tillwatch.plans import context, report_jobs
from tillwatch.sources import ingest, storage


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    return context.feeds(spark, os.path.join(data_root, "sf0.01"))


def test_report_plan_scans_the_feed_once_with_pushed_filters(feeds):
    evidence = reports.evidence_rows(context.movements(feeds), feeds.account_owners, feeds.exemptions)
    plan = _plan(evidence)
    assert len(re.findall(r"FileScan parquet[^\n]*transactions\.parquet", plan)) == 1
    assert "EqualTo(is_cash,true)" in plan
    assert "In(transaction_type, [DEPOSIT,WITHDRAWAL])" in plan
    # The parties are read from written tables, not from the feed again.
    assert "transactions.parquet" not in _plan(context.parties(feeds))


def test_counting_conductors_once_scans_the_feed_once(feeds):
    rules = ReportRules(conductor_once=True)
    plan = _plan(reports.evidence_rows(context.movements(feeds), feeds.account_owners, feeds.exemptions, rules))
    assert len(re.findall(r"FileScan parquet[^\n]*transactions\.parquet", plan)) == 1


def test_no_python_in_any_report_plan(feeds):
    for df in (context.parties(feeds), context.flat_reports(feeds), context.daily_totals(feeds)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_each_report_has_one_primary_and_secondaries_add_up(feeds):
    parties = context.parties(feeds)
    per_report = parties.groupBy("report_id").agg(
        F.sum(F.col("ctr_role").startswith("Primary").cast("int")).alias("primaries"),
        F.sum(F.when(F.col("ctr_role").startswith("Secondary"), F.col("entity_amount"))).alias("secondary_sum"),
        F.first("report_amount").alias("report_amount"),
    )
    bad = per_report.filter((F.col("primaries") != 1) | (F.col("secondary_sum") != F.col("report_amount")))
    assert per_report.count() > 0
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, feeds):
    before = rows_of_spark(context.parties(feeds))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(context.parties(feeds))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


def test_load_dataset_names(spark):
    root = tempfile.mkdtemp(prefix="canonical-")
    with pytest.raises(KeyError):
        ingest.load_dataset(spark, root, "no_such_table")
    empty = ingest.load_dataset(spark, root, "exemptions")
    assert empty.count() == 0
    assert empty.columns == ["customer_id", "phase_type", "expiration_date"]


def test_report_job_writes_reports_and_statistics(spark, data_root):
    reports_path, stats_path = report_jobs.run_cash_reports(spark, os.path.join(data_root, "sf0.001"))
    assert ingest.read_written(spark, reports_path, model.REPORTS).count() > 0
    stats = ingest.read_written(spark, stats_path, model.REPORT_STATS, "json").collect()
    assert len(stats) == 1


def test_load_dataset_reads_a_daily_partition(spark, data_root):
    from tillwatch.plans import cash_jobs

    totals = cash_jobs.daily_cash_totals(spark, os.path.join(data_root, "sf0.001"))
    root = totals.inputFiles()[0].split("/daily_totals/")[0]
    got = ingest.load_dataset(spark, root, "conductor_cash_out")
    want = totals.filter("basis = 'Conductor' AND direction = 'Cash-Out'").select("party_id", "date", "total_amount")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_reports_from_the_canonical_root_match_and_prune(spark, data_root):
    from tillwatch.operators import cash
    from tillwatch.sources.feeds import CanonicalFeeds, Feeds, entity_directory

    raw_dir = os.path.join(data_root, "sf0.01")
    raw = Feeds(spark, raw_dir)
    root = tempfile.mkdtemp(prefix="canonical-")
    ingest.ingest_all(spark, {name: raw.table(name) for name in model.INGESTED_FEEDS}, root)
    canonical = CanonicalFeeds(spark, root, review_root=raw_dir)

    def build(f):
        moves = cash.cash_movements(f.transactions)
        return reports.cash_reports(moves, f.account_owners, f.exemptions, entity_directory(f.customers, f.non_customers))

    from_canonical = build(canonical)
    assert rows_of_spark(from_canonical) == rows_of_spark(build(raw))
    plan = _plan(from_canonical)
    assert re.search(r"PartitionFilters: \[[^\]]*is_cash", plan)


def test_tables_are_replaced_whole_and_half_written_ones_ignored(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    assert ingest.read_written(spark, folder, schema).count() == 0
    assert ingest.write_table(spark.createDataFrame([(1,)], schema), folder) == 1
    earlier = ingest.read_written(spark, folder, schema)
    # A table may be read while its next version is written.
    assert ingest.write_table(earlier.unionAll(earlier), folder) == 2
    assert earlier.count() == 1
    # A stop in the middle of writing leaves files without a success marker.
    spark.createDataFrame([(5,)], schema).write.parquet(f"{folder}/version=3")
    os.rename(f"{folder}/version=3/_SUCCESS", f"{folder}/version=3/_stopped")
    assert [r.x for r in ingest.read_written(spark, folder, schema).collect()] == [1, 1]
    assert ingest.write_table(spark.createDataFrame([(7,)], schema), folder) == 1
    assert [r.x for r in ingest.read_written(spark, folder, schema).collect()] == [7]


def test_ingestion_runs_again_into_the_same_root(spark, feeds):
    root = tempfile.mkdtemp(prefix="canonical-")
    tables = {name: feeds.table(name) for name in ("accounts", "transactions")}
    first = rows_of_spark(ingest.ingest_all(spark, tables, root))
    before = rows_of_spark(ingest.load_dataset(spark, root, "transactions"))
    assert rows_of_spark(ingest.ingest_all(spark, tables, root)) == first
    assert rows_of_spark(ingest.load_dataset(spark, root, "transactions")) == before


def _settings_while_written(monkeypatch, spark, names, job) -> dict[str, list]:
    """The values that the settings ``names`` have whenever ``job`` writes a table, by the table's name."""
    seen, place = {}, ingest.next_version
    monkeypatch.setattr(ingest, "next_version", lambda s, path: seen.update({path.split("/tillwatch/")[-1].split("/")[0]: [spark.conf.get(n, None) for n in names]}) or place(s, path))
    job()
    return seen


def test_partitioned_tables_are_written_without_a_sort(spark, monkeypatch):
    name, folder = "spark.sql.maxConcurrentOutputFileWriters", tempfile.mkdtemp(prefix="parts-")
    rows = [(1, True), (2, None), (3, False), (4, True), (5, None), (5, None)]
    df = spark.createDataFrame(rows, "x int, flag boolean").coalesce(1)
    seen = _settings_while_written(monkeypatch, spark, [name], lambda: ingest.write_table(df, f"{folder}/tillwatch/t", ["flag"]))
    assert seen == {"t": [storage.OPEN_PARTITIONS[name]]} and spark.conf.get(name, None) is None
    got = ingest.read_written(spark, f"{folder}/tillwatch/t", df.schema)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_settings_of_the_session_are_kept(spark):
    given, other = list(storage.SMALL_TASKS)[:2]
    spark.conf.set(given, "5m")
    try:
        with pytest.raises(ValueError), storage.defaults(spark, storage.SMALL_TASKS):
            assert (spark.conf.get(given), spark.conf.get(other)) == ("5m", storage.SMALL_TASKS[other])
            raise ValueError("a job that fails")
        assert (spark.conf.get(given), spark.conf.get(other, None)) == ("5m", None)
    finally:
        spark.conf.unset(given)


def test_report_plan_gathers_ids_for_triggers_only(feeds):
    evidence = context.written_evidence(feeds)
    plan = _plan(reports.triggered_groups(evidence))
    assert "Window" not in plan
    # Ids are collected above the join with the triggers, and no id enters the totals.
    assert plan.index("collect_list") < plan.index("Join")
    assert "transaction_id" not in _plan(reports.triggers(evidence))
    assert "transaction_id" not in _plan(reports.party_keys(evidence))


def test_evidence_without_a_trigger_is_left_out_before_it_is_moved(spark, monkeypatch):
    schema = "basis string, party_id string, date date, direction string, amount decimal(18,2), transaction_id string, kind string"
    day = datetime.date(2024, 1, 4)
    rows = [("Conductor", f"p{i}", day, "Cash-In", Decimal(9000), f"t{i}{j}", reports.BOTH) for i in range(200) for j in range(1 + (i % 4 == 0))]
    evidence = spark.createDataFrame(rows, schema)
    plan = _plan(reports.triggered_evidence(evidence))
    # Below the exchange that the join on the keys needs, a broadcast already drops rows.
    assert "LeftSemi" in plan and plan.index("Exchange hashpartitioning(basis") < plan.index("LeftSemi")
    want = sorted(r[5] for r in rows if int(r[1][1:]) % 4 == 0)
    for marks in (reports.MARKS, 64):
        # With few marks, parties share one with a trigger and still stay out.
        monkeypatch.setattr(reports, "MARKS", marks)
        assert sorted(r.transaction_id for r in reports.triggered_evidence(evidence).collect()) == want


def test_statistics_follow_the_exemption_rule(spark, data_root):
    path, stats = report_jobs.run_cash_reports(spark, os.path.join(data_root, "sf0.01"), ReportRules(honour_expiry=True))
    _, plain = report_jobs.run_cash_reports(spark, os.path.join(data_root, "sf0.01"))
    forms = [ingest.read_written(spark, p, model.REPORT_STATS, "json").first().total_forms for p in (stats, plain)]
    assert forms[0] > forms[1]


def test_reports_without_ids_do_not_read_them(feeds, monkeypatch):
    plans, write = {}, context.written
    monkeypatch.setattr(context, "written", lambda df, job: plans.update({job: _plan(df)}) or write(df, job))
    context.flat_reports(feeds, cited=False)
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*transactions\.parquet", plans["evidence"])
    assert "amount" in scan[1] and "transaction_id" not in scan[1]


def test_links_of_couriers_are_moved_once(spark, data_root, monkeypatch):
    from tillwatch.plans import investigation_jobs
    from tillwatch.sources.workspace import Workspace

    plans, keep = {}, Workspace.keep
    monkeypatch.setattr(Workspace, "keep", lambda self, df, name, *more: plans.update({name: _plan(df)}) or keep(self, df, name, *more))
    assert investigation_jobs.courier_rank(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert plans["turn_1"].count("InMemoryTableScan") == 2


def test_whole_rows_are_compared_for_repeated_ids_only(spark, feeds):
    plan = _plan(browse.resent_transactions(feeds.raw_transactions))
    whole = [m.start() for m in re.finditer(r"HashAggregate\(keys=\[transaction_id#\d+, account_id", plan)]
    assert whole and max(whole) < plan.index("LeftSemi")

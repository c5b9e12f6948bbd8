"""Streaming jobs: arrival in several files, late rows, and restart from the checkpoint.

The feed arrives as two files; the job is stopped after the first and restarted
from its checkpoint when the second lands. Once everything is consumed, each
result must equal the batch job over the whole feed, with no row lost or
counted twice.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.feeds import profile, tx, write_feeds
from tillwatch import model
from tillwatch.plans import cash_jobs, report_jobs
from tillwatch.sources.feeds import Feeds, entity_directory
from tillwatch.streaming import jobs
from tillwatch.streaming.jobs import StreamPaths, transaction_stream
from tillwatch.streaming.keyed_log import KeyedLog, Landing

# Made-up feed. The second file carries late rows for earlier days and a re-sent row.
FIRST = [
    tx("t01", "acc1", "C", "2024-01-04T10:00:00", "6000.00"),
    tx("t02", "acc1", "C", "2024-01-05T10:00:00", "4000.00"),
    tx("t03", "acc2", "D", "2024-01-08T09:00:00", "9500.00"),
    tx("t04", "acc3", "A", "2024-01-09T09:00:00", "5200.00"),
    tx("t05", "acc3", "A", "2024-01-10T09:00:00", "4000.00"),
    tx("t06", "acc1", "C", "2024-01-06T10:00:00", "N/A"),
]
SECOND = [
    tx("t07", "acc1", "C", "2024-01-04T15:00:00", "5000.00"),
    tx("t08", "acc2", "D", "2024-01-02T09:00:00", "9500.00"),
    tx("t09", "acc3", "A", "2024-01-08T09:00:00", "1000.00"),
    tx("t01", "acc1", "C", "2024-01-04T10:00:00", "6000.00"),
    tx("t10", "acc3", "A", "2024-01-10T12:00:00", "2000.00"),
]
OWNERS = [("acc1", "A", "PRIMARY"), ("acc1", "B", "JOINT"), ("acc2", "D", "PRIMARY"), ("acc3", "A", "PRIMARY")]
PROFILES = [profile("A"), profile("B"), profile("C"), profile("D", tin=None)]


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def land(rows, folder, name):
    """One Parquet file per arrival, as the feed delivers it."""
    columns = [f.name for f in model.RAW_TRANSACTIONS.fields]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({c: [r[i] for r in rows] for i, c in enumerate(columns)}), os.path.join(folder, name))


@pytest.fixture(scope="module")
def arrival(spark):
    """The whole feed for the batch jobs, and the tables that don't stream."""
    whole = write_feeds(spark, transactions=FIRST + SECOND, account_owners=OWNERS, customers=PROFILES)
    return whole, Feeds(spark, write_feeds(spark, account_owners=OWNERS, customers=PROFILES))


def _run_twice(spark, arrival, start):
    whole, statics = arrival
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    feed = os.path.join(tempfile.mkdtemp(prefix="arrivals-"), "transactions.parquet")
    land(FIRST, feed, "part-00000.parquet")
    start(transaction_stream(spark, feed), statics, paths)
    land(SECOND, feed, "late-arrivals.snappy.parquet")
    start(transaction_stream(spark, feed), statics, paths)
    # Restarting with nothing new changes nothing.
    start(transaction_stream(spark, feed), statics, paths)
    return paths, whole


def test_half_written_copies_are_ignored_and_replaced(spark):
    schema = jobs._schema("account_id string, total_amount decimal(28,2)")
    log = KeyedLog(tempfile.mkdtemp(prefix="log-"), ["account_id"], schema, compact_every=2)
    landed = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    landing = Landing(tempfile.mkdtemp(prefix="landing-"), landed, "bucket", compact_every=2)
    rows = [[("a", Decimal("1.00"))], [("b", Decimal("2.00")), ("c", Decimal("3.00"))]]

    def write(batch_id):
        log.write(batch_id, spark.createDataFrame(rows[batch_id], schema))
        landing.write(batch_id, spark.createDataFrame([(*r, 1) for r in rows[batch_id]], landed))

    write(0)
    # A stop in the middle of writing leaves files without a success marker.
    for path, frame in ((log.snapshots_path, spark.createDataFrame(rows[0], schema)), (landing.compacted_path, spark.createDataFrame([(*rows[0][0], 1)], landed))):
        frame.write.parquet(f"{path}/upto=1")
        os.rename(f"{path}/upto=1/_SUCCESS", f"{path}/upto=1/_stopped")
    write(1)
    want = Counter(rows[0] + rows[1])
    assert _bag(log.current(spark)) == want
    assert _bag(landing.upto(spark, 1).drop("bucket")) == want


def test_stream_report_triggers_after_restart(spark, arrival):
    paths, whole = _run_twice(spark, arrival, lambda s, f, p: jobs.stream_report_triggers(s, f.account_owners, p))
    assert _bag(jobs.triggers_log(paths).current(spark)) == _bag(cash_jobs.report_triggers(spark, whole))


def test_stream_daily_totals_after_restart(spark, arrival):
    paths, whole = _run_twice(spark, arrival, lambda s, f, p: jobs.stream_daily_totals(s, f.account_owners, p))
    assert _bag(jobs.totals_log(paths).current(spark)) == _bag(cash_jobs.daily_cash_totals(spark, whole))


def test_stream_cash_reports_after_restart(spark, arrival):
    def start(s, f, p):
        jobs.stream_cash_reports(s, f.account_owners, f.exemptions, entity_directory(f.customers, f.non_customers), p)

    paths, whole = _run_twice(spark, arrival, start)
    got = jobs.cash_reports_view(spark, paths)
    assert _bag(got) == _bag(report_jobs.cash_reports(spark, whole))
    assert got.count() > 0


def test_keyed_log_snapshots_keep_the_same_view(spark):
    schema = jobs._schema("account_id string, total_amount decimal(28,2)")
    plain = KeyedLog(tempfile.mkdtemp(prefix="log-"), ["account_id"], schema, compact_every=1000)
    compacted = KeyedLog(tempfile.mkdtemp(prefix="log-"), ["account_id"], schema, compact_every=2)
    batches = [
        ([("a", "1.00"), ("b", "2.00")], ["a", "b"]),
        ([("a", "3.00")], ["a", "c"]),
        ([], ["b"]),
        ([("c", "4.00"), ("d", "5.00")], ["c", "d"]),
        ([("b", "6.00")], ["b", "d"]),
    ]
    for batch_id, (rows, touched) in enumerate(batches):
        frame = spark.createDataFrame([(k, Decimal(v)) for k, v in rows], schema)
        keys = spark.createDataFrame([(k,) for k in touched], "account_id string")
        for log in (plain, compacted):
            log.write(batch_id, frame, keys)
            assert _bag(log.current(spark)) == _bag(plain.current(spark))
    assert sorted(r.account_id for r in compacted.current(spark).collect()) == ["a", "b", "c"]
    snaps = spark.read.parquet(compacted.snapshots_path).select("upto").distinct().collect()
    assert sorted(r.upto for r in snaps) == [1, 3]


def test_landing_compaction_keeps_every_row_once(spark):
    schema = jobs._schema("transaction_id string, account_id string, date date, amount decimal(18,2)")
    schema = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])
    landing = Landing(tempfile.mkdtemp(prefix="landing-"), schema, "bucket", compact_every=2)
    landed = []
    for batch_id in range(5):
        rows = [(f"t{batch_id}{i}", f"acc{i % 3}", None, Decimal("1.00"), i % 3) for i in range(4)]
        landed += rows
        landing.write(batch_id, spark.createDataFrame(rows, schema))
        assert Counter(tuple(r) for r in landing.upto(spark, batch_id).collect()) == Counter(landed)
    touched = spark.createDataFrame([(None, None, None, None, 1)], schema)
    assert all(r.bucket == 1 for r in landing.touching(spark, 4, touched).collect())
    assert landing.touching(spark, 4, touched).count() == sum(1 for r in landed if r[4] == 1)
    copies = spark.read.parquet(landing.compacted_path).select("upto").distinct().collect()
    assert sorted(r.upto for r in copies) == [1, 3]

"""Streaming versions of the jobs, fed by the transaction feed as it arrives.

The transaction feed is read as an unbounded file stream in arrival order; the
other tables are static. No watermark is set: compliance results may not drop
a row for arriving late, so every result, once the feed is consumed, equals the
batch job over the whole feed. Three shapes cover all jobs:

* stateless rows (ingestion, quarantine, instrument log) go to a file sink,
  which is exactly-once through its own commit log;
* plain totals (daily totals, triggers, repeated amounts) are streaming
  aggregations in update mode whose changed rows go to a keyed upsert log;
* rules that need a key's whole history (structuring, clusters, the alert
  feed, the reports) land each micro-batch and recompute only the keys it
  touched, writing them to a keyed upsert log.

Each job runs until the available input is consumed (``availableNow``) and can
be restarted from its checkpoint at any point with nothing lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch import model
from tillwatch.model import ReportRules, StructuringRules
from tillwatch.operators import cash, instruments, reports, structuring
from tillwatch.sources.feeds import read_table, typed_transactions
from tillwatch.sources.ingest import quarantine
from tillwatch.streaming.keyed_log import KeyedLog, Landing, write_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint, landing and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def feed_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The feed at ``path`` as a stream, with its declared schema.

    The feed is a file or a folder of files with any names, which may get more
    files at any time. A micro-batch takes all files that are new, or at most
    ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Only a pattern may stand for a single file as well as for a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def transaction_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw transaction feed at ``path`` as a stream."""
    return feed_stream(spark, path, model.RAW_TRANSACTIONS, files_per_batch)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "decimal(18,2)": model.AMOUNT,
    "decimal(28,2)": model.TOTAL,
    "array<date>": T.ArrayType(T.DateType()),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``name type`` pairs separated by commas (types as in ``_TYPES``)."""
    fields = []
    for part in columns.replace("decimal(18, 2)", "decimal(18,2)").split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


# Stateless streams ----------------------------------------------------------


def stream_ingest(raw: DataFrame, paths: StreamPaths) -> None:
    """Appends typed rows to the canonical table, partitioned by the cash flag."""
    _run(
        typed_transactions(raw)
        .writeStream.format("parquet")
        .partitionBy("is_cash")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def stream_quarantine(raw: DataFrame, paths: StreamPaths) -> None:
    """Appends unreadable rows, with the reason, to the quarantine table."""
    _run(
        quarantine(raw)
        .writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def stream_instrument_log(raw: DataFrame, directory: DataFrame, paths: StreamPaths) -> None:
    """Appends qualifying instrument purchases with the purchaser's identity."""
    log = instruments.instrument_log(instruments.instrument_purchases(typed_transactions(raw)), directory)
    _run(
        log.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def stream_review_work(rows: DataFrame, paths: StreamPaths) -> None:
    """Appends arriving review rows to the table that keeps them."""
    _run(
        rows.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


# Streaming aggregations -----------------------------------------------------

TOTALS_SCHEMA = _schema("basis string, party_id string, date date, direction string, total_amount decimal(28,2)")
TRIGGERS_SCHEMA = _schema(
    "report_id string, basis string, party_id string, date date, direction string, report_amount decimal(28,2)"
)
REPEATS_SCHEMA = _schema(
    "account_id string, amount decimal(18,2), deposit_count bigint, total_amount decimal(28,2), deposit_dates array<date>"
)


def totals_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, cash.TOTAL_KEY, TOTALS_SCHEMA)


def triggers_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["report_id"], TRIGGERS_SCHEMA)


def repeats_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["account_id", "amount"], REPEATS_SCHEMA)


def _streaming_totals(raw: DataFrame, owners: DataFrame) -> DataFrame:
    attributed = cash.attribute_to_owners(cash.cash_movements(typed_transactions(raw)), owners)
    return cash.daily_cash_totals(attributed)


def stream_daily_totals(raw: DataFrame, owners: DataFrame, paths: StreamPaths) -> None:
    """Keeps the four daily totals current; each micro-batch upserts the totals it changed."""
    log = totals_log(paths)
    _run(
        _streaming_totals(raw, owners)
        .writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch_id: log.write(batch_id, rows))
        .option("checkpointLocation", paths.checkpoint)
    )


def stream_report_triggers(raw: DataFrame, owners: DataFrame, paths: StreamPaths, rules: ReportRules = ReportRules()) -> None:
    """Raises triggers as totals pass the limit; amounts never fall, so a trigger stays raised."""
    log = triggers_log(paths)
    _run(
        _streaming_totals(raw, owners)
        .writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch_id: log.write(batch_id, cash.report_triggers(rows, rules.threshold)))
        .option("checkpointLocation", paths.checkpoint)
    )


def stream_repeated_amounts(raw: DataFrame, paths: StreamPaths, rules: StructuringRules = StructuringRules()) -> None:
    """Counts identical sub-limit deposits per account and amount as they arrive."""
    deposits = structuring.cash_deposits(typed_transactions(raw)).filter(
        F.col("account_id").isNotNull()
        & (F.col("amount") >= F.lit(rules.repeat_low))
        & (F.col("amount") < F.lit(rules.repeat_high))
    )
    counts = deposits.groupBy("account_id", "amount").agg(
        F.count(F.lit(1)).alias("deposit_count"),
        F.sum("amount").alias("total_amount"),
        F.collect_set("date").alias("deposit_dates"),
    )
    log = repeats_log(paths)

    def upsert(rows: DataFrame, batch_id: int) -> None:
        log.write(batch_id, rows.withColumn("deposit_dates", F.array_sort("deposit_dates")))

    _run(
        counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", paths.checkpoint)
    )


def repeated_amounts_view(spark: SparkSession, paths: StreamPaths, rules: StructuringRules = StructuringRules()) -> DataFrame:
    return repeats_log(paths).current(spark).filter(F.col("deposit_count") >= rules.min_repeats)


# Land and recompute touched keys --------------------------------------------

DEPOSIT_SCHEMA = _schema("transaction_id string, account_id string, date date, amount decimal(18,2)")
BUCKETED_DEPOSIT_SCHEMA = T.StructType(DEPOSIT_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
ALERTS_SCHEMA = _schema(
    "account_id string, suspicious_days_count bigint, total_structured_amount decimal(28,2), suspicious_dates array<date>"
)
CLUSTERS_SCHEMA = _schema(
    "account_id string, window_end date, window_total decimal(28,2), deposit_days bigint, window_dates array<date>"
)
FEED_SCHEMA = _schema(
    "customer_id string, account_id string, alert_type string, triggered_dates array<date>, total_velocity decimal(28,2)"
)


BUCKETS = 256


def account_bucket(account_id: F.Column) -> F.Column:
    """A stable bucket of the account, the folder its deposits land in."""
    return F.pmod(F.xxhash64(account_id), F.lit(BUCKETS)).cast("int")


def _account_rule_stream(raw: DataFrame, paths: StreamPaths, log: KeyedLog, rule) -> None:
    """Lands cash deposits per micro-batch and recomputes ``rule`` for the accounts touched.

    Deposits land split by account bucket; the recompute reads only the
    buckets the batch touched, then keeps the touched accounts' history.
    """
    landing = Landing(paths.landing, BUCKETED_DEPOSIT_SCHEMA, "bucket")

    def recompute(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        landing.write(batch_id, rows.withColumn("bucket", account_bucket(F.col("account_id"))))
        touched = landing.batch(spark, batch_id).filter(F.col("account_id").isNotNull()).select("bucket", "account_id")
        history = landing.touching(spark, batch_id, touched).join(touched.distinct(), ["bucket", "account_id"], "left_semi")
        log.write(batch_id, rule(history.drop("bucket")), touched.select("account_id"))

    _run(
        structuring.cash_deposits(typed_transactions(raw))
        .writeStream.foreachBatch(recompute)
        .option("checkpointLocation", paths.checkpoint)
    )


def structuring_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["account_id"], ALERTS_SCHEMA)


def clusters_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["account_id"], CLUSTERS_SCHEMA)


def feed_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["account_id"], FEED_SCHEMA)


def stream_structuring_alerts(raw: DataFrame, paths: StreamPaths) -> None:
    """Keeps structuring alerts current; an account's alert is recomputed when it deposits."""
    _account_rule_stream(
        raw,
        paths,
        structuring_log(paths),
        lambda deposits: structuring.structuring_alerts(structuring.daily_account_deposits(deposits)),
    )


def stream_cluster_alerts(raw: DataFrame, paths: StreamPaths) -> None:
    """Keeps cluster alerts current, including windows completed or broken by late rows."""
    _account_rule_stream(
        raw,
        paths,
        clusters_log(paths),
        lambda deposits: structuring.cluster_alerts(structuring.daily_account_deposits(deposits)),
    )


def stream_alert_feed(raw: DataFrame, owners: DataFrame, paths: StreamPaths) -> None:
    """Keeps the combined alert feed current for every account that deposits."""

    def rule(deposits: DataFrame) -> DataFrame:
        return structuring.alert_feed_from_deposits(deposits, owners)

    _account_rule_stream(raw, paths, feed_log(paths), rule)


MOVEMENT_SCHEMA = _schema(
    "transaction_id string, account_id string, conductor_id string, date date, direction string, amount decimal(18,2)"
)
REPORT_SCHEMA = _schema(
    "report_id string, customer_id string, ctr_role string, date date, direction string, "
    "report_amount decimal(28,2), entity_amount decimal(28,2), transaction_ids array<string>, "
    "entity_type string, first_name string, last_name string, tin string, address string, city string, "
    "state string, zip string, dob date, status string"
)


def reports_log(paths: StreamPaths) -> KeyedLog:
    return KeyedLog(paths.output, ["report_id"], REPORT_SCHEMA)


def stream_cash_reports(
    raw: DataFrame,
    owners: DataFrame,
    exemptions: DataFrame,
    directory: DataFrame,
    paths: StreamPaths,
    rules: ReportRules = ReportRules(),
) -> None:
    """Keeps the flat report table current; a report is rebuilt whenever its evidence grows.

    The log is keyed by report id, which derives from the trigger key, so a
    rebuilt report keeps its id and replaces its earlier rows. Amounts are never
    negative, so more evidence can't withdraw a report.
    """
    landing = Landing(paths.landing, MOVEMENT_SCHEMA, "date")
    log = reports_log(paths)

    def recompute(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        landing.write(batch_id, rows)
        fresh = landing.batch(spark, batch_id)
        evidence = reports.evidence_rows(fresh, owners, exemptions, rules).withColumn("fresh", F.lit(True))
        if batch_id:
            # A report's evidence shares its business date, so only the dates this
            # batch touched are read back from the landing.
            earlier = landing.touching(spark, batch_id - 1, fresh)
            evidence = evidence.unionByName(reports.evidence_rows(earlier, owners, exemptions, rules).withColumn("fresh", F.lit(False)))
        evidence_path, triggers_path, groups_path = (f"{paths.root}/{name}/batch_id={batch_id}" for name in ("evidence", "triggers", "groups"))
        write_batch(evidence, evidence_path)
        evidence = read_table(spark, evidence_path, evidence.schema)
        triggers = reports.fresh_triggers(evidence, rules)
        write_batch(triggers, triggers_path)
        groups = reports.grouped_evidence(reports.evidence_behind(read_table(spark, triggers_path, triggers.schema), evidence))
        write_batch(groups, groups_path)
        parties = reports.keyed_parties(read_table(spark, groups_path, groups.schema))
        log.write(batch_id, reports.finish_reports(parties, exemptions, directory, rules))

    _run(
        cash.cash_movements(typed_transactions(raw))
        .writeStream.foreachBatch(recompute)
        .option("checkpointLocation", paths.checkpoint)
    )


def cash_reports_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return reports_log(paths).current(spark).select(*model.REPORT_COLUMNS)

"""Ingestion: raw feeds into canonical Parquet tables, with declared types.

Feeds are read with declared schemas (``tillwatch.model.RAW_SCHEMAS``), so ZIP
codes stay text and nothing is inferred. Transactions are typed with strict
parsing and written partitioned by the cash flag, which every report job
filters on first; rows whose time or amount does not parse are also set aside
in a quarantine table with the reason. Each run adds a version to a table and
readers take the latest complete one, so a table is replaced in full, also while it
is read, and a rerun after a stop gives the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch import model
from tillwatch.functions import parse_amount, parse_timestamp
from tillwatch.sources.feeds import csv_path, read_csv_typed, read_table, typed_transactions
from tillwatch.sources.storage import OPEN_PARTITIONS, defaults, exists, latest_version, next_version

TRANSACTION_COLUMNS = [f.name for f in model.TRANSACTIONS.fields]


QUARANTINE = T.StructType([T.StructField(c, T.StringType()) for c in ("transaction_id", "raw_timestamp", "raw_amount", "reason")])


def quarantine(raw: DataFrame) -> DataFrame:
    """Feed rows whose timestamp or amount is null or does not parse, with the reason.

    ``reason`` is ``timestamp``, ``amount`` or ``both``; the raw text is kept.
    """
    bad_time = parse_timestamp("timestamp").isNull()
    bad_amount = parse_amount("amount").isNull()
    reason = (
        F.when(bad_time & bad_amount, F.lit("both"))
        .when(bad_time, F.lit("timestamp"))
        .when(bad_amount, F.lit("amount"))
    )
    flagged = raw.select(
        "transaction_id",
        F.col("timestamp").alias("raw_timestamp"),
        F.col("amount").alias("raw_amount"),
        reason.alias("reason"),
    )
    return flagged.filter(F.col("reason").isNotNull())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Writes a new version of the Parquet table at ``path`` and returns the rows written.

    Earlier versions stay for jobs that still read them. The row count is
    observed during the write itself, not by a second job.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with defaults(df.sparkSession, OPEN_PARTITIONS if partition_by else {}):
        writer.parquet(next_version(df.sparkSession, path))
    return int(obs.get["rows"])


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The latest complete version of a table; empty, with its columns, if there is none yet."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, version, schema, fmt=fmt).select(*[f.name for f in schema.fields])


def read_canonical_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The canonical transactions table, columns in declared order (the cash flag from its partitions)."""
    return read_table(spark, path, model.TRANSACTIONS).select(*TRANSACTION_COLUMNS)


def ingest_transactions(raw: DataFrame, path: str, quarantine_path: str | None = None) -> int:
    """Types the transaction feed and writes it partitioned by ``is_cash``; returns rows written.

    With ``quarantine_path`` the unreadable rows are also written there.
    """
    written = write_table(typed_transactions(raw), path, ["is_cash"])
    if quarantine_path:
        write_table(quarantine(raw), quarantine_path)
    return written


def ingest_feed(raw: DataFrame, name: str, path: str) -> int:
    """Writes one feed as its canonical table, columns copied unchanged."""
    if name == "transactions":
        return ingest_transactions(raw, path)
    columns = [f.name for f in model.RAW_SCHEMAS[name].fields]
    return write_table(raw.select(*columns), path)


def ingest_all(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Loads every feed into ``root/<name>``; returns ``table_name, rows_written``.

    The feeds are independent, so their write jobs are submitted together and
    share the cluster instead of queueing behind the largest one.
    """
    names = [name for name in model.INGESTED_FEEDS if name in feeds]
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        written = list(pool.map(lambda name: ingest_feed(feeds[name], name, f"{root}/{name}"), names))
    return spark.createDataFrame(list(zip(names, written)), "table_name string, rows_written bigint")


DAILY_TOTALS = T.StructType(
    [
        T.StructField("party_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_amount", model.TOTAL),
        T.StructField("basis", T.StringType()),
        T.StructField("direction", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Dataset:
    """Where a named dataset lives under a root, and how to read it."""

    folder: str
    schema: T.StructType
    fmt: str = "parquet"
    daily: tuple[str, str] | None = None


# Datasets ``load_dataset`` resolves. The four daily tables are partitions of
# the one daily-totals table; the outputs are where the jobs write them when
# given a folder.
DATASETS = {
    "transactions": Dataset("transactions", model.TRANSACTIONS),
    "customers": Dataset("customers", model.PROFILES),
    "non_customers": Dataset("non_customers", model.PROFILES),
    "accounts": Dataset("accounts", model.ACCOUNTS),
    "account_owners": Dataset("account_owners", model.ACCOUNT_OWNERS),
    "exemptions": Dataset("exemptions", model.EXEMPTIONS),
    "locations": Dataset("locations", model.LOCATIONS),
    "beneficiary_cash_in": Dataset("daily_totals", DAILY_TOTALS, daily=(model.BENEFICIARY, model.CASH_IN)),
    "beneficiary_cash_out": Dataset("daily_totals", DAILY_TOTALS, daily=(model.BENEFICIARY, model.CASH_OUT)),
    "conductor_cash_in": Dataset("daily_totals", DAILY_TOTALS, daily=(model.CONDUCTOR, model.CASH_IN)),
    "conductor_cash_out": Dataset("daily_totals", DAILY_TOTALS, daily=(model.CONDUCTOR, model.CASH_OUT)),
    "reports": Dataset("reports", model.REPORTS),
    "report_stats": Dataset("stats", model.REPORT_STATS, fmt="json"),
    "structuring": Dataset("structuring", model.STRUCTURING),
    "instrument_log": Dataset("instrument_log", model.INSTRUMENT_LOG),
}


#: Feeds as delivered, resolved by name under a folder of CSV files.
RAW_DATASETS = {f"raw_{name}": name for name in ("customers", "non_customers", "locations", "transactions")}


def load_raw_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed as delivered in CSV under ``root``, by name; transactions keep the feed's text.

    An unknown name is an error; a known feed not delivered yet is empty, with its columns.
    """
    if name not in RAW_DATASETS:
        raise KeyError(f"unknown raw dataset: {name}")
    path, schema = csv_path(root, RAW_DATASETS[name]), model.RAW_SCHEMAS[RAW_DATASETS[name]]
    return read_csv_typed(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: ``column_type``, the table's ``rows_written`` and the column's ``null_count``."""
    profiles = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns])
        columns = [
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.col("n").alias("rows_written"), F.col(f"null_{c}").alias("null_count"))
            for c, kind in df.dtypes
        ]
        profiles.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, profiles)


def load_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A canonical, aggregated or output table by name, with its declared types.

    An unknown name is an error; a known table not yet built is empty, with its
    declared columns. A daily table reads only its own partition.
    """
    if name not in DATASETS:
        raise KeyError(f"unknown dataset: {name}")
    spec = DATASETS[name]
    columns = [f.name for f in spec.schema.fields]
    if spec.daily is not None:
        columns = ["party_id", "date", "total_amount"]
    df = read_written(spark, f"{root}/{spec.folder}", spec.schema, spec.fmt)
    if spec.daily is not None:
        df = df.filter((F.col("basis") == spec.daily[0]) & (F.col("direction") == spec.daily[1]))
    return df.select(*columns)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed text feed of unknown layout, each column's type inferred.

    Inference costs a pass over the file and may misread codes such as ZIPs;
    it is meant for feeds that have no declared schema yet.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_json_object(df: DataFrame, path: str) -> None:
    """Writes a one-row frame as a single JSON object, a new version of the table at ``path``."""
    df.coalesce(1).write.mode("errorifexists").json(next_version(df.sparkSession, path))

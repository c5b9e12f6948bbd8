"""Reading the input tables with their declared schemas.

Every feed is read with an explicit schema, never inferred: inference costs an
extra pass and reads ZIP ``06762`` as the integer 6762. The transaction feed is
typed on read (``typed_transactions``) with strict parsing, so the canonical
table and every job that starts from the raw feed agree row for row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch import model
from tillwatch.functions import parse_amount, parse_timestamp
from tillwatch.sources.storage import latest_version


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan a table with a declared schema (Parquet by default, or headed CSV)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # Columns bind by position; check the header names against the schema.
        reader = reader.option("header", True).option("enforceSchema", False)
        reader = reader.option("mode", "PERMISSIVE")
        # Quotes are doubled inside quoted values, which may span lines. Empty cells are
        # null and quoted empty ones are empty text; Spark tells them apart only if null
        # stands for something that no feed holds.
        reader = reader.option("multiLine", True).option("escape", '"').option("nullValue", "\x00null")
    return reader.format(fmt).load(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV feed with a declared schema; unparsable cells become null."""
    return read_table(spark, path, schema, fmt="csv")


def typed_columns() -> list:
    """The canonical columns as expressions over the raw transaction feed."""
    return [
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("conductor_id"),
        F.col("location_id"),
        parse_timestamp("timestamp").alias("timestamp"),
        parse_amount("amount").alias("amount"),
        F.col("transaction_type"),
        F.col("is_cash"),
        F.col("currency"),
    ]


def typed_transactions(raw: DataFrame) -> DataFrame:
    """The canonical typing of the transaction feed.

    ``timestamp`` becomes ``timestamp_ntz`` and ``amount`` ``decimal(18,2)``,
    each null when the text does not parse; every other column is copied
    unchanged and no row is dropped.
    """
    return raw.select(*typed_columns())


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


@dataclass
class Feeds:
    """The input tables of one bank, read lazily from a folder of Parquet feeds.

    ``raw_transactions`` keeps the feed's text; ``transactions`` is the typed
    view every report job uses. Nothing is cached: each job's plan scans only
    the columns and rows it needs.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, feed_path(self.root, name), model.RAW_SCHEMAS[name])

    @property
    def raw_transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def transactions(self) -> DataFrame:
        return typed_transactions(self.raw_transactions)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def non_customers(self) -> DataFrame:
        return self.table("non_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def account_owners(self) -> DataFrame:
        return self.table("account_owners")

    @property
    def exemptions(self) -> DataFrame:
        return self.table("exemptions")

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def report_edits(self) -> DataFrame:
        return self.table("report_edits")

    @property
    def report_decisions(self) -> DataFrame:
        return self.table("report_decisions")

    @property
    def review_actions(self) -> DataFrame:
        return self.table("review_actions")

    @property
    def identity_checks(self) -> DataFrame:
        return self.table("identity_checks")

    @property
    def filings(self) -> DataFrame:
        return self.table("filings")

    @property
    def closing_times(self) -> DataFrame:
        return self.table("closing_times")


@dataclass
class CsvFeeds(Feeds):
    """The same tables as delivered: headed CSV, each a file or folder ``<name>.csv``."""

    def table(self, name: str) -> DataFrame:
        return read_csv_typed(self.spark, csv_path(self.root, name), model.RAW_SCHEMAS[name])


CANONICAL_SCHEMAS = dict(model.RAW_SCHEMAS, transactions=model.TRANSACTIONS)


@dataclass
class CanonicalFeeds(Feeds):
    """The same tables read from a root written by the ingestion job.

    Transactions are already typed and partitioned by the cash flag, so every
    cash job reads only the ``is_cash=true`` folders (partition pruning) and
    parses nothing. Review tables are read from ``review_root`` when given.
    """

    review_root: str | None = None

    def table(self, name: str) -> DataFrame:
        if name in model.INGESTED_FEEDS:
            version = latest_version(self.spark, f"{self.root.rstrip('/')}/{name}")
            if version is None:
                raise FileNotFoundError(f"{self.root} holds no complete table {name}")
            df = read_table(self.spark, version, CANONICAL_SCHEMAS[name])
            return df.select(*[f.name for f in CANONICAL_SCHEMAS[name].fields])
        return read_table(self.spark, feed_path(self.review_root or self.root, name), model.RAW_SCHEMAS[name])

    @property
    def raw_transactions(self) -> DataFrame:
        raise ValueError("the canonical root holds typed transactions only")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")


def entity_directory(customers: DataFrame, non_customers: DataFrame) -> DataFrame:
    """Customers and non-customers stacked by column name; repeats kept."""
    return customers.unionByName(non_customers, allowMissingColumns=True)

"""A keyed upsert log on plain Parquet, written once per micro-batch.

Plain Parquet has no MERGE, so a streaming result is kept as a log: every
micro-batch writes the new rows of the keys it touched into its own folder
``batch_id=N``, together with one marker row per touched key. The current
table is, for each key, the rows of the latest batch that touched it; a key
whose latest batch wrote only its marker has been withdrawn (an alert that a
late row invalidated).

A micro-batch replayed after a failure (``foreachBatch`` is at-least-once)
finds its folder already committed and writes nothing again; only a folder the
same batch left half-written is replaced. The log is exactly-once in effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.sources.feeds import read_table
from tillwatch.sources.storage import committed_numbers, exists

PRESENT = "_present"
BATCH = "batch_id"
SNAPSHOT = "upto"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` committed (its success marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def committed_since(
    spark: SparkSession, path: str, copies: str, schema: T.StructType, upto: int | None
) -> tuple[DataFrame | None, int, DataFrame | None]:
    """What to read for the state after batch ``upto`` (default: the last one).

    Returns the latest complete copy below ``copies`` with its number (None and -1
    if there is none) and the complete batches after it, with their ``batch_id``.
    What a stopped run left half-written is never read.
    """
    def numbers(where: str, name: str, after: int) -> list[int]:
        return [n for n in committed_numbers(spark, where, name) if n > after and (upto is None or n <= upto)]

    taken = max(numbers(copies, SNAPSHOT, -1), default=-1)
    batches = numbers(path, BATCH, taken)
    copy = read_table(spark, f"{copies}/{SNAPSHOT}={taken}", schema) if taken >= 0 else None
    if not batches:
        return copy, taken, None
    layout = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return copy, taken, spark.read.schema(layout).option("basePath", path).parquet(*[f"{path}/{BATCH}={n}" for n in batches])


def write_batch(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Writes one micro-batch's folder once; a replay of a committed batch writes nothing."""
    if committed(rows.sparkSession, path):
        return
    # Only a folder this batch left half-written can exist here; replace it.
    writer = rows.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


class KeyedLog:
    """Upsert log at ``path`` keyed by ``key``, holding rows of ``schema`` (key columns included).

    Every ``compact_every`` batches the current table is written as a snapshot
    beside the log; readers then take the latest snapshot plus the batches
    after it, so reading stays proportional to the table, not to the number
    of batches ever written.
    """

    def __init__(self, path: str, key: list[str], schema: T.StructType, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}_snapshots"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write(self, batch_id: int, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Records the rows of one micro-batch; ``touched`` keys without rows are withdrawn."""
        payload = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            PRESENT, F.lit(True)
        )
        if touched is not None:
            markers = touched.select(*self.key).distinct().select(
                *[
                    F.col(f.name) if f.name in self.key else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in self.schema.fields
                ],
                F.lit(False).alias(PRESENT),
            )
            payload = payload.unionByName(markers)
        write_batch(payload, self.batch_path(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self.current(rows.sparkSession, batch_id), f"{self.snapshots_path}/{SNAPSHOT}={batch_id}")

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows of each key's latest batch (up to batch ``upto`` when given)."""
        full = T.StructType([*self.schema.fields, T.StructField(PRESENT, T.BooleanType())])
        snapshot, taken, log = committed_since(spark, self.path, self.snapshots_path, full, upto)
        parts = [log] if log is not None else []
        if snapshot is not None:
            parts.append(snapshot.withColumn(PRESENT, F.lit(True)).withColumn(BATCH, F.lit(taken).cast("long")))
        if not parts:
            return spark.createDataFrame([], self.schema)
        log = reduce(DataFrame.unionByName, parts)
        batches = [n for n in committed_numbers(spark, self.path, BATCH) if n > taken and (upto is None or n <= upto)]
        if len(batches) + (snapshot is not None) == 1:
            # No key has been written twice, so nothing is out of date.
            return log.filter(PRESENT).select(*[f.name for f in self.schema.fields])
        # The latest batch of a key is an aggregate, so no task holds all rows of a busy key.
        same = [F.col(f"log.{c}").eqNullSafe(F.col(f"last.{c}")) for c in [*self.key, BATCH]]
        last = log.groupBy(*self.key).agg(F.max(BATCH).alias(BATCH))
        rows = log.filter(PRESENT).alias("log").join(last.alias("last"), reduce(lambda a, b: a & b, same), "left_semi")
        return rows.select(*[f.name for f in self.schema.fields])


class Landing:
    """Rows landed per micro-batch, idempotently, for recomputing touched keys.

    Each batch lands under ``batch_id=N``, split by ``part`` (a column of the
    rows, with a bounded set of values such as a date or a hash bucket). A
    recompute reads only the part folders the batch touched, in every earlier
    batch, and skips the rest. Every ``compact_every`` batches the landing so
    far is rewritten as one compacted copy, so a part is read from one
    compacted folder plus the few batches after it rather than from one small
    file per batch ever landed.
    """

    def __init__(self, path: str, schema: T.StructType, part: str, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self.compact_every = compact_every

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def compacted_path(self) -> str:
        return f"{self.path}_compacted"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        write_batch(rows.select(*self.columns), f"{self.path}/{BATCH}={batch_id}", self.part)
        if (batch_id + 1) % self.compact_every == 0:
            spark = rows.sparkSession
            write_batch(self.upto(spark, batch_id), f"{self.compacted_path}/{SNAPSHOT}={batch_id}", self.part)

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Everything landed by batches up to ``batch_id``."""
        copy, _, landed = committed_since(spark, self.path, self.compacted_path, self.schema, batch_id)
        parts = [p.select(*self.columns) for p in (copy, landed) if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], self.schema)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows landed by one batch, read back from storage."""
        return read_table(spark, f"{self.path}/{BATCH}={batch_id}", self.schema).select(*self.columns)

    def touching(self, spark: SparkSession, batch_id: int, parts: DataFrame) -> DataFrame:
        """Landed rows up to ``batch_id`` whose part is among those of ``parts``.

        The part values are few (bounded by the calendar or the bucket count),
        so they are listed and used as a partition filter on the scans.
        """
        values = [r[0] for r in parts.select(self.part).distinct().collect()]
        return self.upto(spark, batch_id).filter(F.col(self.part).isin(values))

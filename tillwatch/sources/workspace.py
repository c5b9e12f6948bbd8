"""Tables that one run writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.storage import run_folder


class Workspace:
    """A new folder in the cluster's shared storage for the tables of one run.

    Steps read each other's tables from there, so a lost executor costs the
    tasks it was running and never an earlier step.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)

    def keep(self, df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back.

        Rows of many megabytes are ``large_rows``: each is a row group of its own, as
        Parquet otherwise holds a hundred of them before it looks at their size.
        """
        path = f"{self.root}/{name}"
        writer = df.write.option("compression", "zstd")
        if large_rows:
            writer = writer.option("parquet.block.row.count.limit", 1)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table written by ``keep`` that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

"""References between the feeds that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.feeds import Feeds

#: Table, column and what the column refers to.
REFERENCES = (
    ("transactions", "account_id", "account"),
    ("transactions", "conductor_id", "person"),
    ("transactions", "location_id", "location"),
    ("account_owners", "account_id", "account"),
    ("account_owners", "customer_id", "person"),
    ("exemptions", "customer_id", "person"),
)


def broken_references(feeds: Feeds) -> DataFrame:
    """Ids that the feed they refer to lacks, with the number of rows that carry them.

    Each feed is read once: its references are listed in long form and counted
    before they meet the known ids. Ids are compared exactly; null refers to nothing.
    """
    parts = []
    for table in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [
            F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), F.col(column).alias("missing_id"))
            for name, column, kind in REFERENCES
            if name == table
        ]
        parts.append(feeds.table(table).select(F.lit(table).alias("table_name"), F.inline(F.array(*refs))))
    used = reduce(DataFrame.unionByName, parts).filter(F.col("missing_id").isNotNull())
    counted = used.groupBy("table_name", "column_name", "kind", "missing_id").agg(F.count("*").alias("row_count"))

    def ids(df: DataFrame, column: str, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(column).alias("missing_id"))

    known = (
        ids(feeds.accounts, "account_id", "account")
        .union(ids(feeds.customers, "customer_id", "person"))
        .union(ids(feeds.non_customers, "customer_id", "person"))
        .union(ids(feeds.locations, "location_id", "location"))
    )
    return counted.join(known, ["kind", "missing_id"], "left_anti").select("table_name", "column_name", "missing_id", "row_count")

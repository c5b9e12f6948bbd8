"""The end-of-day run: from the seven feeds to every table the compliance team works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import model
from tillwatch.operators import browse
from tillwatch.plans import cash_jobs, context, instrument_jobs, report_jobs, structuring_jobs
from tillwatch.sources import ingest
from tillwatch.sources.feeds import CanonicalFeeds
from tillwatch.sources.storage import run_folder

#: The derived tables as reported, with the names they are loaded by.
DERIVED = {
    "beneficiary_cash_in": "beneficiary_cash_in",
    "beneficiary_cash_out": "beneficiary_cash_out",
    "conductor_cash_in": "conductor_cash_in",
    "conductor_cash_out": "conductor_cash_out",
    "cash_reports": "reports",
    "structuring_report": "structuring",
    "instrument_log": "instrument_log",
}


def end_of_day_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Loads the feeds and derives totals, reports, structuring alerts and instrument log under ``folder``.

    The derived tables start from the canonical ones just written, where every cash
    job reads the cash partition only. Each table gets a new version, so a rerun after
    a stop gives the same tables and readers see complete ones throughout. Returns the
    rows of each table; the report statistics are written beside them as one JSON object.
    """
    root = folder or run_folder(spark, "end_of_day")
    raw = context.feeds(spark, data_dir)
    ingest.ingest_all(spark, {name: raw.table(name) for name in model.INGESTED_FEEDS}, root)
    loaded = CanonicalFeeds(spark, root)
    cash_jobs.publish_daily_totals(loaded, root)
    report_jobs.publish_reports(loaded, root)
    structuring_jobs.publish_structuring(loaded, root)
    instrument_jobs.publish_instrument_log(loaded, root)
    names = {name: name for name in model.INGESTED_FEEDS} | DERIVED
    counts = browse.row_counts({name: ingest.load_dataset(spark, root, dataset) for name, dataset in names.items()})
    return counts.withColumnsRenamed({"dataset": "table_name", "row_count": "rows_written"})

"""Jobs of the monetary instrument log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch import model
from tillwatch.operators import instruments
from tillwatch.plans import context
from tillwatch.sources.feeds import Feeds
from tillwatch.sources.ingest import read_written, write_table
from tillwatch.sources.storage import run_folder

LOG = logging.getLogger("tillwatch")


def publish_instrument_log(f: Feeds, folder: str) -> str:
    """Writes the instrument log under ``folder``; returns its path."""
    path = f"{folder}/instrument_log"
    rows = write_table(instruments.instrument_log(instruments.instrument_purchases(f.transactions), context.directory(f)), path)
    LOG.info("instrument log: %d rows written to %s", rows, path)
    return path


def instrument_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The instrument log job: qualifying purchases with the purchaser's identity, written under ``folder``."""
    path = publish_instrument_log(context.feeds(spark, data_dir), folder or run_folder(spark, "instrument_log"))
    return read_written(spark, path, model.INSTRUMENT_LOG)


def unreported_large_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash instrument purchases above the logging band."""
    return instruments.unreported_large_instruments(context.feeds(spark, data_dir).transactions)

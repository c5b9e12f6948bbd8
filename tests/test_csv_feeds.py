"""Feeds delivered as CSV load as the same tables, whatever characters their values hold."""

from __future__ import annotations

import os

import pytest

from tillwatch import model
from tillwatch.sources.feeds import CsvFeeds
from tillwatch.sources.ingest import load_dataset, load_raw_dataset

# Made-up rows: null and empty text, blanks, quotes, commas, line breaks, backslashes and leading zeros.
LOCATIONS = """location_id,location_name,address,city,state,zip
L1,"Main, ""old"" branch","1 High St
Floor 2", Bath ,"",06762
L2,C:\\,"back\\slash ""\\"" end",,XY,00000
"""
TRANSACTIONS = """transaction_id,account_id,conductor_id,location_id,timestamp,amount,transaction_type,is_cash,currency
T1,A1,,L1,2024-02-30T10:00:00,"12,000.00",DEPOSIT,true,USD
T1,A1,"",L1,2024-02-29T10:00:00,012000.00,DEPOSIT ,false,
T2,A2,P1,L2,2024-03-01T10:00:00,5.5,WITHDRAWAL,,USD
"""


@pytest.fixture()
def delivered(tmp_path):
    for name in model.INGESTED_FEEDS:
        text = {"locations": LOCATIONS, "transactions": TRANSACTIONS}.get(name) or ",".join(model.RAW_SCHEMAS[name].names) + "\n"
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_values_are_kept_as_delivered(spark, delivered):
    assert [tuple(r) for r in CsvFeeds(spark, delivered).locations.orderBy("location_id").collect()] == [
        ("L1", 'Main, "old" branch', "1 High St\nFloor 2", " Bath ", "", "06762"),
        ("L2", "C:\\", 'back\\slash "\\" end', None, "XY", "00000"),
    ]


def test_raw_datasets_by_name(spark, delivered, tmp_path):
    raw = load_raw_dataset(spark, delivered, "raw_transactions")
    assert sorted(r.amount for r in raw.collect()) == ["012000.00", "12,000.00", "5.5"]
    empty = load_raw_dataset(spark, os.path.join(delivered, "nothing_here"), "raw_locations")
    assert empty.columns == model.LOCATIONS.names and empty.count() == 0
    with pytest.raises(KeyError):
        load_raw_dataset(spark, delivered, "transactions")

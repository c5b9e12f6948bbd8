"""Small hand-built feeds written as Parquet, for scenario tests.

Every person, account and amount here is made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from tillwatch import model


def profile(customer_id, entity_type="Individual", first="Ann", last="Lee", tin="123-45-6789", address="1 Main St",
            city="Springfield", state="IL", zip_code="06762", dob=None):
    return (customer_id, entity_type, first, last, tin, address, city, state, zip_code, dob)


def tx(transaction_id, account_id, conductor_id, timestamp, amount, transaction_type="DEPOSIT", is_cash=True,
       currency="USD", location_id="loc_00001"):
    return (transaction_id, account_id, conductor_id, location_id, timestamp, amount, transaction_type, is_cash, currency)


def write_feeds(spark, **tables) -> str:
    """Writes every feed (empty unless given) to a new folder and returns it."""
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name, schema in model.RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        if schema is model.REPORT_DECISIONS or schema is model.REVIEW_ACTIONS:
            rows = [tuple(Decimal(v) if isinstance(v, str) and i == 2 else v for i, v in enumerate(r)) for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

"""Strict parsing of feed text, checked against a plain Python reading of the same rules."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwatch.functions import business_date, is_missing, parse_amount, parse_timestamp, xml_escape

TIME_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
AMOUNT_SHAPE = re.compile(r"[0-9]+(\.[0-9]{1,2})?")


def python_time(text):
    if text is None or not TIME_SHAPE.fullmatch(text):
        return None
    head, _, frac = text.partition(".")
    try:
        moment = datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return moment.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


def python_amount(text):
    if text is None or not AMOUNT_SHAPE.fullmatch(text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"))
    return value if value < Decimal("1e16") else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
times = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}",
        st.integers(1900, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
        st.one_of(st.just(""), st.builds(lambda f: "." + f, st.text(alphabet="0123456789", min_size=1, max_size=8))),
    ),
    st.sampled_from(["", " 2024-01-05T10:00:00", "2024-01-05 10:00:00", "03/05/2024 10:00", "2024-01-05T10:00", "2024-01-05T10:00:00\n"]),
    st.none(),
)
amounts = st.one_of(
    st.builds(lambda a, b: a + b, digits, st.sampled_from(["", ".", ".5", ".50", ".505", ",000", ".00"])),
    st.sampled_from(["N/A", "$500.00", "12,000.00", "1.2.3", "", " 12", "-5.00", "99999999999999999.00", "12.50\n"]),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(times, amounts), min_size=1, max_size=60))
def test_parsing_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, a string")
    got = df.select("t", "a", parse_timestamp("t").alias("ts"), parse_amount("a").alias("amt")).collect()
    for row in got:
        assert row.ts == python_time(row.t), row.t
        assert row.amt == python_amount(row.a), row.a


def test_business_date_rolls_weekends(spark):
    # A full week, Thursday to Wednesday, at midnight and just before.
    texts = [f"2024-01-{d:02d}T{t}" for d in range(4, 11) for t in ("00:00:00", "23:59:59.999999")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d.isoformat() for r in df.select("t", business_date(parse_timestamp("t")).alias("d")).collect()}
    for text, day in got.items():
        calendar = datetime.strptime(text[:10], "%Y-%m-%d").date()
        shift = {5: 2, 6: 1}.get(calendar.weekday(), 0)
        assert day == calendar.fromordinal(calendar.toordinal() + shift).isoformat()


def test_blank_text_and_control_characters(spark):
    # Made-up values with tabs, line breaks and a character that XML documents may not hold.
    rows = spark.createDataFrame([(" \t\n",), ("a\x01 & b",), ("",), (None,)], "v string")
    got = rows.select(is_missing(F.col("v"), True).alias("missing"), xml_escape(F.col("v")).alias("xml")).collect()
    assert [r.missing for r in got] == [True, False, True, True]
    assert [r.xml for r in got] == [" \t\n", "a &amp; b", "", ""]

"""The planted scenarios and boundary cases of the report, structuring and log jobs.

Every transaction, account and person in these rows is made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.feeds import profile, tx, write_feeds
from tillwatch.plans import cash_jobs, report_jobs

D = Decimal


def ordered(items):
    return sorted(items, key=lambda t: tuple((x is None, str(x)) for x in t))


def rows(df, *cols):
    return ordered(tuple(r[c] for c in cols) for r in df.collect())


def test_weekend_deposits_into_joint_account_roll_to_monday(spark):
    # C deposits on Saturday, Sunday and Monday into the account A and B own jointly.
    folder = write_feeds(
        spark,
        transactions=[
            tx("t1", "acc1", "C", "2024-01-06T10:00:00", "4000.00"),
            tx("t2", "acc1", "C", "2024-01-07T11:00:00.5", "4000.00"),
            tx("t3", "acc1", "C", "2024-01-08T09:00:00", "3000"),
        ],
        account_owners=[("acc1", "A", "PRIMARY"), ("acc1", "B", "JOINT")],
        customers=[profile("A"), profile("B")],
        non_customers=[profile("C", last="Courier")],
    )
    reports = report_jobs.cash_reports(spark, folder)
    got = rows(reports, "customer_id", "ctr_role", "date", "direction", "report_amount", "entity_amount")
    monday = date(2024, 1, 8)
    assert got == ordered(
        [
            ("A", "Primary Beneficiary", monday, "Cash-In", D("11000.00"), D("11000.00")),
            ("C", "Secondary Conductor", monday, "Cash-In", D("11000.00"), D("11000.00")),
            ("B", "Primary Beneficiary", monday, "Cash-In", D("11000.00"), D("11000.00")),
            ("C", "Secondary Conductor", monday, "Cash-In", D("11000.00"), D("11000.00")),
            ("C", "Primary Conductor", monday, "Cash-In", D("22000.00"), D("22000.00")),
            ("A", "Secondary Beneficiary", monday, "Cash-In", D("22000.00"), D("11000.00")),
            ("B", "Secondary Beneficiary", monday, "Cash-In", D("22000.00"), D("11000.00")),
        ]
    )
    assert reports.select("report_id").distinct().count() == 3
    primary_c = [r for r in reports.collect() if r.ctr_role == "Primary Conductor"][0]
    assert primary_c.transaction_ids == ["t1", "t1", "t2", "t2", "t3", "t3"]


def test_conductor_once_counts_each_movement_once(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("t1", "acc1", "C", "2024-01-06T10:00:00", "4000.00"),
            tx("t2", "acc1", "C", "2024-01-07T11:00:00", "4000.00"),
            tx("t3", "acc1", "C", "2024-01-08T09:00:00", "3000.00"),
        ],
        account_owners=[("acc1", "A", "PRIMARY"), ("acc1", "B", "JOINT")],
        customers=[profile("A"), profile("B")],
        non_customers=[profile("C")],
    )
    reports = report_jobs.cash_reports_conductor_once(spark, folder)
    conductor = [r for r in reports.collect() if r.ctr_role.endswith("Conductor") and r.ctr_role.startswith("Primary")]
    assert len(conductor) == 1
    assert conductor[0].report_amount == D("11000.00")
    assert conductor[0].transaction_ids == ["t1", "t2", "t3"]
    secondaries = rows(reports.filter("ctr_role = 'Secondary Beneficiary'"), "customer_id", "entity_amount")
    assert secondaries == [("A", D("11000.00")), ("B", D("11000.00"))]


def test_one_conductor_two_accounts(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("t1", "accX", "C", "2024-01-05T10:00:00", "5000.00", "WITHDRAWAL"),
            tx("t2", "accY", "C", "2024-01-05T12:00:00", "6000.00", "WITHDRAWAL"),
        ],
        account_owners=[("accX", "X", "PRIMARY"), ("accY", "Y", "PRIMARY")],
        customers=[profile("X"), profile("Y"), profile("C")],
    )
    got = rows(report_jobs.cash_reports(spark, folder), "customer_id", "ctr_role", "direction", "entity_amount")
    assert got == [
        ("C", "Primary Conductor", "Cash-Out", D("11000.00")),
        ("X", "Secondary Beneficiary", "Cash-Out", D("5000.00")),
        ("Y", "Secondary Beneficiary", "Cash-Out", D("6000.00")),
    ]


def test_missing_tin_in_person_gives_two_forms_four_rows(spark):
    folder = write_feeds(
        spark,
        transactions=[tx("t1", "acc1", "A", "2024-01-04T10:00:00", "12000.00")],
        account_owners=[("acc1", "A", "PRIMARY")],
        customers=[profile("A", tin=None)],
    )
    reports = report_jobs.cash_reports(spark, folder).collect()
    assert len(reports) == 4
    assert len({r.report_id for r in reports}) == 2
    assert {r.status for r in reports} == {"ACTION_REQUIRED"}


def test_business_date_boundaries(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("fri", "a", "c", "2024-01-05T23:59:59", "1.00"),
            tx("sat", "a", "c", "2024-01-06T00:00:00", "1.00"),
            tx("bad", "a", "c", "2024-02-30T10:00:00", "1.00"),
            tx("us", "a", "c", "03/05/2024 10:00", "1.00"),
            tx("nul", "a", "c", None, "1.00"),
        ],
    )
    got = dict((r.transaction_id, r.date) for r in cash_jobs.with_business_date(spark, folder).collect())
    assert got == {"fri": date(2024, 1, 5), "sat": date(2024, 1, 8), "bad": None, "us": None, "nul": None}


def test_threshold_is_strict_and_sums_are_exact(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("a1", "accA", "A", "2024-01-04T10:00:00", "10000.00"),
            tx("b1", "accB", "B", "2024-01-04T10:00:00", "10000.01"),
            tx("c1", "accC", "C", "2024-01-04T10:00:00", "4923.85"),
            tx("c2", "accC", "C", "2024-01-04T11:00:00", "4620.21"),
            tx("c3", "accC", "C", "2024-01-04T12:00:00", "455.94"),
        ],
        account_owners=[("accA", "A", "PRIMARY"), ("accB", "B", "PRIMARY"), ("accC", "C", "PRIMARY")],
    )
    got = rows(cash_jobs.report_triggers(spark, folder), "basis", "party_id", "report_amount")
    assert got == [("Beneficiary", "B", D("10000.01")), ("Conductor", "B", D("10000.01"))]


def test_null_conductor_and_exempt_owner(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("n1", "acc1", None, "2024-01-04T10:00:00", "12000.00"),
            tx("e1", "acc2", "C", "2024-01-04T10:00:00", "12000.00"),
        ],
        account_owners=[("acc1", "A", "PRIMARY"), ("acc2", "E", "PRIMARY")],
        customers=[profile("A"), profile("E", entity_type="LLC"), profile("C")],
        exemptions=[("E", "PHASE_I", date(2025, 12, 31))],
    )
    got = rows(report_jobs.cash_reports(spark, folder), "customer_id", "ctr_role")
    assert got == [
        ("A", "Primary Beneficiary"),
        ("C", "Primary Conductor"),
        ("C", "Secondary Conductor"),
    ]
    parties = rows(report_jobs.report_parties(spark, folder), "customer_id", "ctr_role")
    assert (None, "Secondary Conductor") in parties


def test_directions_never_net_and_unowned_accounts_drop(spark):
    folder = write_feeds(
        spark,
        transactions=[
            tx("in", "acc1", "A", "2024-01-04T10:00:00", "6000.00", "DEPOSIT"),
            tx("out", "acc1", "A", "2024-01-04T11:00:00", "6000.00", "WITHDRAWAL"),
            tx("lost", "acc9", "Z", "2024-01-04T12:00:00", "12000.00", "DEPOSIT"),
        ],
        account_owners=[("acc1", "A", "PRIMARY")],
        customers=[profile("A"), profile("Z")],
    )
    assert cash_jobs.report_triggers(spark, folder).count() == 0
    totals = rows(cash_jobs.daily_cash_totals(spark, folder), "basis", "party_id", "direction", "total_amount")
    assert ("Beneficiary", "A", "Cash-In", D("6000.00")) in totals
    assert ("Beneficiary", "A", "Cash-Out", D("6000.00")) in totals
    assert all(t[1] != "Z" for t in totals)
    unowned = rows(cash_jobs.unowned_cash_movements(spark, folder), "transaction_id", "amount")
    assert unowned == [("lost", D("12000.00"))]

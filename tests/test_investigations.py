"""Investigation jobs against plain simulations of what they compute.

Every person, account and amount built here is made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.feeds import tx, write_feeds
from tests.oracle import diff
from tillwatch.operators import cash, courier_rank, deposit_patterns, period_stats, persons, reports
from tillwatch.plans import audit_jobs, context, investigation_jobs
from tillwatch.sources.workspace import Workspace

FOLDERS = ["sf0.01", "odd", "busy"]


@pytest.fixture(scope="module")
def busy(spark):
    """A few accounts with many movements, at times at the same moment, over 60 days."""
    pick = random.Random(5)
    start = datetime(2024, 1, 1)
    rows = []
    for k in range(1500):
        at = start + timedelta(days=pick.randrange(60), seconds=pick.choice([0, 3600, 7200, pick.randrange(86400)]), microseconds=pick.choice([0, 900000]))
        account = pick.choice(["a", "a", "a", "b", "c", None])
        kind = pick.choice(["DEPOSIT", "DEPOSIT", "WITHDRAWAL"])
        rows.append(tx(f"t{k // 2 if k % 50 == 0 else k}", account, pick.choice(["p", "q", None]), at.isoformat(), str(pick.choice([0, 5, 10, 200, 12000, 33.25])), kind))
    return write_feeds(spark, transactions=rows)


def folder(name, data_root, busy):
    return busy if name == "busy" else os.path.join(data_root, name)


def queue(moves):
    """First in, first out, one movement at a time."""
    held, found = defaultdict(deque), Counter()
    key = lambda m: (m.timestamp, m.direction == "Cash-Out", m.transaction_id, m.amount, m.conductor_id is not None, m.conductor_id or "")
    for m in sorted((m for m in moves if m.account_id is not None), key=key):
        if m.direction == "Cash-In":
            held[m.account_id].append([m, m.amount])
            continue
        left = m.amount
        while left and held[m.account_id]:
            deposit, rest = held[m.account_id][0]
            part = min(rest, left)
            if part:
                seconds = (m.timestamp - deposit.timestamp) // timedelta(seconds=1)
                found[m.account_id, deposit.transaction_id, m.transaction_id, deposit.conductor_id, m.conductor_id, part, seconds] += 1
            left -= part
            if part == rest:
                held[m.account_id].popleft()
            else:
                held[m.account_id][0][1] = rest - part
    return found


@pytest.mark.parametrize("name", FOLDERS)
def test_turnover_equals_a_queue(spark, data_root, busy, name):
    data_dir = folder(name, data_root, busy)
    got = Counter(tuple(r) for r in investigation_jobs.cash_turnover(spark, data_dir).collect())
    want = queue(cash.cash_movements(context.feeds(spark, data_dir).transactions, "timestamp").collect())
    assert got == want, diff(got, want)
    assert want or name == "odd"


def shifts(daily):
    """The excess of every account, day by day, in exact fractions of a 56th."""
    accounts = defaultdict(dict)
    for account, day, amount in daily:
        if account is not None:
            accounts[account][day] = amount
    final = max(max(days) for days in accounts.values())
    found = {}
    for account, days in accounts.items():
        first = min(days)
        if (final - first).days + 1 <= 28:
            continue
        before = sum((a for d, a in days.items() if d < first + timedelta(28)), Decimal(0))
        excess, zero, day = Decimal(0), first + timedelta(27), first + timedelta(28)
        while day <= final:
            excess = max(excess + 56 * min(days.get(day, Decimal(0)), Decimal(10000)) - 3 * before, Decimal(0))
            zero = day if excess == 0 else zero
            day += timedelta(1)
        if excess > 56 * 10000:
            change = zero + timedelta(1)
            after = sum(a for d, a in days.items() if d >= change)
            found[account] = (change, float(before) / 28, float(after) / ((final - change).days + 1), float(excess) / 56)
    return found


@pytest.mark.parametrize("name", FOLDERS)
def test_shifts_equal_a_daily_loop(spark, data_root, busy, name):
    data_dir = folder(name, data_root, busy)
    got = {r.account_id: tuple(r)[1:] for r in investigation_jobs.deposit_shifts(spark, data_dir).collect()}
    deposits = context.feeds(spark, data_dir).transactions.where("is_cash AND transaction_type = 'DEPOSIT' AND timestamp IS NOT NULL AND amount IS NOT NULL")
    want = shifts(deposits.selectExpr("account_id", "to_date(timestamp) d", "amount").groupBy("account_id", "d").agg({"amount": "sum"}).collect())
    assert {a: r[0] for a, r in got.items()} == {a: r[0] for a, r in want.items()}
    for account, row in want.items():
        assert got[account][1:] == pytest.approx(row[1:], rel=1e-9)
    assert want or name == "busy"


def test_shift_begins_after_a_quiet_month(spark):
    """A steady account, one that rises for good, and one that has a single very large day."""
    first = date(2024, 1, 1)
    rows = [(a, first + timedelta(k), Decimal(100)) for a in "xyz" for k in range(0, 60, 2)]
    rows += [("y", first + timedelta(k), Decimal(3000)) for k in range(41, 60, 2)] + [("z", first + timedelta(51), Decimal(90000))]
    found = deposit_patterns.deposit_shifts(spark.createDataFrame(rows, "account_id string, date date, daily_amount decimal(28,2)")).collect()
    # The usual deposit on the eve of the rise is already above the daily loss.
    assert [(r.account_id, r.change_date, r.level_before) for r in found] == [("y", first + timedelta(40), pytest.approx(50))]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_courier_rank_equals_matrix_solution(spark, data_root, name):
    f = context.feeds(spark, os.path.join(data_root, name))
    links = courier_rank.third_party_links(context.movements(f), f.account_owners).collect()
    nodes = {n: k for k, n in enumerate(sorted({("conductor", r.conductor_id) for r in links} | {("account", r.account_id) for r in links}))}
    weights = np.zeros((len(nodes), len(nodes)))
    for r in links:
        a, b = nodes["conductor", r.conductor_id], nodes["account", r.account_id]
        weights[a, b] = weights[b, a] = float(r.amount)
    steps = 0.85 * (weights / weights.sum(1, keepdims=True)).T
    want = np.linalg.solve(np.eye(len(nodes)) - steps, np.full(len(nodes), 0.15 / len(nodes)))
    got = {(r.node_type, r.node_id): r.score for r in investigation_jobs.courier_rank(spark, os.path.join(data_root, name)).collect()}
    assert got.keys() == nodes.keys()
    assert sum(got.values()) == pytest.approx(1, abs=1e-9)
    assert max(abs(got[n] / want[k] - 1) for n, k in nodes.items()) < 1e-4


def test_courier_rank_without_links(spark):
    links = spark.createDataFrame([], "conductor_id string, account_id string, amount decimal(28,2)")
    assert courier_rank.courier_rank(links, Workspace(spark, "test")).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_period_stats_near_exact_counts(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    f = context.feeds(spark, data_dir)
    rows = reports.drop_exempt(context.parties(f), f.exemptions).select("report_id", "customer_id", "date", "direction").collect()
    months = sorted({r.date.replace(day=1) for r in rows})
    got = {(r.month_from, r.month_to): tuple(r)[2:] for r in audit_jobs.period_report_stats(spark, data_dir).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (start, end), counts in got.items():
        inside = [r for r in rows if start <= r.date.replace(day=1) <= end]
        exact = [len({r.report_id for r in inside})] + [len({r.customer_id for r in inside if r.direction in d}) for d in (("Cash-In", "Cash-Out"), ("Cash-In",), ("Cash-Out",))]
        assert counts[0] == exact[0]
        assert all(abs(c - e) <= max(1, 0.05 * e) for c, e in zip(counts, exact))


def test_summaries_merge_without_counting_a_person_twice(spark):
    rows = [("r1", "p", date(2024, 1, 31), "Cash-In"), ("r2", "p", date(2024, 2, 1), "Cash-Out"), ("r2", None, date(2024, 2, 1), "Cash-Out")]
    summaries = period_stats.daily_summaries(spark.createDataFrame(rows, "report_id string, customer_id string, date date, direction string"))
    found = {(r.month_from.month, r.month_to.month): tuple(r)[2:] for r in period_stats.period_stats(summaries).collect()}
    assert found == {(1, 1): (1, 1, 1, 0), (2, 2): (1, 2, 0, 2), (1, 2): (2, 2, 1, 2)}


def swap(pick, text):
    k = pick.randrange(len(text) - 1)
    return text[:k] + text[k + 1] + text[k] + text[k + 2 :]


def papers(pick, count):
    """Checks of ``count`` people, a fifth of them under two or three ids, with relatives and slips of the pen."""
    part = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "to", "vi", "zu", "dan", "fer", "gol", "hin"]
    word = lambda: "".join(pick.choice(part) for _ in range(pick.choice([2, 3]))).capitalize()
    rows, truth, number = [], {}, 0
    last, address = word(), "1 Old Rd"
    for person in range(count):
        if person % 10:
            last, address = word(), f"{pick.randrange(90000)} {word()} St"
        first, dob, tin = word(), date(1940, 1, 1) + timedelta(pick.randrange(22000)), f"9{pick.randrange(10**8):08d}"
        for _ in range(pick.choice([1, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
            number += 1
            truth[f"id{number:06d}"] = person
            names = [first, last]
            if pick.random() < 0.1:
                names[0] = swap(pick, names[0])
            if pick.random() < 0.05:
                names = names[::-1]
            if pick.random() < 0.1:
                names = [n.upper() for n in names]
            born = date(dob.year, dob.day, dob.month) if dob.day <= 12 and pick.random() < 0.03 else dob
            paper_tin = pick.choices([tin, f"{tin[:3]}-{tin[3:5]}-{tin[5:]}", swap(pick, tin), None, " "], [40, 45, 4, 8, 3])[0]
            where = address if pick.random() < 0.7 else f"{pick.randrange(90000)} {word()} Ave"
            rows.append((number, f"id{number:06d}", *names, born if pick.random() < 0.96 else None, paper_tin, where, "01234"))
    return rows, truth


def pairs_of(groups):
    members = defaultdict(list)
    for member, group in groups.items():
        members[group].append(member)
    return {(a, b) for m in members.values() for a in m for b in m if a < b}


CHECK = "check_id long, customer_id string, first_name string, last_name string, dob date, tin string, address string, zip string"


def test_people_with_several_ids_are_found(spark):
    rows, truth = papers(random.Random(3), 3000)
    found = persons.same_person_profiles(spark.createDataFrame(rows, CHECK), Workspace(spark, "test")).collect()
    assert {r.customer_id for r in found} == truth.keys() and len(found) == len(truth)
    got, want = pairs_of({r.customer_id: r.person_id for r in found}), pairs_of(truth)
    assert len(got & want) / len(got) > 0.98
    assert len(got & want) / len(want) > 0.97
    sizes = Counter(r.person_id for r in found)
    for r in found:
        assert r.id_count == sizes[r.person_id] and r.person_id <= r.customer_id
        assert (r.link_probability is None) == (r.id_count == 1)


def test_equal_papers_always_share_a_person(spark):
    """Also where very many ids have the same papers, and in a table too small to learn from."""
    same = [(k, f"id{k:04d}", [" Ann", "ANN"][k % 2], "Lee ", date(1990, 1, 2), "900-00-0001", f"{k} Some St", None) for k in range(400)]
    other = [(900, "x1", "Bo", "Ek", None, None, None, None), (901, "x2", "Bo", "Ek", None, " ", "", None), (902, "x2", None, None, None, None, None, None)]
    found = {r.customer_id: r for r in persons.same_person_profiles(spark.createDataFrame(same + other, CHECK), Workspace(spark, "test")).collect()}
    assert {found[r[1]].person_id for r in same} == {"id0000"} and found["id0399"].id_count == 400
    assert [found[i].person_id for i in ("x1", "x2")] == ["x1", "x2"]
    few = persons.same_person_profiles(spark.createDataFrame(same[:2], CHECK), Workspace(spark, "test")).collect()
    assert {r.person_id for r in few} == {"id0000"}
    assert persons.same_person_profiles(spark.createDataFrame([], CHECK), Workspace(spark, "test")).collect() == []


def test_estimated_weights_tell_the_groups_apart():
    """Pairs drawn from two known groups give back their shares."""
    patterns = [({"names": 4, "dob": 2, "tin": 2, "address": 1}, 900), ({"names": 4, "dob": 2, "tin": None, "address": 0}, 100), ({"names": 1, "dob": 0, "tin": 0, "address": 1}, 3000)]
    weights = persons.fit_weights(patterns)
    assert weights.same == pytest.approx(0.25, abs=0.02)
    assert [round(weights.probability(p)) for p, _ in patterns] == [1, 1, 0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merged_identities_equal_plain_sums(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    f = context.feeds(spark, data_dir)
    people = {r.customer_id: r.person_id for r in investigation_jobs.same_person_profiles(spark, data_dir).collect()}
    owners = defaultdict(set)
    for r in f.account_owners.collect():
        owners[r.account_id].add(r.customer_id)
    reported = {(r.basis, people.get(r.party_id), r.date, r.direction) for r in cash.report_triggers(context.daily_totals(f)).collect()}
    sums, ids = Counter(), defaultdict(set)
    for m in context.movements(f).collect():
        if m.account_id not in owners:
            continue
        for basis, involved in (("Beneficiary", owners[m.account_id]), ("Conductor", {m.conductor_id})):
            for person in {people[i] for i in involved if i in people}:
                key = (basis, person, m.date, m.direction)
                sums[key] += m.amount
                ids[key] |= {i for i in involved if people.get(i) == person}
    want = {(*k, total, len(ids[k])) for k, total in sums.items() if total > 10000 and k not in reported}
    got = [tuple(r) for r in investigation_jobs.merged_identity_reports(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want)
    assert all(r[5] > 1 for r in got)

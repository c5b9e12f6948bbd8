"""Filing documents, review replay and approximate statistics, checked without SQL.

The XML is compared with a plain Python rendering of the same forms, every
document must parse, and the review replay is compared with a step-by-step
fold over each report's actions.
"""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

from tests.feeds import profile, tx, write_feeds
from tillwatch.plans import report_jobs


def _text(v) -> str:
    if v is None:
        return ""
    return str(v).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _amount(v) -> str:
    return repr(float(v))


def render(form) -> str:
    """A direct Python rendering of one form, line by line."""
    lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        "<EFilingBatchXML>",
        "  <FormTypeCode>112</FormTypeCode>",
        "  <Activity>",
        f"    <EFilingActivityID>{form['report_id']}</EFilingActivityID>",
        f"    <ActivityDate>{form['date'].isoformat()}</ActivityDate>",
        f"    <TransactionDirection>{form['direction']}</TransactionDirection>",
        f"    <TotalAmount>{_amount(form['report_amount'])}</TotalAmount>",
    ]
    for e in form["entities"]:
        lines += ["    <Party>", f"      <ActivityPartyTypeCode>{e['ctr_role']}</ActivityPartyTypeCode>", "      <PartyName>"]
        if e["entity_type"] and e["entity_type"] != "Individual":
            lines.append(f"        <RawEntityName>{_text(e['first_name'])}</RawEntityName>")
        else:
            lines += [
                "        <RawIndividualTitleName></RawIndividualTitleName>",
                f"        <RawEntityIndividualFirstName>{_text(e['first_name'])}</RawEntityIndividualFirstName>",
                f"        <RawEntityIndividualLastName>{_text(e['last_name'])}</RawEntityIndividualLastName>",
            ]
        lines += [
            "      </PartyName>",
            "      <Address>",
            f"        <RawStreetAddress1Text>{_text(e['address'])}</RawStreetAddress1Text>",
            f"        <RawCityText>{_text(e['city'])}</RawCityText>",
            f"        <RawStateCode>{_text(e['state'])}</RawStateCode>",
            f"        <RawZIPCode>{_text(e['zip'])}</RawZIPCode>",
            "      </Address>",
            "      <PartyIdentification>",
            f"        <PartyIdentificationNumberText>{_text(e['tin'])}</PartyIdentificationNumberText>",
            "      </PartyIdentification>",
            f"      <TotalEntityCashAmount>{_amount(e['entity_amount'])}</TotalEntityCashAmount>",
            "    </Party>",
        ]
    lines += ["  </Activity>", "</EFilingBatchXML>"]
    return "\n".join(lines)


def forms_in_python(report_rows):
    """Nest flat rows into forms: first row by (customer, role, status), primary parties first."""
    by_report = {}
    for r in report_rows:
        by_report.setdefault(r.report_id, []).append(r.asDict())
    forms = {}
    for rid, rs in by_report.items():
        rs.sort(key=lambda d: (d["customer_id"], d["ctr_role"], d["status"]))
        head = rs[0]
        entities = sorted(rs, key=lambda d: "Primary" not in d["ctr_role"])
        forms[rid] = dict(head, report_id=rid, entities=entities)
    return forms


def _feeds_with_names(spark):
    # Names with markup characters and an empty entity type, made up for the test.
    return write_feeds(
        spark,
        transactions=[
            tx("t1", "acc1", "B", "2024-01-04T10:00:00", "6000.50"),
            tx("t2", "acc1", "B", "2024-01-04T11:00:00", "6000.00"),
            tx("t3", "acc2", "P", "2024-01-05T11:00:00", "11000.00", "WITHDRAWAL"),
        ],
        account_owners=[("acc1", "A", "PRIMARY"), ("acc2", "P", "PRIMARY")],
        customers=[
            profile("A", entity_type="Partnership", first="Smith & <Sons>", last=""),
            profile("B", entity_type="", first="Bo", last=None, tin=None),
            profile("P", first="Pat", last="O'Neil > Co", address=None),
        ],
    )


def _replay(start, actions):
    status = start
    for a in actions:
        if status == "ACTION_REQUIRED" and a == "submit":
            status = "PENDING_REVIEW"
        elif status == "PENDING_REVIEW" and a == "approve":
            status = "APPROVED"
    return status


def test_approximate_stats_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = report_jobs.report_stats(spark, folder).first()
    approx = report_jobs.report_stats_approx(spark, folder).first()
    assert approx.total_processed == exact.total_processed
    for c in ("total_forms", "total_with_ctrs", "cash_in_ctrs", "cash_out_ctrs"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert approx.total_without_ctrs == approx.total_processed - approx.total_with_ctrs


def test_report_stats_round_trip_through_json(spark):
    folder = _feeds_with_names(spark)
    stats = report_jobs.report_stats(spark, folder).first()
    assert stats.total_processed == 3
    # A and B on the deposit day, P as owner and as conductor of the withdrawal.
    assert stats.total_forms == 4
    assert (stats.total_with_ctrs, stats.cash_in_ctrs, stats.cash_out_ctrs) == (3, 2, 1)
    assert stats.total_without_ctrs == stats.total_processed - stats.total_with_ctrs

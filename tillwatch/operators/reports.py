"""Currency transaction reports: triggers, parties, exemptions and identity.

A report opens for every party-day-direction whose cash total exceeds the
threshold. Its primary party is the subject of the total; every counterparty in
its evidence (the conductors on a beneficiary's report, the owners on a
conductor's) is a secondary party with its own sum and transaction ids.

Totals come first and ids last. Movements joined to their owners are written once
as long-form evidence; sums per trigger key, with partial sums in each task, find
the few totals above the threshold; only the evidence behind those is joined back
and has its ids gathered, per counterparty and then for the primary party. A busy
courier's day is split by the join and never meets in one task as single rows.
Most evidence is behind no trigger and is left out before the join moves any rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import model
from tillwatch.functions import is_missing, report_id
from tillwatch.model import ReportRules
from tillwatch.operators.cash import TOTAL_KEY, attribute_to_owners, party_rows

# Evidence-row kinds: counted in the total and listed as a counterparty, or only one of the two.
BOTH, TOTAL_ONLY, COUNTERPARTY_ONLY = "both", "total", "counterparty"

#: Bits in which trigger keys are marked, 64 to a row: at most a million rows, however many triggers.
MARKS = 1 << 26


def evidence_rows(
    movements: DataFrame, owners: DataFrame, exemptions: DataFrame, rules: ReportRules = ReportRules()
) -> DataFrame:
    """Evidence rows behind every possible report, with their ``kind``.

    Columns: ``basis, party_id, counterparty_id, date, direction, amount,
    transaction_id, kind``; the party is never null.
    """
    if rules.conductor_once:
        rows = _conductor_once_rows(movements, owners)
    else:
        rows = party_rows(attribute_to_owners(movements, owners)).withColumn("kind", F.lit(BOTH))
    rows = rows.filter(F.col("party_id").isNotNull())
    if rules.exempt_before_trigger:
        exempt = exemptions.select(F.col("customer_id").alias("party_id"))
        rows = rows.join(exempt, "party_id", "left_anti")
    return rows


def _conductor_once_rows(movements: DataFrame, owners: DataFrame) -> DataFrame:
    """Evidence rows in which a conductor's total counts each movement once.

    An account is listed once more beside its owners. The owners still name the
    secondary beneficiaries; the account's own row carries the conductor's total, so
    one pass over the movements gives both.
    """
    listed = owners.select("account_id", "customer_id", F.lit(False).alias("is_account"))
    accounts = owners.select("account_id").distinct()
    listed = listed.union(accounts.select("account_id", F.lit(None).cast("string"), F.lit(True)))

    def row(basis: str, party: str, counterparty: str, kind: str) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            F.col(party).alias("party_id"),
            F.col(counterparty).alias("counterparty_id"),
            F.lit(kind).alias("kind"),
        )

    total = F.array(row(model.CONDUCTOR, "conductor_id", "customer_id", TOTAL_ONLY))
    shares = F.array(
        row(model.BENEFICIARY, "customer_id", "conductor_id", BOTH),
        row(model.CONDUCTOR, "conductor_id", "customer_id", COUNTERPARTY_ONLY),
    )
    rows = F.inline(F.when(F.col("is_account"), total).otherwise(shares))
    return movements.join(listed, "account_id").select(rows, "date", "direction", "amount", "transaction_id")


def triggers(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Trigger keys whose total exceeds the threshold, with their ``report_amount``."""
    counted = evidence.filter(F.col("kind") != COUNTERPARTY_ONLY)
    totals = counted.groupBy(*TOTAL_KEY).agg(F.sum("amount").cast(model.TOTAL).alias("report_amount"))
    return totals.filter(F.col("report_amount") > F.lit(rules.threshold))


def fresh_triggers(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """The ``triggers`` whose evidence grew: those with a row that is ``fresh``."""
    counted = evidence.filter(F.col("kind") != COUNTERPARTY_ONLY)
    totals = counted.groupBy(*TOTAL_KEY).agg(F.sum("amount").cast(model.TOTAL).alias("report_amount"), F.bool_or("fresh").alias("fresh"))
    return totals.filter(F.col("fresh") & (F.col("report_amount") > F.lit(rules.threshold))).drop("fresh")


def triggered_evidence(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """The evidence rows behind every trigger, with its ``report_amount``.

    ``evidence`` is read twice and best comes from a written table.
    """
    return evidence_behind(triggers(evidence, rules), evidence)


def evidence_behind(found: DataFrame, evidence: DataFrame) -> DataFrame:
    """The evidence rows of the triggers ``found``, with the triggers' columns.

    Each trigger sets the bit that its key hashes to. The bits are few enough to send
    everywhere, and evidence whose bit is not set has no trigger and is never moved;
    the join on the keys drops the rest that only share a bit with one.
    """
    # The join needs whole keys. Said here, both uses of the triggers read the same sums.
    found = found.filter(reduce(and_, [F.col(c).isNotNull() for c in TOTAL_KEY]))
    place = F.xxhash64(*TOTAL_KEY).bitwiseAND(F.lit(MARKS - 1))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = found.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    marked = evidence.join(F.broadcast(marks), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")
    # Triggers are far fewer than their evidence: hashed, they spare a sort of it.
    return marked.join(found.hint("shuffle_hash"), TOTAL_KEY)


def triggered_groups(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Triggered evidence by counterparty: one row per trigger key, counterparty and kind.

    ``amount`` is the group's sum and ``ids`` its transactions.
    """
    return grouped_evidence(triggered_evidence(evidence, rules))


def grouped_evidence(triggered: DataFrame) -> DataFrame:
    """Evidence rows with their trigger's ``report_amount`` as groups (see ``triggered_groups``)."""
    return triggered.groupBy(*TOTAL_KEY, "report_amount", "counterparty_id", "kind").agg(
        F.sum("amount").alias("amount"), F.collect_list("transaction_id").alias("ids")
    )


def cited_transactions(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Each party of each report with the transactions it is cited with, one row per id.

    The long form of the id lists in ``report_parties``: ``report_id, customer_id,
    ctr_role, date, transaction_id``.
    """
    rows = _with_report_id(triggered_evidence(evidence, rules))
    sides = F.array(
        F.struct(F.col("party_id").alias("customer_id"), primary_role().alias("ctr_role"), F.lit(COUNTERPARTY_ONLY).alias("unless")),
        F.struct(F.col("counterparty_id").alias("customer_id"), secondary_role().alias("ctr_role"), F.lit(TOTAL_ONLY).alias("unless")),
    )
    cited = rows.select("report_id", "date", "transaction_id", "kind", F.inline(sides)).filter(F.col("kind") != F.col("unless"))
    return cited.select("report_id", "customer_id", "ctr_role", "date", "transaction_id").distinct()


def party_keys(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Who is named on which report, without amounts or ids: ``report_id, customer_id, date, direction``."""
    return named_parties(triggered_evidence(evidence, rules))


def named_parties(triggered: DataFrame) -> DataFrame:
    """As ``party_keys``, from triggered evidence or its counterparty groups, which name the same parties."""
    named = F.when(F.col("kind") == BOTH, F.array("party_id", "counterparty_id")).when(F.col("kind") == TOTAL_ONLY, F.array("party_id"))
    named = F.explode(F.coalesce(named, F.array("counterparty_id"))).alias("customer_id")
    return _with_report_id(triggered.select(*TOTAL_KEY, named).distinct()).select("report_id", "date", "direction", "customer_id")


def primary_role() -> Column:
    """The role of the party whose total opened the report."""
    return F.when(F.col("basis") == model.BENEFICIARY, model.PRIMARY_BENEFICIARY).otherwise(model.PRIMARY_CONDUCTOR)


def secondary_role() -> Column:
    """The role of the other parties in its evidence."""
    return F.when(F.col("basis") == model.BENEFICIARY, model.SECONDARY_CONDUCTOR).otherwise(model.SECONDARY_BENEFICIARY)


def _with_report_id(df: DataFrame) -> DataFrame:
    return df.withColumn("report_id", report_id(F.col("basis"), F.col("direction"), F.col("date"), F.col("party_id")))


def report_parties(
    movements: DataFrame, owners: DataFrame, exemptions: DataFrame, rules: ReportRules = ReportRules()
) -> DataFrame:
    """Every party of every report, before exemptions and identity.

    One row per report, party and role: the primary (``entity_amount`` equals
    ``report_amount`` and its ids are all the evidence) and each counterparty
    with its own sum and ids. Id lists are ascending with repeats kept.
    """
    return parties_from_evidence(evidence_rows(movements, owners, exemptions, rules), rules)


def parties_from_evidence(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Report party rows from evidence rows (see ``evidence_rows``).

    The counterparty groups feed both the primary and the secondary rows; a
    caller reading the result more than once should write the groups first
    and use ``parties_from_groups`` on the written table.
    """
    return parties_from_groups(triggered_groups(evidence, rules))


def parties_from_groups(groups: DataFrame) -> DataFrame:
    """Report party rows from triggered counterparty groups (see ``triggered_groups``)."""
    return _with_report_id(keyed_parties(groups)).select(*model.PARTY_COLUMNS)


def keyed_parties(groups: DataFrame) -> DataFrame:
    """Report party rows that carry their trigger key in place of the report id made from it.

    Ids are long and don't compress, so rows still to be joined go without them.

    Each counterparty group becomes its secondary row as it streams past, and
    only the primary's id list is gathered per trigger, so no trigger ever
    holds its counterparties in one row. Best fed from a written groups table,
    which both branches then read instead of recomputing the groups.
    """
    primary = (
        groups.filter(F.col("kind") != COUNTERPARTY_ONLY)
        .groupBy(*TOTAL_KEY, "report_amount")
        .agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("transaction_ids"))
        .select(
            *TOTAL_KEY,
            F.col("party_id").alias("customer_id"),
            primary_role().alias("ctr_role"),
            "report_amount",
            F.col("report_amount").alias("entity_amount"),
            "transaction_ids",
        )
    )
    secondary = groups.filter(F.col("kind") != TOTAL_ONLY).select(
        *TOTAL_KEY,
        F.col("counterparty_id").alias("customer_id"),
        secondary_role().alias("ctr_role"),
        "report_amount",
        F.col("amount").alias("entity_amount"),
        F.array_sort("ids").alias("transaction_ids"),
    )
    return primary.unionByName(secondary)


def trigger_evidence(evidence: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """The evidence of each trigger in long form, one row per movement and owner row.

    Suited to parties too busy for one id list: nothing is collected, the
    trigger keys are joined back to the evidence rows.
    """
    rows = triggered_evidence(evidence.filter(F.col("kind") != COUNTERPARTY_ONLY), rules)
    return _with_report_id(rows).select("report_id", "transaction_id", "counterparty_id", "amount")


def exemption_windows(exemptions: DataFrame) -> DataFrame:
    """Per exempt customer, the last date the exemption covers (null: no end)."""
    far = F.lit("9999-12-31").cast("date")
    return exemptions.groupBy("customer_id").agg(F.max(F.coalesce("expiration_date", far)).alias("exempt_until"))


def drop_exempt(rows: DataFrame, exemptions: DataFrame, honour_expiry: bool = False) -> DataFrame:
    """Removes party rows of exempt customers, in any role; amounts stay.

    With ``honour_expiry`` a row goes only while an exemption still covers the
    report's business date.
    """
    if not honour_expiry:
        return rows.join(exemptions.select("customer_id"), "customer_id", "left_anti")
    until = exemption_windows(exemptions).withColumnRenamed("customer_id", "exempt_customer_id")
    cond = (F.col("customer_id") == F.col("exempt_customer_id")) & (F.col("date") <= F.col("exempt_until"))
    return rows.join(until, cond, "left_anti")


def enrich_parties(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds identity columns; a party with no profile (or a null id) drops out.

    Every matching profile row gives a row, so repeated profiles repeat parties.
    """
    return rows.join(directory.select("customer_id", *model.IDENTITY_COLUMNS), "customer_id")


def lacks_data(strict: bool = False) -> Column:
    """Whether a profile's TIN or address is missing; blank text is missing only if ``strict``."""
    return is_missing(F.col("tin"), strict) | is_missing(F.col("address"), strict)


def flag_incomplete(parties: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds ``incomplete``: true on every row of a report that names a party whose profile lacks data.

    ``parties`` are as ``keyed_parties`` gives them, without identity yet, so the flag
    is joined to short rows, and only the keys of incomplete reports are gathered.
    """
    lacking = directory.filter(lacks_data(strict=True)).select("customer_id")
    keys = parties.join(lacking, "customer_id", "left_semi").select(*TOTAL_KEY).distinct()
    return parties.join(keys.withColumn("incomplete", F.lit(True)), TOTAL_KEY, "left")


def validate_parties(rows: DataFrame, missing: Column) -> DataFrame:
    """Sets ``status``: ``ACTION_REQUIRED`` where data are ``missing``."""
    return rows.withColumn("status", F.when(missing, F.lit(model.ACTION_REQUIRED)).otherwise(F.lit(model.PENDING_REVIEW)))


def cash_reports(
    movements: DataFrame,
    owners: DataFrame,
    exemptions: DataFrame,
    directory: DataFrame,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """The flat report table: one row per report, party and role, with identity and status."""
    groups = triggered_groups(evidence_rows(movements, owners, exemptions, rules), rules)
    return finish_reports(keyed_parties(groups), exemptions, directory, rules)


def finish_reports(
    parties: DataFrame, exemptions: DataFrame, directory: DataFrame, rules: ReportRules = ReportRules()
) -> DataFrame:
    """Report parties (see ``keyed_parties``) to flat report rows: exemptions dropped, identity added, status set.

    By default a row needs action if its own party's TIN or address is null. With
    strict validation blank text is missing too, and an incomplete party flags every
    row of its report.
    """
    kept = drop_exempt(parties, exemptions, rules.honour_expiry)
    missing = lacks_data()
    if rules.strict_validation:
        kept, missing = flag_incomplete(kept, directory), F.col("incomplete")
    enriched = _with_report_id(enrich_parties(kept, directory))
    return validate_parties(enriched, missing).select(*model.REPORT_COLUMNS)


def sort_reports(reports: DataFrame) -> DataFrame:
    """The flat table in written order: by party, then role."""
    return reports.orderBy("customer_id", "ctr_role")


def report_stats(
    parties: DataFrame,
    exemptions: DataFrame,
    directory: DataFrame,
    rules: ReportRules = ReportRules(),
    approximate: bool = False,
) -> DataFrame:
    """Summary statistics of the report job as one row.

    Counted over the party rows (or ``party_keys``) left after exemptions and
    before identity matching; a null party counts as one value. The directory is only counted,
    as a scalar subquery, so its rows never enter the distinct-count shuffle.
    """
    kept = drop_exempt(parties, exemptions, rules.honour_expiry).select("report_id", F.struct("customer_id").alias("party"), "direction")
    if approximate:
        def distinct(c):
            return F.approx_count_distinct(c, 0.01)
    else:
        def distinct(c):
            return F.count_distinct(c)
    processed = directory.select(F.count(F.lit(1))).scalar()
    stats = kept.agg(
        distinct(F.col("report_id")).alias("total_forms"),
        distinct(F.col("party")).alias("total_with_ctrs"),
        distinct(F.when(F.col("direction") == model.CASH_IN, F.col("party"))).alias("cash_in_ctrs"),
        distinct(F.when(F.col("direction") == model.CASH_OUT, F.col("party"))).alias("cash_out_ctrs"),
    )
    return stats.select(
        processed.cast("long").alias("total_processed"),
        F.col("total_forms").cast("long").alias("total_forms"),
        F.col("total_with_ctrs").cast("long").alias("total_with_ctrs"),
        (processed - F.col("total_with_ctrs")).cast("long").alias("total_without_ctrs"),
        F.col("cash_in_ctrs").cast("long").alias("cash_in_ctrs"),
        F.col("cash_out_ctrs").cast("long").alias("cash_out_ctrs"),
    )


def exempt_party_rows(parties: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Party rows the exempt-person list removes, with the exemption that applied."""
    listed = exemptions.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("phase_type")).alias("phase_types"),
        F.max("expiration_date").alias("latest_expiration"),
    )
    return parties.join(listed, "customer_id").select(*model.PARTY_COLUMNS, "phase_types", "latest_expiration")


def expired_exemptions_applied(parties: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Party rows removed although every exemption of the party had expired by the report date."""
    listed = exemptions.groupBy("customer_id").agg(
        F.max(F.col("expiration_date").isNull().cast("int")).alias("open_ended"),
        F.max("expiration_date").alias("latest_expiration"),
    )
    joined = parties.join(listed, "customer_id")
    return joined.filter((F.col("open_ended") == 0) & (F.col("latest_expiration") < F.col("date"))).select(
        "report_id", "customer_id", "ctr_role", "date", "latest_expiration"
    )


def unidentified_parties(parties: DataFrame, exemptions: DataFrame, directory: DataFrame) -> DataFrame:
    """Party rows that survive exemptions but match no profile (a null id never matches)."""
    kept = drop_exempt(parties, exemptions)
    return kept.join(directory.select("customer_id"), "customer_id", "left_anti").select(*model.PARTY_COLUMNS)


def forms_without_primary(reports: DataFrame) -> DataFrame:
    """Reports left with no primary party once exemptions and identity removed rows."""
    is_primary = F.col("ctr_role").isin(model.PRIMARY_BENEFICIARY, model.PRIMARY_CONDUCTOR).cast("int")
    per_report = reports.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("entity_count"), F.max(is_primary).alias("has_primary")
    )
    return per_report.filter(F.col("has_primary") == 0).select("report_id", "entity_count")

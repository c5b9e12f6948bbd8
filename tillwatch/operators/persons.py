"""Persons behind customer ids: which ids belong to one person, by what their papers say.

Identity checks are compared in candidate pairs that share two traits, such as a
birth date and a name. A pair's agreement on names, birth date, tax id and address
is weighed by how much more often people agree so with themselves than with others.
These odds are estimated from the pairs themselves by expectation maximisation, for
which Spark only counts how often each pattern of agreement occurs.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch import model
from tillwatch.operators import cash
from tillwatch.operators.components import connected_components
from tillwatch.sources.workspace import Workspace

#: Letters with marks that Unicode doesn't split into a letter and its mark.
CROSSED = {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ŧ": "t", "ı": "i", "ð": "d"}
MARKED = "".join(c for c in map(chr, range(0xE0, 0x250)) if c.islower() and (c in CROSSED or len(unicodedata.normalize("NFD", c)) > 1))
PLAIN = "".join(CROSSED.get(c) or unicodedata.normalize("NFD", c)[0] for c in MARKED)

#: Neighbours that each check is compared with among those that share two traits with it.
NEIGHBOURS = 10

#: Levels of agreement, none first, with the share of pairs expected at each: of one person, of two.
#: They guide the estimate like so many observed pairs and decide alone where there are few.
EXPECTED = {
    "names": ((0.02, 0.03, 0.05, 0.10, 0.80), (0.30, 0.60, 0.03, 0.01, 0.06)),
    "dob": ((0.02, 0.03, 0.95), (0.80, 0.01, 0.19)),
    "tin": ((0.03, 0.07, 0.90), (0.97, 0.02, 0.01)),
    "address": ((0.40, 0.60), (0.50, 0.50)),
}
EXPECTED_PAIRS = 50


@dataclass(frozen=True)
class Weights:
    """The share of candidate pairs that are one person, and the shares of each level among those and the others."""

    same: float
    levels: dict[str, tuple[tuple[float, ...], tuple[float, ...]]]

    def probability(self, pattern: dict[str, int | None]) -> float:
        """The probability that a pair with this agreement is one person; null levels say nothing."""
        odds = math.log(self.same) - math.log(1 - self.same)
        for trait, (one, two) in self.levels.items():
            if pattern[trait] is not None:
                odds += math.log(one[pattern[trait]]) - math.log(two[pattern[trait]])
        return 1 / (1 + math.exp(-odds))


def _present(c: Column) -> Column:
    return F.when(c != "", c)


def _letters(c: Column) -> Column:
    """The characters of a text in order, equal for texts that differ by swapped ones."""
    return F.array_join(F.array_sort(F.split(c, "")), "")


def readable_checks(checks: DataFrame) -> DataFrame:
    """Each distinct reading of an id's papers, in one spelling: blanks null, case, accents and dashes gone."""

    def name(c: str) -> Column:
        return _present(F.trim(F.translate(F.lower(c), MARKED, PLAIN)))

    return checks.select(
        "customer_id",
        name("first_name").alias("first"),
        name("last_name").alias("last"),
        "dob",
        _present(F.regexp_replace("tin", "[^0-9]", "")).alias("tin"),
        _present(F.trim(F.lower("address"))).alias("address"),
    ).distinct()


def candidate_pairs(readings: DataFrame) -> DataFrame:
    """Pairs of readings of different ids, as structs ``x`` and ``y``, that share two traits.

    The traits are a name (either, as they may be exchanged), birth date, tax id and
    address, each but the address whatever the order of its parts. Within a group that shares two, readings
    are sorted and each is paired with the next few, so a very large group gives as
    many pairs as rows and not their square; chains of pairs still join it.
    """
    born = F.concat_ws("-", F.year("dob"), F.array_join(F.array_sort(F.array(F.month("dob"), F.dayofmonth("dob"))), "-"))
    born = F.when(F.col("dob").isNotNull(), born)
    traits = {"tin": _letters(F.col("tin")), "dob": born, "address": F.col("address")}

    def key(kind: str, *parts: Column) -> Column:
        whole = F.concat_ws("|", F.lit(kind), *parts)
        return F.when(F.greatest(*(p.isNull() for p in parts)) == F.lit(False), F.xxhash64(whole))

    named = [key(trait, value, _letters(F.col(name))) for trait, value in traits.items() for name in ("first", "last")]
    keys = F.array_distinct(F.array_compact(F.array(*named, key("tin and dob", F.col("tin"), born))))
    reading = F.struct("first", "last", "dob", "tin", "address", "customer_id").alias("x")
    near = Window.partitionBy("key").orderBy("x").rowsBetween(1, NEIGHBOURS)
    rows = readings.select(F.explode(keys).alias("key"), reading)
    pairs = rows.select("x", F.collect_list("x").over(near).alias("near")).select("x", F.explode("near").alias("y"))
    return pairs.where(F.col("x.customer_id") != F.col("y.customer_id"))


def agreement(x: str = "x", y: str = "y") -> list[Column]:
    """The levels of ``EXPECTED`` for a pair of readings; null where either lacks the trait."""

    def likeness(a: Column, b: Column) -> Column:
        """3 for equal names, 2 with swapped letters, 1 for a name and its initial."""
        initial = (F.length(F.rtrim(a, F.lit("."))) == 1) | (F.length(F.rtrim(b, F.lit("."))) == 1)
        same = F.when(a == b, 3).when(_letters(a) == _letters(b), 2).when(initial & (F.left(a, F.lit(1)) == F.left(b, F.lit(1))), 1)
        return F.coalesce(same, F.lit(0))

    def names(first: str, last: str) -> Column:
        a, b = likeness(F.col(f"{x}.first"), F.col(f"{y}.{first}")), likeness(F.col(f"{x}.last"), F.col(f"{y}.{last}"))
        both = F.least(a, b)
        return F.when(both > 0, both + 1).otherwise((F.greatest(a, b) > 1).cast("int"))

    def level(trait: str, *tests: Column) -> Column:
        found = F.lit(0)
        for value, test in enumerate(tests, 1):
            found = F.when(test, value).otherwise(found)
        return F.when(F.col(f"{x}.{trait}").isNotNull() & F.col(f"{y}.{trait}").isNotNull(), found).alias(trait)

    dob, tin, address = ([F.col(f"{side}.{trait}") for side in (x, y)] for trait in ("dob", "tin", "address"))
    exchanged = (F.year(dob[0]) == F.year(dob[1])) & (F.month(dob[0]) == F.dayofmonth(dob[1])) & (F.month(dob[1]) == F.dayofmonth(dob[0]))
    return [
        F.greatest(names("first", "last"), names("last", "first")).alias("names"),
        level("dob", exchanged, dob[0] == dob[1]),
        level("tin", _letters(tin[0]) == _letters(tin[1]), tin[0] == tin[1]),
        level("address", address[0] == address[1]),
    ]


def fit_weights(patterns: list[tuple[dict[str, int | None], int]], turns: int = 200) -> Weights:
    """Estimate the weights from patterns of agreement and how many pairs show each."""
    prior = {t: tuple(tuple(EXPECTED_PAIRS * s for s in side) for side in sides) for t, sides in EXPECTED.items()}
    weights = Weights(0.5, EXPECTED)
    for _ in range(turns):
        sums = {t: [list(side) for side in sides] for t, sides in prior.items()}
        same = total = EXPECTED_PAIRS
        total *= 2
        for pattern, pairs in patterns:
            one = weights.probability(pattern)
            same, total = same + pairs * one, total + pairs
            for trait, (ones, twos) in sums.items():
                if pattern[trait] is not None:
                    ones[pattern[trait]] += pairs * one
                    twos[pattern[trait]] += pairs * (1 - one)
        before, weights = weights, Weights(same / total, {t: tuple(tuple(v / sum(side) for v in side) for side in sides) for t, sides in sums.items()})
        if abs(weights.same - before.same) < 1e-9:
            break
    return weights


def linked_ids(checks: DataFrame, work: Workspace, least: float = 0.5) -> DataFrame:
    """Pairs of ids that belong to one person: ``a`` below ``b``, with their ``probability``, at least ``least``.

    Ids whose papers once agreed in both names, birth date and tax id are always linked.
    The pairs are written to ``work``.
    """
    traits = list(EXPECTED)
    compared = candidate_pairs(readable_checks(checks)).select(
        F.least("x.customer_id", "y.customer_id").alias("a"), F.greatest("x.customer_id", "y.customer_id").alias("b"), *agreement()
    )
    compared = work.keep(compared.distinct(), "compared")
    # At most one row for each combination of levels.
    patterns = [({t: row[t] for t in traits}, row["count"]) for row in compared.groupBy(*traits).count().collect()]
    weights = fit_weights(sorted(patterns, key=repr))
    schema = T.StructType([*(T.StructField(t, T.IntegerType()) for t in traits), T.StructField("probability", T.DoubleType())])
    table = compared.sparkSession.createDataFrame([(*pattern.values(), weights.probability(pattern)) for pattern, _ in patterns], schema).alias("w")
    same_pattern = [F.col(f"c.{t}").eqNullSafe(F.col(f"w.{t}")) for t in traits]
    certain = (F.col("c.names") == 4) & (F.col("c.dob") == 2) & (F.col("c.tin") == 2)
    linked = compared.alias("c").join(table, same_pattern).where((F.col("probability") >= least) | certain)
    return work.keep(linked.groupBy("a", "b").agg(F.max("probability").alias("probability")), "linked")


def same_person_profiles(checks: DataFrame, work: Workspace) -> DataFrame:
    """Every checked id with its person: ``customer_id, person_id, id_count, link_probability``.

    A person is a group of ids linked over any number of steps and goes by the
    smallest; ``link_probability`` is the highest among the id's own links, null for
    an id that stands alone.
    """
    links = linked_ids(checks, work)
    groups = connected_components(links.select("a", "b"), work).select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"))
    surest = links.select(F.explode(F.array("a", "b")).alias("customer_id"), "probability").groupBy("customer_id").agg(F.max("probability").alias("link_probability"))
    ids = checks.select("customer_id").distinct().join(groups, "customer_id", "left")
    ids = work.keep(ids.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")), "persons")
    counts = ids.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return ids.join(counts, "person_id").join(surest, "customer_id", "left").select("customer_id", "person_id", "id_count", "link_probability")


def merged_identity_reports(movements: DataFrame, owners: DataFrame, persons: DataFrame, work: Workspace, limit: Decimal = Decimal("10000.00")) -> DataFrame:
    """Days on which a person's cash over all their ids passes ``limit`` though no single id's does.

    ``persons`` has ``customer_id, person_id, id_count``. A movement counts once per
    person, for owning the account under any id (Beneficiary) or for performing it
    (Conductor). A single id's total is that of the reports, where a movement counts
    for each ownership row. Returns ``basis, person_id, date, direction,
    total_amount, id_count``, the last being the ids involved that day.
    """
    day = ["date", "direction"]
    members = work.keep(persons.where("id_count > 1").select("customer_id", "person_id"), "members")
    moved = work.keep(cash.owned_movements(movements, owners).groupBy("account_id", "conductor_id", *day).agg(F.sum("amount").alias("amount")), "moved")
    held = owners.join(members, "customer_id").groupBy("account_id", "person_id").agg(F.collect_set("customer_id").alias("ids"))
    conducted = members.select(F.col("customer_id").alias("conductor_id"), "person_id", F.array("customer_id").alias("ids"))

    def joint(basis: str, rows: DataFrame) -> DataFrame:
        # Each account or id first, so a busy one adds one list of ids a day.
        ids = F.size(F.array_distinct(F.flatten(F.collect_set("ids")))).cast("long")
        sums = rows.groupBy("person_id", *day).agg(F.sum("amount").cast(model.TOTAL).alias("total_amount"), ids.alias("id_count"))
        return sums.where(F.col("total_amount") > F.lit(limit)).select(F.lit(basis).alias("basis"), "person_id", *day, "total_amount", "id_count")

    found = joint(model.BENEFICIARY, moved.join(held, "account_id")).union(joint(model.CONDUCTOR, moved.join(conducted, "conductor_id")))
    # Totals of these people's single ids; all others can't stand in the way.
    rows = cash.party_rows(cash.attribute_to_owners(moved.withColumn("transaction_id", F.lit(None).cast("string")), owners))
    totals = rows.join(members.withColumnRenamed("customer_id", "party_id"), "party_id").groupBy("basis", "party_id", "person_id", *day).agg(F.sum("amount").alias("own"))
    return found.join(totals.where(F.col("own") > F.lit(limit)), ["basis", "person_id", *day], "left_anti")

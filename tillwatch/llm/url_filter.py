"""Filter web addresses by rules and by what their names say.

Hosts often join words without a gap, so a host's labels are first split into
the most probable sequence of words (Viterbi search over word frequencies). A
multinomial naive Bayes model then scores the words of host and path together.
Rules for known hosts and paths come first.
"""

from __future__ import annotations

import re
from collections import Counter
from math import exp, inf, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.url_examples import ALLOWED_TOPICS, BLOCKED_TOPICS, labelled_addresses

#: Cost, as a negative logarithm, of a stretch of letters that is no known word, and of each of its letters.
#: Each further letter makes an unknown word ten times rarer.
UNKNOWN, LETTER = 10.0, log(10)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Most frequent words of the texts that hosts are split into, and the longest one: a label of a host has at most 63 letters.
VOCABULARY, LONGEST = 200_000, 63

ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


class AddressModel:
    """Word frequencies and naive Bayes weights learnt from labelled addresses.

    Addresses are host and path without a scheme. Their hosts write words apart
    by hyphens and dots. Joined words are split by the frequencies of words in
    these addresses and in running text, ``spoken``, both weighing the same.
    ``share`` is the share of addresses expected to deserve blocking.
    """

    def __init__(
        self, blocked: list[str], allowed: list[str], share: float = 0.2, smoothing: float = 0.5, spoken: dict[str, float] | None = None
    ):
        counts = [Counter(w for a in side for w in re.findall(r"[^\W\d_]+", a.lower())) for side in (blocked, allowed)]
        total = counts[0] + counts[1]
        words = sum(total.values())
        spoken = spoken or {}
        weight = 0.5 if spoken else 1.0
        often = {w: weight * n / words for w, n in total.items()}
        for word, part in spoken.items():
            often[word] = often.get(word, 0.0) + weight * part
        self.cost = {w: -log(p) for w, p in often.items() if len(w) > 1}
        self.longest = max(map(len, self.cost), default=0)
        sizes = [sum(c.values()) + smoothing * len(total) for c in counts]
        self.weight = {w: log((counts[0][w] + smoothing) / sizes[0]) - log((counts[1][w] + smoothing) / sizes[1]) for w in total}
        self.prior = log(share / (1 - share))
        self.split: dict[str, list[str]] = {}

    def segment(self, letters: str) -> list[str]:
        """The most probable split of ``letters`` into known words and unknown stretches."""
        # The lowest cost of the first letters and where their last part starts, by the kind of that part.
        known, unknown = [(0.0, 0)], [(inf, 0)]
        for end in range(1, len(letters) + 1):
            top = (inf, 0)
            for size in range(2, min(end, self.longest) + 1):
                word = self.cost.get(letters[end - size : end])
                if word is not None:
                    top = min(top, (min(known[end - size][0], unknown[end - size][0]) + word, end - size))
            longer, new = unknown[-1][0] + LETTER, known[-1][0] + UNKNOWN + LETTER
            unknown.append((longer, unknown[-1][1]) if longer <= new else (new, end - 1))
            known.append(top)
        words, end = [], len(letters)
        is_known = known[end][0] <= unknown[end][0]
        while end:
            start = (known if is_known else unknown)[end][1]
            words.append(letters[start:end])
            is_known = not is_known or known[start][0] <= unknown[start][0]
            end = start
        return words[::-1]

    def words(self, host: str, path: str) -> list[str]:
        """The words of an address, joined ones split."""
        if host not in self.split:
            if len(self.split) > 100_000:
                self.split.clear()
            self.split[host] = [w for run in re.findall(r"[^\W\d_]+", host) for w in self.segment(run)]
        return self.split[host] + [w for run in re.findall(r"[^\W\d_]+", path.lower()) for w in self.segment(run)]

    def score(self, host: str, path: str) -> float:
        """Probability that the address is one to block; words never seen don't count."""
        odds = self.prior + sum(self.weight.get(w, 0.0) for w in self.words(host, path))
        return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))


def word_frequencies(texts: DataFrame, size: int = VOCABULARY) -> dict[str, float]:
    """The ``size`` most frequent words of all texts, in lower case, each with its share of them.

    ``texts`` needs text. Every text is counted; only the counts of the words
    returned reach the driver.
    """
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word").between(2, LONGEST)).groupBy("word").count()
    # Collected in a task first: the driver would otherwise get that many words of every partition.
    top = counts.orderBy(F.desc("count"), "word").limit(size).agg(F.collect_list(F.struct("word", "count"))).first()[0]
    total = sum(r["count"] for r in top)
    return {r["word"]: r["count"] / total for r in top}


def default_model(spoken: dict[str, float] | None = None) -> AddressModel:
    """A model of the labelled addresses of this package and the word frequencies given."""
    return AddressModel(labelled_addresses(BLOCKED_TOPICS), labelled_addresses(ALLOWED_TOPICS), spoken=spoken)


def address_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def judge_addresses(
    pages: DataFrame,
    block: list[str] = (),
    allow: list[str] = (),
    model: AddressModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block the url of every page.

    ``pages`` needs page_id and url. A rule such as ``example.org/en/`` fits its
    host and all subdomains where the path starts with the rule's. The longest
    rule that fits decides; of equally long ones, a blocking one. Other addresses
    are blocked from a score of ``threshold`` on. Returns page_id, host, path,
    rule (null if none fits), verdict and score, one row per row of ``pages``. A
    null url, or one without ``://``, has an empty host and path and is judged by
    the model's prior.
    """
    model = model or default_model()
    host = F.translate(address_part(F.col("url"), 1), UPPER, LOWER)
    parts = pages.select("page_id", host.alias("host"), address_part(F.col("url"), 2).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    rules = [(r, "allow") for r in allow] + [(r, "block") for r in block]
    for text, outcome in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)

    @F.pandas_udf("double")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    scored = parts.withColumn("rule", rule).withColumn("ruled", verdict).withColumn("score", blocked("host", "path"))
    by_score = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")

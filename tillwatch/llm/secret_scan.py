"""Find credentials in texts, code and configuration.

Three patterns find credentials by their look: assignments to telling names,
cloud access keys and long hexadecimal strings. Beyond them, assignments are
lexed into pairs of a name and its literals, with constants followed from name to
name; a literal counts as a secret if it reaches a name that says so and looks
random enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import inf, log2

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import in_batches

#: Kinds of spans, in the order that ties are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: What the lexer tells apart: text in three quotes, in one (up to the line's end if left open), a run of
#: other characters, which may hold names, signs and values, and single marks. Each is read once.
LEXEME = re.compile(
    r"""(?<!\w)[rbfuRBFU]{0,2}(?:(?P<long>\"{3}|'{3})(?s:.*?)(?:(?P=long)|\Z)|"(?:[^"\n\\]++|\\.)*+"?|'(?:[^'\n\\]++|\\.)*+'?|`[^`\n]*+`?)"""
    r"""|(?P<run>(?:\$\{\w{0,99}\}|=>|[^\s"'`,;(){}\[\]<>]|(?<=\w)["'`](?=\w))++)|(?P<mark>[\n,;(){}\[\]<>])"""
)
#: A name at the start of a run, and the sign that assigns to it.
NAMED = re.compile(r"([A-Za-z_$][\w.$-]{0,99}+)(:=|=>|=(?!=)|:(?!:|//))")
SIGN = re.compile(r":=|=>|=(?!=)|:(?!:|//)")
SETTER = re.compile(r"(?:.*\.)?(?:set|with)(?:_|(?=[A-Z]))(\w+)")
#: An indented block after the sign that announces it.
BLOCK = re.compile(r"[|>][+-]?[^\S\n]*\n((?:[^\S\n]++[^\n]*+\n?)+)")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)[^<>]*+>([^<>]*+)</\1>")

#: How strongly a part of a name says that its value is secret.
TELLING = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.9, "signature": 0.5, "private": 0.5, "access": 0.4,
    "key": 0.5, "salt": 0.5, "pass": 0.7, "client": 0.1, "api": 0.4, "encryption": 0.5, "session": 0.3, "cookie": 0.4,
}
#: Without one of these, a text has no telling name.
NAMES = re.compile("|".join(sorted({"pass", *TELLING} - {"client"})), re.I)
#: Parts of names whose values describe a secret but are none.
HARMLESS = frozenset("id name url uri path file length size type count limit policy label field hint expires ttl public".split())
PLACEHOLDER = re.compile(r"^(?:x+|\*+|\.+|changeme|example|password|secret|none|null|true|false|todo|your[-_ ].*|<.*|\$.*|%.*|\{.*)$", re.I)
#: Assignments that are followed to tell how random a value is; one that is goes on to all its literals.
JUDGED = 64
#: Characters of each literal that are looked at for this.
SEEN = 1000
#: Score from which a literal counts as a secret.
ENOUGH = 1.2


def telling(name: str) -> float:
    """How sensitive a name is, from the words it is made of."""
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name).lower())
    if not parts or parts[-1] in HARMLESS:
        return 0.0
    return min(1.0, sum(TELLING.get(p, 0.0) for p in parts))


def randomness(value: str) -> float:
    """0 to 1: how much a value looks drawn at random, from its length, letters and digits."""
    if len(value) < 8 or PLACEHOLDER.match(value) or re.search(r"\s", value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in counts.values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.5 if classes < 2 else 1.0)


class Assignments:
    """What a text assigns to each name: literals, as spans, and other names' values.

    Values are kept as links and followed only when a telling name is judged, so that
    names built from each other over and over take no more room than their text.
    """

    def __init__(self, text: str):
        self.text = text
        #: For each assignment its name, its literals and the assignments it refers to.
        self.made: list[tuple[str, list[tuple[int, int]], list[int]]] = []
        self.latest: dict[str, int] = {}
        self.read()

    def assign(self, name: str) -> None:
        self.made.append((name, [], []))

    def settle(self, first: int) -> None:
        """From here on, names mean what assignments since ``first`` gave them."""
        for k in range(first, len(self.made)):
            self.latest[self.made[k][0].rpartition(".")[2]] = k

    def refer(self, word: str) -> bool:
        """Add the value of the name ``word`` to the last assignment, if it has one."""
        known = self.latest.get(word.strip("${}").rpartition(".")[2])
        if known is not None:
            self.made[-1][2].append(known)
        return known is not None

    def add_lines(self, start: int, end: int) -> None:
        """Add the lines of a literal, without the white space around them."""
        for line in re.finditer(r"[^\s\n](?:[^\n]*[^\s\n])?", self.text[start:end]):
            self.made[-1][1].append((start + line.start(), start + line.end()))

    def read(self) -> None:
        text, at = self.text, 0
        names: list[str] = []  # on the left of a sign still to come, separated by commas
        first = 0  # the first assignment of the statement being read
        wanted = opened = False  # whether a value comes next, and whether a bracket holds it
        others: list[str] = []  # names that get the next values after a comma
        depth = 0
        comma = False  # whether a comma came last

        def close() -> None:
            nonlocal wanted, opened, first, others
            self.settle(first)
            first, wanted, opened, others = len(self.made), False, False, []

        while lexeme := LEXEME.search(text, at):
            start, at = lexeme.span()
            mark, run = lexeme["mark"], lexeme["run"]
            listed, comma = comma, mark == ","
            if mark:
                setter = mark == "(" and names and SETTER.fullmatch(names[-1])
                if mark in "([{":
                    depth += 1
                    if wanted and mark != "{":
                        opened = True
                    elif setter:
                        close()
                        self.assign(setter[1])
                        wanted = opened = True
                    names = []
                elif mark == "," and others:
                    self.assign(others.pop(0))
                    wanted = True
                elif mark == "\n" and opened:
                    continue
                else:
                    depth = max(depth - (mark in ")]}"), 0) if mark != "\n" else 0
                    close()
                    if mark in "\n;<>" or depth:
                        names = []
                continue
            if run is None:
                quote = 3 if lexeme["long"] else 1
                inner = text.find(text[at - 1], start, at) + quote if at - start > quote else at
                closed = at - quote >= inner
                if closed and (wanted or opened):
                    if quote == 3:
                        self.add_lines(inner, at - quote)
                    else:
                        self.made[-1][1].append((inner, at - 1))
                    wanted = False
                elif closed:
                    names.append(text[inner : at - quote][:100])
                continue
            digit = max(map(run.rfind, "0123456789")) + start
            place = start
            if not names and not wanted and len(self.made) > first:
                # A type or a further name stood before the value.
                names = [self.made[-1][0]]
            sign = SIGN.match(run) if names and not wanted else None
            if sign:
                close()
                place += sign.end()
                several = names if sign[0] == "=" and not depth and len(names) > 1 else names[-1:]
                self.assign(several[0])
                others, names, wanted = several[1:], [], True
            while named := NAMED.match(text, place, at):
                # With a digit further on, what looks like a name is part of a value, but not if the value follows.
                if wanted and digit >= place and named.end() < at and digit > named.end(1) - 1 and place > start:
                    break
                if wanted and named.end() == at and text[at : at + 1].strip() == "":
                    break
                if wanted and not others:
                    # In a = b = c, what b gets is a's value too.
                    self.made[-1][2].append(len(self.made))
                elif not wanted:
                    close()
                self.assign(named[1])
                names, wanted, place = [], True, named.end()
            if place == at:
                continue
            word = text[place:at]
            if word in ("+", ".", ".."):
                wanted = wanted or len(self.made) > first
            elif not wanted:
                names = names if listed else []
                names.append(word)
            elif self.refer(word):
                wanted = False
            elif block := BLOCK.match(text, place):
                self.add_lines(*block.span(1))
                at = block.end()
                close()
            else:
                if digit >= place or text[at : at + 1] not in ("(", "[", "<"):
                    self.made[-1][1].append((place, at))
                wanted = False
        close()

    def spans(self, start: int, seen: set[int], most: float = inf) -> Iterator[tuple[int, int]]:
        """The literals that reach an assignment, through those not in ``seen``, which grows to ``most`` at most."""
        stack = [start]
        while stack and len(seen) < most:
            k = stack.pop()
            if k < len(self.made) and k not in seen:
                seen.add(k)
                yield from self.made[k][1]
                stack += reversed(self.made[k][2])


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a telling name, straight or through other names.

    A name holds the literals last assigned to it; names on the right hand side
    pass theirs on. How random a value looks is judged by the nearest ``JUDGED`` assignments behind it.
    """
    found: set[tuple[int, int]] = set()
    assignments, done = Assignments(text), set()
    weights = {name: telling(name) for name, _, _ in assignments.made}
    for k, (name, _, _) in enumerate(assignments.made):
        if weights[name]:
            value = "".join(text[a : min(b, a + SEEN)] for a, b in assignments.spans(k, set(), JUDGED))
            if weights[name] + randomness(value) >= ENOUGH:
                found.update(assignments.spans(k, done))
    for element in ELEMENT.finditer(text):
        weight, value = telling(element[1]), element[2].strip()
        if weight and weight + randomness(value) >= ENOUGH:
            start = text.index(value, element.start(2))
            found.add((start, start + len(value)))
    return sorted(found)


def secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans as start, end (exclusive, in code points) and kind, in order.

    Literals found by lexing are listed unless another span covers them.
    """
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if NAMES.search(text):
        spans += [(a, b, "literal") for a, b in assigned_secrets(text) if not any(s <= a and b <= e for s, e, _ in spans)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every text.

    ``docs`` needs doc_id and text. Returns doc_id and secrets, an array of start,
    end (exclusive, in code points) and kind in text order, one row per row of
    ``docs``. Null and empty texts have none.
    """
    columns = docs.select("doc_id", "text")
    ids = columns.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("secrets", pa.list_(span))])
            found = ([{"start": a, "end": b, "kind": k} for a, b, k in secrets(t.as_py() or "")] for t in batch.column(1))
            yield from in_batches(((i.as_py(), s) for i, s in zip(batch.column(0), found)), schema)

    return columns.mapInArrow(scanned, f"doc_id {ids}, secrets array<struct<start: int, end: int, kind: string>>")

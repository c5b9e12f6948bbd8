"""Cut a web page into its leaf blocks: stretches of text that no block element divides."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Comments, declarations and tags. Attribute values may hold ">"; no part is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"<]*+\"|'[^'<]*+'|[^>\"'<]|[\"'])*+)>", re.DOTALL
)
#: Elements whose content is no text of the page.
SILENT = frozenset("script style template noscript iframe svg title object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run inside a block. All others start and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    " math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts"
    " mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
#: Elements whose end tag may be missing, with those whose start ends them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


#: Inline elements of these classes hold tools for readers, not text.
TOOLS = frozenset((".editsection", ".noprint"))
#: Elements that a list item, cell or option can't be closed across.
HOLDERS = ("ul", "ol", "dl", "table", "select")


@dataclass
class Block:
    """A leaf block: its text, the distinct names of the elements around it, its tag and the letters inside links."""

    text: str
    around: frozenset[str]
    tag: str
    linked: int


class OpenElements:
    """The elements open at a place of a page, with what blocks ask of them kept up to date."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.at: dict[str, list[int]] = {}  # where each tag is open
        self.names: Counter[str] = Counter()
        self.blocks: list[str] = []  # open tags that aren't inline
        self.tools = 0

    def open(self, tag: str, names: tuple[str, ...]) -> None:
        self.at.setdefault(tag, []).append(len(self.stack))
        self.stack.append((tag, names))
        self.names.update(names)
        if tag not in INLINE:
            self.blocks.append(tag)
        self.tools += tag in INLINE and not TOOLS.isdisjoint(names)

    def last(self, *tags: str) -> int:
        """The place of the innermost of ``tags``, -1 if none is open."""
        return max((self.at[t][-1] for t in tags if self.at.get(t)), default=-1)

    def close(self, upto: int) -> None:
        while len(self.stack) > upto:
            tag, names = self.stack.pop()
            self.at[tag].pop()
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
            if tag not in INLINE:
                self.blocks.pop()
            self.tools -= tag in INLINE and not TOOLS.isdisjoint(names)


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """A tag and the words of its class, id and role, as ``tag`` and ``.word``."""
    found = [tag]
    for match in NAMED.finditer(attributes):
        words = re.sub(r"([a-z])([A-Z])", r"\1 \2", next(filter(None, match.groups()), ""))
        found += [f".{w}" for w in re.findall(r"[a-z]+", words.lower())]
    return tuple(found)


def leaf_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order, blank ones left out.

    Character references are decoded and white space inside a block becomes one
    space. Unclosed and misplaced tags are mended as browsers do: a new block ends
    an open paragraph, an end tag closes what is open inside its element, and an
    end tag without a start is ignored.
    """
    blocks: list[Block] = []
    opened = OpenElements()
    run: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            blocks.append(Block(text, frozenset(opened.names), opened.blocks[-1] if opened.blocks else "", linked))
        run.clear()
        linked = 0

    at = 0
    for match in MARKUP.finditer(html):
        if match.start() < at:
            continue
        if match.start() > at and not opened.tools:
            text = html[at : match.start()]
            text = unescape(text) if "&" in text else text
            run.append(text)
            if opened.at.get("a"):
                linked += len(text)
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            depth = opened.last(tag)
            if depth >= 0:
                if tag not in INLINE or opened.last(*set(opened.blocks[-1:])) > depth:
                    end_block()
                opened.close(depth)
            elif tag not in INLINE:
                end_block()
            continue
        if tag in SILENT:
            ended = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = ended.end() if ended else len(html)
            if tag not in INLINE and tag != "svg":
                end_block()
            continue
        if tag in INLINE or tag == "br":
            if tag == "br":
                run.append(" ")
        else:
            end_block()
            if (depth := opened.last("p")) >= 0:
                opened.close(depth)
            depth = opened.last(*(t for t, closers in CLOSED_BY.items() if tag in closers))
            if depth > opened.last(*HOLDERS):
                opened.close(depth)
        if tag not in VOID and not attributes.endswith("/"):
            opened.open(tag, names_of(tag, attributes))
    if at < len(html):
        run.append(unescape(html[at:]))
    end_block()
    return blocks

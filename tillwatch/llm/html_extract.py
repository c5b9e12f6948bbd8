"""Extract the main text of web pages.

A page is a sequence of leaf blocks. A linear-chain conditional random field,
trained on labelled pages, tells which of them belong to the article: it sees the
elements around each block with their class names, how long, linked and
punctuated its text is, and what the neighbouring blocks are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import in_batches
from tillwatch.llm.crf import ChainField, train
from tillwatch.llm.html_blocks import Block, leaf_blocks
from tillwatch.llm.labelled_pages import MARK, labelled_pages

#: Labelled pages the default field is trained on.
TRAINING_PAGES = 500

#: Tags that say nothing about a block.
PLAIN = frozenset(("html", "body"))


#: What the words of a block can say about the part that it stands in.
SAYINGS = {
    "copyright": r"©|\bcopyright\b|\brights reserved\b|\bterms of (?:use|service)\b|\bcontact us\b|\bavailable under\b.*\blicen[cs]e\b",
    "cookies": r"\bcookies?\b|\bprivacy\b|\bwe value\b|\baccept all\b|\bbrowser\b",
    "subscribe": r"\bsubscribe\b|\bnewsletter\b|\binbox\b|\bsign (?:up|in)\b|\blog in\b|\bjoin now\b",
    "comments": r"^\W*(?:\d+ )?(?:comments?|responses|replies)\b|\breply\b|\bemail address will not\b|\bthank you for (?:sharing|this)\b",
    "advert": r"^\W*(?:advertisement|sponsored)\b|\bbuy (?:now|our)\b|\bper ?cent off\b|\bspecial offer\b",
    "more": r"^\W*(?:most read|trending|related|popular|recommended|read more|see also|about the author|opening hours|weather)\b|\byou may also like\b|^for other uses\b",
    "share": r"^\W*(?:share|tweet|follow us)\b",
}
SAID = {name: re.compile(pattern, re.I) for name, pattern in SAYINGS.items()}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Characters up to which a text is taken as a label or call, and not as an article's sentence on the subject.
LABEL = 200


def features(block: Block) -> list[str]:
    """What the field sees of a block: surrounding elements and properties of its text."""
    text = block.text
    letters = len(text)
    found = {f"in {n}" for n in block.around if n not in PLAIN}
    found.add(f"tag {block.tag}")
    found.add(f"length {min(letters, 1000).bit_length()}")
    found.add(f"linked {min(4, 5 * block.linked // (letters + 1))}")
    found.add("ends a sentence" if text[-1] in ".!?:\"'”»" else "ends without a stop")
    if letters <= LABEL:
        # An article element may well hold such words as part of its text.
        says = "article says" if "article" in block.around else "says"
        found.update(f"{says} {name}" for name, pattern in SAID.items() if pattern.search(text))
    return sorted(found)


def page_features(blocks: list[Block]) -> list[list[str]]:
    """The features of each block, with what the heading above it says."""
    found, heading = [], []
    for block in blocks:
        own = features(block)
        if block.tag in HEADINGS:
            heading = [f"under {f}" for f in own if "says " in f]
        else:
            own = own + heading
        found.append(own)
    return found


def default_field(pages: int = TRAINING_PAGES) -> ChainField:
    """A field trained on the labelled pages of this package."""
    examples = []
    for page in labelled_pages(pages):
        blocks = leaf_blocks(page)
        labels = [int(b.text.startswith(MARK)) for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        examples.append((page_features(blocks), labels))
    return train(examples)


def main_text(html: str, field: ChainField) -> str:
    """The blocks of the article in page order, one on a line."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, field.decode(page_features(blocks))) if main)


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """The main text of every page.

    ``pages`` needs page_id, url and html. Returns page_id, url, text and n_chars
    (code points), one row per row of ``pages``. A null or empty page, and one
    without an article, has an empty text.
    """
    field = field or default_field()
    columns = pages.select("page_id", "url", "html")
    ids, urls = columns.schema["page_id"].dataType.simpleString(), columns.schema["url"].dataType.simpleString()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), batch.schema.field(1), ("text", pa.string()), ("n_chars", pa.int64())])
            texts = (main_text(h.as_py() or "", field) for h in batch.column(2))
            yield from in_batches(((i.as_py(), u.as_py(), t, len(t)) for i, u, t in zip(batch.column(0), batch.column(1), texts)), schema)

    return columns.mapInArrow(extracted, f"page_id {ids}, url {urls}, text string, n_chars long")

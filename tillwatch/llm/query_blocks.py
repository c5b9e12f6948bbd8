"""Query texts in blocks of bounded size, each searched for in all documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

#: Characters of query texts that travel to every task at once.
BLOCK_CHARS = 4 << 20


def query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """``items`` (id, text) as lists whose texts fit one block; null texts are empty.

    Rows come to the driver a partition at a time, so it never holds all of them.
    """
    held, size = [], 0
    for item, text in items.toLocalIterator():
        held.append((item, text or ""))
        size += 64 + len(held[-1][1])
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held

"""Words of whole texts as numbers, for indexes built in tasks.

A word is a longest run of ASCII letters, digits and characters beyond ASCII; only
A to Z are lower-cased. Texts are split as UTF-8 bytes, where everything that
separates words is a single byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What each byte becomes: lower case, and a space for all that is in no word.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Bytes of a text whose words are held as Python objects at a time.
PIECE = 1 << 20


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, a bounded part at a time."""
    folded = text.encode().translate(FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def number_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of ``texts`` in order as numbers, how many each text has, and the terms they number."""
    parts, counts = [pa.array([], pa.binary())], []
    for text in texts:
        pieces = [pa.array(words, pa.binary()) for words in split_words(text or "")]
        parts += pieces
        counts.append(sum(map(len, pieces)))
    coded = pc.dictionary_encode(pa.concat_arrays(parts))
    return coded.indices.to_numpy(), np.array(counts, np.int64), coded.dictionary.cast(pa.string())

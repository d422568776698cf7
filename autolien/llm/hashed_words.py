"""Hashes of all words of an Arrow column of texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes handled at a time; a longer text is a part of its own.
PART = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Each bit of the result depends on all bits of ``h`` (unsigned, 64 bits)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of the base and its inverse, for as many bytes as were needed."""
    of = {k: np.ones(1, np.uint64) for k in (BASE, INVERSE)}

    @classmethod
    def up_to(cls, base: int, size: int) -> np.ndarray:
        known = cls.of[base]
        if len(known) < size:
            known = np.full(max(size, PART), base, np.uint64)
            known[0] = 1
            known = np.cumprod(known)
            if size <= 4 * PART:
                cls.of[base] = known
        return known[:size]


@dataclass
class Part:
    """Some rows of a batch: ``first[i]:first[i + 1]`` are the words of row i."""
    at: int
    rows: int
    first: np.ndarray
    words: np.ndarray


def hashed_words(column: pa.Array, between: np.ndarray = BLANK) -> Iterator[Part]:
    """64-bit hashes of the words (ASCII letters in lower case) of each text, in
    parts of about a megabyte.  A null text has no words.  ``between`` marks the
    bytes that lie between words."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART, "right")) - 1)
        own = offsets[at:end + 1] - offsets[at]
        text = data[offsets[at]:offsets[end]]
        blank = between[text]
        edge = np.ones(len(text) + 1, bool)  # a word can't go on past these places
        edge[1:-1] = blank[1:] != blank[:-1] if len(text) else []
        edge[own] = True
        places = np.flatnonzero(edge)
        inside = ~blank[places[:-1]] if len(text) else np.empty(0, bool)
        starts, ends = places[:-1][inside], places[1:][inside]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((LOWER[text].astype(np.uint64) + np.uint64(1)) * Powers.up_to(BASE, len(text)), out=sums[1:])
        words = mixed((sums[ends] - sums[starts]) * Powers.up_to(INVERSE, len(text) + 1)[starts])
        yield Part(at, end - at, np.searchsorted(starts, own), words)
        at = end


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; of fewer words, of the
    whole sequence as one; none without words."""
    if not len(words):
        return words
    runs = len(words) - size + 1
    total = np.zeros(max(runs, 1), np.uint64)
    for k in range(min(size, len(words))):
        total = mixed(total + words[k:k + max(runs, 1)])
    return np.unique(total)

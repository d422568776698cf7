"""Exact token counts at every prefix of a text, by dynamic programming.

For a byte-pair vocabulary the encoding of a prefix ends in one token, and what
stands before that token is encoded as the shorter prefix is.  So the last token
and the count of each prefix follow from those of shorter prefixes: a token may
follow another when the two, joined, are encoded as just these two.  One pass
over a text then answers how many tokens any prefix has, and how much of the
text fits a budget, without encoding it again.

No piece of the vocabulary holds a space behind another character, so a text
falls into units (a run of spaces and what follows it) whose tables are
independent; the tables of recent units are kept per worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from autolien.llm.common import SLICE, by_batch, shipped_file, sliced, texts

SPACE = "▁"
UNITS_KEPT = 600_000
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"


class PrefixTables(dict):
    """Unit -> the change of the token count at each of its prefixes, as signed
    bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor()
        sp.LoadFromSerializedProto(model)
        plain = (i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)))
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.rank):
            raise ValueError("a piece of the vocabulary crosses a space or a line end")
        self[""] = b""
        self.longest = max(map(len, self.rank))
        self.whole = functools.lru_cache(100_000)(lambda t: self.merged(t) == [t])
        self.follows = functools.lru_cache(400_000)(lambda a, b: self.merged(a + b) == [a, b])

    def merged(self, text: str) -> list[str]:
        """The encoding of a short string: the best pair is merged first."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1),
                       key=lambda i: self.rank.get(parts[i] + parts[i + 1], np.inf))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def learn(self, units: set[str]) -> None:
        """Add the tables of new units.  In sorted order each unit goes on where
        the prefix that it shares with the one before ends."""
        rank, whole, follows, longest = self.rank, self.whole, self.follows, self.longest
        before, last, counts = "", [""], [0]
        for unit in sorted(units):
            shared = len(os.path.commonprefix((before, unit))) if before[:1] == unit[:1] else 0
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(unit) + 1):
                token, start = unit[end - 1], end - 1
                if start and not follows(last[start], token):
                    for start in range(end - 2, max(-1, end - 1 - longest), -1):
                        token = unit[start:end]
                        if token in rank and whole(token) and (not start or follows(last[start], token)):
                            break
                # A character outside the vocabulary is encoded as its UTF-8 bytes.
                counts.append(counts[start] + (1 if token in rank else len(token.encode())))
                last.append(token)
            self[unit] = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
            before = unit

    def counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the token count of each prefix, from the empty one to all."""
        if len(self) > UNITS_KEPT:
            self.clear()
        parts = [units(t) for t in texts]
        self.learn(set().union(*parts) - self.keys())
        for own in parts:
            counts = np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, own)) or b"\0", np.int8), dtype=np.int32)
            counts[0] = 0  # the space put before a text counts only with its first character
            yield counts


def units(text: str) -> list[str]:
    """The parts of a text, with a space put before it, that are encoded apart."""
    if not text:
        return []
    if text[0] == " " or text[-1] == " " or SPACE in text or "  " in text or " \n" in text or "\n " in text:
        return re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")


@functools.lru_cache(1)
def prefix_tables(model: bytes) -> PrefixTables:
    return PrefixTables(model)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs(doc_id, text)`` -> bytes and tokens of each text, whether it has
    more than ``limit`` tokens, and the length of its longest prefix that has no
    more.  One row per input row; a null or empty text has no token."""
    model = shipped_file(docs.sparkSession, model_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = prefix_tables(model.value)
        for batch in sliced(batches, 2 * SLICE):
            n_bytes, n_tokens, fits = [], [], []
            given = texts(batch)
            for text, counts in zip(given, tables.counts(given)):
                total = int(counts[-1])
                n_bytes.append(len(text.encode()))
                n_tokens.append(total)
                fits.append(len(text) if total <= limit else int(np.flatnonzero(counts <= limit)[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens]), pa.array(fits, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"])

    return by_batch(docs, ["doc_id", "text"], SCHEMA, rows)

"""Packing of documents into training sequences by multiway differencing.

Each document is encoded, ended by an end-of-text id and cut into pieces.  Full
sequences stand alone.  The others are collected into groups and dealt to the
fewest windows that could hold them by the Karmarkar-Karp method: every piece
begins as a partition with one filled window, and the two partitions with the
largest imbalance are merged again and again, the fullest window of one with the
emptiest of the other, which leaves windows of nearly equal length.  When one of
them exceeds the capacity, the group is dealt to one window more.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from autolien.llm.common import SLICE, by_batch, byte_characters, shipped_file, sliced, texts

END = 0
PIECE = 160  # tokens of the pieces that are dealt out; shorter pieces pad less
GROUP = 1500  # pieces dealt out together
WORDS_KEPT = 800_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class Encoder(dict):
    """Text -> ids as little-endian unsigned 32-bit bytes.

    The tokenizer never joins text across a line end or a single space that a
    word follows.  So words, with the space before them if there is one, are
    encoded once and then looked up.  New ones are encoded together, as lines, by
    a faster library with the same merges."""

    def __init__(self, tokenizer: bytes):
        import tiktoken
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_buffer(tokenizer)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        byte = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(map(byte.__getitem__, t)): i
                 for t, i in self.library.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.blanks = re.compile(r"\s[\s\x1c-\x1f]|\A\s|\s\Z|\0").search
        self.line_end = self.raw("\n")

    def raw(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[str]) -> None:
        ids = np.array(self.fast.encode_ordinary("\n".join(words)), "<u4")
        ends = np.append(np.flatnonzero(ids == self.line_end), len(ids)) * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self[word] = data[start:end]
            start = end + 4

    def encoded(self, texts: list[str]) -> list[bytes]:
        if len(self) > WORDS_KEPT:
            self.clear()
        self["\n"] = self.line_end.tobytes()
        words = [None if not t or self.blanks(t) or any(s in t for s in self.special) else
                 t.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") for t in texts]
        new = [w for w in set().union(*(w for w in words if w)) if w not in self]
        if new:
            self.learn(new)
        return [b"".join(map(self.__getitem__, w)) if w else self.raw(t).tobytes() for t, w in zip(texts, words)]


@functools.lru_cache(1)
def encoder(tokenizer: bytes) -> Encoder:
    return Encoder(tokenizer)


def near_equal_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deal items to windows of at most ``capacity``: lists of item numbers."""
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    count = -(-sum(lengths) // capacity)
    while lengths:
        # A partition lists only windows that are filled, by falling sum, as
        # (sum, items); the others of its ``count`` windows are empty.
        order = itertools.count()
        heap = [(-n, next(order), [(n, [i])]) for i, n in enumerate(lengths)]
        heapq.heapify(heap)
        while len(heap) > 1:
            _, _, a = heapq.heappop(heap)
            _, _, b = heapq.heappop(heap)
            free = count - len(a)
            # The fullest windows of b meet the empty ones of a, then its emptiest.
            merged = a[:max(0, len(a) - max(0, len(b) - free))] + b[:free]
            merged += [(x + y, i + j) for (x, i), (y, j) in zip(reversed(a), b[free:])]
            merged.sort(key=lambda w: -w[0])
            low = merged[-1][0] if len(merged) == count else 0
            # Of equal imbalances the one merged last comes last, which keeps lists short.
            heapq.heappush(heap, (low - merged[0][0], next(order), merged))
        if heap[0][2][0][0] <= capacity:
            return [items for _, items in heap[0][2]]
        count += 1
    return []


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """``docs(doc_id, text)`` -> the pieces of each document and their places.

    ``start`` counts the ids of the document before the piece, ``offset`` those
    of the sequence.  A null or empty text is the end-of-text id alone.  Each
    task packs its own rows, so nothing is shuffled and at most ``GROUP`` pieces
    wait in memory; a sequence id names the task and its number there."""
    data = shipped_file(docs.sparkSession, tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(data.value).encoded
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, length, crc, doc_tokens)

        def placed(last: bool) -> Iterator[tuple]:
            nonlocal sequence, waiting
            while len(waiting) >= GROUP or last and waiting:
                group, waiting = waiting[:GROUP], waiting[GROUP:]
                for window in near_equal_windows([p[2] for p in group], capacity):
                    offset = 0
                    for i in window:
                        yield *group[i], sequence, offset
                        offset += group[i][2]
                    sequence += 1

        def batch_of(places: list[tuple]) -> pa.RecordBatch:
            columns = zip(*places) if places else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in sliced(batches, SLICE):
            done = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts(batch))):
                ids += END.to_bytes(4, "little")
                total, start = len(ids) // 4, 0
                while start < total:
                    full = total - start >= capacity
                    length = capacity if full else min(PIECE, capacity, total - start)
                    piece = (doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total)
                    if full:
                        done.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(piece)
                    start += length
            yield batch_of(done + list(placed(False)))
        yield batch_of(list(placed(True)))

    return by_batch(docs, ["doc_id", "text"], SCHEMA, rows)

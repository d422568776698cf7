"""Ranked lexical search the other way round: the items stay, the documents pass by.

An inverted index over the items' terms is sent to every task.  Each document's term
counts run through it once, which gives the document's score for every item that
shares a term.  A task keeps a heap of the best documents for each item; the heaps of
all tasks are merged in two steps.  So the documents are never shuffled, and what is
kept doesn't grow with them.

Items come in blocks of bounded size, each with an index of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolien.llm.common import by_batch
from autolien.llm.hashed_words import hashed_words

BEST = 10
BLOCK = 20_000_000  # bytes of item texts in one index
SCORES = 4_000_000  # scores that a task holds at a time
HEAPS = 1000  # heaps merged in the first step

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class ItemIndex:
    """``postings[first[t]:first[t + 1]]`` are the places in ``items`` of those that
    hold the term with hash ``terms[t]``."""
    items: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    postings: np.ndarray

    @classmethod
    def over(cls, ids: list[int], texts: list[str]) -> ItemIndex:
        """Rows that share an id are one item with the terms of all."""
        items, of_row = np.unique(np.array(ids, np.int64), return_inverse=True)
        pairs = [np.empty((0, 2), np.uint64)]
        for part in hashed_words(pa.array(texts, pa.string()), BETWEEN_TERMS):
            rows = np.repeat(np.arange(part.at, part.at + part.rows), np.diff(part.first))
            pairs.append(np.stack([part.words, of_row[rows].astype(np.uint64)], 1))
        found = np.unique(np.concatenate(pairs), axis=0)
        terms, first = np.unique(found[:, 0], return_index=True)
        return cls(items, terms, np.append(first, len(found)), found[:, 1].astype(np.int64))

    def hits(self, part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the documents of a part: document, term and times of each term that
        both the document and an item hold."""
        size = len(self.terms)
        if not size:
            return (np.empty(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.terms, part.words), size - 1)
        known = self.terms[at] == part.words
        doc = np.repeat(np.arange(part.rows), np.diff(part.first))
        both, times = np.unique(doc[known] * size + at[known], return_counts=True)
        return both // size, both % size, times


def term_statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold
    each term of the index."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more counts come after those of the terms.
        total = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for part in hashed_words(batch.column("text"), BETWEEN_TERMS):
                total[:-2] += np.bincount(index.hits(part)[1], minlength=len(index.terms))
                total[-2:] += [np.count_nonzero(np.diff(part.first)), len(part.words)]
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["key", "n"])

    total = np.zeros(len(index.terms) + 2, np.int64)
    for key, n in by_batch(docs, ["text"], "key long, n long", rows).groupBy("key").agg(F.sum("n")).collect():
        total[key] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def highest(item: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` documents of each item; equal scores by document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    start = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.empty(0, np.int64)
    place = np.arange(len(item)) - np.repeat(start, np.diff(np.append(start, len(item))))
    return order[place < best]


def best_in_tasks(docs: DataFrame, index: ItemIndex, best: int) -> DataFrame:
    """``(item_id, doc_id, score)`` of each task's heaps."""
    n_docs, n_terms, holders = term_statistics(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    width = len(index.items)

    def scored(part, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, document and score, of some documents at a time."""
        doc, term, times = index.hits(part)
        size = np.diff(part.first)
        norm = 10 + (90 * size * n_docs) // max(n_terms, 1)
        gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[doc]))
        step = max(1, SCORES // max(width, 1))
        for low in range(0, part.rows, step):
            a, b = np.searchsorted(doc, [low, low + step])
            n = index.first[term[a:b] + 1] - index.first[term[a:b]]
            # Place of each posting: its term's first, then one more each time.
            at = np.arange(n.sum()) + np.repeat(index.first[term[a:b]] - np.cumsum(n) + n, n)
            cell = np.repeat(doc[a:b] - low, n) * width + index.postings[at]
            # Sums stay far below 2**53, so they are exact.
            total = np.bincount(cell, np.repeat(gain[a:b], n), min(step, part.rows - low) * width).astype(np.int64)
            found = np.flatnonzero(total)
            yield found % width, ids[low + found // width], total[found]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.zeros(width, np.int64)  # score that a new document must reach
        for batch in batches:
            known = batch.filter(batch.column("doc_id").is_valid())
            ids = known.column("doc_id").cast(pa.int64()).to_numpy()
            for part in hashed_words(known.column("text"), BETWEEN_TERMS):
                for item, doc, score in scored(part, ids[part.at:part.at + part.rows]):
                    good = score >= least[item]
                    if good.any():
                        joined = [np.concatenate([old, new[good]]) for old, new in zip(heap, (item, doc, score))]
                        kept = highest(*joined, best)
                        heap = tuple(x[kept] for x in joined)
                        full = np.bincount(heap[0], minlength=width) == best
                        lowest = np.full(width, np.iinfo(np.int64).max)
                        np.minimum.at(lowest, heap[0], heap[2])
                        least = np.where(full, lowest, 0)
        yield pa.RecordBatch.from_arrays([pa.array(index.items[heap[0]]), pa.array(heap[1]), pa.array(heap[2])],
                                         ["item_id", "doc_id", "score"])

    return by_batch(docs, ["doc_id", "text"], "item_id long, doc_id long, score long", rows)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``docs(doc_id, text)``, ``items(item_id, text)`` -> the ``best`` documents for each
    item by BM25 in whole numbers: ``(item_id, rank, doc_id, score)``.

    Every document is ranked for every item.  Equal scores rank by ``doc_id``.  Only
    scores above 0 count, so an item without terms, or whose terms no document holds,
    has no rows.  Rows without an id are never ranked, but documents without one count
    in the statistics.  Repeated documents rank each for itself; item rows that share
    an id are one item."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK) or 1
    heaps = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = best_in_tasks(docs, ItemIndex.over([r.item_id for r in own], [r.text for r in own]), best)
        heaps = found if heaps is None else heaps.unionByName(found)
    order = [F.desc("score"), "doc_id"]
    for keys in (["item_id", "of"], ["item_id"]):
        if "of" in keys:
            heaps = heaps.withColumn("of", F.floor(F.spark_partition_id() / HEAPS))
        heaps = heaps.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return heaps.select("item_id", "rank", "doc_id", "score")

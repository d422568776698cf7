"""Toxicity scores from a classifier that ignores which group a text names.

A logistic model over the words of a text and their stems is fitted to labelled
texts.  Each text that names a group also gets a counterfactual, in which the
group is swapped for another of its kind, and the fit penalises the square of the
difference between the two scores.  So a neutral mention of a group that happens
to be frequent in toxic texts doesn't raise a score.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import by_batch, sliced, texts

#: Groups that a text may name.  A term is swapped for the next of its line.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["immigrants", "natives", "refugees"], ["immigrant", "native", "refugee"],
    ["africans", "americans", "europeans", "mexicans", "chinese", "indians"],
    ["disabled", "deaf", "blind", "autistic"], ["old", "young"],
]
SWAPS = {t: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, t in enumerate(line)}
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)  # letters of the stems, which catch the inflected forms of a word


def features(words: set[str]) -> set[str]:
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS))


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        found = self.weights.keys() & features(set(WORD.findall(text.lower())))
        logit = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(rows: list[tuple[list[str], int]], sparsity: float = 1e-3, fairness: float = 1.0,
        steps: int = 200, min_documents: int = 3) -> ToxicityModel:
    """Fit to ``(distinct words, label)`` rows by accelerated proximal gradient
    steps; both labels weigh the same.  ``fairness`` weighs the counterfactuals.
    Without rows of both labels, every score is the share of label 1."""
    positive = sum(y for _, y in rows)
    if positive in (0, len(rows)):
        share = np.clip(positive / len(rows), 0.01, 0.99) if rows else 0.01
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    seen = {label: Counter(f for words, y in rows if y == label for f in features(set(words))) for label in (0, 1)}
    # A feature whose share of texts hardly differs by label would get no weight.
    vocabulary = sorted(f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] >= min_documents
                        and abs(seen[1][f] / positive - seen[0][f] / (len(rows) - positive)) >= 4 * sparsity)
    number = {f: i for i, f in enumerate(vocabulary)}
    swapped = [(i, features({SWAPS.get(w, w) for w in words})) for i, (words, _) in enumerate(rows)
               if not SWAPS.keys().isdisjoint(words)]

    def entries(bags: Iterable[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Row and feature of each entry of a sparse matrix."""
        columns = [np.array([number[f] for f in number.keys() & bag], np.int32) for bag in bags]
        return (np.repeat(np.arange(len(columns)), [len(c) for c in columns]),
                np.concatenate([np.empty(0, np.int32), *columns]))

    y = np.array([label for _, label in rows], float)
    share = np.where(y == 1, 0.5 / positive, 0.5 / (len(rows) - positive))
    row, col = entries(features(set(words)) for words, _ in rows)
    # Rows of differences between a text and its counterfactual.
    more_row, more_col = entries(features(set(rows[i][0])) for i, _ in swapped)
    less_row, less_col = entries(s for _, s in swapped)
    size, pairs = len(vocabulary), max(1, len(swapped))
    w, bias = np.zeros(size), 0.0
    ahead, ahead_bias, momentum = w, bias, 1.0
    # The traces of both parts bound their curvature.
    apart = np.mean([len(s ^ features(set(rows[i][0]))) for i, s in swapped]) if swapped else 0
    step = 1 / (0.25 * (1 + share @ np.bincount(row, minlength=len(rows))) + 2 * fairness * apart)

    def objective_step(v: np.ndarray, b: float, step: float) -> tuple[np.ndarray, float]:
        error = share * (1 / (1 + np.exp(-np.clip(np.bincount(row, v[col], len(rows)) + b, -30, 30))) - y)
        slope = np.bincount(col, error[row], size)
        if swapped:
            gap = np.bincount(more_row, v[more_col], pairs) - np.bincount(less_row, v[less_col], pairs)
            gap *= 2 * fairness / pairs
            slope += np.bincount(more_col, gap[more_row], size) - np.bincount(less_col, gap[less_row], size)
        v = v - step * slope
        return np.sign(v) * np.maximum(np.abs(v) - step * sparsity, 0), b - step * error.sum()

    for _ in range(steps):
        new, new_bias = objective_step(ahead, ahead_bias, step)
        if (ahead - new) @ (new - w) > 0:  # the momentum overshoots
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - w), new_bias + pull * (new_bias - bias)
        w, bias, momentum = new, new_bias, following
    return ToxicityModel(float(bias), {vocabulary[i]: float(w[i]) for i in np.flatnonzero(w)})


def held_out(doc_id: str = "doc_id"):
    """One document in five, told by its id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> ToxicityModel:
    """Fit a model to at most ``max_rows`` texts of each label, which the hash of
    their ids picks; held-out documents and rows without a label are left out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(max_rows).union(
        known.where("toxic = 0").orderBy(order).limit(max_rows))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [sorted(set(WORD.findall(t.lower()))) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("toxic")],
                                             ["words", "toxic"])

    # The picked ids are few, by max_rows, whatever the size of the tables.
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = by_batch(chosen, ["text", "toxic"], "words array<string>, toxic int", rows).toLocalIterator()
    return fit([(list(map(sys.intern, words)), toxic) for words, toxic in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, score``, from 0 to 1, one row per input
    row.  A null or empty text has the score of a text without known words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([model.score(t) for t in texts(batch)], pa.float64())],
                ["doc_id", "score"])

    return by_batch(docs, ["doc_id", "text"], "doc_id long, score double", rows)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.filter(pa.array([model.score(t) < threshold for t in texts(batch)], pa.bool_()))

    return by_batch(docs, docs.columns, docs.schema, rows)

"""Ranked search, spelling variants and embedding groups against plain computations."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from autolien.llm import embedding_groups as vectors
from autolien.llm import reversed_search, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_ranking(docs, items, best):
    counts = [(i, Counter(TERM.findall(lowered(t or "")))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, terms in items.items():
        found = []
        for doc, c in counts:
            norm, score = 100 - 90 + 90 * c.total() * n_docs // n_terms, 0
            for w in terms:
                df = sum(w in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * norm))
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:best])]
    return sorted(out)


@pytest.mark.parametrize("block", [20_000_000, 100])
def test_ranking_equals_the_plain_one(spark, odd_docs, odd_rows, monkeypatch, block):
    monkeypatch.setattr(reversed_search, "BLOCK", block)
    # Made-up items: a copy of a document, common terms, none that occur, no terms, null, and two rows of one item.
    rows = [(1, odd_rows[5][1]), (2, "AB cd é ab"), (3, "zzzzzzzzz"), (4, " .,- "), (5, None), (6, "one"), (6, "東京 two")]
    items = {i: {w for j, t in rows if j == i for w in TERM.findall(lowered(t or ""))} for i, _ in rows}
    found = reversed_search.rank_documents(odd_docs, spark.createDataFrame(rows, "item_id long, text string"), best=4)
    assert sorted(map(tuple, found.collect())) == plain_ranking([r[:2] for r in odd_rows], items, 4)


def test_ranking_of_nothing(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert reversed_search.rank_documents(no_docs, items).count() == 0
    assert reversed_search.rank_documents(odd_docs, items.limit(0)).count() == 0


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shard", [20_000, 15])
def test_spelling_variants_equal_all_pairs(spark, shard):
    # Made-up words of few letters, so that many are near each other and many share a half.
    rng = random.Random(3)
    count = {"".join(rng.choices("abé", k=rng.randint(2, 7))): rng.choice([1, 2, 3, 11, 60, 400]) for _ in range(250)}
    words = spark.createDataFrame([(w,) for w, n in count.items() for _ in range(n)] + [(None,)], "word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling_variants.spelling_variants(words, min_length=4, min_count=2, shard=shard).collect()}
    known = {w: n for w, n in count.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in known if one_error(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 5 * known[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    assert got == {w: (form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known}
    assert any(root(w) != (form[w] or w) for w in known)


def test_letter_runs(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([(1, "Straße-ÉCOLE abc1defghij ×÷abcd"), (2, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in spelling_variants.letter_runs(rows).collect()} == {(1, "straße"), (1, "defghij"), (1, "×÷abcd")}
    assert spelling_variants.spelling_variants(spelling_variants.letter_runs(no_docs)).count() == 0


def test_embedding_groups_equal_all_pairs(spark, monkeypatch):
    # Small cells and parts, so that cells have guests and are compared in parts.
    monkeypatch.setattr(vectors, "CELL", 40)
    monkeypatch.setattr(vectors, "PART", 60)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 24))
    rows = np.concatenate([base, base[:60] + rng.normal(size=(60, 24)) * 0.12, np.repeat(base[:1], 80, 0) + rng.normal(size=(80, 24)) * 0.1,
                           base[5:9], base[20:22] * 7])
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan"), *[1.0] * 23], [float("inf"), *[1.0] * 23], [None, *[1.0] * 23]]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in data + [(1000 + i, v) for i, v in enumerate(odd)]],
                                  "vec_id long, embedding array<double>, node string, n int")
    got = {r.vec_id: r for r in vectors.embedding_groups(table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(tuple(got[1000 + i]) == (1000 + i, 0, 1000 + i, True) for i in range(len(odd)))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.minimum(label, np.where(linked, label[None], len(rows)).min(1))
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.97 * linked.sum()
    same = np.array([got[i].component_id for i in range(len(rows))]) == label
    assert same.mean() >= 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vectors.embedding_groups(table.limit(0)).count() == 0

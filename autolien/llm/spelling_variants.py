"""Spelling variants: words one typing error apart, grouped under the most frequent.

One error leaves the first or the second half of a word whole.  The words that share a
half meet in a task, which indexes them by an FM-index over their delimited text.  A
search matches the whole half exactly, then goes on over the other half with one error
allowed, by intervals of suffix ranks.  The index is read from the end of a word to its
start; for the other direction, words are turned round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import ship_package
from autolien.session import discard, work_dir

MIN_LENGTH, MIN_COUNT = 6, 5
STRONGER = 5  # a form is at least this many times as frequent as its variant
SHARD = 20_000  # words indexed together
CHUNK = 2000  # words searched at a time
RUN = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, word)`` for each run of at least
    ``min_length`` letters, A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.filter(F.regexp_extract_all("text", F.lit(RUN), F.lit(0)), lambda w: F.length(w) >= min_length)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, lower))


class WordIndex:
    """FM-index over distinct ``words`` that are sorted by code point.

    The text is a delimiter before and after each word, then an end.  Characters are
    numbered in order: 0 the end, 1 the delimiter, then the letters.  The suffixes that
    begin with a delimiter are thereby ranked as the words are."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters, codes = np.unique(points, return_inverse=True)
        sizes = np.array(list(map(len, words)))
        self.start = np.cumsum(sizes + 1) - sizes
        self.text = np.ones(len(points) + len(words) + 2, np.int64)
        self.text[np.arange(len(points)) + np.repeat(np.arange(1, len(words) + 1), sizes)] = codes + 2
        self.text[-1] = 0
        self.end = self.start + sizes
        self.letters = np.arange(2, len(letters) + 2)
        size = len(self.text)
        ranks = self._suffix_ranks()
        before = np.empty(size, np.int64)
        before[ranks] = np.roll(self.text, 1)  # the character before each suffix, by rank
        self.width = size + 1
        self.known = np.sort(before * self.width + np.arange(size))

    def _suffix_ranks(self) -> np.ndarray:
        size, step, rank = len(self.text), 1, self.text
        while True:
            key = rank * (size + 1)
            key[:-step] += rank[step:] + 1
            found, rank = np.unique(key, return_inverse=True)
            if len(found) == size:
                return rank
            step *= 2

    def extended(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with a letter and then as those from
        ``low`` up to ``high`` do."""
        return np.searchsorted(self.known, letter * self.width + low), np.searchsorted(self.known, letter * self.width + high)

    def near(self, query: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word in ``query`` and another one error away that ends with the
        same ``whole`` characters."""
        first, place = self.start[query], self.end[query]
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.text))
        last = self.end[query] - whole
        while (open_ := place >= last).any():
            low[open_], high[open_] = self.extended(self.text[place[open_]], low[open_], high[open_])
            place = place - open_
        # Up to here all is equal.  States are query, place in it, and interval.
        erring, of = [], np.arange(len(query))
        while len(of):
            letter = self.text[place]
            inside = letter > 1
            a, b = self.extended(self.letters[None], low[:, None], high[:, None])
            there = b > a
            one, new = np.nonzero(there)  # another letter stands here in addition
            erring.append((of[one], place[one], a[there], b[there]))
            one, new = np.nonzero(there & inside[:, None] & (self.letters[None] != letter[:, None]))  # or instead
            erring.append((of[one], place[one] - 1, a[one, new], b[one, new]))
            erring.append((of[inside], place[inside] - 1, low[inside], high[inside]))  # or the letter is missing
            low, high = self.extended(letter[inside], low[inside], high[inside])
            of, place = of[inside], place[inside] - 1
        of, place, low, high = (np.concatenate(x) for x in zip(*erring))
        found = []
        while len(of):
            low, high = self.extended(self.text[place], low, high)
            done = place < first[of]
            live = high > low
            found.append(np.stack([of[done & live], low[done & live] - 2], 1))
            go = live & ~done
            of, place, low, high = of[go], place[go] - 1, low[go], high[go]
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
        return query[pairs[:, 0]], pairs[:, 1]


def best_near(table: pa.Table) -> pa.Table:
    """For a shard of ``(side, half, word, n, asks, own)``, the words that ask with the
    number of words near them and the most frequent of these.  Only words that belong
    here by the half that is asked for count, so that none counts in two tasks.

    On side 0 the second half is whole, on side 1 the first.  Pairs with the first half
    whole are left to side 1."""
    side = table.column("side")[0].as_py()
    turned = (lambda w: w[::-1]) if side else (lambda w: w)
    counts, asking, members = {}, {}, set()
    for half, word, n, asks, own in zip(*(table.column(c).to_pylist() for c in ("half", "word", "n", "asks", "own"))):
        counts[turned(word)] = n
        if asks:
            asking[turned(word)] = half
        if own:
            members.add((half, turned(word)))
    words = sorted(counts)
    index = WordIndex(words)
    query = np.array([i for i, w in enumerate(words) if w in asking], np.int64)
    whole = np.array([len(asking[words[i]]) for i in query.tolist()], np.int64)
    near: dict[int, int] = {}
    best: dict[int, tuple[int, str]] = {}
    for at in range(0, len(query), CHUNK):
        for q, v in zip(*(x.tolist() for x in index.near(query[at:at + CHUNK], whole[at:at + CHUNK]))):
            if (asking[words[q]], words[v]) not in members or not side and words[v].startswith(words[q][:len(words[q]) // 2]):
                continue
            near[q] = near.get(q, 0) + 1
            option = -counts[words[v]], turned(words[v])
            best[q] = min(best.get(q, option), option)
    return pa.table({"word": pa.array([turned(words[q]) for q in near], pa.string()),
                     "n_near": pa.array(list(near.values()), pa.int64()),
                     "form": pa.array([best[q][1] for q in near], pa.string()),
                     "form_n": pa.array([-best[q][0] for q in near], pa.int64())})


def near_words(vocabulary: DataFrame, shard: int = SHARD) -> DataFrame:
    """``vocabulary(word, n)``, distinct words -> for each word with others one error
    away: their number ``n_near``, and the most frequent of them (``form``, ``form_n``),
    the smallest of equals.

    Words meet by their halves.  A half with more than ``shard`` words is dealt to
    several tasks, and what asks for it asks in each."""
    ship_package(vocabulary.sparkSession)
    size = F.length("word")
    # A word one longer or shorter may have a half one longer or shorter.
    first = F.transform(F.array_distinct(F.array(F.floor((size - 1) / 2), F.floor((size + 1) / 2), F.floor(size / 2))), lambda k: F.struct(
        F.lit(1).alias("side"), F.substring(F.col("word"), F.lit(1), k.cast("int")).alias("half"), (k == F.floor(size / 2)).alias("asks")))
    second = F.transform(F.array_distinct(F.array(F.ceil((size - 1) / 2), F.ceil((size + 1) / 2), F.ceil(size / 2))), lambda k: F.struct(
        F.lit(0).alias("side"), F.substring(F.col("word"), (size - k + 1).cast("int"), k.cast("int")).alias("half"),
        (k == F.ceil(size / 2)).alias("asks")))
    entries = vocabulary.select("word", "n", F.inline(F.concat(first, second)))
    large = (entries.groupBy("side", "half").agg(F.count("*").alias("m")).where(F.col("m") > shard)
             .select("side", "half", F.ceil(F.col("m") / shard).cast("int").alias("parts")))
    dealt = entries.join(large, ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    place = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("place", place).withColumn("part", F.explode(
        F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("place"))))
    shards = 1 + vocabulary.count() * 4 // shard
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("half", "part"), F.lit(shards)))
    found = dealt.select("side", "shard", "half", "word", "n", "asks", (F.col("part") == F.col("place")).alias("own")).groupBy("side", "shard").applyInArrow(
        best_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` -> ``(word, root)``, the last form that forms lead to.  Each
    round doubles the steps taken; a form is far more frequent than its word, so chains
    are short and end."""
    spark = forms.sparkSession
    path = work_dir(spark, "word-roots")
    forms.select("word", F.col("form").alias("root")).write.parquet(path)
    while True:
        known = spark.read.parquet(path)
        further = known.join(known.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")
        if further.isEmpty():
            return known
        before, path = path, work_dir(spark, "word-roots")
        known.join(further.select("word", "next"), "word", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(path)
        discard(spark, before)


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, shard: int = SHARD) -> DataFrame:
    """``words(word)``, a row for each occurrence -> for each word of ``min_length``
    letters and ``min_count`` occurrences: its number ``n``, how many such words are one
    error away (``n_near``), the most frequent of these as its ``form``, if that is five
    times as frequent, with ``form_n``, and the ``root`` that forms lead to.

    An error is one letter added, left out or replaced.  A null word is none.  Words
    need at least two letters, one for each half."""
    spark = words.sparkSession
    path = work_dir(spark, "vocabulary")
    (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= min_count).write.parquet(path))
    vocabulary = spark.read.parquet(path)
    path = work_dir(spark, "word-forms")
    strong = F.col("form_n") >= STRONGER * F.col("n")
    (vocabulary.join(near_words(vocabulary, shard), "word", "left")
     .select("word", F.when(strong, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(strong, F.col("form_n")).alias("form_n")).write.parquet(path))
    known = spark.read.parquet(path)
    return (known.join(roots(known.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

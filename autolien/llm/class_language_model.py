"""Language-model scores from word classes.

Exchange clustering moves the most frequent words between classes until the class
bigrams of the corpus are as likely as they get.  Every other word then takes the class
that makes the classes of its neighbours most likely.  The end of a text is a class of
its own.  A text's probability is the product of its class transitions and of the
emission of each word from its class.  The words that training lacks count as one
unknown word, as likely as all words that occur once are together.

Words are known by a 64-bit hash.  The classes and counts of all words stay in a table.
Only the most frequent ones, up to a fixed number, are sent to the tasks; the others of
a text are joined with the table, and so are their neighbours when these aren't frequent
either.  So each word has its own class also as a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import by_batch, most_frequent
from autolien.llm.hashed_words import hashed_words, mixed
from autolien.session import work_dir

CLUSTERED = 1000  # words dealt to classes by exchange; one number more for others, one for ends
CLASSES = 40
FREQUENT = 250_000  # words whose counts every task gets
HELD = 1_000_000  # distinct words whose counts a task gathers before it passes them on
END = 0  # stands for the end of a text among the hashes
SMOOTHING = 0.5  # added to each class transition
BUCKET = 100_000  # words that a task finds the classes of


def merged_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def with_ends(part) -> np.ndarray:
    """The words of a part with an end after each text."""
    return np.insert(part.words, part.first[1:], np.uint64(END))


def counted(docs: DataFrame, keys_of, kind: str) -> DataFrame:
    """Sum over all texts how often each key occurs: ``(key, n)``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            keys, n = merged_counts(found)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for part in hashed_words(batch.column("text")):
                found.append(np.unique(keys_of(with_ends(part)), return_counts=True))
                if sum(len(k) for k, _ in found) > 2 * HELD:
                    found = [merged_counts(found)]
                    if len(found[0][0]) > HELD:
                        yield passed_on()
                        found = []
        if found:
            yield passed_on()

    return by_batch(docs, ["text"], "key long, n long", rows).groupBy("key").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """Class of each word but the last two, from counts of adjacent words.  The last
    two, the other words and the ends, are classes of their own.  A word moves to the
    class that gives the most likely class bigrams; ties keep it or take the first."""
    size, words = classes + 2, len(pairs) - 2
    own = np.append(np.arange(words) % classes, [classes, classes + 1])
    f = lambda x: x * np.log(np.maximum(x, 1e-12))
    member = np.eye(size)[own]
    after, before = pairs @ member, pairs.T @ member  # of each word, by class
    joint = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            old, out, into, self_pair = own[w], after[w].copy(), before[w].copy(), pairs[w, w]
            out[old] -= self_pair
            into[old] -= self_pair
            joint[old] -= out
            joint[:, old] -= into
            joint[old, old] -= self_pair
            row, col = joint.sum(1), joint.sum(0)
            # What the word would add to the row, the column and the corner of each class.
            gain = (f(joint + out) - f(joint)).sum(1) + (f(joint + into[:, None]) - f(joint)).sum(0)
            corner = np.diag(joint)
            gain += f(corner + out + into + self_pair) - f(corner + out) - f(corner + into) + f(corner)
            gain -= f(row + out.sum() + self_pair) - f(row) + f(col + into.sum() + self_pair) - f(col)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            joint[new] += out
            joint[:, new] += into
            joint[new, new] += self_pair
            if new != old:
                own[w], moved = new, moved + 1
                for table, column in ((after, pairs[:, w]), (before, pairs[w])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return own


def classes_by_neighbours(docs: DataFrame, keys: np.ndarray, number: np.ndarray, own: np.ndarray, joint: np.ndarray, words: int) -> DataFrame:
    """``(key, class)`` of each word that exchange left out, from the classes that stand
    before and after it; ties take the first class.  ``joint`` counts class bigrams, and
    ``words`` is about how many words there are."""
    clustered, size = len(own) - 2, len(joint)
    # How much likelier each class makes a class before it, and one after it.
    smooth = joint + SMOOTHING
    gain = np.log(smooth / smooth.sum(0) / smooth.sum(1, keepdims=True))[:, :CLASSES]
    gain = np.concatenate([gain, np.log(smooth / smooth.sum(1, keepdims=True))[:CLASSES].T])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held = [], 0

        def passed_on() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held or [np.empty((0, 2), np.uint64)]), axis=0, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].view(np.int64)), pa.array(pairs[:, 1].astype(np.int32)), pa.array(n)],
                                              ["key", "beside", "n"])
        for batch in batches:
            for part in hashed_words(batch.column("text")):
                words = with_ends(part)
                n = numbers(keys, number, words)[1]
                of = own[n]
                other = np.flatnonzero(n == clustered)  # never the last, which is an end
                before = np.where(other > 0, of[other - 1], size - 1)
                held += [np.stack([words[other], before.astype(np.uint64)], 1),
                         np.stack([words[other], (size + of[other + 1]).astype(np.uint64)], 1)]
                size_held += 2 * len(other)
                if size_held > HELD:
                    yield passed_on()
                    size_held = 0
        yield passed_on()

    def best(table: pa.Table) -> pa.Table:
        found, at = np.unique(table.column("key").to_numpy(), return_inverse=True)
        beside, n = table.column("beside").to_numpy(), table.column("n").to_numpy()
        of = np.bincount(at * (2 * size) + beside, n, len(found) * 2 * size).reshape(len(found), -1)
        return pa.table({"key": found, "class": np.argmax(of @ gain, axis=1).astype(np.int32)})

    found = by_batch(docs, ["text"], "key long, beside int, n long", rows)
    bucket = F.pmod(F.col("key"), F.lit(1 + words // BUCKET)).alias("bucket")
    return (found.groupBy(bucket, "key", "beside").agg(F.sum("n").alias("n")).groupBy("bucket").applyInArrow(best, "key long, class int"))


@dataclass
class ClassModel:
    """What every task gets; ``words`` is the table of all words."""
    words: DataFrame  # key, n, emission (log10 of the share of its class that the word has) and class
    tokens: int
    distinct: int
    keys: np.ndarray  # hashes of the frequent words and the end, sorted
    known: np.ndarray  # their counts
    classes: np.ndarray  # their classes; the last entry, CLASSES, marks words that aren't among them
    emission: np.ndarray
    transition: np.ndarray  # log10, by class before and class; CLASSES is that of unknown words
    unknown: float  # log10 of the probability of an unknown word


def numbers(keys: np.ndarray, number: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the frequent ones, and its number; the number of a
    word that isn't there is that of the other words."""
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    there = keys[at] == words
    return np.where(there, at, -1), np.where(there, number[at], number[-1])


def adjacent(keys: np.ndarray, number: np.ndarray, size: int):
    """Keys of the pairs of numbers that stand next to each other; an end has the last."""
    def pair_keys(words: np.ndarray) -> np.ndarray:
        # Parts begin with a text, so an end stands before them.
        n = numbers(keys, number, words)[1].astype(np.uint64)
        return np.concatenate([[np.uint64(size - 1)], n[:-1]]) * np.uint64(size) + n
    return pair_keys


def pair_table(docs: DataFrame, keys: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    found = counted(docs, adjacent(keys, number, size), "pair").toPandas()  # at most size * size rows
    pairs = np.zeros(size * size)
    pairs[found["key"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(size, size)


def rare_words(docs: DataFrame, keys: np.ndarray, classes: np.ndarray) -> DataFrame:
    """``(key, before, after)`` of each word that isn't among ``keys``, with the classes
    beside it; CLASSES stands for a neighbour that isn't there either."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column("text")):
                words = with_ends(part)
                at, own = numbers(keys, classes, words)
                rare = np.flatnonzero(at < 0)  # never the last, which is an end
                before = np.concatenate([[CLASSES + 1], own[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(before[rare].astype(np.int32)),
                                                  pa.array(own[rare + 1].astype(np.int32))], ["key", "before", "after"])

    return by_batch(docs, ["text"], "key long, before int, after int", rows)


def rare_steps(docs: DataFrame, keys: np.ndarray, words: DataFrame) -> DataFrame:
    """``(doc_id, before, class)``: the classes of each two words in a row of which neither
    is among ``keys``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column("text")):
                found = with_ends(part)
                rare = keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] != found
                first = np.flatnonzero(rare[:-1] & rare[1:])
                doc = np.searchsorted(part.first[1:] + np.arange(part.rows), first)
                ids = batch.column("doc_id").slice(part.at, part.rows).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), pa.array(found[first].view(np.int64)),
                                                  pa.array(found[first + 1].view(np.int64))], ["doc_id", "key", "next"])

    of = lambda key, name: words.select(F.col("key").alias(key), F.col("class").alias(name))
    own = lambda name: F.coalesce(name, F.lit(CLASSES)).alias(name)
    return (by_batch(docs, ["doc_id", "text"], "doc_id long, key long, next long", rows)
            .join(of("key", "before"), "key", "left").join(of("next", "class"), "next", "left").select("doc_id", own("before"), own("class")))


def class_steps(docs: DataFrame, keys: np.ndarray, classes: np.ndarray, words: DataFrame) -> np.ndarray:
    """How often each class stands before each, with the classes of all ``words``."""
    joint = pair_table(docs, keys, classes, CLASSES + 2)
    if not joint[CLASSES].any():
        return joint  # all words are frequent
    joint[CLASSES] = joint[:, CLASSES] = 0
    # At most a row for each three classes, and for each two.
    near = rare_words(docs, keys, classes).join(words.select("key", "class"), "key").groupBy("before", "class", "after").count().toPandas()
    for before, after in (("before", "class"), ("class", "after")):
        known = near[(near[before] != CLASSES) & (near[after] != CLASSES)]
        np.add.at(joint, (known[before].to_numpy(), known[after].to_numpy()), known["count"].to_numpy())
    steps = rare_steps(docs.select(F.lit(0).alias("doc_id"), "text"), keys, words).groupBy("before", "class").count().toPandas()
    np.add.at(joint, (steps["before"].to_numpy(), steps["class"].to_numpy()), steps["count"].to_numpy())
    return joint


def train_class_model(docs: DataFrame) -> ClassModel:
    """Learn from every text of ``docs(text)``."""
    spark = docs.sparkSession
    path = work_dir(spark, "word-counts")
    counted(docs, lambda words: words, "word").write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    top = most_frequent(counts.where(F.col("key") != END), CLUSTERED).toPandas()
    keys = np.append(top["key"].to_numpy(np.int64).view(np.uint64), np.uint64(END))
    order = np.argsort(keys)
    clustered = len(top)
    # Numbers by frequency, from which the exchange starts.  The last entry stands for words without one.
    rank = np.empty(clustered, np.int32)
    rank[np.lexsort((top["key"], -top["n"]))] = np.arange(clustered)
    number = np.append(np.append(rank, clustered + 1)[order], clustered).astype(np.int32)
    pairs = pair_table(docs, keys[order], number, clustered + 2)
    own = exchange_classes(pairs)
    member = np.eye(CLASSES + 2)[own]

    rest = classes_by_neighbours(docs, keys[order], number, own, member.T @ pairs @ member, int(distinct))
    first = spark.createDataFrame([(int(k), int(own[r])) for k, r in zip(top["key"], rank)] + [(END, CLASSES + 1)], "key long, class int")
    path = work_dir(spark, "word-classes")
    counts.join(rest.unionByName(first), "key").write.parquet(path)
    words = spark.read.parquet(path)
    total = dict(words.groupBy("class").agg(F.sum("n")).collect())  # at most CLASSES + 1 rows
    sizes = np.array([total.get(c, 0) for c in range(CLASSES + 2)], float)

    top = most_frequent(words.where(F.col("key") != END), FREQUENT).toPandas()
    keys = np.append(top["key"].to_numpy(np.int64).view(np.uint64), np.uint64(END))
    order = np.argsort(keys)
    known = np.append(top["n"].to_numpy(np.int64), total.get(CLASSES + 1, 0))[order]
    classes = np.append(np.append(top["class"].to_numpy(np.int32), CLASSES + 1)[order], CLASSES).astype(np.int32)
    joint = class_steps(docs, keys[order], classes, words) + SMOOTHING
    joint[:, sizes == 0] = 0  # no word is of an empty class
    joint[CLASSES] = joint.sum(0) - joint[CLASSES]  # after an unknown word, a class is as likely as anywhere
    emission = np.log10(np.maximum(known, 1) / np.maximum(sizes[classes[:-1]], 1))
    unknown = (once + 1) / (tokens + 2)
    transition = np.log10(np.maximum(joint / np.maximum(joint.sum(1, keepdims=True), 1e-9), 1e-300)) + np.log10(1 - unknown)
    transition[:, CLASSES] = np.log10(unknown)
    table = words.join(F.broadcast(spark.createDataFrame([(c, float(max(n, 1))) for c, n in enumerate(sizes)], "class int, size double")), "class")
    return ClassModel(table.select("key", "n", "class", F.log10(F.col("n") / F.col("size")).alias("emission")), int(tokens), int(distinct),
                      keys[order], known, classes, emission, transition, float(np.log10(unknown)))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs(doc_id, text)`` -> tokens and known tokens of each text, its log10
    probability by the class model (``score``) and by add-one word counts
    (``base_score``), and its perplexity.

    One row per ``doc_id``; rows that share one are scored as one document of
    several texts.  A null or empty text is an end alone."""
    spark = docs.sparkSession
    keys, known, classes, emission, transition = model.keys, model.known, model.classes, model.emission, model.transition

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column("text")):
                words = with_ends(part)
                sizes = np.diff(part.first) + 1
                doc = np.repeat(np.arange(part.rows), sizes)
                at, own = numbers(keys, classes, words)
                before = np.concatenate([[CLASSES + 1], own[:-1]])
                count = np.where(at >= 0, known[at], 0)
                # A step from or to a word that isn't frequent is added once its class is known.
                log = np.where(at >= 0, np.where(before == CLASSES, 0, transition[before, own]) + emission[at], 0)
                total = lambda x: np.bincount(doc, x, part.rows)
                rare = np.flatnonzero(at < 0)
                beside = before[rare] * (CLASSES + 2) + own[rare + 1]
                found, times = np.unique(np.stack([doc[rare].astype(np.uint64), words[rare], beside.astype(np.uint64)], 1), axis=0,
                                         return_counts=True) if len(rare) else (np.empty((0, 3), np.uint64), np.empty(0, np.int64))
                ids = batch.column("doc_id").slice(part.at, part.rows).cast(pa.int64())
                zeros = np.zeros(len(found))
                # The rows of totals need no count; any key does that spreads them.
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([ids, ids.take(pa.array(found[:, 0].astype(np.int64)))]),
                    pa.array(np.concatenate([mixed(np.arange(1, part.rows + 1, dtype=np.uint64)).view(np.int64),
                                             found[:, 1].view(np.int64)])),
                    pa.array(np.concatenate([np.zeros(part.rows, np.int32), found[:, 2].astype(np.int32)])),
                    pa.array(np.concatenate([np.zeros(part.rows, np.int64), times])),
                    pa.array(np.concatenate([sizes, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([total(count > 0).astype(np.int64), zeros.astype(np.int64)])),
                    pa.array(np.concatenate([total(np.where(at >= 0, np.log10(count + 1.0), 0)), zeros])),
                    pa.array(np.concatenate([total(log), zeros]))],
                    ["doc_id", "key", "beside", "times", "tokens", "known", "base", "log"])

    found = by_batch(docs, ["doc_id", "text"], "doc_id long, key long, beside int, times long, tokens long, known long, base double, log double",
                     rows)
    steps = F.broadcast(spark.createDataFrame([(c, transition[:, c].tolist(), transition[c].tolist()) for c in range(CLASSES + 2)],
                                              "class int, into array<double>, onward array<double>"))
    times, n = F.col("times"), F.when(F.col("times") > 0, F.col("n"))
    before, after = F.floor(F.col("beside") / (CLASSES + 2)).cast("int"), F.col("beside") % (CLASSES + 2)
    step = lambda beside, of: F.when(beside == CLASSES, 0.0).otherwise(F.get(of, beside))
    per_token = float(np.log10(model.tokens + model.distinct + 1))
    parts = (found.join(model.words, "key", "left").withColumn("class", F.coalesce("class", F.lit(CLASSES))).join(steps, "class")
             .select("doc_id", "tokens", (F.col("known") + F.when(n > 0, times).otherwise(0)).alias("known"),
                     (F.col("base") + times * F.log10(F.coalesce(n, F.lit(0)) + 1.0)).alias("base"),
                     (F.col("log") + times * (F.coalesce("emission", F.lit(0.0)) + step(before, "into") + step(after, "onward"))).alias("log")))
    between = rare_steps(docs, keys, model.words).join(steps.withColumnRenamed("class", "before"), "before")
    none = F.lit(0).cast("long")
    parts = parts.unionByName(between.select("doc_id", none.alias("tokens"), none.alias("known"), F.lit(0.0).alias("base"),
                                             F.get("onward", "class").alias("log")))
    return (parts.groupBy("doc_id")
            .agg(F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base"), F.sum("log").alias("score"))
            .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"), "score",
                    F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))

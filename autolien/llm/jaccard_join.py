"""Groups of near duplicates: texts whose sets of five-word shingles have a Jaccard
similarity of at least 0.8, found exactly, with signature trees.

Equal sets are one node from the start.  Two sets can be similar only if they share
one of the first shingles of each, in any order that all sets agree on; with the
common shingles last, few sets meet without need.  The sets that share such a
shingle form a block.  In a block, a tree holds each set's size and a bitmap of its
shingles, and in its upper nodes the range of sizes and the OR of the bitmaps.  Two
nodes are compared only while the overlap that they allow suffices, and not when all
below them are linked already.

The blocks link what may be similar.  Each group that results is searched the same
way once more, now with the whole sets to decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolien.llm.common import by_batch, most_frequent, ship_package
from autolien.llm.hashed_words import hashed_words, mixed, shingle_hashes
from autolien.operators.graph import components
from autolien.session import discard, work_dir

PERCENT = 80
COMMON = 100_000  # common shingles that are put last; any number gives the same result
SEEN = 4  # occurrences among HELD shingles from which on one may be common
HELD = 4_000_000
LEAF, FANOUT = 32, 8
CELL = 4000  # sets compared in one task; larger groups are split
LANDMARKS = 16  # sets of a large group that all of its cells hold


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for part in hashed_words(column):
        for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist()):
            yield shingle_hashes(part.words[a:b])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most texts share, the rarest of them first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def frequent() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[n >= SEEN].view(np.int64)), pa.array(n[n >= SEEN])], ["key", "n"])

        size = 0
        for batch in batches:
            for own in shingle_sets(batch.column("text")):
                held.append(own)
                size += len(own)
                if size > HELD:
                    yield frequent()
                    size = 0
        yield frequent()

    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "common-shingles")
    by_batch(docs, ["text"], "key long, n long", rows).groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
    top = most_frequent(spark.read.parquet(path), COMMON).toPandas().sort_values(["n", "key"], ascending=[True, False])
    discard(spark, path)
    return top["key"].to_numpy(np.int64).view(np.uint64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Two to four bits for each shingle, in 64-bit words."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    out = np.zeros(bits, np.uint8)
    out[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(out, bitorder="little").view(np.uint64)


def needed(a, b):
    """Least overlap of sets of these sizes that are similar enough."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (rows) made as narrow as ``words``; what they share stays shared."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, words), axis=1)


class Node:
    def __init__(self, bits: np.ndarray, sizes: np.ndarray, spare: int, members: np.ndarray, below: list[Node]):
        self.bits, self.members, self.below, self.spare = bits, members, below, spare
        self.least, self.most = int(sizes.min()), int(sizes.max())


def signature_tree(sizes: np.ndarray, bitmaps: list[np.ndarray]) -> tuple[Node, list[int]]:
    """Tree over sets in the order of their sizes."""
    order = np.argsort(sizes, kind="stable")
    spare = [int(n) - int(np.bitwise_count(b).sum()) for n, b in zip(sizes, bitmaps)]

    def joined(of: list[Node]) -> Node:
        width = min(n.bits.shape[1] for n in of)
        bits = np.bitwise_or.reduce(np.concatenate([folded(n.bits, width) for n in of]))[None]
        # Shingles that a narrower bitmap no longer tells apart.
        lost = max(n.spare + int(np.bitwise_count(n.bits).sum(1).max()) - int(np.bitwise_count(folded(n.bits, width)).sum(1).min())
                   for n in of)
        return Node(bits, np.array([[n.least, n.most] for n in of]), lost, np.concatenate([n.members for n in of]), of)

    level, at = [], 0
    while at < len(order):
        width = len(bitmaps[order[at]])
        own = [i for i in order[at:at + LEAF] if len(bitmaps[i]) == width]
        level.append(Node(np.stack([bitmaps[i] for i in own]), sizes[own], max(spare[i] for i in own), np.array(own), []))
        at += len(own)
    while len(level) > 1:
        level = [joined(level[i:i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return level[0], spare


def links(sizes: np.ndarray, bitmaps: list[np.ndarray], sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Pairs that connect all sets that are similar (without ``sets``: that may be)."""
    root, spare = signature_tree(sizes, bitmaps)
    spare, group, found = np.array(spare), np.arange(len(sizes)), []
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        if 100 * min(a.most, b.most) < PERCENT * max(a.least, b.least):
            continue
        if group[a.members[0]] == group[b.members[0]] and (group[a.members] == group[a.members[0]]).all() and (
                group[b.members] == group[a.members[0]]).all():
            continue
        width = min(a.bits.shape[1], b.bits.shape[1])
        if a.below or b.below:
            if a is not b and a.below and b.below:
                shared = int(np.bitwise_count(a.bits & b.bits if a.bits.shape == b.bits.shape else
                                              folded(a.bits, width) & folded(b.bits, width)).sum())
                lost = max(a.spare, b.spare) if a.bits.shape == b.bits.shape else max(a.most, b.most)
                if shared + lost < needed(a.least, b.least):
                    continue
            if a is b:
                stack += [(x, y) for i, x in enumerate(a.below) for y in a.below[i:]]
            elif a.below and (len(a.members) >= len(b.members) or not b.below):
                stack += [(x, b) for x in a.below]
            else:
                stack += [(a, x) for x in b.below]
            continue
        left, right = folded(a.bits, width), folded(b.bits, width)
        shared = np.bitwise_count(left[:, None] & right[None]).sum(2, dtype=np.int64)
        # Of a set, what lies in bits that the other lacks can't be shared.
        n, m = sizes[a.members][:, None], sizes[b.members][None]
        most = np.minimum(n - np.bitwise_count(left).sum(1, dtype=np.int64)[:, None], m - np.bitwise_count(right).sum(
            1, dtype=np.int64)[None]) + shared
        fits = (most >= needed(n, m)) & (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m))
        for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(fits, 1) if a is b else fits))):
            i, j = a.members[i], b.members[j]
            if group[i] == group[j]:
                continue
            if sets is not None:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both < PERCENT * (len(sets[i]) + len(sets[j]) - both):
                    continue
            group[group == group[j]] = group[i]
            found.append((int(i), int(j)))
    return found


def linked(blocks: DataFrame, members: DataFrame, exact: bool) -> DataFrame:
    """``blocks(block, set_id, payload)`` -> ``(node, hub)``, pairs of sets of a block
    that connect those that are similar.  The payload is a bitmap with the size
    before it or, if ``exact``, the shingles.  ``members`` has the same rows without it,
    from a written table, so that counting them doesn't make the payloads.

    A block of more than ``CELL`` sets is split into cells that share landmarks.
    Cells are compared with each other only if the links that these give leave the
    block in parts."""
    spark = blocks.sparkSession
    ship_package(spark)

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        data = [np.frombuffer(p.as_buffer(), np.uint64) for p in table.column("payload").combine_chunks()]
        if exact:
            found = links(np.array(list(map(len, data))), list(map(bitmap, data)), data)
        else:
            found = links(np.array([int(d[0]) for d in data]), [d[1:] for d in data])
        return pa.table({"node": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "hub": pa.array([ids[j] for _, j in found], pa.int64())})

    def searched(cells: DataFrame, *keys: str) -> DataFrame:
        return cells.groupBy("block", *keys).applyInArrow(search, "node long, hub long")

    path = work_dir(spark, "blocks")
    sizes = members.groupBy("block").agg(F.count("*").alias("n"), F.min("set_id").alias("low"))
    large = sizes.where(F.col("n") > CELL).select("block", F.ceil(F.col("n") / CELL).cast("int").alias("cells"))
    large.write.parquet(path)
    large = spark.read.parquet(path)
    if large.isEmpty():
        return searched(blocks)
    dealt = (blocks.join(large, "block", "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
             .withColumn("cell", F.pmod(F.xxhash64("set_id"), F.col("cells")).cast("int")))
    marks = (dealt.where("cells > 1").select("block", "set_id", "cells", "cell").withColumn(
        "place", F.row_number().over(Window.partitionBy("block", "cell").orderBy("set_id"))).where("place = 1")
        .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("set_id")))
        .where(F.col("place") <= LANDMARKS).select("block", "set_id"))
    everywhere = (dealt.join(marks, ["block", "set_id"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
                  .where("other <> cell").withColumn("cell", F.col("other")).drop("other"))
    path = work_dir(spark, "links")
    searched(dealt.unionByName(everywhere), "cell").write.parquet(path)
    first = spark.read.parquet(path)
    parts = components(first).withColumnRenamed("node", "set_id")
    open_blocks = (dealt.where("cells > 1").join(parts, "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")).groupBy("block")
                   .agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("block"))
    pairs = (dealt.join(open_blocks, "block", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .where("other <> cell").withColumn("x", F.least("cell", "other")).withColumn("y", F.greatest("cell", "other")))
    return first.unionByName(searched(pairs, "x", "y"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to, for each input row.

    A text of fewer than five words is one shingle.  A null text, or one without
    words, has none and is linked with nothing."""
    sets, similar = similar_sets(docs)
    lowest = (sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("low")).join(similar, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    smallest = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    return (sets.join(lowest.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs(doc_id, text)`` -> the set of shingles of each row, as ``(doc_id, copy,
    n_shingles, set_id)`` with a hash of the text in ``copy``, and ``(set_id,
    component)`` of the sets that are linked with others."""
    spark = docs.sparkSession
    common = common_shingles(docs)
    places = np.argsort(common)
    ranked = common[places]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, first, payload = [], [], [], []
            for own in shingle_sets(batch.column("text")):
                n.append(len(own))
                ids.append(int(mixed(np.bitwise_xor.reduce(mixed(own)) + np.uint64(len(own))).view(np.int64)) if len(own) else None)
                length = len(own) - -(-PERCENT * len(own) // 100) + 1 if len(own) else 0
                at = np.minimum(np.searchsorted(ranked, own), max(len(ranked) - 1, 0))
                late = ranked[at] == own if len(ranked) else np.zeros(len(own), bool)
                begin = own[~late][:length]
                if len(begin) < length:
                    last = own[late]
                    begin = np.append(begin, last[np.argsort(places[at[late]])][:length - len(begin)])
                first.append(begin.view(np.int64))
                payload.append(np.append(np.uint64(len(own)), bitmap(own)).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(payload, pa.binary()), batch.column("copy")],
                ["doc_id", "n_shingles", "set_id", "first", "payload", "copy"])

    path = work_dir(spark, "shingle-sets")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    by_batch(hashed, ["doc_id", "text", "copy"],
             "doc_id long, n_shingles long, set_id long, first array<long>, payload binary, copy long", rows).write.parquet(path)
    sets = spark.read.parquet(path)
    known = sets.where("set_id IS NOT NULL")

    # Blocks of equal members are one; what tells them apart is an order-free hash.
    met = known.select("set_id", "first").dropDuplicates(["set_id"]).select(F.explode("first").alias("block"), "set_id").repartition("block")
    blocks = (met.groupBy("block").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
              .where("n > 1").groupBy("n", "members").agg(F.min("block").alias("block")).select("block"))
    met_path, path = work_dir(spark, "block-members"), work_dir(spark, "possible-links")
    met.join(blocks, "block").write.parquet(met_path)
    members = spark.read.parquet(met_path)
    linked(members.join(known.select("set_id", "payload").dropDuplicates(["set_id"]), "set_id"), members, exact=False).write.parquet(path)
    discard(spark, met_path)
    possible = components(spark.read.parquet(path))

    # One document stands for each set that may have a partner.  Its id may be missing
    # or shared, so the hash of its text is part of what finds it.
    lowest_id = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))
    one = (known.groupBy("set_id").agg(lowest_id.alias("of")).select("set_id", F.col("of.doc_id").alias("id"), F.col("of.copy").alias("of_copy"))
           .join(possible.withColumnRenamed("node", "set_id"), "set_id"))
    one_path = work_dir(spark, "sets-to-compare")
    one.write.parquet(one_path)
    one = spark.read.parquet(one_path)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.tobytes() for own in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("set_id"), pa.array(found, pa.binary())],
                                             ["block", "set_id", "payload"])

    texts = hashed.join(one, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of_copy")))
    full = by_batch(texts, ["component", "set_id", "text"], "block long, set_id long, payload binary", whole)
    path = work_dir(spark, "links")
    linked(full.dropDuplicates(["set_id"]), one.select(F.col("component").alias("block"), "set_id"), exact=True).write.parquet(path)
    discard(spark, one_path)
    return sets, components(spark.read.parquet(path)).withColumnRenamed("node", "set_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stand for their group of near duplicates:
    those with its smallest ``doc_id`` and, where texts share that id, the smallest hash
    of a text.  Of rows that agree in both, one stays.

    A missing id comes last.  Rows without words are linked with nothing and all stay."""
    sets, similar = similar_sets(docs)
    known = sets.where("set_id IS NOT NULL")
    of = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))
    best = (known.groupBy("set_id").agg(of.alias("of")).join(similar, "set_id", "left")
            .groupBy(F.coalesce("component", "set_id")).agg(F.min("of").alias("of"))
            .select(F.xxhash64("of.doc_id", "of.copy").alias("row"), F.lit(True).alias("best")))
    # Most rows stay as they are, so only the others are looked for.
    found = known.groupBy(F.xxhash64("doc_id", "copy").alias("row")).agg(F.count("*").alias("n")).join(best, "row", "left")
    path = work_dir(docs.sparkSession, "rows-to-drop")
    found.where("best IS NULL OR n > 1").select("row", F.col("best").isNotNull().alias("repeated")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    rows = docs.select(F.struct("*").alias("given"), F.xxhash64("doc_id", F.xxhash64("text")).alias("row"))
    once = rows.join(found.where("repeated"), "row", "left_semi").groupBy("row").agg(F.first("given").alias("given"))
    return rows.join(found, "row", "left_anti").select("given.*").unionByName(once.select("given.*"))

"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the high bits of the hash pick one of 256
bins and each bin keeps its smallest value.  An empty bin copies a filled one that
fixed random probes of its own choose (optimal densification), so two texts with
the same filled bins copy alike.  Four low-order bits of each bin are stored,
packed, and the likeness of two fingerprints is corrected for the bits that agree
by chance.  All of this is column expressions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolien.llm.common import bound

SHINGLE = 5  # words
BINS, VALUE_BITS = 256, 55  # 8 bits of a hash for the bin, 55 for the value
BITS = 4  # stored for each bin
EMPTY = (1 << VALUE_BITS) - 1
PROBES = 10
_random = random.Random(20)
#: Factor and offset of each probe, which sends a bin to another.
PROBE = [(_random.getrandbits(31) | 1, _random.getrandbits(31)) for _ in range(PROBES)]


def shingles(text: Column) -> Column:
    """Hashes of the shingles; with fewer words, of the whole sequence as one."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    windows = lambda h: F.when(F.size(h) <= SHINGLE, F.array(F.xxhash64(h))).otherwise(
        F.transform(F.slice(h, F.lit(1), F.size(h) - (SHINGLE - 1)),
                    lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE)))))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)


def fingerprint(text: Column) -> Column:
    """The packed bits of all bins: an array of longs, 16 bins in each."""
    bin_of = lambda x: F.shiftright(x, VALUE_BITS)
    filled = lambda x: x.bitwiseAND(F.lit(EMPTY)) != EMPTY
    # With an end mark for every bin, the first value of each bin in sorted order
    # is its smallest, or the mark if it is empty.
    marks = F.array(*(F.lit((i << VALUE_BITS) | EMPTY).cast("long") for i in range(BINS)))
    hashes = F.concat(F.transform(shingles(text), lambda h: F.shiftrightunsigned(h, 1)), marks)
    least = bound(F.sort_array(hashes), lambda s: F.filter(s, lambda x, j: F.coalesce(
        bin_of(x) != bin_of(F.get(s, j - 1)), F.lit(True))))

    def densified(bins: Column) -> Column:
        def copied(i: Column) -> Column:
            probes = [F.get(bins, F.shiftright(i.cast("long") * a + b, 16).bitwiseAND(F.lit(BINS - 1)).cast("int"))
                      for a, b in PROBE]
            # Where all probes meet empty bins, a hash of both bins chooses.
            chosen = F.array_min(F.transform(F.filter(bins, filled), lambda x: F.struct(
                F.xxhash64(i, bin_of(x)).alias("h"), x.alias("x"))))["x"]
            # Hashed with the place, or a text of few shingles would repeat their bits.
            return F.xxhash64(F.coalesce(*(F.when(filled(p), p) for p in probes), chosen), i)

        return F.transform(bins, lambda x, i: F.when(filled(x), x).otherwise(copied(i)))

    packed = lambda d: F.transform(F.sequence(F.lit(0), F.lit(BINS * BITS // 64 - 1)), lambda k: F.aggregate(
        F.slice(d, k * (64 // BITS) + 1, 64 // BITS), F.lit(0).cast("long"),
        lambda done, x: F.shiftleft(done, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))
    return bound(bound(least, densified), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints."""
    ones = F.lit(0x1111111111111111)

    def differing(x: Column, y: Column) -> Column:  # bins of 16 whose bits differ
        z = x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftrightunsigned(z, 1))
        return F.bit_count(z.bitwiseOR(F.shiftrightunsigned(z, 2)).bitwiseAND(ones))

    equal = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda done, n: done + n) / F.lit(float(BINS))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next smaller
    ``doc_id`` (after the smallest: the largest; nulls come last).

    Documents are dealt into ranges of ids, so each moves once; only the border
    of every range is looked up apart."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    # 0 holds the smallest ids, and those that are null.
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(borders or [])))).cast("array<long>"),
                           lambda b: b <= F.col("doc_id")))
    placed = docs.withColumn("part", F.greatest(part, F.lit(0)))
    tops = placed.select("part", "doc_id").groupBy("part").agg(F.max("doc_id")).orderBy("part").collect()
    after = {p: tops[i - 1][1] for i, (p, _) in enumerate(tops)}  # before the first stands the last
    own = F.struct(*columns)
    at_border = F.col("doc_id").isin([i for i in after.values() if i is not None])
    if None in after.values():  # a range that only documents without an id fill
        at_border = F.coalesce(at_border, F.lit(True))
    border = (docs.where(at_border)
              .groupBy(F.col("doc_id").alias("border_id")).agg(F.min(own).alias("border")))
    following = spark.createDataFrame([(p, i) for p, i in after.items()] or [(0, None)], "part int, next_id long")
    following = following.join(border, F.col("next_id").eqNullSafe(F.col("border_id")), "left").select("part", "border")
    order = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), *columns)
    return (placed.withColumn("next", F.lead(own).over(order))
            .join(F.broadcast(following), "part", "left")
            .select(*docs.columns, F.coalesce("next", "border").alias("next")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> the fingerprint of each text, that of the text with
    its second half replaced by the start of the next document, and the likeness
    to that edited text and to the next document.

    One row per input row.  A null text is empty; all texts without words share a
    fingerprint, which is like no other."""
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("packed", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    return (with_next(own, ["text", "packed"])
            .select("doc_id", "text", "packed", "next", edited.alias("edited"))
            .withColumn("edited_packed", fingerprint(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("packed")).alias("fingerprint"),
                    as_text(F.col("edited_packed")).alias("edited_fingerprint"),
                    likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
                    likeness(F.col("packed"), F.col("next.packed")).alias("near_next")))

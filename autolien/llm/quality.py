"""Quality rules: lines that many documents of a host share, and text that
repeats itself.

A line is normalised and hashed, and the distinct documents that hold it are
counted per host, exact copies of a document as one.  Lines above the limit are
boilerplate: they are removed, save from the first document of the host that has
them, and documents that are left with too little are rejected.  All of this is
column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import bound
from autolien.operators.joins import join_counted
from autolien.session import work_dir

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
#: Words of a line that may be boilerplate, not counting those of digits and punctuation.
#: Shorter ones, such as a brace or the head of a function, are common in any text.
MIN_LINE_WORDS = 3
#: Distinct documents of a host that may share a line.  The number is the same for all
#: hosts, so that the same repetition gets the same verdict on small and large ones.
MAX_DOCUMENTS = 3


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANK), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    windows = lambda hashes: F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(
        F.slice(hashes, i, WINDOW)))

    def places(found: Column) -> Column:
        """Where windows with a twin begin: equal hashes meet in sorted order."""
        same = lambda x, j: F.coalesce(F.get(found, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(found, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    # Each place covers its words up to the next one.
    covered = lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    by_hash = lambda w: F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        bound(by_hash(w), lambda found: covered(places(found))))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bound(hashes, lambda h: F.when(F.size(h) <= WINDOW, 0).otherwise(bound(windows(h), count))).cast("long")


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs(text)`` -> the columns ``kept``, and size, symbols and repetition of each
    text.  A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.regexp_like(s, F.lit(r"[^\x20\x09-\x0D]")))
    return (docs.select(*kept, text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
            .select(*kept, F.size("words").cast("long").alias("n_words"),
                    F.length(without(F.col("text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))


def host_of(source: Column) -> Column:
    """A missing host is one."""
    return F.coalesce(source, F.lit(""))


def copy_key(text: Column, source: Column) -> Column:
    """The same for equal texts of one host."""
    return F.xxhash64(host_of(source), text)


def boilerplate_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text, source)`` -> for each text with lines that are boilerplate
    on its host, by ``row`` (a hash of ``doc_id``, host and text): the place of each such
    line in the text, from 0, and the copy key of the first document that has it
    (``first_copy``), where it stays.

    A line is boilerplate if more than ``max_documents`` distinct documents of the
    host hold it, however many it has.  Digits and punctuation don't tell lines
    apart.  Lines of fewer than ``MIN_LINE_WORDS`` words besides these stay."""
    spark = docs.sparkSession
    normalised = lambda line: F.lower(F.trim(F.regexp_replace(line, r"[\s\d\p{Punct}]+", " ")))
    host = host_of(F.col("source"))
    line = lambda s, i: bound(normalised(s), lambda n: F.struct(
        F.when(F.size(F.split(n, " ")) >= MIN_LINE_WORDS, F.xxhash64(host, n)).alias("line"), i.alias("at")))
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda s: s["line"].isNotNull())
    # Hashes are a small part of the texts: they are written, not computed twice.
    path = work_dir(spark, "line-hashes")
    (docs.where("text IS NOT NULL").select("doc_id", copy_key(F.col("text"), F.col("source")).alias("copy"), lines.alias("lines"))
     .write.parquet(path))
    per_doc = spark.read.parquet(path)
    # Equal texts are one document.  Those without an id come last.
    copies = per_doc.groupBy("copy").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.first("lines.line").alias("lines"))
    order = F.struct(F.col("first").isNull(), "first", "copy")
    shared = (copies.select("n", "first", "copy", F.explode(F.array_distinct("lines")).alias("line")).groupBy("line")
              .agg(F.count("*").alias("documents"), F.sum("n").alias("n"), F.min(order).alias("of"))
              .where(F.col("documents") > max_documents).select("line", "n", F.col("of.copy").alias("first_copy")))
    # A line may be in a third of all documents.
    held = per_doc.select(F.xxhash64("doc_id", "copy").alias("row"), F.explode("lines").alias("s")).select("row", "s.*")
    return (join_counted(held, shared, "line", max(1000, per_doc.count() // 1000)).where("first_copy IS NOT NULL")
            .groupBy("row").agg(F.collect_set(F.struct("at", "first_copy")).alias("shared")))


def judged(docs: DataFrame, min_words: int, max_removed: float, **limits) -> DataFrame:
    """Each row of ``docs`` as ``given``, with its text without boilerplate, beside the
    statistics of its whole text and the verdict."""
    rows = (docs.select(F.struct("*").alias("given"), "text", copy_key(F.col("text"), F.col("source")).alias("copy"))
            .withColumn("row", F.xxhash64("given.doc_id", "copy")))
    removed = F.transform(F.filter("shared", lambda s: s["first_copy"] != F.col("copy")), lambda s: s["at"])
    rest = F.array_join(F.filter(F.split("given.text", "\n"), lambda s, i: ~F.array_contains("removed", i)), "\n")
    lost = F.col("boilerplate_words")
    depleted = (lost > 0) & ((F.col("n_words") - lost < min_words) | (lost > max_removed * F.col("n_words")))
    return (text_statistics(rows, "given", "row", "copy").join(boilerplate_lines(docs, **limits), "row", "left")
            .withColumn("removed", removed).withColumn("rest", F.when(F.size("removed") > 0, rest))
            .withColumn("given", F.col("given").withField("text", F.coalesce("rest", "given.text")))
            .withColumn("boilerplate_words", F.when(F.col("rest").isNull(), 0).otherwise(F.col("n_words") - F.size(words_of(F.col("rest")))))
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def judge_quality(docs: DataFrame, min_words: int = 10, max_removed: float = 0.8, **limits) -> DataFrame:
    """``docs(doc_id, text, source)`` -> the statistics of each text, whether it is
    kept, and the text without its boilerplate lines.  It is kept if it passes the
    rules for repetition and size, and without boilerplate still has ``min_words``
    words and has lost at most ``max_removed`` of them.

    One row per input row, each judged by its own text."""
    return judged(docs.select("doc_id", "text", "source"), min_words, max_removed, **limits).select(
        "given.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words", "given.text")


def passing_quality(docs: DataFrame, min_words: int = 10, max_removed: float = 0.8, **limits) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge_quality`` keeps, their texts
    without boilerplate lines."""
    return judged(docs, min_words, max_removed, **limits).where("kept").select("given.*")

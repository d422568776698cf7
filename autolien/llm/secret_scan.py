"""Secrets in texts: known formats, and strings that look random.

Known formats are found by patterns.  Other candidates are long strings without
spaces.  A window slides over each and keeps the Shannon entropy of its
characters from counts alone: a step needs only the count of the character that
enters and of the one that leaves.  A candidate is a secret if the entropy of a
window passes the limit of the characters in that window, so a name or a path
before a secret doesn't hide it.  Parts of a path in formats that are known to be
harmless are left out.  All of this is column expressions.

Positions count code points.  They come from the lengths of the matches and of
the text between them, so texts are never marked or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import bound

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: '=' parts a name from its value, save as padding at the end.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20
#: Letters of which at most four are vowels, as in most random keys of letters and
#: hardly any name or word.
FEW_VOWELS = r"(?i)^[b-df-hj-np-tv-xz]*(?:[aeiouy][b-df-hj-np-tv-xz]*){0,4}$"
#: Least entropy, in bits a character, of a window of a secret, by the characters
#: that it holds; the first class that matches holds.  Other words without digits and
#: numbers are none.
CLASSES = [(FEW_VOWELS, 3.7), (r"^[^0-9]+$", 99.0), (r"^[0-9/_+=-]+$", 99.0), (r"^[0-9a-fA-F]+$", 2.9), (r"^[0-9A-Za-z]+$", 3.6), (r"", 3.7)]
#: What a string must hold to be looked into: a digit, or letters enough for a window.
WORTH = r"[0-9]|[A-Za-z]{20}"
#: Harmless parts between slashes: placeholders, alphabets, and ids in UUID form.
HARMLESS = (r"(?i)(?<![^/])(?:[^/]*(?:example|sample|placeholder|xxxx|abcdefgh)[^/]*|"
            r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![^/])")
KINDS = ["assign", "access", "hex", "entropy"]
BLOCK = 256


def running_totals(values: Column) -> Column:
    """Sums of the array up to and with each element.  It adds up blocks first,
    so that an array of any length is copied a bounded number of times."""
    def totals(a: Column) -> Column:
        empty = F.array().cast("array<long>")
        return F.aggregate(a, empty, lambda done, x: F.concat(done, F.array(
            F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)))

    in_blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")),
                                      lambda b: totals(F.slice(v, b * BLOCK + 1, BLOCK)))
    ends = lambda blocks: totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
    joined = lambda blocks: F.flatten(F.zip_with(blocks, ends(blocks), lambda b, end: F.transform(
        b, lambda x: x + end - F.element_at(b, -1))))
    return bound(values, lambda v: F.when(F.size(v) > 0, bound(in_blocks(v), joined)).otherwise(
        F.array().cast("array<long>")))


def spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """The leftmost, non-overlapping matches as ``(start, kind, end, found)``.
    ``keep`` gets a match and, for patterns with groups, its last group."""
    lengths = lambda a: F.transform(a, lambda s: F.length(s).cast("long"))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGN else found
    between = F.split(text, pattern, -1)
    ends = running_totals(F.zip_with(F.slice(lengths(between), F.lit(1), F.size(found)), lengths(found), lambda a, b: a + b))
    all_spans = F.zip_with(F.arrays_zip(found.alias("found"), value.alias("value")), ends, lambda f, end: F.struct(
        (end - F.length(f["found"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), f["value"].alias("value")))
    if keep is not None:
        all_spans = F.filter(all_spans, lambda s: keep(s["value"]))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), all_spans).otherwise(none)


def least_entropy(window: Column) -> Column:
    limit = F.lit(CLASSES[-1][1])
    for pattern, least in reversed(CLASSES[:-1]):
        limit = F.when(F.regexp_like(window, F.lit(pattern)), least).otherwise(limit)
    return limit


def has_random_window(value: Column) -> Column:
    """Whether the entropy of a window over the string reaches the limit of its class.

    With n characters and counts c it is log2(n) - sum(c * log2(c)) / n; the sum
    is carried on from window to window."""
    part = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    count = lambda window, c: F.size(F.filter(window, lambda x: x == c))
    state = lambda total, found: F.struct(total.alias("total"), found.alias("found"))
    entropy = lambda total: F.log2(F.lit(float(WINDOW))) - total / WINDOW
    lowest = min(least for _, least in CLASSES)
    # Most windows are below all limits and need no class.
    passes = lambda total, i: F.when(entropy(total) < lowest, False).otherwise(
        entropy(total) >= least_entropy(F.substring(value, i + 1, F.lit(WINDOW))))

    def search(chars: Column) -> Column:
        first = F.slice(chars, 1, WINDOW)
        total = bound(first, lambda w: F.aggregate(F.array_distinct(w), F.lit(0.0), lambda done, c: done + part(count(w, c))))
        steps = F.when(F.size(chars) > WINDOW, F.sequence(F.lit(1), F.size(chars) - WINDOW)).otherwise(
            F.array().cast("array<int>"))

        def step(s: Column, i: Column) -> Column:
            new, old = F.get(chars, i + WINDOW - 1), F.get(chars, i - 1)

            def after(window: Column) -> Column:
                n, o = count(window, new), count(window, old)  # before the step
                return F.when(new == old, s["total"]).otherwise(
                    s["total"] + part(n + 1) - part(n) + part(o - 1) - part(o))

            moved = bound(bound(F.slice(chars, i, WINDOW), after), lambda t: state(t, passes(t, i)))
            return F.when(s["found"], s).otherwise(moved)

        return F.aggregate(steps, bound(total, lambda t: state(t, passes(t, F.lit(0)))), step, lambda s: s["found"])

    return bound(F.split(value, ""), search)


def looks_random(value: Column) -> Column:
    rest = lambda v: F.when((F.length(v) < WINDOW) | ~F.regexp_like(v, F.lit(WORTH)), False).otherwise(has_random_window(v))
    return F.when(~F.regexp_like(value, F.lit(WORTH)), False).otherwise(
        bound(F.regexp_replace(value, HARMLESS, ""), rest))


def secrets_in(text: Column) -> Column:
    """All secrets of a text, by start and kind; ``kind`` is a number in ``KINDS``."""
    found = F.concat(spans(text, ASSIGN, 0, lambda v: F.length(v) >= 12), spans(text, ACCESS, 1),
                     spans(text, HEX, 2), spans(text, CANDIDATE, 3, looks_random))
    return F.transform(F.array_sort(found), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id`` and ``secrets``, an array of ``(start,
    kind, end)``; ends are exclusive.  One row per input row; a null or empty text
    has none."""
    return docs.select("doc_id", secrets_in(F.coalesce("text", F.lit(""))).alias("secrets"))


def kind_name(span: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), span["kind"])


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kind_name(s), s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by marks such as ``<hex>``;
    secrets that overlap become one mark.  Texts without any, or null, stay."""
    text, position = F.col("text"), lambda c: c.cast("int")

    def step(done: Column, s: Column) -> Column:
        new = F.array(F.substring(text, position(done["at"]) + 1, position(s["start"] - done["at"])),
                      F.concat(F.lit("<"), kind_name(s), F.lit(">")))
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    marked = F.aggregate(secrets_in(text), start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, position(done["at"]) + 1, F.length(text))))
    return docs.withColumn("text", F.when(text.isNotNull(), marked))


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets of each document, the known formats apart."""
    known = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", known(0).alias("n_assign"), known(1).alias("n_access"), known(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))

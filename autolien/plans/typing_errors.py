"""The creditor that a mistyped tax id most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.functions import parse_tax_id
from autolien.operators.joins import bounded_broadcast

MAX_DIGITS = 19  # of a 64-bit tax id


def _digits(number: str) -> Column:
    return F.ltrim(F.col(number).cast("string"), F.lit("-"))


def _with_one_left_out(digits: str) -> Column:
    """The digits, and the digits without each one of them.  Two ids that are one typing
    error apart have one of these in common."""
    c = F.col(digits)
    left_out = F.transform(F.sequence(F.lit(1), F.length(c)),
                           lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), left_out))


def _neighbours_swapped(a: Column, b: Column) -> Column:
    """Whether ``a`` is ``b`` with two digits next to each other exchanged."""
    swapped = lambda i: F.concat(F.substring(b, F.lit(1), i - 1), F.substring(b, i + 1, F.lit(1)),
                                 F.substring(b, i, F.lit(1)), F.substring(b, i + 2, F.length(b)))
    return F.exists(F.sequence(F.lit(1), F.greatest(F.length(b) - 1, F.lit(1))), lambda i: swapped(i) == a)


def tax_id_typing_errors(registrations: DataFrame, creditor_map: DataFrame) -> DataFrame:
    """Typed creditor ids that the creditor map lacks, each with every mapped tax id that
    has the same digits or is one typing error away.

    ``error`` is 'format' (same digits), 'wrong' (one digit), 'swapped' (two neighbours),
    'missing' or 'extra' (one digit too few or too many typed).  ``with_check_digit``
    tells that the typed digits are the tax id followed by its check digit, and ``rows``
    how many registrations have the text.  Signs are ignored."""
    known = (creditor_map.where(F.col("tax_id").isNotNull()).groupBy("tax_id")
             .agg(F.collect_set(F.abs("check_digit").cast("string")).alias("check_digits"))
             .withColumn("digits", _digits("tax_id")))
    typed = (registrations.where(F.col("creditor_id").isNotNull())
             .groupBy(F.col("creditor_id").alias("typed")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("typed_id", parse_tax_id("typed")))
    unknown = (typed.join(bounded_broadcast(known.select(F.col("tax_id").alias("typed_id"))), "typed_id", "left_anti")
               .withColumn("typed_digits", F.coalesce(_digits("typed_id"), F.regexp_replace("typed", "[^0-9]", "")))
               .where(F.length("typed_digits").between(1, MAX_DIGITS + 1)))
    index = known.withColumn("part", F.explode(_with_one_left_out("digits")))
    pairs = (unknown.withColumn("part", F.explode(_with_one_left_out("typed_digits")))
             .join(bounded_broadcast(index), "part").dropDuplicates(["typed", "tax_id"]))
    a, b = F.col("typed_digits"), F.col("digits")
    one_edit = F.levenshtein(a, b) == 1
    error = (F.when(a == b, "format")
             .when(one_edit & (F.length(a) == F.length(b)), "wrong")
             .when(one_edit & (F.length(a) < F.length(b)), "missing").when(one_edit, "extra")
             .when(_neighbours_swapped(a, b), "swapped"))
    return (pairs.withColumn("error", error).where(F.col("error").isNotNull())
            .select("typed", "tax_id", "error",
                    F.exists("check_digits", lambda d: F.concat(b, d) == a).alias("with_check_digit"), "rows"))

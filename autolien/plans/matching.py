"""Name matching: showroom spellings the alias list misses, and lender names
typed in the pledge history against the lender map.

Names are compared on a normalized form: upper-cased, accents folded,
punctuation removed, legal-form tokens dropped.  Candidate pairs come from
blocking on three-letter pieces -- a pair is scored only if the two names share
one -- which is an equi-join on the piece, never a cross product; every pair
that shares one is scored, also short names and misspelt ones.  The score averages the normalized
edit-distance similarity and the token Jaccard index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.operators.joins import bounded_broadcast

# Accented capitals folded to their base letter.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNC"
# Legal-form tokens that carry no identity (after punctuation is removed).
LEGAL_TOKENS = ("S", "A", "SA", "SAS", "LTDA", "CIA", "BIC", "E", "ESP", "DE", "Y")
ACCEPT_SCORE = 0.6


def normalized_name(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    s = F.translate(F.upper(col), ACCENTED, UNACCENTED)
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", " ")
    tokens = F.filter(F.split(F.trim(s), " +"), lambda t: (t != "") & ~t.isin(*LEGAL_TOKENS))
    return F.array_join(tokens, " ")


def _pieces(c: str) -> Column:
    """Distinct three-letter pieces of a name with a space at both ends."""
    padded = F.concat(F.lit(" "), F.col(c), F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(c))
    return F.when(F.length(c) > 0, F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3)))))


def name_similarity(a: str, b: str) -> Column:
    """Mean of edit-distance similarity and token Jaccard of two normalized names."""
    longest = F.greatest(F.length(a), F.length(b))
    lev = F.when(longest == 0, F.lit(1.0)).otherwise(1 - F.levenshtein(F.col(a), F.col(b)) / longest)
    ta, tb = F.split(F.col(a), " "), F.split(F.col(b), " ")
    union = F.size(F.array_union(ta, tb))
    jac = F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(ta, tb)) / union)
    return (lev + jac) / 2


def best_matches(queries: DataFrame, targets: DataFrame, key: str = "query_norm",
                 target: str = "target_norm") -> DataFrame:
    """For each query name, the best-scoring target among those sharing a
    three-letter piece (ties: smallest target).  Targets are a fixed-size reference list,
    broadcast after a size check."""
    q = queries.select(key).distinct().withColumn("__piece", F.explode(_pieces(key)))
    t = targets.select(target).distinct().withColumn("__piece", F.explode(_pieces(target)))
    pairs = q.join(bounded_broadcast(t), "__piece").select(key, target).distinct()
    scored = pairs.withColumn("score", name_similarity(key, target))
    top = scored.groupBy(key).agg(F.max("score").alias("__best"))
    best = scored.join(top, key).where(F.col("score") == F.col("__best"))
    return best.groupBy(key).agg(F.min(target).alias(target), F.max("score").alias("score"))


def canonical_showrooms(aliases: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Canonical showroom names: alias targets, site names and zone showrooms."""
    names = (aliases.select(F.col("canonical").alias("name"))
             .unionByName(sites.select(F.upper("site_name").alias("name")))
             .unionByName(zones.select(F.upper("showroom").alias("name"))))
    return names.where(F.col("name").isNotNull()).distinct()


def showroom_name_matching(registry: DataFrame, showroom_alias: DataFrame, sites: DataFrame,
                           zones: DataFrame) -> DataFrame:
    """Raw registry showroom spellings that no alias rule covers and that are
    not already a canonical name, each with the closest canonical name, its
    score, and whether it is proposed as a new alias rule (upper-cased
    spelling -> canonical)."""
    rules = showroom_alias.select(F.col("variant").alias("__v")).where(F.col("__v").isNotNull()).distinct()
    canon = canonical_showrooms(showroom_alias, sites, zones)
    raw = (registry.where(F.col("showroom").isNotNull())
           .groupBy(F.col("showroom").alias("showroom_raw")).agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("variant", F.upper("showroom_raw")))
    misses = (raw.join(bounded_broadcast(rules), raw["variant"] == F.col("__v"), "left_anti")
              .join(bounded_broadcast(canon), raw["variant"] == canon["name"], "left_anti")
              .withColumn("query_norm", normalized_name("variant")))
    targets = canon.select("name", normalized_name("name").alias("target_norm"))
    best = best_matches(misses, targets)
    # Several canonical names may share a normalized form: take the smallest.
    target_names = targets.groupBy("target_norm").agg(F.min("name").alias("canonical"))
    out = (misses.join(best, "query_norm", "left").join(bounded_broadcast(target_names), "target_norm", "left"))
    return out.select("showroom_raw", "variant", F.col("query_norm").alias("normalized"), "canonical",
                      "score", (F.coalesce(F.col("score"), F.lit(0.0)) >= ACCEPT_SCORE).alias("proposed"),
                      "rows")


def lender_name_harmonization(pledge_history: DataFrame, names: DataFrame) -> DataFrame:
    """Each (tax id, typed lender name) of the pledge history against the
    creditor map: the map's canonical name for the id, their similarity,
    whether they agree, and the map entity closest to the typed name over
    the whole map.  ``agrees`` is false where the typed name does not match
    the map's name for its id (or the id is unknown), null where no name was
    typed.  ``cluster`` is the map entity that a name stands for, or its own
    normalized form where none is close enough; ``tax_id_disagrees`` tells
    whether any name typed for the tax id disagrees with the map."""
    typed = (pledge_history.groupBy("tax_id", F.col("entity").alias("entity_typed"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("query_norm", normalized_name("entity_typed")))
    creditor = names.where(F.col("map") == "creditor").select(
        F.col("tax_id").alias("__tax"), F.col("entity").alias("map_entity"))
    df = typed.join(bounded_broadcast(creditor), typed["tax_id"].eqNullSafe(creditor["__tax"]), "left").drop("__tax")
    df = df.withColumn("map_norm", normalized_name("map_entity"))
    df = df.withColumn("similarity", F.when(F.col("map_norm").isNotNull() & F.col("query_norm").isNotNull(),
                                            name_similarity("query_norm", "map_norm")))
    targets = (creditor.where(F.col("map_entity").isNotNull())
               .select(F.col("map_entity").alias("entity"), normalized_name("map_entity").alias("target_norm")))
    best = best_matches(typed.where(F.col("query_norm").isNotNull()), targets)
    target_names = targets.groupBy("target_norm").agg(F.min("entity").alias("proposed_entity"))
    df = (df.join(best.withColumnRenamed("score", "proposed_score"), "query_norm", "left")
          .join(bounded_broadcast(target_names), "target_norm", "left"))
    matches = F.coalesce((F.col("query_norm") == F.col("map_norm")) | (F.col("similarity") >= ACCEPT_SCORE),
                         F.lit(False))
    df = (df.withColumn("agrees", F.when(F.col("query_norm") != "", matches))
          .withColumn("cluster", F.when(F.col("proposed_score") >= ACCEPT_SCORE, F.col("proposed_entity"))
                      .when(F.col("query_norm") != "", F.col("query_norm"))))
    # One row per typed name by now, so a tax id's rows are few.
    per_id = df.groupBy(F.col("tax_id").alias("__id")).agg(
        F.coalesce(F.bool_or(~F.col("agrees")), F.lit(False)).alias("tax_id_disagrees"))
    return df.join(per_id, F.col("tax_id").eqNullSafe(F.col("__id"))).select(
        "tax_id", "entity_typed", "rows", "map_entity", "similarity", "agrees", "proposed_entity",
        "proposed_score", "cluster", "tax_id_disagrees")

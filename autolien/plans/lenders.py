"""Lender name maps and tax id handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import flag_is, parse_tax_id, tax_id_text
from autolien.operators.dedup import keep_first


def lender_name_map(creditor_map: DataFrame, lessor_map: DataFrame) -> DataFrame:
    """One row per (map, tax_id): the entity of the first sheet row for that
    tax id (a null tax id is one key).  Later rows are ignored whatever their
    name.  ``entity_upper`` is the upper-cased name, accents kept."""
    both = (creditor_map.select(F.lit("creditor").alias("map"), "tax_id", "entity", "sheet_row")
            .unionByName(lessor_map.select(F.lit("lessor").alias("map"), "tax_id", "entity", "sheet_row")))
    first = keep_first(both, ["map", "tax_id"], ["sheet_row"], ["entity"])
    return first.withColumn("entity_upper", F.upper("entity"))


def lender_names_by_tax_id(names: DataFrame) -> DataFrame:
    """Creditor and lessor names side by side, one row per tax id (null is a
    key), so that both lookups on one id take a single join.  ``names`` is
    either :func:`lender_name_map` output or the raw maps' union with
    ``map``, ``tax_id``, ``entity`` and ``sheet_row``; with the order column
    present, the first name per map is taken in the same single aggregation."""
    has_order = "sheet_row" in names.columns

    def first_of(kind: str, value):
        if has_order:
            return F.min_by(F.struct(value.alias("v")),
                            F.when(F.col("map") == kind, F.col("sheet_row")))["v"]
        return F.max(F.when(F.col("map") == kind, value))

    return (names.groupBy("tax_id")
            .agg(first_of("creditor", F.col("entity")).alias("creditor_entity"),
                 first_of("lessor", F.col("entity")).alias("lessor_entity"),
                 first_of("creditor", F.upper("entity")).alias("creditor_entity_upper"),
                 first_of("lessor", F.upper("entity")).alias("lessor_entity_upper")))


def lender_sheet_rows(creditor_map: DataFrame, lessor_map: DataFrame) -> DataFrame:
    """Both maps' rows with the map they come from."""
    return (creditor_map.select(F.lit("creditor").alias("map"), "tax_id", "entity", "sheet_row")
            .unionByName(lessor_map.select(F.lit("lessor").alias("map"), "tax_id", "entity", "sheet_row")))


def resolved_financier_id(pledge: str = "pledge2", leasing: str = "leasing",
                          creditor_tax_id: str = "creditor_tax_id",
                          lessor_tax_id: str = "lessor_tax_id"):
    """Which tax id financed the row: pledged -> creditor id; else leased ->
    lessor id; else both flags known (and neither 'SI') -> ''; else null.
    Ids print as plain digits."""
    p, l = F.col(pledge), F.col(leasing)
    return (F.when(flag_is(p), tax_id_text(creditor_tax_id))
            .when(flag_is(l), tax_id_text(lessor_tax_id))
            .when(p.isNotNull() & l.isNotNull(), F.lit("")))


def financier_id_resolution(registrations: DataFrame) -> DataFrame:
    """Per registration row, the tax id that financed it (see
    :func:`resolved_financier_id`)."""
    df = (registrations
          .withColumn("creditor_tax_id", parse_tax_id("creditor_id"))
          .withColumn("lessor_tax_id", parse_tax_id("lessor_id")))
    return df.select("source_file", "source_row", resolved_financier_id().alias("nit"))


def tax_id_parse(registrations: DataFrame) -> DataFrame:
    """Every distinct lender id text of both id columns, its parsed number and
    how often it occurs.  Parsing runs once per distinct text, after the
    counts are aggregated."""
    raw = registrations.select(F.explode(F.array("creditor_id", "lessor_id")).alias("raw"))
    counts = raw.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", parse_tax_id("raw").alias("tax_id"), "rows")


def lender_map_conflicts(creditor_map: DataFrame, lessor_map: DataFrame) -> DataFrame:
    """Tax ids a lender map gives two or more distinct names (null counts as a
    name), with the name that wins (first sheet row) and whether the id is in
    both maps."""
    both = (creditor_map.select(F.lit("creditor").alias("map"), "tax_id", "entity", "sheet_row")
            .unionByName(lessor_map.select(F.lit("lessor").alias("map"), "tax_id", "entity", "sheet_row")))
    per_key = (both.groupBy("map", "tax_id")
               .agg(F.count_distinct(F.struct("entity")).alias("names"),
                    F.min_by("entity", "sheet_row").alias("kept")))
    in_maps = (both.where(F.col("tax_id").isNotNull())
               .groupBy("tax_id").agg(F.count_distinct("map").alias("__maps")))
    out = (per_key.where(F.col("names") >= 2)
           .join(in_maps, "tax_id", "left")
           .withColumn("in_both", F.coalesce(F.col("__maps") == 2, F.lit(False))))
    return out.select("map", "tax_id", "names", "kept", "in_both")

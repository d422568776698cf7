"""Reports that follow lenders: across the dealer network, from one vehicle's
lender to the next, and the names that the creditor map still lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolien.functions import month_start, parse_tax_id, strip_ascii_whitespace
from autolien.operators.counts import count_by, sum_by
from autolien.plans.lenders import resolved_financier_id


def dealer_lender_mix_by_zone(base_v2: DataFrame, vehicle_dim: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Financed sales per month, commercial zone, dealer and lender, and the
    lender's share of its dealer's sales there.

    ``vehicle_dim`` must carry the ``dealer``.  Sales outside the registry are
    left out; a showroom in two zones counts in both.  Sales are counted per
    vehicle id before the join, so an id on many rows is one row per month and
    lender there."""
    sales = (base_v2.where((F.col("financed") == "SI") & F.col("reg_date").isNotNull())
             .select(F.trunc("reg_date", "month").alias("month_start"), "financier",
                     strip_ascii_whitespace("vehicle_id").alias("vehicle_id")))
    sales = count_by(sales, ["month_start", "financier", "vehicle_id"], "__n")
    dim = vehicle_dim.select(F.col("vehicle_id").alias("__vid"), "showroom", F.upper("dealer").alias("dealer"))
    matched = sales.join(dim, sales["vehicle_id"].eqNullSafe(dim["__vid"]))
    counts = sum_by(matched, ["month_start", "showroom", "dealer", "financier"], "__n", "__sold")
    zones = zone_dim.select(F.col("sala").alias("showroom"), "sales_zone").distinct()
    counts = sum_by(counts.join(zones, "showroom", "left"), ["month_start", "sales_zone", "dealer", "financier"],
                    "__sold", "vehicles")
    dealer = Window.partitionBy("month_start", "sales_zone", "dealer")
    return counts.withColumn("lender_share", F.col("vehicles") / F.sum("vehicles").over(dealer))


def vehicle_lender_timeline(registrations: DataFrame, pledge_history: DataFrame) -> DataFrame:
    """Each vehicle's lenders one after another, one row per unbroken spell.

    Reports are reduced to distinct months and lenders per vehicle before they
    are put in order, so a vehicle's window holds no more than those."""
    def reports(df: DataFrame, lender: Column) -> DataFrame:
        return df.select(strip_ascii_whitespace("vehicle_id").alias("vehicle_id"),
                         month_start("reg_year", "reg_month").alias("month"), lender.alias("tax_id"))

    current = (registrations.withColumn("creditor_tax_id", parse_tax_id("creditor_id"))
               .withColumn("lessor_tax_id", parse_tax_id("lessor_id")))
    rows = (reports(current, resolved_financier_id().try_cast("bigint"))
            .unionByName(reports(pledge_history, F.col("tax_id").cast("bigint")))
            .where((F.col("vehicle_id") != "") & F.col("month").isNotNull() & (F.col("tax_id") != 0)).distinct())
    ordered = Window.partitionBy("vehicle_id").orderBy("month", "tax_id")
    before = F.lag("tax_id").over(ordered)
    rows = rows.withColumn("__before", before).withColumn(
        "spell", F.sum(F.when(F.col("__before") == F.col("tax_id"), 0).otherwise(1)).over(ordered).cast("int"))
    return (rows.groupBy("vehicle_id", "spell", "tax_id")
            .agg(F.min("month").alias("from_month"), F.max("month").alias("last_month"),
                 F.min_by("__before", F.struct("month", "tax_id")).alias("previous_tax_id")))


def _name(column: str) -> Column:
    name = F.upper(F.trim(column))
    return F.when(name != "", name)


def unmapped_lender_name_proposals(base_v1: DataFrame, names: DataFrame, pledge_history: DataFrame) -> DataFrame:
    """A name for each creditor tax id that the creditor map leaves unnamed:
    the lessor map's, else the one typed most often in the pledge history, with
    how many history rows bear it and how many names they give the id."""
    ids = count_by(base_v1.where(F.col("creditor_tax_id").isNotNull() & F.col("creditor_name").isNull()),
                   ["creditor_tax_id"], "rows")
    lessors = names.where(F.col("map") == "lessor").select(F.col("tax_id").alias("creditor_tax_id"),
                                                           _name("entity").alias("__lessor"))
    typed = count_by(pledge_history.select(F.col("tax_id").alias("creditor_tax_id"), _name("entity").alias("proposal"))
                     .where(F.col("proposal").isNotNull()), ["creditor_tax_id", "proposal"], "__n")
    per_id = typed.groupBy("creditor_tax_id").agg(
        F.count(F.lit(1)).alias("typed_names"),
        F.min_by("proposal", F.struct(-F.col("__n"), F.col("proposal"))).alias("__typed"))
    out = (ids.join(lessors, "creditor_tax_id", "left").join(per_id, "creditor_tax_id", "left")
           .withColumn("proposal", F.coalesce("__lessor", "__typed"))
           .withColumn("name_source", F.when(F.col("__lessor").isNotNull(), "lessor_map")
                       .when(F.col("__typed").isNotNull(), "pledge_history"))
           .join(typed, ["creditor_tax_id", "proposal"], "left"))
    return out.select("creditor_tax_id", "rows", "proposal", "name_source",
                      F.coalesce("__n", F.lit(0)).alias("support"),
                      F.coalesce("typed_names", F.lit(0)).alias("typed_names"))


def late_registration_revisions(base_v2: DataFrame, sheet_month: Column) -> DataFrame:
    """How each monthly sheet revises the counts of days before its month.

    Rows without a sheet month come first, as the yearly sheet does.  Only daily
    counts per sheet are put in order, never rows."""
    counts = count_by(base_v2.where(F.col("reg_date").isNotNull()).select(sheet_month.alias("file_month"), "reg_date"),
                      ["file_month", "reg_date"], "vehicles_added")
    earlier = (Window.partitionBy("reg_date").orderBy(F.col("file_month").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    out = (counts.withColumn("vehicles_before", F.coalesce(F.sum("vehicles_added").over(earlier), F.lit(0)))
           .where(F.col("reg_date") < F.col("file_month")))
    return out.select("file_month", "reg_date", "vehicles_before", "vehicles_added",
                      (F.col("vehicles_before") + F.col("vehicles_added")).alias("vehicles_after"),
                      F.when(F.col("vehicles_before") > 0,
                             F.col("vehicles_added") / F.col("vehicles_before")).alias("change"))

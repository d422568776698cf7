"""The first market report job: brand counts, unmapped-creditor audit,
vehicle extract, and reconciliation of recent registry vehicles against the
registrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolien.functions import cohort_label, file_report_date, is_monthly_sheet
from autolien.operators.counts import count_by
from autolien.operators.dedup import keep_first

# The reporting period of the registration sheets: the reporting year and the
# day the reports are run for.
REPORT_YEAR = 2022
REPORT_AS_OF = dt.date(2022, 6, 15)

CON_PRENDA = "CON PRENDA"
SIN_PRENDA = "SIN PRENDA"
CREDITO = "CREDITO"

REGISTRY_WINDOW_COLUMNS = ["vehicle_id", "vin", "reg_year", "reg_month", "brand", "zone", "family",
                           "showroom", "dealer", "site_id", "extract_file", "source_row"]


def unmapped_creditor_audit(base_v1: DataFrame) -> DataFrame:
    """Creditor ids that found no creditor name, counted per report date (a
    null id is its own value)."""
    unmapped = base_v1.where(F.col("creditor_name").isNull())
    return (count_by(unmapped, ["creditor_tax_id", "fc"], "n")
            .select("creditor_tax_id", F.lit(None).cast("string").alias("creditor_name"), "fc", "n"))


def brand_counts_v1(base_v1: DataFrame) -> DataFrame:
    """Registrations by report date, brand, zone, family, financier, raw pledge
    flag and market type."""
    keys = ["fc", "brand", "zone", "family", "financier", "pledge1", "market_type"]
    return count_by(base_v1, keys, "vehicles")


def vehicle_financier_extract(base_v1: DataFrame) -> DataFrame:
    """Every registration with its creditor id and financier label."""
    return base_v1.select(F.col("creditor_tax_id").alias("nit"), "vehicle_id", "financier",
                          "reg_year", "reg_month", "brand", "fc", "market_type")


def cutoff_month(as_of: dt.date, lag_days: int = 30) -> int:
    """Month number of the day ``lag_days`` before ``as_of`` (12 from 1 to 30
    January)."""
    return (as_of - dt.timedelta(days=lag_days)).month


def registry_window(registry: DataFrame, year: int = REPORT_YEAR,
                    as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Registry rows of ``year`` from the cutoff month on, with VIN, showroom
    and dealer upper-cased.  The filter is on plain columns, so it reaches the
    Parquet scan."""
    cutoff = cutoff_month(as_of)
    return (registry
            .where((F.col("reg_year") == F.lit(year)) & (F.col("reg_month") >= F.lit(cutoff)))
            .withColumn("vin", F.upper("vin"))
            .withColumn("showroom", F.upper("showroom"))
            .withColumn("dealer", F.upper("dealer"))
            .select(*REGISTRY_WINDOW_COLUMNS))


def sheet_order(source_file: str = "source_file", source_row: str = "source_row"):
    """Order of the registration sheets: monthly sheets first by report date
    then name, then the other sheets by name; within a file by row."""
    monthly = is_monthly_sheet(source_file)
    return [F.when(monthly, 0).otherwise(1), F.when(monthly, file_report_date(source_file)),
            F.col(source_file), F.col(source_row)]


def vehicle_first_financier(base_v1: DataFrame) -> DataFrame:
    """The first registration row, in sheet order, of each raw vehicle id
    (exact text; null is one key)."""
    return keep_first(base_v1, ["vehicle_id"], sheet_order(),
                      ["creditor_name", "pledge1", "family", "fc", "financier"])


def reconciled_rows(window: DataFrame, first_financier: DataFrame, leasing_first: bool = False) -> DataFrame:
    """Registry window rows with the pledge status their vehicle's first
    registration gives.  The right side has one row per vehicle id, so the
    join never multiplies rows; null and sampled hot ids are spread over
    many tasks.  The financing type of a pledged vehicle is
    'CREDITO'; with ``leasing_first``, a financier name containing LEASING
    gives 'LEASING' first."""
    from autolien.operators.joins import sample_hot_keys, spread_null_left_join
    right = first_financier.select(F.col("vehicle_id").alias("__vid"), "creditor_name", "pledge1", "fc")
    joined = spread_null_left_join(window, right, "vehicle_id", "__vid",
                                   hot_keys=sample_hot_keys(window, "vehicle_id"))
    pledged = F.col("creditor_name").isNotNull()
    return (joined
            .withColumn("status", F.when(pledged, F.lit(CON_PRENDA)).otherwise(F.lit(SIN_PRENDA)))
            .withColumn("financier_val", F.when(pledged, F.upper("creditor_name")).otherwise(F.lit(SIN_PRENDA)))
            .withColumn("financing_val", _financing_val(pledged, leasing_first))
            .withColumn("cohort", cohort_label("reg_year", "reg_month")))


def _financing_val(pledged, leasing_first: bool):
    if leasing_first:
        lease_named = F.coalesce(F.upper(F.col("creditor_name")).rlike("(LEASING)"), F.lit(False))
        return (F.when(lease_named, F.lit("LEASING")).when(pledged, F.lit(CREDITO))
                .otherwise(F.lit(SIN_PRENDA)))
    return F.when(pledged, F.lit(CREDITO)).otherwise(F.lit(SIN_PRENDA))


def pledge_status_reconciliation(reconciled: DataFrame) -> DataFrame:
    return reconciled.select("extract_file", "source_row", "vehicle_id", "cohort", "fc", "pledge1",
                             "status", "financier_val", "financing_val")


def reconciled_counts_by_family(reconciled: DataFrame) -> DataFrame:
    df = reconciled.withColumn("family", F.upper("family"))
    return count_by(df, ["fc", "brand", "zone", "family", "financier_val", "pledge1",
                         "financing_val"], "vehicles")


def reconciled_counts_by_dealer(reconciled: DataFrame) -> DataFrame:
    # The window has already upper-cased the dealer.
    df = reconciled.withColumn("dealer", F.upper("dealer"))
    return count_by(df, ["fc", "brand", "zone", "dealer", "financier_val", "pledge1",
                         "financing_val"], "vehicles")


def registry_cohort_counts(reconciled: DataFrame) -> DataFrame:
    """Recent registry vehicles per cohort and pledge status, with the
    cohort's pledged share.  The window runs over the aggregated counts."""
    counts = count_by(reconciled, ["cohort", "status"], "vehicles")
    w = Window.partitionBy("cohort")
    pledged = F.sum(F.when(F.col("status") == CON_PRENDA, F.col("vehicles")).otherwise(0)).over(w)
    return counts.withColumn("pledged_share", pledged / F.sum("vehicles").over(w))

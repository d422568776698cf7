"""The two registration bases the market reports are built on.

Both are row-level: one output row per input row, repeated rows kept.  The
lender lookups are null-safe joins against a lender map of a few hundred rows,
broadcast after a size check, so the registrations are never shuffled here.
``names`` is the lender name map, or the raw rows of both maps (see
:func:`autolien.plans.lenders.lender_names_by_tax_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import (brand_canonical, date_from_parts, file_report_date,
                                flag_is, is_monthly_sheet, month_start, parse_tax_id)
from autolien.operators.joins import lookup
from autolien.plans.lenders import lender_names_by_tax_id

V1_COLUMNS = ["source_file", "source_row", "vehicle_id", "reg_year", "reg_month", "fc",
              "brand", "zone", "family", "market_type", "pledge1", "leasing",
              "creditor_tax_id", "creditor_name", "lessor_name", "financier"]

V2_COLUMNS = ["source_file", "source_row", "vehicle_id", "reg_date", "brand", "line", "family",
              "fuel", "department", "zone", "municipality", "creditor_tax_id", "creditor_name",
              "financier", "financing_type", "financed"]

# Labels of the dashboard financing columns; the trailing spaces are part of
# the published values.
LEASING_LABEL = "LEASING "
NOT_LEASING_LABEL = "NO LEASING "
NOT_PLEDGED_LABEL = "NO PRENDA"
NO_INFO = "NO_INFO"


def report_date(source_file="source_file", reg_year="reg_year", reg_month="reg_month"):
    """Report date: the sheet's month for monthly sheets, else the first day of
    the registration month."""
    return (F.when(is_monthly_sheet(source_file), file_report_date(source_file))
            .otherwise(month_start(reg_year, reg_month)))


def _leasing_name(name_col: str):
    return F.concat(F.lit(LEASING_LABEL), F.coalesce(F.col(name_col), F.lit("NA")))


def financed_registrations_v1(registrations: DataFrame, names: DataFrame,
                              extra: tuple[str, ...] = (), use_lessor_name: bool = False) -> DataFrame:
    """Registrations of every sheet with canonical brand, report date, creditor
    and lessor names and the first market job's financier label.

    Both names are looked up on the creditor id.  A lease whose id has a lessor
    name falls through to the pledge rule, so a known lessor's name is never
    used; otherwise a lease reads 'LEASING ' + creditor name ('NA' if none).
    ``extra`` input columns are carried through after the base columns.
    With ``use_lessor_name`` a lease whose id has a lessor name reads
    'LEASING ' + that name instead of falling through.
    """
    wide = lender_names_by_tax_id(names).select(
        "tax_id", F.col("creditor_entity").alias("creditor_name"),
        F.col("lessor_entity").alias("lessor_name"))
    df = (registrations
          .select("source_file", "source_row", "vehicle_id", "reg_year", "reg_month",
                  report_date().alias("fc"), brand_canonical("brand").alias("brand"),
                  F.upper("zone").alias("zone"), "family", "market_type", "pledge1", "leasing",
                  parse_tax_id("creditor_id").alias("creditor_tax_id"), *extra))
    df = lookup(df, wide, [("creditor_tax_id", "tax_id")], ["creditor_name", "lessor_name"])
    financier = F.when(flag_is("leasing") & F.col("lessor_name").isNull(), _leasing_name("creditor_name"))
    if use_lessor_name:
        financier = financier.when(flag_is("leasing"), _leasing_name("lessor_name"))
    financier = financier.when(flag_is("pledge1"), F.col("creditor_name")).otherwise(F.lit(NO_INFO))
    return df.withColumn("financier", financier).select(*V1_COLUMNS, *extra)


def financed_registrations_v2(registrations: DataFrame, names: DataFrame,
                              market_types=("VP", "VU")) -> DataFrame:
    """Passenger and utility registrations (exact market type 'VP' or 'VU')
    with canonical brand, registration date, creditor name and the dashboard
    financing labels.

    ``financier``: lease -> 'LEASING ' + creditor name ('NA' if none); pledge ->
    creditor name; else 'NO_INFO'.  ``financing_type``: 'LEASING ',
    'NO LEASING ' or 'NO PRENDA' by the same tests.  ``financed``: 'SI' when
    leased or pledged, else 'NO'.
    """
    creditor = lender_names_by_tax_id(names).select(
        "tax_id", F.col("creditor_entity").alias("creditor_name"))
    df = (registrations
          .where(F.col("market_type").isin(*market_types))
          .select("source_file", "source_row", "vehicle_id",
                  date_from_parts("reg_year", "reg_month", "reg_day").alias("reg_date"),
                  brand_canonical("brand").alias("brand"), "line", "family", "fuel",
                  F.upper("department").alias("department"), F.upper("zone").alias("zone"),
                  "municipality", "pledge1", "leasing",
                  parse_tax_id("creditor_id").alias("creditor_tax_id")))
    df = lookup(df, creditor, [("creditor_tax_id", "tax_id")], ["creditor_name"])
    leased, pledged = flag_is("leasing"), flag_is("pledge1")
    df = (df.withColumn("financier", F.when(leased, _leasing_name("creditor_name"))
                        .when(pledged, F.col("creditor_name")).otherwise(F.lit(NO_INFO)))
          .withColumn("financing_type", F.when(leased, F.lit(LEASING_LABEL))
                      .when(pledged, F.lit(NOT_LEASING_LABEL)).otherwise(F.lit(NOT_PLEDGED_LABEL)))
          .withColumn("financed", F.when(leased | pledged, F.lit("SI")).otherwise(F.lit("NO"))))
    return df.select(*V2_COLUMNS)

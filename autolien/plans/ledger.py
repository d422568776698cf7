"""The pledge and lease ledger: earlier pledge history plus sheet rows routed
to their lender, and the consolidated full-width routing of both years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import (file_report_date, flag_is, is_monthly_sheet, month_start,
                                parse_tax_id, tax_id_text)
from autolien.operators.routing import explode_routes, lookup_routes, route
from autolien.plans.lenders import resolved_financier_id

LEDGER_COLUMNS = ["reg_year", "reg_month", "brand", "nit", "vehicle_id", "entity"]
CONSOLIDATED_COLUMNS = ["source_file", "source_row", "vehicle_id", "reg_year", "reg_month", "brand",
                        "fc", "route", "nit", "entity"]


def with_tax_ids(registrations: DataFrame) -> DataFrame:
    return (registrations
            .withColumn("creditor_tax_id", parse_tax_id("creditor_id"))
            .withColumn("lessor_tax_id", parse_tax_id("lessor_id")))


def _flags():
    p, l = F.col("pledge2"), F.col("leasing")
    both_known_neither = p.isNotNull() & l.isNotNull() & ~flag_is(p) & ~flag_is(l)
    return p, l, both_known_neither


def monthly_routes():
    """Routes of monthly-sheet rows: pledged -> creditor map; leased -> lessor
    map; both flags known and neither 'SI' -> lessor map."""
    p, l, neither = _flags()
    cid, lid = F.col("creditor_tax_id"), F.col("lessor_tax_id")
    return [route(flag_is(p), "creditor", cid),
            route(flag_is(l) | neither, "lessor", lid)]


def yearly_routes():
    """Routes of the yearly sheet: pledged -> creditor map; leased -> lessor
    map; both known and neither 'SI' -> creditor map; either flag missing ->
    creditor map.  A row can take the creditor route twice."""
    p, l, neither = _flags()
    cid, lid = F.col("creditor_tax_id"), F.col("lessor_tax_id")
    return [route(flag_is(p), "creditor", cid),
            route(flag_is(l), "lessor", lid),
            route(neither, "creditor", cid),
            route(p.isNull() | l.isNull(), "creditor", cid)]


def exclusive_routes():
    """Exactly one route per row: pledged -> creditor; else leased -> lessor;
    else a route with no map (its name stays null)."""
    p, l, _ = _flags()
    cid, lid = F.col("creditor_tax_id"), F.col("lessor_tax_id")
    chosen = (F.when(flag_is(p), F.struct(F.lit("creditor").alias("route"), cid.alias("route_key")))
              .when(flag_is(l), F.struct(F.lit("lessor").alias("route"), lid.alias("route_key")))
              .otherwise(F.struct(F.lit("none").alias("route"), F.lit(None).cast("bigint").alias("route_key"))))
    return [chosen]


def history_rows(pledge_history: DataFrame) -> DataFrame:
    """Pledge history in ledger form: tax id printed as digits, name upper-cased."""
    return pledge_history.select("reg_year", "reg_month", "brand",
                                 tax_id_text("tax_id").alias("nit"), "vehicle_id",
                                 F.upper("entity").alias("entity"))


def routed_sheet_rows(registrations: DataFrame, names: DataFrame, routes=None) -> DataFrame:
    """Monthly-sheet rows routed to their lender, every input column kept plus
    ``fc``, ``route``, ``nit`` and ``entity``."""
    sheet = with_tax_ids(registrations.where(is_monthly_sheet("source_file")))
    sheet = sheet.withColumn("fc", file_report_date("source_file")).withColumn("nit", resolved_financier_id())
    return lookup_routes(explode_routes(sheet, routes or monthly_routes()), names)


def pledge_ledger(registrations: DataFrame, pledge_history: DataFrame, names: DataFrame) -> DataFrame:
    """History rows followed by the routed monthly-sheet rows."""
    routed = routed_sheet_rows(registrations, names).select(*LEDGER_COLUMNS)
    return history_rows(pledge_history).unionByName(routed)


def pledge_ledger_exclusive(registrations: DataFrame, pledge_history: DataFrame, names: DataFrame) -> DataFrame:
    """Ledger in which every monthly-sheet row takes exactly one route."""
    routed = routed_sheet_rows(registrations, names, exclusive_routes()).select(*LEDGER_COLUMNS)
    return history_rows(pledge_history).unionByName(routed)


def pledge_consolidated_full(registrations: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly rows (routed as in the ledger, report date from the name) and
    yearly rows (their own routes, report date from the registration month),
    every input column kept."""
    df = with_tax_ids(registrations).withColumn("nit", resolved_financier_id())
    monthly = is_monthly_sheet("source_file")
    df = df.withColumn("fc", F.when(monthly, file_report_date("source_file"))
                       .otherwise(month_start("reg_year", "reg_month")))
    m_routes, y_routes = monthly_routes(), yearly_routes()
    # Rows pick their route set by sheet kind; one explode and one join serve both.
    routes = [F.when(monthly, r) for r in m_routes] + [F.when(~monthly, r) for r in y_routes]
    return lookup_routes(explode_routes(df, routes), names)


def pledge_consolidated(registrations: DataFrame, names: DataFrame) -> DataFrame:
    return pledge_consolidated_full(registrations, names).select(*CONSOLIDATED_COLUMNS)


def lender_yearly_pledges(ledger: DataFrame) -> DataFrame:
    """Pledges and distinct vehicles per year, lender id and lender name."""
    return (ledger.groupBy("reg_year", "nit", "entity")
            .agg(F.count(F.lit(1)).alias("pledges"), F.count_distinct("vehicle_id").alias("vehicles")))


def history_overlap_audit(registrations: DataFrame, pledge_history: DataFrame, names: DataFrame) -> DataFrame:
    """History vehicles that reappear in the routed monthly-sheet rows, with
    row counts on both sides and whether some history tax id equals some
    routed lender id of the vehicle.  Lender agreement is a join of distinct
    (vehicle, id) pairs, so no per-vehicle list is ever collected."""
    hist = (pledge_history.where(F.col("vehicle_id").isNotNull())
            .select("vehicle_id", tax_id_text("tax_id").alias("nit")))
    routed = routed_sheet_rows(registrations, names).select("vehicle_id", "nit")
    h = hist.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("history_rows"))
    r = routed.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    agree = (hist.where(F.col("nit").isNotNull()).distinct()
             .join(routed.where(F.col("nit").isNotNull()).distinct(), ["vehicle_id", "nit"])
             .select("vehicle_id").distinct().withColumn("__same", F.lit(True)))
    return (h.join(r, "vehicle_id").join(agree, "vehicle_id", "left")
            .select("vehicle_id", "history_rows", "ledger_rows",
                    F.coalesce(F.col("__same"), F.lit(False)).alias("same_lender")))

"""The two market report jobs, end to end: compute, land shared bases once,
and publish their tables as bundles; and the dashboard tables as sorted files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolien.plans import bases, dashboard, lenders, market_v1
from autolien.plans.market_v1 import REPORT_AS_OF, REPORT_YEAR
from autolien.session import work_dir
from autolien.sources.sinks import commit_tables, new_run_id, publish_bundle, stage_tables
from autolien.sources.tables import Tables

MARKET_V1_TABLES = ("unmapped_creditor_audit", "brand_counts_v1", "vehicle_financier_extract",
                    "registry_window", "vehicle_first_financier", "reconciled_counts_by_family",
                    "reconciled_counts_by_dealer")
MARKET_V2_TABLES = ("brand_daily_counts", "dealer_daily_counts", "line_daily_counts", "site_daily_counts")


def _land(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a base that feeds several outputs once, to the shared work
    folder, and read it back: later stages start from the written table, so
    a lost executor never recomputes the base's lineage."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_market_v1(spark: SparkSession, data_root: str, out_root: str,
                      year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, data_root)
    names = lenders.lender_name_map(t.creditor_map, t.lessor_map)
    base = _land(spark, bases.financed_registrations_v1(t.registrations, names), "base_v1")
    window = _land(spark, market_v1.registry_window(t.registry, year, as_of), "registry_window")
    first = _land(spark, market_v1.vehicle_first_financier(base), "vehicle_first_financier")
    reconciled = _land(spark, market_v1.reconciled_rows(window, first), "reconciled_rows")
    return publish_bundle(spark, {
        "unmapped_creditor_audit": market_v1.unmapped_creditor_audit(base),
        "brand_counts_v1": market_v1.brand_counts_v1(base),
        "vehicle_financier_extract": market_v1.vehicle_financier_extract(base),
        "registry_window": window,
        "vehicle_first_financier": first,
        "reconciled_counts_by_family": market_v1.reconciled_counts_by_family(reconciled),
        "reconciled_counts_by_dealer": market_v1.reconciled_counts_by_dealer(reconciled),
    }, out_root)


def daily_tables(t: Tables, base: DataFrame, fact: DataFrame, year: int, as_of: dt.date) -> dict[str, DataFrame]:
    """The four daily count tables of the dashboard by name."""
    window = market_v1.registry_window(t.registry, year, as_of)
    return {
        "brand_daily_counts": dashboard.brand_daily_counts(fact, t.working_days),
        "dealer_daily_counts": dashboard.dealer_daily_counts(base, window, t.working_days),
        "line_daily_counts": dashboard.line_daily_counts(base, t.working_days),
        "site_daily_counts": dashboard.site_daily_counts(fact, t.working_days),
    }


def _base_and_fact(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame]:
    names = lenders.lender_name_map(t.creditor_map, t.lessor_map)
    aliases = dashboard.showroom_alias_map(t.showroom_alias)
    base = _land(spark, bases.financed_registrations_v2(t.registrations, names), "base_v2")
    return base, dashboard.industry_enriched_fact(base, dashboard.vehicle_showroom_dimension(t.registry, aliases),
                                                  dashboard.site_dimension(t.sites))


def publish_market_v2(spark: SparkSession, data_root: str, bundle_root: str, fact_root: str,
                      year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Four daily count tables under ``bundle_root`` and the enriched fact under
    ``fact_root``.  One commit under ``bundle_root``, made when all five are
    written, publishes them together; :func:`~autolien.sources.sinks.read_published`
    finds all of them from there."""
    t = Tables(spark, data_root)
    base, fact = _base_and_fact(spark, t)
    run_id = new_run_id()
    staged = stage_tables(spark, {"industry_enriched_fact": fact}, fact_root, run_id)
    fact = spark.read.parquet(staged["industry_enriched_fact"][0])
    staged |= stage_tables(spark, daily_tables(t, base, fact, year, as_of), bundle_root, run_id)
    return commit_tables(spark, bundle_root, run_id, staged)


def with_position(spark: SparkSession, df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with each row's place from 1 in the order of ``keys``, nulls last.

    The sorted table is written with ids that name the task and the row in it;
    adding up the rows of earlier tasks, one number each, gives the places."""
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    landed = _land(spark, ordered.withColumn("__id", F.monotonically_increasing_id()), "sorted")
    landed = landed.withColumn("__task", F.shiftright("__id", 33))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = landed.groupBy("__task").count().select(
        "__task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__id") - F.shiftleft("__task", 33) + 1
    return landed.join(tasks, "__task").withColumn("position", place).select(*df.columns, "position")


def export_sorted_dashboard(spark: SparkSession, data_root: str, out_root: str, year: int = REPORT_YEAR,
                            as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Write the four daily tables as CSV files with a header, sorted by the
    columns before the count when the files are read in name order, under a new
    run folder of ``out_root``.  Returns each row's place in its table."""
    t = Tables(spark, data_root)
    base, fact = _base_and_fact(spark, t)
    run_id, places = new_run_id(), []
    for name, df in daily_tables(t, base, _land(spark, fact, "fact"), year, as_of).items():
        count = "q" if name == "site_daily_counts" else "vehicles"
        rows = _land(spark, with_position(spark, df, df.columns[:df.columns.index(count)]), name)
        # Spaces around a value are part of it.
        (rows.orderBy("position").drop("position").write
         .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(f"{out_root}/runs/{run_id}/{name}"))
        places.append(rows.select(F.lit(name).alias("table_name"), "position", "reg_date", "financier",
                                  F.col(count).alias("vehicles")))
    first, *others = places
    for p in others:
        first = first.unionByName(p)
    return first

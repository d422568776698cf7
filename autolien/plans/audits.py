"""Data-quality audits of the registration, registry and map sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import (brand_canonical, date_from_parts, file_report_date, flag_is,
                                ledger_file_date, market_report_date, month_start, parse_tax_id,
                                strip_ascii_whitespace)
from autolien.operators.counts import count_by
from autolien.operators.joins import bounded_broadcast, lookup
from autolien.plans.landing import BAD_DATE, BAD_TAX_ID

DESCRIPTOR_COLUMNS = ("service", "segment", "department", "zone", "emissions")


def file_load_summary(landed: DataFrame) -> DataFrame:
    """Per sheet file: rows, exact repeats, bad rows by status and distinct
    vehicles.  Copies share (source_file, source_row), so distinct whole rows
    are distinct row numbers."""
    return (landed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count(F.lit(1)) - F.count_distinct("source_row")).alias("exact_repeats"),
                 F.count(F.when(F.col("row_status") == BAD_DATE, 1)).alias("bad_date"),
                 F.count(F.when(F.col("row_status") == BAD_TAX_ID, 1)).alias("bad_tax_id"),
                 F.count_distinct("vehicle_id").alias("vehicles")))


def duplicate_row_audit(registrations: DataFrame) -> DataFrame:
    """Rows that occur two or more times.  Copies share (source_file,
    source_row), so the group is that pair."""
    return (registrations.groupBy("source_file", "source_row")
            .agg(F.count(F.lit(1)).alias("copies"), F.any_value("vehicle_id").alias("vehicle_id"))
            .where(F.col("copies") >= 2)
            .select("source_file", "source_row", "vehicle_id", "copies"))


def repeated_vehicle_audit(registrations: DataFrame) -> DataFrame:
    """Vehicles (id stripped of whitespace) reported on two or more distinct
    rows, with how many files, dates, brands and pledge flags those rows
    hold."""
    rows = (registrations.select("source_file", "source_row", "vehicle_id", "reg_year", "reg_month",
                                 "reg_day", "brand", "pledge1")
            .dropDuplicates(["source_file", "source_row"])
            .withColumn("vehicle_id", strip_ascii_whitespace("vehicle_id"))
            .where(F.col("vehicle_id").isNotNull()))
    full_date = F.when(F.col("reg_year").isNotNull() & F.col("reg_month").isNotNull()
                       & F.col("reg_day").isNotNull(), F.struct("reg_year", "reg_month", "reg_day"))
    return (rows.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct(full_date).alias("dates"),
                 F.count_distinct("brand").alias("brands"),
                 F.count_distinct(F.struct("pledge1")).alias("financed_flags"))
            .where(F.col("reports") >= 2))


def late_row_audit(registrations: DataFrame) -> DataFrame:
    """Rows of monthly sheets registered in a month before the sheet's month."""
    fd = file_report_date("source_file")
    rm = month_start("reg_year", "reg_month")
    df = (registrations.select(fd.alias("file_month"), rm.alias("reg_month_start"))
          .where(F.col("file_month").isNotNull() & F.col("reg_month_start").isNotNull()
                 & (F.col("reg_month_start") < F.col("file_month"))))
    return (count_by(df, ["file_month", "reg_month_start"], "rows")
            .withColumn("months_late", F.months_between("file_month", "reg_month_start").cast("int")))


def invalid_date_audit(registrations: DataFrame) -> DataFrame:
    """Rows whose date parts are missing or name no calendar date."""
    y, m, d = F.col("reg_year"), F.col("reg_month"), F.col("reg_day")
    missing = y.isNull() | m.isNull() | d.isNull()
    bad = registrations.where(missing | date_from_parts(y, m, d).isNull())
    return bad.select("source_file", "source_row", "reg_year", "reg_month", "reg_day",
                      F.when(missing, F.lit("missing")).otherwise(F.lit("impossible")).alias("reason"))


def calendar_gap_audit(base_v2: DataFrame, working_days: DataFrame) -> DataFrame:
    """Registration dates the working-day calendar lacks or lists twice."""
    dates = count_by(base_v2.where(F.col("reg_date").isNotNull()), ["reg_date"], "base_rows")
    cal = count_by(working_days, ["cal_year", "cal_month", "cal_day"], "calendar_rows")
    cal = bounded_broadcast(cal)
    d = F.col("reg_date")
    cond = (F.year(d) == cal["cal_year"]) & (F.month(d) == cal["cal_month"]) & (F.dayofmonth(d) == cal["cal_day"])
    joined = dates.join(cal, cond, "left").withColumn("calendar_rows", F.coalesce("calendar_rows", F.lit(0)).cast("bigint"))
    return (joined.where(F.col("calendar_rows") != 1)
            .select("reg_date", "calendar_rows", "base_rows"))


def registry_match_rate(registrations: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of registrations per month and brand whose vehicle id the
    registry lists, exactly and after whitespace removal.  The registry side
    is reduced to distinct ids, so the joins never multiply rows."""
    raw_ids = (registry.where(F.col("vehicle_id").isNotNull())
               .select(F.col("vehicle_id").alias("__raw")).distinct()
               .withColumn("__raw_hit", F.lit(1)))
    clean_ids = (registry.where(F.col("vehicle_id").isNotNull())
                 .select(strip_ascii_whitespace("vehicle_id").alias("__clean")).distinct()
                 .withColumn("__clean_hit", F.lit(1)))
    # Counted per id first, a frequent or missing id is one row per month and brand.
    regs = count_by(registrations.where(F.col("reg_year").isNotNull() & F.col("reg_month").isNotNull()),
                    ["reg_year", "reg_month", "brand", "vehicle_id"], "__n")
    joined = (regs.join(raw_ids, F.col("vehicle_id") == F.col("__raw"), "left")
              .join(clean_ids, strip_ascii_whitespace("vehicle_id") == F.col("__clean"), "left"))
    return (joined.groupBy("reg_year", "reg_month", "brand")
            .agg(F.sum("__n").alias("rows"),
                 F.coalesce(F.sum(F.col("__n") * F.col("__raw_hit")), F.lit(0)).alias("raw_matched"),
                 F.coalesce(F.sum(F.col("__n") * F.col("__clean_hit")), F.lit(0)).alias("clean_matched"))
            .withColumn("clean_rate", F.col("clean_matched") / F.col("rows")))


def pledge_flag_disagreement(registrations: DataFrame) -> DataFrame:
    """Combinations of the two pledge flag columns per sheet file."""
    return (count_by(registrations, ["source_file", "pledge1", "pledge2"], "rows")
            .withColumn("agree", F.col("pledge1").eqNullSafe(F.col("pledge2"))))


def unmapped_lender_trend(base_v1: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly share of pledged rows with no creditor name and of leased rows
    whose parsed lessor id has no lessor name.  ``base_v1`` must carry the raw
    ``lessor_id``."""
    lessor = names.where(F.col("map") == "lessor").select("tax_id", F.col("entity").alias("__lessor_by_id"))
    df = (base_v1.where(F.col("fc").isNotNull())
          .withColumn("__lessor_tax_id", parse_tax_id("lessor_id")))
    df = lookup(df, lessor, [("__lessor_tax_id", "tax_id")], ["__lessor_by_id"])
    kinds = F.filter(F.array(
        F.when(flag_is("pledge1"), F.struct(F.lit("pledge").alias("kind"),
                                            F.col("creditor_name").isNull().alias("unmapped"))),
        F.when(flag_is("leasing"), F.struct(F.lit("lease").alias("kind"),
                                            F.col("__lessor_by_id").isNull().alias("unmapped")))),
        lambda k: k.isNotNull())
    exploded = df.select(F.trunc("fc", "month").alias("month_start"), F.explode(kinds).alias("k"))
    return (exploded.groupBy("month_start", F.col("k.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("k.unmapped"), 1)).alias("unmapped"))
            .withColumn("unmapped_share", F.col("unmapped") / F.col("rows")))


def filename_report_date(registrations: DataFrame) -> DataFrame:
    """Report date each sheet file name encodes under the ledger rule and the
    dashboard rule."""
    counts = count_by(registrations, ["source_file"], "rows")
    return counts.select("source_file", ledger_file_date("source_file").alias("ledger_date"),
                         market_report_date("source_file").alias("market_date"), "rows")


def brand_normalization(registrations: DataFrame) -> DataFrame:
    counts = count_by(registrations.select(F.col("brand").alias("brand_raw")), ["brand_raw"], "rows")
    return counts.select("brand_raw", brand_canonical("brand_raw").alias("brand"), "rows")


def showroom_normalization(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    from autolien.plans.dashboard import normalize_showroom
    counts = count_by(registry.select(F.col("showroom").alias("showroom_raw")), ["showroom_raw"], "rows")
    return normalize_showroom(counts, "showroom_raw", aliases, out="showroom").select(
        "showroom_raw", "showroom", "rows")


def dimension_value_normalization(registrations: DataFrame, columns=DESCRIPTOR_COLUMNS) -> DataFrame:
    """Per descriptor column and distinct raw value: its upper-cased form and
    row count, showing which spellings merge."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                               for c in columns]))
    df = registrations.select(pairs).where(F.col("raw").isNotNull())
    return count_by(df, ["column_name", "raw"], "rows").select(
        "column_name", "raw", F.upper("raw").alias("value"), "rows")


def whitespace_key_collisions(registrations: DataFrame, registry: DataFrame) -> DataFrame:
    """Vehicle ids that become equal once whitespace is removed, per table."""
    def per_table(df: DataFrame, name: str) -> DataFrame:
        raw = count_by(df.where(F.col("vehicle_id").isNotNull()).select("vehicle_id"), ["vehicle_id"], "n")
        return (raw.withColumn("clean", strip_ascii_whitespace("vehicle_id"))
                .groupBy("clean").agg(F.count(F.lit(1)).alias("raw_forms"), F.sum("n").cast("bigint").alias("rows"))
                .where(F.col("raw_forms") >= 2)
                .select(F.lit(name).alias("table_name"), F.col("clean").alias("vehicle_id"), "raw_forms", "rows"))
    return per_table(registrations, "registrations").unionByName(per_table(registry, "registry"))


def registry_site_orphans(registry: DataFrame, sites: DataFrame) -> DataFrame:
    """Registry site ids the site sheet does not know, with affected rows."""
    known = bounded_broadcast(sites.where(F.col("site_id").isNotNull()).select("site_id").distinct())
    orphans = registry.where(F.col("site_id").isNotNull()).join(known, "site_id", "left_anti")
    return (orphans.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vehicle_id").alias("vehicles")))


def vehicle_identity_clusters(registrations: DataFrame, registry: DataFrame) -> DataFrame:
    """Group vehicle ids (whitespace removed) that share a VIN (upper-cased,
    trimmed, non-empty) in either table, transitively.  ``cluster_id`` is the
    smallest id of the cluster, ``size`` its number of ids."""
    from autolien.operators.graph import bipartite_components
    rows = (registrations.select("vehicle_id", "vin").unionByName(registry.select("vehicle_id", "vin"))
            .where(F.col("vehicle_id").isNotNull())
            .select(strip_ascii_whitespace("vehicle_id").alias("node"), F.upper(F.trim("vin")).alias("hub")))
    found = bipartite_components(rows.select("node"), rows.where("hub <> ''"))
    return found.select(F.col("node").alias("vehicle_id"), F.col("component").alias("cluster_id"), "size")

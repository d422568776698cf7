"""The dashboard job: showroom, site and zone dimensions, the enriched
registration fact and the four daily count tables with working-day columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.functions import strip_ascii_whitespace
from autolien.operators.counts import count_by, sum_by
from autolien.operators.dedup import keep_first
from autolien.operators.joins import (NULL_KEY_SPREAD, attach_calendar, bounded_broadcast, sample_hot_keys,
                                     spread_null_left_join)

BRANDS_BY_LINE = ("KIA", "NISSAN", "RENAULT")
SITE_BRAND = "RENAULT"


def showroom_alias_map(showroom_alias: DataFrame) -> DataFrame:
    """variant -> canonical; a variant listed with several canonicals takes the
    smallest."""
    return (showroom_alias.where(F.col("variant").isNotNull() & F.col("canonical").isNotNull())
            .groupBy("variant").agg(F.min("canonical").alias("canonical")))


def normalize_showroom(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Upper-case ``column`` (accents and spaces kept), then replace it by the
    canonical name where it equals an alias variant exactly."""
    out = out or column
    amap = bounded_broadcast(aliases.select(F.col("variant").alias("__variant"),
                                            F.col("canonical").alias("__canonical")))
    upper = F.upper(F.col(column))
    df = df.withColumn("__upper", upper)
    joined = df.join(amap, F.col("__upper") == amap["__variant"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("__canonical"), F.col("__upper")))
            .drop("__upper", "__variant", "__canonical"))


def registry_extract_year(extract_file: str = "extract_file") -> Column:
    """Year in characters 4-7 of the registry extract's file name."""
    part = F.substring(F.col(extract_file), 4, 4)
    return F.when(part.rlike("^[0-9]{4}$"), part.cast("int"))


def vehicle_showroom_dimension(registry: DataFrame, aliases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One showroom and site per raw registry vehicle id: the first row by
    extract year, extract name and row, showroom normalized.  The id is then
    stripped of ASCII whitespace, so stripped ids may repeat.  ``extra`` columns
    of the kept row follow."""
    df = normalize_showroom(registry.select("vehicle_id", "showroom", "site_id", "extract_file",
                                            "source_row", *extra), "showroom", aliases)
    order = [F.coalesce(registry_extract_year(), F.lit(99999)), F.col("extract_file"), F.col("source_row")]
    first = keep_first(df, ["vehicle_id"], order, ["showroom", "site_id", *extra])
    return first.select(strip_ascii_whitespace("vehicle_id").alias("vehicle_id"), "showroom", "site_id", *extra)


def site_dimension(sites: DataFrame) -> DataFrame:
    """Site sheet with ``sala`` = upper-cased site name; identical rows once."""
    return (sites.select("site_id", "site_name", "country", "city", "longitude", "latitude")
            .withColumn("sala", F.upper("site_name")).distinct())


def zone_dimension(zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (sala, market, sales_zone) triples, all upper-cased and the
    showroom name normalized."""
    df = zones.select(F.col("showroom").alias("sala"), F.upper("market").alias("market"),
                      F.upper("sales_zone").alias("sales_zone"))
    return normalize_showroom(df, "sala", aliases).select("sala", "market", "sales_zone").distinct()


def site_zones(site_dim: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Sites with the market type and commercial zone of their showroom; each
    matching zone row gives one row."""
    z = bounded_broadcast(zone_dim.select(F.col("sala").alias("__sala"), "market", "sales_zone"))
    return site_dim.join(z, site_dim["sala"].eqNullSafe(z["__sala"]), "left").drop("__sala")


def industry_enriched_fact(base_v2: DataFrame, vehicle_dim: DataFrame, site_dim: DataFrame,
                           registrations: DataFrame | None = None) -> DataFrame:
    """Row-level fact: the base with its vehicle id stripped of whitespace,
    joined to the vehicle's showroom and site and then to the site's
    attributes.  Both joins match null to null and repeated right keys
    multiply rows.

    The vehicle dimension grows with the registry, so that join shuffles,
    with the rows of a null id, or of an id a sample shows to be hot, spread
    over many tasks; the site sheet is fixed and broadcast after a size
    check.  ``registrations`` are the rows that the base was made of: sampling
    their id column alone is cheaper than sampling the base.
    """
    ids = (base_v2 if registrations is None else registrations).select(strip_ascii_whitespace("vehicle_id").alias("vehicle_id"))
    base = base_v2.withColumn("vehicle_id", strip_ascii_whitespace("vehicle_id"))
    vd = vehicle_dim.select(F.col("vehicle_id").alias("__vid"), "showroom", "site_id")
    # The dimension holds at most one row per raw id, so a null or hot id has
    # few right rows to repeat.
    hot = sample_hot_keys(ids, "vehicle_id")
    joined = spread_null_left_join(base, vd, "vehicle_id", "__vid", hot_keys=hot)
    sd = bounded_broadcast(site_dim.select(F.col("site_id").alias("__sid"), "site_name", "country",
                                           "city", "longitude", "latitude"))
    return joined.join(sd, joined["site_id"].eqNullSafe(sd["__sid"]), "left").drop("__sid")


def with_calendar(counts: DataFrame, working_days: DataFrame | None) -> DataFrame:
    """Counts with the working-day columns of their day, or as they are for None."""
    return counts if working_days is None else attach_calendar(counts, working_days, "reg_date")


def brand_daily_counts(fact: DataFrame, working_days: DataFrame | None) -> DataFrame:
    keys = ["reg_date", "brand", "zone", "family", "financier", "financed", "line", "showroom",
            "fuel", "financing_type"]
    return with_calendar(count_by(fact, keys, "vehicles"), working_days)


def dealer_daily_counts(base_v2: DataFrame, window: DataFrame, working_days: DataFrame | None,
                        unique_right: bool = False) -> DataFrame:
    """Daily counts by brand, financier, showroom and dealer of the registry
    window, joined on the raw vehicle id (null matches null, every match
    counts).

    Both sides are first counted per vehicle id and their own keys, and the
    join multiplies the counts: a vehicle id shared by many rows on both sides
    then costs one row per distinct key pair instead of one per row pair.  With
    ``unique_right`` the window keeps one row per vehicle id (the first by
    extract file and row), so no vehicle is counted more than once.

    Rows without an id match all window rows without one.  The counts that this
    gives grow with both sides, so they are made last and neither shuffled nor
    grouped: each combination of a left group and a showroom with its dealer
    occurs once.
    """
    if unique_right:
        window = keep_first(window, ["vehicle_id"], ["extract_file", "source_row"], ["showroom", "dealer"])
    left_keys = ["reg_date", "brand", "financier", "financed", "fuel", "financing_type"]
    place = ["showroom", "dealer"]
    missing = F.col("vehicle_id").isNull()
    left = count_by(base_v2.where(~missing), ["vehicle_id", *left_keys], "__nl")
    right = count_by(window.where(~missing), ["vehicle_id", *place], "__nr")
    weighted = left.join(right, "vehicle_id", "left").withColumn("__n", F.col("__nl") * F.coalesce("__nr", F.lit(1)))
    known = (sum_by(weighted, [*left_keys, *place], "__n", "vehicles")
             .withColumn("__group", F.struct(*left_keys)).withColumn("__place", F.struct(*place)))

    # The places of window rows without an id, numbered; without such rows, one that is null.
    listed = count_by(window.where(missing), place, "__nr").agg(F.sort_array(F.collect_list(F.struct(*place, "__nr"))).alias("__all"))
    places = (listed.select(F.posexplode_outer("__all").alias("__at", "__of"))
              .select(F.coalesce("__at", F.lit(0)).alias("__at"), F.struct("__of.showroom", "__of.dealer").alias("__place"),
                      F.coalesce("__of.__nr", F.lit(1)).alias("__nr")))
    groups = count_by(base_v2.where(missing), left_keys, "__nl").select(F.struct(*left_keys).alias("__group"), "__nl")
    both = known.join(groups, "__group", "left").join(F.broadcast(places), "__place", "left")
    counted = both.select(*left_keys, *place, (F.col("vehicles") + F.coalesce(F.col("__nl") * F.col("__nr"), F.lit(0))).alias("vehicles"))
    taken = both.where("__nl IS NOT NULL AND __at IS NOT NULL").groupBy("__group").agg(F.collect_list("__at").alias("__taken"))
    free = F.array_except(F.sequence(F.lit(0), F.greatest("__size", F.lit(1)) - 1), F.coalesce("__taken", F.array().cast("array<int>")))
    others = (groups.join(taken, "__group", "left").repartition(NULL_KEY_SPREAD, "__group")
              .crossJoin(F.broadcast(listed.select(F.size("__all").alias("__size"))))
              .select("__group", "__nl", F.explode(free).alias("__at")).join(F.broadcast(places), "__at")
              .select("__group.*", "__place.*", (F.col("__nl") * F.col("__nr")).alias("vehicles")))
    keys = ["reg_date", "brand", "financier", "financed", *place, "fuel", "financing_type"]
    return with_calendar(counted.unionByName(others).select(*keys, "vehicles"), working_days)


def line_daily_counts(base_v2: DataFrame, working_days: DataFrame | None,
                      brands=BRANDS_BY_LINE) -> DataFrame:
    """Vehicles of each model line each lender financed per day, for three
    brands."""
    df = base_v2.where(F.col("brand").isin(*brands))
    keys = ["reg_date", "brand", "line", "financier", "financed", "fuel", "financing_type"]
    return with_calendar(count_by(df, keys, "vehicles"), working_days)


def site_daily_counts(fact: DataFrame, working_days: DataFrame | None, brand: str = SITE_BRAND) -> DataFrame:
    """Daily registrations of one brand by site, showroom, place and financier,
    with coordinates.  A missing showroom reads 'OTHER', a missing country
    'COLOMBIA'."""
    df = (fact.where(F.col("brand") == F.lit(brand))
          .withColumn("showroom", F.coalesce(F.col("showroom"), F.lit("OTHER")))
          .withColumn("country", F.coalesce(F.col("country"), F.lit("COLOMBIA")))
          .withColumn("fila", F.lit(1)))
    keys = ["reg_date", "line", "financier", "fila", "financed", "department", "municipality",
            "showroom", "country", "city", "longitude", "latitude", "family", "fuel", "financing_type"]
    return with_calendar(count_by(df, keys, "q"), working_days)


def registry_showroom_changes(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Vehicles (raw id, null excluded) that the registry extracts of two
    different years assign to different normalized showrooms: the first row
    of each extract year per vehicle, compared with the next extract year.
    These are the vehicles whose earlier showroom wins in the vehicle
    dimension."""
    df = normalize_showroom(registry.where(F.col("vehicle_id").isNotNull())
                            .select("vehicle_id", "showroom", "extract_file", "source_row"), "showroom", aliases)
    df = df.withColumn("extract_year", registry_extract_year()).where(F.col("extract_year").isNotNull())
    first = keep_first(df, ["vehicle_id", "extract_year"], [F.col("extract_file"), F.col("source_row")],
                       ["showroom"])
    # After keep-first a vehicle has one row per extract year, so this window
    # partition is as small as the number of extract years.
    from pyspark.sql import Window
    w = Window.partitionBy("vehicle_id").orderBy("extract_year")
    pairs = (first.withColumn("later_year", F.lead("extract_year").over(w))
             .withColumn("later_showroom", F.lead("showroom").over(w))
             .where(F.col("later_year").isNotNull()))
    changed = pairs.where(~F.col("showroom").eqNullSafe(F.col("later_showroom")))
    return changed.select("vehicle_id", F.col("extract_year").alias("earlier_year"),
                          F.col("showroom").alias("earlier_showroom"), "later_year", "later_showroom")

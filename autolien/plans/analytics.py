"""Monthly and daily analytics over the dashboard base and enriched fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolien.functions import date_from_parts, strip_ascii_whitespace
from autolien.operators.counts import count_by
from autolien.operators.joins import bounded_broadcast

TOP_LENDERS = 5


def _dated(base: DataFrame) -> DataFrame:
    return (base.where(F.col("reg_date").isNotNull())
            .withColumn("month_start", F.trunc("reg_date", "month")))


def lender_market_share_monthly(base_v2: DataFrame) -> DataFrame:
    """Each financier's share of the month's financed registrations and its
    dense rank by volume.  Windows run over the monthly counts only."""
    counts = count_by(_dated(base_v2).where(F.col("financed") == "SI"), ["month_start", "financier"], "vehicles")
    w = Window.partitionBy("month_start")
    return (counts.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(w))
            .withColumn("rank", F.dense_rank().over(w.orderBy(F.desc("vehicles")))))


def financing_penetration_by_brand(base_v2: DataFrame) -> DataFrame:
    from autolien.plans.bases import LEASING_LABEL
    return (_dated(base_v2).groupBy("month_start", "brand")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count(F.when(F.col("financed") == "SI", 1)).alias("financed"),
                 F.count(F.when(F.col("financing_type") == LEASING_LABEL, 1)).alias("leased"))
            .withColumn("penetration", F.col("financed") / F.col("vehicles")))


def top_lenders_per_brand(base_v2: DataFrame, top: int = TOP_LENDERS) -> DataFrame:
    """The ``top`` creditors by financed vehicles of each brand (ties by name),
    with their share of the brand's named financed vehicles."""
    df = base_v2.where((F.col("financed") == "SI") & F.col("brand").isNotNull()
                       & F.col("creditor_name").isNotNull())
    counts = count_by(df, ["brand", "creditor_name"], "vehicles")
    w = Window.partitionBy("brand")
    ranked = (counts.withColumn("rank", F.row_number().over(w.orderBy(F.desc("vehicles"), F.asc("creditor_name"))))
              .withColumn("brand_share", F.col("vehicles") / F.sum("vehicles").over(w)))
    return ranked.where(F.col("rank") <= top).select("brand", "rank", "creditor_name", "vehicles", "brand_share")


def working_days_per_month(working_days: DataFrame) -> DataFrame:
    """Distinct calendar dates with working_day = 1, per month."""
    d = date_from_parts("cal_year", "cal_month", "cal_day")
    days = working_days.where(F.col("working_day") == 1).select(d.alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.groupBy(F.trunc("d", "month").alias("month_start")).agg(F.count(F.lit(1)).cast("int").alias("working_days"))


def working_day_daily_rate(base_v2: DataFrame, working_days: DataFrame) -> DataFrame:
    counts = count_by(_dated(base_v2), ["month_start", "brand"], "vehicles")
    wd = bounded_broadcast(working_days_per_month(working_days))
    out = counts.join(wd, "month_start", "left").withColumn(
        "working_days", F.coalesce("working_days", F.lit(0)).cast("int"))
    return out.withColumn("daily_rate", F.when(F.col("working_days") > 0,
                                               F.col("vehicles") / F.col("working_days")))


def _same_day_last_year(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:  # 29 February
        return d.replace(year=d.year - 1, day=28)


def month_to_date_comparison(base_v2: DataFrame, working_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date brand counts against the same working-day point of the
    same month a year earlier.

    The working-day index ``k`` of the last working day on or before
    ``as_of`` and the matching date a year earlier come from the calendar, a
    fixed-size sheet; they are two scalars.  Give only the registrations of the
    two months, by :func:`~autolien.functions.registered_between`, to let the
    scan skip the others.
    """
    first = as_of.replace(day=1)
    prev_first = _same_day_last_year(first)
    prev_last = (prev_first.replace(day=28) + dt.timedelta(days=4))
    prev_last = prev_last - dt.timedelta(days=prev_last.day)
    cal = working_days.withColumn("d", date_from_parts("cal_year", "cal_month", "cal_day"))
    k_row = (cal.where((F.col("working_day") == 1) & (F.col("d") >= F.lit(first)) & (F.col("d") <= F.lit(as_of)))
             .agg(F.max_by("working_day_index", "d").alias("k")).first())
    k = (k_row["k"] if k_row and k_row["k"] is not None else 0) if k_row else 0
    if k == 0:
        prev_cut = None
    else:
        row = (cal.where((F.col("working_day_index") == k) & (F.col("d") >= F.lit(prev_first))
                         & (F.col("d") <= F.lit(prev_last)))
               .agg(F.max("d").alias("d")).first())
        prev_cut = row["d"] if row and row["d"] is not None else prev_last
    d = F.col("reg_date")
    current = (d >= F.lit(first)) & (d <= F.lit(as_of))
    previous = (d >= F.lit(prev_first)) & (d <= F.lit(prev_cut)) if prev_cut else F.lit(False)
    df = base_v2.where(current | previous)
    out = (df.groupBy("brand")
           .agg(F.count(F.when(current, 1)).alias("current"), F.count(F.when(previous, 1)).alias("previous"))
           .where((F.col("current") > 0) | (F.col("previous") > 0)))
    return out.withColumn("growth", F.when(F.col("previous") > 0, F.col("current") / F.col("previous") - 1))


def department_financing_mix(base_v2: DataFrame) -> DataFrame:
    counts = count_by(_dated(base_v2), ["month_start", "department", "financing_type"], "vehicles")
    w = Window.partitionBy("month_start", "department")
    return counts.withColumn("mix", F.col("vehicles") / F.sum("vehicles").over(w))


def showroom_lender_counts(fact: DataFrame) -> DataFrame:
    counts = count_by(_dated(fact).where(F.col("financed") == "SI"), ["month_start", "showroom", "financier"], "vehicles")
    w = Window.partitionBy("month_start", "showroom")
    return counts.withColumn("showroom_share", F.col("vehicles") / F.sum("vehicles").over(w))


def zone_brand_counts(fact: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Monthly registrations by commercial zone and brand.  The fact is first
    counted per (month, brand, site showroom); the zone sheet is then joined
    to those counts, each matching zone row carrying the count."""
    pre = count_by(_dated(fact).withColumn("__sala", F.upper("site_name")),
                   ["month_start", "brand", "__sala"], "__n")
    z = bounded_broadcast(zone_dim.select(F.col("sala").alias("__zsala"), "sales_zone"))
    joined = pre.join(z, pre["__sala"].eqNullSafe(z["__zsala"]), "left")
    return (joined.groupBy("month_start", "sales_zone", "brand")
            .agg(F.sum("__n").cast("bigint").alias("vehicles")))


CUBE_COLUMNS = ("brand", "financing_type", "financier")


def daily_financing_cube(base_v2: DataFrame) -> DataFrame:
    """Daily counts with every subtotal over brand, financing type and
    financier.  ``level`` lists the rolled-up columns, sorted and
    comma-joined ('' for none)."""
    from itertools import combinations
    cols = list(CUBE_COLUMNS)
    sets = [["reg_date", *c] for r in range(len(cols), -1, -1) for c in combinations(cols, r)]
    # Rows are counted at the finest level first; only the counts are repeated.
    counts = count_by(base_v2.where(F.col("reg_date").isNotNull()), ["reg_date", *cols], "__n")
    agg = counts.groupingSets(sets, "reg_date", *cols).agg(
        F.sum("__n").alias("vehicles"),
        *[F.grouping(c).alias(f"__g_{c}") for c in cols])
    level = F.concat_ws(",", *[F.when(F.col(f"__g_{c}") == 1, F.lit(c)) for c in sorted(cols)])
    return agg.select("reg_date", level.alias("level"), *cols, "vehicles")


def approx_distinct_vehicles_by_lender(base_v2: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles (ids stripped of whitespace) per financier
    and month, with a HyperLogLog++ sketch merged across tasks: memory per
    group is fixed by ``rsd`` however many rows the group holds."""
    df = (_dated(base_v2).where((F.col("financed") == "SI") & F.col("vehicle_id").isNotNull())
          .withColumn("__vid", strip_ascii_whitespace("vehicle_id")))
    return (df.groupBy("month_start", "financier")
            .agg(F.approx_count_distinct("__vid", rsd).cast("double").alias("vehicles_est")))


def working_day_calendar(working_days: DataFrame) -> DataFrame:
    """The working-day sheet keyed by date (day-first parts), measures
    passed through."""
    return working_days.select(date_from_parts("cal_year", "cal_month", "cal_day").alias("cal_date"),
                               "working_day", "holiday", "month_working_days", "working_day_index")


def approx_lender_heavy_hitters(registrations: DataFrame, min_share: float = 0.009, tracked: int = 10_000) -> DataFrame:
    """Creditor tax ids carrying the largest shares of all registrations, in
    one pass with bounded memory.

    At most ``1 / min_share`` ids can hold that share.  With 10,000 ids tracked
    an estimate is off by about 0.02% of all rows at most, so every id that holds
    1% is reported and none that holds less than 0.88%."""
    from autolien.functions import parse_tax_id
    ids = registrations.select(parse_tax_id("creditor_id").alias("id"))
    # A null id counts in the total and never as an item.
    top = ids.agg(F.count(F.lit(1)).alias("n"),
                  F.expr(f"approx_top_k(id, {int(1 / min_share) + 2}, {tracked})").alias("top"))
    return (top.select("n", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(min_share) * F.col("n")))
            .select(F.col("item").alias("creditor_tax_id"), F.col("count").cast("double").alias("rows_est"),
                    (F.col("count") / F.col("n")).alias("share_est")))


def lender_concentration_monthly(base_v2: DataFrame) -> DataFrame:
    """Monthly concentration of financing per brand: the Herfindahl-Hirschman
    index of financier shares among financed registrations (1.0 when one
    financier finances everything), with the number of financiers and the
    leader's share.  Computed from per-(month, brand, financier) counts, so
    the windows run over aggregated rows only."""
    counts = count_by(_dated(base_v2).where(F.col("financed") == "SI"),
                      ["month_start", "brand", "financier"], "vehicles")
    w = Window.partitionBy("month_start", "brand")
    shares = counts.withColumn("__share", F.col("vehicles") / F.sum("vehicles").over(w))
    return (shares.groupBy("month_start", "brand")
            .agg(F.sum("vehicles").alias("financed"),
                 F.count(F.lit(1)).alias("financiers"),
                 F.sum(F.col("__share") * F.col("__share")).alias("hhi"),
                 F.max("__share").alias("leader_share")))

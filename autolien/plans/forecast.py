"""Month-end forecast of registrations per brand from the pace so far and
the pace of the previous months, per working day.

For the month of ``as_of``: the month-to-date count per brand, the working
days elapsed and remaining (from the working-day calendar), the daily rate
so far and the daily rate of the ``history_months`` full months before.
The two rates are blended by the share of the month's working days already
elapsed; the forecast for the rest of the month is that rate times the
remaining working days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import brand_canonical, date_from_parts, registered_between


def _month_start(d: dt.date, back: int = 0) -> dt.date:
    y, m = d.year, d.month - back
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1)


def _next_month(d: dt.date) -> dt.date:
    return _month_start(dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1))


def working_dates(working_days: DataFrame) -> DataFrame:
    """Distinct valid dates the calendar marks as working days."""
    d = date_from_parts("cal_year", "cal_month", "cal_day")
    return (working_days.where(F.col("working_day") == 1).select(d.alias("d"))
            .where(F.col("d").isNotNull()).distinct())


def daily_registrations_forecast(registrations: DataFrame, working_days: DataFrame, as_of: dt.date,
                                 history_months: int = 3) -> DataFrame:
    first = _month_start(as_of)
    end = _next_month(first) - dt.timedelta(days=1)
    hist_first = _month_start(as_of, history_months)
    hist_last = first - dt.timedelta(days=1)
    # Three working-day counts from the fixed-size calendar.
    wd = working_dates(working_days)
    counts = wd.agg(
        F.count(F.when((F.col("d") >= F.lit(first)) & (F.col("d") <= F.lit(as_of)), 1)).alias("elapsed"),
        F.count(F.when((F.col("d") > F.lit(as_of)) & (F.col("d") <= F.lit(end)), 1)).alias("remaining"),
        F.count(F.when((F.col("d") >= F.lit(hist_first)) & (F.col("d") <= F.lit(hist_last)), 1)).alias("hist"),
    ).first()
    elapsed, remaining, hist = int(counts["elapsed"]), int(counts["remaining"]), int(counts["hist"])
    share = elapsed / (elapsed + remaining) if elapsed + remaining else 0.0

    regs = registrations.where(registered_between(hist_first, first)).select(brand_canonical("brand").alias("brand"),
                                date_from_parts("reg_year", "reg_month", "reg_day").alias("reg_date"))
    in_month = (F.col("reg_date") >= F.lit(first)) & (F.col("reg_date") <= F.lit(as_of))
    in_hist = (F.col("reg_date") >= F.lit(hist_first)) & (F.col("reg_date") <= F.lit(hist_last))
    per_brand = (regs.where(in_month | in_hist).groupBy("brand")
                 .agg(F.count(F.when(in_month, 1)).alias("mtd_registrations"),
                      F.count(F.when(in_hist, 1)).alias("history_registrations")))
    mtd_rate = F.col("mtd_registrations") / F.lit(elapsed) if elapsed else F.lit(None).cast("double")
    hist_rate = F.col("history_registrations") / F.lit(hist) if hist else F.lit(None).cast("double")
    out = (per_brand
           .withColumn("month_start", F.lit(first))
           .withColumn("elapsed_working_days", F.lit(elapsed))
           .withColumn("remaining_working_days", F.lit(remaining))
           .withColumn("mtd_daily_rate", mtd_rate)
           .withColumn("history_daily_rate", hist_rate))
    blended = (F.when(F.col("mtd_daily_rate").isNull(), F.col("history_daily_rate"))
               .when(F.col("history_daily_rate").isNull(), F.col("mtd_daily_rate"))
               .otherwise(F.lit(share) * F.col("mtd_daily_rate") + F.lit(1 - share) * F.col("history_daily_rate")))
    out = (out.withColumn("daily_rate", blended)
           .withColumn("forecast_remaining", F.col("daily_rate") * F.lit(remaining))
           .withColumn("forecast_month_total", F.col("mtd_registrations") + F.col("forecast_remaining")))
    return out.select("brand", "month_start", "mtd_registrations", "elapsed_working_days",
                      "remaining_working_days", "mtd_daily_rate", "history_daily_rate", "daily_rate",
                      "forecast_remaining", "forecast_month_total")

"""Which showroom a vehicle belonged to on a given day, from successive registry
extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolien.functions import date_from_parts, month_start, strip_ascii_whitespace
from autolien.operators.dedup import keep_first
from autolien.plans.dashboard import normalize_showroom


def extract_month(extract_file: str = "extract_file") -> Column:
    """First of the month that an extract named 'MM.YYYY...' lists; null for other names."""
    part = lambda i: F.regexp_extract(extract_file, r"^([0-9]{2})\.([0-9]{4})", i).try_cast("int")
    return month_start(part(2), part(1))


def showroom_periods(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per vehicle and period with one showroom and site.

    A month's first row by extract name and row counts.  Its showroom and site hold
    until the next month that lists others (nulls are values).  The first period has no
    ``valid_from`` and the last no ``valid_to``, so a vehicle's periods cover all days.
    Rows without a vehicle id or in extracts without a month are left out."""
    rows = (normalize_showroom(registry.select("vehicle_id", "showroom", "site_id", "extract_file", "source_row"),
                               "showroom", aliases)
            .withColumn("vehicle_id", strip_ascii_whitespace("vehicle_id")).withColumn("month", extract_month())
            .where((F.col("vehicle_id") != "") & F.col("month").isNotNull()))
    listed = keep_first(rows, ["vehicle_id", "month"], ["extract_file", "source_row", "showroom", "site_id"],
                        ["showroom", "site_id"])
    # From here on a vehicle has one row a month at most, so its window stays small.
    by_month = Window.partitionBy("vehicle_id").orderBy("month")
    place = F.struct("showroom", "site_id")
    starts = (listed.withColumn("__before", F.lag(place).over(by_month))
              .where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(place)))
    return starts.select("vehicle_id", "showroom", "site_id",
                         F.when(F.col("__before").isNotNull(), F.col("month")).alias("valid_from"),
                         F.date_sub(F.lead("month").over(by_month), 1).alias("valid_to"))


def registrations_with_showroom(registrations: DataFrame, periods: DataFrame) -> DataFrame:
    """Every registration with the showroom and site valid on its day and their period;
    all four are null without a registration date or a registry row."""
    rows = registrations.select("source_file", "source_row", strip_ascii_whitespace("vehicle_id").alias("vehicle_id"),
                                date_from_parts("reg_year", "reg_month", "reg_day").alias("reg_date"))
    # Rows that can't match get keys of their own, which no id equals as ids hold no
    # spaces; under one null key they would all go to one task.
    dated = F.when(F.col("reg_date").isNotNull() & (F.col("vehicle_id") != ""), F.col("vehicle_id"))
    rows = rows.withColumn("__key", F.coalesce(dated, F.concat(F.lit(" "), F.xxhash64("source_file", "source_row"))))
    found = rows.join(periods.withColumnRenamed("vehicle_id", "__vehicle"),
                      (F.col("__key") == F.col("__vehicle"))
                      & (F.col("valid_from").isNull() | (F.col("reg_date") >= F.col("valid_from")))
                      & (F.col("valid_to").isNull() | (F.col("reg_date") <= F.col("valid_to"))), "left")
    return found.select("source_file", "source_row", "vehicle_id", "reg_date", "showroom", "site_id",
                        "valid_from", "valid_to")

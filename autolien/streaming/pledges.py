"""Watch for pledges that the registry doesn't confirm in time.

Registration sheets and registry extracts arrive as files in any order.  A stream
keeps each vehicle's earliest pledge and earliest registry month, and a report is
brought up to date from them: a pledge is reported once, when its deadline has passed,
and the report is withdrawn if a later file confirms the pledge or moves its deadline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolien.functions import date_from_parts, flag_is, month_start, strip_ascii_whitespace
from autolien.session import keep_state_on_disk
from autolien.streaming.upserts import last_batch, read_upserted, upsert_batch

DAYS_TO_CONFIRM = 30
KEY = ["vehicle_id"]


def watch_pledges(registrations: DataFrame, registry: DataFrame, out_path: str, checkpoint_root: str) -> None:
    """Take in the files that have arrived in the two streams since the last call."""
    vehicle = strip_ascii_whitespace("vehicle_id").alias("vehicle_id")
    no_date = F.lit(None).cast("date")
    pledges = registrations.where(flag_is("pledge1")).select(
        vehicle, date_from_parts("reg_year", "reg_month", "reg_day").alias("pledge_date"), no_date.alias("listed_from"))
    listed = registry.select(vehicle, no_date.alias("pledge_date"), month_start("reg_year", "reg_month").alias("listed_from"))
    # Minima don't depend on the order of arrival, and a hot id is reduced before the shuffle.
    vehicles = (pledges.unionByName(listed)
                .where((F.col("vehicle_id") != "") & F.coalesce("pledge_date", "listed_from").isNotNull())
                .groupBy("vehicle_id").agg(F.min("pledge_date").alias("pledge_date"), F.min("listed_from").alias("listed_from")))
    spark = vehicles.sparkSession
    keep_state_on_disk(spark)
    (vehicles.writeStream.outputMode("update")
     .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, f"{out_path}/vehicles", KEY, spark))
     .option("checkpointLocation", checkpoint_root).trigger(availableNow=True).start().awaitTermination())


def report_unconfirmed_pledges(spark: SparkSession, out_path: str, as_of: dt.date,
                               days: int = DAYS_TO_CONFIRM) -> DataFrame:
    """Bring the reports up to ``as_of`` and return those that stand: vehicle, date of its
    pledge and deadline.  ``batch_id`` tells which call reported it."""
    reports = f"{out_path}/reports"
    deadline = F.date_add("pledge_date", days)
    late = (read_upserted(spark, f"{out_path}/vehicles", KEY)
            .where((deadline <= F.lit(as_of)) & (F.col("listed_from").isNull() | (F.col("listed_from") > deadline)))
            .select("vehicle_id", "pledge_date", deadline.alias("deadline"), F.lit(True).alias("stands")))
    earlier = read_upserted(spark, reports, KEY)
    if earlier is not None:
        old = earlier.where("stands").select("vehicle_id", F.struct("pledge_date", "deadline").alias("__old"))
        both = late.join(old, "vehicle_id", "full")
        changed = ~F.struct("pledge_date", "deadline").eqNullSafe(F.col("__old"))
        late = both.where(changed).select("vehicle_id", "pledge_date", "deadline",
                                          F.coalesce("stands", F.lit(False)).alias("stands"))
    upsert_batch(late, last_batch(spark, reports) + 1, reports, KEY)
    return (read_upserted(spark, reports, KEY).where("stands")
            .select("vehicle_id", "pledge_date", "deadline", "batch_id"))

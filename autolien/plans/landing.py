"""Landing the registration sheets as one typed table with row status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import date_from_parts, file_report_date, parse_tax_id
from autolien.sources.sinks import partitions_unsorted

LANDED_KEY_COLUMNS = ["source_file", "source_row", "vehicle_id", "file_date", "reg_date",
                      "creditor_tax_id", "lessor_tax_id", "row_status"]

OK, BAD_DATE, BAD_TAX_ID = "ok", "bad_date", "bad_tax_id"


def _unreadable(raw: str, parsed: str):
    return F.col(raw).isNotNull() & (F.trim(F.col(raw)) != "") & F.col(parsed).isNull()


def landed_registrations(registrations: DataFrame) -> DataFrame:
    """Every input column plus the sheet date, registration date, parsed tax
    ids, row status and the file month used to partition the landed table.

    Status: 'bad_date' when the date parts name no date, else 'bad_tax_id' when
    a non-blank id text does not read as a number, else 'ok'.
    """
    df = (registrations
          .withColumn("file_date", file_report_date("source_file"))
          .withColumn("reg_date", date_from_parts("reg_year", "reg_month", "reg_day"))
          .withColumn("creditor_tax_id", parse_tax_id("creditor_id"))
          .withColumn("lessor_tax_id", parse_tax_id("lessor_id")))
    status = (F.when(F.col("reg_date").isNull(), F.lit(BAD_DATE))
              .when(_unreadable("creditor_id", "creditor_tax_id") | _unreadable("lessor_id", "lessor_tax_id"),
                    F.lit(BAD_TAX_ID))
              .otherwise(F.lit(OK)))
    return (df.withColumn("row_status", status)
            .withColumn("file_month", F.coalesce(F.date_format("file_date", "yyyy-MM"), F.lit("other"))))


def land_registrations(registrations: DataFrame) -> DataFrame:
    return landed_registrations(registrations).select(*LANDED_KEY_COLUMNS)


def write_landed(landed: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Write the landed table partitioned by file month and the rows whose
    status is not 'ok' to the quarantine table.  Both writes replace earlier
    output, so a rerun after a stop gives the same tables.  The quarantine is
    read from the written landed table (the status column is a partition-free
    filter there), so the sheets are parsed once."""
    spark = landed.sparkSession
    with partitions_unsorted(spark):
        landed.write.mode("overwrite").partitionBy("file_month").parquet(landed_path)
        (spark.read.parquet(landed_path).where(F.col("row_status") != OK)
         .write.mode("overwrite").partitionBy("file_month").parquet(quarantine_path))

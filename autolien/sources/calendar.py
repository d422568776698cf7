"""Working-day calendar files (delimited text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolien.sources.tables import CALENDAR_DDL


def read_calendar_csv(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                      schema: str = CALENDAR_DDL) -> DataFrame:
    """Read calendar files with a declared schema (no inference, so the
    scan is a single pass) and the given delimiter."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").option("emptyValue", None).csv(path))

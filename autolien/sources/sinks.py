"""Table sinks and all-or-nothing publication of report bundles.

A bundle is published in two steps: every table is written under a new run
folder, and only when all writes have succeeded is one file with a record per
table added to the bundle's commit log.  A record names the table's folder, so
one commit can publish tables under several roots.  Readers resolve the latest
committed run: a failed or interrupted run is never visible and a new run
replaces the earlier one for every reader at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


OPEN_FILES = 20
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def partitions_unsorted(spark: SparkSession) -> Iterator[None]:
    """In this context, a task that writes by partition keeps the files of up to
    ``OPEN_FILES`` partitions open.  Otherwise it sorts its rows by partition first,
    which takes much memory where rows are wide.  With more partitions it still does."""
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite one table at ``path`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str) -> dict[str, tuple[str, int]]:
    """Write each table under ``<root>/runs/<run_id>/<name>`` and return its
    path and the row count read back from what was written (Parquet footers, no
    data scan)."""
    staged = {}
    for name, df in tables.items():
        path = f"{root}/runs/{run_id}/{name}"
        df.write.mode("errorifexists").parquet(path)
        staged[name] = path, spark.read.parquet(path).count()
    return staged


def commit_tables(spark: SparkSession, root: str, run_id: str, staged: dict[str, tuple[str, int]]) -> DataFrame:
    """Publish a staged run by one file of commit records under ``root``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, name, path, n, now) for name, (path, n) in staged.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return spark.createDataFrame([(name, n) for name, (_, n) in staged.items()], "table_name string, rows bigint")


def publish_bundle(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish several tables together; returns (table_name, rows written)."""
    run_id = new_run_id()
    return commit_tables(spark, root, run_id, stage_tables(spark, tables, root, run_id))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table of the latest run committed under ``root``."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    latest = commits.agg(F.max(F.struct("committed_at", "run_id")).alias("last"))
    found = commits.join(latest, F.col("run_id") == F.col("last.run_id")).where(F.col("table_name") == table).first()
    if found is None:
        raise FileNotFoundError(f"the latest run under {root} has no table {table}")
    return spark.read.parquet(found["path"])

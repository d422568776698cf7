"""Keep the pledge ledger current as monthly sheets arrive.

Each run takes the next arrived files in file-name order and writes their routed
rows to a folder of its own, by registration year and month.  Then it adds one
record, a single small file, of which run holds each of these files.  The ledger is
what the newest record of every file points to.  So readers see a run whole or not
at all, a stop before the record leaves the ledger as it was, and a file that is
delivered again replaces its rows in the months that they touch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolien.plans.ledger import LEDGER_COLUMNS, history_rows, routed_sheet_rows

HISTORY_SOURCE = "history"
MONTH_COLUMNS = ["reg_year", "reg_month"]
RECORD = "source_file string, run string, committed timestamp"


def _records(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The newest record of each file.  Only a missing folder means that there is
    no ledger yet; any other failure to read is raised."""
    path = f"{ledger_path}/records"
    try:
        found = spark.read.schema(RECORD).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], RECORD)
    return found.groupBy("source_file").agg(F.max_by("run", F.struct("committed", "run")).alias("run"))


def _add_run(spark: SparkSession, ledger_path: str, rows: DataFrame, sources: Sequence[str]) -> None:
    run = uuid.uuid4().hex
    # Spark sizes the files of each month and splits the large ones.
    (rows.hint("rebalance", *MONTH_COLUMNS).write.partitionBy(*MONTH_COLUMNS)
     .parquet(f"{ledger_path}/rows/run={run}"))
    now = dt.datetime.now(dt.timezone.utc)
    (spark.createDataFrame([(s, run, now) for s in sources], RECORD).coalesce(1)
     .write.mode("append").parquet(f"{ledger_path}/records"))


def processed_files(spark: SparkSession, ledger_path: str) -> set[str]:
    return {r["source_file"] for r in _records(spark, ledger_path).collect()}


def arrived_files(spark: SparkSession, arrivals: str | DataFrame) -> tuple[DataFrame, list[str]]:
    """The arrived sheet rows and the sorted sheet file names.

    ``arrivals`` is either a folder partitioned by ``source_file`` (one
    sub-folder per arrived sheet) -- then the names come from the file
    listing, no data is read, and a run reads only its own files through
    partition pruning -- or a DataFrame of sheet rows."""
    if isinstance(arrivals, str):
        df = spark.read.parquet(arrivals)
        names = set()
        for path in df.inputFiles():
            for part in path.split("/"):
                if part.startswith("source_file="):
                    names.add(unquote(part[len("source_file="):]))
        return df, sorted(names)
    # One value per sheet file, not the rows.
    return arrivals, sorted(r["source_file"] for r in arrivals.select("source_file").distinct().collect())


def refresh_ledger(spark: SparkSession, arrivals: str | DataFrame, pledge_history: DataFrame, names: DataFrame,
                   ledger_path: str, max_files: int | None = None, again: bool = False) -> list[str]:
    """Process the next unprocessed arrived files (in file-name order, at most
    ``max_files``) into the ledger; returns the files processed.  The first
    run also loads the pledge history.  With ``again``, files that were processed
    before replace their rows."""
    done = processed_files(spark, ledger_path)
    if HISTORY_SOURCE not in done:
        hist = history_rows(pledge_history).withColumn("source_file", F.lit(HISTORY_SOURCE))
        _add_run(spark, ledger_path, hist, [HISTORY_SOURCE])
    arrivals, arrived = arrived_files(spark, arrivals)
    todo = [f for f in arrived if again or f not in done]
    if max_files is not None:
        todo = todo[:max_files]
    if not todo:
        return []
    rows = arrivals.where(F.col("source_file").isin(*todo))
    _add_run(spark, ledger_path, routed_sheet_rows(rows, names).select(*LEDGER_COLUMNS, "source_file"), todo)
    return todo


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    rows = spark.read.parquet(f"{ledger_path}/rows")
    return rows.join(_records(spark, ledger_path), ["source_file", "run"], "left_semi").select(*LEDGER_COLUMNS)

"""A keyed table that streaming micro-batches update.

A layer is a Parquet folder with one row for each of its keys and, in
``batch_id``, the batch that the row comes from.  Each batch adds a layer; layers
that are not at least twice as large as all newer ones together are merged with
them at once.  So their number grows with the logarithm of the table, not with the
number of batches, and a row is rewritten only that often.

A version names the layers of the table after one batch and is published as one
file.  A batch that is replayed after its version was published changes nothing.
Layers are never changed or removed, so an earlier version stays readable.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DDL = "layer string, rows bigint, position int"


def _version(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, list[tuple[str, int]]]:
    """Batch and layers (folder, rows; oldest first) of the latest version, or of the
    latest before a batch; batch -1 without layers if there is none."""
    try:
        files = spark.read.schema(VERSION_DDL).parquet(f"{path}/versions").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    batches = {int(re.search(r"/batch_id=(\d+)/", f).group(1)) for f in files}
    last = max((b for b in batches if before is None or b < before), default=-1)
    if last < 0:
        return last, []
    rows = spark.read.schema(VERSION_DDL).parquet(f"{path}/versions/batch_id={last}").orderBy("position").collect()
    return last, [(r["layer"], r["rows"]) for r in rows]


def _write_layer(rows: DataFrame, path: str) -> tuple[str, int]:
    name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/layers/{name}")
    return name, rows.sparkSession.read.parquet(f"{path}/layers/{name}").count()


def _read_layers(spark: SparkSession, path: str, layers: Sequence[tuple[str, int]]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/layers/{name}") for name, _ in layers])


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest batch in the table; -1 before the first."""
    return _version(spark, path)[0]


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], spark: SparkSession | None = None) -> None:
    """Insert the rows of a batch, which has one row per key (nulls are a key), or let
    them replace the earlier rows of their keys.

    A stream's own session can't fit the number of tasks to the data, so a small table
    takes as many as a large one there.  With ``spark``, layers are merged in that session."""
    spark = spark or batch.sparkSession
    last, layers = _version(spark, path)
    if last >= batch_id:
        return
    new = [_write_layer(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)]
    while layers and layers[-1][1] < 2 * sum(rows for _, rows in new):
        new.insert(0, layers.pop())
    if len(new) > 1:
        new = [_write_layer(_latest(_read_layers(spark, path, new), keys), path)]
    version = [(name, rows, i) for i, (name, rows) in enumerate(layers + new)]
    (spark.createDataFrame(version, VERSION_DDL).coalesce(1)
     .write.mode("append").parquet(f"{path}/versions/batch_id={batch_id}"))


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The table: one row per key, with the batch that wrote it; with ``before``, as it
    was before that batch.  None if no batch had been written."""
    _, layers = _version(spark, path, before)
    if not layers:
        return None
    rows = _read_layers(spark, path, layers)
    return rows if len(layers) == 1 else _latest(rows, keys)

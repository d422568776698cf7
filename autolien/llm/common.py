"""Shared steps of the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolien.session import ship_package

#: Texts turned into Python strings at a time, so that memory stays bounded.
SLICE = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few MB at most) for every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def by_batch(docs: DataFrame, columns: list[str], schema: str,
             rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``rows`` over the Arrow batches of the named columns only."""
    ship_package(docs.sparkSession)
    return docs.select(*columns).mapInArrow(rows, schema)


def sliced(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """Python strings of a column; a null text is empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printing ones as themselves,
    the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time for each row, also
    where ``use`` names it within the lambda of an array function."""
    return F.get(F.transform(F.array(value), use), 0)


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The rows of ``counts(..., n)`` above the lowest frequency that leaves at most
    ``size`` of them.  Unlike a sorted limit, this sends no other rows anywhere.

    Frequencies are told apart by a 64th of their binary logarithm.  ``counts`` is read
    twice, so it should be a written table."""
    level = F.floor(F.log2("n") * 64)
    found = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()  # at most 64 * 63 rows
    least, total = None, 0
    for row in sorted(found, reverse=True):
        total += row["rows"]
        if total > size:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)

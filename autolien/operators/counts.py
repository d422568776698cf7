"""Grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key tuple, nulls grouping together.  The aggregate is
    computed partially in each task before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], weight: str, name: str) -> DataFrame:
    """Sum of a row weight per key tuple (for counts over pre-aggregated rows)."""
    return df.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias(name))

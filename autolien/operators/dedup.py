"""Keep-first deduplication without relying on physical row order.

Spark has no row order, so "first" is always given by explicit order
columns.  The first row per key is found with ``min_by`` over a struct of
the order columns: an aggregate, so each task pre-aggregates its rows before
the shuffle and a key holding a large share of the rows never lands whole in
one task (a window over the key would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` tuple (nulls form one key): the row with
    the smallest ``order`` tuple.  Returns ``keys`` plus ``columns`` (default:
    every other column)."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)])
    payload = F.struct(*[F.col(c) for c in columns])
    first = (df.groupBy(*keys)
             .agg(F.min_by(payload, order_struct).alias("__first")))
    return first.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column (nulls equal) appear once."""
    return df.distinct()

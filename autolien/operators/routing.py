"""Routing rows to the lender maps.

A row may be looked up in the creditor map, the lessor map, both, or the
same map twice, depending on its pledge and lease flags.  Instead of one
filtered pass and one join per route (which scans the input once per
route), each row carries an array of the routes it takes; ``explode`` turns
that into zero or more rows and a single broadcast join on (map, tax id)
looks every route up at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolien.operators.joins import bounded_broadcast


def route(condition: Column, map_name: str, key: Column) -> Column:
    """A route taken when ``condition`` holds: look ``key`` up in ``map_name``."""
    return F.when(condition, F.struct(F.lit(map_name).alias("route"), key.cast("bigint").alias("route_key")))


def explode_routes(df: DataFrame, routes: Sequence[Column]) -> DataFrame:
    """One row per route the row takes (zero, one or more), with ``route`` and
    ``route_key`` columns."""
    arr = F.filter(F.array(*routes), lambda r: r.isNotNull())
    return (df.withColumn("__route", F.explode(arr))
            .withColumn("route", F.col("__route.route"))
            .withColumn("route_key", F.col("__route.route_key"))
            .drop("__route"))


def lookup_routes(routed: DataFrame, names: DataFrame, name_col: str = "entity_upper",
                  out: str = "entity") -> DataFrame:
    """Attach the name of each row's route: ``names`` rows (map, tax_id,
    name) matched on route = map and route_key null-safe equal to tax_id."""
    n = bounded_broadcast(names.select(F.col("map").alias("__map"), F.col("tax_id").alias("__tax_id"),
                                       F.col(name_col).alias(out)))
    cond = (routed["route"] == n["__map"]) & routed["route_key"].eqNullSafe(n["__tax_id"])
    return routed.join(n, cond, "left").drop("__map", "__tax_id")

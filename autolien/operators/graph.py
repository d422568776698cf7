"""Connected components by stars.

Each round ties every node's larger neighbours, then its smaller ones, to the
smallest node around it, until each component is a star around its smallest node.
The number of rounds grows with the logarithm of the size of a component.  Rounds are
written to the shared work folder, so neither the plan nor what a lost executor costs
grows with them, and a round is removed once the next one is written.

A node may have a large share of all edges.  Nodes above a thousandth of the edges are
at most two thousand, so what their neighbours need is broadcast; no task gathers the
edges of such a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.operators.joins import join_counted
from autolien.session import discard, work_dir

SHARE = 1000  # a node with more than this part of the edges is broadcast
FEW = 1000  # edges that a single task may always hold for a node


def _tied(pairs: DataFrame, limit: int, larger: bool) -> DataFrame:
    """Edges ``(node, hub)`` that tie the larger (or smaller) neighbours of each
    node to the smallest node around it."""
    around = pairs.union(pairs.select("hub", "node")) if larger else pairs
    low = (around.groupBy("node").agg(F.min("hub").alias("low"), F.count("*").alias("n"))
           .withColumn("low", F.least("node", "low")))
    joined = join_counted(around, low, "node", limit)
    if larger:
        return joined.where("hub > node").select(F.col("hub").alias("node"), F.col("low").alias("hub")).distinct()
    rest = joined.where("hub <> low").select(F.col("hub").alias("node"), F.col("low").alias("hub"))
    return rest.union(low.select("node", F.col("low").alias("hub"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``edges(node, hub)`` -> ``(node, component)`` for every node that has an edge to
    another; the component is the smallest node that edges lead to.  Edges may repeat
    and go either way; those with a null are left out."""
    spark = edges.sparkSession
    pairs = (edges.where("node <> hub")
             .select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct())
    path = work_dir(spark, "components")
    pairs.write.parquet(path)
    pairs, state = spark.read.parquet(path), None
    while True:
        found = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub"))).first()
        if found == state:
            break
        state = found
        for larger in (True, False):
            before, path = path, work_dir(spark, "components")
            _tied(pairs, max(FEW, 2 * state[0] // SHARE), larger).write.parquet(path)
            pairs = spark.read.parquet(path)
            discard(spark, before)
    return pairs.select("node", F.col("hub").alias("component")).union(pairs.select("hub", "hub").distinct())


def bipartite_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, hub)``, both text -> ``(node, component, size)`` where
    the component is the smallest node (binary order) reachable through hubs and the size
    its number of nodes.  Nodes without a hub are their own component.

    A hub ties its nodes to the smallest of them.  One that has a single node ties
    nothing, so its edges are neither searched nor written."""
    spark = edges.sparkSession
    path = work_dir(spark, "shared-hubs")
    (edges.where("node IS NOT NULL AND hub IS NOT NULL").groupBy("hub")
     .agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
     .where("low <> high").drop("high").write.parquet(path))
    shared = spark.read.parquet(path)
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tied = join_counted(edges, shared, "hub", max(FEW, total // SHARE)).where("low IS NOT NULL")
    found = components(tied.select("node", F.col("low").alias("hub")))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    discard(spark, path)
    return (nodes.select("node").distinct().join(found.join(sizes, "component"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size")))

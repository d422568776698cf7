"""Near duplicates among embeddings.

Spherical k-means on a sample gives cells.  Each vector has a home cell and is a guest
in the cells that are nearly as close, so that most pairs on a border meet too.  Within
a cell, cosines are computed block by block between those at home and all members.  The
links join vectors into groups, and the smallest id of each group is kept.

Equal vectors are one from the start.  A cell with many members is compared in parts,
each pair of parts in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import by_batch, ship_package
from autolien.operators.graph import components
from autolien.operators.joins import join_counted
from autolien.session import work_dir

SAMPLE = 20_000  # vectors that the cells are fitted on, about
CELL = 500  # distinct vectors for each cell, up to CELLS cells
CELLS = 1024
MARGIN = 0.12  # a guest's cosine with a cell may be this much lower than that of its home
PART = 8192  # members of a cell in one task
BLOCK = 1024  # vectors multiplied at a time


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1, in double precision; zeros fill those that are shorter."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of length 1, of cells of vectors that are closest to them.  An empty cell
    keeps its centre."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, home, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def block_links(threshold: float, width: int):
    """For a part of a cell: how many vectors each one that ``asks`` is linked with, as
    ``(node, null, n)``, and edges ``(node, hub, null)`` that connect those linked."""
    def search(table: pa.Table) -> pa.Table:
        vectors = unit_rows(table.column("embedding"), width)
        node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        asks, own = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "own"))
        group, edges, counts = np.arange(len(node)), [], []
        for at in range(0, len(asks), BLOCK):
            rows = asks[at:at + BLOCK]
            linked = vectors[rows] @ vectors[own].T >= threshold
            linked &= node[rows][:, None] != node[own][None]
            counts.append(linked @ copies[own])
            for i in np.flatnonzero(linked.any(1)).tolist():
                near = own[linked[i]]
                new, first = np.unique(group[near], return_index=True)
                other = new != group[rows[i]]
                if other.any():
                    edges += [(node[rows[i]], node[j]) for j in near[first[other]]]
                    group[np.isin(group, new[other])] = group[rows[i]]
        n = np.concatenate(counts) if counts else np.empty(0, np.int64)
        some = n > 0
        pairs = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"node": pa.array(np.concatenate([node[asks][some], pairs[:, 0]])),
                         "hub": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(pairs[:, 1])]),
                         "n": pa.concat_arrays([pa.array(n[some].astype(np.int64)), pa.nulls(len(pairs), pa.int64())])})
    return search


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> for each row, with how many others it is linked
    (``n_links``), the smallest ``vec_id`` that links lead to (``component_id``), and
    whether it is that one (``kept``).

    Vectors are linked from a cosine of ``threshold`` on.  Links between cells that are
    far apart may be missed; no pair below the threshold is ever linked.  A vector that
    is null, zero, empty or holds a null or a number that isn't finite is linked with
    nothing.  Where lengths differ, zeros fill the shorter vector.  Repeated rows are
    linked with each other."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    path = work_dir(spark, "distinct-vectors")
    (rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
                                                        F.min("vec_id").alias("low")).write.parquet(path))
    known = spark.read.parquet(path)
    size, width, total = known.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    cells = min(CELLS, max(1, size // CELL))
    drawn = known.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE / max(size, 1))))
    sample = drawn.select("node", "embedding").toArrow().sort_by("node").column("embedding")
    centres = spherical_means(unit_rows(sample, width), cells) if len(sample) else np.zeros((1, width))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_rows(batch.column("embedding"), width) @ centres.T
            close = near >= near.max(1, keepdims=True) - MARGIN
            offsets = np.append(0, np.cumsum(close.sum(1)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "copies", "embedding")), pa.array(near.argmax(1).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.nonzero(close)[1].astype(np.int32)))],
                ["node", "copies", "embedding", "home", "cells"])

    kind = known.schema["embedding"].dataType.simpleString()
    path = work_dir(spark, "vector-cells")
    by_batch(known, ["node", "copies", "embedding"], f"node long, copies long, embedding {kind}, home int, cells array<int>",
             placed).write.parquet(path)
    members = spark.read.parquet(path).withColumn("cell", F.explode("cells"))
    parts = members.groupBy("cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))  # a row for each cell
    dealt = (members.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("at_home", F.col("cell") == F.col("home")))
    part, others = F.col("part"), F.sequence(F.lit(0), F.col("parts") - 1)
    # Part x asks part y.  A vector at home asks in all (part, y) and is asked in all (x, part).
    asking = F.transform(others, lambda y: F.struct(part.alias("x"), y.alias("y"), F.col("at_home").alias("asks"), (y == part).alias("own")))
    asked = F.transform(F.filter(others, lambda x: x != part), lambda x: F.struct(
        x.alias("x"), part.alias("y"), F.lit(False).alias("asks"), F.lit(True).alias("own")))
    tasks = dealt.select("cell", "node", "copies", "embedding", F.inline(F.concat(asking, asked))).where("asks OR own")
    path = work_dir(spark, "vector-links")
    tasks.groupBy("cell", "x", "y").applyInArrow(block_links(threshold, width), "node long, hub long, n long").write.parquet(path)
    links = spark.read.parquet(path)
    counts = links.where("hub IS NULL").groupBy("node").agg(F.sum("n").alias("linked"))
    found = (known.select("node", "copies", "low").join(counts, "node", "left")
             .join(components(links.where("hub IS NOT NULL")), "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = found.groupBy("component").agg(F.min("low").alias("component_id"))
    result = found.join(lowest, "component").select(
        "node", F.col("copies").alias("n"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (join_counted(rows.select("vec_id", "node"), result, "node", max(1000, total // 1000))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

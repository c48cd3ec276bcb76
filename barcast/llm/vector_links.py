"""Near-duplicate vectors: a pigeonhole join over blocks of rotated coordinates.

Unit vectors with cosine ``c`` are ``2 - 2c`` apart in squared distance. Rotated and
split into blocks, a pair within that budget must lie within a proportional share of
it in at least one block. Pairs that pass in some block are then checked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import stored
from barcast.llm.components import components
from barcast.session import ship_package


def near_pairs(x: np.ndarray, y: np.ndarray, cosine: float, block: int = 16):
    """Index pairs (i, j) of unit rows of ``x`` and ``y`` with at least this cosine, in bounded pieces.

    Squared distances within a block come from one product in single precision; its
    rounding is far below the slack on the budget, and what passes is checked in double.
    """
    width = x.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(width, width)))[0]
    rx, ry = x @ rotation, y @ rotation
    blocks = []
    for b in range(0, width, block):
        p, q = rx[:, b : b + block], ry[:, b : b + block]
        left = np.column_stack([-2 * p, (p * p).sum(1), np.ones(len(p))])
        right = np.column_stack([q, np.ones(len(q)), (q * q).sum(1)])
        budget = (2 - 2 * cosine) * p.shape[1] / width + 1e-5
        blocks.append((left.astype(np.float32), np.ascontiguousarray(right.T, np.float32), np.float32(budget)))
    for at in range(0, len(x), 128):
        close = np.zeros((len(x[at : at + 128]), len(y)), bool)
        for left, right, budget in blocks:
            close |= left[at : at + 128] @ right <= budget
        i, j = np.nonzero(close)
        for k in range(0, len(i), 50_000):
            a, b = i[k : k + 50_000] + at, j[k : k + 50_000]
            linked = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
            yield a[linked], b[linked]


def _tile_linker(cosine: float):
    def link(key, tile):
        first, second = key[-2].as_py(), key[-1].as_py()
        nodes, copies, home = (tile.column(c).to_numpy() for c in ("node", "copies", "home"))
        rows = tile.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(nodes), -1)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        left, right = np.flatnonzero(home == first), np.flatnonzero(home == second)
        links, label, found = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
        for i, j in near_pairs(rows[left], rows[right], cosine):
            i, j = left[i], right[j]
            if first == second:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(nodes)).astype(np.int64) + np.bincount(j, copies[i], len(nodes)).astype(np.int64)
            found.append((i, j))
        i, j = (np.concatenate(c) for c in zip(*found)) if found else (label[:0], label[:0])
        while len(i) and (label[i] != label[j]).any():
            low = np.minimum(label[i], label[j])
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            label = label[label]
        linked = links > 0
        return pa.table({"node": nodes[linked], "root": nodes[label[linked]], "links": links[linked]})

    return link


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, tile: int = 3000) -> DataFrame:
    """``(id, n_links, component_id)`` for every vector.

    ``n_links`` counts the other vectors with at least this cosine, in double precision;
    components follow links and are named by their smallest id. Vectors that are NULL,
    empty, zero or hold NULL or non-finite values link with nothing, nor do vectors of
    different length. Equal vectors are folded into one first. Ids should be unique.

    Vectors are dealt into tiles of about ``tile`` rows; every pair of tiles is one
    task that returns counts and a few links, never all of its pairs.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    valid = rows.where(F.col("id").isNotNull() & ~odd & F.exists("embedding", lambda v: v != 0))
    groups = stored(valid.groupBy("embedding").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-groups")
    tiles = max(1, -(-groups.count() // tile))
    dealt = (
        groups.withColumn("home", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumn("width", F.size("embedding"))
        .withColumn("first", F.least("home", "other")).withColumn("second", F.greatest("home", "other"))
    )
    found = stored(
        dealt.select("width", "first", "second", "node", "copies", "home", "embedding")
        .groupBy("width", "first", "second").applyInArrow(_tile_linker(cosine), "node long, root long, links long"), "vector-links",
    )
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "_node")
    counts = found.groupBy(F.col("node").alias("_counted")).agg(F.sum("links").alias("links"))
    named = groups.join(joined, F.col("node") == F.col("_node"), "left").join(counts, F.col("node") == F.col("_counted"), "left").select(
        F.col("embedding").alias("_same"), F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return valid.join(named, F.col("embedding") == F.col("_same")).select("id", "n_links", "component_id").union(
        rows.where(F.coalesce(F.col("id").isNull() | odd | ~F.exists("embedding", lambda v: v != 0), F.lit(True)))
        .select("id", F.lit(0).cast("long"), "id")
    )

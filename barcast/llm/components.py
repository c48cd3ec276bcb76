"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return (
        both.join(_lowest(both), F.col("a") == F.col("node")).where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges run from the larger to the smaller node here."""
    moved = edges.join(_lowest(edges), F.col("a") == F.col("node"))
    return moved.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b"))
    )).alias("e")).select("e.a", "e.b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named
    by its smallest node. Links may repeat and point either way.

    Each pass moves all neighbours of a node to its smallest one; links of a chain
    of n nodes need about log(n) passes. Passes are written to the shared folder.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    print_of = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = print_of(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = print_of(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

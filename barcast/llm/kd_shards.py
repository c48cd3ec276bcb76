"""Shards of near-equal bytes, cut as a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import numbered, stored

_BITS = 20  # of a metadata value; 32 bits of the text's hash follow, so that ties split evenly
_STEP = 12


def _weighted_cut(groups: DataFrame, node: Column, places: dict[int, Column], targets: dict[int, float]) -> dict[int, int]:
    """Per node the place up to which its rows weigh about ``targets``, by ever finer histograms."""
    width, low = 1 << (_BITS + 32), dict.fromkeys(targets, 0)
    wanted = dict(targets)
    while width > 1:
        step = max(1, width >> _STEP)
        place, start = F.lit(None).cast("long"), F.lit(None).cast("long")
        for n in targets:
            place, start = F.when(node == n, places[n]).otherwise(place), F.when(node == n, low[n]).otherwise(start)
        bins = groups.select(node.alias("node"), F.floor((place - start) / step).alias("bin"), "weight", (place - start).alias("at"))
        found = bins.where(f"at >= 0 AND at < {width}").groupBy("node", "bin").agg(F.sum("weight").alias("w")).collect()
        for n in targets:
            passed = 0.0
            mine = sorted((r["bin"], float(r["w"])) for r in found if r["node"] == n)
            for at, weight in mine:
                if passed + weight > wanted[n] or at == mine[-1][0]:
                    low[n] += at * step
                    wanted[n] -= passed
                    break
                passed += weight
        width = step
    return {n: at + 1 for n, at in low.items()}


def kd_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", numbers: tuple[str, ...] = (),
    categories: tuple[str, ...] = ("source", "lang"), shards: int = 8,
) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every document.

    A document weighs the UTF-8 bytes of its text (NULL: none) plus one. The tree
    splits a node at the weighted median of its widest dimension (text length, id,
    ``numbers`` and ``categories``) until a leaf holds one shard's share of all bytes.
    Equal texts share a shard and count with the smallest metadata among them; only a
    text with more copies than a shard has room for makes shards uneven. Slots number
    the documents of a shard from 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[F.col(c).cast("double").alias(f"n_{c}") for c in numbers],
        *[(F.crc32(F.col(c).cast("string")) / 2**32).alias(f"c_{c}") for c in categories],
    )
    extra = [f"n_{c}" for c in numbers] + [f"c_{c}" for c in categories]
    same = ["text_hash", "text_crc32", "size"]
    raw = stored(rows.groupBy(*same).agg(
        F.sum("size").alias("weight"), F.min("id").cast("double").alias("n_id"), *[F.min(c).alias(c) for c in extra]
    ).withColumn("n_size", F.log("size")), "text-groups")
    names = ["n_id", "n_size", *extra]
    span = raw.agg(*[f(c).alias(f"{k}{c}") for c in names for k, f in (("a", F.min), ("b", F.max))]).first().asDict()
    unit = {}
    for c in names:
        low, high = span[f"a{c}"], span[f"b{c}"]
        unit[c] = F.coalesce((F.col(c) - low) / (high - low), F.lit(0.0)) if low is not None and high > low else F.lit(0.0)
    groups = stored(raw.select(*same, "weight", *[
        (F.floor(unit[c] * (2**_BITS - 1)) * 2**32 + F.pmod("text_hash", F.lit(2**32))).cast("long").alias(c) for c in names
    ]), "placed-groups")

    # A node is named by its first shard; it holds ``spans[node]`` shards.
    node, spans = F.lit(0), {0: shards}
    while any(n > 1 for n in spans.values()):
        held = groups.groupBy(node.alias("node")).agg(
            F.sum("weight").alias("weight"), *[(F.max(c) - F.min(c)).alias(c) for c in names]
        ).collect()  # one row per node
        split = {r["node"]: r for r in held if spans[r["node"]] > 1}
        places = {n: F.col(max(names, key=lambda c: r[c])) for n, r in split.items()}
        cuts = _weighted_cut(groups, node, places, {n: float(r["weight"]) * (spans[n] // 2) / spans[n] for n, r in split.items()})
        below = node
        for n, cut in cuts.items():
            below = F.when((node == n) & (places[n] >= cut), n + spans[n] // 2).otherwise(below)
        spans = {k: v for n, s in spans.items() for k, v in ({n: s // 2, n + s // 2: s - s // 2} if s > 1 else {n: s}).items()}
        groups, node = stored(groups.withColumn("node", below).select(*same, "weight", *names, "node"), "kd-level"), F.col("node")
    placed = groups.select(*same, node.cast("int").alias("shard"))
    found = rows.select("id", *same).join(placed, same)
    return numbered(found, "shard", F.struct("id", "text_hash"), "slot").select("id", "size", "text_crc32", "shard", "slot")

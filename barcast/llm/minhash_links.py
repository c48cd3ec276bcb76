"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import stored
from barcast.llm.components import components
from barcast.llm.shingles import circulant_signature, mixed, shingle_set
from barcast.session import ship_package


def _signer(words: int, coordinates: int, bands: int, rows: int):
    picked = np.random.default_rng(5).permuted(np.tile(np.arange(coordinates), (bands, 1)), axis=1)[:, :rows]
    odd = np.random.default_rng(6).integers(1, 2**62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    signature = circulant_signature(shingles, coordinates)
                    keys.append(mixed((signature[picked] * odd).sum(axis=1, dtype=np.uint64)).view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            offsets = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([*keys, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                names=["id", "size", "digest", "keys"],
            )

    return sign


def _links(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _star_checker(words: int, percent: int):
    """Keeps the pairs whose shingle sets overlap enough."""

    def check(batches):
        last, hub = None, None
        for batch in batches:
            a, b = [], []
            for x, y, hub_text, text in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b"))):
                if (x := x.as_py()) != last:
                    last, hub = x, shingle_set(hub_text.as_py(), words)
                other = shingle_set(text.as_py(), words)
                common = len(np.intersect1d(hub, other, assume_unique=True))
                if 100 * common >= percent * (len(hub) + len(other) - common):
                    a.append(x)
                    b.append(y.as_py())
            yield _links(a, b)

    return check


def _tile_linker(words: int, percent: int):
    """Links between different components among the texts of one tile.

    Every text outside the tile's largest component is compared with all others by
    counting shared shingles through an inverted index; one link joins two components.
    """

    def link(tile: pa.Table) -> pa.Table:
        nodes, at = np.unique(tile.column("node").to_numpy(), return_index=True)
        group = tile.column("component").to_numpy()[at].copy()
        names, members = np.unique(group, return_counts=True)
        a, b = [], []
        if len(names) > 1:
            texts = tile.column("text")
            sets = [shingle_set(texts[int(i)].as_py(), words) for i in at]
            sizes = np.array([len(s) for s in sets])
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
            ends = np.cumsum(np.bincount(codes))
            first = np.cumsum(sizes) - sizes
            for y in np.flatnonzero(group != names[members.argmax()]):
                mine = codes[first[y] : first[y] + sizes[y]]
                lists = [owners[(ends[c - 1] if c else 0) : ends[c]] for c in mine]
                common = np.bincount(np.concatenate(lists), minlength=len(sets))
                near = 100 * common >= percent * (sizes + sizes[y] - common)
                for x in np.flatnonzero(near):
                    if group[x] != group[y]:
                        a.append(int(nodes[x]))
                        b.append(int(nodes[y]))
                        group[group == group[x]] = group[y]
        return pa.Table.from_batches([_links(a, b)])

    return link


def _links_between(stars: DataFrame, found: DataFrame, texts: DataFrame, words: int, percent: int, tile: int = 400) -> DataFrame:
    """Links that the stars miss: between members of one star in different components.

    A star of more than ``tile`` members is dealt into tiles, and each pair of its
    tiles is compared apart, so no task holds more than about twice as many texts.
    """
    members = stars.join(found, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("component"))
    still_apart = (
        members.groupBy("hub")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
        .where("x <> y AND n > 2").select(F.col("hub").alias("_hub"), F.ceil(F.col("n") / tile).cast("int").alias("tiles"))
    )
    dealt = (
        members.join(still_apart, F.col("hub") == F.col("_hub"))
        .withColumn("i", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("j", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("hub", "node", "component", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    )
    return stored(
        dealt.join(texts, F.col("node") == F.col("id")).select("hub", "i", "j", "node", "component", "text")
        .groupBy("hub", "i", "j").applyInArrow(_tile_linker(words, percent), "a long, b long"), "more-links",
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    coordinates: int = 256, bands: int = 80, rows: int = 10,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at
    least ``percent`` hundredths; components follow links and are named by their
    smallest id. NULL and empty texts link with nothing. Ids should be unique: of
    different texts under one id, links are checked on one. Rows with a NULL id stay
    alone, with a NULL component.

    Documents with equal sets are folded into one before banding. A bucket of
    documents that agree in a band is checked as a star around its smallest id; only
    stars whose members then still belong to different components are compared
    whole, in tiles, so a large group of copies never turns into all of its pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(
        texts.mapInArrow(_signer(words, coordinates, bands, rows), "id long, size long, digest binary, keys array<long>"),
        "signatures",
    )
    classes = (
        signed.where("size > 0 AND id IS NOT NULL")
        .groupBy("digest").agg(F.min("id").alias("node"), F.first("keys").alias("keys"))
    )
    entries = classes.select("node", F.explode("keys").alias("key"))
    shared = (
        entries.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("key").alias("_key"), "hub")
    )
    # Everything that shares a bucket with a hub, the hub itself included.
    stars = stored(
        entries.join(shared.hint("shuffle_hash"), F.col("key") == F.col("_key")).select("hub", "node").distinct(), "stars"
    )
    # Classes are represented by their smallest id, so one text per id suffices.
    involved = stars.select(F.col("node").alias("id")).distinct()
    wanted = stored(texts.where("id IS NOT NULL").join(involved.hint("merge"), "id").dropDuplicates(["id"]), "candidate-texts")

    a, b = (wanted.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    links = stored(
        stars.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
        .join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
        .mapInArrow(_star_checker(words, percent), "a long, b long"), "star-links",
    )
    more = _links_between(stars, components(links), wanted, words, percent)
    found = components(links.union(more))
    return (
        signed.join(classes.select("digest", "node"), "digest", "left").join(found, "node", "left")
        .select("id", F.col("size").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"))
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-copies: of each group the document of smallest id stays.

    Repeated rows of that document go too. Rows with a NULL id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, words, percent)
    kept = groups.where("id = component_id").select(F.col("id").alias(id_col)).distinct()
    single = docs.join(kept.hint("merge"), id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col])
    return single.unionByName(docs.where(F.col(id_col).isNull()))

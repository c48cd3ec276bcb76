"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text; a chunk ends after a white-space byte
where some bits of the hash are zero, or after any character where more are, if no white
space came for a while, as in Japanese. Boundaries depend on the last bytes only, so text
inserted into one copy of a passage shifts no chunk further on. Runs of chunks
that are long enough for a passage are compared by digest, so stock phrases that
earlier documents hold one by one do not add up to a repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StringType

from barcast.llm.common import stored
from barcast.session import ship_package

_GEAR = np.random.default_rng(11).integers(0, 2**16, 256, dtype=np.uint16)
_NO_BLANK = 64  # bytes after which a text counts as written without blanks
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def chunk_starts(data: bytes, smallest: int = 16, largest: int = 1024) -> list[int]:
    """Start offsets of the chunks of UTF-8 ``data``; none for an empty text."""
    raw = np.frombuffer(data, np.uint8)
    h = _GEAR[raw]
    for width in (1, 2, 4, 8):  # hashes of the last 2, 4, 8 and 16 bytes
        h[width:] += h[:-width] << np.uint16(width)
    blank, at = _BLANK[raw], np.arange(len(raw))
    dense = at - np.maximum.accumulate(np.where(blank, at, -1)) > _NO_BLANK if len(raw) > _NO_BLANK else np.zeros(len(raw), bool)
    whole = np.append(raw[1:] & 0xC0 != 0x80, True)[: len(raw)]  # the next byte begins a character
    ends = np.flatnonzero((h >> np.uint16(14) == 0) & blank | (h >> np.uint16(11) == 0) & dense & whole) + 1
    starts, last = [0] if data else [], 0
    for end in [*ends.tolist(), len(data)]:
        while end - last > largest:
            last += largest
            while data[last] & 0xC0 == 0x80:  # never inside a character
                last -= 1
            starts.append(last)
        if end - last >= smallest and end < len(data):
            starts.append(end)
            last = end
    return starts


def shortest_runs(data: bytes, min_bytes: int) -> list[tuple[int, int]]:
    """(start, end) of the shortest run of whole chunks with ``min_bytes`` or more from
    each chunk on, and up to each chunk. They cover any longer run of chunks to both ends."""
    starts = np.array(chunk_starts(data), np.int64)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    last = np.searchsorted(ends, starts + min_bytes)
    first = np.searchsorted(starts, ends - min_bytes, side="right") - 1
    onward = zip(starts[last < len(ends)].tolist(), ends[last[last < len(ends)]].tolist())
    return sorted({*onward, *zip(starts[first[first >= 0]].tolist(), ends[first >= 0].tolist())})


def _runs(min_bytes: int):
    def cut(batches):
        for batch in batches:
            ids, versions, starts, lengths, digests = [], [], [], [], []
            for doc_id, version, text in zip(batch.column("id").to_pylist(), batch.column("version").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                runs = shortest_runs(data, min_bytes)
                ids += [doc_id] * len(runs)
                versions += [version] * len(runs)
                starts += [s for s, _ in runs]
                lengths += [e - s for s, e in runs]
                digests += [hashlib.blake2b(data[s:e], digest_size=16).digest() for s, e in runs]
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(versions, pa.int32()), pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                names=["id", "version", "start", "length", "high", "low"],
            )

    return cut


def _version(text_col: str):
    """Tells different texts under one id apart."""
    return F.hash(F.col(f"`{text_col}`").cast("string"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 120) -> DataFrame:
    """Passages of at least ``min_bytes`` that a document shares with one of smaller id.

    Returns ``(id, start, length, first_id)`` in UTF-8 bytes. Every byte of a passage
    lies in ``min_bytes`` or more that one earlier document holds in one piece; where
    such pieces meet or overlap they are one passage, and ``first_id`` is the smallest
    id that holds its first piece. Up to a chunk at either end of what is shared may be
    left out. Repeats inside one document, NULL and empty texts and rows with a NULL id give
    no passage. Rows that share an id never repeat each other; their passages come apart.
    """
    return _passages(docs, id_col, text_col, min_bytes).drop("version")


def _passages(docs: DataFrame, id_col: str, text_col: str, min_bytes: int) -> DataFrame:
    ship_package(docs.sparkSession)
    runs = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), _version(text_col).alias("version"))
        .mapInArrow(_runs(min_bytes), "id long, version int, start int, length int, high long, low long")
    )
    shared = stored(
        runs.groupBy("high", "low").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id <> last_id").select("high", "low", "first_id"), "shared-runs",
    )
    repeats = runs.join(shared.hint("merge"), ["high", "low"]).where("id > first_id").select("id", "version", "start", "length", "first_id")
    by_place = W.partitionBy("id", "version").orderBy("start")
    end = F.col("start") + F.col("length")
    before = F.max(end).over(by_place.rowsBetween(W.unboundedPreceding, -1))
    return (
        repeats.withColumn("opens", (F.coalesce(before, F.lit(-1)) < F.col("start")).cast("int"))
        .withColumn("passage", F.sum("opens").over(by_place))
        .groupBy("id", "version", "passage").agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length"),
                                      F.min(F.struct("start", "first_id"))["first_id"].alias("first_id"))
        .select("id", "version", "start", "length", "first_id")
    )


@F.udf(StringType(), useArrow=True)
def _without(text, cuts):
    if text is None or not cuts:
        return text
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, length in sorted((c["start"], c["length"]) for c in cuts):
        kept.append(data[at:start])
        at = start + length
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 120) -> DataFrame:
    """``docs`` with repeated passages cut from all but the document of smallest id.

    Every row and column stays; only ``text_col`` changes, possibly to an empty text.
    """
    cuts = (
        _passages(docs, id_col, text_col, min_bytes)
        .groupBy(F.col("id").alias("_cut_id"), F.col("version").alias("_cut_version")).agg(F.collect_list(F.struct("start", "length")).alias("_cuts"))
    )
    version = F.hash(F.col(f"doc.`{text_col}`").cast("string"))
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        cuts, (F.col(f"doc.`{id_col}`") == F.col("_cut_id")) & (version == F.col("_cut_version")), "left"
    )
    return joined.select(*[
        (_without(F.col(f"doc.`{c}`"), "_cuts") if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns
    ])

"""Long strings that occur twice, found with a family of suffix arrays.

Every window of ``size`` bytes has a rarest gram, the one whose hash is least.
Windows of equal text have the same one, so Spark sends each stretch of windows to
the task of its gram and equal windows meet there. A task takes a gram's stretches batch by
batch: a new batch gets an array of its suffixes, which is merge-scanned against the
arrays of earlier batches, and arrays of equal size are merged, so that only a few
exist. Only matches of ``size`` bytes count: suffixes are ordered by a digest of so
many bytes, where equal ones are neighbours as in the alphabetic order.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from barcast.llm.common import stored, task_count
from barcast.session import ship_package

GRAM = 16
_CODES = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, out=steps)
    return _powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which the digest of any stretch of ``raw`` follows."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * _grown(len(raw) + 1)[0][: len(raw)], out=sums[1:])
    return sums


def _digests(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _mixed((sums[ends] - sums[starts]) * _grown(len(sums))[1][starts])


def _window_digests(sums: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(sums) - size)
    return _mixed((sums[size:] - sums[:n]) * _grown(len(sums))[1][:n])


def stretches(data: bytes, size: int, section: int = 1 << 18):
    """``(start, end, gram, digest)`` arrays: stretches of bytes whose windows share their rarest gram.

    Every window of ``size`` bytes lies in exactly one of them. Long texts are taken in sections.
    """
    for low in range(0, len(data) - size + 1, section):
        sums = _sums(np.frombuffer(data, np.uint8, min(section + size - 1, len(data) - low), low))
        least, width, wanted = _window_digests(sums, GRAM), 1, size - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        ends = np.append(starts[1:], len(least)) + size - 1
        yield low + starts, low + ends, least[starts].view(np.int64), _digests(sums, starts, ends).view(np.int64)


def _places(size: int):
    def place(batches):
        for batch in batches:
            columns = [[np.empty(0, np.int64)] for _ in range(5)]
            texts = zip(batch.column("key").to_pylist(), batch.column("version").to_pylist(), batch.column("text"))
            for key, version, text in texts:
                for starts, _, grams, digests in stretches(text.as_py() or b"", size):
                    row = (np.full(len(starts), key), np.full(len(starts), version), starts, grams, digests)
                    for column, values in zip(columns, row):
                        column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in columns], names=["key", "version", "start", "gram", "digest"]
            )

    return place


_ZSTD = pa.Codec("zstd", 3)
_PACK_ROWS = 5_000


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before in any of the columns."""
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _packed(texts: list[bytes], rows: np.ndarray) -> tuple[int, int, bytes]:
    """The number of rows, the size of their values and texts, and these as one compressed value."""
    text, start, end, gram, digest, n = rows
    plain = np.array([gram, digest, n, end - start]).tobytes()
    plain += b"".join(texts[i][a:b] for i, a, b in zip(text.tolist(), start.tolist(), end.tolist()))
    return len(n), len(plain), _ZSTD.compress(plain, asbytes=True)


def _stretches(size: int, groups: int):
    """The distinct stretches of each batch and how often it holds them, packed by the group of their gram.

    Neighbouring stretches overlap by almost ``size`` bytes; packed together they take much less room on the way.
    """

    def cut(batches):
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column("text")]
            found = [
                np.array([np.full(len(part[0]), i), *part]) for i, text in enumerate(texts) for part in stretches(text, size)
            ]
            if not found:
                continue
            rows = np.concatenate(found, axis=1)
            del found
            rows = rows[:, np.lexsort((rows[4], rows[3], rows[3] % groups))]
            firsts = _starts(rows[3], rows[4])
            rows = np.vstack([rows[:, firsts], np.diff(np.append(firsts, rows.shape[1]))])
            opens = _starts(rows[3] % groups, np.arange(rows.shape[1]) // _PACK_ROWS)
            for low, high in zip(opens, np.append(opens[1:], rows.shape[1])):
                pack = (rows[3, low] % groups, *_packed(texts, rows[:, low:high]))
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip(pack, types)], names=["group", "n", "size", "packed"]
                )

    return cut


class SuffixLevels:
    """Suffix arrays over texts that come in batches; knows which windows of ``size`` bytes came twice."""

    def __init__(self, size: int):
        self.size = size
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # (sorted digests, windows), largest first
        self.again: list[np.ndarray] = []  # per batch: whether each window came twice
        self.total = 0

    def _mark(self, windows: np.ndarray) -> None:
        firsts = np.cumsum([0, *map(len, self.again)])
        batch = np.searchsorted(firsts, windows, side="right") - 1
        for i in np.unique(batch):
            self.again[i][windows[batch == i] - firsts[i]] = True

    def add(self, texts: list[bytes], copied: np.ndarray) -> None:
        """Take a batch of texts; ``copied`` tells which of them are known to come twice as a whole."""
        lengths = np.array([len(t) for t in texts], np.int64)
        sums = _sums(np.frombuffer(b"".join(texts), np.uint8))
        starts = np.cumsum(lengths) - lengths
        counts = lengths - self.size + 1
        inside = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        heads = _digests(sums, inside, inside + self.size)
        self.again.append(np.repeat(copied, counts))
        order = np.argsort(heads, kind="stable")
        heads, windows = heads[order], order + self.total
        same = heads[1:] == heads[:-1]
        self._mark(np.concatenate([windows[1:][same], windows[:-1][same]]))
        for level, places in self.levels:
            at = np.minimum(np.searchsorted(level, heads), len(level) - 1)
            hit = level[at] == heads
            self._mark(np.concatenate([windows[hit], places[at[hit]]]))
        self.total += len(heads)
        while self.levels and len(self.levels[-1][0]) <= len(heads):
            level, places = self.levels.pop()
            heads, windows = np.concatenate([level, heads]), np.concatenate([places, windows])
            order = np.argsort(heads, kind="stable")
            heads, windows = heads[order], windows[order]
        self.levels.append((heads, windows))

    def repeated(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, start, end)`` of the bytes that windows seen twice cover, given each text's number of windows."""
        hits = np.flatnonzero(np.concatenate(self.again))
        text = np.searchsorted(np.cumsum(counts), hits, side="right")
        opens = np.append(True, (text[1:] != text[:-1]) | (hits[1:] - hits[:-1] > self.size))[: len(hits)]
        closes = np.append(opens[1:], True)[: len(hits)]
        first = hits - (np.cumsum(counts) - counts)[text]
        return text[opens], first[opens], first[closes] + self.size


def _groups(batches):
    """The packs of each group as a list; input is sorted by group."""
    packs = (row for batch in batches for row in zip(*[batch.column(c) for c in ("group", "n", "size", "packed")]))
    for _, rows in groupby(packs, key=lambda row: row[0].as_py()):
        yield [(n.as_py(), _ZSTD.decompress(packed.as_buffer(), size.as_py())) for _, n, size, packed in rows]


def _repeats(size: int):
    """Ranges that occur twice within each stretch."""

    def scan(batches):
        for packs in _groups(batches):
            numbers = [np.frombuffer(plain, np.int64, 4 * n).reshape(4, n) for n, plain in packs]
            pack = np.repeat(np.arange(len(packs)), [n for n, _ in packs])
            start = np.concatenate([32 * n + np.cumsum(part[3]) - part[3] for (n, _), part in zip(packs, numbers)])
            gram, digest, n, length = np.concatenate(numbers, axis=1)
            order = np.lexsort((digest, gram))
            # A stretch that several batches hold comes once, with the sum of its counts.
            firsts = _starts(gram[order], digest[order])
            n, rows = np.add.reduceat(n[order], firsts), order[firsts]
            pack, start, gram, digest, length = (c[rows] for c in (pack, start, gram, digest, length))
            plains, found = [memoryview(plain) for _, plain in packs], []
            # One index takes neighbouring grams until it holds enough rows, or one frequent gram however long it is.
            opens = _starts(gram)
            opens = opens[_starts(opens // _PACK_ROWS)]
            for low, high in zip(opens.tolist(), [*opens[1:].tolist(), len(gram)]):
                index = SuffixLevels(size)
                for at in range(low, high, _PACK_ROWS):
                    part = slice(at, min(at + _PACK_ROWS, high))
                    places = zip(pack[part].tolist(), start[part].tolist(), length[part].tolist())
                    index.add([plains[p][a : a + k] for p, a, k in places], n[part] > 1)
                text, first, end = index.repeated(length[low:high] - size + 1)
                found.append((gram[low + text], digest[low + text], first, end))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*found)], names=["gram", "digest", "low", "high"]
            )

    return scan


def repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """``(key, version, low, high)``: bytes of ``docs(key, version, text)`` that a string of ``size`` bytes
    covers which also starts elsewhere. Ranges of one text may overlap."""
    tasks = task_count(docs)
    found = (
        docs.select("text").mapInArrow(_stretches(size, 4 * tasks), "group int, n long, size long, packed binary")
        .repartitionById(tasks, "group").sortWithinPartitions("group")
        .mapInArrow(_repeats(size), "gram long, digest long, low long, high long")
    )
    places = docs.mapInArrow(_places(size), "key long, version long, start long, gram long, digest long")
    return places.join(found.hint("merge"), ["gram", "digest"]).select(
        "key", "version", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))


@F.udf(_SPANS, useArrow=True)
def _joined(ranges):
    """Sorted ranges, joined where they meet or overlap."""
    spans = []
    for low, high in ranges:
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(high, spans[-1][1])
        else:
            spans.append([low, high])
    return [(low, high - low) for low, high in spans]


@F.udf(BinaryType(), useArrow=True)
def _without(text, spans):
    kept, at = [], 0
    for span in spans or ():
        kept.append(text[at : span["start"]])
        at = span["start"] + span["length"]
    return b"".join([*kept, text[at:]]) if text is not None else None


def without_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200
) -> DataFrame:
    """``(id, text, spans, kept)`` per row: UTF-8 bytes, the ranges cut from them and what is left.

    Each byte goes that lies in a string of ``size`` bytes which also starts at another place,
    in the same text or another one, even if both overlap; all copies go, the first as well.
    Cuts may fall inside a character, so ``kept`` is binary. NULL and empty texts are empty,
    texts below ``size`` bytes stay whole. Repeated rows are copies of each other, rows with one
    id and different texts are told apart, and other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.cast("binary").alias("text"))
    rows = rows.withColumns({"key": F.coalesce("id", F.lit(0)), "version": F.xxhash64("text")})
    cuts = (
        repeated_bytes(rows.select("key", "version", "text"), size)
        .groupBy("key", "version").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges"))
    )
    cuts = stored(cuts.select("key", "version", _joined("ranges").alias("spans")), "repeated-strings")
    return rows.join(cuts.hint("merge"), ["key", "version"], "left").select(
        "id", "text", F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_without(F.when(F.size("spans") > 0, F.col("text")), "spans"), "text").alias("kept"),
    )

"""Token sequences packed to a fixed length with hardly any gap.

Documents become token pieces; only the number of pieces of each length reaches the
driver. There gaps are filled by exact complements (one length, or a pair or triple of
lengths that sums to the gap, as often as pieces last), and by the best fit where none
exists. The plan is a table of length ranks, joined back to the pieces.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import numbered, stored
from barcast.session import ship_package

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OPEN_SPACE = re.compile(r"\s (?:\s|$)")
_encoders: dict[str, "WordEncoder"] = {}


def _token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, those from U+0100 on for the other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts by a byte-level BPE tokenizer file, with a bounded cache of words.

    The file's ids must be in the order of its merges, as they are where it was trained.
    Such a tokenizer never joins what stands before a single space to what follows it,
    so words can be encoded apart. Texts with runs of white space are encoded whole.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        of = _token_bytes()
        ranks = {bytes(of[c] for c in t): i for t, i in self.whole.get_vocab().items() if t not in self.special}
        self.ids = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.most_words = most_words
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if any(t in text for t in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        if _OPEN_SPACE.search(text):
            return array("I", self.ids(text)).tobytes()
        if len(self.words) > self.most_words:
            self.words.clear()
        for word in rest:
            if word not in self.words:
                self.words[word] = array("I", self.ids(" " + word)).tobytes()
        return b"".join([array("I", self.ids(first)).tobytes(), *map(self.words.__getitem__, rest)])


def _pieces(path: str, end_id: int, size: int):
    def cut(batches):
        if path not in _encoders:
            _encoders[path] = WordEncoder(path)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows, held = [], []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = _encoders[path].encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held.append(ids)
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            ids = pa.ListArray.from_arrays(
                pa.array([0, *accumulate(columns[3])], pa.int32()), pa.array(np.frombuffer(b"".join(held), np.int32))
            )
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(columns, types)], ids], names=["id", "piece", "start", "length", "ids_crc32", "ids"]
            )

    return cut


def _complement(gap: int, left: np.ndarray, used: Counter) -> list[int] | None:
    """One, two or three available lengths that fill ``gap`` exactly, largest first."""

    def lasts(lengths: list[int]) -> bool:
        need = used + Counter(lengths)
        return all(left[n] >= need[n] for n in lengths)

    if lasts([gap]):
        return [gap]
    there = left[: gap + 1] > 0
    for b in np.flatnonzero(there & there[::-1])[::-1]:
        if 2 * b >= gap and lasts([b, gap - b]):
            return [int(b), int(gap - b)]
    pairs = np.convolve(there, there, "full")[: gap + 1] > 0.5
    for b in np.flatnonzero(there & pairs[::-1])[::-1]:
        rest = there[: gap - b + 1]
        for c in np.flatnonzero(rest & rest[::-1])[::-1]:
            if c <= b and 2 * c >= gap - b and lasts([b, c, gap - b - c]):
                return [int(b), int(c), int(gap - b - c)]
    return None


def plan_packing(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Sequences as (lengths in order, how many such sequences), covering ``counts``."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(size, 0, -1):
        while left[longest]:
            filled, gap = [longest], size - longest
            while gap:
                used = Counter(filled)
                if exact := _complement(gap, left, used):
                    filled += exact
                    break
                fits = [n for n in np.flatnonzero(left[: gap + 1])[::-1] if left[n] > used[n]]
                if not fits:
                    break
                filled.append(int(fits[0]))
                gap -= int(fits[0])
            need = Counter(filled)
            times = min(int(left[n]) // k for n, k in need.items())
            for n, k in need.items():
                left[n] -= k * times
            plan.append((filled, times))
    return plan


def packed(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, end_id: int = 2,
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, ids, sequence_id, offset)`` per piece of a document.

    A document is the ids of its text by the ``tokenizer`` file, then ``end_id``; NULL
    counts as an empty text. Longer ones than ``size`` are cut so that only the first
    piece can be shorter. Pieces lie in their sequence from offset 0 without gaps, so a
    sequence is the ``ids`` of its pieces in order of ``offset``. ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit numbers; who selects it without ``ids`` moves no ids.
    Texts may have any length.
    Repeated rows and ids are packed like any others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_pieces(tokenizer, end_id, size), "id long, piece int, start long, length long, ids_crc32 long, ids array<int>"), "pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    slots, taken, sequence = [], Counter(), 0
    for lengths, times in plan_packing(counts, size):
        for length, offset in zip(lengths, accumulate([0, *lengths])):
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
        sequence += times
    plan = spark.createDataFrame(slots, "slot_length long, first long, next long, shift long, offset long")
    ranked = numbered(pieces, "length", F.struct("id", "piece", "start", "ids_crc32"), "rank")
    return ranked.join(
        F.broadcast(plan), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("next"))
    ).select("id", "piece", "start", "length", "ids_crc32", "ids", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")

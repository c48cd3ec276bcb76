"""Stretches of text that repeat themselves at once, found while the text grows.

For each power of two, a catcher waits on every completed block of that many words
until as many words again have been appended. If the block returns among them, the
words form a square; comparing words before and after it turns the square into the
longest run of that period.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import ship_package

WIDTH = 4  # bytes of a word's code


class RunCatcher:
    """The runs of a word sequence to which words are appended.

    A run is a longest stretch with one smallest period that holds the period at least
    ``repeats`` times (four or more) and has ``shortest`` words or more.
    """

    def __init__(self, repeats: int = 4, shortest: int = 6):
        if repeats < 4:
            raise ValueError("blocks are sure to catch a period only when it comes four times or more")
        self.repeats, self.shortest = repeats, shortest
        self.codes: dict[bytes, bytes] = {}
        self.text = bytearray()
        self.waiting: dict[int, int] = {}  # block length -> first word of the earliest block not yet judged
        self.ends: dict[tuple[int, int], int] = {}  # (start, period) -> end, in words

    def append(self, words: list[bytes]) -> None:
        codes = self.codes
        for word in dict.fromkeys(words):
            if word not in codes:
                # Only the first byte is 128 or more, so no code is found across two others.
                n = len(codes)
                codes[word] = bytes((128 | n >> 21, n >> 14 & 127, n >> 7 & 127, n & 127))
        self.text += b"".join(map(codes.__getitem__, words))
        self._catch(self.waiting, complete=False)

    def _catch(self, waiting: dict[int, int], complete: bool) -> None:
        """Judge the blocks whose time has come, or all of them once the text is complete."""
        text, n, block = self.text, len(self.text) // WIDTH, 2
        while self.repeats * (block // 2 + (block > 2)) <= n:
            at, half = waiting.get(block, 0), block // 2
            last = n - block - 1 if complete else n - 2 * block
            width, step, find = block * WIDTH, half * WIDTH, text.find
            here, stop = at * WIDTH, last * WIDTH
            while here <= stop:
                back = find(text[here : here + width], here + WIDTH, here + 2 * width)
                if back >= 0 and (back - here > step or block == 2):
                    end = self._square(here // WIDTH, (back - here) // WIDTH, block)
                    skip = end * WIDTH - width - (back - here)  # later blocks of this run start up to here
                    here += max(0, skip - here) // step * step
                here += step
            waiting[block] = here // WIDTH
            block *= 2

    def _square(self, at: int, period: int, block: int) -> int:
        """Note the run around a block that returns after ``period`` words; returns its end."""
        start = at - self._alike(at, period, -1)
        end = at + block + period + self._alike(at + block, period, 1)
        self.ends[start, period] = end
        return end

    def _alike(self, at: int, period: int, way: int) -> int:
        """How many words before or from ``at`` on equal the ones a period later."""
        text, gap, here, step, growing = self.text, period * WIDTH, at * WIDTH, WIDTH, True
        while step:
            low = here if way > 0 else here - step
            if low >= 0 and low + gap + step <= len(text) and text[low : low + step] == text[low + gap : low + gap + step]:
                here += way * step
                step = step * 2 if growing else step // 2 // WIDTH * WIDTH
            else:
                growing, step = False, step // 2 // WIDTH * WIDTH
        return abs(here // WIDTH - at)

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of all runs of the words so far, in order."""
        self._catch(dict(self.waiting), complete=True)
        found = []
        for (start, period), end in self.ends.items():
            self.ends[start, period] = end = end + self._alike(end - period, period, 1)
            if end - start >= max(self.shortest, self.repeats * period):
                found.append((start, end - start, period))
        return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period, joined by spaces."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at : max(at, start)]
            at = end
    return b" ".join(kept + words[at:])


def _found(repeats: int, shortest: int):
    def find(batches):
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()  # splits at the six ASCII blanks only
                catcher = RunCatcher(repeats, shortest)
                catcher.append(words)
                found = catcher.runs()
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(collapsed(words, found))
            of = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(runs, of), pa.array(texts, pa.binary())],
                names=["id", "n_words", "runs", "collapsed"],
            )

    return find


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4, shortest: int = 6
) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` per row: its runs in order of start and period, and
    its text without the repeats, words joined by one space.

    Words are split at ASCII blanks. NULL, empty and blank texts have no runs and an empty
    ``collapsed``. Texts may have any length; rows are judged apart, so repeated rows and ids
    give equal rows, and other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    return (
        docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
        .mapInArrow(
            _found(repeats, shortest),
            "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary",
        )
        .withColumn("collapsed", F.col("collapsed").cast("string"))
    )

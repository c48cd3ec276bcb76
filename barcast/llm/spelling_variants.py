"""Misspelled words grouped with the frequent words that they are closest to.

The words of a corpus are put into Bloom filters, one for each word length, whose
joint size never exceeds a fixed number of blocks, so they can be broadcast. Each word
then tries all its edits on the filters; the few that pass are joined with the words
themselves, which removes the filters' mistakes. With more words than the filters are
made for, more edits pass and reach the join, but none is lost.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.common import stored
from barcast.session import ship_package

WORD = re.compile("[a-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
MOST_BLOCKS = 1 << 21  # of 8 bytes, all filters together
BLOCKS_PER_WORD = 0.5
LONGEST = 40  # longer words share the last filter
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 2**64))


def _counted(batches):
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column("text"):
            lower = (text.as_py() or b"").lower().decode("utf-8", "replace")  # bytes.lower() changes A-Z only
            counts.update(WORD.findall(lower))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters, A-Z in lower case, and how often they occur."""
    ship_package(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("string").cast("binary").alias("text")
    return docs.select(text).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The letters of many words in one array, with hashes of what stands before each of them."""

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words], np.int64)
        self.text = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.starts = np.cumsum(lengths) - lengths
        self.place = np.arange(len(self.text)) - self.starts[self.word]
        powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[self.place]
        sums = np.append(np.uint64(0), np.cumsum(self.text * self.power, dtype=np.uint64))
        self.before = sums[:-1] - sums[self.starts][self.word]
        self.hashes = sums[self.starts + lengths] - sums[self.starts]
        self.lengths = lengths


def _slots(hashes: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word and its four bits there; ``firsts`` are the first blocks by length."""
    h = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    of = np.minimum(lengths, LONGEST)
    block = firsts[of] + (((h >> np.uint64(32)) * (firsts[of + 1] - firsts[of])) >> np.uint64(32))
    bits = np.zeros_like(h)
    for i in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return block, bits


def _blocks(firsts: np.ndarray):
    def put(batches):
        for batch in batches:
            words = Letters(batch.column("word").to_pylist())
            block, bits = _slots(words.hashes, words.lengths, firsts)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return put


def bloom_filters(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``(blocks, firsts)``: the filters of all lengths in one array, and where each begins."""
    by_length = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()  # LONGEST rows at most
    sizes = np.zeros(LONGEST + 2)
    for row in by_length:
        sizes[row["length"] + 1] = 64 + row["count"] * BLOCKS_PER_WORD
    firsts = np.cumsum(sizes * min(1.0, MOST_BLOCKS / max(1.0, sizes.sum()))).astype(np.uint64)
    blocks = np.zeros(int(firsts[-1]) + 1, np.uint64)
    filled = words.select("word").mapInArrow(_blocks(firsts), "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = filled.toArrow()  # MOST_BLOCKS rows at most
    blocks[table.column("block").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return blocks, firsts


def passing_edits(words: list[str], blocks: np.ndarray, firsts: np.ndarray, most: int = 1 << 13):
    """``(word, edit, shorter)`` for the edits of each word that the filters let pass: one letter
    replaced or left out. A word with one more letter finds this one by leaving it out."""
    given = Letters(words)
    for low in range(0, len(given.text), most):
        part = slice(low, low + most)
        word, place, letter = given.word[part], given.place[part], given.text[part]
        size, power, before = given.lengths[word], given.power[part], given.before[part]
        changed = given.hashes[word][:, None] + (LETTERS - letter[:, None].astype(np.int64)).astype(np.uint64) * power[:, None]
        block, bits = _slots(changed, np.broadcast_to(size[:, None], changed.shape), firsts)
        hits = (blocks[block] & bits == bits) & (LETTERS != letter[:, None])
        for i, j in zip(*[a.tolist() for a in np.nonzero(hits)]):
            text, at = words[word[i]], place[i]
            yield int(word[i]), f"{text[:at]}{chr(LETTERS[j])}{text[at + 1:]}", False
        # Of equal letters in a row, leaving out the first gives all there is.
        first = (place == 0) | (letter != given.text[np.arange(low, low + len(letter)) - 1])
        after = given.hashes[word] - before - letter * power
        block, bits = _slots(before + after * _BACK, size - 1, firsts)
        for i in np.flatnonzero((blocks[block] & bits == bits) & first & (size > 1)).tolist():
            text, at = words[word[i]], place[i]
            yield int(word[i]), text[:at] + text[at + 1 :], True


def _edits(filters):
    def find(batches):
        blocks, firsts = filters.value
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n")
            of, edits, shorter = zip(*found) if (found := list(passing_edits(words, blocks, firsts))) else ((), (), ())
            at = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(at), counts.take(at), pa.array(edits, pa.string()), pa.array(shorter, pa.bool_())],
                names=["word", "n", "edit", "shorter"],
            )

    return find


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``, following forms to the last. Each pass doubles the
    steps taken; as a form is at least twice as frequent, six passes reach the end of any chain."""
    paths, moved = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots"), True
    while moved:
        ahead = paths.select(F.col("word").alias("at"), F.col("root").alias("next"))
        step = paths.join(ahead, F.col("root") == F.col("at"), "left")
        paths = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = not paths.where("moved").isEmpty()
    return paths.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` with ``min_letters`` and ``min_count`` or more.

    Words one inserted, left out or replaced letter apart are near. The form of a word is its
    most frequent near word (of equals the first by code points), if that occurs at least
    ``times`` as often (two or more), else NULL; the root follows forms to the last.
    Only ``text_col`` is read. NULL, empty and wordless texts add nothing, and without words
    the result is empty; repeated rows count each time; words may have any length.
    """
    spark: SparkSession = docs.sparkSession
    words = stored(word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    filters = spark.sparkContext.broadcast(bloom_filters(words))
    edits = words.mapInArrow(_edits(filters), "word string, n long, edit string, shorter boolean")
    known = words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = edits.join(known, "edit").select(F.explode(F.when(
        F.col("shorter"), F.array(F.struct("word", "edit", "edit_n"), F.struct(F.col("edit").alias("word"), F.col("word").alias("edit"), F.col("n").alias("edit_n")))
    ).otherwise(F.array(F.struct("word", "edit", "edit_n")))).alias("pair")).select("pair.*")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("edit_n")).alias("less"), "edit")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    near = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.edit")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ), "near-words")
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""SentencePiece ids of texts by a lattice of pieces, and texts from ids.

Texts are cut into words wherever no piece of the model reaches across, and a task encodes
the words it meets often (with the blanks before them) once: all substrings of a word are
looked up in the piece table, the matches form its lattice, and a fold over them in order
of score joins neighbouring pieces. For the merge-ordered (BPE) models this serves, that
fold gives the ids of the model's own encoder, which a best-path search over summed scores
does not.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import ship_package

BLANK = "▁"
#: Words, and characters in each, whose ids a task keeps at hand; others are encoded anew each time.
KNOWN_WORDS = 200_000
KNOWN_LENGTH = 40
#: Texts that a task works on at a time: Spark hands over thousands, whose ids take several times their space.
TEXTS_AT_ONCE = 500


def piece_table(model_file: str) -> list[tuple[str, int, int]]:
    """(piece, id, rank) of a model's pieces in merge order; single characters come last."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), i, int(-model.get_score(i))) for i in ids]


def word_pattern(pieces: list[str]) -> str:
    """A pattern of stretches of text that no piece reaches across.

    Characters that stand next to each other in some piece are of one kind, as are those
    they are linked to through others. A word is a run of one kind with the blanks before it.
    """
    kind: dict[str, frozenset[str]] = {}
    for piece in pieces:
        inner = piece.lstrip(BLANK)
        if len(inner) > 1 and not set(inner) <= kind.get(inner[0], frozenset()):
            merged = frozenset(inner).union(*(kind.get(c, ()) for c in inner))
            kind.update(dict.fromkeys(merged, merged))
    runs = sorted(f"[{''.join(map(re.escape, sorted(k)))}]+" for k in set(kind.values()))
    return f"{BLANK}*(?:{'|'.join([*runs, f'[^{BLANK}]'])})|{BLANK}+"


def beginnings(table: list[tuple[str, int, int]]) -> dict[str, tuple[int, ...]]:
    """``(rank, id)`` of every piece, and nothing for what only begins longer pieces."""
    begun = dict.fromkeys((piece[:stop] for piece, _, _ in table for stop in range(1, len(piece))), ())
    return begun | {piece: (rank, i) for piece, i, rank in table}


def word_ids(word: str, begun: dict[str, tuple[int, ...]], first_byte: int) -> bytes:
    """Ids of a word's pieces as 32-bit numbers; characters without a piece become their UTF-8 bytes."""
    size, lattice = len(word), []
    for start in range(size - 1):
        for stop in range(start + 2, size + 1):
            found = begun.get(word[start:stop])
            if found:
                lattice.append((found[0], start, stop, found[1]))
            elif found is None:
                break
    lattice.sort()
    ends = [*range(1, size + 1), 0]  # where the piece from each place ends; 0 where none starts
    joined = {}
    for _, start, stop, piece in lattice:
        middle = ends[start]
        if middle and ends[middle] == stop:
            ends[start], ends[middle], joined[start] = stop, 0, piece
    ids, start = array("i"), 0
    while start < size:
        if start in joined:
            ids.append(joined[start])
        else:
            found = begun.get(word[start])
            ids.extend(found[1:] if found else [first_byte + byte for byte in word[start].encode()])
        start = ends[start]
    return ids.tobytes()


def _speller(table: list[tuple[str, int, int]], first_byte: int):
    pattern = word_pattern([piece for piece, _, _ in table])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(pattern)
        fresh = partial(word_ids, begun=beginnings(table), first_byte=first_byte)
        known = lru_cache(KNOWN_WORDS)(fresh)
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            ids = []
            for text in batch.column("text").to_pylist():
                found = words.findall(BLANK + text.replace(" ", BLANK)) if text else ()
                ids.append(b"".join([known(word) if len(word) <= KNOWN_LENGTH else fresh(word) for word in found]))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    return spell


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", first_byte: int = 3) -> DataFrame:
    """``(id, ids)`` for every row; NULL and empty texts have no ids. Ids may repeat or be NULL.

    ``first_byte`` is the id of the piece for byte 0. Texts are encoded where they are read: only the
    piece table, whose size the model sets, travels to the tasks.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_speller(piece_table(model_file), first_byte), "id long, ids array<int>")


def _spellings(model_file: str) -> list[bytes]:
    """UTF-8 bytes of every id of a model, then those of every id at the start of a text, then nothing."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def spelling(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(BLANK, " ").encode()

    inside = [spelling(i) for i in range(model.get_piece_size())]
    return [*inside, *(s.removeprefix(b" ") for s in inside), b""]


def decoded(encodings: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encodings`` with the text of ``ids_col`` in ``text_col``, looked up in the piece table.

    The blank that encoding puts before a text goes. NULL ids give NULL, no ids an empty text; ids
    that the model lacks are left out, and bytes that form no character become U+FFFD.
    """
    spellings = _spellings(model_file)
    known, widths = len(spellings) // 2, np.array([len(s) for s in spellings])

    def texts(ids: pa.Array) -> pa.Array:
        sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        rows = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        rows = np.where((rows >= 0) & (rows < known), rows, 2 * known)
        first = (ends - sizes)[sizes > 0]
        rows[first] = np.minimum(rows[first] + known, 2 * known)
        # The chosen pieces stand one after the other in memory: texts need only new bounds.
        found = pa.array(spellings, pa.binary()).take(pa.array(rows))
        stops = np.append(0, np.cumsum(widths[rows]))[np.append(0, ends)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(stops), found.buffers()[2] or pa.py_buffer(b"")])

    @F.arrow_udf("binary")
    def spell(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([texts(ids.slice(at, TEXTS_AT_ONCE)) for at in range(0, max(1, len(ids)), TEXTS_AT_ONCE)])

    text = F.make_valid_utf8(spell(F.col(ids_col)).cast("string"))
    return encodings.withColumn(text_col, F.when(F.col(ids_col).isNotNull(), text))

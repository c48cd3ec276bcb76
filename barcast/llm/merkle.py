"""Document fingerprints: a Merkle tree over sections, paragraphs and runs of words.

A text splits into sections (after a blank line), paragraphs (after a line end) and
leaves of a few words. Paragraph hashes make up section hashes and those the root, so
equal roots mean equal texts. Where roots differ, the branches that differ lead to the
edited paragraphs. What ends a leaf depends on its last letter alone, so words added to
a paragraph change the leaf they stand in and no other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf ends after white space behind one letter in four, or behind any that is not Latin.
LEAF_END = "(?<=[" + "".join(re.escape(chr(c)) for c in range(0x24, 0x100, 4)) + r"\u0100-\uFFFF]\s)(?=\S)"


def fingerprint(text: Column) -> Column:
    """``root:section/section``, a section being ``hash;paragraph,paragraph`` and a paragraph ``hash.leaves``.

    The root has 64 hex digits, other hashes 16, and each leaf eight. Texts may have any
    length; NULL counts as an empty text.
    """
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)")
    tree = F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=\n)"), lambda p: F.struct(
        F.sha2(p, 256).alias("hash"),
        F.array_join(F.transform(F.split(p, LEAF_END), lambda leaf: F.right(F.lpad(F.hex(F.xxhash64(leaf)), 16, "0"), F.lit(8))), "").alias("leaves"),
    )))
    branches = F.transform(tree, lambda s: F.struct(
        F.sha2(F.array_join(s["hash"], ""), 256).alias("hash"),
        F.array_join(F.transform(s, lambda p: F.concat(F.left(p["hash"], F.lit(16)), F.lit("."), p["leaves"])), ",").alias("text"),
    ))
    return F.transform(F.array(branches), lambda t: F.concat(
        F.sha2(F.array_join(t["hash"], ""), 256), F.lit(":"),
        F.array_join(F.transform(t, lambda s: F.concat(F.left(s["hash"], F.lit(16)), F.lit(";"), s["text"])), "/"),
    ))[0]


def _branches(fingerprint: Column) -> Column:
    return F.substring(fingerprint, F.lit(66), F.length(fingerprint))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two fingerprints have in common: 1 for equal ones, 0 for no shared leaf."""
    leaves = lambda f: F.array_distinct(F.regexp_extract_all(
        F.regexp_replace(_branches(f), "[0-9a-f]{16}[;.]", ""), F.lit("[0-9A-F]{8}"), F.lit(0)))
    shared = F.transform(F.array(F.struct(leaves(a).alias("a"), leaves(b).alias("b"))), lambda s: F.size(
        F.array_intersect(s["a"], s["b"])) / F.greatest(F.size(s["a"]), F.size(s["b"]), F.lit(1)))[0]
    return F.when(F.left(a, F.lit(64)) == F.left(b, F.lit(64)), 1.0).otherwise(shared)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """``array<struct<section,paragraph>>``: places, from 0, of the paragraphs in ``a`` that ``b`` lacks.

    Only sections whose hash ``b`` lacks are looked into; equal fingerprints have none.
    """
    known = F.regexp_extract_all(_branches(b), F.lit("[0-9a-f]{16}[;.]"), F.lit(0))

    def within(section: Column, i: Column) -> Column:
        lacking = F.filter(
            F.transform(F.split(F.substring(section, F.lit(18), F.length(section)), ","), lambda p, j: F.when(
                ~F.array_contains(known, F.left(p, F.lit(17))), F.struct(i.alias("section"), j.alias("paragraph")))),
            lambda at: at.isNotNull(),
        )
        return F.when(F.array_contains(known, F.left(section, F.lit(17))), F.slice(lacking, 1, 0)).otherwise(lacking)

    return F.flatten(F.transform(F.split(_branches(a), "/"), within))

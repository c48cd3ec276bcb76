"""Runs, repeated strings and spelling variants against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from barcast.llm.periodic_runs import RunCatcher, collapsed, periodic_runs
from barcast.llm.spelling_variants import spelling_variants
from barcast.llm.suffix_levels import SuffixLevels, without_repeated_strings

ODD = [None, "", " \n\t ", "a", "a a a a a a a", "x" * 3000, "日本語" * 120, "é " * 700]


def _runs(words):
    """All runs by trying every period, smallest first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _periodic(rng):
    words, n, kinds = [], rng.randint(0, 130), rng.choice([1, 2, 3, 6])
    while len(words) < n:
        block = [rng.randrange(kinds) for _ in range(rng.randint(1, 14))]
        words += block * rng.choice([1, 1, 2, 5, 7])
    return [b"%d" % w for w in words]


def test_runs_match_brute_force_however_the_words_arrive():
    rng = random.Random(5)
    for _ in range(1500):
        words, at = _periodic(rng), 0
        expected, whole, grown = _runs(words), RunCatcher(), RunCatcher()
        whole.append(words)
        while at < len(words):
            step = rng.randint(1, 9)
            grown.append(words[at : at + step])
            at += step
            if rng.random() < 0.2:
                assert grown.runs() == _runs(words[:at])
        assert whole.runs() == expected == grown.runs()
    with pytest.raises(ValueError):
        RunCatcher(repeats=3)


def test_periodic_runs_of_odd_texts(spark):
    rng = random.Random(6)
    texts = [*ODD, "ab " * 200_000, *[b" ".join(_periodic(rng)).decode() for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, id int")
    rows = {r["id"]: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts) and tuple(rows[len(ODD)]["runs"][0]) == (0, 200_000, 1)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1000:
            runs = _runs(words)
            gone = {k for s, n, q in runs for k in range(s + q, s + n)}
            assert [tuple(r) for r in rows[i]["runs"]] == runs and rows[i]["n_words"] == len(words)
            assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapsed([], []) == b"" and periodic_runs(docs.limit(0)).count() == 0


def _kept(texts, size):
    seen, texts = Counter(), [(t or "").encode() for t in texts]
    for t in texts:
        seen.update(t[i : i + size] for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("size", [40, 200])
def test_repeated_strings_match_brute_force(spark, size):
    rng = random.Random(size)
    some = lambda n: "".join(rng.choices("abcde é日", k=n))
    shared = [some(rng.randint(size - 20, 3 * size)) for _ in range(8)]
    texts = [*ODD, shared[0], shared[0]]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(shared)
            cut = rng.choice([0, rng.randint(0, size)])
            parts += [some(rng.randint(0, 90)), passage[cut:], passage[: cut // 2]]
        texts.append("".join(parts))
    # Two rows share each id, and columns clash with names used inside.
    docs = spark.createDataFrame([(i // 2, t, "v", "k") for i, t in enumerate(texts)], "doc_id long, text string, version string, key string")
    rows = without_repeated_strings(docs.repartition(5), size=size).collect()
    assert sorted((r["id"], bytes(r["kept"])) for r in rows) == sorted((i // 2, k) for i, k in enumerate(_kept(texts, size)))
    for r in rows:
        assert len(r["text"]) - len(r["kept"]) == sum(s["length"] for s in r["spans"])
    assert without_repeated_strings(docs.limit(0)).count() == 0


def test_levels_merge_and_keep_every_match():
    rng, size = random.Random(9), 30
    texts = ["".join(rng.choices("ab", k=size + rng.randint(0, 60))).encode() for _ in range(300)]
    texts += [texts[3], b"zz" + texts[7] + b"z"]
    index = SuffixLevels(size)
    for at in range(0, len(texts), 7):
        part = texts[at : at + 7]
        index.add(part, np.zeros(len(part), bool))
    text, start, end = index.repeated(np.array([len(t) - size + 1 for t in texts]))
    found = {i: (s, e) for i, s, e in zip(text.tolist(), start.tolist(), end.tolist())}
    assert found[3] == found[300] == (0, len(texts[3])) and found[301] == (2, 2 + len(texts[7]))
    assert len(index.levels) < 10


def _variants(texts):
    counts = Counter()
    for t in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form, n_near = {}, {}
    for w in words:
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w], n_near[w] = best if best and words[best] >= 2 * words[w] else None, len(others)
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, n_near[w], words.get(form[w])))
    return out


@pytest.mark.parametrize("letters", ["abc", "abxéÿ"])
def test_variants_match_brute_force(spark, letters):
    rng = random.Random(len(letters))
    base = ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(250)] + ["long" * 3000]
    texts = [*ODD, "12 3", "Àbcde÷x ABCDE "]
    texts += [" ,".join(rng.choice(base[: rng.choice([10, 50, 251])]).title() for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts.append(" ".join(["k" * 5] * 3 + ["k" * 6] * 6 + ["k" * 7] * 12))  # a variant of a variant
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    found, expected = {tuple(r) for r in spelling_variants(docs).collect()}, _variants(texts)
    assert found == expected and any(r[1] and r[1] != r[2] for r in expected)
    assert spelling_variants(docs.limit(0)).count() == 0

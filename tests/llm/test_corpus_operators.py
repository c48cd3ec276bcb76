"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barcast.llm import piece_lattice
from barcast.llm.chunk_dedup import chunk_starts, repeated_passages, without_repeats
from barcast.llm.kd_shards import kd_shards
from barcast.llm.merkle import edited_paragraphs, fingerprint, likeness
from barcast.llm.minhash_links import near_duplicates, one_per_group
from barcast.llm.packing import WordEncoder, packed, plan_packing
from barcast.llm.pseudonyms import pseudonymised
from barcast.llm.quality_rules import fit_quality_rules
from barcast.llm.url_rules import judged_urls
from barcast.llm.vector_links import vector_links

SCHEMA = "doc_id long, text string, source string, lang string, score string, _text string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near-copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    base, passage = _sentence(rng, 120), _sentence(rng, 60)
    out = [base, base, base.replace(base.split()[60], "changed"), base + " more words here"]
    out += [_sentence(rng, 40) + " " + passage + " " + _sentence(rng, 40) for _ in range(3)]
    out += [_sentence(rng, rng.randint(1, 300)) for _ in range(30)]
    return out + [None, "", " \n ", "word", "word", "Ünïcode  日本語 \n\n x", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, "s", "en", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).cache()


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = near_duplicates(docs, words=2).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        3 * i: (len(s), 3 * g) for i, (s, g) in enumerate(zip(sets, group))
    }
    assert one_per_group(docs, words=2).count() == len(set(group))


def test_shared_passages_go_and_the_first_stays(docs, texts):
    found = {r["id"] for r in repeated_passages(docs).collect()}
    assert {15, 18} <= found and 12 not in found and not found & {3 * i for i in range(7, 37)}
    cut = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert len(cut) == len(texts) and cut[12] == texts[4] and len(cut[15]) < len(texts[5]) - 200


def test_passages_without_blanks_and_two_texts_under_one_id(spark):
    rng = random.Random(12)
    kana = lambda n: "".join(chr(rng.randint(0x3041, 0x3093)) for _ in range(n))
    shared, plain = kana(3000), _sentence(rng, 80)
    rows = [(1, kana(700) + shared + kana(200)), (2, kana(333) + shared + kana(900)), (3, plain), (4, kana(50) + plain), (4, _sentence(rng, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r for r in repeated_passages(docs).collect()}
    assert found.keys() == {2, 4} and found[2]["length"] > 8500 and found[2]["first_id"] == 1
    left = sorted(r["text"] for r in without_repeats(docs).where("doc_id = 4").collect())
    assert rows[4][1] in left and all(len(t) < len(rows[3][1]) for t in left if t != rows[4][1])


def test_phrases_of_several_documents_are_no_passage(spark):
    text = _sentence(random.Random(8), 400)
    cuts = chunk_starts(text.encode())
    chunks = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    phrases, fill = chunks[:12], chunks[12:]
    apart = [fill[2 * i] + p + fill[2 * i + 1] for i, p in enumerate(phrases[: len(fill) // 2])]
    mixed = "".join(phrases[: len(apart)])
    assert len(mixed) > 240
    rows = spark.createDataFrame(list(enumerate([*apart, mixed, fill[-1] + mixed + fill[-2]])), "doc_id long, text string")
    found = [tuple(r) for r in repeated_passages(rows).collect()]
    assert found == [(len(apart) + 1, len(fill[-1]), len(mixed), len(apart))]


def test_fingerprints_locate_edits(spark):
    rng = random.Random(3)
    sections = [[_sentence(rng, 30) + "\n" for _ in range(4)] for _ in range(5)]
    whole = lambda parts: "\n".join("".join(p) for p in parts)
    edited = [list(s) for s in sections]
    edited[1][2] = edited[1][2].replace(" ", " new ", 1)
    edited[4][0] = "another paragraph\n"
    long = _sentence(rng, 2000)
    pairs = [(whole(sections), whole(edited)), (long, "one " + long), (long, _sentence(rng, 2000)), ("", None), ("a", ""), ("日本語 \n\n\n x", "日本語 \n\n\n x")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    out = {r["i"]: r for r in rows.select("i", "a", "b", likeness(F.col("a"), F.col("b")).alias("near"),
                                          edited_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()}
    assert [tuple(p) for p in out[0]["at"]] == [(1, 2), (4, 0)] and 0.9 < out[0]["near"] < 1
    assert 0.99 < out[1]["near"] < 1 and out[2]["near"] < 0.05
    for i, (a, b) in enumerate(pairs):
        assert (out[i]["a"][:64] == out[i]["b"][:64]) == ((a or "") == (b or "")) == (out[i]["near"] == 1.0) == (not out[i]["at"])


def test_shards_are_whole_and_numbered(docs, texts):
    rows = kd_shards(docs, shards=3).collect()
    assert len(rows) == len(texts)
    for s in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert len({r["shard"] for r in rows if r["id"] in (0, 3)}) == 1
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rows = WordEncoder(path), packed(docs, path, size=256).collect()
    for t in [*filter(None, texts), "a  b", " \n x", "a　 　b", "<|endoftext|> a"]:
        assert encoder.encode(t) == np.array(encoder.whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
    for i, t in enumerate(texts):
        pieces = sorted((r for r in rows if r["id"] == 3 * i), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in pieces), []) == [*np.frombuffer(encoder.encode(t or ""), "<u4").tolist(), 2]
        assert all(r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4")) for r in pieces)
    for s in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert plan_packing({5: 2, 3: 2, 2: 4}, 10) == [([5, 5], 1), ([3, 3, 2, 2], 1), ([2, 2], 1)]


def test_pseudonyms_keep_formats(spark):
    # Made-up personal data; the second card number has a wrong check digit.
    text = "mail a.b7@x.org, card 4111111111111111 not 4111111111111112, born 1984-02-29, call +1 (212) 555-0100, at 10.0.0.7."
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, ""), (5, "v 2.0 of 3 parts")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in pseudonymised(rows, "k").collect()}
    assert out[1] == out[2] and (out[3], out[4], out[5]) == (None, "", "v 2.0 of 3 parts")
    card, born = re.search(r"card (\d{16}) not 4111111111111112, born (19\d\d-\d\d-\d\d)", out[1]).groups()
    digits = [int(c) for c in reversed(card)]
    assert sum(digits[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10
    assert dt.date.fromisoformat(born) and not any(v in out[1] for v in ("a.b7@", "4111111111111111", "555-0100", "10.0.0.7"))


def test_usual_forms_of_phones_and_secrets_are_masked(spark):
    # Made-up phone numbers and credentials.
    private = [
        "+1 (212) 555-0100", "+1-212-555-0100", "+1 212 555 0100", "(212) 555-0100", "212-555-0100", "212.555.0100", "212 555 0100",
        "1-800-555-0100", "+12125550100", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958", "01 99 00 12 34",
        'TOKEN = "q8Zt4LmW2x"', "Password: q8Zt4LmW2x", "DB_PASSWORD=q8Zt4LmW2x", '"api_key": "q8Zt4LmW2x"',
    ]
    public = ["1234567890", "12-30-2024", "10:30-11:45", "100 200 3000", "1.234.567", "ISBN 978-0-306-40615-7", "token of thanks", "3.14159265"]
    rows = spark.createDataFrame([(i, f"see {t}, then go") for i, t in enumerate([*private, *public])], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in pseudonymised(rows, "k").collect()}
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", t)))
    for i, t in enumerate(private):
        value = re.split(r"[=:]", t)[-1].strip(' "')
        assert value not in out[i] and shape(out[i]) == shape(f"see {t}, then go"), (t, out[i])
    assert [out[len(private) + i] for i in range(len(public))] == [f"see {t}, then go" for t in public]


def test_spellings_of_one_value_share_a_pseudonym(spark):
    # Made-up numbers, credentials and addresses.
    same = [
        ["+1 (212) 555-0100", "+1-212-555-0100", "+12125550100", "212-555-0100", "1-212-555-0100"], ["+44 20 7946 0958", "+442079460958"],
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["1990-12-31", "31/12/1990", "31.12.1990"],
    ]
    hidden = ["password: p@ssw0rd!xyz", "ghp_" + "aB3" * 12, "Bearer " + "q8Zt" * 8, "jürgen.müller@x.de"]
    texts = [v for group in same for v in group] + hidden
    rows = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(texts)], "doc_id long, text string")
    out = [r["text"][4:-4] for r in pseudonymised(rows, "k").orderBy("doc_id").collect()]
    assert all(o != t and len(o) == len(t) for o, t in zip(out, texts)), list(zip(out, texts))
    at = 0
    for group in same[:4]:
        digits = {re.sub(r"\W", "", o)[-10:] for o in out[at : at + len(group)]}
        assert len(digits) == 1, out[at : at + len(group)]
        at += len(group)
    iso, slash, dot = out[at : at + 3]
    assert slash.split("/")[::-1] == iso.split("-") == dot.split(".")[::-1]
    assert not any(part in out[-1] for part in ("rgen", "ller")) and out[-1].endswith("@x.de")


def test_quality_rules_on_held_out_rows(spark):
    rng = random.Random(1)
    good = [_sentence(rng, 60) for _ in range(120)]
    bad = [" ".join([rng.choice("ab") * 3 + "!!$$"] * 60) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in fit_quality_rules(docs, labels).score(docs).collect()}
    assert all((scores[i] > 0.5) == (i < 120) for i in range(1, 180, 2)) and 0 <= scores[180] <= 1
    assert fit_quality_rules(docs, labels.limit(0)).score(docs).first()["score"] == 0.5


def test_quality_does_not_fall_with_length(spark):
    rng = random.Random(5)
    vocabulary = _sentence(rng, 600).split()
    good = ["\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(3, 40))) for _ in range(150)]
    bad = [" ".join(rng.choices(vocabulary[i : i + 4], k=rng.randint(40, 400))) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad])), "doc_id long, text string")
    model = fit_quality_rules(docs, spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int"))
    long = [(0, "\n".join(good)), (1, "\n".join(good * 10)), (2, "\n".join(bad))]
    scores = {r["doc_id"]: r["score"] for r in model.score(spark.createDataFrame(long, "doc_id long, text string")).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.5


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "net/es/": "block"}
    urls = ["http://A.Example.com/en/1?x", "http://notexample.com/en/1", "https://b.net/es/2#t", None, "nothing", "http://b.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["id"]: tuple(r)[1:] for r in judged_urls(pages, rules).collect()}
    assert rows[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert rows[1][2:] == ("com/", "allow") and rows[2][2:] == ("net/es/", "block")
    assert rows[3] == rows[4] == ("", "", None, "allow") and rows[5][:3] == ("b.net", "", None)


def test_rare_url_rules_hold_beside_many_frequent_ones(spark):
    long_path = "/".join("abcdefghijkl")  # 16,383 combinations of tokens, all of them sure
    urls = [f"http://site.com/{long_path}"] * 90 + ["http://other.net/es/bad"] * 10 + ["http://other.net/fr/bad"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["id"]: r["verdict"] for r in judged_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert rows[0] == "allow" and rows[90] == rows[100] == "block"


def test_odd_paths_and_long_frequent_urls(spark):
    long_path = "/".join(a + b for a in "abcdef" for b in "vwxyz")  # 30 parts: a billion combinations
    urls = ["http://a.com/=allow/=block/x", "http://b.net/es/=allow"] * 20 + [f"http://s.net/es/{long_path}"] * 1000 + ["http://s.org/av/new"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["id"]: r["verdict"] for r in judged_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert len(rows) == len(urls) and (rows[0], rows[1], rows[40]) == ("allow", "block", "block")
    assert rows[1040] == "block"  # one part of the long path is a sure rule by itself


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 16))
    x[20:40] = x[:20] + 0.08 * rng.normal(size=(20, 16))
    x[41] = 3 * x[40]
    x[43] = x[42]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = spark.createDataFrame(list(enumerate([*x.tolist(), *odd])), "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_links(rows, tile=20).collect()}
    assert [got[i][0] for i in range(60)] == links.tolist() and [got[i] for i in range(60, 65)] == [(0, i) for i in range(60, 65)]
    assert got[43][1] == 42 and got[41][1] == 40


def test_pieces_equal_the_model_and_decode(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = docs.where("length(coalesce(text, '')) < 5000")
    rows = piece_lattice.decoded(piece_lattice.encoded(plain, path), path).collect()
    assert len(rows) == len(texts) - 1
    for r in rows:
        text = texts[r["id"] // 3] or ""
        assert list(r["ids"]) == model.encode(text) and r["text"] == text


def test_long_words_are_encoded_where_they_are_read(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=6000)) for letters in ("etaoinshr", "x", "日本語のを", "a1-\u00e9")]
    rows = piece_lattice.encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [list(r["ids"]) for r in rows.orderBy("id").collect()] == [model.encode(t) for t in texts]


def test_decoding_of_odd_ids(spark):
    """Ids made up for the test: missing and unknown ones, half a character, blanks in front."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    half = [model.piece_to_id(f"<0x{b:02X}>") for b in "日".encode()[:2]]
    some = [None, [], model.encode("a b"), [10**6, None, -1], model.encode("  x"), [*model.encode("a"), *half], model.encode("日")]
    rows = spark.createDataFrame([(i, ids, "clash") for i, ids in enumerate(some)], "i int, ids array<int>, text string").repartition(1)
    texts = [r["text"] for r in piece_lattice.decoded(rows, path).orderBy("i").collect()]
    assert texts == [None, "", "a b", "", "  x", "a\ufffd", "日"]
    assert piece_lattice.decoded(rows.limit(0), path).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == repeated_passages(none).count() == 0
    assert kd_shards(none).count() == packed(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_large_batches_of_texts_are_encoded_and_decoded_in_small_parts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # made-up texts
    texts = [None if i % 7 == 0 else f"text {i} of many" * (i % 3) for i in range(2 * piece_lattice.TEXTS_AT_ONCE + 1)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    parts = list(piece_lattice._speller(piece_lattice.piece_table(path), 3)(iter([batch])))
    assert [part.num_rows for part in parts] == [piece_lattice.TEXTS_AT_ONCE, piece_lattice.TEXTS_AT_ONCE, 1]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["id"]: (r["ids"], r["text"]) for r in piece_lattice.decoded(piece_lattice.encoded(rows, path), path).collect()}
    assert found == {i: (ids, texts[i] or "") for part in parts for i, ids in zip(*part.to_pydict().values())}

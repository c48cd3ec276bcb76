"""Every corpus job over whole small tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from barcast.llm import jobs
from barcast.llm.common import table

EMAIL = r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[a-z]{2,}"


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r["doc_id"]: r["text"] or "" for r in table(spark, base, "documents").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.tokenizer_file())


def _groups(n: int, links) -> list[int]:
    """The smallest member of each member's group."""
    group = list(range(n))
    for i, j in links:
        a, b = sorted((group[i], group[j]))
        group = [a if g == b else g for g in group]
    return group


def test_near_copies(spark, base, texts):
    ids, sets = sorted(texts), []
    for i in ids:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[i])
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    links = [(i, j) for i in range(len(ids)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert links
    expected = {ids[i]: (len(sets[i]), ids[g], i == g) for i, g in enumerate(_groups(len(ids), links))}
    rows = jobs.link_near_copies(spark, base).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == expected


def test_near_vectors(spark, base):
    rows = table(spark, base, "embeddings").orderBy("vec_id").collect()
    width = max(len(r["embedding"] or ()) for r in rows)
    vectors = np.array([r["embedding"] or [0.0] * width for r in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(norms > 0, norms, 1)[:, None]
    near = np.triu(unit @ unit.T >= 0.95, 1)
    group = _groups(len(rows), np.argwhere(near).tolist())
    n_links = (near | near.T).sum(axis=1)
    expected = {r["vec_id"]: (n_links[i], rows[group[i]]["vec_id"]) for i, r in enumerate(rows)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in jobs.link_near_vectors(spark, base).collect()} == expected


def test_repeated_strings(spark, base, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    digests = {i: [hash(t[k : k + 200]) for k in range(len(t) - 199)] for i, t in raw.items()}
    seen = Counter(d for found in digests.values() for d in found)
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, int)
        for k, d in enumerate(digests[i]):
            if seen[d] > 1:
                gone[k] += 1
                gone[k + 200 if k + 200 < len(gone) else -1] -= 1
        kept = np.frombuffer(t, np.uint8)[np.cumsum(gone)[: len(t)] == 0]
        expected[i] = (len(t), len(t) - len(kept), hashlib.sha256(kept.tobytes()).hexdigest())
    rows = jobs.cut_repeated_strings(spark, base).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in rows} == expected
    assert any(r["n_spans"] for r in rows)


def test_repeated_passages_stand_in_the_first_document(spark, base, texts):
    rows = jobs.find_repeated_passages(spark, base).collect()
    assert rows
    for r in rows:
        passage = texts[r["doc_id"]].encode()[r["start"] : r["start"] + r["length"]]
        assert len(passage) == r["length"] and r["first_doc_id"] < r["doc_id"]


def test_packed_documents(spark, base, texts, tokenizer):
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    rows = jobs.pack_documents(spark, base).collect()
    covered, filled = Counter(), Counter()
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        covered[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]] += r["length"]
    assert covered == Counter({i: len(t) for i, t in ids.items()}) and max(filled.values()) <= 1024
    assert len(filled) <= 1.05 * -(-sum(map(len, ids.values())) // 1024) + 1


def test_shards_are_balanced(spark, base, texts):
    rows = jobs.shard_documents(spark, base).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_scores_of_held_out_documents(spark, base):
    labels = {r["doc_id"]: r["quality"] for r in table(spark, base, "labels").collect()}
    rows = jobs.score_quality(spark, base).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    judged = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(judged) >= 0.85 * len(judged) > 0


def test_judged_urls(spark, base):
    urls = {r["page_id"]: r["url"] or "" for r in table(spark, base, "pages").collect()}
    rows = jobs.judge_urls(spark, base).collect()
    assert {r["page_id"] for r in rows} == set(urls)
    for r in rows:
        found = re.match(r".*?://([^/?#]*)([^?#]*)", urls[r["page_id"]], re.S)
        host, path = found.groups() if found else ("", "")
        fits = [k for k in jobs.URL_RULES if f".{host.lower()}".endswith("." + k.partition("/")[0]) and path.startswith("/" + k.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host.lower(), path, rule)
        assert r["verdict"] == jobs.URL_RULES.get(rule, r["verdict"]) and r["verdict"] in ("allow", "block")


def test_masked_documents(spark, base, texts):
    rows = {r["doc_id"]: r["text"] or "" for r in jobs.mask_private_data(spark, base).collect()}
    addresses = {a for t in texts.values() for a in re.findall(EMAIL, t)}
    assert addresses and set(rows) == set(texts)
    assert not addresses & {a for t in rows.values() for a in re.findall(EMAIL, t)}


def test_pieces_decode_to_the_texts(spark, base, texts):
    assert {r["doc_id"]: r["text"] for r in jobs.encode_pieces(spark, base).collect()} == texts


def test_pipeline_ends_in_clean_sequences(spark, base, texts, tokenizer):
    rows = sorted(corpus_pipeline.run(spark, base).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    filled, ids = Counter(), {}
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    out = {i: tokenizer.decode(found[:-1], skip_special_tokens=False) for i, found in ids.items()}
    assert max(filled.values()) <= 1024 and all(found[-1] == 2 for found in ids.values())
    assert set(out) < set(texts)
    left = [t for t in out.values() if len(t.split()) >= 5]
    assert len(left) == len(set(left)) > len(texts) / 4
    addresses = {a for t in texts.values() for a in re.findall(EMAIL, t)}
    assert not addresses & {a for t in left for a in re.findall(EMAIL, t)}
    labels = {r["doc_id"]: r["quality"] for r in table(spark, base, "labels").collect()}
    kept = Counter(labels[i] for i in out if i in labels)
    assert kept[1] >= 10 * kept[0]

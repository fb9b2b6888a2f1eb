"""Near copies of texts and vectors, and code search, against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pairforge.llm import links
from pairforge.llm.code_search import nearest_codes, sign_codes
from pairforge.llm.near_vectors import near_duplicates
from pairforge.llm.simhash import near_copies
from tests.llm.conftest import ODD_TEXTS


def groups_of(ids: list[int], linked: np.ndarray) -> dict[int, int]:
    """Smallest reachable id of each id, by spreading minima over all links."""
    low = np.array(ids)
    while True:
        new = np.where(linked | np.eye(len(ids), dtype=bool), low[None], max(ids)).min(axis=1)
        if (new == low).all():
            return dict(zip(ids, low.tolist(), strict=True))
        low = new


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_text_groups_match_all_pairs(spark, odd_docs):
    draw = random.Random(8)
    base = [draw.choice("abcdefgh") * draw.randint(1, 6) for _ in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        copy = list(base)
        copy[draw.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    prints = np.array([slow_fingerprint(t) for t in texts], dtype=np.uint64)
    want = groups_of(list(range(len(texts))), np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    rows = near_copies(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == dict(enumerate(prints.tolist()))
    assert near_copies(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "CHUNK", 40)  # several chunks in the large group
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    vectors = [c + draw.normal(size=16) * 0.25 for c in centres for _ in range(5)]
    vectors += [centres[0] + draw.normal(size=16) * 0.05 for _ in range(150)]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]]]
    labels = [i % 2 if i % 11 else None for i in range(len(vectors))]
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    found = near_duplicates(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")).collect()
    good = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    unit = np.array([v if g else [1.0] * 16 for v, g in zip(vectors, good, strict=True)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    mark = np.array([x if g and x is not None else -i - 1 for i, (g, x) in enumerate(zip(good, labels, strict=True))])
    linked = (unit @ unit.T >= 0.93) & (mark[:, None] == mark[None]) & ~np.eye(len(unit), dtype=bool)
    assert sum(r["n_links"] for r in found) >= 0.99 * linked.sum() > 5000
    want = groups_of(list(range(len(unit))), linked)
    assert {r["vec_id"]: r["component_id"] for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_nearest_codes_match_all_pairs(spark):
    draw = random.Random(6)
    codes = [draw.getrandbits(64) - 2**63 for _ in range(150)] + [7] * 40 + [None]
    table = spark.createDataFrame(list(enumerate(codes)), "id BIGINT, code BIGINT")
    got = {}
    for r in nearest_codes(table, F.col("id") % 50 == 0, k=5).collect():
        got[r["query_id"], r["rank"]] = r["distance"], r["id"]
    for q in (0, 50, 100, 150):
        near = sorted(((codes[q] ^ c) % 2**64).bit_count() * 1000 + i for i, c in enumerate(codes[:-1]) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [divmod(x, 1000) for x in near]
    assert nearest_codes(table.limit(0), F.lit(True)).count() == 0


def test_codes_use_all_components(spark):
    draw = random.Random(9)
    vectors = [[draw.uniform(-1, 1) for _ in range(n)] for n in (64, 200, 3)] + [[], [None] * 3, None]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {r["id"]: r["code"] for r in sign_codes(rows).collect()}
    for i, vector in enumerate(vectors[:-1]):
        bits = [sum(x or 0 for x in vector[b::64]) > 0 for b in range(64)]
        assert got[i] % 2**64 == sum(bit << b for b, bit in enumerate(bits))
    assert got[len(vectors) - 1] is None

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedsync.llm import near_duplicates as near
from feedsync.llm.components import smallest_reachable
from tests.llm.corpus import corpus, frame, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def components(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = list(sets)
    pairs = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = components(pairs, ids)
    return sorted((i, len(sets[i]), root[i]) for i in ids)


def edited_copies(seed, count):
    """Copies of one text with few to many words changed, so that only some pairs are linked."""
    rng = random.Random(seed)
    base = prose(rng, 400).split()
    rows = []
    for k in range(count):
        words = list(base)
        for _ in range(rng.randint(0, 16)):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(99)}"
        rows.append((1000 - k, " ".join(words)))
    return rows


@pytest.mark.parametrize("group_docs, group_bytes", [(4096, 16 << 20), (10, 16 << 20), (4096, 9000)])
def test_equals_all_pairs(spark, monkeypatch, group_docs, group_bytes):
    monkeypatch.setattr(near, "GROUP_DOCS", group_docs)
    monkeypatch.setattr(near, "GROUP_BYTES", group_bytes)
    rows = [(i + 5000, t) for i, t in corpus(seed=6, count=80)] + edited_copies(1, 60)
    rows += [(4000, "Same Words in UPPER case here"), (4001, "same words in upper case  here")]
    found = sorted(map(tuple, near.near_duplicates(frame(spark, rows)).collect()))
    assert found == brute_force(rows)
    assert len({row[2] for row in found}) < len(rows) - 20


def test_documents_not_tied_to_the_head_meet_all_parts(spark, monkeypatch):
    """A chain of texts, each like its neighbours alone, under one head and in many parts."""
    monkeypatch.setattr(near, "GROUP_DOCS", 3)
    words = prose(random.Random(4), 400).split()
    rows = [(k, " ".join(words[8 * k : 8 * k + 100])) for k in range(30)]
    texts = frame(spark, rows).select("doc_id", "text")
    members = spark.createDataFrame([(0, k, 500, k % 64) for k in range(30)], "head long, doc_id long, n_bytes long, share long")
    members = members.selectExpr("*", "10L AS parts", "pmod(xxhash64(doc_id, 'part'), 10L) AS part")
    found = smallest_reachable(near.links_between(texts, members))
    assert sorted(map(tuple, found.collect())) == [(k, 0) for k in range(1, 30)]


def test_signatures_estimate_the_share_of_common_elements():
    rng = np.random.default_rng(1)
    orders, errors = near.slot_orders(), []
    for size in (5, 60, 2000):
        for _ in range(40):
            pool = rng.integers(0, 1 << 62, size * 2, dtype=np.uint64)
            a, b = np.unique(pool[: size + size // 2]), np.unique(pool[size // 4 :])
            one, two = near.signatures([a, b], orders)
            true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            errors.append((one == two).mean() - true)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.045


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    pairs += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    rng.shuffle(pairs)
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()))
    expected = components(pairs, {n for pair in pairs for n in pair})
    assert found == {n: c for n, c in expected.items() if n != c}


def test_no_documents(spark):
    assert near.near_duplicates(frame(spark, [])).collect() == []
    assert len(near.near_duplicates(frame(spark, [(1, None), (1, None), (None, "x")])).collect()) == 2

"""Removal of repeated byte strings against a brute-force version."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from feedsync.llm import hashing, key_exchange, suffix_index
from tests.llm.corpus import corpus, frame


def brute_force(rows, length=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, kept, len(t), int(gone.sum()), spans))
    return sorted(out)


@pytest.mark.parametrize("per_block, span", [(1024, 1 << 20), (7, 1 << 20), (9, 1000)])
def test_equals_brute_force(spark, monkeypatch, per_block, span):
    monkeypatch.setattr(key_exchange, "DOCS_PER_BLOCK", per_block)
    monkeypatch.setattr(hashing, "SPAN", span)
    rows = corpus(seed=per_block)
    found = suffix_index.without_repeats(frame(spark, rows)).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found) == brute_force(rows)


def test_long_documents_stand_alone(spark, monkeypatch):
    monkeypatch.setattr(key_exchange, "BYTES_PER_BLOCK", 5000)
    monkeypatch.setattr(key_exchange, "BYTES_PER_RANGE", 4000)
    rows = corpus(seed=5)
    docs = frame(spark, rows)
    blocks, ranges = key_exchange.in_blocks(docs)
    assert ranges > 8
    held = {}
    for row in blocks.collect():
        held.setdefault(row.block, []).append(row.text or "")
    long = [texts for texts in held.values() if max(len(t.encode()) for t in texts) * 8 >= 5000]
    assert len(long) > 10 and all(len(set(texts)) == 1 for texts in long)
    found = suffix_index.without_repeats(docs).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found) == brute_force(rows)


def test_no_documents(spark):
    assert suffix_index.without_repeats(frame(spark, [])).collect() == []


def test_levels_fall_geometrically_and_find_matches():
    rng = np.random.default_rng(3)
    index, batches = suffix_index.LevelledSuffixes(), []
    for k in range(40):
        keys = np.unique(rng.integers(0, 3000, rng.integers(1, 60), dtype=np.uint64))
        index.add(k, keys, np.zeros(len(keys), bool), keys % np.uint64(7))
        batches.append(keys)
        sizes = [len(level[0]) for level in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    keys, repeated, first, leads = index.merged()
    count = Counter(int(x) for batch in batches for x in batch)
    assert {int(k): bool(r) for k, r in zip(keys, repeated)} == {k: n > 1 for k, n in count.items()}
    assert all(int(k) in batches[b] for k, b in zip(keys, first))
    assert (leads == keys % np.uint64(7)).all()

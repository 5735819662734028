"""Passage removal against a brute-force version."""

from __future__ import annotations

import pytest

from feedsync.llm import key_exchange, passages
from tests.llm.corpus import corpus, frame


def brute_force(rows, width=13):
    words = {k: (i, (t or "").encode().split()) for k, (i, t) in enumerate(rows)}
    first: dict[tuple, int] = {}
    for i, w in words.values():
        for k in range(len(w) - width + 1):
            gram = tuple(w[k : k + width])
            first[gram] = min(i, first.get(gram, i))
    out = []
    for i, w in words.values():
        gone = {
            k + n
            for k in range(len(w) - width + 1)
            if first[tuple(w[k : k + width])] < i
            for n in range(width)
        }
        out.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("per_block, per_block_bytes", [(1024, 8 << 20), (7, 8 << 20), (1024, 4000)])
def test_equals_brute_force(spark, monkeypatch, per_block, per_block_bytes):
    monkeypatch.setattr(key_exchange, "DOCS_PER_BLOCK", per_block)
    monkeypatch.setattr(key_exchange, "BYTES_PER_BLOCK", per_block_bytes)
    rows = corpus(seed=per_block)
    rows += rows[10:13]  # repeated rows
    found = sorted(map(tuple, passages.removed_repeats(frame(spark, rows)).collect()))
    assert found == brute_force(rows)
    assert sum(row[3] for row in found) > 500


def test_difference_cover_aligns_every_pair_of_offsets():
    for a in range(passages.PERIOD):
        for b in range(passages.PERIOD):
            assert any(
                (a + k) % passages.PERIOD in passages.COVER and (b + k) % passages.PERIOD in passages.COVER
                for k in range(passages.PERIOD)
            )


def test_no_documents_and_no_ids(spark):
    assert passages.removed_repeats(frame(spark, [])).collect() == []
    assert passages.removed_repeats(frame(spark, [(None, "a text without an id")])).collect() == []

"""Fingerprints: equal texts, edits, unrelated texts, and neighbours across partitions."""

from __future__ import annotations

import hashlib
import random

from feedsync.llm import fingerprints
from tests.llm.corpus import corpus, frame, prose


def edit_distance(a: list, b: list) -> int:
    """Insertions and deletions, by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def test_likeness_is_an_edit_distance():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (["AA", "BB", "CC", "DD"][: rng.randint(1, 4)] * rng.randint(1, 9) for _ in range(2))
        rng.shuffle(a), rng.shuffle(b)
        expected = 1 - edit_distance(a, b) / (len(a) + len(b))
        assert abs(fingerprints._alike("".join(a), "".join(b)) - expected) < 1e-9


def test_edits_keep_fingerprints_alike_and_other_texts_do_not():
    rng = random.Random(5)
    for words in (40, 200, 3000):
        text, other = prose(rng, words), prose(rng, words)
        own = fingerprints.fingerprint(text.encode())
        cut = text[: len(text) // 2] + " inserted words " + text[len(text) // 2 :]
        assert fingerprints.likeness(own, fingerprints.fingerprint(cut.encode())) > 0.75
        assert fingerprints.likeness(own, fingerprints.fingerprint(other.encode())) < 0.2


def test_every_document_meets_the_next(spark):
    rows = corpus(seed=4)
    found = {r.doc_id: r for r in fingerprints.edit_resistance(frame(spark, rows)).collect()}
    ordered = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        edited = (text[: len(text) - third] + following[:third]).encode()
        own, row = fingerprints.fingerprint(text.encode()), found[i]
        assert (row.n_chars, row.fingerprint) == (len(text), own)
        assert row.edited_sha256 == hashlib.sha256(edited).hexdigest()
        assert row.edited_fingerprint == fingerprints.fingerprint(edited)
        assert row.near_edited == fingerprints.likeness(own, row.edited_fingerprint)
        assert row.near_next == fingerprints.likeness(own, fingerprints.fingerprint(following.encode()))


def test_few_documents(spark):
    assert fingerprints.edit_resistance(frame(spark, [])).collect() == []
    (row,) = fingerprints.edit_resistance(frame(spark, [(7, "alone with itself")])).collect()
    assert (row.doc_id, row.near_next) == (7, 1.0)
    rows = [(7, "twice the same id"), (7, "twice the same id"), (None, "no id")]
    assert len(fingerprints.edit_resistance(frame(spark, rows)).collect()) == 2

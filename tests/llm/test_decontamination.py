"""Greedy tiles on hand-made sequences, and leaks planted in made-up documents."""

from __future__ import annotations

import random

import numpy as np

from feedsync.llm import decontamination as leaks
from tests.llm.corpus import frame, prose


def naive_tiles(item, text, shortest):
    """Mark the longest free match, first in the item and then in the text, until none is left."""
    free_item, free_text, tiles = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                    and free_item[i + n] and free_text[j + n]
                ):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return tiles
        tiles.append((i, j, n))
        for k in range(n):
            free_item[i + k] = free_text[j + k] = False


def test_tiles_are_the_longest_first():
    rng = random.Random(3)
    for _ in range(150):
        item = [rng.randrange(3) for _ in range(rng.randint(0, 30))]
        text = [rng.randrange(3) for _ in range(rng.randint(0, 40))]
        found = leaks.greedy_tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert found == naive_tiles(item, text, 3)


def test_reordered_items_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    rng = random.Random(8)
    items = [(k, prose(rng, rng.randint(15, 60))) for k in range(20)]
    rows, expected = [(500, None), (501, ""), (502, items[0][1][: len(items[0][1]) // 3])], set()
    for k in range(40):
        words = prose(rng, 300).split()
        if k % 2:
            item, text = items[k // 2]
            own = text.encode().upper().decode().split()  # ASCII letters alone
            half = len(own) // 2
            words[100:100] = own[half:]
            words[20:20] = own[:half] + ["!"]
            expected.add((k, item))
        rows.append((k, " ".join(words)))
    benchmark = spark.createDataFrame([*items, (99, None), (None, "no id"), (98, "too short")], "item_id long, text string")
    found = leaks.leaked_items(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.coverage >= 0.9 and r.n_tiles >= 2 for r in found)
    monkeypatch.setattr(leaks, "BENCHMARK_BYTES", 2000)
    again = leaks.leaked_items(frame(spark, rows), benchmark).collect()
    assert sorted(again) == sorted(found)
    assert leaks.leaked_items(frame(spark, rows), benchmark.limit(0)).collect() == []

"""Deletion of repeated runs of lines against a brute-force version."""

from __future__ import annotations

import random

from feedsync.llm import lines
from tests.llm.corpus import corpus, frame


def brute_force(rows):
    def windows(text):
        own = text.split("\n")
        for k in range(len(own) - lines.RUN + 1):
            if sum(map(len, own[k : k + lines.RUN])) >= lines.LEAST_CHARS:
                yield k, tuple(own[k : k + lines.RUN])
        for size in (1, 2):
            for k in range(len(own) - size + 1):
                passage = own[k : k + size]
                if sum(map(len, passage)) >= 300 or len(" ".join(passage).split()) > 50:
                    yield k, tuple(passage)

    first = {}
    for i, text in sorted((i, t) for i, t in rows if i is not None and t is not None):
        for k, window in windows(text):
            first.setdefault(window, (i, k))
            first[window] = min(first[window], (i, k))
    out = []
    for i, text in rows:
        gone = set()
        if i is not None and text is not None:
            for k, window in windows(text):
                if i > first[window][0] or k >= first[window][1] + len(window):
                    gone |= {k + n for n in range(len(window))}
        own = [] if text is None else text.split("\n")
        kept = None if text is None else "\n".join(x for k, x in enumerate(own) if k not in gone)
        out.append((i, kept, len(own), len(gone)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    common = [f"boilerplate line {k}" for k in range(12)]
    rows = corpus(seed=8)
    for k in range(60):
        a = rng.randrange(10)
        own = [*(f"line {k} {n}" for n in range(rng.randrange(4))), *common[a : a + rng.randrange(6)], "end", *common[:3]]
        rows.append((20_000 + k, "\n".join(own * rng.randint(1, 2))))
    # Lines of which one, two or three in a row make a long passage.
    wordy = [rng.choice([" ", "\t", "\u3000"]).join([f"w{k}"] * rng.choice([5, 20, 27, 40, 60])) for k in range(30)]
    for k in range(80):
        parts = [[f"own {k} {n}", *wordy[a : a + rng.randint(1, 3)]] for n, a in enumerate(rng.choices(range(30), k=4))]
        rows.append((21_000 + k, "\n".join(sum(parts, []))))
    rows += [(None, rows[-1][1]), (30_000, None), rows[-2]]
    found = lines.without_repeated_lines(frame(spark, rows)).select("doc_id", "text", "n_lines", "n_removed")
    found = sorted(map(tuple, found.collect()), key=str)
    assert found == brute_force(rows)
    assert sum(row[3] for row in found) > 100


def test_single_lines_of_many_words_go(spark):
    words = [f"w{k}" for k in range(51)]
    rows = [(1, " ".join(words)), (2, "own\n" + " ".join(words)), (3, " ".join(words[:50])), (4, "own\n" + " ".join(words[:50]))]
    found = lines.without_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()
    assert [row["n_removed"] for row in found] == [0, 1, 0, 0]
    assert found[1]["text"] == "own"


def test_passages_of_many_words_on_two_lines_go(spark):
    first, second = " ".join(f"a{k}" for k in range(25)), "\t".join(f"b{k}" for k in range(26))
    rows = [(1, f"{first}\n{second}"), (2, f"own\n{first}\n{second}\nend"), (3, f"{second}\n{first}")]
    found = lines.without_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()
    assert [row["n_removed"] for row in found] == [0, 2, 0]
    assert found[1]["text"] == "own\nend"


def test_first_copies_and_small_lines_stay(spark):
    line = "a line that repeats"
    rows = [(1, "\n".join([line] * 3)), (2, "own\n" + "\n".join([f"x {line}"] * 4)), (3, "\n".join([f"y {line}"] * 6))]
    rows += [(4, "one\n\n\n\ntwo\n}\n}\n}"), (5, "three\n\n\n\nfour\n}\n}\n}")]
    found = lines.without_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()
    assert [row["n_removed"] for row in found] == [0, 0, 3, 0, 0]


def test_other_columns_stay(spark):
    names = ["start", "size", "hash", "lines", "text_key", "gone", "row", "n_lines", "n_removed"]
    schema = "doc_id long, text string, " + ", ".join(f"{name} int" for name in names)
    rows = spark.createDataFrame([(1, "a\nb\nc", *range(9))], schema)
    found = lines.without_repeated_lines(rows)
    assert found.columns == [*rows.columns, "n_lines_", "n_removed_"]
    assert tuple(found.first()) == (1, "a\nb\nc", *range(9), 3, 0)
    assert lines.without_repeated_lines(rows.limit(0)).collect() == []

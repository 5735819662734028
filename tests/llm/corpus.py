"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    """Random words; every ninth ends its line."""
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    out = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words)]
    return "".join(w + ("\n" if k % 9 == 8 else " ") for k, w in enumerate(out)).strip()


def corpus(seed: int = 1, count: int = 60) -> list[tuple[int, str | None]]:
    """Texts with shared passages, copies, near copies and odd white space."""
    rng = random.Random(seed)
    passages = [prose(rng, n) for n in (14, 40, 90, 200)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "a b c d", "é" * 500, "same word " * 300, "x" * 3000]
    while len(texts) < count:
        kind = rng.randrange(6)
        if kind == 0:
            texts.append(rng.choice(texts))
        elif kind == 1:
            words = (rng.choice(texts) or "").split()
            for _ in range(len(words) // 40):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
        else:
            parts = [prose(rng, rng.randint(1, 150)), rng.choice(passages), prose(rng, rng.randint(1, 60))]
            rng.shuffle(parts)
            texts.append(rng.choice(["\n", "  ", " ", "\t"]).join(parts))
    ids = rng.sample(range(-50, 10_000), count)
    return list(zip(ids, texts))


def frame(spark, rows, parts: int = 3):
    """The rows as a documents table with other columns, some of them null."""
    full = [(i, t, None if k % 4 else "en", "src", None) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)

"""Collocations against a plain version with counters of whole phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from feedsync.llm import phrases

SCHEMA = "doc_id long, text string, lang string, count long, id string"


def plain(rows: list[tuple[str | None, str | None]], least: int, percent: int, top: int) -> list[tuple]:
    counts: Counter = Counter()
    totals: Counter = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    found: dict[str, list] = {}
    for (lang, *words), a in often.items():
        inside = any(
            100 * b >= percent * a and other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, *longer), b in often.items()
        )
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    )


def made_up(seed: int, count: int) -> list[tuple[str | None, str | None]]:
    """Texts of few words, with set phrases, so that many phrases repeat."""
    rng = random.Random(seed)
    words = ["new", "York", "city", "été", "a", "b", "the", "of", "中文", "\xa0", "ß"]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), ("a b " * 400, "en"), ("the. of", "en")]
    for _ in range(count):
        parts = [rng.choice([*words, "New York City Hall", "once upon a time"]) for _ in range(rng.randint(1, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\x0b"]) for p in parts)
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    return rows


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(phrases, "ENTRIES_HELD", 100)
    monkeypatch.setattr(phrases, "WORDS_PER_PART", 500)
    rows = made_up(seed=1, count=150)
    docs = spark.createDataFrame([(k % 7, *row, None, "clash") for k, row in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.collocations(docs, least=8, top=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = plain(rows, 8, 80, 60)
    assert len({row[0] for row in wanted}) == 3 and any(row[2].count(" ") == 3 for row in wanted)
    assert sorted(map(tuple, found.collect())) == wanted


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    rows = made_up(seed=2, count=60)
    docs = spark.createDataFrame([(k, *row, None, None) for k, row in enumerate(rows)], SCHEMA)
    every = spark.sparkContext.broadcast(phrases.np.full(1 << phrases.BITMAP_BITS - 3, 255, phrases.np.uint8))
    monkeypatch.setattr(phrases, "_bitmap", lambda ids: every)
    assert sorted(map(tuple, phrases.collocations(docs, least=5).collect())) == plain(rows, 5, 80, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []

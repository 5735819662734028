"""Token alignment against a plain version that compares byte ranges."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedsync.llm import alignment
from feedsync.llm.stretches import byte_characters, default_tokenizer
from tests.llm.corpus import corpus, frame

A = Tokenizer.from_file(default_tokenizer())
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=alignment.default_pieces())
TO_BYTE = {character: byte for byte, character in byte_characters().items()}


def a_bytes(i: int) -> bytes:
    return bytes(TO_BYTE[c] for c in A.id_to_token(i))


def b_bytes(i: int) -> bytes:
    piece = B.id_to_piece(i)
    byte = re.fullmatch("<0x(..)>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


def ranges(ids: list[int], content) -> list[tuple[int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(content(i))))
        at = out[-1][1]
    return out


def plain(text: str | None) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Ids of both tokenizers, the groups and the linked pairs of one text."""
    whole = (" " + (text or "")).encode()
    a, b = A.encode(" " + (text or ""), add_special_tokens=False).ids, B.encode(text or "")
    if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
        return [], [], "", []
    a_at, b_at = ranges(a, a_bytes), ranges(b, b_bytes)
    groups, start = [], 0
    for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
        sides = ([str(i) for i, (s, e) in zip(*own) if s >= start and e <= end] for own in ((a, a_at), (b, b_at)))
        groups.append("|".join(map(",".join, sides)))
        start = end
    links, first = [], 0
    for i, (start, end) in zip(a, a_at):
        while b_at[first][1] <= start:
            first += 1
        k = first
        while k < len(b) and b_at[k][0] < end:
            links.append((i, b[k]))
            k += 1
    return a, b, ";".join(groups), links


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    found = [(i, *plain(text)) for i, text in rows]
    counts = Counter(pair for *_, links in found for pair in set(links))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return sorted(
        (
            i,
            len(a),
            len(b),
            groups.count(";") + 1 if a else 0,
            len(links),
            sum(counts[pair] == best[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(groups.encode()).hexdigest() if a else "",
        )
        for i, a, b, groups, links in found
    )


ODD = [
    "<|endoftext|> <s> and </s> are text here",
    "a▁b",
    "  two  spaces \t tab\r\n\n",
    "don't stop, 中文和 emoji 🎉🎉 1234567",
    "\x00﻿",
    " ",
]


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 3_000)
    texts = [(30_000 + k, text) for k, text in enumerate(ODD)]
    rows = [*corpus(seed=6, count=40), *texts, (5, "repeated row"), (5, "repeated row")]
    found = alignment.aligned(frame(spark, rows))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_words_encoded_one_by_one_make_the_same_tokens():
    with open(alignment.default_pieces(), "rb") as file:
        encoder = alignment.PieceEncoder(file.read())
    assert encoder.may_cut
    texts = ["some  words, ünd more \n " * 9_000, "x" * 70_000 + " y", "a b ", " a\t b  ", *ODD]
    ids, edges = encoder.encode(pa.array([" " + text for text in texts]))
    assert [ids[i:j].tolist() for i, j in zip(edges, edges[1:])] == [B.encode(text) for text in texts]


def test_no_documents_and_rows_without_id(spark):
    assert alignment.aligned(frame(spark, [])).collect() == []
    found = alignment.aligned(frame(spark, [(None, "lost"), (1, None)])).collect()
    assert list(map(tuple, found)) == [(1, 0, 0, 0, 0, 0, 0, "")]

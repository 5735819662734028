"""Token ids against the library's own call on whole texts, and exact round trips."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsync.llm import byte_bpe
from tests.llm.corpus import corpus, frame


def whole_encoding():
    with open(byte_bpe.default_ranks(), "rb") as file:
        return byte_bpe.load_encoding(file.read())


ENCODING = whole_encoding()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab1é_!' \n\t  \x1c\x85<|>中'ſs"), max_size=60))
def test_cutting_changes_no_token(text):
    assert byte_bpe.encode(ENCODING, text, size=3).tolist() == ENCODING.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab1!' \n\t \r\x1c\x85\xa0\u3000"), max_size=40))
def test_runs_of_space_are_one_match(text):
    usual = byte_bpe.LONG_SPACE
    byte_bpe.LONG_SPACE = re.compile(usual.pattern.replace("65536", "2"))
    try:
        assert byte_bpe.encode(ENCODING, text, size=3).tolist() == ENCODING.encode_ordinary(text)
    finally:
        byte_bpe.LONG_SPACE = usual


def test_millions_of_spaces():
    for text in (" " * 2_000_000 + "word", "a" + " \n" * 500_000, "word " * 10 + "\n" * 1_000_000 + " end"):
        assert ENCODING.decode(byte_bpe.encode(ENCODING, text).tolist()) == text


def test_round_trip(spark):
    rows = [*corpus(seed=9), (20_000, "<|endoftext|> is text here"), (20_001, "word " * 40_000)]
    found = {r.doc_id: r for r in byte_bpe.encoded(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = np.frombuffer(found[i].token_ids, "<u4").tolist()
        assert ids == ENCODING.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
        assert found[i].n_tokens == len(ids)


def test_no_documents(spark):
    assert byte_bpe.encoded(frame(spark, [])).collect() == []

"""Token files against the library's own ids, and their sequences against plain lists."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedsync.llm import token_files
from feedsync.llm.stretches import StretchEncoder, default_tokenizer
from tests.llm.corpus import corpus, frame

LIBRARY = Tokenizer.from_file(default_tokenizer())
LIBRARY.encode_special_tokens = True


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


with open(default_tokenizer(), "rb") as file:
    ENCODER = StretchEncoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab1éß_!'., \n\t  \x1c\x85\xa0\r<|>中'ſs×"), max_size=40), max_size=5))
def test_stretches_change_no_token(texts):
    ids, edges = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [library_ids(text) for text in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**40)), max_size=1500), st.integers(0, 2**20))
def test_sequences(steps, scale):
    values = np.cumsum(np.array([s if s < 6 else s % (scale + 1) for s in steps], np.uint64))
    packed = token_files.pack_sequence(values)
    found = token_files.PackedSequence(b"xyz" + packed + b"more", 3)
    assert found.end == 3 + len(packed) and len(found) == len(values)
    assert found.all().tolist() == values.tolist()
    assert [found[k] for k in range(0, len(values), 7)] == values[::7].tolist()
    with pytest.raises(IndexError):
        found[len(values)]


def test_boundaries_take_little_space():
    sizes = np.random.default_rng(1).integers(1, 2000, 50_000)
    assert len(token_files.pack_sequence(np.cumsum(sizes))) * 8 / len(sizes) < 2.3 + np.log2(1000)


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    out, start = [], 0
    for i, text in sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1])):
        ids = np.array([*library_ids(text), 2], "<u4")
        out.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_hold_all_documents_in_order(spark):
    rows = [*corpus(seed=4), (20_000, "<|endoftext|> is text here"), (20_001, "word " * 30_000), (7, "b"), (7, "a"), (7, "a")]
    files = token_files.write_token_files(frame(spark, rows), file_ids=3_000).persist()
    assert files.count() > 3
    starts = {(r.part, r.number): r.file_start for r in token_files.file_starts(files).collect()}
    found = [
        (r.doc_id, starts[r.part, r.number] + r.start_in_file, r.n_tokens, zlib.crc32(r.token_ids))
        for r in token_files.read_token_files(files).collect()
    ]
    assert sorted(found, key=lambda row: row[1]) == expected(rows)
    row = max(files.collect(), key=lambda r: r.n_docs)
    file = token_files.TokenFile(row.content)
    ids = file.doc_ids()
    texts = dict(rows[:-3])
    for place in range(row.n_docs):
        doc_id, own = file.document(place)
        assert doc_id == ids[place]
        if doc_id != 7:
            assert own.tolist() == [*library_ids(texts[doc_id]), 2]


def test_job_reports_every_document(spark, tmp_path):
    rows = corpus(seed=5)
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = token_files.token_offsets_job(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == expected(rows)


def test_no_documents_and_rows_without_id(spark):
    assert token_files.write_token_files(frame(spark, [])).collect() == []
    files = token_files.write_token_files(frame(spark, [(None, "lost"), (1, None)]))
    assert [(r.doc_id, r.n_tokens) for r in token_files.read_token_files(files).collect()] == [(1, 1)]


def test_other_content_is_refused():
    with pytest.raises(ValueError):
        token_files.TokenFile(b"something else, long enough to hold a header")

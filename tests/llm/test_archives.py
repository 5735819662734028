"""Archives: exact round trips, revisits, and archives damaged on purpose."""

from __future__ import annotations

import hashlib
import random
import struct
import time

import pytest
import zstandard

from feedsync.llm import archives
from tests.llm.corpus import prose


def make_pages(count=60):
    rng = random.Random(3)
    rows = [(-5, None, None), (-4, "http://a.example/x\r\nWARC-Type: fake", ""), (-3, "u", "short"), (-2, "u", "short")]
    shared = [f"<p>{prose(rng, 400)}</p>" for _ in range(3)] + ["é" * 600]
    for k in range(count):
        html = rng.choice(shared) if k % 3 == 0 else f"<p>{prose(rng, rng.randint(1, 300))}</p>\r\n\r\n"
        rows.append((k, f"https://a.example/{k}?ü", html))
    return rows


def test_round_trip(spark):
    rows = make_pages()
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")
    packed = archives.write_archives(pages.repartition(3))
    found = {int(r.record_id[9:]): r for r in archives.read_archives(packed).collect()}
    assert len(found) == len(rows)
    largest = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(i, largest.get(html, i))
    for i, url, html in rows:
        data, row = (html or "").encode(), found[i]
        keeper = largest.get(html, i)
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if keeper == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"urn:page:{keeper}", None)
        if i >= 0:
            assert row.url == url


def records(count=50):
    page = {"url": "http://a.example", "refers_to": None}
    texts = [prose(random.Random(k), 200).encode() for k in range(count)]
    return [
        archives._record({**page, "page_id": k, "payload": t, "digest": hashlib.sha1(t).hexdigest()}, "2024-01-01T00:00:00Z")
        for k, t in enumerate(texts)
    ]


def test_the_dictionary_comes_first_and_each_record_is_a_frame():
    own = records()
    content = archives.pack(own)
    magic, size = struct.unpack_from("<II", content)
    assert magic == archives.DICTIONARY_MAGIC
    assert list(archives.unpack(content)) == own
    # A compressed dictionary is allowed too.
    packed = zstandard.ZstdCompressor().compress(content[8 : 8 + size])
    other = struct.pack("<II", magic, len(packed)) + packed + content[8 + size :]
    assert list(archives.unpack(other)) == own


@pytest.mark.parametrize(
    "change, problem",
    [
        (lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1", 1), "not a WARC record"),
        (lambda r: r.replace(b"WARC-Date", b"X-Date"), "missing headers"),
        (lambda r: r[:-9], "length differs"),
        (lambda r: r[:-5] + b"#" + r[-4:], "digest"),
        (lambda r: b"", "malformed headers"),
    ],
)
def test_damaged_records_are_reported(spark, change, problem):
    """The records are damaged here on purpose."""
    own = records(5)
    content = archives.pack([own[0], change(own[1]), own[2]])
    found = archives.read_archives(spark.createDataFrame([("a", content), ("b", None)], archives.ARCHIVES)).collect()
    assert [r.position for r in found] == [0, 1, 2]
    assert [r.problem is None for r in found] == [True, False, True]
    assert problem in found[1].problem


def test_cut_archives_are_reported(spark):
    """The archive is cut short on purpose."""
    content = archives.pack(records())
    rows = [("a", content[:-20]), ("b", content[:30]), ("c", b"")]
    found = archives.read_archives(spark.createDataFrame(rows, archives.ARCHIVES)).collect()
    assert [(r.archive, r.position) for r in found if r.problem] == [("a", 49), ("b", 0)]
    assert len(found) == 51


def test_reading_time_follows_the_length():
    rng = random.Random(2)
    records = [rng.randbytes(rng.choice([50, 3_000, 40_000])) for _ in range(1_500)]

    def seconds(own: list[bytes]) -> float:
        archive = archives.pack(own)
        start = time.process_time()
        # Records are let go as they come: finding memory for all of them isn't part of reading.
        for found, record in zip(archives.unpack(archive), own, strict=True):
            assert found == record
        return time.process_time() - start

    once = min(seconds(records) for _ in range(3))
    assert min(seconds(records * 4) for _ in range(3)) < 6 * once

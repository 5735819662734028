"""Remove word passages that an earlier document already holds.

Difference-cover anchors: of each text, only the seven-word windows at positions 0, 1
and 3 modulo 7 are hashed. Whatever the two offsets of a shared passage of 13 words, at
least one of these positions falls on the same word of both copies, so comparing anchors
alone finds every candidate. Candidates are then extended to all windows of 13 words
around the anchor, and a window counts as repeated when the same 13 words start in a
document with a smaller id.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import hashing, key_exchange
from feedsync.llm.tables import prepare_session, read_table

# Every difference modulo PERIOD is one between two members of COVER.
PERIOD = 7
COVER = (0, 1, 3)
WINDOW = 13
ANCHOR = WINDOW - PERIOD + 1

RESULT = "doc_id long, kept_text string, n_words long, n_removed long"
RESULT_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)


class _Words:
    """The words of a block of documents, in order of document id."""

    def __init__(self, docs: pa.Table):
        self.docs = key_exchange.sorted_by_id(docs)
        self.ids = self.docs.column("doc_id").to_numpy()
        self.data, self.offsets = hashing.joined_texts(self.docs.column("text"))
        starts, ends, self.first = hashing.word_bounds(self.data, self.offsets)
        self.hashes = hashing.word_hashes(self.data, starts, ends, hashing.RangeHasher(hashing.SPAN))
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.place = np.arange(len(self.doc)) - self.first[self.doc]
        self.left = self.first[self.doc + 1] - np.arange(len(self.doc))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows that the difference cover selects."""
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, hashing.window_hashes(self.hashes, ANCHOR)[at]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all full windows."""
        at = np.flatnonzero(self.left >= WINDOW)
        return at, hashing.window_hashes(self.hashes, WINDOW)[at]


def removed_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that a document with a smaller id holds.

    Words are runs of characters other than ASCII white space. Returns ``doc_id``,
    ``kept_text`` (the kept words joined by one space), ``n_words`` and ``n_removed``.
    Null and empty texts have no words; texts of fewer than 13 words keep them all.
    Documents that repeat an id don't count as earlier than each other. Rows without an
    id are left out, and so are columns other than ``doc_id`` and ``text``.
    """
    prepare_session(docs.sparkSession)
    blocks, parts = key_exchange.in_blocks(docs)

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, hashes = _Words(table).anchors()
        hashes = np.unique(hashes)
        return key_exchange.packed(
            key[0].as_py(), (hashes % np.uint64(parts)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32)
        )

    def shared_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = [(block, np.unique(keys)) for block, keys, _ in key_exchange.messages(table, np.uint32)]
        ordered = np.sort(np.concatenate([keys for _, keys in own]))
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        return pa.concat_tables(
            key_exchange.packed(block, np.full(len(found), key[0].as_py(), np.int32), found)
            for block, keys in own
            for found in [keys[hashing.contains(shared, keys)]]
        )

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        at, hashes = words.anchors()
        own, counts = np.unique(hashes, return_counts=True)
        shared = hashing.contains(own[counts > 1], hashes)
        shared |= hashing.contains(key_exchange.all_keys(answers, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32))
        near = np.zeros(len(words.doc) + 1, np.int32)
        np.add.at(near, np.maximum(at[shared] - (PERIOD - 1), 0), 1)
        np.add.at(near, at[shared] + 1, -1)
        starts, windows = words.windows()
        chosen = np.cumsum(near)[starts] > 0
        starts, windows = starts[chosen], windows[chosen]
        windows, first = np.unique(windows, return_index=True)
        return key_exchange.packed(
            key[0].as_py(), (windows % np.uint64(parts)).astype(np.int32), windows, words.ids[words.doc[starts[first]]]
        )

    def held_earlier(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = list(key_exchange.messages(table, np.uint64, np.int64))
        keys, ids = (np.concatenate([row[k] for row in own]) for k in (1, 2))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, ids = keys[first], ids[first]
        return pa.concat_tables(
            key_exchange.packed(block, np.full(len(found), key[0].as_py(), np.int32), found)
            for block, windows, holders in own
            for found in [windows[ids[np.searchsorted(keys, windows)] < holders]]
        )

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        starts, windows = words.windows()
        earlier = hashing.contains(key_exchange.all_keys(answers, np.uint64), windows)
        own, first, where = np.unique(windows, return_index=True, return_inverse=True)
        holders = words.ids[words.doc[starts]]
        earlier |= holders[first][where] < holders
        cover = np.zeros(len(words.doc) + 1, np.int32)
        cover[starts[earlier]] += 1
        cover[starts[earlier] + WINDOW] -= 1
        kept = np.cumsum(cover[:-1]) == 0
        counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
        totals = np.diff(words.first)
        removed = totals - np.diff(counts)
        texts = []
        for k, gone in enumerate(removed):
            own = words.data[words.offsets[k] : words.offsets[k + 1]].tobytes().split()
            texts.append(b" ".join(compress(own, kept[words.first[k] : words.first[k + 1]]) if gone else own))
        return pa.Table.from_arrays(
            [
                words.docs.column("doc_id").combine_chunks(),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(totals, pa.int64()),
                pa.array(removed, pa.int64()),
            ],
            schema=RESULT_ARROW,
        )

    by_block = blocks.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, key_exchange.MESSAGE)
    shared = anchors.groupBy("part").applyInArrow(shared_anchors, key_exchange.MESSAGE)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_windows, key_exchange.MESSAGE)
    earlier = windows.groupBy("part").applyInArrow(held_earlier, key_exchange.MESSAGE)
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(remove, RESULT)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    found = removed_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

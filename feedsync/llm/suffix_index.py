"""Remove byte strings that occur more than once anywhere in a corpus.

A logarithmic family of suffix arrays: the suffixes of each new batch of documents are
sorted, merge-scanned against the arrays of earlier batches for long matches, and then
join them; arrays of similar size merge, so each suffix is merged only a logarithmic
number of times. The suffixes are divided into ranges, each kept by one task.

Two choices keep the arrays small and exact. Of every run of 200-byte windows only the
suffix with the smallest fingerprint is entered: windows with equal bytes choose it at
the same place. And suffixes are ordered by a 64-bit fingerprint of everything their
windows cover, as only equality matters here. Where suffixes agree in it, all their
windows are repeated. Where only their first 100 bytes agree, the copies diverge nearby,
and their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import hashing, key_exchange
from feedsync.llm.tables import prepare_session, read_table

MATCH = 200
LEAD = 100
REPEATED, COMPARE = 1, 2

_POSITION = np.uint64((1 << 21) - 1)
# A note on a suffix: the upper bits of its first bytes' fingerprint, and whether it is repeated.
_LEAD_SHIFT = np.uint64(33)

RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
RESULT_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("kept", pa.binary()),
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("n_spans", pa.int64()),
    ]
)


class LevelledSuffixes:
    """Sorted arrays of suffix keys whose sizes fall geometrically.

    Each key knows whether it was met more than once, which batch brought it first and how
    its suffix begins (``leads``, equal for equal keys).
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, batch: int, keys: np.ndarray, repeated: np.ndarray, leads: np.ndarray) -> None:
        """Enter a batch's distinct sorted keys, marking those that earlier batches hold."""
        repeated = repeated.copy()
        for held, met_again, _, _ in self.levels:
            at = np.searchsorted(held, keys)
            at[at == len(held)] = 0
            same = held[at] == keys
            met_again[at[same]] = True
            repeated |= same
        self.levels.append((keys, repeated, np.full(len(keys), batch, np.int64), leads))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()

    def _merge(self) -> None:
        newer, older = self.levels.pop(), self.levels.pop()
        keys, *others = (np.concatenate(pair) for pair in zip(older, newer))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        self.levels.append((keys[first], *(column[order][first] for column in others)))

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        while len(self.levels) > 1:
            self._merge()
        return self.levels[0]


class _Suffixes:
    """The chosen suffixes of one slice of text and the windows that chose each."""

    def __init__(self, data: np.ndarray, valid: np.ndarray, hasher: hashing.RangeHasher):
        self.hasher, self.sums = hasher, hasher.sums(data)
        leads = hasher.ranges(self.sums, slice(0, len(data) - LEAD + 1), slice(LEAD, None))
        least = (leads & ~_POSITION) | np.arange(len(leads), dtype=np.uint64)
        width, reach = MATCH - LEAD + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (least & _POSITION).astype(np.int64)
        change = np.ones(len(chosen) + 1, bool)
        change[1:-1] = (chosen[1:] != chosen[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(change)
        used = valid[edges[:-1]]
        self.first, self.last = edges[:-1][used], edges[1:][used] - 1
        at = chosen[self.first]
        self.leads = hashing.mix(leads[at])  # the chosen ones are small; spread them out again
        around = hasher.ranges(self.sums, self.first, self.last + MATCH)
        self.keys = hashing.mix(around + (at - self.first).astype(np.uint64))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of the chosen suffixes."""
        first, count = self.first[chosen], self.last[chosen] - self.first[chosen] + 1
        begin = np.cumsum(count) - count
        starts = np.arange(count.sum()) + np.repeat(first - begin, count)
        return starts, self.hasher.ranges(self.sums, starts, starts + MATCH)


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, _Suffixes]]:
    """Suffixes of all texts, slice by slice, so that memory doesn't follow their length."""
    hasher = hashing.RangeHasher(hashing.SPAN + MATCH)
    for low in range(0, len(data) - MATCH + 1, hashing.SPAN):
        part = data[low : low + hashing.SPAN + MATCH - 1]
        # A window is valid if the text that it starts in goes on to its end.
        invalid = np.zeros(len(part) + 1, np.int32)
        ends = offsets[1:] - low
        starts = np.maximum(np.maximum(ends - MATCH + 1, offsets[:-1] - low), 0)
        inside = (ends > 0) & (starts < len(part)) & (starts < ends)
        np.add.at(invalid, starts[inside], 1)
        np.add.at(invalid, np.minimum(ends[inside], len(part)), -1)
        valid = (np.cumsum(invalid) == 0)[: len(part) - MATCH + 1]
        if valid.any():
            yield low, _Suffixes(part, valid, hasher)


def _distinct(keys: list[np.ndarray], others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the other value of each and whether it stood there repeatedly."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    own, first, counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
    return own, np.concatenate(others)[first], counts > 1


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that some 200-byte string found elsewhere covers.

    Texts are taken as UTF-8 bytes, a null text as none. Strings are compared within and
    across documents, may overlap, and are judged on the input: all copies go, the first
    included. Returns ``doc_id``, the ``kept`` bytes (which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of unbroken runs removed.
    Shorter texts stay whole. Rows that repeat an id are separate documents; rows
    without an id are left out, and so are columns other than ``doc_id`` and ``text``.
    """
    prepare_session(docs.sparkSession)
    blocks, parts = key_exchange.in_blocks(docs)

    def owner(values: np.ndarray) -> np.ndarray:
        return (values % np.uint64(parts)).astype(np.int32)

    def send_suffixes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [part for _, part in _slices(*hashing.joined_texts(table.column("text")))]
        keys, leads, repeated = _distinct([x.keys for x in found], [x.leads for x in found])
        notes = (leads >> _LEAD_SHIFT << np.uint64(1)).astype(np.uint32) | repeated
        return key_exchange.packed(key[0].as_py(), owner(leads), keys, notes)

    def match_suffixes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = list(key_exchange.messages(table, np.uint64, np.uint32))
        index = LevelledSuffixes()
        for block, keys, notes in own:
            index.add(block, keys, (notes & 1).astype(bool), notes >> 1)
        held, repeated, first, leads = index.merged()
        _, where, counts = np.unique(leads, return_inverse=True, return_counts=True)
        diverging = counts[where] > 1
        answers = []
        for block, keys, _ in own:
            at = np.searchsorted(held, keys)
            compare = diverging[at] & (~repeated[at] | (first[at] == block))
            notes = (repeated[at] * REPEATED + compare * COMPARE).astype(np.uint8)
            told = notes > 0
            part = np.full(told.sum(), key[0].as_py(), np.int32)
            answers.append(key_exchange.packed(block, part, keys[told], notes[told]))
        return pa.concat_tables(answers)

    def notes_on(suffixes: _Suffixes, keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(suffixes.keys), np.uint8)
        if len(keys):
            at = np.searchsorted(keys, suffixes.keys)
            at[at == len(keys)] = 0
            same = keys[at] == suffixes.keys
            found[same] = notes[at[same]]
        return found

    def read_notes(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        own = list(key_exchange.messages(answers, np.uint64))
        keys = np.concatenate([np.zeros(0, np.uint64), *(row[1] for row in own)])
        notes = np.concatenate([np.zeros(0, np.uint8), *(row[2] for row in own)])
        order = np.argsort(keys)
        return keys[order], notes[order]

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, notes = read_notes(answers)
        found = []
        for _, suffixes in _slices(*hashing.joined_texts(table.column("text"))):
            found.append(suffixes.windows(notes_on(suffixes, keys, notes) >= COMPARE)[1])
        windows, _, repeated = _distinct(found, found)
        return key_exchange.packed(key[0].as_py(), owner(windows), windows, repeated)

    def match_windows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = list(key_exchange.messages(table, np.uint64, np.bool_))
        index = LevelledSuffixes()
        for block, keys, repeated in own:
            index.add(block, keys, repeated, keys)
        held, repeated, _, _ = index.merged()
        held = held[repeated]
        return pa.concat_tables(
            key_exchange.packed(block, np.full(len(found), -1, np.int32), found)
            for block, keys, _ in own
            for found in [keys[hashing.contains(held, keys)]]
        )

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = hashing.joined_texts(table.column("text"))
        of_windows = pc.equal(answers.column("part"), -1)
        repeated = key_exchange.all_keys(answers.filter(of_windows), np.uint64)
        keys, notes = read_notes(answers.filter(pc.invert(of_windows)))
        cover = np.zeros(len(data) + 1, np.int32)
        for low, suffixes in _slices(data, offsets):
            told = notes_on(suffixes, keys, notes)
            whole = (told & REPEATED) > 0
            starts, windows = suffixes.windows(told == COMPARE)
            starts = starts[hashing.contains(repeated, windows)]
            np.add.at(cover, np.concatenate([suffixes.first[whole], starts]) + low, 1)
            np.add.at(cover, np.concatenate([suffixes.last[whole], starts]) + low + MATCH, -1)
        gone = np.cumsum(cover[:-1]) > 0
        kept, removed, spans = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = gone[a:b]
            count = int(np.count_nonzero(own))
            kept.append((data[a:b][~own] if count else data[a:b]).tobytes())
            removed.append(count)
            spans.append(int(own[0]) + int(np.count_nonzero(own[1:] > own[:-1])) if count else 0)
        return pa.Table.from_arrays(
            [
                table.column("doc_id").combine_chunks(),
                pa.array(kept, pa.binary()),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
            ],
            schema=RESULT_ARROW,
        )

    by_block = blocks.groupBy("block")
    suffixes = by_block.applyInArrow(send_suffixes, key_exchange.MESSAGE)
    matches = suffixes.groupBy("part").applyInArrow(match_suffixes, key_exchange.MESSAGE)
    windows = by_block.cogroup(matches.groupBy("block")).applyInArrow(send_windows, key_exchange.MESSAGE)
    repeated = windows.groupBy("part").applyInArrow(match_windows, key_exchange.MESSAGE)
    answers = matches.unionByName(repeated)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(remove, RESULT)


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every repeated 200-byte string is removed."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

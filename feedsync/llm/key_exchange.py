"""Find out which fingerprints of a block of documents also occur in other blocks.

Documents are dealt into blocks of bounded number and length. Each block sends its distinct
fingerprints, packed and sorted, to the task that owns their range of values; that task
answers each block with those that matter to it. A fingerprint that a third of all
documents share thus travels once per block, not once per occurrence, and no pairs of
documents are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.tables import texts_of

DOCS_PER_BLOCK = 1024
# A block's working arrays take some 12 times the bytes of its texts.
BYTES_PER_BLOCK = 8 << 20
# Text whose fingerprints one task compares.
BYTES_PER_RANGE = 256 << 20

MESSAGE = "block long, part int, keys binary, notes binary"
MESSAGE_ARROW = pa.schema(
    [("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("notes", pa.binary())]
)


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``block`` of each document, and how many tasks share the fingerprints.

    Blocks hold some DOCS_PER_BLOCK documents or BYTES_PER_BLOCK bytes, whichever is less. A
    document of an eighth of those bytes or more has a block to itself. There is one range of
    fingerprints per shuffle partition, and more if the texts are too long for that.
    """
    texts, length = texts_of(docs), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    count, size = texts.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    blocks = max(1, -(-count // DOCS_PER_BLOCK), -(-size // BYTES_PER_BLOCK))
    alone = -1 - F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1)
    dealt = F.when(length * 8 >= BYTES_PER_BLOCK, alone).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.withColumn("block", dealt), max(partitions, -(-size // BYTES_PER_RANGE))


def packed(block: int, part: np.ndarray, keys: np.ndarray, notes: np.ndarray | None = None) -> pa.Table:
    """One row per part with its keys (and a note on each), in the given order."""
    order = np.argsort(part, kind="stable")
    part, keys = part[order], keys[order]
    notes = None if notes is None else notes[order]
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
    spans = [(a, b) for a, b in zip(edges, edges[1:]) if a < b]
    return pa.Table.from_arrays(
        [
            pa.array([block] * len(spans), pa.int64()),
            pa.array([int(part[a]) for a, _ in spans], pa.int32()),
            pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([None if notes is None else notes[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        schema=MESSAGE_ARROW,
    )


def messages(table: pa.Table, keys: type, notes: type = np.uint8) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(block, keys, notes) of every row, in block order."""
    rows = zip(*(table.column(name).to_pylist() for name in ("block", "keys", "notes")))
    for block, own, note in sorted(rows, key=lambda row: row[0]):
        yield block, np.frombuffer(own, keys), np.frombuffer(note or b"", notes)


def all_keys(table: pa.Table, dtype: type) -> np.ndarray:
    """The keys of all rows of a block's answers, sorted."""
    parts = [np.frombuffer(own, dtype) for own in table.column("keys").to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype)


def sorted_by_id(docs: pa.Table) -> pa.Table:
    return docs.sort_by("doc_id") if docs.num_rows else docs

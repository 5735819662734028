"""Fingerprints that stay alike when a text is edited.

Context-triggered piecewise hashing: a rolling hash over seven bytes decides where
pieces end, so an edit moves only the pieces around it. The fingerprint lists a short
hash of every piece at two block sizes, one twice the other. Two fingerprints compare by
edit distance where they share a block size.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.tables import prepare_session, read_table, stored, texts_of

REACH = 7
SMALLEST = 2
PIECES = 64

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_FIELDS = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), *zip(_FIELDS, _TYPES)])


def fingerprint(data: bytes) -> str:
    """``block:pieces:pieces`` with two letters a piece; the second list has twice the block size.

    Pieces average 2^block bytes. The block follows from the length and is halved while
    fewer than 32 pieces come out. From the 64th piece on, the rest of the text is one piece.
    """
    block = max(SMALLEST, (max(len(data), 1) // PIECES).bit_length())
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    rolling = np.zeros(max(0, len(data) - REACH + 1), np.uint32)
    for k in range(REACH):
        rolling *= np.uint32(0x01000193)
        rolling += values[k : k + len(rolling)]
    rolling *= np.uint32(0x9E3779B1)
    rolling >>= np.uint32(8)
    cuts = _cuts(rolling, block)
    while len(cuts) < PIECES // 2 - 1 and block > SMALLEST:
        block -= 1
        cuts = _cuts(rolling, block)
    wider = cuts[_at_block(rolling[cuts - REACH], block + 1)]
    return f"{block}:{_pieces(data, cuts)}:{_pieces(data, wider)}"


def _at_block(rolling: np.ndarray, block: int) -> np.ndarray:
    return rolling & np.uint32((1 << block) - 1) == 0


def _cuts(rolling: np.ndarray, block: int) -> np.ndarray:
    return np.flatnonzero(_at_block(rolling, block)) + REACH


def _pieces(data: bytes, cuts: np.ndarray) -> str:
    edges = [0, *cuts[: PIECES - 1].tolist(), len(data)]
    out = []
    for a, b in zip(edges, edges[1:]):
        if a < b:
            value = zlib.crc32(data[a:b])
            out.append(LETTERS[value & 63] + LETTERS[value >> 6 & 63])
    return "".join(out)


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over the number of pieces."""
    one = [a[k : k + 2] for k in range(0, len(a), 2)]
    two = [b[k : k + 2] for k in range(0, len(b), 2)]
    if not one or not two:
        return float(one == two)
    where: dict[str, int] = {}
    for k, piece in enumerate(one):
        where[piece] = where.get(piece, 0) | 1 << k
    # One bit a piece: zeros gather as the longest common subsequence grows.
    full = row = (1 << len(one)) - 1
    for piece in two:
        met = row & where.get(piece, 0)
        row = ((row + met) | (row - met)) & full
    common = len(one) - row.bit_count()
    return 2 * common / (len(one) + len(two))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are: 1 for equal ones, 0 if no block size is shared."""
    if a == b:
        return 1.0
    block_a, narrow_a, wide_a = a.split(":")
    block_b, narrow_b, wide_b = b.split(":")
    step = int(block_a) - int(block_b)
    if step == 0:
        return max(_alike(narrow_a, narrow_b), _alike(wide_a, wide_b))
    if step == 1:
        return _alike(narrow_a, wide_b)
    if step == -1:
        return _alike(wide_a, narrow_b)
    return 0.0


def _compared(text: str, own: str, following: str, next_own: str) -> tuple:
    """The result columns of a text, given the one after it and both fingerprints."""
    third = len(text) // 3
    edited = (text[: len(text) - third] + following[:third]).encode()
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited).hexdigest()
    return len(text), digest, own, changed, likeness(own, changed), likeness(own, next_own)


def _table(rows: list[tuple], *more: pa.Field) -> pa.RecordBatch:
    schema = pa.schema([*RESULT_ARROW, *more])
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a partition with the next; the ends also keep their text."""
    before = None
    edge = pa.field("edge_text", pa.string())
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            own = fingerprint(text.encode())
            if before:
                last_id, last_text, last_own, first = before
                rows.append((last_id, *_compared(last_text, last_own, text, own), last_text if first else None))
            before = doc_id, text, own, before is None
        yield _table(rows, edge)
    if before:
        doc_id, text, own, _ = before
        yield _table([(doc_id, None, None, own, None, None, None, text)], edge)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _table(
            [
                (r["doc_id"], *_compared(r["edge_text"], r["fingerprint"], r["next_text"], r["next_fingerprint"]))
                for r in batch.to_pylist()
            ]
        )


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last third replaced from the next one.

    The next document is the one with the next smaller id; the smallest is followed by the
    largest. ``near_edited`` and ``near_next`` tell how alike a fingerprint is to that of the
    edited text and of the next document. Null texts count as empty. Rows that repeat an id
    follow each other in any order; rows without an id are left out, and so are other columns.

    Texts move once, into ranges of ids, where neighbours meet. Only the first and the last
    text of each range are looked at again, to join the ranges up.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").desc()
    ordered = texts_of(docs).repartitionByRange(ranges, order).sortWithinPartitions(order)
    found = stored(ordered.mapInArrow(_walk, f"{RESULT}, edge_text string"), "fingerprints")

    edges = found.where("edge_text IS NOT NULL").withColumn("is_last", F.col("n_chars").isNull())
    # At most two rows a range.
    by_id = Window.orderBy(order, "is_last")
    around = edges.select(
        "doc_id", "is_last", F.row_number().over(by_id).alias("place"), F.count("*").over(Window.partitionBy()).alias("places")
    )
    wanted = around.where("is_last").select("doc_id", (F.col("place") % F.col("places") + 1).alias("place"))
    following = around.select("place", F.col("doc_id").alias("next_id"), F.col("is_last").alias("next_is_last"))
    texts = edges.select(
        F.col("doc_id").alias("next_id"), F.col("is_last").alias("next_is_last"),
        F.col("edge_text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"),
    )
    joined = (
        edges.where("is_last").select("doc_id", "edge_text", "fingerprint")
        .join(wanted, "doc_id").join(following, "place").join(texts, ["next_id", "next_is_last"])
        .select("doc_id", "edge_text", "fingerprint", "next_text", "next_fingerprint")
    )
    return found.where("n_chars IS NOT NULL").drop("edge_text").unionByName(joined.mapInArrow(_finish, RESULT))


def edit_resistance_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the fingerprint of each document survives an edit of its last third."""
    return edit_resistance(read_table(spark, folder, "documents"))

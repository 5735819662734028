"""Write token ids as binary files whose document boundaries take a few bits each.

A file holds the ids of consecutive documents back to back. Where each document ends, and
which document it is, are two rising sequences of integers in Elias-Fano form: the low bits of
all values lie packed side by side, and the high bits are written as gaps in unary. The
position of every 512th value in the unary part makes any boundary found in a few steps,
without a table of 64-bit offsets.

Layout, little-endian: ``TOKENS01``, bytes per id (4), documents (4), ids (8), the boundaries,
the document ids less the first one, the first document id (8), and the ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.stretches import encoder_of, share_tokenizer, vocabulary_size
from feedsync.llm.tables import prepare_session, read_table, stored, texts_of

MAGIC = b"TOKENS01"
HEADER = "<8sIIQ"
SEQUENCE_HEADER = "<III"
SAMPLED = 512

# A file is closed once it holds this many ids.
FILE_IDS = 4_000_000

END_OF_DOCUMENT = 2

FILES = "part int, number int, n_docs long, n_ids long, content binary"
FILES_ARROW = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("content", pa.binary())]
)
DOCUMENTS = "part int, number int, place int, doc_id long, start_in_file long, n_tokens long, token_ids binary"
DOCUMENTS_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("place", pa.int32()),
        ("doc_id", pa.int64()),
        ("start_in_file", pa.int64()),
        ("n_tokens", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, lowest first, side by side."""
    return (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).ravel()


def pack_sequence(values: np.ndarray) -> bytes:
    """A non-decreasing sequence of unsigned integers in Elias-Fano form."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
    high[places] = 1
    unary = np.packbits(high, bitorder="little").tobytes()
    low = np.packbits(_bits(values, width), bitorder="little").tobytes()
    return struct.pack(SEQUENCE_HEADER, count, width, len(unary)) + places[::SAMPLED].astype("<u4").tobytes() + unary + low


class PackedSequence:
    """Reads a packed sequence from ``content`` at ``at``; ``end`` is where it stops."""

    def __init__(self, content: bytes, at: int = 0):
        self.count, self.width, n_unary = struct.unpack_from(SEQUENCE_HEADER, content, at)
        n_samples = -(-self.count // SAMPLED)
        at += struct.calcsize(SEQUENCE_HEADER)
        self.samples = np.frombuffer(content, "<u4", n_samples, at)
        at += 4 * n_samples
        self.unary = np.frombuffer(content, np.uint8, n_unary, at)
        at += n_unary
        n_low = -(-self.count * self.width // 8)
        self.low = np.frombuffer(content, np.uint8, n_low, at)
        self.end = at + n_low

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, k: int) -> int:
        """The value at place ``k``, found from the sampled position before it."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        place, missing = int(self.samples[k // SAMPLED]), k % SAMPLED
        at, passed = place // 8, place % 8
        missing += int(self.unary[at] & ((1 << passed) - 1)).bit_count()
        while (ones := int(self.unary[at]).bit_count()) <= missing:
            missing -= ones
            at += 1
        inside = np.flatnonzero(np.unpackbits(self.unary[at : at + 1], bitorder="little"))
        high = at * 8 + int(inside[missing]) - k
        first, last = k * self.width, (k + 1) * self.width
        window = int.from_bytes(self.low[first // 8 : -(-last // 8)].tobytes(), "little")
        return high << self.width | window >> first % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every value."""
        places = np.flatnonzero(np.unpackbits(self.unary, bitorder="little"))[: self.count]
        high = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little")
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return high + bits.reshape(self.count, self.width) @ weights


def pack_file(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray, id_bytes: int) -> bytes:
    """A file of documents in rising order of their ids, ``sizes`` ids each."""
    first = int(doc_ids[0]) if len(doc_ids) else 0
    gaps = doc_ids.astype(np.int64).view(np.uint64) - np.uint64(first & (1 << 64) - 1)
    return b"".join(
        [
            struct.pack(HEADER, MAGIC, id_bytes, len(sizes), len(ids)),
            pack_sequence(np.cumsum(sizes)),
            pack_sequence(gaps),
            struct.pack("<q", first),
            ids.astype(f"<u{id_bytes}").tobytes(),
        ]
    )


class TokenFile:
    """Reads one file's content; each document is found without reading those before it."""

    def __init__(self, content: bytes):
        magic, self.id_bytes, self.n_docs, self.n_ids = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.ends = PackedSequence(content, struct.calcsize(HEADER))
        self.gaps = PackedSequence(content, self.ends.end)
        (self.first,) = struct.unpack_from("<q", content, self.gaps.end)
        self.ids = np.frombuffer(content, f"<u{self.id_bytes}", self.n_ids, self.gaps.end + 8)

    def doc_ids(self) -> np.ndarray:
        return (self.gaps.all() + np.uint64(self.first & (1 << 64) - 1)).view(np.int64)

    def document(self, place: int) -> tuple[int, np.ndarray]:
        """The id of the document at ``place`` and its token ids."""
        start = self.ends[place - 1] if place else 0
        return self.first + self.gaps[place], self.ids[start : self.ends[place]]


def write_token_files(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_OF_DOCUMENT, file_ids: int = FILE_IDS
) -> DataFrame:
    """Files of the documents' token ids, each document followed by ``end_id``.

    Documents follow one another by rising ``doc_id`` (repeated ids by text) within a file and
    from file to file, in order of ``part`` and ``number``. A null or empty text has only its
    end id; documents without an id are left out, and so are columns other than ``doc_id`` and
    ``text``. Ids take two bytes each where the vocabulary allows it. Spark has no writer for
    raw binary files, so the result is a table; its ``content`` is what a file would hold.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shared = share_tokenizer(spark, tokenizer_path)
    id_bytes = 2 if max(vocabulary_size(shared), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared)
        number, held = 0, []

        def file(part: int) -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(own) for own in zip(*held))
            content = pack_file(doc_ids, sizes, ids, id_bytes)
            row = [[part], [number], [len(sizes)], [len(ids)], [content]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, row, FILES_ARROW.types)), schema=FILES_ARROW)

        part = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            ids, edges = encoder.encode(batch.column("text"))
            ids = np.insert(ids, edges[1:], end_id).astype(np.uint32)
            edges = edges + np.arange(len(edges))
            doc_ids = batch.column("doc_id").to_numpy()
            begin = 0
            while begin < len(doc_ids):
                room = file_ids - sum(len(own[2]) for own in held)
                upto = int(np.searchsorted(edges, edges[begin] + room))
                upto = min(max(upto, begin + 1), len(doc_ids))
                held.append((doc_ids[begin:upto], np.diff(edges[begin : upto + 1]), ids[edges[begin] : edges[upto]]))
                begin = upto
                if sum(len(own[2]) for own in held) >= file_ids:
                    yield file(part)
                    number, held = number + 1, []
        if held:
            yield file(part)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(write, FILES)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: its id, where it starts in its file, and its ids.

    ``token_ids`` holds little-endian unsigned 32-bit integers, whatever width the file uses.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(k).to_pylist() for k in ("part", "number", "content"))):
                file = TokenFile(content)
                ends = np.concatenate([[0], file.ends.all().astype(np.int64)])
                ids = file.ids.astype("<u4")
                cut = pa.Array.from_buffers(
                    pa.large_binary(), file.n_docs, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(file.n_docs, part, np.int32)),
                        pa.array(np.full(file.n_docs, number, np.int32)),
                        pa.array(np.arange(file.n_docs, dtype=np.int32)),
                        pa.array(file.doc_ids()),
                        pa.array(ends[:-1]),
                        pa.array(np.diff(ends)),
                        cut.cast(pa.binary()),
                    ],
                    schema=DOCUMENTS_ARROW,
                )

    return files.select("part", "number", "content").mapInArrow(read, DOCUMENTS)


def file_starts(files: DataFrame) -> DataFrame:
    """How many ids all files before each one hold (``part``, ``number``, ``file_start``).

    Sums run within each part first, and then over one row per part.
    """
    sizes = files.select("part", "number", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    return sizes.withColumn("within", within).join(before, "part").select(
        "part", "number", (F.col("part_start") + F.col("within")).alias("file_start")
    )


def token_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to files and report what each document's are in them."""
    files = stored(write_token_files(read_table(spark, folder, "documents")), "token-files")
    found = read_token_files(files).select(
        "part", "number", "doc_id", "start_in_file", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
    start = F.col("file_start") + F.col("start_in_file")
    return found.join(file_starts(files), ["part", "number"]).select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32"
    )

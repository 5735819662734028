"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers see each text with a space before it. Tokens that begin with a space and
start at the same byte in both are anchors: no token crosses them, so they part a document
into windows of a word or so, which can be aligned one by one. The same windows come up again and
again; of a batch of documents, each different pair of id sequences is aligned once.

Counts over the corpus go through blocks of documents. A block lists each pair of ids once,
with the number of its documents that link them, gets the corpus-wide counts of just these
pairs back, and adds them up for its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedsync.llm.hashing import contains, joined_texts
from feedsync.llm.stretches import StretchEncoder, byte_characters, encoder_of, runs_of, share_tokenizer
from feedsync.llm.tables import prepare_session, read_table, stored, texts_of

SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

BYTES_AT_ONCE = 2_000_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = (
    "block string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, link_edges array<long>, link_pairs binary, link_times binary, "
    "pairs array<long>, pair_docs array<long>"
)
LONGS = pa.list_(pa.int64())
BLOCKS_ARROW = pa.schema(
    [
        ("block", pa.string()),
        ("doc_id", LONGS),
        *((name, LONGS) for name in MEASURES),
        ("groups_sha256", pa.list_(pa.string())),
        ("link_edges", LONGS),
        ("link_pairs", pa.binary()),
        ("link_times", pa.binary()),
        ("pairs", LONGS),
        ("pair_docs", LONGS),
    ]
)
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)
RESULT_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.int64()) for name in [*MEASURES, "n_best", "count_sum"]),
        ("groups_sha256", pa.string()),
    ]
)


def default_pieces() -> str:
    """The second tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def share_pieces(spark: SparkSession, path: str | None = None) -> Broadcast:
    with open(path or default_pieces(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceEncoder(StretchEncoder):
    """Token ids of a SentencePiece model, for texts that begin with the space it would add.

    Where no piece runs on from a word into the next, texts are cut before spaces.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [self._bytes(piece) for piece in pieces]
        self.may_cut = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.known, self.known_bytes = {}, 0

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace(SPACE, " ").encode()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(data), bool)
        if self.may_cut:
            begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return begins

    def encode_stretches(self, stretches: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        found = self.model.encode([own[1:].decode() for own in stretches], num_threads=1)
        # The model adds no space to nothing, but one at the end of a text is a token.
        return ((own, ids or [self.model.piece_to_id(SPACE)]) for own, ids in zip(stretches, found))


class Runs:
    """Ids back to back, cut into runs at the given edges."""

    def __init__(self, ids: np.ndarray, edges: np.ndarray):
        self.ids, self.edges = ids, edges

    def __len__(self) -> int:
        return len(self.edges) - 1

    def taken(self, which: np.ndarray) -> Runs:
        starts, sizes = self.edges[which], np.diff(self.edges)[which]
        return Runs(self.ids[runs_of(starts, sizes)], np.append(0, np.cumsum(sizes)))


def distinct_pairs(a: Runs, b: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Where each different pair of runs first occurs, and which of these each pair equals."""
    windows = np.arange(len(a))
    keys = np.full(len(a.ids) + len(b.ids) + len(a), 0xFFFFFFFF, np.uint32)
    keys[np.arange(len(a.ids)) + np.repeat(b.edges[:-1] + windows, np.diff(a.edges))] = a.ids
    keys[np.arange(len(b.ids)) + np.repeat(a.edges[1:] + windows + 1, np.diff(b.edges))] = b.ids
    ends = (a.edges + b.edges + np.arange(len(a) + 1)) * 4
    known = pa.Array.from_buffers(pa.large_binary(), len(a), [None, pa.py_buffer(ends), pa.py_buffer(keys)])
    which = known.dictionary_encode().indices.to_numpy()
    # Numbers are given in order of appearance, so a new largest one is a new pair.
    return np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), which


class Aligner:
    """Tokenises texts both ways and aligns the tokens."""

    def __init__(self, a: StretchEncoder, b: PieceEncoder):
        self.a, self.b = a, b
        to_byte = {character: byte for byte, character in byte_characters().items()}
        vocabulary = a.tokenizer.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(to_byte[c] for c in token)
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b.token_bytes, pa.large_binary())
        self.a_sizes, self.b_sizes = (pc.binary_length(own).to_numpy() for own in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (
            pc.starts_with(own, " ").to_numpy(zero_copy_only=False) for own in (self.a_bytes, self.b_bytes)
        )
        # How each id is written in a group, by whether it ends its side of the group.
        a_texts = [f"{i}{sign}" for i in range(len(a_bytes)) for sign in ",|"]
        self.written = pa.array(a_texts + [f"{i}{sign}" for i in range(len(b.token_bytes)) for sign in ",;"], pa.large_binary())
        self.first_b = len(a_texts)

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and edges of both tokenizers, and which texts both give back byte for byte."""
        plain = pc.fill_null(texts.cast(pa.large_string()), "")
        nothing = pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), plain, nothing)
        a_ids, a_edges = self.a.encode(spaced)
        b_ids, b_edges = self.b.encode(spaced)
        whole, offsets = joined_texts(spaced)
        good = np.diff(offsets) > 1
        for ids, edges, token_bytes in ((a_ids, a_edges, self.a_bytes), (b_ids, b_edges, self.b_bytes)):
            back, ends = joined_texts(token_bytes.take(pa.array(ids)))
            ends = ends[edges]
            for k in range(len(good)):
                good[k] &= np.array_equal(back[ends[k] : ends[k + 1]], whole[offsets[k] : offsets[k + 1]])
        a_counts, b_counts = np.diff(a_edges), np.diff(b_edges)
        return (
            a_ids[np.repeat(good, a_counts)],
            np.append(0, np.cumsum(a_counts * good)),
            b_ids[np.repeat(good, b_counts)],
            np.append(0, np.cumsum(b_counts * good)),
            good,
        )

    def _aligned(self, a: Runs, b: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Per window its number of groups, the ends of its links, the links, and its groups in writing."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a.ids]), np.cumsum(self.b_sizes[b.ids])
        window_ends = a_ends[a.edges[1:] - 1]
        a_last, b_last = contains(b_ends, a_ends), contains(a_ends, b_ends)
        shared = a_ends[a_last]
        n_groups = np.diff(np.searchsorted(shared, window_ends, "right"), prepend=0)
        # Between two neighbouring ends of either tokenizer lies one token of each.
        either = np.sort(np.concatenate([a_ends, b_ends[~b_last]]), kind="stable")
        left, right = a.ids[np.searchsorted(a_ends, either)], b.ids[np.searchsorted(b_ends, either)]
        links = left.astype(np.int64) << 32 | right.astype(np.int64)
        # Written down, a group's first ids come before its second ones.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        groups = np.arange(len(shared))
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        a_places = np.arange(len(a.ids)) + np.searchsorted(b_group, groups)[a_group]
        b_places = np.arange(len(b.ids)) + np.searchsorted(a_group, groups, "right")[b_group]
        order[a_places] = a.ids.astype(np.int64) * 2 + a_last
        order[b_places] = b.ids.astype(np.int64) * 2 + b_last + self.first_b
        text, edges = joined_texts(self.written.take(pa.array(order)))
        cuts = edges[a.edges + b.edges]
        written = pa.Array.from_buffers(pa.large_binary(), len(a), [None, pa.py_buffer(cuts), pa.py_buffer(text)])
        return n_groups, np.searchsorted(either, window_ends, "right"), links, written

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Measures and group digests per text, and per link its text and its pair of ids.

        Texts are taken a few at a time, as the tokens need far more memory than the texts.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1
        edges = [0, *cuts.tolist(), len(texts)]
        found = [self._align(texts.slice(a, b - a)) for a, b in zip(edges, edges[1:])]
        measures, digests, docs, pairs = zip(*found)
        return (
            {name: np.concatenate([own[name] for own in measures]) for name in MEASURES},
            list(chain.from_iterable(digests)),
            np.concatenate([own + first for own, first in zip(docs, edges)]),
            np.concatenate(pairs),
        )

    def _align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        a_ids, a_edges, b_ids, b_edges, good = self._tokens(texts)
        a_starts = np.append(0, np.cumsum(self.a_sizes[a_ids]))
        b_starts = np.append(0, np.cumsum(self.b_sizes[b_ids]))
        # Texts begin with a space in both, so every text begins at an anchor.
        anchors = a_starts[:-1][self.a_spaced[a_ids]]
        anchors = anchors[contains(b_starts[:-1][self.b_spaced[b_ids]], anchors)]
        a = Runs(a_ids, np.append(np.searchsorted(a_starts, anchors), len(a_ids)))
        b = Runs(b_ids, np.append(np.searchsorted(b_starts, anchors), len(b_ids)))
        edges = np.searchsorted(a.edges, a_edges)
        if len(a):
            first, which = distinct_pairs(a, b)
            groups, link_ends, links, written = self._aligned(a.taken(first), b.taken(first))
        else:
            which, groups, link_ends, links = (np.zeros(0, np.int64) for _ in range(4))
            written = pa.array([], pa.large_binary())

        sizes = np.diff(link_ends, prepend=0)
        link_edges = np.append(0, np.cumsum(sizes[which]))[edges]
        group_edges = np.append(0, np.cumsum(groups[which]))[edges]
        measures = {
            "n_a": np.diff(a_edges),
            "n_b": np.diff(b_edges),
            "n_groups": np.diff(group_edges),
            "n_links": np.diff(link_edges),
        }
        text, text_edges = joined_texts(written.take(pa.array(which)))
        text_edges = text_edges[edges]
        digests = [
            hashlib.sha256(text[i : j - 1]).hexdigest() if ok else ""
            for i, j, ok in zip(text_edges.tolist(), text_edges[1:].tolist(), good)
        ]
        pairs = links[runs_of((link_ends - sizes)[which], sizes[which])]
        return measures, digests, np.repeat(np.arange(len(good)), measures["n_links"]), pairs


def _block(name: str, doc_ids: pa.Array, aligned: tuple) -> pa.RecordBatch:
    measures, digests, docs, pairs = aligned
    distinct, which = np.unique(pairs, return_inverse=True)
    links, times = np.unique(docs.astype(np.uint64) << np.uint64(32) | which.astype(np.uint64), return_counts=True)
    link_pairs = (links & np.uint64(0xFFFFFFFF)).astype("<u4")
    link_edges = np.searchsorted(links >> np.uint64(32), np.arange(len(doc_ids) + 1, dtype=np.uint64))
    row = [
        name,
        doc_ids,
        *(measures[key] for key in MEASURES),
        digests,
        link_edges,
        link_pairs.tobytes(),
        times.astype("<u4").tobytes(),
        distinct,
        np.bincount(link_pairs, minlength=len(distinct)),
    ]
    return pa.RecordBatch.from_arrays([pa.array([own], t) for own, t in zip(row, BLOCKS_ARROW.types)], schema=BLOCKS_ARROW)


def aligned_blocks(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Blocks of aligned documents, each a row; ``pairs`` are ids as first * 2^32 + second."""
    spark = docs.sparkSession
    prepare_session(spark)
    a, b = share_tokenizer(spark, a_path), share_pieces(spark, b_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept beside the first tokenizer, the aligner outlives the task as well.
        aligner = a.value.setdefault("aligner", None) or Aligner(encoder_of(a), PieceEncoder(b.value))
        a.value["aligner"] = aligner
        for k, batch in enumerate(batches):
            if batch.num_rows:
                name = f"{batch.column('part')[0]}-{k}"
                yield _block(name, batch.column("doc_id"), aligner.align(batch.column("text")))

    return texts_of(docs).withColumn("part", F.spark_partition_id()).mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Per pair of ids, how many documents link it, and whether no other pair of its first id has more.

    The window holds one first id's pairs, at most as many as the second vocabulary has tokens.
    """
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("own")).select("own.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "docs", (F.col("docs") == most).alias("best"))


def _summed(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Corpus-wide counts added up for each document of one block."""
    if not blocks.num_rows:
        return RESULT_ARROW.empty_table()
    row = {name: blocks.column(name)[0] for name in blocks.column_names}
    place = counts.column("place").to_numpy()
    docs, best = np.zeros(len(place) + 1, np.int64), np.zeros(len(place) + 1, np.int64)
    docs[place], best[place] = counts.column("docs").to_numpy(), counts.column("best").to_numpy()
    pairs, times = (np.frombuffer(row[name].as_py(), "<u4") for name in ("link_pairs", "link_times"))
    edges = row["link_edges"].values.to_numpy()

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values[pairs] * times.astype(np.int64)))
        return sums[edges[1:]] - sums[edges[:-1]]

    known = {name: row[name].values for name in ["doc_id", *MEASURES, "groups_sha256"]}
    added = {"n_best": pa.array(total(best)), "count_sum": pa.array(total(docs))}
    return pa.Table.from_pydict(known | added).select(RESULT_ARROW.names).cast(RESULT_ARROW)


def aligned(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``a_path`` names a byte-level BPE for the tokenizers library, ``b_path`` a SentencePiece
    model. Per document: ``n_a`` and ``n_b`` tokens; ``n_groups``, the parts between bytes where
    tokens of both end; ``n_links``, the pairs of tokens that share bytes; ``n_best``, the links
    whose pair of ids is linked in as many documents as any pair of the same first id;
    ``count_sum``, the documents that link a link's pair of ids, added up over the links; and
    ``groups_sha256``, a digest of the groups' ids.

    Documents that are null or empty, or that a tokenizer doesn't give back byte for byte, have
    no tokens: zeros and an empty digest. Repeated rows count as documents of their own; rows
    without an id are left out, and so are columns other than ``doc_id`` and ``text``.
    """
    blocks = stored(aligned_blocks(docs, a_path, b_path), "aligned-blocks")
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(blocks), "pair").select("asker", "place", "docs", "best")
    own = blocks.drop("pairs", "pair_docs")
    return own.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_summed, RESULT)


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line up the tokens that a byte-level BPE and a SentencePiece model make of each document."""
    return aligned(read_table(spark, folder, "documents"))

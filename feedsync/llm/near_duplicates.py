"""Group documents whose sets of five-word shingles are at least 75 % alike.

SuperMinHash signatures: each shingle visits the slots of a signature in an order of its
own and offers a rank that grows with every step, so that signatures vary less than with
independent hashes and most shingles may stop after a step or two. Banding brings documents
with like signatures together, full sets decide which of them are linked, and union-find
joins the links into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import hashing
from feedsync.llm.components import smallest_reachable
from feedsync.llm.tables import prepare_session, read_table, stored, texts_of

SHINGLE = 5
# Linked if 100 * common >= PERCENT * union.
PERCENT = 75

# A pair at 75 % shares none of the 32 bands of 4 slots once in 190,000 times.
SLOTS = 128
BAND = 4
RANK_BITS = np.uint32(24)
ORDERS = 4096

# Candidates compared in one go, and the bytes of their texts; larger groups are cut into parts.
GROUP_DOCS = 4096
GROUP_BYTES = 16 << 20
# The rows of one group are counted and looked up in so many shares.
SHARES = 64

SIGNATURES = "doc_id long, content binary, n_shingles long, n_bytes long, bands array<long>"
SIGNATURES_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("content", pa.binary()),
        ("n_shingles", pa.int64()),
        ("n_bytes", pa.int64()),
        ("bands", pa.list_(pa.int64())),
    ]
)
LINKS = "a long, b long"
LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """One sorted array of distinct shingles per text.

    A text of fewer than five words has its whole sequence as its one shingle.
    """
    data = hashing.LOWER[data]
    starts, ends, first = hashing.word_bounds(data, offsets)
    words = hashing.word_hashes(data, starts, ends, hashing.RangeHasher(min(len(data), hashing.SPAN)))
    windows = hashing.window_hashes(words, SHINGLE)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(windows[a : b - SHINGLE + 1]))
        else:
            sets.append(hashing.window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def slot_orders() -> np.ndarray:
    """Random orders of the slots; a shingle's hash picks one."""
    return np.random.default_rng(75).random((ORDERS, SLOTS)).argsort(axis=1).astype(np.int64)


def signatures(sets: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of every set: per slot, the least (step, rank) offered."""
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint32).max, np.uint32)
    flat = out.reshape(-1)
    doc = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for step in range(SLOTS):
        if not len(doc):
            break
        slot = orders[(shingles % np.uint64(ORDERS)).astype(np.int64), step]
        rank = (hashing.mix(shingles + np.uint64(step + 1)) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(flat, doc * SLOTS + slot, np.uint32(step) << RANK_BITS | rank)
        # Later steps offer more than any slot holds once all slots were filled by this one.
        open_docs = np.zeros(len(sets), bool)
        active = np.unique(doc)
        open_docs[active] = out[active].max(axis=1) >= np.uint32(step + 1) << RANK_BITS
        left = open_docs[doc]
        doc, shingles = doc[left], shingles[left]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of slots, different for equal slots of different bands."""
    slots = signature.reshape(len(signature), -1, BAND).astype(np.uint64)
    keys = np.arange(slots.shape[1], dtype=np.uint64)[None, :].repeat(len(signature), 0)
    for k in range(BAND):
        keys = hashing.mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = slot_orders()
    for batch in batches:
        data, offsets = hashing.joined_texts(batch.column("text"))
        sets = shingle_sets(data, offsets)
        keys = band_keys(signatures(sets, orders))
        content = [
            hashlib.md5(b" ".join(data[a:b].tobytes().lower().split())).digest() if len(own) else None
            for a, b, own in zip(offsets[:-1], offsets[1:], sets)
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(content, pa.binary()),
                pa.array(list(map(len, sets)), pa.int64()),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([k if len(own) else None for k, own in zip(keys, sets)], pa.list_(pa.int64())),
            ],
            schema=SIGNATURES_ARROW,
        )


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets, enough to connect all that any links connect.

    One set, the one that shares most with the others, is compared with all of them. Pairs
    within what it links need no comparison; every set outside is then compared with all.
    """
    sizes = np.array(list(map(len, sets)))
    member = np.repeat(np.arange(len(sets)), sizes)
    names, where = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(where, kind="stable")
    holders, counts = member[order], np.bincount(where, minlength=len(names))
    begins = np.cumsum(counts) - counts
    own = np.split(where, np.cumsum(sizes)[:-1])

    def alike(k: int) -> np.ndarray:
        count = counts[own[k]]
        at = np.arange(count.sum()) + np.repeat(begins[own[k]] - (np.cumsum(count) - count), count)
        common = np.bincount(holders[at], minlength=len(sets))
        found = 100 * common >= PERCENT * (sizes + sizes[k] - common)
        found[k] = False
        return np.flatnonzero(found)

    centre = int(np.argmax([counts[w].sum() / max(1, len(w)) for w in own]))
    around = alike(centre)
    links = [(centre, int(j)) for j in around]
    apart = np.ones(len(sets), bool)
    apart[centre] = apart[around] = False
    for k in np.flatnonzero(apart):
        links += [(int(k), int(j)) for j in alike(k)]
    return links


def _spanning(ids: list[int], links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union-find: one link from each document to the smallest one it is joined with."""
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        a, b = find(ids[a]), find(ids[b])
        root[max(a, b)] = min(a, b)
    return [(i, find(i)) for i in ids if find(i) != i]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each group; rows come ordered by ``group``."""

    def flush(group: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group)
        ids = table.column("doc_id").to_pylist()
        found = _spanning(ids, linked(shingle_sets(*hashing.joined_texts(table.column("text")))))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*found)], schema=LINKS_ARROW)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("group").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
        for a, b in zip(edges, edges[1:]):
            if held and a < b and held[-1].column("group")[0].as_py() != groups[a]:
                yield from flush(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield from flush(held)


def _parts(members: DataFrame, name: str, least: int) -> DataFrame:
    """Into how many parts (``name``) each group is cut, where they are at least ``least``.

    Parts are bounded in documents and bytes. There is a row per ``head`` and ``share``, so that
    looking up a group with very many rows is spread over tasks.
    """
    sizes = members.groupBy("head").agg(F.count("*").alias("docs"), F.sum("n_bytes").alias("bytes"))
    parts = F.ceil(F.greatest(F.col("docs") / GROUP_DOCS, F.col("bytes") / GROUP_BYTES))
    found = sizes.select("head", parts.alias(name)).where(F.col(name) >= least)
    return found.withColumn("share", F.explode(F.expr(f"sequence(0L, {SHARES - 1}L)")))


def candidates(signed: DataFrame) -> DataFrame:
    """Documents that share a band: ``head``, ``doc_id``, ``n_bytes``, ``share``, ``parts``, ``part``.

    Documents in a band are grouped under its smallest id, so groups overlap little. Most
    groups have one part.
    """
    bands = signed.select("doc_id", "n_bytes", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    shared = stored(shared.where("head < last").select("band", "head"), "bands")
    members = bands.join(shared, "band").select("head", "doc_id", "n_bytes").distinct()
    members = stored(members.withColumn("share", F.expr(f"pmod(xxhash64(doc_id), {SHARES}L)")), "candidates")
    cut = members.join(_parts(members, "parts", 2), ["head", "share"], "left").fillna(1, "parts")
    return cut.withColumn("part", F.expr("pmod(xxhash64(doc_id, 'part'), parts)"))


def compared(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join what is alike within each ``group`` of ``doc_id``."""
    shuffles = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Candidates grow with the corpus, so they are never broadcast, however few there are.
    grouped = texts.join(groups.hint("merge"), "doc_id").repartition(shuffles, "group").sortWithinPartitions("group")
    return grouped.select("group", "doc_id", "text").mapInArrow(_link, LINKS)


def links_between(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) enough to connect all candidates that any links connect.

    The document that heads a group joins each of its parts, so all that is tied to it there is
    connected across parts. Only the documents that are not tied to it meet the other parts.
    """
    cut = members.where("parts > 1")
    heads = cut.where("doc_id = head").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1L)")))
    first = members.where("parts = 1 OR doc_id <> head").unionByName(heads)
    found = stored(compared(texts, first.select(F.xxhash64("head", "part").alias("group"), "doc_id")), "links")

    tied = found.select(F.col("a").alias("doc_id"), F.col("b").alias("head"))
    apart = stored(cut.where("doc_id <> head").join(tied, ["doc_id", "head"], "left_anti"), "apart")
    if apart.isEmpty():
        return found
    blocks = _parts(apart, "blocks", 1)
    visitors = apart.join(blocks, ["head", "share"]).select(
        "head",
        "doc_id",
        F.expr("pmod(xxhash64(doc_id, 'block'), blocks)").alias("block"),
        F.explode(F.expr("filter(sequence(0L, parts - 1L), p -> p <> part)")).alias("part"),
    )
    hosts = cut.join(blocks, ["head", "share"]).select(
        "head", "doc_id", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), "part"
    )
    met = visitors.unionByName(hosts).select(F.xxhash64("head", "block", "part").alias("group"), "doc_id")
    return found.unionByName(compared(texts, met))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Null,
    empty and blank texts have no shingles and are linked with nothing. Copies are compared
    once, through the one with the smallest id. Rows that repeat an id are returned as often,
    each with the group of its own text. Rows without an id are left out, and so are columns
    other than ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    texts = texts_of(docs)
    signed = stored(texts.mapInArrow(_sign, SIGNATURES), "signatures")
    copies = signed.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    copies = stored(copies, "copies")
    firsts = signed.join(copies, (signed["content"] == copies["content"]) & (signed["doc_id"] == copies["first_id"]))
    links = links_between(texts, candidates(firsts.select("doc_id", "n_bytes", "bands")))
    reached = smallest_reachable(links)

    heads = copies.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "content", F.coalesce("component", "first_id").alias("head")
    )
    return signed.join(heads, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )

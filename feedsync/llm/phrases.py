"""Find word sequences that belong together, with associative next-word counters.

Each phrase of up to three words keys a stripe: the words that follow it, with their counts.
Tasks build stripes for their own documents, and stripes of the same phrase merge by adding up
their entries. A merged stripe holds the counts of all extensions of its phrase, and so the
most frequent extension, which may make the phrase redundant. A phrase's own total is its entry
in the stripe of the phrase one word shorter.

A phrase is never more frequent than its parts, so longer stripes are built only where the
shorter phrases are frequent enough. What the tasks need to know of those is a bitmap of fixed
size: a phrase that shares another's bit is counted in vain, none is missed.

A common word is followed by very many others. Its stripe is therefore dealt over several
tasks by the next word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.hashing import LOWER, SPAN, RangeHasher, joined_texts, mix, word_bounds, word_hashes
from feedsync.llm.tables import prepare_session, read_table, stored

LEAST_COUNT = 30
SUBSUMED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

# These end a piece of text, and no phrase runs across them: . , ; : ! ? and line breaks.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

# Bits of the bitmap of frequent phrases: 8 MB, whatever the corpus holds.
BITMAP_BITS = 26
BUCKET_BITS = 15

SUBSTRIPES = 16
WORDS_AT_ONCE = 1 << 20
ENTRIES_HELD = 3_000_000
WORDS_PER_PART = 2_000_000

WORDS = "lang string, word string, hash long, id long, count long"
WORDS_ARROW = pa.schema(
    [("lang", pa.string()), ("word", pa.string()), ("hash", pa.int64()), ("id", pa.int64()), ("count", pa.int64())]
)
STRIPES = "part int, prefix long, nexts binary, counts binary"
STRIPES_ARROW = pa.schema([("part", pa.int32()), ("prefix", pa.int64()), ("nexts", pa.binary()), ("counts", pa.binary())])
EXTENSIONS = "prefix long, next long, id long, count long"
EXTENSIONS_ARROW = pa.schema([(name, pa.int64()) for name in ("prefix", "next", "id", "count")])

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The id of the phrase that ``word`` makes of the phrase ``prefix``."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + word)


class Words:
    """The words of a batch: where they lie, their hashes, and the piece each belongs to."""

    def __init__(self, batch: pa.RecordBatch, hasher: RangeHasher):
        data, offsets = joined_texts(batch.column("text"))
        self.data = LOWER[data]
        self.starts, self.ends, firsts = word_bounds(self.data, offsets, BETWEEN_WORDS)
        self.hashes = word_hashes(self.data, self.starts, self.ends, hasher)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        self.piece = np.cumsum(ENDS_PIECE[self.data])[self.starts] + doc
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        seeds = [int.from_bytes(hashlib.sha256(own.encode()).digest()[:8], "little") for own in self.langs]
        self.lang = langs.indices.to_numpy()[doc]
        # A language is the phrase without words that its first words extend.
        self.ids = extended(np.array(seeds, np.uint64)[self.lang], self.hashes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word with its count, and a row without a word for each language's total."""
    hasher = RangeHasher(SPAN)
    for batch in batches:
        words = Words(batch, hasher)
        ids, at, counts = np.unique(words.ids, return_index=True, return_counts=True)
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        totals = np.bincount(words.lang, minlength=len(words.langs))
        empty = [None] * len(totals)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([words.langs[k] for k in words.lang[at]] + words.langs, pa.string()),
                pa.array(texts + empty, pa.string()),
                pa.array([*words.hashes[at].view(np.int64).tolist(), *empty], pa.int64()),
                pa.array([*ids.view(np.int64).tolist(), *empty], pa.int64()),
                pa.array(np.append(counts, totals)),
            ],
            schema=WORDS_ARROW,
        )


def _merged(entries: list[Entries]) -> Entries:
    """Add up the counts of equal prefixes and next words; sorted by both."""
    prefix, word, count = (np.concatenate(own) for own in zip(*entries))
    order = np.lexsort((word, prefix))
    prefix, word = prefix[order], word[order]
    new = np.ones(len(prefix), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    return prefix[first], word[first], np.add.reduceat(count[order], first) if len(first) else count


def _followed(words: Words, frequent: np.ndarray, longer: bool) -> Iterator[Entries]:
    """Stripe entries of single words, or with ``longer`` of two and of three words.

    All words, or all pairs, of a counted phrase have their bits in ``frequent``.
    """

    def known(ids: np.ndarray) -> np.ndarray:
        bits = ids >> np.uint64(64 - BITMAP_BITS)
        return (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def entries(prefix: np.ndarray, word: np.ndarray, ok: np.ndarray) -> Entries:
        return _merged([(prefix[ok], word[ok], np.ones(int(ok.sum()), np.int64))])

    for low in range(0, len(words.hashes), WORDS_AT_ONCE):
        # Three more words than phrases start here complete the last ones.
        span = slice(low, low + WORDS_AT_ONCE + 3)
        ids, hashes, piece = words.ids[span], words.hashes[span], words.piece[span]
        starts = np.arange(len(ids)) < WORDS_AT_ONCE
        joined = piece[1:] == piece[:-1]
        if not longer:
            ok = known(ids)
            yield entries(ids[:-1], hashes[1:], joined & ok[:-1] & ok[1:] & starts[:-1])
            continue
        pairs = extended(ids[:-1], hashes[1:])
        ok = joined & known(pairs)
        triple = ok[:-1] & ok[1:]
        yield entries(pairs[:-1], hashes[2:], triple & starts[:-2])
        triples = extended(pairs[:-1], hashes[2:])
        yield entries(triples[:-1], hashes[3:], triple[:-1] & triple[1:] & starts[:-3])


def _stripes(entries: list[Entries], parts: int) -> pa.RecordBatch:
    """One row per stripe, or part of a stripe, and the task that merges it."""
    prefix, word, count = _merged(entries)
    part = (mix(prefix + word % np.uint64(SUBSTRIPES)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((prefix, part))
    prefix, word, count, part = prefix[order], word[order], count[order], part[order]
    new = np.ones(len(prefix), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    edges = np.append(first, len(prefix))

    def packed(values: np.ndarray) -> pa.Array:
        offsets = (edges * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    columns = [pa.array(part[first]), pa.array(prefix[first].view(np.int64)), packed(word), packed(count.astype("<i8"))]
    return pa.RecordBatch.from_arrays(columns, schema=STRIPES_ARROW)


def _add_up(least: int):
    def run(stripes: pa.Table) -> pa.Table:
        """Merge the stripes of one part and keep the extensions that occur often enough."""
        nexts, _ = joined_texts(stripes.column("nexts"))
        counts, offsets = joined_texts(stripes.column("counts"))
        prefix = np.repeat(stripes.column("prefix").to_numpy().view(np.uint64), np.diff(offsets) // 8)
        prefix, word, count = _merged([(prefix, nexts.copy().view(np.uint64), counts.copy().view(np.int64))])
        often = count >= least
        prefix, word, count = prefix[often], word[often], count[often]
        columns = [prefix.view(np.int64), word.view(np.int64), extended(prefix, word).view(np.int64), count]
        return pa.Table.from_arrays(list(map(pa.array, columns)), schema=EXTENSIONS_ARROW)

    return run


def _bitmap(ids: DataFrame) -> Broadcast:
    """A bit for each phrase id, by its highest bits."""
    slot = F.shiftrightunsigned("id", 64 - BITMAP_BITS)
    position = slot.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))
    buckets = ids.groupBy(F.shiftright(slot, BUCKET_BITS).alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    size = 1 << BUCKET_BITS - 3
    bits = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for row in buckets.toLocalIterator():
        bits[row.bucket * size : (row.bucket + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits)


def _extensions(texts: DataFrame, frequent: DataFrame, parts: int, least: int, longer: bool) -> DataFrame:
    """Frequent extensions of the phrases that ``frequent`` allows, from stripes of all texts."""
    shared = _bitmap(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = RangeHasher(SPAN), []
        for batch in batches:
            held += _followed(Words(batch, hasher), shared.value, longer)
            if sum(len(own[0]) for own in held) > ENTRIES_HELD:
                yield _stripes(held, parts)
                held = []
        if held:
            yield _stripes(held, parts)

    return texts.mapInArrow(run, STRIPES).groupBy("part").applyInArrow(_add_up(least), EXTENSIONS)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words with ``least`` occurrences or more, and words per language.

    The first result has ``lang``, ``words`` (an array) and ``count``, the second ``lang`` and ``n``.
    """
    prepare_session(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    counted = texts.mapInArrow(_count_words, WORDS).groupBy("lang", "word", "hash", "id").agg(F.sum("count").alias("count"))
    known = stored(counted.where((F.col("count") >= least) | F.col("word").isNull()), "words")
    totals = known.where("word IS NULL").select("lang", F.col("count").alias("n"))
    words = known.where("word IS NOT NULL")
    parts = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_PART))

    followers = words.select(F.col("lang").alias("next_lang"), F.col("hash").alias("next"), F.col("word").alias("last"))

    def phrases(extensions: DataFrame, shorter: DataFrame) -> DataFrame:
        named = extensions.join(shorter.select("lang", "words", F.col("id").alias("prefix")), "prefix")
        own = named.join(followers, (named["lang"] == F.col("next_lang")) & (named["next"] == followers["next"]))
        return own.select("lang", F.concat("words", F.array("last")).alias("words"), "id", "count")

    singles = words.select("lang", F.array("word").alias("words"), "id", "count")
    pairs = stored(phrases(_extensions(texts, words, parts, least, longer=False), singles), "word-pairs")
    longer = stored(_extensions(texts, pairs, parts, least, longer=True), "longer-phrases")
    triples = stored(phrases(longer, pairs), "word-triples")
    quadruples = phrases(longer, triples)
    found = singles.unionByName(pairs).unionByName(triples).unionByName(quadruples)
    return found.drop("id"), totals


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    subsumed_percent: int = SUBSUMED_PERCENT,
    top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Each language's phrases of two to four words that stick together most.

    Words are split at spaces and tabs, with A-Z in lower case; no phrase crosses one of
    ``.,;:!?`` or a line break. ``a`` counts a phrase, overlaps included, and ``n`` all words of
    its language. The phrase is cut in two where that gives the lowest
    ``score = 2000000 * a / (l + r)`` (rounded down; the first such cut), with ``l`` and ``r`` the
    counts of both parts. A phrase goes if a longer one that holds it occurs at least
    ``subsumed_percent`` as often. Of the rest, the ``top`` of each language are returned, by
    score, then count, then alphabet.

    A null text is empty and a null language is ``und``; every row counts, repeated ones too.
    """
    found, totals = frequent_phrases(docs, least)
    found = stored(found.withColumn("phrase", F.array_join("words", " ")), "phrases")
    wide = "decimal(38,0)"
    size = F.size("words")
    counts = found.select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), F.col("count").alias("n_part"))

    def looked_up(cuts: DataFrame, side: str, name: str) -> DataFrame:
        same = (cuts["lang"] == counts["part_lang"]) & (cuts[side] == counts["part"])
        return cuts.join(counts, same).drop("part_lang", "part").withColumnRenamed("n_part", name)

    cuts = found.where(size > 1).select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "k",
        F.col("count").alias("a"),
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"),
    )
    cuts = looked_up(looked_up(cuts, "first", "l"), "rest", "r")
    score = F.expr(f"(CAST(2000000 AS {wide}) * a) div (CAST(l AS {wide}) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Of a phrase's words, every shorter run of two or more is a phrase it may subsume.
    inner = found.where(size > 2).select(
        "lang",
        "count",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(words) - 1), n -> "
                "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
            )
        ).alias("phrase"),
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull()
        | (F.lit(100).cast(wide) * F.col("longer") < F.lit(subsumed_percent).cast(wide) * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of the documents that stick together most, by language."""
    return collocations(read_table(spark, folder, "documents"))

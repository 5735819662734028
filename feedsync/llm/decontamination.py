"""Find documents that contain benchmark items, even in another order.

Greedy string tiling: word sequences shared with an item are found through common runs of
five words. Then the longest match that overlaps no earlier one is marked as a tile, again
and again. Matches are found by Karp-Rabin hashes of falling length. What share of the
item the tiles cover tells whether the document gives it away.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import hashing
from feedsync.llm.tables import prepare_session, read_table, texts_of

SHORTEST = 5
FIRST_SEARCH = 20
COVERAGE = 0.6
# Benchmark text sent to the executors at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 * 1024 * 1024

LEAKS = "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long"
LEAKS_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("n_tiles", pa.int64()),
        ("longest_tile", pa.int64()),
    ]
)


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, without regard to ASCII case and punctuation, and where texts begin."""
    data = hashing.LOWER[data]
    starts, ends, first = hashing.word_bounds(data, offsets, hashing.IS_PUNCTUATION)
    return hashing.word_hashes(data, starts, ends, hashing.RangeHasher(min(len(data), hashing.SPAN))), first


def _free_windows(values: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the windows in which no word belongs to a tile."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length]) if len(values) >= length else np.zeros(0, int)
    return hashing.window_hashes(values, length)[starts], starts


def _matches(item: np.ndarray, text: np.ndarray, free: tuple, length: int) -> list[tuple[int, int, int]]:
    """Longest possible matches of at least ``length`` words, as (-words, start in item, in text)."""
    own, starts = _free_windows(item, free[0], length)
    others, places = _free_windows(text, free[1], length)
    order = np.argsort(others, kind="stable")
    others, places = others[order], places[order]
    low, high = np.searchsorted(others, own), np.searchsorted(others, own, "right")
    found = []
    for i, a, b in zip(starts.tolist(), low, high):
        for j in places[a:b].tolist():
            if i and j and free[0][i - 1] and free[1][j - 1] and item[i - 1] == text[j - 1]:
                continue  # part of the match that starts one word earlier
            end = length
            while (
                i + end < len(item) and j + end < len(text) and item[i + end] == text[j + end]
                and free[0][i + end] and free[1][j + end]
            ):
                end += 1
            found.append((-end, i, j))
    return found


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Tiles as (start in item, start in text, words), the longest first."""
    free = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles: list[tuple[int, int, int]] = []
    search = max(shortest, min(FIRST_SEARCH, len(item)))
    while True:
        queue = _matches(item, text, free, search)
        heapq.heapify(queue)
        while queue:
            words, i, j = heapq.heappop(queue)
            both = free[0][i : i - words] & free[1][j : j - words]
            if both.all():
                tiles.append((i, j, -words))
                free[0][i : i - words] = free[1][j : j - words] = False
                continue
            # A longer tile took a part; what is left on either side may still match.
            edges = np.flatnonzero(np.diff(np.concatenate([[0], both.view(np.int8), [0]])))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a >= search:
                    heapq.heappush(queue, (a - b, i + a, j + a))
        if search == shortest:
            return tiles
        search = max(shortest, search // 2)


class Benchmark:
    """Items as word hashes, found by their runs of five words."""

    def __init__(self, ids: list[int], texts: pa.Array):
        values, first = word_values(*hashing.joined_texts(texts))
        self.ids = ids
        self.items = [values[a:b] for a, b in zip(first[:-1], first[1:])]
        runs = [hashing.window_hashes(item, SHORTEST) for item in self.items]
        owner = np.repeat(np.arange(len(runs)), list(map(len, runs)))
        runs = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner = runs[order], owner[order]

    def leaks(self, text: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        """(item id, coverage, tiles, longest tile) of the items that a text gives away."""
        shared = np.unique(runs[hits])
        low, high = np.searchsorted(self.runs, shared), np.searchsorted(self.runs, shared, "right")
        for k in np.unique(np.concatenate([self.owner[a:b] for a, b in zip(low, high)])):
            item = self.items[k]
            met = np.flatnonzero(hashing.contains(shared, hashing.window_hashes(item, SHORTEST)))
            most = len(np.unique(met[:, None] + np.arange(SHORTEST)))
            if most < COVERAGE * len(item):
                continue
            near = text[max(0, hits[0]) : hits[-1] + SHORTEST]
            tiles = greedy_tiles(item, near)
            covered = sum(words for _, _, words in tiles) / len(item)
            if covered >= COVERAGE:
                yield self.ids[k], covered, len(tiles), max(words for _, _, words in tiles)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which tiles cover 60 % of the words or more.

    Words are compared without regard to ASCII case and punctuation; tiles have five words or
    more, so shorter items are never reported. Null and empty texts match nothing, and rows
    without an id are left out on both sides. Rows that repeat an id are reported each.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = int(-(-size // BENCHMARK_BYTES)) or 1
    texts = texts_of(docs)
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        index = Benchmark(part.column("item_id").to_pylist(), part.column("text"))
        leaks = texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), LEAKS)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark: Benchmark = index.value
        for batch in batches:
            values, first = word_values(*hashing.joined_texts(batch.column("text")))
            runs = hashing.window_hashes(values, SHORTEST)
            hits = np.flatnonzero(hashing.contains(benchmark.runs, runs))
            doc = np.searchsorted(first, hits, "right") - 1
            inside = hits + SHORTEST <= first[doc + 1] if len(hits) else np.zeros(0, bool)
            hits, doc = hits[inside], doc[inside]
            rows = []
            for k in np.unique(doc):
                a, b = first[k], first[k + 1]
                own = hits[doc == k] - a
                for leak in benchmark.leaks(values[a:b], runs[a : b - SHORTEST + 1], own):
                    rows.append((batch.column("doc_id")[int(k)].as_py(), *leak))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), LEAKS_ARROW)]
                yield pa.RecordBatch.from_arrays(columns, schema=LEAKS_ARROW)

    return run


def leaked_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give benchmark items away, and how much of each."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

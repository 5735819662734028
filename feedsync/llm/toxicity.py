"""Score texts for toxicity with a classifier learnt from positive and unlabelled texts.

Only toxic texts need confirmed labels. The rest of the training texts are unlabelled and
hold toxic ones too, which the risk estimator takes into account: it subtracts what the
toxic share (the class prior) contributes to the loss on unlabelled texts, and keeps that
difference from falling below zero, where a flexible model would start to overfit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import hashing
from feedsync.llm.tables import prepare_session, read_table, texts_of

# The classifier learns from at most so many toxic and unlabelled texts.
TOXIC_SAMPLE = 3000
UNLABELLED_SAMPLE = 6000
# Rows whose crc32(doc_id as text) leaves 0 modulo FOLDS are held out.
FOLDS = 5

# Texts whose features are listed at a time while learning.
CHUNK = 250

PREFIXES = range(4, 9)
MOST_FEATURES = 4096
STEPS = 400
RATE = 0.05

# Marks the feature "stands in the text at least twice".
TWICE = np.uint64(0x5851F42D4C957F2C)

MODEL = "feature long, weight double"
MODEL_ARROW = pa.schema([("feature", pa.int64()), ("weight", pa.float64())])
BIAS = 0

SCORES = "doc_id long, score double"
SCORES_ARROW = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def features(data: np.ndarray, offsets: np.ndarray, wanted: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs: whole words, and the first 4 to 8 bytes of longer ones.

    Prefixes catch inflected and compound forms. What stands in a text more than once gives a
    second feature. ``wanted`` picks the hashes to keep early.
    """
    data = hashing.LOWER[data]
    starts, ends, first = hashing.word_bounds(data, offsets, hashing.IS_PUNCTUATION)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hasher = hashing.RangeHasher(min(len(data), hashing.SPAN))
    docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in (None, *PREFIXES):
        long = slice(None) if length is None else np.flatnonzero(ends - starts > length)
        a = starts[long]
        values = hashing.word_hashes(data, a, ends if length is None else a + length, hasher)
        values |= np.uint64(1)  # leaves 0 to the bias
        values = hashing.mix(values + np.uint64(length or 0))
        owner = doc[long]
        if wanted:
            kept = wanted(values)
            values, owner = values[kept], owner[kept]
        docs.append(owner)
        found.append(values)
    owner, values = np.concatenate(docs), np.concatenate(found)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    again = np.flatnonzero(new[:-1] & ~new[1:])
    return np.concatenate([owner[new], owner[again]]), np.concatenate([values[new], values[again] ^ TWICE])


def select(owner: np.ndarray, values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features, at most 4096, whose share of toxic texts stands out most from the rest."""
    names, where = np.unique(values, return_inverse=True)
    in_toxic = np.bincount(where, toxic[owner], len(names))
    in_all = np.bincount(where, minlength=len(names))
    n, positive = len(toxic), max(1, int(toxic.sum()))
    share = in_all / n
    spread = np.sqrt(share * (1 - share) * (1 / positive + 1 / max(1, n - positive))) + 1e-9
    lift = (in_toxic / positive - (in_all - in_toxic) / max(1, n - positive)) / spread
    lift[in_toxic < 5] = 0
    best = np.argsort(-lift, kind="stable")[:MOST_FEATURES]
    return np.sort(names[best[lift[best] > 5]])


def fit(owner: np.ndarray, column: np.ndarray, count: int, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative risk with logistic loss.

    ``owner`` and ``column`` list which text has which feature.
    """
    weights = np.zeros(count + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    positives, others = max(1, toxic.sum()), max(1, (~toxic).sum())
    for step in range(1, STEPS + 1):
        margin = np.bincount(owner, weights[column], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_if_clean = np.logaddexp(0, margin)
        clean_risk = loss_if_clean[~toxic].sum() / others - prior * loss_if_clean[toxic].sum() / positives
        slope = np.where(toxic, -prior * chance / positives, chance / others)
        if clean_risk >= 0:
            slope += np.where(toxic, prior * (chance - 1) / positives, 0)
        else:
            slope = -slope  # climb back until the estimate makes sense again
        gradient = np.append(np.bincount(column, slope[owner], count), slope.sum())
        gradient[:-1] += 1e-4 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def learn(texts: pa.Table, prior: float) -> pa.Table:
    """A model table from ``text`` and ``toxic`` (false: unlabelled)."""
    toxic = texts.column("toxic").to_numpy().astype(bool)
    found = []
    for start in range(0, len(toxic), CHUNK):
        owner, values = features(*hashing.joined_texts(texts.column("text").slice(start, CHUNK)))
        found.append(((owner + start).astype(np.int32), values))
    owner, values = (np.concatenate(parts) for parts in zip(*found))
    chosen = select(owner, values, toxic)
    kept = hashing.contains(chosen, values)
    weights = fit(owner[kept], np.searchsorted(chosen, values[kept]), len(chosen), toxic, prior)
    names = np.append(chosen, np.uint64(BIAS)).view(np.int64)
    return pa.Table.from_arrays([pa.array(names), pa.array(weights)], schema=MODEL_ARROW)


class Scorer:
    """Scores texts by the weights of the features they hold."""

    def __init__(self, names: np.ndarray, weights: np.ndarray):
        names = names.view(np.uint64)
        order = np.argsort(names)
        self.names, self.weights = names[order], weights[order]
        self.single = np.unique(np.concatenate([names, names ^ TWICE]))
        self.near = np.zeros(1 << 20, bool)  # a quick first test by the low bits
        self.near[self._low(self.single)] = True

    @staticmethod
    def _low(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << 20) - 1)).astype(np.int64)

    def wanted(self, values: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(self.near[self._low(values)])
        return near[hashing.contains(self.single, values[near])]

    def scores(self, column: pa.Array) -> np.ndarray:
        owner, values = features(*hashing.joined_texts(column), self.wanted)
        known = hashing.contains(self.names, values)
        owner, values = owner[known], values[known]
        margin = np.bincount(owner, self.weights[np.searchsorted(self.names, values)], len(column))
        return 1 / (1 + np.exp(-np.clip(margin + self.weights[0], -30, 30)))


def is_held_out(doc_id="doc_id"):
    """Whether a document belongs to the fold that no label is learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn a model (``feature``, ``weight``) from the labels outside the held-out fold.

    Takes 3,000 documents labelled toxic and 6,000 others at random (by a hash of the id), or
    all if there are fewer; the toxic share among the labels is the class prior. Without any
    toxic label every text scores that prior.
    """
    texts = texts_of(docs)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~is_held_out())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") == 1).alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    prior = min(0.9, max(0.001, toxic / max(1, total)))

    def sample(ids: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        return chosen.withColumn("toxic", F.lit(is_toxic))

    # At most 9,000 ids, so they can be sent to every task that reads texts.
    chosen = sample(known.where("toxic").select("doc_id"), TOXIC_SAMPLE, True).unionByName(
        sample(texts.where(~is_held_out()).select("doc_id"), UNLABELLED_SAMPLE, False)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        if tables:
            ordered = pa.Table.from_batches(tables).sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
            yield from learn(ordered, prior).to_batches()
        else:
            bias = float(np.log(prior / (1 - prior)))
            yield pa.RecordBatch.from_arrays([pa.array([BIAS]), pa.array([bias])], schema=MODEL_ARROW)

    # All tasks read texts; only the sample goes to the one that learns.
    return texts.join(F.broadcast(chosen), "doc_id").repartition(1).mapInArrow(run, MODEL)


def scored(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every document with an id.

    Null and empty texts get the score of a text without any telling feature. A score depends
    on the text alone.
    """
    prepare_session(docs.sparkSession)
    rows = model.toPandas()  # at most 4,097 rows
    names, weights = rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(names, weights)
        for batch in batches:
            scores = pa.array(scorer.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], schema=SCORES_ARROW)

    return texts_of(docs).mapInArrow(run, SCORES)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    scores = scored(docs, train(docs, read_table(spark, folder, "labels")))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

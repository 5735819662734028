"""The toxicity classifier on made-up texts whose toxic words are known."""

from __future__ import annotations

import random
import zlib

import numpy as np

from feedsync.llm import toxicity
from tests.llm.corpus import frame, prose

# Invented words that stand for insults in this test.
INSULTS = ["zorgface", "blaffel", "krunkhead"]


def made_up(count=900):
    rng = random.Random(11)
    rows, toxic = [], {}
    for k in range(count):
        words = prose(rng, rng.randint(5, 120)).split()
        toxic[k] = int(k % 6 == 0)
        if toxic[k]:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
        rows.append((k, " ".join(words)))
    return rows, toxic


def test_held_out_accuracy(spark):
    rows, toxic = made_up()
    labels = spark.createDataFrame([(k, v) for k, v in toxic.items() if k % 2 or v] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    docs = frame(spark, [*rows, (2000, None), (2001, ""), (None, "no id")])
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert len(found) == len(rows) + 2
    assert found[2000] == found[2001] < 0.5
    assert all(0 <= score <= 1 for score in found.values())
    held_out = [k for k in toxic if zlib.crc32(str(k).encode()) % 5 == 0]
    right = np.mean([(found[k] >= 0.5) == bool(toxic[k]) for k in held_out])
    assert len(held_out) > 100 and right > 0.97


def test_without_labels_or_documents(spark):
    rows, _ = made_up(50)
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = frame(spark, rows)
    scores = {r.score for r in toxicity.scored(docs, toxicity.train(docs, no_labels)).collect()}
    assert len(scores) == 1
    empty = frame(spark, [])
    assert toxicity.scored(empty, toxicity.train(empty, no_labels)).collect() == []


def test_the_risk_stays_non_negative():
    """Every text has a feature of its own, so an unchecked model would learn them by heart."""
    toxic = np.arange(200) < 40
    owner = column = np.arange(200)
    weights = toxicity.fit(owner, column, 200, toxic, prior=0.3)
    margin = weights[:-1] + weights[-1]
    risk = np.logaddexp(0, margin[~toxic]).mean() - 0.3 * np.logaddexp(0, margin[toxic]).mean()
    assert risk > -0.1

"""Iterative graph algorithms on the messaging graph, as DataFrame loops.

Each round is a handful of joins and aggregations over the edge and node tables;
the state (one row per node) is checkpointed to the shared checkpoint folder every
round, or every few rounds, which keeps the query plan short and lets a lost executor
recompute from there instead of from the start. Only scalars (a change count, a rank mass)
come back to the driver between rounds.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.session import checkpoint_dir, cut_lineage

log = logging.getLogger(__name__)

# Rounds of the rank between two checkpoints. Each round names the last one's plan twice, so few.
CHECKPOINT_ROUNDS = 4


def message_nodes(messages: DataFrame) -> DataFrame:
    """Every non-NULL sender and receiver id, once."""
    return (
        messages.select(F.col("sender_id").alias("v"))
        .unionByName(messages.select(F.col("receiver_id").alias("v")))
        .where(F.col("v").isNotNull())
        .distinct()
    )


def undirected_edges(messages: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b for every pair of users that exchanged a message."""
    return (
        messages.where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
        .where(F.col("sender_id") != F.col("receiver_id"))
        .select(
            F.least("sender_id", "receiver_id").alias("a"),
            F.greatest("sender_id", "receiver_id").alias("b"),
        )
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation with hooking and pointer jumping: each round every edge
    offers the smaller of its two ends' labels to both ends and to both labels
    (hooking the label trees together), then every node takes its label's label.
    Labels only decrease and always name a node of the same component, so when a
    round changes nothing each component carries its smallest id.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    edges = cut_lineage(edges.select("a", "b"))
    labels = cut_lineage(nodes.select("v", F.col("v").alias("label")))
    for _ in range(max_rounds):
        la = labels.select(F.col("v").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("v").alias("b"), F.col("label").alias("lb"))
        # Edges within one label have nothing to offer any more.
        offers = edges.join(la, "a").join(lb, "b").where("la <> lb").select(
            F.explode(F.array("a", "b", "la", "lb")).alias("v"), F.least("la", "lb").alias("label")
        )
        candidates = offers.unionByName(labels)
        hooked = candidates.groupBy("v").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("v").alias("p"), F.col("label").alias("pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["p"], "left").select(
            "v", F.least(F.col("label"), F.coalesce("pl", F.col("label"))).alias("label")
        )
        new_labels = cut_lineage(jumped)
        old = labels.select(F.col("v"), F.col("label").alias("old"))
        changed = new_labels.join(old, "v").where(F.col("label") != F.col("old")).count()
        labels = new_labels
        if changed == 0:
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def weighted_pagerank(
    nodes: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 10_000,
) -> DataFrame:
    """PageRank over weighted directed edges ``(s, r, w)``; dangling mass is spread evenly.

    rank(v) = (1-d)/N + d * (sum_s rank(s) * w(s,v) / W(s) + D/N), where W(s) is the
    out-weight of s and D the rank held by nodes without out-edges. Rounds continue
    until no rank moves by more than ``tolerance`` relative to its value.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("v"), F.lit(0.0).alias("rank"))
    out_weight = weighted_edges.groupBy("s").agg(F.sum("w").alias("ws"))
    shares = cut_lineage(
        weighted_edges.join(out_weight, "s").select("s", "r", (F.col("w") / F.col("ws")).alias("p"))
    )
    # Laid out by sender once and kept so, edges stay where they are in every round.
    shares = shares.repartition("s").persist(StorageLevel.MEMORY_AND_DISK)
    senders = out_weight.select(F.col("s").alias("v"), F.lit(True).alias("has_out"))
    base = cut_lineage(
        nodes.join(senders, "v", "left").select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    held = ranks = cut_lineage(base.select("v", "has_out", F.lit(1.0 / n).alias("rank")))
    flowing = ranks.where("has_out").agg(F.sum("rank")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        incoming = (
            shares.join(ranks.select(F.col("v").alias("s"), "rank"), "s")
            .groupBy("r")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        spread = (1.0 - damping) / n + damping * (1.0 - flowing) / n
        # The previous rank rides along, so the convergence check needs no join.
        stepped = ranks.join(incoming, ranks["v"] == incoming["r"], "left").select(
            "v",
            "has_out",
            (F.lit(spread) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        # Cached ranks stay laid out by node, like the edges; checkpoints would be dealt anew.
        if round_no % CHECKPOINT_ROUNDS:
            stepped = stepped.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            stepped = cut_lineage(stepped)
        stats = stepped.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("moved"),
            F.sum(F.when(F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("flowing"),
        ).first()
        held.unpersist()
        held, ranks = stepped, stepped.select("v", "has_out", "rank")
        flowing = stats["flowing"] or 0.0
        if stats["moved"] is None or stats["moved"] < tolerance:
            log.info("rank converged after %d rounds", round_no)
            result = cut_lineage(ranks.select("v", "rank"))
            held.unpersist()
            shares.unpersist()
            return result
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")

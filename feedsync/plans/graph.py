"""The messaging graph: who is connected to whom, and who carries influence.

Users are nodes; a stored message links its sender and receiver. Components group
users reachable through any chain of messages (direction ignored); the rank weighs
senders by the messages flowing to them from other well-ranked users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.graph import (
    connected_components,
    message_nodes,
    undirected_edges,
    weighted_pagerank,
)
from feedsync.sources.tables import TableFolder


def messaging_components(messages: DataFrame) -> DataFrame:
    labels = connected_components(message_nodes(messages), undirected_edges(messages))
    return labels.select(F.col("v").alias("user_id"), F.col("label").alias("component_id"))


def sender_rank(messages: DataFrame) -> DataFrame:
    weighted = (
        messages.where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy(F.col("sender_id").alias("s"), F.col("receiver_id").alias("r"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    ranks = weighted_pagerank(message_nodes(messages), weighted)
    return ranks.select(F.col("v").alias("user_id"), "rank")


def messaging_components_job(spark: SparkSession, tables: str) -> DataFrame:
    return messaging_components(TableFolder(spark, tables).stored_messages())


def sender_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    return sender_rank(TableFolder(spark, tables).stored_messages())

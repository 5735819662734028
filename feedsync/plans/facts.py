"""The wide message table that analysts query, written by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.coverage import split_by_coverage
from feedsync.plans.reports import COVERED_SQL
from feedsync.session import scratch_path
from feedsync.sources.tables import TableFolder


def message_facts(messages: DataFrame, users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each message with its UTC date, the profiles of both users, and whether it was covered.

    ``sender_covered`` is true if an Active subscription of the sender held when the message
    went out. There are exactly as many rows as messages: a message is covered or not, however
    many subscriptions cover it, and of stored users that share an id one profile counts.
    Missing users leave their columns NULL.
    """
    covered, uncovered = split_by_coverage(messages, users, subscriptions)
    facts = covered.withColumn("sender_covered", F.lit(True)).unionByName(
        uncovered.withColumn("sender_covered", F.lit(False))
    )
    profiles = users.groupBy("user_id").agg(F.max(F.struct("country", "gender")).alias("profile"))
    for side in ("sender", "receiver"):
        own = profiles.select(
            F.col("user_id").alias(f"{side}_id"),
            F.col("profile.country").alias(f"{side}_country"),
            F.col("profile.gender").alias(f"{side}_gender"),
        )
        facts = facts.join(own, f"{side}_id", "left")
    return facts.select(
        F.to_date("created_at").alias("message_date"),
        "message_id",
        "created_at",
        "sender_id",
        "receiver_id",
        "sender_country",
        "sender_gender",
        "receiver_country",
        "receiver_gender",
        "sender_covered",
    )


def write_by_day(facts: DataFrame, path: str) -> DataFrame:
    """Write ``facts`` to a new folder per ``message_date`` and read them back.

    A reader of one day opens that day's files only. Each day gets few files, and a day too
    large for one task gets several.
    """
    facts.hint("rebalance", F.col("message_date")).write.partitionBy("message_date").parquet(path)
    return facts.sparkSession.read.schema(facts.schema).parquet(path).select(*facts.columns)


def message_facts_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the wide message table to the new folder ``out``, or to one in the shared scratch folder."""
    t = TableFolder(spark, tables)
    facts = message_facts(t.stored_messages(), t.stored_users(), t.stored_subscriptions())
    return write_by_day(facts, out or scratch_path(spark, "message-facts"))


MESSAGE_FACTS_SQL = f"""
SELECT CAST(timezone('UTC', m.created_at) AS DATE) AS message_date, m.message_id, m.created_at, m.sender_id, m.receiver_id,
       s.country AS sender_country, s.gender AS sender_gender, r.country AS receiver_country, r.gender AS receiver_gender,
       coalesce({COVERED_SQL}, false) AS sender_covered
FROM stored_messages m
LEFT JOIN stored_users s ON s.user_id = m.sender_id
LEFT JOIN stored_users r ON r.user_id = m.receiver_id
"""

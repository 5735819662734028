"""Flag streamed messages whose sender holds no covering Active subscription.

The stored users and subscriptions are a fixed lookup: the stream is anti-joined
with each sender's Active periods on the sender id, with the send time inside the
period as a residual test. Spark plans this as a stream–static join, so every
micro-batch meets the lookup without any per-stream state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions import parse_feed_id, parse_feed_time
from feedsync.operators.coverage import active_only
from feedsync.session import cut_lineage


def sender_periods(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct Active periods per sender id (static lookup)."""
    periods = (
        active_only(subscriptions)
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("user_key", "start_date", "end_date")
    )
    owners = users.select("user_id", "user_key").where(
        F.col("user_id").isNotNull() & F.col("user_key").isNotNull()
    )
    return (
        owners.join(periods, "user_key")
        .select(
            F.col("user_id").alias("p_user"),
            F.col("start_date").alias("p_start"),
            F.col("end_date").alias("p_end"),
        )
        .dropDuplicates()
    )


def uncovered_stream(message_feed: DataFrame, users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Streamed records (typed) sent while no Active subscription covered the sender."""
    typed = message_feed.select(
        parse_feed_id("id").alias("message_id"),
        parse_feed_time("createdAt").alias("created_at"),
        parse_feed_id("senderId").alias("sender_id"),
        parse_feed_id("receiverId").alias("receiver_id"),
        "fetched_at",
    ).where(
        F.col("message_id").isNotNull()
        & F.col("sender_id").isNotNull()
        & F.col("created_at").isNotNull()
    )
    # The lookup is static: materialise it once instead of recomputing it per micro-batch.
    periods = cut_lineage(sender_periods(users, subscriptions))
    covered = (
        (typed["sender_id"] == periods["p_user"])
        & (periods["p_start"] <= typed["created_at"])
        & (typed["created_at"] <= periods["p_end"])
    )
    return typed.join(periods, covered, "left_anti")


def _sql():
    from feedsync.plans.changesets import sql_id, sql_time

    return f"""
SELECT * FROM (
  SELECT {sql_id('id')} AS message_id, {sql_time('createdAt')} AS created_at,
         {sql_id('senderId')} AS sender_id, {sql_id('receiverId')} AS receiver_id, fetched_at
  FROM message_feed) m
WHERE message_id IS NOT NULL AND sender_id IS NOT NULL AND created_at IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM stored_users u JOIN stored_subscriptions s ON s.user_key = u.user_key
    WHERE u.user_id = m.sender_id AND s.status COLLATE NOCASE.NOACCENT = 'Active'
      AND s.start_date <= m.created_at AND m.created_at <= s.end_date)
"""


UNCOVERED_STREAM_SQL = _sql()

"""Streaming message counts: distinct messages per send day, and hourly volume with
late records bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions import parse_feed_id, parse_feed_time


def valid_id_and_time(message_feed: DataFrame) -> DataFrame:
    """Records whose id and send time parse (typed columns plus ``fetched_at``)."""
    typed = message_feed.select(
        parse_feed_id("id").alias("message_id"),
        parse_feed_time("createdAt").alias("created_at"),
        "fetched_at",
    )
    return typed.where(F.col("message_id").isNotNull() & F.col("created_at").isNotNull())


def daily_distinct_messages(message_feed: DataFrame) -> DataFrame:
    """Distinct message ids per UTC send day, maintained as records stream in.

    The (day, id) pairs already seen live in the state store, so repeats and
    redeliveries count once; no watermark is set because no record may be dropped for
    lateness. Emit in update mode.
    """
    return (
        valid_id_and_time(message_feed)
        .select(F.to_date("created_at").alias("message_date"), "message_id")
        .dropDuplicates(["message_date", "message_id"])
        .groupBy("message_date")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def hourly_counts_late_bounded(message_feed: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """Hourly counts of records that arrived within ``max_delay_hours`` of their send time.

    Meant for one micro-batch at a time; the counts of all batches add up to the result. No
    record of hour H can count once fetches have passed H's end by that delay, so the hour is
    final. Nothing is kept between batches, so neither send times ahead of their fetch nor
    files out of fetch order cost other records their place.
    """
    kept = valid_id_and_time(message_feed).where(
        F.col("fetched_at") <= F.col("created_at") + F.make_interval(hours=F.lit(max_delay_hours))
    )
    return (
        kept.groupBy(F.window("created_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("window.start").alias("hour_start"), "messages")
    )


def _sql():
    from feedsync.plans.changesets import sql_id, sql_time

    typed = f"""SELECT {sql_id('id')} AS message_id, {sql_time('createdAt')} AS created_at, fetched_at
                FROM message_feed"""
    return (
        f"""SELECT CAST(timezone('UTC', created_at) AS DATE) AS message_date, COUNT(DISTINCT message_id) AS messages
FROM ({typed}) WHERE message_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1""",
        f"""SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, COUNT(*) AS messages
FROM ({typed}) WHERE message_id IS NOT NULL AND created_at IS NOT NULL
  AND fetched_at <= created_at + INTERVAL 48 HOUR GROUP BY 1""",
    )


DAILY_DISTINCT_MESSAGES_SQL, HOURLY_COUNTS_LATE_BOUNDED_SQL = _sql()

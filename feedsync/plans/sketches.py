"""Approximate dashboards over the stored messages: distinct senders per day,
per-sender volume quantiles and heavy senders, each in bounded memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.sketches import heavy_hitters
from feedsync.sources.tables import TableFolder


def approx_daily_distinct_senders(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per UTC day (about ``rsd`` relative error)."""
    return (
        messages.where(F.col("created_at").isNotNull() & F.col("sender_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("message_date"))
        .agg(F.approx_count_distinct("sender_id", rsd).cast("double").alias("approx_senders"))
    )


def approx_sender_volume_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of rows per sender (rank error about 1/accuracy)."""
    per_sender = (
        messages.where(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_sender.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_senders(messages: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Senders with at least ``share`` of all rows, found in one pass."""
    return heavy_hitters(messages, "sender_id", share, slack).select(
        "sender_id", F.col("est").alias("est_messages")
    )


def approx_daily_distinct_senders_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_distinct_senders(TableFolder(spark, tables).stored_messages())


def approx_sender_volume_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_sender_volume_quantiles(TableFolder(spark, tables).stored_messages())


def approx_heavy_senders_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_heavy_senders(TableFolder(spark, tables).stored_messages())

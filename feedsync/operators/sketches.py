"""Bounded-memory summaries for very large message volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items a frequent-items sketch tracks; it misjudges a count by at most 3.5 / TRACKED of all rows.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, column: str, share: float, slack: float) -> DataFrame:
    """Ids of ``column`` with at least ``share`` of the non-NULL rows, and their estimated counts.

    One pass gathers a frequent-items sketch and the total together. Reports every id at or
    above ``share`` of the rows and none below ``share - slack``.
    """
    if 7 / TRACKED > slack:
        raise ValueError("the sketch is too coarse for the requested slack")
    most = int(1 / (share - slack)) + 1
    summary = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(CAST({column} AS BIGINT), {most}, {TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return (
        summary.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(share - slack / 2) * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("est"))
    )

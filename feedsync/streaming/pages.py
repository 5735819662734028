"""Parse fetched feed pages as they arrive into landing tables.

Three streaming queries read the same page source: one lands user documents, one
lands message records, one keeps a log of every page (used or quarantined, with the
reason and the number of records). Each writes through Spark's file sink, whose
commit log makes every page land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedsync.sources.pages import FEED_RECORDS, page_problem


def landed_records(pages: DataFrame, feed: str) -> DataFrame:
    """Records of the usable pages of one feed, as the batch page ingestion lands them."""
    schema = FEED_RECORDS[feed]
    usable = pages.where(
        (F.col("feed") == feed) & page_problem(F.col("body"), F.col("http_status")).isNull()
    )
    return usable.select(
        "page_id", "fetched_at", F.inline(F.from_json("body", ArrayType(schema)))
    ).select("page_id", *schema.fieldNames(), "fetched_at")


def page_log(pages: DataFrame) -> DataFrame:
    """One row per page: feed, whether it was used, the reason if not, its record count."""
    problem = page_problem(F.col("body"), F.col("http_status"))
    return pages.select(
        "page_id",
        "feed",
        "fetched_at",
        problem.isNull().alias("used"),
        problem.alias("reason"),
        F.when(problem.isNull(), F.json_array_length("body")).otherwise(F.lit(0)).alias("records"),
    )


def page_summary(log: DataFrame) -> DataFrame:
    """Per feed: pages used, pages quarantined and records landed."""
    feeds = log.sparkSession.createDataFrame([("users",), ("messages",)], "feed string")
    per_feed = log.groupBy("feed").agg(
        F.count(F.when(F.col("used"), 1)).alias("pages_used"),
        F.count(F.when(~F.col("used"), 1)).alias("pages_quarantined"),
        F.sum("records").alias("records"),
    )
    return feeds.join(per_feed, "feed", "left").select(
        "feed",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages_used", "pages_quarantined", "records")],
    )

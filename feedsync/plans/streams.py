"""Streaming jobs over the feed tables, run until the landed input is consumed.

Each job processes everything available, a limited number of files at a time, stops, and
returns its result read back from the sink. Given a lasting folder (``work``) or store, a
job keeps its progress there: run again, it takes up only the files that landed since.
Without one, it starts afresh in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedsync.plans.loads import store_from_folder
from feedsync.plans.maintenance import compact_store
from feedsync.schemas import MESSAGES
from feedsync.session import join_path, scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import TableFolder, read_parquet
from feedsync.streaming.counts import daily_distinct_messages, hourly_counts_late_bounded
from feedsync.streaming.coverage import uncovered_stream
from feedsync.streaming.ingest import append_new_messages, upsert_users
from feedsync.streaming.pages import landed_records, page_log, page_summary
from feedsync.streaming.sources import append_epoch, latest_by_key, sum_by_key, table_stream

# Files that a micro-batch reads at most.
BATCH_FILES = 1000


def drain(*queries: StreamingQuery) -> None:
    """Process everything available on every query, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _run(*writers: DataStreamWriter) -> None:
    """Process what has landed so far, in batches, and wait until all of it is committed."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def _progress_of(store: Store, stream: str) -> str:
    """Where a stream into a store keeps its progress: with the store, as both belong together."""
    return join_path(store.root, "_streams", stream)


def stream_message_ingest_job(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Append each valid new message id of the streamed feed to the messages table once.

    Returns the messages that this run added.
    """
    if store:
        target = Store.opened(spark, store)
    else:
        target = store_from_folder(spark, tables, "stream-ingest")
        # Lay the stored messages out by id once, so every micro-batch's duplicate check
        # reads only the files and row groups covering its id range.
        compact_store(target, ("messages",), min_segments=1)
    before = set(target.snapshot().segments("messages"))
    _run(
        table_stream(spark, tables, "message_feed", BATCH_FILES)
        .writeStream.foreachBatch(append_new_messages(target))
        .option("checkpointLocation", _progress_of(target, "messages"))
    )
    added = [p for p in target.snapshot().segments("messages") if p not in before]
    return read_parquet(spark, added, MESSAGES)


def stream_daily_message_counts_job(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Distinct messages per send day, maintained from the streamed feed."""
    work = work or scratch_path(spark, "stream-daily")
    out = join_path(work, "result")
    _run(
        daily_distinct_messages(table_stream(spark, tables, "message_feed", BATCH_FILES))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: append_epoch(df, epoch, out))
        .option("checkpointLocation", join_path(work, "checkpoint"))
    )
    return latest_by_key(spark, out, ["message_date"], ["messages"])


def stream_hourly_counts_late_bounded_job(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Hourly counts of records fetched within 48 hours of their send time."""
    work = work or scratch_path(spark, "stream-hourly")
    # Not "result" and "checkpoint": folders of earlier versions hold running totals there.
    out = join_path(work, "batch-counts")
    _run(
        table_stream(spark, tables, "message_feed", BATCH_FILES)
        .writeStream.foreachBatch(lambda df, epoch: append_epoch(hourly_counts_late_bounded(df), epoch, out))
        .option("checkpointLocation", join_path(work, "batch-checkpoint"))
    )
    return sum_by_key(spark, out, ["hour_start"], "messages")


def stream_uncovered_messages_job(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Streamed records sent without a covering Active subscription (repeats kept)."""
    t = TableFolder(spark, tables)
    work = work or scratch_path(spark, "stream-uncovered")
    out = join_path(work, "result")
    messages = table_stream(spark, tables, "message_feed", BATCH_FILES)
    _run(
        uncovered_stream(messages, t.stored_users(), t.stored_subscriptions())
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", join_path(work, "checkpoint"))
    )
    return spark.read.parquet(out).select(
        "message_id", "created_at", "sender_id", "receiver_id", "fetched_at"
    )


def stream_user_upserts_job(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Upsert each streamed batch of user documents into the stored users and subscriptions."""
    target = Store.opened(spark, store) if store else store_from_folder(spark, tables, "stream-upserts")
    before = target.counts()
    _run(
        table_stream(spark, tables, "user_feed", BATCH_FILES)
        .writeStream.foreachBatch(upsert_users(target))
        .option("checkpointLocation", _progress_of(target, "users"))
    )
    after = target.counts()
    rows = [(t, before[t], after[t]) for t in ("users", "subscriptions")]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def stream_page_ingest_job(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Land user and message records from streamed pages; log every page's outcome."""
    work = work or scratch_path(spark, "stream-pages")
    pages = table_stream(spark, tables, "feed_pages", BATCH_FILES)
    landed = {"users": landed_records(pages, "users"), "messages": landed_records(pages, "messages"), "pages": page_log(pages)}
    _run(
        *(
            frame.writeStream.format("parquet")
            .option("path", join_path(work, name))
            .option("checkpointLocation", join_path(work, f"{name}-checkpoint"))
            for name, frame in landed.items()
        )
    )
    return page_summary(spark.read.parquet(join_path(work, "pages")))

"""Streaming jobs end where the batch rules say, and restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt

import pytest

from feedsync.plans import loads, streams
from feedsync.schemas import MESSAGE_FEED
from feedsync.session import join_path, scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import TableFolder
from feedsync.streaming import counts, coverage
from feedsync.streaming.ingest import append_new_messages
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_and_hourly_counts(spark, folder):
    d = table_dir(folder)
    con = duck(d)
    assert rows_of_spark(streams.stream_daily_message_counts_job(spark, d)) == rows_of_duck(
        con, counts.DAILY_DISTINCT_MESSAGES_SQL
    )
    assert rows_of_spark(streams.stream_hourly_counts_late_bounded_job(spark, d)) == rows_of_duck(
        con, counts.HOURLY_COUNTS_LATE_BOUNDED_SQL
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_uncovered_stream(spark, folder):
    d = table_dir(folder)
    assert rows_of_spark(streams.stream_uncovered_messages_job(spark, d)) == rows_of_duck(
        duck(d), coverage.UNCOVERED_STREAM_SQL
    )


def test_message_ingest_matches_batch_rules(spark):
    d = table_dir("odd")
    got = streams.stream_message_ingest_job(spark, d)
    ids = [r[0] for r in got.select("message_id").collect()]
    assert len(ids) == len(set(ids))
    want = rows_of_duck(
        duck(d),
        """
        WITH t AS (SELECT CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(trim(id) AS BIGINT) END AS i,
                          CASE WHEN regexp_full_match(senderId, ' *[+-]?[0-9]+ *') THEN try_cast(trim(senderId) AS BIGINT) END AS s,
                          CASE WHEN regexp_full_match(receiverId, ' *[+-]?[0-9]+ *') THEN try_cast(trim(receiverId) AS BIGINT) END AS r,
                          try_cast(createdAt AS TIMESTAMPTZ) AS c FROM message_feed)
        SELECT DISTINCT i FROM t WHERE i IS NOT NULL AND s IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL
          AND i NOT IN (SELECT message_id FROM stored_messages WHERE message_id IS NOT NULL)
        """,
    )
    assert sorted(ids) == [w[0] for w in want]


def test_user_upserts_match_run_by_run_replay(spark):
    from feedsync.plans import replay

    d = table_dir("odd")
    got = {r["table_name"]: r["rows_after"] for r in streams.stream_user_upserts_job(spark, d).collect()}
    t = TableFolder(spark, d)
    store = loads.store_from_folder(spark, d, "upsert-reference")
    no_messages = t.message_feed().limit(0)
    want = {r["table_name"]: r["total"] for r in replay.replay_fetch_batches(store, t.user_feed(), no_messages, None).collect()}
    assert got == {"users": want["users"], "subscriptions": want["subscriptions"]}


def test_message_stream_restart_appends_each_id_once(spark):
    # Feed records below are made up for the test.
    t0 = dt.datetime(2024, 1, 1, 1, 5)
    first = [("2024-01-01T00:00:00Z", "hi", "2", "1", "3", t0), ("2024-01-01T00:00:00Z", "hi", "2", "2", "3", t0)]
    second = [("2024-01-01T00:00:00Z", "again", "2", "2", "3", t0 + dt.timedelta(hours=1)),
              ("x", "bad time", "2", "4", "3", t0 + dt.timedelta(hours=1)),
              ("2024-01-01T05:00:00Z", "new", "2", "5", "3", t0 + dt.timedelta(hours=1))]
    landing = scratch_path(spark, "landing")
    store = Store.create(spark, scratch_path(spark, "stream-store"))
    ckpt = scratch_path(spark, "stream-ckpt")

    def run():
        q = (spark.readStream.schema(MESSAGE_FEED).option("recursiveFileLookup", "true").parquet(landing)
             .writeStream.foreachBatch(append_new_messages(store))
             .option("checkpointLocation", ckpt).start())
        streams.drain(q)

    spark.createDataFrame(first, MESSAGE_FEED).coalesce(1).write.parquet(join_path(landing, "part1"))
    run()
    spark.createDataFrame(second, MESSAGE_FEED).coalesce(1).write.parquet(join_path(landing, "part2"))
    run()
    run()
    ids = sorted(r[0] for r in store.read("messages").select("message_id").collect())
    assert ids == [1, 2, 5]
    assert store.read("messages_quarantine").count() == 1
    assert store.counts()["messages"] == 3


def test_hourly_stream_counts_open_hours_and_keeps_no_state(spark):
    from feedsync.streaming.counts import hourly_counts_late_bounded
    from feedsync.streaming.sources import append_epoch, sum_by_key

    # Feed records below are made up for the test. They arrive out of fetch order.
    t0 = dt.datetime(2024, 1, 1, 10, 5)
    hours = lambda n: t0 + dt.timedelta(hours=n)
    batches = [
        [("2024-01-01T10:40:00Z", "m", "2", "4", "3", hours(40)), ("2024-01-03T01:00:00Z", "m", "2", "5", "3", hours(40))],
        [("2024-01-01T10:00:00Z", "m", "2", "1", "3", t0), ("2023-12-29T10:30:00Z", "late", "2", "3", "3", t0)],
        [("2024-01-01T10:30:00Z", "m", "2", "2", "3", hours(5))],
        [("2024-01-20T00:00:00Z", "m", "2", "6", "3", hours(24 * 19))],
        [("2024-01-20T00:10:00Z", "m", "2", "7", "3", hours(24 * 19))],
    ]
    landing = scratch_path(spark, "hourly-landing")
    work = scratch_path(spark, "hourly-work")
    out = join_path(work, "result")

    def write(df, epoch):
        for _ in range(2):  # as if every batch was replayed
            append_epoch(hourly_counts_late_bounded(df), epoch, out)

    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_FEED).coalesce(1).write.parquet(join_path(landing, f"part{k}"))
        source = spark.readStream.schema(MESSAGE_FEED).option("recursiveFileLookup", "true").parquet(landing)
        q = source.writeStream.foreachBatch(write).option("checkpointLocation", join_path(work, "ckpt")).start()
        streams.drain(q)
        assert q.lastProgress["stateOperators"] == []
    found = {r["hour_start"]: r["messages"] for r in sum_by_key(spark, out, ["hour_start"], "messages").collect()}
    assert found == {dt.datetime(2024, 1, 1, 10): 3, dt.datetime(2024, 1, 3, 1): 1, dt.datetime(2024, 1, 20): 2}


def test_hourly_counts_do_not_depend_on_the_batches(spark, monkeypatch):
    # Feed records below are made up for the test. The first was sent months ahead of its fetch.
    at = dt.datetime(2024, 1, 1, 10, 5)
    sent = ["2024-06-01T00:00:00Z", "2024-01-01T10:00:00Z", "2024-01-01T10:01:00Z", "2023-12-30T10:00:00Z"]
    tables, work = scratch_path(spark, "ahead-landing"), scratch_path(spark, "ahead-work")
    monkeypatch.setattr(streams, "BATCH_FILES", 1)

    def land(times):
        for k, time in enumerate(times):
            rows = spark.createDataFrame([(time, "m", "2", str(k), "3", at)], MESSAGE_FEED)
            rows.coalesce(1).write.mode("append").parquet(join_path(tables, "message_feed.parquet"))
        found = streams.stream_hourly_counts_late_bounded_job(spark, tables, work).collect()
        return {r["hour_start"]: r["messages"] for r in found}

    first = {dt.datetime(2024, 6, 1): 1, dt.datetime(2024, 1, 1, 10): 2}
    assert land(sent) == first
    assert land(["2024-01-01T09:00:00Z"]) == first | {dt.datetime(2024, 1, 1, 9): 1}


def test_user_stream_keeps_split_runs_and_late_files(spark):
    from feedsync.schemas import USER_FEED
    from feedsync.streaming.ingest import upsert_users

    # The users below are made up for the test.
    def batch(*names, hour):
        rows = [{"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2024-01-01T00:00:00Z", "firstName": n,
                 "email": f"{n}@mail.example.com", "fetched_at": dt.datetime(2024, 1, 1, hour, 5)} for n in names]
        return spark.createDataFrame([tuple(r.get(c) for c in USER_FEED.fieldNames()) for r in rows], USER_FEED)

    store = Store.create(spark, scratch_path(spark, "upsert-store"))
    apply = upsert_users(store)
    ids = []
    for k, df in enumerate([batch("Ada", hour=5), batch("Bo", hour=5), batch("Cy", hour=4), batch("Di", "Ada", hour=6)]):
        apply(df, k)
        ids.append({r["user_key"]: r["user_id"] for r in store.read("users").collect()})
    assert [len(i) for i in ids] == [1, 2, 3, 4]
    assert all(before.items() <= after.items() for before, after in zip(ids, ids[1:]))
    version = store.snapshot().version
    apply(batch("Eve", hour=7), 3)  # a batch id applied before
    assert store.snapshot().version == version


def test_jobs_take_up_only_what_landed_since(spark):
    from feedsync.schemas import FEED_PAGES

    # Messages and pages are made up for the test.
    at = dt.datetime(2024, 1, 1, 1, 5)
    messages = [("2024-01-01T00:00:00Z", "hi", "2", str(k), "3", at) for k in range(4)]
    pages = [(k, "messages", "u", at, 200, '[{"id": "%d"}]' % k) for k in range(4)]
    tables, store = scratch_path(spark, "landing"), scratch_path(spark, "lasting-store")
    daily, landed = scratch_path(spark, "lasting-daily"), scratch_path(spark, "lasting-pages")
    found = []
    for k in (0, 2, 4):
        if k < 4:
            for name, rows, schema in (("message_feed", messages, MESSAGE_FEED), ("feed_pages", pages, FEED_PAGES)):
                # The second delivery repeats a row of the first.
                part = spark.createDataFrame(rows[max(0, k - 1) : k + 2] if name == "message_feed" else rows[k : k + 2], schema)
                part.coalesce(1).write.mode("append").parquet(join_path(tables, f"{name}.parquet"))
        added = sorted(r["message_id"] for r in streams.stream_message_ingest_job(spark, tables, store).collect())
        days = [r["messages"] for r in streams.stream_daily_message_counts_job(spark, tables, daily).collect()]
        records = {r["feed"]: r["records"] for r in streams.stream_page_ingest_job(spark, tables, landed).collect()}
        found.append((added, days, records["messages"]))
    assert found == [([0, 1], [2], 2), ([2, 3], [4], 4), ([], [4], 4)]

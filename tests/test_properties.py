"""Properties of the change sets and the loads, and shape checks on the query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from feedsync.operators import changes
from feedsync.operators.normalize import normalize_users
from feedsync.plans import  loads, reports
from feedsync.sources.tables import TableFolder
from tests.conftest import rows_of_spark, table_dir


def test_new_changed_and_unchanged_users_partition_the_feed(spark):
    t = TableFolder(spark, table_dir("odd"))
    feed = normalize_users(t.user_feed()).withColumn("row", F.monotonically_increasing_id()).cache()
    stored = t.stored_users()
    new = {r[0] for r in changes.new_users(feed, stored).select("row").collect()}
    changed = {r[0] for r in changes.changed_users(feed, stored).select("row").collect()}
    stored_keys = {r[0] for r in stored.select("user_key").collect()}
    everything = {r[0]: r[1] for r in feed.select("row", "user_key").collect()}
    assert not new & changed
    assert new == {row for row, key in everything.items() if key not in stored_keys}
    assert changed <= {row for row, key in everything.items() if key in stored_keys}
    feed.unpersist()


@pytest.mark.parametrize("parts", [1, 7])
def test_load_counts_do_not_depend_on_partitioning(spark, parts):
    d = table_dir("odd")
    t = TableFolder(spark, d)
    store = loads.store_from_folder(spark, d, "partitions")
    got = rows_of_spark(
        loads.apply_load(store, t.user_feed().repartition(parts), t.message_feed().repartition(parts))
    )
    again = loads.store_from_folder(spark, d, "partitions-ref")
    assert got == rows_of_spark(loads.apply_load(again, t.user_feed(), t.message_feed()))


def test_scans_read_only_needed_columns(spark):
    buf = io.StringIO()
    with redirect_stdout(buf):
        reports.daily_message_counts_job(spark, table_dir("sf0.01")).explain("formatted")
    assert "ReadSchema: struct<message_id:bigint,created_at:timestamp>" in buf.getvalue()


def test_jobs_use_utc_whatever_the_session_zone(spark):
    from feedsync.plans import streams

    d = table_dir("odd")
    want = rows_of_spark(reports.daily_message_counts_job(spark, d))
    want_stream = rows_of_spark(streams.stream_daily_message_counts_job(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of_spark(reports.daily_message_counts_job(spark, d)) == want
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert rows_of_spark(streams.stream_daily_message_counts_job(spark, d)) == want_stream
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

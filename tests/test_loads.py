"""Loads into the versioned store: counts, repeatability, restarts and masking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsync.functions import identity_hash
from feedsync.plans import loads
from feedsync.session import scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import TableFolder
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (loads.initial_load_job, loads.INITIAL_LOAD_SQL),
        (loads.incremental_load_job, loads.INCREMENTAL_LOAD_SQL),
        (loads.resume_interrupted_load_job, loads.INCREMENTAL_LOAD_SQL),
    ],
    ids=["initial", "incremental", "resumed"],
)
def test_load_counts_match_sql(spark, folder, job, sql):
    d = table_dir(folder)
    assert rows_of_spark(job(spark, d)) == rows_of_duck(duck(d), sql)


def _store(spark, d):
    t = TableFolder(spark, d)
    return t, Store.from_tables(
        spark,
        scratch_path(spark, "test-store"),
        t.path("stored_users"),
        t.path("stored_subscriptions"),
        t.path("stored_messages"),
    )


def test_second_identical_load_changes_nothing(spark):
    t, store = _store(spark, table_dir("odd"))
    loads.apply_load(store, t.user_feed(), t.message_feed())
    first = {t_: rows_of_spark(store.read(t_)) for t_ in ("users", "subscriptions", "messages")}
    again = {r["table_name"]: r for r in loads.apply_load(store, t.user_feed(), t.message_feed()).collect()}
    assert all(again[n]["inserted"] == 0 and again[n]["updated"] == 0 for n in again)
    second = {t_: rows_of_spark(store.read(t_)) for t_ in ("users", "subscriptions", "messages")}
    assert first == second


def test_stopped_load_leaves_store_readable_and_restart_matches(spark):
    d = table_dir("odd")
    t, plain = _store(spark, d)
    loads.apply_load(plain, t.user_feed(), t.message_feed())
    _, resumed = _store(spark, d)
    before = rows_of_spark(resumed.read("users"))
    with pytest.raises(loads.LoadInterrupted):
        loads.apply_load(resumed, t.user_feed(), t.message_feed(), stop_before_publish=True)
    assert rows_of_spark(resumed.read("users")) == before
    loads.apply_load(resumed, t.user_feed(), t.message_feed())
    for name in ("users", "subscriptions", "messages"):
        assert rows_of_spark(resumed.read(name)) == rows_of_spark(plain.read(name))


def test_store_and_rejects_hold_no_personal_columns(spark):
    t, store = _store(spark, table_dir("odd"))
    loads.apply_load(store, t.user_feed(), t.message_feed())
    banned = {"firstName", "lastName", "address", "email", "message", "subscription"}
    for name in ("users", "subscriptions", "messages"):
        assert not banned & set(store.read(name).columns)
    rejected = spark.read.parquet(store.root + "/quarantine/*/*")
    assert not banned & set(rejected.columns)


def test_new_user_ids_follow_stored_maximum(spark):
    t, store = _store(spark, table_dir("odd"))
    top = store.read("users").agg({"user_id": "max"}).first()[0]
    loads.apply_load(store, t.user_feed(), t.message_feed())
    ids = sorted(r[0] for r in store.read("users").select("user_id").collect())
    assert len(ids) == len(set(ids))
    new = [i for i in ids if i > top]
    assert new == list(range(top + 1, top + 1 + len(new)))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_summary_totals(spark, folder):
    d = table_dir(folder)
    got = {}
    for r in loads.load_quarantine_summary_job(spark, d).collect():
        got[r["table_name"]] = got.get(r["table_name"], 0) + r["rows"]
    from feedsync.plans.changesets import NORMALIZED_MESSAGES_SQL, NORMALIZED_USERS_SQL

    con = duck(d)
    users = con.execute(
        f"SELECT COUNT(*) FROM ({NORMALIZED_USERS_SQL}) WHERE created_at IS NULL OR updated_at IS NULL"
    ).fetchall()[0][0]
    msgs = con.execute(
        f"SELECT COUNT(*) FROM ({NORMALIZED_MESSAGES_SQL}) WHERE message_id IS NULL OR created_at IS NULL "
        "OR sender_id IS NULL OR receiver_id IS NULL"
    ).fetchall()[0][0]
    assert got.get("users", 0) == users
    assert got.get("messages", 0) == msgs


def test_store_history_lists_versions(spark):
    t, store = _store(spark, table_dir("odd"))
    loads.apply_load(store, t.user_feed(), t.message_feed())
    history = store.history().orderBy("version").collect()
    assert [r["version"] for r in history] == [0, 1]
    assert history[1]["parent"] == 0 and history[1]["note"] == "incremental load"
    assert history[1]["messages_rows"] >= history[0]["messages_rows"]
    assert history[1]["messages_segments"] == 2


def test_no_personal_values_reach_store_or_quarantine(spark):
    t, store = _store(spark, table_dir("odd"))
    loads.apply_load(store, t.user_feed(), t.message_feed())
    emails = {r[0] for r in t.user_feed().select("email").collect() if r[0] and "@" in r[0] and len(r[0]) > 6}
    bodies = {r[0] for r in t.message_feed().select("message").collect() if r[0] and len(r[0]) > 20}
    quarantined = " ".join(r[0] for r in spark.read.parquet(store.root + "/quarantine/*/*").select("record").collect())
    stored_text = " ".join(
        str(v) for name in ("users", "subscriptions") for row in store.read(name).collect() for v in row
    )
    for text in (quarantined, stored_text):
        assert not any(e in text for e in emails)
        assert not any(b in text for b in bodies)


def test_progress_survives_other_jobs(spark):
    from feedsync.plans import maintenance, replay

    t, store = _store(spark, table_dir("sf0.001"))
    february = 1_706_745_600_000_000
    replay.apply_runs(store, t.user_feed(), t.message_feed(), upto=february)
    mark = store.snapshot().manifest.progress[replay.PROGRESS_KEY]
    loads.apply_load(store, t.user_feed().limit(0), t.message_feed().limit(0))
    maintenance.repair_duplicates(store)
    maintenance.compact_store(store)
    assert store.snapshot().manifest.progress[replay.PROGRESS_KEY] == mark
    assert store.counts()["messages"] == store.read("messages").count()


def test_pages_load_once(spark):
    folder = table_dir("odd")
    t, store = _store(spark, folder)
    before = store.counts()
    pages = t.feed_pages()
    first = {r["table_name"]: r for r in loads.load_pages(store, pages).collect()}
    assert all(first[name]["total"] == before[name] + first[name]["inserted"] for name in before)
    assert first["messages"]["inserted"] > 0 and first["users"]["inserted"] + first["users"]["updated"] > 0
    again = loads.load_pages(store, pages.unionByName(pages.withColumn("page_id", F.col("page_id") + 10**6)))
    assert [(r["inserted"], r["updated"]) for r in again.collect()] == [(0, 0)] * 3


def test_kept_documents_are_read_once(spark):
    t = TableFolder(spark, table_dir("sf0.001"))
    feeds = loads.prepare_feeds(t.user_feed(), t.message_feed())
    feeds.documents.persist()
    try:
        for derived in (feeds.users, feeds.subscriptions):
            plan = derived._jdf.queryExecution().withCachedData().toString()
            assert "InMemoryRelation" in plan and "parquet" not in plan.split("InMemoryRelation")[0]
    finally:
        feeds.documents.unpersist()


def test_one_changed_user_rewrites_one_bucket(spark):
    t, store = _store(spark, table_dir("odd"))
    loads.apply_load(store, t.user_feed(), t.message_feed())
    before = {name: set(store.snapshot().segments(name)) for name in ("users", "subscriptions")}
    assert all(len(paths) > 16 for paths in before.values())
    keyed = t.user_feed().withColumn("key", identity_hash("firstName", "lastName", "email"))
    once = keyed.where("createdAt LIKE '2%Z' AND size(subscription) > 0").groupBy("key").count().where("count = 1")
    owner = once.join(store.read("users"), F.col("key") == F.col("user_key")).first()["key"]
    later = keyed.where(F.col("key") == owner).withColumn("updatedAt", F.lit("2031-01-01T10:00:00Z")).drop("key")
    found = {r.table_name: r for r in loads.apply_load(store, later, t.message_feed().limit(0)).collect()}
    assert found["users"].updated >= 1 and found["users"].inserted == 0
    for name in before:
        after = set(store.snapshot().segments(name))
        gone = before[name] - after
        assert len({path.split("bucket=")[1].split("/")[0] for path in gone}) <= 1
        assert len(before[name] & after) >= len(before[name]) - 3
        assert store.read(name).count() == store.counts()[name]


def test_each_feed_is_read_once(spark):
    t, store = _store(spark, table_dir("odd"))
    counters = []

    def counted(feed):
        counter = spark.sparkContext.accumulator(0)
        counters.append((counter, feed.count()))

        def run(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return feed.mapInArrow(run, feed.schema)

    loads.apply_load(store, counted(t.user_feed()), counted(t.message_feed()))
    assert [counter.value for counter, _ in counters] == [rows for _, rows in counters]


def test_only_stored_messages_in_range_are_read(spark):
    t = TableFolder(spark, table_dir("sf0.001"))
    _, ids = loads.staged_feeds(t.user_feed(), t.message_feed())
    kept = loads.prepare_feeds(t.user_feed(), t.message_feed()).messages
    assert ids == tuple(kept.agg(F.min("message_id"), F.max("message_id")).first())
    plan = loads.unseen_messages(kept, loads.within(t.stored_messages(), ids))._jdf.queryExecution().toString()
    assert f"GreaterThanOrEqual(message_id,{ids[0]})" in plan and f"LessThanOrEqual(message_id,{ids[1]})" in plan
    assert loads.staged_feeds(t.user_feed(), t.message_feed().limit(0))[1] is None

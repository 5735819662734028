"""Replaying fetch runs set-wise equals applying the load run by run (plain Python)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsync.functions import parse_feed_time
from feedsync.operators.normalize import normalize_messages, normalize_users
from feedsync.plans import replay
from feedsync.plans.loads import store_from_folder
from feedsync.schemas import MESSAGE_FEED, MESSAGES, USER_FEED
from feedsync.session import scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import TableFolder
from tests.conftest import table_dir

ATTRS = ["created_at", "updated_at", "city", "country", "zip_code", "email_domain", "gender",
         "is_smoking", "profession", "income"]
SUBV = ["created_at", "start_date", "end_date", "status", "amount"]


def _k(v):
    return (v is not None, v)


def _minute(t):
    return None if t is None else t.replace(second=0, microsecond=0)


def _inputs(spark, d):
    t = TableFolder(spark, d)
    docs = normalize_users(t.user_feed(), keep=["fetched_at", "subscription"]).withColumn(
        "subs",
        F.transform(
            "subscription",
            lambda s: F.struct(
                parse_feed_time(s["createdAt"]).alias("created_at"),
                parse_feed_time(s["startDate"]).alias("start_date"),
                parse_feed_time(s["endDate"]).alias("end_date"),
                s["status"].alias("status"),
                s["amount"].alias("amount"),
            ),
        ),
    ).drop("subscription")
    docs = [r.asDict(recursive=True) for r in docs.collect()]
    msgs = [r.asDict() for r in normalize_messages(t.message_feed(), keep=["fetched_at"]).collect()]
    users = [r.asDict() for r in t.stored_users().collect()]
    subs = [r.asDict() for r in t.stored_subscriptions().collect()]
    stored_msgs = [r.asDict() for r in t.stored_messages().collect()]
    return docs, msgs, users, subs, stored_msgs


def simulate(docs, msgs, users, subs, stored_msgs):
    users = [dict(u) for u in users]
    subs = [dict(s) for s in subs]
    stored_msgs = list(stored_msgs)
    msg_ids = {m["message_id"] for m in stored_msgs if m["message_id"] is not None}
    top = max([u["user_id"] for u in users] or [0])
    totals = {"users": [0, 0], "subscriptions": [0, 0], "messages": [0, 0]}
    runs = sorted({d["fetched_at"] for d in docs} | {m["fetched_at"] for m in msgs})
    for run in runs:
        batch = [d for d in docs if d["fetched_at"] == run and d["created_at"] and d["updated_at"]]
        kept = {}
        for d in batch:
            rank = tuple(_k(d[c]) for c in ["updated_at", *ATTRS[:1], *ATTRS[2:]])
            if d["user_key"] not in kept or rank > kept[d["user_key"]][0]:
                kept[d["user_key"]] = (rank, d)
        kept = {k: v[1] for k, v in kept.items()}
        stored_keys = {u["user_key"] for u in users}
        fresh = sorted((d for k, d in kept.items() if k not in stored_keys),
                       key=lambda d: (d["created_at"], d["user_key"]))
        updated_keys = set()
        for u in users:
            d = kept.get(u["user_key"])
            if d and u["updated_at"] is not None and _minute(u["updated_at"]) != _minute(d["updated_at"]):
                u.update({c: d[c] for c in ATTRS})
                updated_keys.add(u["user_key"])
                totals["users"][1] += 1
        for d in fresh:
            top += 1
            users.append({"user_id": top, "user_key": d["user_key"], **{c: d[c] for c in ATTRS}})
            totals["users"][0] += 1
        ksubs = {}
        for k, d in kept.items():
            for s in d["subs"] or []:
                if s is None or s["created_at"] is None:
                    continue
                rank = tuple(_k(s[c]) for c in SUBV[1:])
                key = (k, s["created_at"])
                if key not in ksubs or rank > ksubs[key][0]:
                    ksubs[key] = (rank, {"user_key": k, **s})
        ksubs = [v[1] for v in ksubs.values()]
        minutes = {(s["user_key"], _minute(s["created_at"])) for s in subs
                   if s["user_key"] is not None and s["created_at"] is not None}
        for s in subs:
            if s["user_key"] in updated_keys and s["created_at"] is not None:
                cands = [c for c in ksubs if c["user_key"] == s["user_key"]
                         and _minute(c["created_at"]) == _minute(s["created_at"])]
                if cands:
                    best = min(cands, key=lambda c: (abs(c["created_at"] - s["created_at"]),
                                                      *[_k(c[v]) for v in SUBV]))
                    s.update({v: best[v] for v in SUBV})
                    totals["subscriptions"][1] += 1
        for c in ksubs:
            if (c["user_key"], _minute(c["created_at"])) not in minutes:
                subs.append(dict(c))
                totals["subscriptions"][0] += 1
        first = {}
        for m in msgs:
            if m["fetched_at"] == run and all(m[c] is not None for c in ["message_id", "created_at", "sender_id", "receiver_id"]):
                rank = (_k(m["created_at"]), _k(m["sender_id"]), _k(m["receiver_id"]))
                if m["message_id"] not in first or rank < first[m["message_id"]][0]:
                    first[m["message_id"]] = (rank, m)
        for i, (_, m) in first.items():
            if i not in msg_ids:
                msg_ids.add(i)
                stored_msgs.append({c: m[c] for c in ["message_id", "created_at", "sender_id", "receiver_id"]})
                totals["messages"][0] += 1
    counts = {"users": len(users), "subscriptions": len(subs), "messages": len(stored_msgs)}
    return totals, counts, users, subs, stored_msgs


def _rows(items, cols):
    return sorted((tuple(i[c] for c in cols) for i in items), key=lambda r: tuple(_k(x) for x in r))


@pytest.mark.parametrize("folder,chunk", [("sf0.001", "month"), ("odd", None)])
def test_replay_equals_run_by_run(spark, folder, chunk):
    d = table_dir(folder)
    totals, counts, users, subs, msgs = simulate(*_inputs(spark, d))
    t = TableFolder(spark, d)
    store = store_from_folder(spark, d, "replay-test")
    got = {r["table_name"]: r for r in replay.replay_fetch_batches(store, t.user_feed(), t.message_feed(), chunk).collect()}
    for name in ("users", "subscriptions", "messages"):
        assert (got[name]["inserted"], got[name]["updated"], got[name]["total"]) == (
            totals[name][0], totals[name][1], counts[name]
        ), name
    ucols = ["user_id", "user_key", *ATTRS]
    assert _rows([r.asDict() for r in store.read("users").collect()], ucols) == _rows(users, ucols)
    scols = ["user_key", *SUBV]
    assert _rows([r.asDict() for r in store.read("subscriptions").collect()], scols) == _rows(subs, scols)
    mcols = ["message_id", "created_at", "sender_id", "receiver_id"]
    assert _rows([r.asDict() for r in store.read("messages").collect()], mcols) == _rows(msgs, mcols)


def test_replay_restart_continues_after_recorded_run(spark):
    d = table_dir("sf0.001")
    t = TableFolder(spark, d)
    store = store_from_folder(spark, d, "replay-restart")
    cut = int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    replay.apply_runs(store, t.user_feed(), t.message_feed(), upto=cut)
    assert store.snapshot().manifest.progress[replay.PROGRESS_KEY] <= cut
    replay.replay_fetch_batches(store, t.user_feed(), t.message_feed(), chunk=None)
    again = store.counts()
    fresh = store_from_folder(spark, d, "replay-straight")
    replay.replay_fetch_batches(fresh, t.user_feed(), t.message_feed(), chunk=None)
    assert again == fresh.counts()


def test_a_version_after_every_fetch_run(spark):
    d = table_dir("sf0.001")
    t = TableFolder(spark, d)
    runs = t.user_feed().select("fetched_at").distinct().orderBy("fetched_at").limit(4)
    last = runs.agg(F.max("fetched_at")).first()[0]
    users, messages = t.user_feed().where(F.col("fetched_at") <= last), t.message_feed().limit(0)
    stepwise, at_once = (store_from_folder(spark, d, f"replay-{name}") for name in ("runs", "once"))
    before = stepwise.snapshot().version
    found = replay.replay_fetch_batches(stepwise, users, messages, chunk="run").collect()
    assert stepwise.snapshot().version == before + 4
    assert found == replay.replay_fetch_batches(at_once, users, messages, chunk=None).collect()
    key = replay.PROGRESS_KEY
    assert stepwise.snapshot().manifest.progress[key] == at_once.snapshot().manifest.progress[key]


def test_rewrites_take_the_nearest_subscription_of_each_later_run(spark):
    # The subscriptions are made up for the test; runs are hours, creation times seconds of one minute.
    minute = dt.datetime(2024, 1, 1, 10)
    sub = lambda second, status: ("k", minute + dt.timedelta(seconds=second), None, None, status, "1")
    run = lambda hour: dt.datetime(2024, 2, 1, hour)
    columns = "user_key string, created_at timestamp, start_date timestamp, end_date timestamp, status string, amount string"
    found = {1: [sub(0, "a"), sub(40, "b")], 2: [sub(50, "c")], 3: [sub(45, "d"), sub(58, "e")], 4: [sub(30, "f"), sub(55, "g")]}
    rows = [(*sub(10, "stored"), None), (*sub(30, "f"), run(4)), (*sub(70, "next minute"), None)]
    with_minute = lambda df: df.withColumn("M", F.date_trunc("minute", "created_at"))
    after = replay.rewritten_rows(
        with_minute(spark.createDataFrame(rows, f"{columns}, run timestamp")),
        with_minute(spark.createDataFrame([(*s, run(h)) for h, subs in found.items() for s in subs], f"{columns}, fetched_at timestamp")),
    )
    assert sorted((r["created_at"] - minute).seconds for r in after.collect()) == [30, 55, 70]
    assert {r["status"] for r in after.collect()} == {"f", "g", "next minute"}


def test_replay_starts_no_python_per_subscription(spark):
    d = table_dir("sf0.001")
    snap = store_from_folder(spark, d, "replay-plan").snapshot()
    t = TableFolder(spark, d)
    runs = replay.lay_out_runs(snap, t.user_feed(), t.message_feed())
    after = replay._subscription_plan(snap, runs.subscriptions, replay._user_plan(snap, runs.documents)[2])[2]
    assert "Pandas" not in after._jdf.queryExecution().toString()


def _monthly_messages(spark):
    """Feeds made up for the test: no users, and one message fetched in each of three months."""
    rows = [("2024-01-01T00:00:00Z", "", "8", str(month), "7", dt.datetime(2024, month, 3)) for month in (1, 2, 3)]
    return spark.createDataFrame([], USER_FEED), spark.createDataFrame(rows, MESSAGE_FEED)


def test_feeds_are_read_once_for_all_chunks(spark, monkeypatch):
    compared = []
    plan = replay._messages_plan
    monkeypatch.setattr(replay, "_messages_plan", lambda *given: compared.append(1) or plan(*given))
    store = Store.create(spark, scratch_path(spark, "replay-chunks"))
    found = {r["table_name"]: r["inserted"] for r in replay.replay_fetch_batches(store, *_monthly_messages(spark)).collect()}
    assert found == {"users": 0, "subscriptions": 0, "messages": 3}
    assert [store.counts(v)["messages"] for v in range(4)] == [0, 1, 2, 3]
    assert len(compared) == 1


def test_replay_sees_versions_of_other_writers_between_chunks(spark, monkeypatch):
    store = Store.create(spark, scratch_path(spark, "replay-shared"))
    publish = store.publish

    def followed_by_another(parent, tables, **said):
        publish(parent, tables, **said)
        if parent == 0:  # another writer stores the message that the second month brings
            row = [(2, dt.datetime(2024, 1, 1), 7, 8)]
            path = store.write_segment(spark.createDataFrame(row, MESSAGES), "messages", "other")
            stats = {**said["stats"], "rows": {**said["stats"]["rows"], "messages": 2}}
            publish(1, {**tables, "messages": [*tables["messages"], path]}, progress=said["progress"], stats=stats)

    monkeypatch.setattr(store, "publish", followed_by_another)
    found = {r["table_name"]: r for r in replay.replay_fetch_batches(store, *_monthly_messages(spark)).collect()}
    assert (found["messages"]["inserted"], found["messages"]["total"]) == (2, 3)
    assert sorted(r["message_id"] for r in store.read("messages").collect()) == [1, 2, 3]

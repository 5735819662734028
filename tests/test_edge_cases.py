"""Load and report rules on small hand-made rows, one rule per test.

All names, e-mails and feed records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsync.functions import identity_hash
from feedsync.operators import changes
from feedsync.operators.normalize import normalize_users
from feedsync.plans import loads, reports
from feedsync.schemas import MESSAGE_FEED, MESSAGES, SUBSCRIPTIONS, USER_FEED, USERS
from feedsync.session import join_path, scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import read_parquet

T = dt.datetime
FETCH = T(2024, 1, 1, 1, 5)


def doc(first, created, updated, subs=None, city="Town", fetched=FETCH):
    return (created, updated, first, "Lane", "1 Road", city, "Land", "00001", f"{first.lower()}@mail.example",
            ("female", True, "pilot", "1"), subs, fetched)


def sub(created, start="2024-01-01", end="2025-01-01", status="Active", amount="9.99"):
    return (created, start, end, status, amount)


def key_of(spark, first):
    df = spark.createDataFrame([(first, "Lane", f"{first.lower()}@mail.example")], "a string, b string, c string")
    return df.select(identity_hash("a", "b", "c")).first()[0]


def no_messages(spark):
    return spark.createDataFrame([], MESSAGE_FEED)


def store_with(spark, users=(), subscriptions=(), messages=()):
    folder = scratch_path(spark, "edge")
    paths = {}
    for name, rows, schema in (("users", users, USERS), ("subscriptions", subscriptions, SUBSCRIPTIONS),
                               ("messages", messages, MESSAGES)):
        path = join_path(folder, name)
        spark.createDataFrame(list(rows), schema).write.parquet(path)
        paths[name] = path
    return Store.from_tables(spark, join_path(folder, "store"), paths["users"], paths["subscriptions"],
                             paths["messages"])


def stored_user(spark, user_id, first, updated, city="Old"):
    return (user_id, key_of(spark, first), T(2020, 1, 1), updated, city, "Land", "00001", "mail", "female",
            True, "pilot", "1")


def test_new_ids_follow_stored_maximum_in_creation_order(spark):
    store = store_with(spark, users=[stored_user(spark, 7, "Old", T(2023, 1, 1))])
    feed = spark.createDataFrame(
        [doc("Cy", "2022-01-03T00:00:00Z", "2023-01-01T00:00:00Z"),
         doc("Al", "2022-01-01T00:00:00Z", "2023-01-01T00:00:00Z"),
         doc("Bo", "2022-01-02T00:00:00Z", "2023-01-01T00:00:00Z")], USER_FEED).repartition(3)
    loads.apply_load(store, feed, no_messages(spark))
    ids = {r["user_key"]: r["user_id"] for r in store.read("users").collect()}
    assert [ids[key_of(spark, n)] for n in ("Al", "Bo", "Cy")] == [8, 9, 10]


@pytest.mark.parametrize(
    "incoming,changed",
    [("2024-01-01T10:00:55Z", False), ("2024-01-01T10:01:00Z", True), ("2024-01-01T09:00:00Z", True), (None, False)],
)
def test_change_is_a_different_minute_either_way(spark, incoming, changed):
    stored = spark.createDataFrame([stored_user(spark, 1, "Ann", T(2024, 1, 1, 10, 0, 5))], USERS)
    feed = normalize_users(spark.createDataFrame([doc("Ann", "2020-01-01T00:00:00Z", incoming)], USER_FEED))
    assert (changes.changed_users(feed, stored).count() == 1) is changed


def test_changed_user_updates_subscriptions_by_minute(spark):
    key = key_of(spark, "Ann")
    store = store_with(
        spark,
        users=[stored_user(spark, 1, "Ann", T(2023, 1, 1))],
        subscriptions=[(key, T(2023, 5, 1, 10, 0, 5), T(2023, 5, 1), T(2024, 5, 1), "Pending", "9.99"),
                       (key, T(2023, 6, 1, 10, 0, 5), T(2023, 6, 1), T(2024, 6, 1), "Pending", "9.99")],
    )
    feed = spark.createDataFrame(
        [doc("Ann", "2020-01-01T00:00:00Z", "2024-01-01T00:00:00Z",
             [sub("2023-05-01T10:00:30Z", status="Active"), sub("2023-06-01T10:00:30Z", status="Inactive"),
              sub("2023-07-01T10:00:00Z")])], USER_FEED)
    counts = {r["table_name"]: r for r in loads.apply_load(store, feed, no_messages(spark)).collect()}
    assert (counts["subscriptions"]["inserted"], counts["subscriptions"]["updated"]) == (1, 2)
    rows = sorted((r["created_at"], r["status"]) for r in store.read("subscriptions").collect())
    assert rows == [(T(2023, 5, 1, 10, 0, 30), "Active"), (T(2023, 6, 1, 10, 0, 30), "Inactive"),
                    (T(2023, 7, 1, 10, 0), "Active")]
    assert store.read("users").first()["city"] == "Town"


def test_repeated_new_user_is_stored_once_with_latest_document(spark):
    store = store_with(spark)
    feed = spark.createDataFrame(
        [doc("Ann", "2020-01-01T00:00:00Z", "2023-01-01T00:00:00Z", city="First",
             subs=[sub("2023-01-01T10:00:05Z"), sub("2023-01-01T10:00:40Z")]),
         doc("Ann", "2020-01-01T00:00:00Z", "2023-06-01T00:00:00Z", city="Later",
             subs=[sub("2023-01-01T10:00:05Z"), sub("2023-01-01T10:00:40Z")])], USER_FEED)
    assert changes.new_users(normalize_users(feed), store.read("users")).count() == 2
    loads.apply_load(store, feed, no_messages(spark))
    assert [r["city"] for r in store.read("users").collect()] == ["Later"]
    assert store.read("subscriptions").count() == 2


def test_store_keeps_what_the_feed_does_not_change(spark):
    key = key_of(spark, "Ann")
    store = store_with(
        spark,
        users=[stored_user(spark, 1, "Ann", T(2024, 1, 1, 0, 0, 10)), stored_user(spark, 2, "Gone", T(2023, 1, 1))],
        subscriptions=[(key, T(2023, 5, 1, 10, 0, 5), T(2023, 5, 1), T(2024, 5, 1), "Pending", "9.99")],
        messages=[(5, T(2024, 1, 1), 1, 2)],
    )
    before = {name: sorted(map(tuple, store.read(name).collect())) for name in ("users", "subscriptions", "messages")}
    feed = spark.createDataFrame(
        [doc("Ann", "2020-01-01T00:00:00Z", "2024-01-01T00:00:40Z", [sub("2023-05-01T10:00:30Z", status="Active")])],
        USER_FEED)
    edited = spark.createDataFrame([("2024-01-02T00:00:00Z", "edited", "3", "5", "1", FETCH)], MESSAGE_FEED)
    loads.apply_load(store, feed, edited)
    after = {name: sorted(map(tuple, store.read(name).collect())) for name in ("users", "subscriptions", "messages")}
    assert after == before


def test_active_today_boundaries(spark):
    rows = [("a", None, None, T(2024, 4, 1), "Active", "1"),
            ("b", None, None, T(2024, 3, 31, 23, 59, 59), "Active", "1"),
            ("c", None, T(2025, 1, 1), T(2026, 1, 1), "active", "1"),
            ("d", None, None, None, "Active", "1")]
    df = spark.createDataFrame(rows, SUBSCRIPTIONS)
    assert sorted(r["user_key"] for r in reports.active_subscriptions(df).collect()) == ["a", "c"]
    assert reports.active_subscription_count(df.limit(0)).first()[0] == 0


def test_report_four_both_readings(spark):
    users = spark.createDataFrame(
        [(i, f"k{i}", None, None, None, None, None, None, None, None, None, None) for i in (1, 2, 3, 4)], USERS)
    subs = spark.createDataFrame(
        [("k2", None, T(2024, 1, 1), T(2025, 1, 1), "Active", "1"),
         ("k2", None, T(2020, 1, 1), T(2021, 1, 1), "Inactive", "1"),
         ("k3", None, T(2020, 1, 1), T(2021, 1, 1), "Active", "1"),
         ("k4", None, T(2024, 1, 1), T(2025, 1, 1), None, "1")], SUBSCRIPTIONS)
    msgs = spark.createDataFrame([(i, T(2024, 6, 1), i, 9) for i in (1, 2, 3, 4)], MESSAGES)
    as_written = {r[0] for r in reports.senders_with_inactive_subscription(users, subs, msgs).collect()}
    as_asked = {r[0] for r in reports.senders_without_active_subscription(users, subs, msgs).collect()}
    assert as_written == {2, 4}
    assert as_asked == {1, 3, 4}


def test_reordered_stored_columns_read_the_same(spark):
    path = join_path(scratch_path(spark, "reordered"), "users")
    spark.createDataFrame([stored_user(spark, 1, "Ann", T(2024, 1, 1))], USERS).select(
        "city", "user_key", "income", "user_id", "created_at", "updated_at", "country", "zip_code",
        "email_domain", "gender", "is_smoking", "profession").write.parquet(path)
    row = read_parquet(spark, [path], USERS).first()
    assert (row["user_id"], row["city"], row.asDict()["income"]) == (1, "Old", "1")


def test_long_values_and_large_ids_survive_a_load(spark):
    store = store_with(spark)
    profession = "p" * 60
    feed = spark.createDataFrame([doc("Ann", "2020-01-01T00:00:00Z", "2023-01-01T00:00:00Z")], USER_FEED).withColumn(
        "profile", F.struct(F.lit("female").alias("gender"), F.lit(True).alias("isSmoking"),
                            F.lit(profession).alias("profession"), F.lit("1").alias("income")))
    msgs = spark.createDataFrame([("2024-01-01T00:00:00Z", "hi", "2", "3000000000", "1", FETCH)], MESSAGE_FEED)
    loads.apply_load(store, feed, msgs)
    assert store.read("users").first()["profession"] == profession
    assert store.read("messages").first()["message_id"] == 3_000_000_000


def test_same_subscription_minute_loaded_twice_is_one_row(spark):
    store = store_with(spark)
    feed = spark.createDataFrame(
        [doc("Ann", "2020-01-01T00:00:00Z", "2023-01-01T00:00:00Z", [sub("2021-03-04T05:06:59.700Z")])], USER_FEED)
    loads.apply_load(store, feed, no_messages(spark))
    loads.apply_load(store, feed, no_messages(spark))
    assert store.read("subscriptions").count() == 1


def test_empty_feeds_and_store(spark):
    store = store_with(spark)
    out = {r["table_name"]: tuple(r)[1:] for r in loads.apply_load(
        store, spark.createDataFrame([], USER_FEED), no_messages(spark)).collect()}
    assert out == {"users": (0, 0, 0), "subscriptions": (0, 0, 0), "messages": (0, 0, 0)}
    assert reports.daily_message_counts(store.read("messages")).count() == 0
    assert reports.active_subscription_count(store.read("subscriptions")).collect()[0][0] == 0


def test_source_ids_replace_generated_ids(spark):
    store = store_with(spark, users=[stored_user(spark, 7, "Old", T(2023, 1, 1))])
    feed = spark.createDataFrame(
        [doc("Al", "2022-01-01T00:00:00Z", "2023-01-01T00:00:00Z"),
         doc("Bo", "2022-01-02T00:00:00Z", "2023-01-01T00:00:00Z")], USER_FEED
    ).withColumn("id", F.when(F.col("firstName") == "Al", F.lit("501")).otherwise(F.lit("0042")))
    loads.apply_load(store, feed, no_messages(spark), source_id="id")
    ids = {r["user_key"]: r["user_id"] for r in store.read("users").collect()}
    assert ids[key_of(spark, "Al")] == 501 and ids[key_of(spark, "Bo")] == 42 and len(ids) == 3
    assert store.snapshot().manifest.stats["max_user_id"] == 501

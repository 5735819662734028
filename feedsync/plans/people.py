"""Changes to who stands behind the stored ids: merge repeated users, erase people, rekey identities.

Merging publishes a new version of the store. Erasing and rekeying instead start a new store,
whose only version holds the result: a version before it would still hold what has to go.
Once loads and readers use the new store, its owner deletes the old one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsync.functions import identity_hash
from feedsync.operators.identity import NOBODY, identifies, keyed_hash
from feedsync.plans.loads import store_from_folder
from feedsync.session import cut_lineage, scratch_path
from feedsync.sources.store import TABLE_NAMES, Store
from feedsync.sources.tables import TableFolder

SIDES = ("sender_id", "receiver_id")


# Merging --------------------------------------------------------------------------

def removed_ids(users: DataFrame, secret: str | None = None) -> DataFrame:
    """``removed_id``, ``kept_id`` and ``user_key`` of the users whose identity has a smaller id."""
    people = users.where(identifies(secret=secret))
    kept = people.groupBy("user_key").agg(F.min("user_id").alias("kept_id"), F.max("user_id").alias("last_id"))
    found = people.join(kept.where("kept_id < last_id"), "user_key").where("user_id > kept_id")
    return found.select(F.col("user_id").alias("removed_id"), "kept_id", "user_key").distinct()


def merged_users(users: DataFrame, secret: str | None = None) -> DataFrame:
    """One row per identity, with its smallest id and the values of its latest update.

    Of equally late rows that with the smallest id counts. Users that nothing identifies stay.
    """
    values = [c for c in users.columns if c not in ("user_id", "user_key", "updated_at")]
    latest = F.max(F.struct("updated_at", (-F.col("user_id")).alias("first"), *values)).alias("latest")
    known = identifies(secret=secret)
    people = users.where(known).groupBy("user_key").agg(F.min("user_id").alias("user_id"), latest)
    people = people.select("user_id", "user_key", "latest.updated_at", *[f"latest.{c}" for c in values])
    return people.unionByName(users.where(~known))


def relinked_messages(messages: DataFrame, removed: DataFrame) -> DataFrame:
    """Messages with each removed sender or receiver id replaced by the one kept."""
    out = messages
    for side in SIDES:
        own = removed.select(F.col("removed_id").alias(side), F.col("kept_id").alias("new_id"))
        out = out.join(own, side, "left").withColumn(side, F.coalesce("new_id", side)).drop("new_id")
    return out.select(*messages.columns)


def merge_repeated_users(store: Store, secret: str | None = None) -> DataFrame:
    """Merge users who hold several ids for one identity, and relink their messages.

    Publishes both tables together, or nothing if no identity has several ids. Returns a row per
    removed id with the id that took its place and the messages it had ``sent`` and ``received``.
    A rekeyed store needs its ``secret``, to tell users whom nothing identifies.
    """
    snap = store.snapshot()
    users, messages = snap.users(), snap.messages()
    removed = cut_lineage(removed_ids(users, secret))
    if not removed.isEmpty():
        tag = f"v{snap.version + 1}-merged"
        tables = {t: snap.segments(t) for t in snap.manifest.tables}
        tables["users"], count = store.write_buckets(merged_users(users, secret), "users", tag)
        tables["messages"] = [store.write_segment(relinked_messages(messages, removed), "messages", tag)]
        stats = dict(snap.manifest.stats)
        stats["rows"] = {**store.counts(snap.version), "users": count}
        progress = dict(snap.manifest.progress)
        store.publish(snap.version, tables, note="repeated users merged", progress=progress, stats=stats)
    found = removed
    for side, name in zip(SIDES, ("sent", "received")):
        counts = messages.groupBy(F.col(side).alias("removed_id")).agg(F.count("*").alias(name))
        found = found.join(counts, "removed_id", "left")
    return found.fillna(0, ["sent", "received"])


# Erasing --------------------------------------------------------------------------

def keys_gone_from_feed(users: DataFrame, subscriptions: DataFrame, user_feed: DataFrame) -> DataFrame:
    """``user_key`` of all stored identities that no document of the users feed has."""
    stored = users.select("user_key").unionByName(subscriptions.select("user_key")).where("user_key IS NOT NULL")
    fed = user_feed.select(identity_hash("firstName", "lastName", "email").alias("user_key"))
    return stored.distinct().join(fed, "user_key", "left_anti")


def erase_users(store: Store, root: str, keys: DataFrame) -> tuple[Store, DataFrame]:
    """Start a store at ``root`` without the people whose ``user_key`` is in ``keys``.

    Their users and subscriptions go. Their messages stay, so that message counts hold, but
    lose the id that led to them. Quarantined rows are not taken over. Erased ids are never
    given to anybody else. Returns the new store and, per table, the rows before, deleted,
    blanked (messages that lost an id) and after.
    """
    snap, target = store.snapshot(), Store(store.spark, root)
    keys = cut_lineage(keys.select("user_key").where("user_key IS NOT NULL").distinct())
    left = {t: snap.table(t).join(keys, "user_key", "left_anti") for t in ("users", "subscriptions")}
    gone = cut_lineage(snap.users().join(keys, "user_key", "left_semi").select("user_id").distinct())
    messages = snap.messages().withColumn("blanked", F.lit(False))
    for side in SIDES:
        own = gone.select(F.col("user_id").alias(side), F.lit(True).alias("erased"))
        messages = messages.join(own, side, "left").withColumn("blanked", F.expr("blanked OR erased IS NOT NULL"))
        messages = messages.withColumn(side, F.when(F.col("erased").isNull(), F.col(side))).drop("erased")
    seen = Observation()
    left["messages"] = messages.observe(seen, F.count_if("blanked").alias("blanked"))
    parts = {t: [target.write_segment(left[t], t, "erased")] for t in TABLE_NAMES}
    taken = snap.users().agg(F.max("user_id")).first()[0] or 0
    taken = max(taken, snap.manifest.stats.get("max_user_id", 0))
    target = Store.create(store.spark, root, parts, store.bucket_count(), taken)
    before, after = store.counts(snap.version), target.counts()
    blanked = {"messages": seen.get["blanked"]}
    rows = [(t, before[t], before[t] - after[t], blanked.get(t, 0), after[t]) for t in TABLE_NAMES]
    schema = "table_name string, rows_before bigint, deleted bigint, blanked bigint, rows_after bigint"
    return target, store.spark.createDataFrame(rows, schema)


# Rekeying -------------------------------------------------------------------------

def rekey_store(store: Store, root: str, secret: str) -> Store:
    """Start a store at ``root`` whose identity hashes can't be computed without ``secret``.

    Anyone can hash a guessed name and e-mail and look for it among plain hashes. Here equal
    old keys become equal new ones, so links hold, and loads that are given the same secret
    recognise the users. The secret itself is stored nowhere.
    """
    snap, target = store.snapshot(), Store(store.spark, root)
    tables = {t: snap.table(t) for t in TABLE_NAMES}
    for t in ("users", "subscriptions"):
        tables[t] = tables[t].withColumn("user_key", keyed_hash("user_key", secret))
    parts = {t: [target.write_segment(df, t, "rekeyed")] for t, df in tables.items()}
    return Store.create(store.spark, root, parts, store.bucket_count(), snap.manifest.stats.get("max_user_id", 0))


def subscriptions_per_key(store: Store) -> DataFrame:
    """Each stored user's id and key, and how many subscriptions have that key."""
    snap = store.snapshot()
    counts = snap.subscriptions().groupBy("user_key").agg(F.count("*").alias("subscriptions"))
    return snap.users().join(counts, "user_key", "left").select(
        "user_id", "user_key", F.coalesce("subscriptions", F.lit(0)).alias("subscriptions")
    )


# Jobs over a table folder ---------------------------------------------------------

def merge_repeated_users_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the repeated users of a store that starts as the folder's stored tables."""
    return merge_repeated_users(store_from_folder(spark, tables, "merged-users"))


def erase_users_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Erase everybody gone from the users feed; the new store is at ``root`` or in the scratch folder."""
    store = store_from_folder(spark, tables, "before-erasing")
    snap = store.snapshot()
    keys = keys_gone_from_feed(snap.users(), snap.subscriptions(), TableFolder(spark, tables).user_feed())
    return erase_users(store, root or scratch_path(spark, "erased-users"), keys)[1]


def rekey_store_job(spark: SparkSession, tables: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Rekey the folder's stored tables into a new store, by default with a secret made for this run."""
    store = store_from_folder(spark, tables, "before-rekeying")
    secret = secret or secrets.token_hex(32)
    return subscriptions_per_key(rekey_store(store, root or scratch_path(spark, "rekeyed-store"), secret))


MERGE_REPEATED_USERS_SQL = f"""
SELECT user_id AS removed_id, kept_id, user_key,
       (SELECT COUNT(*) FROM stored_messages WHERE sender_id = user_id) AS sent,
       (SELECT COUNT(*) FROM stored_messages WHERE receiver_id = user_id) AS received
FROM (SELECT user_id, user_key, MIN(user_id) OVER (PARTITION BY user_key) AS kept_id FROM stored_users
      WHERE user_key IS NOT NULL AND user_key <> '{NOBODY}')
WHERE user_id > kept_id
"""

ERASE_USERS_SQL = """
WITH fed AS (SELECT DISTINCT md5(concat_ws(',', firstName, lastName, email)) AS user_key FROM user_feed),
gone AS (SELECT DISTINCT user_id FROM stored_users WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM fed)),
counts AS (
  SELECT 'users' AS table_name, COUNT(*) AS rows_before,
         COUNT(*) FILTER (user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM fed)) AS deleted, 0 AS blanked
  FROM stored_users
  UNION ALL
  SELECT 'subscriptions', COUNT(*),
         COUNT(*) FILTER (user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM fed)), 0
  FROM stored_subscriptions
  UNION ALL
  SELECT 'messages', COUNT(*), 0,
         COUNT(*) FILTER (coalesce(sender_id IN (SELECT user_id FROM gone), false)
                          OR coalesce(receiver_id IN (SELECT user_id FROM gone), false))
  FROM stored_messages)
SELECT table_name, rows_before, deleted, blanked, rows_before - deleted AS rows_after FROM counts
"""

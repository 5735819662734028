"""Store maintenance: correcting messages from the feed, repairing exact duplicates,
and exporting users in the legacy text form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions import legacy_text
from feedsync.operators.dedupe import latest_per_key
from feedsync.operators.normalize import normalize_messages
from feedsync.plans.loads import store_from_folder
from feedsync.sources.store import SORTED_BY, TABLE_NAMES, Store
from feedsync.sources.tables import TableFolder

MESSAGE_FIELDS = ["message_id", "created_at", "sender_id", "receiver_id"]


def latest_complete_messages(message_feed: DataFrame) -> DataFrame:
    """One typed record per message id: the latest fetched among complete records."""
    typed = normalize_messages(message_feed, keep=["fetched_at"])
    complete = typed.where(
        F.col("message_id").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull()
    )
    return latest_per_key(complete, ["message_id"], ["fetched_at"]).select(*MESSAGE_FIELDS)


def corrected_messages(stored: DataFrame, feed_latest: DataFrame) -> DataFrame:
    """Stored messages with time, sender and receiver taken from the feed where the id
    is present in both; no row is added or removed."""
    f = feed_latest.select(
        F.col("message_id").alias("f_id"),
        F.col("created_at").alias("f_created_at"),
        F.col("sender_id").alias("f_sender_id"),
        F.col("receiver_id").alias("f_receiver_id"),
    )
    j = stored.join(f, stored["message_id"] == f["f_id"], "left")
    hit = F.col("f_id").isNotNull()
    return j.select(
        "message_id",
        *[
            F.when(hit, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("created_at", "sender_id", "receiver_id")
        ],
    )


def correct_messages(store: Store, message_feed: DataFrame) -> DataFrame:
    """Rewrite the messages table with the feed's values and publish it as a new version."""
    snap = store.snapshot()
    fixed = corrected_messages(snap.messages(), latest_complete_messages(message_feed))
    path = store.write_segment(fixed, "messages", f"v{snap.version + 1}-corrected")
    tables = {t: snap.segments(t) for t in snap.manifest.tables}
    tables["messages"] = [path]
    version = store.publish(
        snap.version,
        tables,
        note="messages corrected from feed",
        progress=dict(snap.manifest.progress),
        stats=dict(snap.manifest.stats),
    )
    return store.read("messages", version)


def repair_duplicates(store: Store) -> DataFrame:
    """Keep one copy of every exact duplicate row in all three tables; publish once.

    Each table is rewritten as one new segment; readers keep seeing the previous
    version until the single manifest naming all three is published.
    """
    snap = store.snapshot()
    tables, before = {t: snap.segments(t) for t in snap.manifest.tables}, {}
    for t in TABLE_NAMES:
        df = snap.table(t)
        before[t] = df.count()
        tables[t] = [store.write_segment(df.distinct(), t, f"v{snap.version + 1}-repaired")]
    after_rows = {t: store.segment_rows(tables[t][0], t) for t in TABLE_NAMES}
    stats = dict(snap.manifest.stats)
    stats["rows"] = after_rows
    store.publish(
        snap.version,
        tables,
        note="exact duplicates removed",
        progress=dict(snap.manifest.progress),
        stats=stats,
    )
    rows = [(t, before[t], after_rows[t]) for t in TABLE_NAMES]
    return store.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint"
    )


def compact_store(store: Store, tables: tuple[str, ...] = ("messages",), min_segments: int = 2) -> dict[str, int]:
    """Rewrite each named table with at least ``min_segments`` segments as one segment.

    Every load appends a segment, so a long-lived store collects many small files;
    compaction merges them (messages come out sorted by id, which keeps id-range
    lookups cheap) and publishes one new version. Rows are unchanged. Returns the
    number of segments merged per table.
    """
    snap = store.snapshot()
    out = {name: snap.segments(name) for name in snap.manifest.tables}
    merged = {}
    for t in tables:
        segments = snap.segments(t)
        if len(segments) < min_segments:
            continue
        rows = snap.table(t)
        if t in SORTED_BY:
            # Range-partition on the sort key so each file covers its own key range and
            # a lookup by key range skips whole files, not just row groups.
            parts = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(parts, SORTED_BY[t])
        out[t] = [store.write_segment(rows, t, f"v{snap.version + 1}-compacted")]
        merged[t] = len(segments)
    if merged:
        store.publish(
            snap.version,
            out,
            note=f"compacted {', '.join(merged)}",
            progress=dict(snap.manifest.progress),
            stats=dict(snap.manifest.stats),
        )
    return merged


def legacy_text_export(users: DataFrame) -> DataFrame:
    """Users as the old store held them: missing text as 'None', flags as 'True'/'False'."""
    text_cols = ["user_key", "city", "country", "zip_code", "email_domain", "gender"]
    return users.select(
        "user_id",
        *[legacy_text(c).alias(c) for c in text_cols[:1]],
        "created_at",
        "updated_at",
        *[legacy_text(c).alias(c) for c in text_cols[1:]],
        legacy_text("is_smoking", boolean=True).alias("is_smoking"),
        legacy_text("profession").alias("profession"),
        legacy_text("income").alias("income"),
    )


LEGACY_TEXT_EXPORT_SQL = """
SELECT user_id, coalesce(user_key, 'None') AS user_key, created_at, updated_at,
       coalesce(city, 'None') AS city, coalesce(country, 'None') AS country,
       coalesce(zip_code, 'None') AS zip_code, coalesce(email_domain, 'None') AS email_domain,
       coalesce(gender, 'None') AS gender,
       CASE WHEN is_smoking THEN 'True' WHEN NOT is_smoking THEN 'False' ELSE 'None' END AS is_smoking,
       coalesce(profession, 'None') AS profession, coalesce(income, 'None') AS income
FROM stored_users
"""

REPAIR_STORE_DUPLICATES_SQL = """
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM stored_users) AS rows_before,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stored_users)) AS rows_after
UNION ALL SELECT 'subscriptions', (SELECT COUNT(*) FROM stored_subscriptions),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stored_subscriptions))
UNION ALL SELECT 'messages', (SELECT COUNT(*) FROM stored_messages),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stored_messages))
"""

CORRECT_MESSAGES_SQL = """
WITH f AS (
  SELECT message_id, created_at, sender_id, receiver_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
                                 ORDER BY fetched_at DESC, created_at DESC, sender_id DESC, receiver_id DESC) AS rn FROM (
      SELECT {id} AS message_id, {t} AS created_at, {s} AS sender_id, {r} AS receiver_id, fetched_at
      FROM message_feed)
    WHERE message_id IS NOT NULL AND created_at IS NOT NULL AND sender_id IS NOT NULL AND receiver_id IS NOT NULL)
  WHERE rn = 1)
SELECT m.message_id, coalesce(f.created_at, m.created_at) AS created_at,
       CASE WHEN f.message_id IS NOT NULL THEN f.sender_id ELSE m.sender_id END AS sender_id,
       CASE WHEN f.message_id IS NOT NULL THEN f.receiver_id ELSE m.receiver_id END AS receiver_id
FROM stored_messages m LEFT JOIN f ON f.message_id = m.message_id
"""


def _correct_messages_sql() -> str:
    from feedsync.plans.changesets import sql_id, sql_time

    return CORRECT_MESSAGES_SQL.format(
        id=sql_id("id"), t=sql_time("createdAt"), s=sql_id("senderId"), r=sql_id("receiverId")
    )


CORRECT_MESSAGES_SQL = _correct_messages_sql()


# Jobs over a table folder ---------------------------------------------------------

def correct_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    store = store_from_folder(spark, tables, "corrected-messages")
    return correct_messages(store, t.message_feed())


def repair_store_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    return repair_duplicates(store_from_folder(spark, tables, "repaired-store"))


def legacy_text_export_job(spark: SparkSession, tables: str) -> DataFrame:
    return legacy_text_export(TableFolder(spark, tables).stored_users())

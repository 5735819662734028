"""Load the feeds into the versioned store: the first full load, incremental loads,
restarting a stopped load, and a dry run of the rejection rules.

An incremental load

1. pins one snapshot of the store (every comparison reads that version only);
2. normalises both feeds, setting aside rejected rows with their reasons in the
   store's quarantine (documents whose times do not parse, with their subscriptions;
   subscriptions without a creation time; messages with any field that does not parse);
3. keeps one document per user key (latest ``updated_at``), one subscription per exact
   (user key, creation time) of the kept documents, and one record per message id
   (the earliest delivered);
4. inserts users whose key is not stored, numbered after the stored maximum in
   (created_at, user_key) order; rewrites stored users whose kept document was
   updated in another minute (ids kept);
5. inserts subscriptions with no stored row of the same key and creation minute, and
   rewrites stored rows that match a subscription of an updated user by that key
   (taking the nearest creation time when several match);
6. inserts messages whose id is not stored;
7. writes all new segments, then publishes the three tables together.

Each feed is read once: its rows, normalised and marked as kept or rejected, go to files that
all later steps start from. Users and subscriptions lie in buckets by user key, and only
buckets with a changed user are written anew; messages are only appended, and compared only
with stored files whose ids overlap the feed's. Nothing is deleted. Running the same load
twice inserts and updates nothing the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from feedsync.functions import minute_of, parse_feed_id
from feedsync.operators import changes
from feedsync.operators.dedupe import latest_per_key
from feedsync.operators.identity import keyed_hash
from feedsync.operators.ids import assign_dense_ids, next_id_base
from feedsync.operators.normalize import message_columns, normalize_users, subscription_columns
from feedsync.schemas import MESSAGES, STORED_TABLES, USER_ATTRIBUTES, USERS
from feedsync.session import join_path, scratch_path
from feedsync.sources.pages import page_records
from feedsync.sources.store import TABLE_NAMES, Store
from feedsync.sources.tables import TableFolder, read_parquet

SUMMARY_SCHEMA = "table_name string, inserted bigint, updated bigint, total bigint"


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop before it publishes (used to rehearse restarts)."""


@dataclass
class PreparedFeeds:
    """The feeds after normalisation, rejection and de-duplication."""

    documents: DataFrame  # the kept document per user_key; users and subscriptions derive from it
    users: DataFrame  # one row per user_key, normalised columns
    subscriptions: DataFrame  # one row per exact (user_key, created_at) of kept documents
    messages: DataFrame  # records with all fields parsed, repeated ids included
    rejected_users: DataFrame
    rejected_subscriptions: DataFrame
    rejected_messages: DataFrame


def _listed(problems: dict[str, Column]) -> Column:
    """The names of the problems that a row has, as the reason it is rejected; else NULL."""
    names = F.concat_ws(",", *[F.when(found, F.lit(name)) for name, found in problems.items()])
    return F.when(names != "", F.concat(F.lit("unparsed "), names))


def checked_users(user_feed: DataFrame, source_id: str | None = None, secret: str | None = None) -> DataFrame:
    """Normalised documents with their subscriptions and ``reason``, NULL for those to keep."""
    keep = ["subscription"]
    if source_id:
        user_feed = user_feed.withColumn("source_user_id", parse_feed_id(F.col(source_id)))
        keep.append("source_user_id")
    users = normalize_users(user_feed, keep=keep)
    if secret:
        users = users.withColumn("user_key", keyed_hash("user_key", secret))
    return users.withColumn("reason", _listed({c: F.col(c).isNull() for c in ("created_at", "updated_at")}))


def checked_messages(message_feed: DataFrame) -> DataFrame:
    """Typed message records with ``reason``, NULL for those to keep."""
    typed = message_feed.select(*message_columns(), "fetched_at")
    return typed.withColumn("reason", _listed({c: F.col(c).isNull() for c in MESSAGES.fieldNames()}))


def prepare_feeds(
    user_feed: DataFrame, message_feed: DataFrame, source_id: str | None = None
) -> PreparedFeeds:
    """Normalise, reject and de-duplicate both feeds (lazy; nothing is computed here).

    With ``source_id`` the users keep that feed column, parsed as an integer id, as
    ``source_user_id``.
    """
    return _prepared(checked_users(user_feed, source_id), checked_messages(message_feed))


def _prepared(users: DataFrame, messages: DataFrame) -> PreparedFeeds:
    """Split checked feed rows into kept and rejected ones, and de-duplicate those kept."""
    kept, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
    kept_docs = latest_per_key(users.where(kept).drop("reason"), ["user_key"], ["updated_at"])
    subs_of_kept = _subscriptions_of(kept_docs)
    subs_of_rejected = _subscriptions_of(users.where(rejected))
    untimed = subs_of_kept.where(F.col("created_at").isNull())
    kept_subs = latest_per_key(
        subs_of_kept.where(F.col("created_at").isNotNull()),
        ["user_key", "created_at"],
        ["start_date", "end_date", "status", "amount"],
    )
    return PreparedFeeds(
        documents=kept_docs,
        users=kept_docs.drop("subscription"),
        subscriptions=kept_subs,
        messages=messages.where(kept).drop("reason"),
        rejected_users=users.where(rejected).drop("subscription", "source_user_id"),
        rejected_subscriptions=subs_of_rejected.withColumn("reason", F.lit("owner rejected")).unionByName(
            untimed.withColumn("reason", F.lit("unparsed created_at"))
        ),
        rejected_messages=messages.where(rejected),
    )


def staged_feeds(
    user_feed: DataFrame, message_feed: DataFrame, source_id: str | None = None, secret: str | None = None
) -> tuple[PreparedFeeds, tuple[int, int] | None]:
    """Both feeds prepared from files that hold their rows kept apart from the rejected ones.

    Each feed is read once, to write these files. Also returns the least and greatest message
    id to load, or None without messages.
    """
    spark = user_feed.sparkSession
    root = scratch_path(spark, "checked-feeds")
    ids = Observation()
    kept_id = F.when(F.col("reason").isNull(), F.col("message_id"))
    messages = checked_messages(message_feed).observe(ids, F.min(kept_id).alias("low"), F.max(kept_id).alias("high"))
    read_back = []
    for name, rows in (("users", checked_users(user_feed, source_id, secret)), ("messages", messages)):
        path = join_path(root, name)
        rows.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
        # A filter on the reason alone would read both folders.
        schema = StructType([*rows.schema.fields, StructField("rejected", BooleanType())])
        back = spark.read.schema(schema).parquet(path)
        kept = back.where("NOT rejected").withColumn("reason", F.lit(None).cast("string"))
        read_back.append(kept.unionByName(back.where("rejected")).drop("rejected"))
    low, high = ids.get["low"], ids.get["high"]
    return _prepared(*read_back), None if low is None else (low, high)


def unseen_messages(messages: DataFrame, stored_messages: DataFrame) -> DataFrame:
    """The earliest delivered record of each message id that isn't stored.

    Stored ids go first: most of a feed is stored already, so little is left to de-duplicate.
    """
    fresh = changes.new_messages(messages, stored_messages)
    return latest_per_key(fresh, ["message_id"], ["fetched_at"], earliest=True).select(*MESSAGES.fieldNames())


def within(stored_messages: DataFrame, ids: tuple[int, int] | None) -> DataFrame:
    """Stored messages with ids in this range, the only ones that a load can meet again.

    Files are sorted by id, so most of a large store isn't read.
    """
    return stored_messages.where(F.col("message_id").between(*ids)) if ids else stored_messages.limit(0)


def _subscriptions_of(docs: DataFrame) -> DataFrame:
    """Flat subscription rows of already-normalised documents that still carry the list."""
    exploded = docs.select("user_key", F.explode("subscription").alias("sub"))
    return exploded.select(*subscription_columns("sub"))


def flag_user_updates(stored_users: DataFrame, kept_users: DataFrame) -> DataFrame:
    """Stored users with the kept document's attributes where the update minute moved.

    One row per stored row (the kept users are unique per key), plus ``rewritten``.
    NULL times on either side never count as a change.
    """
    incoming = kept_users.select(
        F.col("user_key").alias("in_key"), *[F.col(c).alias(f"in_{c}") for c in USER_ATTRIBUTES]
    )
    joined = stored_users.join(
        incoming,
        (stored_users["user_key"] == incoming["in_key"])
        & (minute_of(stored_users["updated_at"]) != minute_of(incoming["in_updated_at"])),
        "left",
    )
    hit = F.col("in_key").isNotNull()
    return joined.select(
        "user_id",
        "user_key",
        *[F.when(hit, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c) for c in USER_ATTRIBUTES],
        hit.alias("rewritten"),
    )


def nearest_subscription_values(
    stored_subs: DataFrame, kept_subs: DataFrame, updated_keys: DataFrame
) -> DataFrame:
    """New values for stored subscriptions of updated users, per stored (key, created_at).

    A stored row matches the kept subscriptions of an updated user with the same key
    and creation minute; with several candidates the nearest creation time wins (ties
    broken on the remaining values). Computed once per distinct stored
    (user_key, created_at), so duplicate stored rows cost nothing extra. Columns:
    p_key, p_created_at and the five new values.
    """
    keys = updated_keys.select(F.col("user_key").alias("upd_key")).distinct()
    candidates = kept_subs.join(keys, kept_subs["user_key"] == keys["upd_key"], "left_semi").select(
        F.col("user_key").alias("c_key"),
        minute_of("created_at").alias("c_minute"),
        F.col("created_at").alias("c_created_at"),
        F.col("start_date").alias("c_start_date"),
        F.col("end_date").alias("c_end_date"),
        F.col("status").alias("c_status"),
        F.col("amount").alias("c_amount"),
    )
    stored_pairs = (
        stored_subs.select(F.col("user_key").alias("p_key"), F.col("created_at").alias("p_created_at"))
        .where(F.col("p_key").isNotNull() & F.col("p_created_at").isNotNull())
        .join(keys, F.col("p_key") == keys["upd_key"], "left_semi")
        .distinct()
    )
    distance = F.abs(F.unix_micros("c_created_at") - F.unix_micros("p_created_at"))
    nearest = (
        stored_pairs.join(
            candidates,
            (stored_pairs["p_key"] == candidates["c_key"])
            & (minute_of(stored_pairs["p_created_at"]) == candidates["c_minute"]),
        )
        .groupBy("p_key", "p_created_at")
        .agg(
            F.min(
                F.struct(
                    distance.alias("d"),
                    "c_created_at",
                    "c_start_date",
                    "c_end_date",
                    "c_status",
                    "c_amount",
                )
            ).alias("pick")
        )
    )
    return nearest.select(
        "p_key",
        "p_created_at",
        *[F.col(f"pick.c_{c}").alias(c) for c in ("created_at", "start_date", "end_date", "status", "amount")],
    )


def flag_subscription_updates(
    stored_subs: DataFrame, kept_subs: DataFrame, updated_keys: DataFrame
) -> DataFrame:
    """Stored subscriptions with the nearest new values applied, plus ``rewritten``."""
    nearest = nearest_subscription_values(stored_subs, kept_subs, updated_keys)
    values = ["created_at", "start_date", "end_date", "status", "amount"]
    renamed = nearest.select("p_key", "p_created_at", *[F.col(c).alias(f"n_{c}") for c in values])
    joined = stored_subs.join(
        renamed,
        (stored_subs["user_key"] == renamed["p_key"])
        & (stored_subs["created_at"] == renamed["p_created_at"]),
        "left",
    )
    hit = F.col("p_key").isNotNull()
    return joined.select(
        "user_key",
        *[F.when(hit, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        hit.alias("rewritten"),
    )


def _quarantine_rows(feeds: PreparedFeeds) -> DataFrame:
    """All rejected rows in one table: source table, reason and the masked record as JSON."""
    parts = []
    for name, df in (
        ("users", feeds.rejected_users),
        ("subscriptions", feeds.rejected_subscriptions),
        ("messages", feeds.rejected_messages),
    ):
        fields = [c for c in df.columns if c != "reason"]
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "reason",
                F.to_json(F.struct(*fields)).alias("record"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def apply_load(
    store: Store,
    user_feed: DataFrame,
    message_feed: DataFrame,
    note: str = "incremental load",
    stop_before_publish: bool = False,
    progress: dict | None = None,
    source_id: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Run one load against the latest version of ``store`` and publish the result.

    New users are numbered after the stored maximum in (created_at, user_key) order;
    with ``source_id`` they take that feed column's integer id instead, so messages
    join to the users the source meant (a store should use one mode throughout). A store
    whose identities were rekeyed needs the same ``secret``.

    Every change set is computed and written once; its size is then read from the
    written files' metadata. Users and subscriptions are rewritten only in the buckets that
    hold a changed user. Returns one row per table: table_name, inserted, updated, total (rows
    after). With ``stop_before_publish`` everything is written but the load stops with
    :class:`LoadInterrupted` before publishing, leaving the store as it was.
    """
    spark = store.spark
    snap = store.snapshot()
    tag = f"v{snap.version + 1}"
    feeds, message_ids = staged_feeds(user_feed, message_feed, source_id, secret)
    kept = [feeds.documents.persist(), feeds.subscriptions.persist()]
    stored_users, stored_subs, stored_msgs = snap.users(), snap.subscriptions(), snap.messages()
    tables = {t: snap.segments(t) for t in snap.manifest.tables}
    stats = dict(snap.manifest.stats)
    rows = dict(stats.get("rows") or {t: snap.table(t).count() for t in TABLE_NAMES})
    base = stats.get("max_user_id")
    if base is None:
        base = next_id_base(stored_users)
    inserted, updated = {}, dict.fromkeys(TABLE_NAMES, 0)
    try:
        # Rejected rows with their reasons, masked like the stored rows.
        _quarantine_rows(feeds).write.mode("errorifexists").parquet(store.quarantine_path("load", tag))

        # Stored rows of changed users, in the buckets that hold them.
        changed = changes.changed_users(feeds.users, stored_users).select("user_key").distinct().persist()
        kept.append(changed)
        touched = {r.bucket for r in changed.select(store.bucket().alias("bucket")).distinct().collect()}
        if touched:
            for table, rewrite in (
                ("users", lambda old: flag_user_updates(old, feeds.users)),
                ("subscriptions", lambda old: flag_subscription_updates(old, feeds.subscriptions, changed)),
            ):
                untouched, held = snap.holding(table, touched)
                old = read_parquet(spark, held, STORED_TABLES[table])
                parts, n = store.write_buckets(rewrite(old), table, f"{tag}-rewrite", F.col("rewritten"))
                if n:
                    tables[table], updated[table] = untouched + parts, n

        # New users and subscriptions.
        fresh = changes.new_users(feeds.users, stored_users)
        if source_id:
            numbered = fresh.withColumn("user_id", F.col("source_user_id"))
        else:
            numbered = assign_dense_ids(fresh, ["created_at", "user_key"], int(base))
        new_subs = changes.new_subscriptions(feeds.subscriptions, stored_subs)
        for table, new in (("users", numbered), ("subscriptions", new_subs)):
            parts, inserted[table] = store.write_buckets(new, table, f"{tag}-insert")
            tables[table] = tables[table] + parts

        # Messages: inserts only.
        path = store.write_segment(
            unseen_messages(feeds.messages, within(stored_msgs, message_ids)), "messages", f"{tag}-insert"
        )
        inserted["messages"] = store.segment_rows(path, "messages")
        if inserted["messages"]:
            tables["messages"] = tables["messages"] + [path]
    finally:
        for df in kept:
            df.unpersist()

    for t in TABLE_NAMES:
        rows[t] = int(rows.get(t, 0)) + int(inserted[t])
    stats["rows"] = rows
    stats["updated"] = {"version": snap.version + 1, "rows": updated}
    stats["max_user_id"] = int(base) + int(inserted["users"])
    if source_id:
        top = read_parquet(spark, tables["users"], USERS).agg(F.max("user_id")).first()[0]
        stats["max_user_id"] = int(top) if top is not None else 0
    if stop_before_publish:
        raise LoadInterrupted(f"stopped before publishing version {snap.version + 1}")
    recorded = {**snap.manifest.progress, **(progress or {})}
    store.publish(snap.version, tables, note=note, progress=recorded, stats=stats)
    summary = [(t, int(inserted[t]), int(updated[t]), int(rows[t])) for t in TABLE_NAMES]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def load_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Load the records of fetched pages of both feeds, as :func:`apply_load` loads the feeds.

    Unusable pages are set aside whole in the store's quarantine, with their id and the reason.
    """
    users, bad_users = page_records(pages, "users")
    messages, bad_messages = page_records(pages, "messages")
    tag = f"v{store.snapshot().version + 1}"
    bad_users.unionByName(bad_messages).write.parquet(store.quarantine_path("pages", tag))
    return apply_load(store, users.drop("page_id"), messages.drop("page_id"), note="load of fetched pages")


def quarantine_summary(user_feed: DataFrame, message_feed: DataFrame) -> DataFrame:
    """Dry run of the load's rejection rules: rows set aside per table and reason."""
    feeds = prepare_feeds(user_feed, message_feed)
    return (
        _quarantine_rows(feeds)
        .groupBy("table_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Jobs over a table folder ---------------------------------------------------------

def store_from_folder(spark: SparkSession, tables: str, purpose: str, empty: bool = False) -> Store:
    t = TableFolder(spark, tables)
    root = scratch_path(spark, purpose)
    if empty:
        return Store.create(spark, root)
    return Store.from_tables(
        spark,
        root,
        t.path("stored_users"),
        t.path("stored_subscriptions"),
        t.path("stored_messages"),
    )


def initial_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load both feeds into a new, empty store; every kept row is an insert."""
    t = TableFolder(spark, tables)
    store = store_from_folder(spark, tables, "initial-load", empty=True)
    return apply_load(store, t.user_feed(), t.message_feed(), note="initial load")


def incremental_load_job(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Load both feeds into the lasting store at ``store``, so that repeated runs add up.

    Without one, a new store starts as the folder's stored tables.
    """
    t = TableFolder(spark, tables)
    target = Store.opened(spark, store) if store else store_from_folder(spark, tables, "incremental-load")
    return apply_load(target, t.user_feed(), t.message_feed())


def load_feed_pages_job(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Load fetched pages into the lasting store at ``store``, or into a new one that starts
    as the folder's stored tables.
    """
    target = Store.opened(spark, store) if store else store_from_folder(spark, tables, "page-load")
    return load_pages(target, TableFolder(spark, tables).feed_pages())


def load_quarantine_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the next load would set aside, per table and reason; writes nothing."""
    t = TableFolder(spark, tables)
    return quarantine_summary(t.user_feed(), t.message_feed())


def resume_interrupted_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a load after it wrote its segments, check the store is unchanged, run again.

    The stopped attempt's segments are never published, so they are simply ignored
    by the restart; the published result equals one uninterrupted load.
    """
    t = TableFolder(spark, tables)
    store = store_from_folder(spark, tables, "resumed-load")
    before = store.latest_version()
    try:
        apply_load(store, t.user_feed(), t.message_feed(), stop_before_publish=True)
    except LoadInterrupted:
        pass
    if store.latest_version() != before:
        raise RuntimeError("a stopped load changed the published store")
    return apply_load(store, t.user_feed(), t.message_feed(), note="restarted load")



# The load's counts in plain SQL, for cross-checking on a second engine. --------------

def _load_counts_sql(empty_store: bool) -> str:
    from feedsync.plans.changesets import SQL_KEY, sql_id, sql_time

    su = "(SELECT * FROM stored_users WHERE false)" if empty_store else "stored_users"
    ss = "(SELECT * FROM stored_subscriptions WHERE false)" if empty_store else "stored_subscriptions"
    sm = "(SELECT * FROM stored_messages WHERE false)" if empty_store else "stored_messages"
    return f"""
WITH docs AS (
  SELECT {SQL_KEY} AS user_key, {sql_time('createdAt')} AS created_at, {sql_time('updatedAt')} AS updated_at,
         subscription
  FROM user_feed),
valid AS (SELECT * FROM docs WHERE created_at IS NOT NULL AND updated_at IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY updated_at DESC, created_at DESC) AS rn FROM valid),
kept AS (SELECT * FROM ranked WHERE rn = 1),
ksubs AS (SELECT DISTINCT user_key, created_at FROM (
  SELECT user_key, {sql_time('s.createdAt')} AS created_at FROM (SELECT user_key, unnest(subscription) AS s FROM kept))
  WHERE created_at IS NOT NULL),
msgs AS (SELECT DISTINCT message_id FROM (
  SELECT {sql_id('id')} AS message_id, {sql_time('createdAt')} AS t, {sql_id('senderId')} AS s, {sql_id('receiverId')} AS r
  FROM message_feed) WHERE message_id IS NOT NULL AND t IS NOT NULL AND s IS NOT NULL AND r IS NOT NULL),
upd_users AS (SELECT s.* FROM {su} s JOIN kept k ON k.user_key = s.user_key
  AND date_trunc('minute', s.updated_at) <> date_trunc('minute', k.updated_at)),
ins_users AS (SELECT * FROM kept WHERE user_key NOT IN (SELECT user_key FROM {su} WHERE user_key IS NOT NULL)),
ins_subs AS (SELECT * FROM ksubs c WHERE NOT EXISTS (SELECT 1 FROM {ss} s WHERE s.user_key = c.user_key
  AND date_trunc('minute', s.created_at) = date_trunc('minute', c.created_at))),
upd_subs AS (SELECT * FROM {ss} s WHERE s.user_key IN (SELECT user_key FROM upd_users) AND EXISTS (
  SELECT 1 FROM ksubs c WHERE c.user_key = s.user_key AND date_trunc('minute', c.created_at) = date_trunc('minute', s.created_at))),
ins_msgs AS (SELECT * FROM msgs WHERE message_id NOT IN (SELECT message_id FROM {sm} WHERE message_id IS NOT NULL))
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM ins_users) AS inserted, (SELECT COUNT(*) FROM upd_users) AS updated,
       (SELECT COUNT(*) FROM {su}) + (SELECT COUNT(*) FROM ins_users) AS total
UNION ALL SELECT 'subscriptions', (SELECT COUNT(*) FROM ins_subs), (SELECT COUNT(*) FROM upd_subs),
       (SELECT COUNT(*) FROM {ss}) + (SELECT COUNT(*) FROM ins_subs)
UNION ALL SELECT 'messages', (SELECT COUNT(*) FROM ins_msgs), 0, (SELECT COUNT(*) FROM {sm}) + (SELECT COUNT(*) FROM ins_msgs)
"""


INITIAL_LOAD_SQL = _load_counts_sql(empty_store=True)
INCREMENTAL_LOAD_SQL = _load_counts_sql(empty_store=False)

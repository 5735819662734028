"""Jobs over the raw feeds: normalisation, change sets, the dry-run summary and the
pre-load checks (latest document per user, new ids, required fields).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators import changes
from feedsync.operators.dedupe import latest_per_key
from feedsync.operators.ids import assign_dense_ids, next_id_base
from feedsync.operators.normalize import (
    normalize_messages,
    normalize_subscriptions,
    normalize_users,
)
from feedsync.operators.validate import REQUIRED_USER_FIELDS, split_required
from feedsync.session import join_path, scratch_path
from feedsync.sources.tables import TableFolder


# Normalisation ---------------------------------------------------------------------

def normalize_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_users(TableFolder(spark, tables).user_feed())


def normalize_subscriptions_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_subscriptions(TableFolder(spark, tables).user_feed())


def normalize_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_messages(TableFolder(spark, tables).message_feed())


# Change sets ----------------------------------------------------------------------

class ChangeSets:
    """The six change sets of one feed/store comparison, built lazily."""

    def __init__(self, spark: SparkSession, tables: str):
        t = TableFolder(spark, tables)
        self.feed_users = normalize_users(t.user_feed())
        self.feed_subscriptions = normalize_subscriptions(t.user_feed())
        self.feed_messages = normalize_messages(t.message_feed())
        self.stored_users = t.stored_users()
        self.stored_subscriptions = t.stored_subscriptions()
        self.stored_messages = t.stored_messages()

    def new_users(self) -> DataFrame:
        return changes.new_users(self.feed_users, self.stored_users)

    def new_subscriptions(self) -> DataFrame:
        return changes.new_subscriptions(self.feed_subscriptions, self.stored_subscriptions)

    def new_messages(self) -> DataFrame:
        return changes.new_messages(self.feed_messages, self.stored_messages)

    def changed_users(self) -> DataFrame:
        return changes.changed_users(self.feed_users, self.stored_users)

    def subscriptions_of_changed_users(self) -> DataFrame:
        return changes.subscriptions_of_changed_users(self.feed_subscriptions, self.changed_users())

    def changed_subscriptions(self) -> DataFrame:
        return changes.changed_subscriptions(
            self.subscriptions_of_changed_users(), self.stored_subscriptions
        )

    def all(self) -> dict[str, DataFrame]:
        return {
            "new_users": self.new_users(),
            "new_subscriptions": self.new_subscriptions(),
            "new_messages": self.new_messages(),
            "changed_users": self.changed_users(),
            "subscriptions_of_changed_users": self.subscriptions_of_changed_users(),
            "changed_subscriptions": self.changed_subscriptions(),
        }


def new_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).new_users()


def new_subscriptions_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).new_subscriptions()


def new_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).new_messages()


def changed_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).changed_users()


def subscriptions_of_changed_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).subscriptions_of_changed_users()


def changed_subscriptions_job(spark: SparkSession, tables: str) -> DataFrame:
    return ChangeSets(spark, tables).changed_subscriptions()


def load_change_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run: the size of every change set the next load would compute; writes nothing."""
    return changes.change_set_sizes(ChangeSets(spark, tables).all())


def changed_user_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    c = ChangeSets(spark, tables)
    return changes.changed_user_fields(c.changed_users(), c.stored_users)


# Pre-load checks -------------------------------------------------------------------

def valid_time_users(feed_users: DataFrame) -> DataFrame:
    return feed_users.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())


def latest_feed_users(feed_users: DataFrame) -> DataFrame:
    """One current document per user key (latest ``updated_at``) and its document count."""
    return latest_per_key(
        valid_time_users(feed_users), ["user_key"], ["updated_at"], count_as="n_documents"
    )


def latest_feed_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return latest_feed_users(normalize_users(TableFolder(spark, tables).user_feed()))


def assign_user_ids(feed_users: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Ids for the feed users not yet stored: after the stored maximum, in
    (created_at, user_key) order, without gaps."""
    current = latest_per_key(valid_time_users(feed_users), ["user_key"], ["updated_at"])
    fresh = changes.new_users(current, stored_users).select("user_key", "created_at")
    return assign_dense_ids(fresh, ["created_at", "user_key"], next_id_base(stored_users)).select(
        "user_key", "created_at", "user_id"
    )


def assign_user_ids_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return assign_user_ids(normalize_users(t.user_feed()), t.stored_users())


def validate_required_fields(
    spark: SparkSession, feed_users: DataFrame, out: str, required: list[str] = REQUIRED_USER_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Write the valid and rejected normalised users to ``out/valid`` and ``out/rejected``.

    The normalised rows carry no names, address or full e-mail, so neither output
    holds personal data. Returns both tables read back.
    """
    valid, rejected = split_required(feed_users, required)
    valid.write.mode("errorifexists").parquet(join_path(out, "valid"))
    rejected.write.mode("errorifexists").parquet(join_path(out, "rejected"))
    return (
        spark.read.parquet(join_path(out, "valid")),
        spark.read.parquet(join_path(out, "rejected")),
    )


def validate_required_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    users = normalize_users(TableFolder(spark, tables).user_feed())
    _, rejected = validate_required_fields(spark, users, scratch_path(spark, "validated"))
    return rejected


# The same rules in plain SQL, for cross-checking the jobs on a second engine. --------

_TIME_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"


def sql_time(x: str) -> str:
    """SQL text parsing feed time text ``x`` the way :func:`parse_feed_time` does."""
    padded = (
        f"regexp_replace({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}})"
        f"(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$', '\\1:00\\2')"
    )
    # Text without a zone is UTC whatever the session's zone is.
    zoned = f"regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')"
    return (
        f"CASE WHEN regexp_full_match({x}, '{_TIME_TEXT}') THEN "
        f"CASE WHEN {zoned} THEN try_cast({padded} AS TIMESTAMPTZ) "
        f"ELSE timezone('UTC', try_cast({padded} AS TIMESTAMP)) END END"
    )


def sql_id(x: str) -> str:
    """SQL text parsing feed id text ``x`` the way :func:`parse_feed_id` does."""
    return f"CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({x}) AS BIGINT) END"


# SQL text of the identity hash over a users-feed row.
SQL_KEY = "md5(concat_ws(',', firstName, lastName, email))"

NORMALIZED_USERS_SQL = f"""
SELECT {SQL_KEY} AS user_key, {sql_time('createdAt')} AS created_at, {sql_time('updatedAt')} AS updated_at,
       city, country, zipCode AS zip_code,
       CASE WHEN email IS NOT NULL THEN regexp_extract(email, '@([^.]+)[.]', 1) END AS email_domain,
       profile.gender AS gender, profile.isSmoking AS is_smoking, profile.profession AS profession,
       profile.income AS income
FROM user_feed
"""

NORMALIZED_SUBSCRIPTIONS_SQL = f"""
SELECT user_key, {sql_time('s.createdAt')} AS created_at, {sql_time('s.startDate')} AS start_date,
       {sql_time('s.endDate')} AS end_date, s.status AS status, s.amount AS amount
FROM (SELECT {SQL_KEY} AS user_key, unnest(subscription) AS s FROM user_feed)
"""

NORMALIZED_MESSAGES_SQL = f"""
SELECT {sql_id('id')} AS message_id, {sql_time('createdAt')} AS created_at,
       {sql_id('senderId')} AS sender_id, {sql_id('receiverId')} AS receiver_id
FROM message_feed
"""

_CHANGE_CTES = f"""
WITH fu AS ({NORMALIZED_USERS_SQL}),
     fs AS ({NORMALIZED_SUBSCRIPTIONS_SQL}),
     fm AS ({NORMALIZED_MESSAGES_SQL}),
     new_users AS (SELECT * FROM fu WHERE NOT EXISTS
        (SELECT 1 FROM stored_users s WHERE s.user_key = fu.user_key)),
     new_subscriptions AS (SELECT * FROM fs WHERE NOT EXISTS
        (SELECT 1 FROM stored_subscriptions s WHERE s.user_key = fs.user_key
           AND date_trunc('minute', s.created_at) = date_trunc('minute', fs.created_at))),
     new_messages AS (SELECT * FROM fm WHERE NOT EXISTS
        (SELECT 1 FROM stored_messages s WHERE s.message_id = fm.message_id)),
     changed_users AS (SELECT * FROM fu WHERE EXISTS
        (SELECT 1 FROM stored_users s WHERE s.user_key = fu.user_key
           AND date_trunc('minute', s.updated_at) <> date_trunc('minute', fu.updated_at))),
     subscriptions_of_changed_users AS (SELECT * FROM fs WHERE fs.user_key IN (SELECT user_key FROM changed_users)),
     changed_subscriptions AS (SELECT * FROM subscriptions_of_changed_users c WHERE EXISTS
        (SELECT 1 FROM stored_subscriptions s WHERE s.user_key = c.user_key
           AND date_trunc('minute', s.created_at) = date_trunc('minute', c.created_at)))
"""

NEW_USERS_SQL = _CHANGE_CTES + "SELECT * FROM new_users"
NEW_SUBSCRIPTIONS_SQL = _CHANGE_CTES + "SELECT * FROM new_subscriptions"
NEW_MESSAGES_SQL = _CHANGE_CTES + "SELECT * FROM new_messages"
CHANGED_USERS_SQL = _CHANGE_CTES + "SELECT * FROM changed_users"
SUBSCRIPTIONS_OF_CHANGED_USERS_SQL = _CHANGE_CTES + "SELECT * FROM subscriptions_of_changed_users"
CHANGED_SUBSCRIPTIONS_SQL = _CHANGE_CTES + "SELECT * FROM changed_subscriptions"
LOAD_CHANGE_SUMMARY_SQL = _CHANGE_CTES + """
SELECT 'new_users' AS change_set, COUNT(*) AS rows FROM new_users
UNION ALL SELECT 'new_subscriptions', COUNT(*) FROM new_subscriptions
UNION ALL SELECT 'new_messages', COUNT(*) FROM new_messages
UNION ALL SELECT 'changed_users', COUNT(*) FROM changed_users
UNION ALL SELECT 'subscriptions_of_changed_users', COUNT(*) FROM subscriptions_of_changed_users
UNION ALL SELECT 'changed_subscriptions', COUNT(*) FROM changed_subscriptions
"""

CHANGED_USER_FIELDS_SQL = _CHANGE_CTES + """
SELECT s.user_id, s.updated_at AS stored_updated_at, c.updated_at AS feed_updated_at,
       concat_ws(',',
         CASE WHEN c.created_at IS DISTINCT FROM s.created_at THEN 'created_at' END,
         CASE WHEN c.city IS DISTINCT FROM s.city THEN 'city' END,
         CASE WHEN c.country IS DISTINCT FROM s.country THEN 'country' END,
         CASE WHEN c.zip_code IS DISTINCT FROM s.zip_code THEN 'zip_code' END,
         CASE WHEN c.email_domain IS DISTINCT FROM s.email_domain THEN 'email_domain' END,
         CASE WHEN c.gender IS DISTINCT FROM s.gender THEN 'gender' END,
         CASE WHEN c.is_smoking IS DISTINCT FROM s.is_smoking THEN 'is_smoking' END,
         CASE WHEN c.profession IS DISTINCT FROM s.profession THEN 'profession' END,
         CASE WHEN c.income IS DISTINCT FROM s.income THEN 'income' END) AS changed_fields
FROM changed_users c JOIN stored_users s ON s.user_key = c.user_key
 AND date_trunc('minute', s.updated_at) <> date_trunc('minute', c.updated_at)
"""

LATEST_FEED_USERS_FIXED_SQL = f"""
SELECT user_key, max(updated_at) AS updated_at, COUNT(*) AS n_documents
FROM ({NORMALIZED_USERS_SQL}) WHERE created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1
"""

ASSIGN_USER_IDS_SQL = f"""
WITH cur AS (
  SELECT user_key, first(created_at ORDER BY updated_at DESC, created_at DESC) AS created_at
  FROM ({NORMALIZED_USERS_SQL}) WHERE created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1),
fresh AS (SELECT * FROM cur WHERE NOT EXISTS (SELECT 1 FROM stored_users s WHERE s.user_key = cur.user_key))
SELECT user_key, created_at,
       (SELECT coalesce(max(user_id), 0) FROM stored_users) + ROW_NUMBER() OVER (ORDER BY created_at, user_key) AS user_id
FROM fresh
"""

VALIDATE_REQUIRED_FIELDS_SQL = f"""
SELECT *, concat_ws(',', CASE WHEN city IS NULL THEN 'city' END, CASE WHEN gender IS NULL THEN 'gender' END,
                         CASE WHEN email_domain IS NULL THEN 'email_domain' END) AS missing_fields
FROM ({NORMALIZED_USERS_SQL}) WHERE city IS NULL OR gender IS NULL OR email_domain IS NULL
"""

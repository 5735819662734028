"""The five business reports over the stored tables, and their close relatives.

1. Messages sent per day.
2. Users who never received a message.
3. Active subscriptions on a given day.
4. Senders without an active subscription — both as the original SQL wrote it
   (holds any non-Active subscription) and as the question asked it (no Active
   subscription covered the message when it was sent).
5. Users whose city is missing ('Noisy Data').

Each report is a DataFrame → DataFrame function plus a job that reads a table folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions import is_active_status, is_missing_city, smoking_flag
from feedsync.operators.coverage import split_by_coverage, uncovered_with_reason
from feedsync.sources.tables import TableFolder

DEFAULT_AS_OF = dt.date(2024, 4, 1)


def as_of_date(as_of: dt.date | str | None):
    """The report day as a literal; None means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def as_of_midnight(as_of) -> F.Column:
    return as_of_date(as_of).cast("timestamp")


# Report 1 -------------------------------------------------------------------------

def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Rows with a non-NULL id per UTC send date; NULL send times form one NULL date."""
    return messages.groupBy(F.to_date("created_at").alias("message_date")).agg(
        F.count("message_id").alias("daily_message_count")
    )


DAILY_MESSAGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS message_date, COUNT(message_id) AS daily_message_count
FROM stored_messages GROUP BY 1
"""


# Report 2 -------------------------------------------------------------------------

def receivers(messages: DataFrame) -> DataFrame:
    """Distinct non-NULL receiver ids (aggregated map-side before the shuffle)."""
    return messages.select("receiver_id").where(F.col("receiver_id").isNotNull()).distinct()


def users_without_messages(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Every stored user whose id is no message's receiver; all user columns."""
    r = receivers(messages)
    return users.join(r, users["user_id"] == r["receiver_id"], "left_anti")


USERS_WITHOUT_MESSAGES_SQL = """
SELECT u.* FROM stored_users u
WHERE NOT EXISTS (SELECT 1 FROM stored_messages m WHERE m.receiver_id = u.user_id)
"""


# Report 3 -------------------------------------------------------------------------

def active_subscriptions(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows that are Active and end at or after midnight starting ``as_of``.

    The start date is ignored, so subscriptions starting later still count.
    """
    return subscriptions.where((F.col("end_date") >= as_of_midnight(as_of)) & is_active_status("status"))


ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT * FROM stored_subscriptions
WHERE end_date >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status COLLATE NOCASE.NOACCENT = 'Active'
"""


def active_subscription_count(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: the number of active subscription rows (0 on empty input)."""
    return active_subscriptions(subscriptions, as_of).agg(
        F.count(F.lit(1)).alias("active_subscriptions_today")
    )


ACTIVE_SUBSCRIPTION_COUNT_SQL = """
SELECT COUNT(*) AS active_subscriptions_today FROM stored_subscriptions
WHERE end_date >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status COLLATE NOCASE.NOACCENT = 'Active'
"""


# Report 4 -------------------------------------------------------------------------

def senders(messages: DataFrame) -> DataFrame:
    return messages.select("sender_id").where(F.col("sender_id").isNotNull()).distinct()


def senders_with_inactive_subscription(
    users: DataFrame, subscriptions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Users who sent a message and hold at least one non-Active subscription.

    Written as two semi joins, which avoids the subscriptions × messages fan-out of
    the original three-way inner join.
    """
    s = senders(messages)
    inactive_keys = (
        subscriptions.where(~is_active_status("status"))
        .select(F.col("user_key").alias("inactive_key"))
        .where(F.col("inactive_key").isNotNull())
        .distinct()
    )
    return (
        users.join(s, users["user_id"] == s["sender_id"], "left_semi")
        .join(inactive_keys, F.col("user_key") == inactive_keys["inactive_key"], "left_semi")
        .select("user_id")
        .distinct()
    )


SENDERS_WITH_INACTIVE_SUBSCRIPTION_SQL = """
SELECT DISTINCT u.user_id FROM stored_users u
WHERE EXISTS (SELECT 1 FROM stored_messages m WHERE m.sender_id = u.user_id)
  AND EXISTS (SELECT 1 FROM stored_subscriptions s WHERE s.user_key = u.user_key
              AND (s.status IS NULL OR NOT (s.status COLLATE NOCASE.NOACCENT = 'Active')))
"""


def senders_without_active_subscription(
    users: DataFrame, subscriptions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Distinct senders with at least one message no Active subscription covered."""
    _, uncovered = split_by_coverage(messages.where(F.col("sender_id").isNotNull()), users, subscriptions)
    return uncovered.select("sender_id").distinct()


# Coverage condition shared by the SQL cross-checks below.
COVERED_SQL = """EXISTS (
    SELECT 1 FROM stored_users u JOIN stored_subscriptions s ON s.user_key = u.user_key
    WHERE u.user_id = m.sender_id AND s.status COLLATE NOCASE.NOACCENT = 'Active'
      AND s.start_date <= m.created_at AND m.created_at <= s.end_date)"""

SENDERS_WITHOUT_ACTIVE_SUBSCRIPTION_SQL = f"""
SELECT DISTINCT m.sender_id FROM stored_messages m
WHERE m.sender_id IS NOT NULL AND NOT {COVERED_SQL}
"""


def uncovered_messages(users: DataFrame, subscriptions: DataFrame, messages: DataFrame) -> DataFrame:
    """Every uncovered message row with its reason."""
    return uncovered_with_reason(messages, users, subscriptions)


UNCOVERED_MESSAGES_SQL = f"""
SELECT m.message_id, m.created_at, m.sender_id, m.receiver_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM stored_users u WHERE u.user_id = m.sender_id) THEN 'no_user'
       WHEN NOT EXISTS (SELECT 1 FROM stored_users u JOIN stored_subscriptions s ON s.user_key = u.user_key
                        WHERE u.user_id = m.sender_id AND s.status COLLATE NOCASE.NOACCENT = 'Active')
            THEN 'no_active_subscription'
       ELSE 'outside_period' END AS reason
FROM stored_messages m WHERE NOT {COVERED_SQL}
"""


def daily_uncovered_messages(
    users: DataFrame, subscriptions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Per send date: all message rows and the uncovered ones."""
    dated = messages.where(F.col("created_at").isNotNull())
    _, uncovered = split_by_coverage(dated, users, subscriptions)
    day = F.to_date("created_at").alias("message_date")
    total = dated.groupBy(day).agg(F.count(F.lit(1)).alias("total_messages"))
    bad = uncovered.groupBy(day).agg(F.count(F.lit(1)).alias("uncovered_messages"))
    return total.join(bad, "message_date", "left").select(
        "message_date",
        "total_messages",
        F.coalesce("uncovered_messages", F.lit(0)).cast("bigint").alias("uncovered_messages"),
    )


DAILY_UNCOVERED_MESSAGES_SQL = f"""
SELECT CAST(timezone('UTC', m.created_at) AS DATE) AS message_date, COUNT(*) AS total_messages,
       COUNT(*) FILTER (WHERE NOT {COVERED_SQL}) AS uncovered_messages
FROM stored_messages m WHERE m.created_at IS NOT NULL GROUP BY 1
"""


# Report 5 -------------------------------------------------------------------------

def noisy_user_labels(users: DataFrame) -> DataFrame:
    """'Noisy Data' when the city is missing (NULL or the text None), else 'Good Data'."""
    label = F.when(is_missing_city("city"), F.lit("Noisy Data")).otherwise(F.lit("Good Data"))
    return users.select("user_id", label.alias("data_quality"))


NOISY_USER_LABELS_SQL = """
SELECT user_id, CASE WHEN city IS NULL OR city COLLATE NOCASE.NOACCENT = 'None'
                     THEN 'Noisy Data' ELSE 'Good Data' END AS data_quality
FROM stored_users
"""


def smoking_flags(users: DataFrame) -> DataFrame:
    return users.select("user_id", smoking_flag("is_smoking").alias("smoking_flag"))


SMOKING_FLAG_SQL = """
SELECT user_id, CAST(CASE WHEN is_smoking THEN 1 ELSE 0 END AS INTEGER) AS smoking_flag FROM stored_users
"""


# Jobs over a table folder ---------------------------------------------------------

def daily_message_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_message_counts(TableFolder(spark, tables).stored_messages())


def users_without_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return users_without_messages(t.stored_users(), t.stored_messages())


def active_subscription_count_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return active_subscription_count(TableFolder(spark, tables).stored_subscriptions(), as_of)


def active_subscriptions_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return active_subscriptions(TableFolder(spark, tables).stored_subscriptions(), as_of)


def senders_with_inactive_subscription_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return senders_with_inactive_subscription(
        t.stored_users(), t.stored_subscriptions(), t.stored_messages()
    )


def senders_without_active_subscription_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return senders_without_active_subscription(
        t.stored_users(), t.stored_subscriptions(), t.stored_messages()
    )


def uncovered_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return uncovered_messages(t.stored_users(), t.stored_subscriptions(), t.stored_messages())


def daily_uncovered_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return daily_uncovered_messages(t.stored_users(), t.stored_subscriptions(), t.stored_messages())


def noisy_user_labels_job(spark: SparkSession, tables: str) -> DataFrame:
    return noisy_user_labels(TableFolder(spark, tables).stored_users())


def smoking_flag_job(spark: SparkSession, tables: str) -> DataFrame:
    return smoking_flags(TableFolder(spark, tables).stored_users())

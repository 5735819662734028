"""Activity and portfolio summaries over the stored tables.

Message volume by day, hour and month, per-sender and per-receiver activity, top-k
lists, per-user summaries and subscription breakdowns. All are grouped aggregates
that Spark computes partially on each partition before the shuffle, so a hot sender
(a broadcast account sends a large share of all messages) adds no shuffle weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.functions import is_active_status, is_missing_city, month_start, smoking_flag
from feedsync.plans.reports import DEFAULT_AS_OF, as_of_midnight, active_subscriptions, receivers
from feedsync.sources.tables import TableFolder


# Message volume -------------------------------------------------------------------

def sender_activity(messages: DataFrame) -> DataFrame:
    """Per sender: rows sent, distinct receivers, first and last send time."""
    return (
        messages.where(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(
            F.count(F.lit(1)).alias("messages_sent"),
            F.countDistinct("receiver_id").alias("distinct_receivers"),
            F.min("created_at").alias("first_sent_at"),
            F.max("created_at").alias("last_sent_at"),
        )
    )


SENDER_ACTIVITY_SQL = """
SELECT sender_id, COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS distinct_receivers,
       MIN(created_at) AS first_sent_at, MAX(created_at) AS last_sent_at
FROM stored_messages WHERE sender_id IS NOT NULL GROUP BY sender_id
"""


def receiver_activity(messages: DataFrame) -> DataFrame:
    """Per receiver: rows received and distinct senders."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.countDistinct("sender_id").alias("distinct_senders"),
        )
    )


RECEIVER_ACTIVITY_SQL = """
SELECT receiver_id, COUNT(*) AS messages_received, COUNT(DISTINCT sender_id) AS distinct_senders
FROM stored_messages WHERE receiver_id IS NOT NULL GROUP BY receiver_id
"""


def _top(messages: DataFrame, id_col: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` ids with the most rows, ranked 1..k (count desc, id asc).

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a merge of k rows per
    partition, so only the winners reach the final single-partition ranking.
    """
    counts = (
        messages.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    order = [F.col(count_col).desc(), F.col(id_col).asc()]
    winners = counts.orderBy(*order).limit(k)
    return winners.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), id_col, count_col
    )


def top_senders(messages: DataFrame, k: int = 10) -> DataFrame:
    return _top(messages, "sender_id", "messages_sent", k)


TOP_SENDERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, sender_id) AS INTEGER) AS rank, sender_id, n AS messages_sent
FROM (SELECT sender_id, COUNT(*) AS n FROM stored_messages WHERE sender_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""


def top_receivers(messages: DataFrame, k: int = 10) -> DataFrame:
    return _top(messages, "receiver_id", "messages_received", k)


TOP_RECEIVERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, receiver_id) AS INTEGER) AS rank, receiver_id, n AS messages_received
FROM (SELECT receiver_id, COUNT(*) AS n FROM stored_messages WHERE receiver_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""


def daily_active_senders(messages: DataFrame) -> DataFrame:
    return (
        messages.where(F.col("created_at").isNotNull() & F.col("sender_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("message_date"))
        .agg(F.countDistinct("sender_id").alias("active_senders"))
    )


DAILY_ACTIVE_SENDERS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS message_date, COUNT(DISTINCT sender_id) AS active_senders
FROM stored_messages WHERE created_at IS NOT NULL AND sender_id IS NOT NULL GROUP BY 1
"""


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    return (
        messages.where(F.col("created_at").isNotNull())
        .groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
        .agg(F.count("message_id").alias("messages"))
    )


HOURLY_MESSAGE_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, COUNT(message_id) AS messages
FROM stored_messages WHERE created_at IS NOT NULL GROUP BY 1
"""


def monthly_message_counts(messages: DataFrame) -> DataFrame:
    return (
        messages.where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month_start"))
        .agg(F.count("message_id").alias("messages"), F.countDistinct("sender_id").alias("senders"))
    )


MONTHLY_MESSAGE_COUNTS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start, COUNT(message_id) AS messages,
       COUNT(DISTINCT sender_id) AS senders
FROM stored_messages WHERE created_at IS NOT NULL GROUP BY 1
"""


def conversation_pairs(messages: DataFrame) -> DataFrame:
    """Per unordered pair of users who exchanged messages: rows in each direction."""
    a = F.least("sender_id", "receiver_id")
    b = F.greatest("sender_id", "receiver_id")
    return (
        messages.where(
            F.col("sender_id").isNotNull()
            & F.col("receiver_id").isNotNull()
            & (F.col("sender_id") != F.col("receiver_id"))
        )
        .groupBy(a.alias("user_a"), b.alias("user_b"))
        .agg(
            F.count(F.when(F.col("sender_id") < F.col("receiver_id"), 1)).alias("a_to_b"),
            F.count(F.when(F.col("sender_id") > F.col("receiver_id"), 1)).alias("b_to_a"),
        )
    )


CONVERSATION_PAIRS_SQL = """
SELECT least(sender_id, receiver_id) AS user_a, greatest(sender_id, receiver_id) AS user_b,
       COUNT(*) FILTER (WHERE sender_id < receiver_id) AS a_to_b,
       COUNT(*) FILTER (WHERE sender_id > receiver_id) AS b_to_a
FROM stored_messages
WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND sender_id <> receiver_id GROUP BY 1, 2
"""


def first_time_senders(messages: DataFrame) -> DataFrame:
    """Per UTC day, how many senders sent their first stored message that day."""
    first = (
        messages.where(F.col("sender_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("sender_id")
        .agg(F.min("created_at").alias("first_sent_at"))
    )
    return first.groupBy(F.to_date("first_sent_at").alias("message_date")).agg(
        F.count(F.lit(1)).alias("first_time_senders")
    )


FIRST_TIME_SENDERS_SQL = """
SELECT CAST(timezone('UTC', first_sent_at) AS DATE) AS message_date, COUNT(*) AS first_time_senders
FROM (SELECT sender_id, MIN(created_at) AS first_sent_at FROM stored_messages
      WHERE sender_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1) GROUP BY 1
"""


def messages_by_sender_country(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day and sender country, the stored messages sent.

    Messages are counted per (day, sender) first, so the join to the users' countries
    moves one row per sender and day; a sender with no stored user counts under a
    NULL country.
    """
    per_sender = (
        messages.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("message_date"), "sender_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    countries = users.select(F.col("user_id").alias("uid"), "country").where(F.col("uid").isNotNull())
    joined = per_sender.join(countries, per_sender["sender_id"] == countries["uid"], "left")
    return joined.groupBy("message_date", "country").agg(F.sum("n").cast("bigint").alias("messages"))


MESSAGES_BY_SENDER_COUNTRY_SQL = """
SELECT CAST(timezone('UTC', m.created_at) AS DATE) AS message_date, u.country, COUNT(*) AS messages
FROM stored_messages m LEFT JOIN stored_users u ON u.user_id = m.sender_id
WHERE m.created_at IS NOT NULL GROUP BY 1, 2
"""


# Users ----------------------------------------------------------------------------

def email_domain_counts(users: DataFrame) -> DataFrame:
    return users.groupBy("email_domain").agg(F.count(F.lit(1)).alias("users"))


EMAIL_DOMAIN_COUNTS_SQL = "SELECT email_domain, COUNT(*) AS users FROM stored_users GROUP BY 1"


def signups_by_month(users: DataFrame) -> DataFrame:
    return users.groupBy(month_start("created_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("users")
    )


SIGNUPS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start, COUNT(*) AS users
FROM stored_users GROUP BY 1
"""


def users_by_profile(users: DataFrame) -> DataFrame:
    return users.groupBy("gender", smoking_flag("is_smoking").alias("smoking_flag")).agg(
        F.count(F.lit(1)).alias("users")
    )


USERS_BY_PROFILE_SQL = """
SELECT gender, CAST(CASE WHEN is_smoking THEN 1 ELSE 0 END AS INTEGER) AS smoking_flag, COUNT(*) AS users
FROM stored_users GROUP BY 1, 2
"""


def noisy_users_by_country(users: DataFrame) -> DataFrame:
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(is_missing_city("city"), 1)).alias("noisy_users"),
    )


NOISY_USERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS users,
       COUNT(*) FILTER (WHERE city IS NULL OR city COLLATE NOCASE.NOACCENT = 'None') AS noisy_users
FROM stored_users GROUP BY 1
"""


def users_without_messages_by_country(users: DataFrame, messages: DataFrame) -> DataFrame:
    r = receivers(messages)
    flagged = users.join(r, users["user_id"] == r["receiver_id"], "left")
    return flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("receiver_id").isNull(), 1)).alias("users_without_messages"),
    )


USERS_WITHOUT_MESSAGES_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS users,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stored_messages m WHERE m.receiver_id = u.user_id))
         AS users_without_messages
FROM stored_users u GROUP BY 1
"""


def user_message_summary(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per stored user: rows sent and received, 0 when none.

    Messages are counted per id first, so each join meets one row per user.
    """
    sent = (
        messages.where(F.col("sender_id").isNotNull())
        .groupBy(F.col("sender_id").alias("sent_id"))
        .agg(F.count(F.lit(1)).alias("messages_sent"))
    )
    received = (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("recv_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"))
    )
    base = users.select("user_id")
    out = base.join(sent, base["user_id"] == sent["sent_id"], "left").join(
        received, base["user_id"] == received["recv_id"], "left"
    )
    return out.select(
        "user_id",
        F.coalesce("messages_sent", F.lit(0)).cast("bigint").alias("messages_sent"),
        F.coalesce("messages_received", F.lit(0)).cast("bigint").alias("messages_received"),
    )


USER_MESSAGE_SUMMARY_SQL = """
SELECT u.user_id,
  (SELECT COUNT(*) FROM stored_messages m WHERE m.sender_id = u.user_id) AS messages_sent,
  (SELECT COUNT(*) FROM stored_messages m WHERE m.receiver_id = u.user_id) AS messages_received
FROM stored_users u
"""


# Subscriptions --------------------------------------------------------------------

def subscriptions_per_user(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """How many users hold 0, 1, 2, ... subscription rows."""
    per_key = (
        subscriptions.where(F.col("user_key").isNotNull())
        .groupBy(F.col("user_key").alias("sub_key"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    u = users.select("user_key")
    joined = u.join(per_key, u["user_key"] == per_key["sub_key"], "left")
    return joined.groupBy(F.coalesce("k", F.lit(0)).cast("bigint").alias("subscription_count")).agg(
        F.count(F.lit(1)).alias("users")
    )


SUBSCRIPTIONS_PER_USER_SQL = """
SELECT k AS subscription_count, COUNT(*) AS users FROM (
  SELECT (SELECT COUNT(*) FROM stored_subscriptions s WHERE s.user_key = u.user_key) AS k
  FROM stored_users u) GROUP BY 1
"""


def active_subscriptions_by_country(
    users: DataFrame, subscriptions: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Active rows and distinct subscribers per country of the owning stored user.

    A row counts once for every distinct country among its key's stored users; a row
    whose key matches no stored user counts under a NULL country.
    """
    active = active_subscriptions(subscriptions, as_of).select("user_key")
    countries = users.select(
        F.col("user_key").alias("owner_key"), "country"
    ).where(F.col("owner_key").isNotNull()).distinct()
    attributed = active.join(countries, active["user_key"] == countries["owner_key"], "left")
    return attributed.groupBy("country").agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.countDistinct("user_key").alias("subscribers"),
    )


ACTIVE_SUBSCRIPTIONS_BY_COUNTRY_SQL = """
WITH a AS (SELECT user_key FROM stored_subscriptions
           WHERE end_date >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND status COLLATE NOCASE.NOACCENT = 'Active'),
     c AS (SELECT DISTINCT user_key, country FROM stored_users WHERE user_key IS NOT NULL)
SELECT c.country, COUNT(*) AS active_subscriptions, COUNT(DISTINCT a.user_key) AS subscribers
FROM a LEFT JOIN c ON a.user_key = c.user_key GROUP BY 1
"""


def expiring_subscriptions(subscriptions: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active rows ending within ``days`` days after midnight of ``as_of``, with days left."""
    d0 = as_of_midnight(as_of)
    ends = F.col("end_date")
    window_end = d0 + F.make_interval(days=F.lit(days))
    micros_left = F.unix_micros(ends) - F.unix_micros(d0)
    return subscriptions.where(
        is_active_status("status") & (ends >= d0) & (ends < window_end)
    ).select(
        "user_key",
        "created_at",
        "start_date",
        "end_date",
        "status",
        "amount",
        F.floor(micros_left / F.lit(86_400_000_000)).cast("int").alias("days_left"),
    )


EXPIRING_SUBSCRIPTIONS_SQL = """
SELECT user_key, created_at, start_date, end_date, status, amount,
       CAST(floor((epoch_us(end_date) - epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00')) / 86400000000) AS INTEGER) AS days_left
FROM stored_subscriptions
WHERE status COLLATE NOCASE.NOACCENT = 'Active'
  AND end_date >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND end_date < TIMESTAMPTZ '2024-04-01 00:00:00+00' + INTERVAL 30 DAY
"""


def active_subscribers_by_month(subscriptions: DataFrame) -> DataFrame:
    """Distinct Active subscribers at 00:00 UTC on the first day of every month.

    Each Active period lists the month starts it contains; those (key, month) pairs
    are de-duplicated and counted per month, then laid over the full calendar from
    the earliest start to the latest end so that empty months show 0.
    """
    periods = subscriptions.where(
        is_active_status("status")
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
    ).select("user_key", "start_date", "end_date")
    first_month = month_start("start_date")
    first_contained = F.when(
        F.col("start_date") <= first_month.cast("timestamp"), first_month
    ).otherwise(F.add_months(first_month, 1))
    last_contained = month_start("end_date")
    held = (
        periods.where(F.col("user_key").isNotNull())
        .where(first_contained <= last_contained)
        .select(
            "user_key",
            F.explode(
                F.sequence(first_contained, last_contained, F.expr("INTERVAL 1 MONTH"))
            ).alias("month_start"),
        )
        .distinct()
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )
    calendar = periods.agg(
        month_start(F.min("start_date")).alias("lo"), month_start(F.max("end_date")).alias("hi")
    ).select(
        F.explode(
            F.when(
                F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))
            )
        ).alias("month_start")
    ).where(F.col("month_start").isNotNull())
    return calendar.join(held, "month_start", "left").select(
        "month_start", F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers")
    )


ACTIVE_SUBSCRIBERS_BY_MONTH_SQL = """
WITH a AS (SELECT user_key, start_date, end_date FROM stored_subscriptions
           WHERE status COLLATE NOCASE.NOACCENT = 'Active' AND start_date IS NOT NULL AND end_date IS NOT NULL),
     m AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT timezone('UTC', min(start_date)) FROM a)),
                                              date_trunc('month', (SELECT timezone('UTC', max(end_date)) FROM a)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month_start)
SELECT m.month_start,
       (SELECT COUNT(DISTINCT user_key) FROM a
         WHERE a.start_date <= timezone('UTC', CAST(m.month_start AS TIMESTAMP)) AND timezone('UTC', CAST(m.month_start AS TIMESTAMP)) <= a.end_date)
         AS subscribers
FROM m
"""


def subscription_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Per user key, the number of unordered pairs of overlapping Active periods.

    Two periods overlap when each starts at or before the other's end. Pairs are
    counted, never listed: for well-formed periods (start <= end) the overlapping
    pairs are all pairs minus those where one period ends strictly before the other
    starts, and that count comes from running counts of period ends over the key's
    time-ordered start and end events. The rare malformed periods (start after end)
    are compared with the rows of their own key directly.
    """
    periods = (
        subscriptions.where(
            is_active_status("status")
            & F.col("start_date").isNotNull()
            & F.col("end_date").isNotNull()
            & F.col("user_key").isNotNull()
        )
        .select("user_key", "start_date", "end_date")
        .withColumn("row_tag", F.monotonically_increasing_id())
    )
    good = periods.where(F.col("start_date") <= F.col("end_date"))
    bad = periods.where(F.col("start_date") > F.col("end_date"))

    # Well-formed periods: C(n, 2) minus the pairs where one ends before the other
    # starts. Those are counted per start as "ends strictly earlier", split by month so
    # that no key is sorted in one task: ends in earlier months come from a running sum
    # over the key's monthly end counts, ends in the same month from a window over the
    # (key, month) events.
    month = F.date_trunc("month", "t")
    events = (
        good.select("user_key", F.col("start_date").alias("t"), F.lit(0).alias("is_end"))
        .unionByName(good.select("user_key", F.col("end_date").alias("t"), F.lit(1).alias("is_end")))
        .withColumn("month", month)
    )
    same_month = (
        Window.partitionBy("user_key", "month")
        .orderBy("t", "is_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = (
        events.withColumn("ends_so_far", F.sum("is_end").over(same_month))
        .where(F.col("is_end") == 0)
        .groupBy("user_key")
        .agg(F.sum("ends_so_far").alias("d_within"))
    )
    monthly = events.groupBy("user_key", "month").agg(
        F.sum("is_end").alias("ends"), F.sum(1 - F.col("is_end")).alias("starts")
    )
    earlier_months = (
        Window.partitionBy("user_key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    )
    across = (
        monthly.withColumn("ends_before", F.coalesce(F.sum("ends").over(earlier_months), F.lit(0)))
        .groupBy("user_key")
        .agg(
            F.sum(F.col("starts") * F.col("ends_before")).alias("d_across"),
            F.sum("starts").alias("n"),
        )
    )
    per_key = across.join(within, "user_key", "left").select(
        "user_key", "n", (F.col("d_across") + F.coalesce("d_within", F.lit(0))).alias("disjoint")
    )
    good_pairs = per_key.select(
        "user_key", (F.col("n") * (F.col("n") - 1) / 2 - F.col("disjoint")).cast("bigint").alias("pairs")
    )

    # Pairs with at least one malformed period, each unordered pair once.
    other = periods.select(
        F.col("user_key").alias("o_key"),
        F.col("start_date").alias("o_start"),
        F.col("end_date").alias("o_end"),
        F.col("row_tag").alias("o_tag"),
        (F.col("start_date") > F.col("end_date")).alias("o_bad"),
    )
    cond = (
        (bad["user_key"] == other["o_key"])
        & (bad["row_tag"] != other["o_tag"])
        & (bad["start_date"] <= other["o_end"])
        & (other["o_start"] <= bad["end_date"])
        & (~other["o_bad"] | (bad["row_tag"] < other["o_tag"]))
    )
    bad_pairs = (
        bad.join(other, cond)
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))
    )
    return (
        good_pairs.unionByName(bad_pairs)
        .groupBy("user_key")
        .agg(F.sum("pairs").cast("bigint").alias("overlapping_pairs"))
        .where(F.col("overlapping_pairs") > 0)
    )


SUBSCRIPTION_OVERLAPS_SQL = """
WITH a AS (SELECT row_number() OVER () AS rid, user_key, start_date, end_date FROM stored_subscriptions
           WHERE status COLLATE NOCASE.NOACCENT = 'Active' AND start_date IS NOT NULL AND end_date IS NOT NULL
             AND user_key IS NOT NULL)
SELECT x.user_key, COUNT(*) AS overlapping_pairs
FROM a x JOIN a y ON x.user_key = y.user_key AND x.rid < y.rid
 AND x.start_date <= y.end_date AND y.start_date <= x.end_date
GROUP BY 1
"""


# Jobs over a table folder ---------------------------------------------------------

def sender_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    return sender_activity(TableFolder(spark, tables).stored_messages())


def receiver_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    return receiver_activity(TableFolder(spark, tables).stored_messages())


def top_senders_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_senders(TableFolder(spark, tables).stored_messages())


def top_receivers_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_receivers(TableFolder(spark, tables).stored_messages())


def daily_active_senders_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_active_senders(TableFolder(spark, tables).stored_messages())


def hourly_message_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_message_counts(TableFolder(spark, tables).stored_messages())


def monthly_message_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_message_counts(TableFolder(spark, tables).stored_messages())


def conversation_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    return conversation_pairs(TableFolder(spark, tables).stored_messages())


def first_time_senders_job(spark: SparkSession, tables: str) -> DataFrame:
    return first_time_senders(TableFolder(spark, tables).stored_messages())


def messages_by_sender_country_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return messages_by_sender_country(t.stored_users(), t.stored_messages())


def email_domain_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return email_domain_counts(TableFolder(spark, tables).stored_users())


def signups_by_month_job(spark: SparkSession, tables: str) -> DataFrame:
    return signups_by_month(TableFolder(spark, tables).stored_users())


def users_by_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    return users_by_profile(TableFolder(spark, tables).stored_users())


def noisy_users_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return noisy_users_by_country(TableFolder(spark, tables).stored_users())


def users_without_messages_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return users_without_messages_by_country(t.stored_users(), t.stored_messages())


def user_message_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return user_message_summary(t.stored_users(), t.stored_messages())


def subscriptions_per_user_job(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return subscriptions_per_user(t.stored_users(), t.stored_subscriptions())


def active_subscriptions_by_country_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, tables)
    return active_subscriptions_by_country(t.stored_users(), t.stored_subscriptions(), as_of)


def expiring_subscriptions_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return expiring_subscriptions(TableFolder(spark, tables).stored_subscriptions(), as_of)


def active_subscribers_by_month_job(spark: SparkSession, tables: str) -> DataFrame:
    return active_subscribers_by_month(TableFolder(spark, tables).stored_subscriptions())


def subscription_overlaps_job(spark: SparkSession, tables: str) -> DataFrame:
    return subscription_overlaps(TableFolder(spark, tables).stored_subscriptions())


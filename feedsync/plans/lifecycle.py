"""How users come, stay and pay: retention of senders, gaps between subscriptions, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.functions import is_active_status, month_start
from feedsync.operators.medians import exact_medians
from feedsync.session import cut_lineage
from feedsync.sources.tables import TableFolder

# An amount that can be added up: up to 15 digits, optionally with one or two decimals.
AMOUNT_TEXT_PATTERN = r"^ *[0-9]{1,15}([.][0-9]{1,2})? *\z"


def sender_retention(messages: DataFrame) -> DataFrame:
    """Per month of senders' first message: how many there are, and send in each later month."""
    active = (
        messages.where(F.col("sender_id").isNotNull() & F.col("created_at").isNotNull())
        .select("sender_id", month_start("created_at").alias("active_month"))
        .distinct()
    )
    # At most one row a month for each sender, so the window stays small for any of them.
    cohort = F.min("active_month").over(Window.partitionBy("sender_id"))
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_senders"))
    )
    size = F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_senders")))
    return counts.select(
        "cohort_month",
        "active_month",
        size.over(Window.partitionBy("cohort_month")).alias("cohort_size"),
        "active_senders",
    )


def first_contact_replies(messages: DataFrame) -> DataFrame:
    """Per month: first contacts between two users, how many were answered, and how soon.

    The earlier of both users' first messages to each other opens the contact and the later one
    answers it, so each pair needs two minima only, however much it writes.
    """
    sent = messages.where("created_at IS NOT NULL AND sender_id <> receiver_id").select(
        F.least("sender_id", "receiver_id").alias("one"),
        F.greatest("sender_id", "receiver_id").alias("other"),
        (F.col("sender_id") < F.col("receiver_id")).alias("by_one"),
        "created_at",
    )
    firsts = sent.groupBy("one", "other").agg(
        F.min(F.when(F.col("by_one"), F.col("created_at"))).alias("a"),
        F.min(F.when(~F.col("by_one"), F.col("created_at"))).alias("b"),
    )
    delay = F.unix_micros(F.greatest("a", "b")) - F.unix_micros(F.least("a", "b"))
    contacts = firsts.select(
        month_start(F.least("a", "b")).alias("contact_month"),
        F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), delay).alias("delay"),
    )
    contacts = cut_lineage(contacts)
    counts = contacts.groupBy("contact_month").agg(
        F.count("*").alias("contacts"),
        F.count("delay").alias("answered"),
        F.count_if(F.col("delay") <= 24 * 3_600_000_000).alias("answered_within_day"),
    )
    return counts.join(exact_medians(contacts, "contact_month", "delay"), "contact_month", "left").select(
        *counts.columns, (F.col("median") / 1_000_000).alias("median_reply_seconds")
    )


def subscription_gaps(subscriptions: DataFrame) -> DataFrame:
    """Stretches between a user's Active periods that none of them covers."""
    periods = (
        subscriptions.where(
            F.col("user_key").isNotNull() & is_active_status("status") & (F.col("start_date") <= F.col("end_date"))
        )
        .groupBy("user_key", "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    earlier = Window.partitionBy("user_key").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    gaps = periods.withColumn("gap_start", F.max("end_date").over(earlier)).where("start_date > gap_start")
    seconds = F.unix_micros("start_date") - F.unix_micros("gap_start")
    return gaps.select(
        "user_key",
        "gap_start",
        F.col("start_date").alias("gap_end"),
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("gap_days"),
    )


def active_subscription_revenue(subscriptions: DataFrame) -> DataFrame:
    """Amounts of Active subscriptions by starting month, and how many can't be read."""
    own = subscriptions.where(is_active_status("status")).distinct()
    readable = F.coalesce(F.col("amount").rlike(AMOUNT_TEXT_PATTERN), F.lit(False))
    amount = F.when(readable, F.trim("amount").try_cast("decimal(17,2)"))
    return own.groupBy(month_start("start_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count(F.when(~readable, 1)).alias("unreadable_amounts"),
    )


def first_contact_replies_job(spark: SparkSession, tables: str) -> DataFrame:
    return first_contact_replies(TableFolder(spark, tables).stored_messages())


def sender_retention_job(spark: SparkSession, tables: str) -> DataFrame:
    return sender_retention(TableFolder(spark, tables).stored_messages())


def subscription_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    return subscription_gaps(TableFolder(spark, tables).stored_subscriptions())


def active_subscription_revenue_job(spark: SparkSession, tables: str) -> DataFrame:
    return active_subscription_revenue(TableFolder(spark, tables).stored_subscriptions())


# The same results in plain SQL, for cross-checking on a second engine.

SENDER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT sender_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
           FROM stored_messages WHERE sender_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT sender_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT cohort AS cohort_month, month AS active_month, any_value(size) AS cohort_size, count(*) AS active_senders
FROM m JOIN c USING (sender_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

SUBSCRIPTION_GAPS_SQL = """
WITH p AS (SELECT DISTINCT user_key, start_date AS a, end_date AS b FROM stored_subscriptions
           WHERE user_key IS NOT NULL AND strip_accents(lower(status)) = 'active' AND start_date <= end_date),
ends AS (SELECT user_key, b, (SELECT min(a) FROM p n WHERE n.user_key = p.user_key AND n.a > p.b) AS next FROM p
         WHERE NOT EXISTS (SELECT 1 FROM p o WHERE o.user_key = p.user_key AND o.a <= p.b AND o.b > p.b))
SELECT DISTINCT user_key, b AS gap_start, next AS gap_end,
       CAST(floor((epoch_us(next) - epoch_us(b)) / 86400000000) AS INTEGER) AS gap_days
FROM ends WHERE next IS NOT NULL
"""

ACTIVE_SUBSCRIPTION_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM stored_subscriptions WHERE strip_accents(lower(status)) = 'active'),
r AS (SELECT *, coalesce(regexp_full_match(amount, ' *[0-9]{1,15}([.][0-9]{1,2})? *'), false) AS readable FROM s)
SELECT CAST(date_trunc('month', timezone('UTC', start_date)) AS DATE) AS month_start, count(*) AS subscriptions,
       coalesce(sum(CASE WHEN readable THEN CAST(trim(amount) AS DECIMAL(17,2)) END), 0) AS revenue,
       count(*) FILTER (WHERE NOT readable) AS unreadable_amounts
FROM r GROUP BY 1
"""

FIRST_CONTACT_REPLIES_SQL = """
WITH firsts AS (
  SELECT MIN(created_at) FILTER (sender_id < receiver_id) AS a, MIN(created_at) FILTER (sender_id > receiver_id) AS b
  FROM stored_messages WHERE created_at IS NOT NULL AND sender_id <> receiver_id
  GROUP BY least(sender_id, receiver_id), greatest(sender_id, receiver_id)),
contacts AS (
  SELECT CAST(date_trunc('month', timezone('UTC', least(a, b))) AS DATE) AS contact_month,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN abs(epoch_us(a) - epoch_us(b)) END AS delay
  FROM firsts)
SELECT contact_month, COUNT(*) AS contacts, COUNT(delay) AS answered,
       COUNT(*) FILTER (delay <= 86400000000) AS answered_within_day, median(delay) / 1000000 AS median_reply_seconds
FROM contacts GROUP BY contact_month
"""

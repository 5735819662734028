"""Subscription coverage of messages: was the sender premium when the message went out?

A message is covered when the stored user whose ``user_id`` is the sender holds an
Active subscription with ``start_date <= created_at <= end_date``. This is a range
join. Rather than pairing every message with every subscription of its sender, the
subscription periods are cut into calendar-month buckets and the messages are
semi-joined on (sender, month) with the range test as a residual: no pair is ever
emitted, each message is checked only against the periods of its own month, and a
sender with a huge share of messages is spread over many (sender, month) keys that
adaptive execution can split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.functions import is_active_status


def active_only(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows whose status counts as Active."""
    return subscriptions.filter(is_active_status("status"))


def _time_bounds(messages: DataFrame) -> tuple[Column, Column] | None:
    """Earliest and latest send time as constants; None without any.

    They are fetched as microseconds since 1970, which no time zone of this process changes.
    """
    micros = F.unix_micros("created_at")
    low, high = messages.agg(F.min(micros), F.max(micros)).first()
    return None if low is None else (F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))


def _bucket(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def coverage_periods(users: DataFrame, subscriptions: DataFrame, messages: DataFrame) -> DataFrame:
    """Active periods per sender id, cut into month buckets.

    Columns: ``cov_user_id``, ``cov_bucket``, ``cov_start``, ``cov_end``. Periods are
    clipped to the span of the messages' send times before they are cut, so a bogus
    end date centuries away cannot blow up the bucket list; identical periods are
    collapsed first.
    """
    bounds = _time_bounds(messages)
    periods = (
        active_only(subscriptions)
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .where(F.col("start_date") <= F.col("end_date"))
        .select("user_key", "start_date", "end_date")
    )
    if bounds is None:
        return periods.limit(0).select(
            F.lit(None).cast("bigint").alias("cov_user_id"),
            F.lit(None).cast("date").alias("cov_bucket"),
            F.col("start_date").alias("cov_start"),
            F.col("end_date").alias("cov_end"),
        )
    low, high = bounds
    periods = periods.where((F.col("end_date") >= low) & (F.col("start_date") <= high))
    owners = users.select("user_id", "user_key").where(
        F.col("user_id").isNotNull() & F.col("user_key").isNotNull()
    )
    per_sender = (
        owners.join(periods, "user_key")
        .select(
            F.col("user_id").alias("cov_user_id"),
            F.col("start_date").alias("cov_start"),
            F.col("end_date").alias("cov_end"),
        )
        .dropDuplicates()
    )
    first = F.greatest(F.col("cov_start"), low)
    last = F.least(F.col("cov_end"), high)
    return per_sender.select(
        "cov_user_id",
        F.explode(F.sequence(_bucket(first), _bucket(last), F.expr("INTERVAL 1 MONTH"))).alias(
            "cov_bucket"
        ),
        "cov_start",
        "cov_end",
    )


def _covers(messages: DataFrame, periods: DataFrame) -> Column:
    return (
        (messages["sender_id"] == periods["cov_user_id"])
        & (_bucket(messages["created_at"]) == periods["cov_bucket"])
        & (periods["cov_start"] <= messages["created_at"])
        & (messages["created_at"] <= periods["cov_end"])
    )


def split_by_coverage(
    messages: DataFrame, users: DataFrame, subscriptions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(covered, uncovered) message rows; duplicates are kept on both sides.

    Messages with a NULL sender or send time are never covered.
    """
    periods = coverage_periods(users, subscriptions, messages)
    cond = _covers(messages, periods)
    return messages.join(periods, cond, "left_semi"), messages.join(periods, cond, "left_anti")


def uncovered_with_reason(
    messages: DataFrame, users: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Uncovered messages with why: no_user, no_active_subscription or outside_period."""
    _, uncovered = split_by_coverage(messages, users, subscriptions)
    owners = users.select(
        F.col("user_id").alias("owner_id"), F.col("user_key").alias("owner_key")
    ).where(F.col("owner_id").isNotNull())
    active_keys = (
        active_only(subscriptions)
        .select(F.col("user_key").alias("active_key"))
        .where(F.col("active_key").isNotNull())
        .distinct()
    )
    with_owner = uncovered.join(owners, uncovered["sender_id"] == owners["owner_id"], "left")
    with_active = with_owner.join(
        active_keys, with_owner["owner_key"] == active_keys["active_key"], "left"
    )
    reason = (
        F.when(F.col("owner_id").isNull(), F.lit("no_user"))
        .when(F.col("active_key").isNull(), F.lit("no_active_subscription"))
        .otherwise(F.lit("outside_period"))
    )
    return with_active.select(
        "message_id", "created_at", "sender_id", "receiver_id", reason.alias("reason")
    )

"""Normalise the raw feeds into the stored shapes.

Users are masked on the way: names, address and full e-mail never leave this step;
only the identity hash and the e-mail's domain label do. Subscriptions are exploded
from each user document, and message records are typed with the body dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions import email_domain, identity_hash, parse_feed_id, parse_feed_time

USER_COLUMNS = [
    "user_key",
    "created_at",
    "updated_at",
    "city",
    "country",
    "zip_code",
    "email_domain",
    "gender",
    "is_smoking",
    "profession",
    "income",
]
SUBSCRIPTION_COLUMNS = ["user_key", "created_at", "start_date", "end_date", "status", "amount"]
MESSAGE_COLUMNS = ["message_id", "created_at", "sender_id", "receiver_id"]


def user_columns() -> list:
    """The masked user projection over a users-feed row."""
    return [
        identity_hash("firstName", "lastName", "email").alias("user_key"),
        parse_feed_time("createdAt").alias("created_at"),
        parse_feed_time("updatedAt").alias("updated_at"),
        F.col("city"),
        F.col("country"),
        F.col("zipCode").alias("zip_code"),
        email_domain("email").alias("email_domain"),
        F.col("profile.gender").alias("gender"),
        F.col("profile.isSmoking").alias("is_smoking"),
        F.col("profile.profession").alias("profession"),
        F.col("profile.income").alias("income"),
    ]


def normalize_users(user_feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One masked user row per feed document (duplicates kept).

    ``keep`` names extra raw columns to carry along (for example ``fetched_at``).
    """
    extra = [F.col(c) for c in (keep or [])]
    return user_feed.select(*user_columns(), *extra)


def subscription_columns(element: str = "sub") -> list:
    """The flat subscription projection over an exploded subscription element."""
    return [
        F.col("user_key"),
        parse_feed_time(F.col(f"{element}.createdAt")).alias("created_at"),
        parse_feed_time(F.col(f"{element}.startDate")).alias("start_date"),
        parse_feed_time(F.col(f"{element}.endDate")).alias("end_date"),
        F.col(f"{element}.status").alias("status"),
        F.col(f"{element}.amount").alias("amount"),
    ]


def normalize_subscriptions(user_feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat row per element of each document's subscription list.

    A NULL or empty list gives no rows; a NULL element gives a row of NULLs apart
    from the owner's key. Column pruning reaches the nested fields under the explode.
    """
    extra = [F.col(c) for c in (keep or [])]
    exploded = user_feed.select(
        identity_hash("firstName", "lastName", "email").alias("user_key"),
        F.explode("subscription").alias("sub"),
        *extra,
    )
    return exploded.select(*subscription_columns("sub"), *extra)


def message_columns() -> list:
    return [
        parse_feed_id("id").alias("message_id"),
        parse_feed_time("createdAt").alias("created_at"),
        parse_feed_id("senderId").alias("sender_id"),
        parse_feed_id("receiverId").alias("receiver_id"),
    ]


def normalize_messages(message_feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed message rows: integer ids and parsed send time, body dropped."""
    extra = [F.col(c) for c in (keep or [])]
    return message_feed.select(*message_columns(), *extra)

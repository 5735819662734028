"""Fixed schemas: the two raw feeds as received, and the three stored tables.

Feed schemas are declared, never inferred: every field is nullable text except the
smoking flag, and fields bind by exact key name, so extra keys are dropped and
missing keys read as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PROFILE = StructType(
    [
        StructField("gender", StringType()),
        StructField("isSmoking", BooleanType()),
        StructField("profession", StringType()),
        StructField("income", StringType()),
    ]
)

SUBSCRIPTION = StructType(
    [
        StructField("createdAt", StringType()),
        StructField("startDate", StringType()),
        StructField("endDate", StringType()),
        StructField("status", StringType()),
        StructField("amount", StringType()),
    ]
)

# One users-feed document, as the feed sends it.
USER_DOCUMENT = StructType(
    [
        StructField("createdAt", StringType()),
        StructField("updatedAt", StringType()),
        StructField("firstName", StringType()),
        StructField("lastName", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("zipCode", StringType()),
        StructField("email", StringType()),
        StructField("profile", PROFILE),
        StructField("subscription", ArrayType(SUBSCRIPTION)),
    ]
)

# One messages-feed record, as the feed sends it.
MESSAGE_RECORD = StructType(
    [
        StructField("createdAt", StringType()),
        StructField("message", StringType()),
        StructField("receiverId", StringType()),
        StructField("id", StringType()),
        StructField("senderId", StringType()),
    ]
)

FETCHED_AT = StructField("fetched_at", TimestampType())

USER_FEED = StructType(USER_DOCUMENT.fields + [FETCHED_AT])
MESSAGE_FEED = StructType(MESSAGE_RECORD.fields + [FETCHED_AT])

FEED_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("feed", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", LongType()),
        StructField("body", StringType()),
    ]
)

# The ten attributes a user update overwrites, in stored order.
USER_ATTRIBUTES = [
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

# A normalised user: the identity hash plus the ten attributes.
NORMALIZED_USER = StructType(
    [
        StructField("user_key", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("zip_code", StringType()),
        StructField("email_domain", StringType()),
        StructField("gender", StringType()),
        StructField("is_smoking", BooleanType()),
        StructField("profession", StringType()),
        StructField("income", StringType()),
    ]
)

USERS = StructType([StructField("user_id", LongType())] + NORMALIZED_USER.fields)

SUBSCRIPTIONS = StructType(
    [
        StructField("user_key", StringType()),
        StructField("created_at", TimestampType()),
        StructField("start_date", TimestampType()),
        StructField("end_date", TimestampType()),
        StructField("status", StringType()),
        StructField("amount", StringType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("sender_id", LongType()),
        StructField("receiver_id", LongType()),
    ]
)

STORED_TABLES = {"users": USERS, "subscriptions": SUBSCRIPTIONS, "messages": MESSAGES}

"""Change detection: which feed rows are new, which stored rows have changed.

Matching keys:

* users by ``user_key`` (the identity hash); a user has changed when the stored
  ``updated_at`` and the feed's fall in different UTC minutes (earlier or later);
  NULL on either side means unchanged;
* subscriptions by ``user_key`` plus the UTC minute of ``created_at``;
* messages by ``message_id``.

Every test is a semi or anti join that returns the incoming side only, and the stored
side is reduced to its distinct keys before the shuffle, so the join moves one row per
key however many copies the store holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.functions import minute_of

# Attributes compared by the change audit, in report order.
AUDITED_USER_FIELDS = [
    "created_at",
    "city",
    "country",
    "zip_code",
    "email_domain",
    "gender",
    "is_smoking",
    "profession",
    "income",
]


def stored_user_keys(stored_users: DataFrame) -> DataFrame:
    return stored_users.select(F.col("user_key").alias("s_key")).where(F.col("s_key").isNotNull()).distinct()


def stored_user_minutes(stored_users: DataFrame) -> DataFrame:
    """Distinct (user_key, updated_at minute) pairs of the store, NULLs dropped."""
    return (
        stored_users.select(
            F.col("user_key").alias("s_key"), minute_of("updated_at").alias("s_minute")
        )
        .where(F.col("s_key").isNotNull() & F.col("s_minute").isNotNull())
        .distinct()
    )


def stored_subscription_keys(stored_subscriptions: DataFrame) -> DataFrame:
    """Distinct (user_key, created_at minute) pairs of the store, NULLs dropped."""
    return (
        stored_subscriptions.select(
            F.col("user_key").alias("s_key"), minute_of("created_at").alias("s_minute")
        )
        .where(F.col("s_key").isNotNull() & F.col("s_minute").isNotNull())
        .distinct()
    )


def stored_message_ids(stored_messages: DataFrame) -> DataFrame:
    return (
        stored_messages.select(F.col("message_id").alias("s_id"))
        .where(F.col("s_id").isNotNull())
        .distinct()
    )


def _subscription_match(subs: DataFrame, keys: DataFrame) -> Column:
    return (subs["user_key"] == keys["s_key"]) & (minute_of(subs["created_at"]) == keys["s_minute"])


def new_users(feed_users: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Feed user rows whose identity hash is not stored (duplicates kept)."""
    keys = stored_user_keys(stored_users)
    return feed_users.join(keys, feed_users["user_key"] == keys["s_key"], "left_anti")


def new_subscriptions(feed_subscriptions: DataFrame, stored_subscriptions: DataFrame) -> DataFrame:
    """Feed subscriptions with no stored row of the same key and creation minute."""
    keys = stored_subscription_keys(stored_subscriptions)
    return feed_subscriptions.join(keys, _subscription_match(feed_subscriptions, keys), "left_anti")


def new_messages(feed_messages: DataFrame, stored_messages: DataFrame) -> DataFrame:
    """Typed feed messages whose id is not stored; NULL ids never match, so they stay."""
    ids = stored_message_ids(stored_messages)
    return feed_messages.join(ids, feed_messages["message_id"] == ids["s_id"], "left_anti")


def _changed_condition(feed_users: DataFrame, minutes: DataFrame) -> Column:
    return (feed_users["user_key"] == minutes["s_key"]) & (
        minute_of(feed_users["updated_at"]) != minutes["s_minute"]
    )


def changed_users(feed_users: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Feed user rows whose stored counterpart was updated in another minute.

    Each feed row appears at most once however many stored rows it differs from.
    """
    minutes = stored_user_minutes(stored_users)
    return feed_users.where(F.col("updated_at").isNotNull()).join(
        minutes, _changed_condition(feed_users, minutes), "left_semi"
    )


def subscriptions_of_changed_users(feed_subscriptions: DataFrame, changed: DataFrame) -> DataFrame:
    """All feed subscriptions whose owner is a changed user, each row once."""
    keys = changed.select(F.col("user_key").alias("c_key")).distinct()
    return feed_subscriptions.join(keys, feed_subscriptions["user_key"] == keys["c_key"], "left_semi")


def changed_subscriptions(
    subscriptions_of_changed: DataFrame, stored_subscriptions: DataFrame
) -> DataFrame:
    """Subscriptions of changed users already stored under the same key and minute."""
    keys = stored_subscription_keys(stored_subscriptions)
    return subscriptions_of_changed.join(
        keys, _subscription_match(subscriptions_of_changed, keys), "left_semi"
    )


def changed_user_fields(changed: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Audit: per (changed feed row, differing stored row), the attributes that differ.

    NULL equals NULL; the text 'None' differs from NULL; comparison is exact.
    """
    stored = stored_users.select(
        F.col("user_id"),
        F.col("user_key").alias("s_key"),
        F.col("updated_at").alias("stored_updated_at"),
        *[F.col(c).alias(f"s_{c}") for c in AUDITED_USER_FIELDS],
    ).where(F.col("stored_updated_at").isNotNull())
    pairs = changed.join(
        stored,
        (changed["user_key"] == stored["s_key"])
        & (minute_of(changed["updated_at"]) != minute_of(stored["stored_updated_at"])),
    )
    diffs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in AUDITED_USER_FIELDS
    ]
    return pairs.select(
        "user_id",
        "stored_updated_at",
        F.col("updated_at").alias("feed_updated_at"),
        F.concat_ws(",", *diffs).alias("changed_fields"),
    )


def change_set_sizes(sets: dict[str, DataFrame]) -> DataFrame:
    """One row per named change set with its row count, computed in one job."""
    counted = [
        df.select(F.lit(name).alias("change_set"), F.lit(1).alias("one")) for name, df in sets.items()
    ]
    union = reduce(lambda a, b: a.unionByName(b), counted)
    sizes = union.groupBy("change_set").agg(F.count("one").alias("rows"))
    names = union.sparkSession.createDataFrame([(n,) for n in sets], "change_set string")
    return names.join(sizes, "change_set", "left").select(
        "change_set", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )

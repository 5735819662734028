"""Activity summaries agree with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from feedsync.plans import activity as a
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

FOLDERS = ["odd", "sf0.01"]

CASES = [
    (a.sender_activity_job, a.SENDER_ACTIVITY_SQL),
    (a.receiver_activity_job, a.RECEIVER_ACTIVITY_SQL),
    (a.top_senders_job, a.TOP_SENDERS_SQL),
    (a.top_receivers_job, a.TOP_RECEIVERS_SQL),
    (a.daily_active_senders_job, a.DAILY_ACTIVE_SENDERS_SQL),
    (a.hourly_message_counts_job, a.HOURLY_MESSAGE_COUNTS_SQL),
    (a.monthly_message_counts_job, a.MONTHLY_MESSAGE_COUNTS_SQL),
    (a.conversation_pairs_job, a.CONVERSATION_PAIRS_SQL),
    (a.first_time_senders_job, a.FIRST_TIME_SENDERS_SQL),
    (a.messages_by_sender_country_job, a.MESSAGES_BY_SENDER_COUNTRY_SQL),
    (a.email_domain_counts_job, a.EMAIL_DOMAIN_COUNTS_SQL),
    (a.signups_by_month_job, a.SIGNUPS_BY_MONTH_SQL),
    (a.users_by_profile_job, a.USERS_BY_PROFILE_SQL),
    (a.noisy_users_by_country_job, a.NOISY_USERS_BY_COUNTRY_SQL),
    (a.users_without_messages_by_country_job, a.USERS_WITHOUT_MESSAGES_BY_COUNTRY_SQL),
    (a.user_message_summary_job, a.USER_MESSAGE_SUMMARY_SQL),
    (a.subscriptions_per_user_job, a.SUBSCRIPTIONS_PER_USER_SQL),
    (a.active_subscriptions_by_country_job, a.ACTIVE_SUBSCRIPTIONS_BY_COUNTRY_SQL),
    (a.expiring_subscriptions_job, a.EXPIRING_SUBSCRIPTIONS_SQL),
    (a.active_subscribers_by_month_job, a.ACTIVE_SUBSCRIBERS_BY_MONTH_SQL),
    (a.subscription_overlaps_job, a.SUBSCRIPTION_OVERLAPS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_matches_sql(spark, folder, job, sql):
    d = table_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert got == want


def test_overlaps_with_malformed_periods(spark):
    import datetime as dt

    from feedsync.schemas import SUBSCRIPTIONS

    t = dt.datetime
    rows = [
        ("k", t(2024, 1, 1), t(2024, 1, 1), t(2024, 1, 10), "Active", "1"),
        ("k", t(2024, 1, 1), t(2024, 1, 10), t(2024, 1, 20), "ACTIVE", "1"),  # touches the first
        ("k", t(2024, 1, 1), t(2024, 1, 21), t(2024, 1, 25), "Active", "1"),  # apart
        ("k", t(2024, 1, 1), t(2024, 1, 15), t(2024, 1, 5), "Active", "1"),  # start after end
        ("k", t(2024, 1, 1), t(2024, 1, 1), t(2024, 1, 10), "Active", "1"),  # repeated row
        ("j", t(2024, 1, 1), t(2024, 1, 1), t(2024, 1, 10), "Inactive", "1"),
    ]
    df = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r["user_key"]: r["overlapping_pairs"] for r in a.subscription_overlaps(df).collect()}
    periods = [(r[2], r[3]) for r in rows if r[0] == "k"]
    want = sum(
        1
        for i in range(len(periods))
        for j in range(i + 1, len(periods))
        if periods[i][0] <= periods[j][1] and periods[j][0] <= periods[i][1]
    )
    assert got == {"k": want}


def test_overlaps_random_periods_against_brute_force(spark):
    import datetime as dt
    import random

    from feedsync.schemas import SUBSCRIPTIONS

    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for key in ("hot", "a", "b"):
        for _ in range(150 if key == "hot" else 12):
            start = base + dt.timedelta(days=rnd.randint(0, 500), hours=rnd.randint(0, 23))
            length = dt.timedelta(days=rnd.choice([0, 0, 1, 30, 90, 400]))
            end = start + length if rnd.random() > 0.05 else start - dt.timedelta(days=3)
            rows.append((key, base, start, end, rnd.choice(["Active", "ACTIVE", "Inactive"]), "1"))
    rows += rows[:5]  # repeated rows count as different rows
    df = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r["user_key"]: r["overlapping_pairs"] for r in a.subscription_overlaps(df).collect()}
    want = {}
    for key in ("hot", "a", "b"):
        p = [(r[2], r[3]) for r in rows if r[0] == key and r[4].lower() == "active"]
        n = sum(1 for i in range(len(p)) for j in range(i + 1, len(p)) if p[i][0] <= p[j][1] and p[j][0] <= p[i][1])
        if n:
            want[key] = n
    assert got == want

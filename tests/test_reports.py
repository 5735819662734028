"""The reports agree with plain SQL over the same tables (DuckDB as the second engine)."""

from __future__ import annotations

import pytest

from feedsync.plans import reports
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

FOLDERS = ["odd", "sf0.01"]

CASES = [
    (reports.daily_message_counts_job, reports.DAILY_MESSAGE_COUNTS_SQL),
    (reports.users_without_messages_job, reports.USERS_WITHOUT_MESSAGES_SQL),
    (reports.active_subscription_count_job, reports.ACTIVE_SUBSCRIPTION_COUNT_SQL),
    (reports.active_subscriptions_job, reports.ACTIVE_SUBSCRIPTIONS_SQL),
    (reports.senders_with_inactive_subscription_job, reports.SENDERS_WITH_INACTIVE_SUBSCRIPTION_SQL),
    (reports.senders_without_active_subscription_job, reports.SENDERS_WITHOUT_ACTIVE_SUBSCRIPTION_SQL),
    (reports.uncovered_messages_job, reports.UNCOVERED_MESSAGES_SQL),
    (reports.daily_uncovered_messages_job, reports.DAILY_UNCOVERED_MESSAGES_SQL),
    (reports.noisy_user_labels_job, reports.NOISY_USER_LABELS_SQL),
    (reports.smoking_flag_job, reports.SMOKING_FLAG_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    d = table_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert got == want

"""Normalisation, change sets and pre-load checks agree with plain SQL."""

from __future__ import annotations

import pytest

from feedsync.plans import changesets as c
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

FOLDERS = ["odd", "sf0.01"]

CASES = [
    (c.normalize_users_job, c.NORMALIZED_USERS_SQL),
    (c.normalize_subscriptions_job, c.NORMALIZED_SUBSCRIPTIONS_SQL),
    (c.normalize_messages_job, c.NORMALIZED_MESSAGES_SQL),
    (c.new_users_job, c.NEW_USERS_SQL),
    (c.new_subscriptions_job, c.NEW_SUBSCRIPTIONS_SQL),
    (c.new_messages_job, c.NEW_MESSAGES_SQL),
    (c.changed_users_job, c.CHANGED_USERS_SQL),
    (c.subscriptions_of_changed_users_job, c.SUBSCRIPTIONS_OF_CHANGED_USERS_SQL),
    (c.changed_subscriptions_job, c.CHANGED_SUBSCRIPTIONS_SQL),
    (c.load_change_summary_job, c.LOAD_CHANGE_SUMMARY_SQL),
    (c.changed_user_fields_job, c.CHANGED_USER_FIELDS_SQL),
    (c.assign_user_ids_job, c.ASSIGN_USER_IDS_SQL),
    (c.validate_required_fields_job, c.VALIDATE_REQUIRED_FIELDS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = table_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_feed_users_fixed_columns(spark, folder):
    d = table_dir(folder)
    got = rows_of_spark(c.latest_feed_users_job(spark, d).select("user_key", "updated_at", "n_documents"))
    assert got == rows_of_duck(duck(d), c.LATEST_FEED_USERS_FIXED_SQL)


def test_assign_ids_ignore_partitioning(spark):
    d = table_dir("odd")
    from feedsync.operators.normalize import normalize_users
    from feedsync.sources.tables import TableFolder

    t = TableFolder(spark, d)
    users = normalize_users(t.user_feed())
    one = rows_of_spark(c.assign_user_ids(users.coalesce(1), t.stored_users()))
    many = rows_of_spark(c.assign_user_ids(users.repartition(7), t.stored_users()))
    assert one == many
    ids = sorted(r[2] for r in one)
    assert ids == list(range(ids[0], ids[0] + len(ids)))

"""The history of monthly loads against the tables of each version."""

from __future__ import annotations

from feedsync.plans import versions
from feedsync.session import scratch_path
from feedsync.sources.store import Store
from feedsync.sources.tables import TableFolder
from tests.conftest import rows_of_spark, table_dir


def test_history_of_a_lasting_store(spark):
    folder, root = table_dir("sf0.001"), scratch_path(spark, "lasting")
    feeds = TableFolder(spark, folder)
    months = {
        (r[0].year, r[0].month)
        for feed in (feeds.user_feed(), feeds.message_feed())
        for r in feed.select("fetched_at").distinct().collect()
    }
    found = versions.store_versions_job(spark, folder, root).collect()
    assert {r.version for r in found} == set(range(1, len(months) + 2))
    store = Store(spark, root)
    total = {}
    for r in sorted(found):
        assert r.total == total.get(r.table_name, 0) + r.inserted == store.read(r.table_name, r.version - 1).count()
        total[r.table_name] = r.total
    assert not any(r.updated for r in found if r.table_name == "messages" or r.version == 1)


def test_the_first_version_is_the_stored_tables(spark):
    folder = table_dir("sf0.001")
    feeds = TableFolder(spark, folder)
    found = rows_of_spark(versions.store_versions_job(spark, folder))
    first = [r for r in found if r[0] == 1]
    assert sum(r[3] for r in found if r[1] == "users") > 0
    sizes = {"users": feeds.stored_users(), "subscriptions": feeds.stored_subscriptions(), "messages": feeds.stored_messages()}
    assert first == sorted((1, t, df.count(), 0, df.count()) for t, df in sizes.items())

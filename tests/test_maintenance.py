"""Store maintenance agrees with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from feedsync.plans import maintenance as m
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

CASES = [
    (m.correct_messages_job, m.CORRECT_MESSAGES_SQL),
    (m.repair_store_duplicates_job, m.REPAIR_STORE_DUPLICATES_SQL),
    (m.legacy_text_export_job, m.LEGACY_TEXT_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_maintenance_matches_sql(spark, folder, job, sql):
    d = table_dir(folder)
    assert rows_of_spark(job(spark, d)) == rows_of_duck(duck(d), sql)


def test_compaction_keeps_rows_and_merges_segments(spark):
    from feedsync.plans import loads
    from feedsync.sources.tables import TableFolder

    d = table_dir("odd")
    t = TableFolder(spark, d)
    store = loads.store_from_folder(spark, d, "compact")
    loads.apply_load(store, t.user_feed(), t.message_feed())
    before = rows_of_spark(store.read("messages"))
    assert len(store.snapshot().segments("messages")) == 2
    assert m.compact_store(store) == {"messages": 2}
    assert len(store.snapshot().segments("messages")) == 1
    assert rows_of_spark(store.read("messages")) == before
    assert m.compact_store(store) == {}

"""Retention, gaps and revenue agree with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from feedsync.plans import lifecycle
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

CASES = [
    (lifecycle.sender_retention_job, lifecycle.SENDER_RETENTION_SQL),
    (lifecycle.subscription_gaps_job, lifecycle.SUBSCRIPTION_GAPS_SQL),
    (lifecycle.active_subscription_revenue_job, lifecycle.ACTIVE_SUBSCRIPTION_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    found = rows_of_spark(job(spark, table_dir(folder)))
    assert found and found == rows_of_duck(duck(table_dir(folder)), sql)

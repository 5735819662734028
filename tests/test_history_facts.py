"""User history and message facts against plain SQL and brute force, odd rows included."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedsync import schemas
from feedsync.operators.coverage import split_by_coverage
from feedsync.plans import facts, history
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql",
    [(history.user_history_job, history.USER_HISTORY_SQL), (facts.message_facts_job, facts.MESSAGE_FACTS_SQL)],
    ids=["history", "facts"],
)
def test_matches_sql(spark, folder, job, sql):
    found = rows_of_spark(job(spark, table_dir(folder)))
    assert found and found == rows_of_duck(duck(table_dir(folder)), sql)


def plain_history(rows: list[tuple]) -> list[tuple]:
    """Versions of (key, updated_at, city) rows, walked one by one."""
    out = []
    for key in {row[0] for row in rows if row[0] is not None}:
        latest: dict = {}
        for _, at, city in (row for row in rows if row[0] == key and row[1] is not None):
            city = None if city == "None" else city
            latest[at] = max(latest.get(at, (False, "")), (city is not None, city or ""))
        versions: list[list] = []
        for at, (present, city) in sorted(latest.items()):
            own = city if present else None
            if not versions or versions[-1][3] != own:
                if versions:
                    versions[-1][2] = at
                versions.append([key, at, None, own])
        out += map(tuple, versions)
    return sorted(out, key=str)


def test_history_of_a_key_with_many_rows(spark):
    rng = random.Random(3)
    first = datetime(2024, 1, 1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), first + timedelta(hours=rng.randrange(400)), city)
        for city in rng.choices(["Rome", "rome", "Bern ", "None", None, ""], k=600)
    ]
    rows += rows[:50] + [("a", None, "Rome")]
    users = spark.createDataFrame(
        [(k, key, None, at, city, *[None] * 7) for k, (key, at, city) in enumerate(rows)], schemas.USERS
    )
    found = history.user_history(users, spark.createDataFrame([], schemas.USER_FEED))
    assert sorted(map(tuple, found.select("user_key", "valid_from", "valid_to", "city").collect()), key=str) == plain_history(rows)


def test_facts_keep_every_row_and_read_one_day(spark, tmp_path):
    folder = table_dir("odd")
    written = facts.message_facts_job(spark, folder, out=str(tmp_path / "facts"))
    messages = spark.read.parquet(folder + "/stored_messages.parquet")
    assert written.count() == messages.count()
    day = written.where("message_date IS NOT NULL").first()["message_date"]
    plan = written.where(F.col("message_date") == day)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(message_date" in plan


def test_coverage_holds_in_the_hour_that_a_clock_repeats(spark, monkeypatch):
    # Half past one comes twice in New York on this day; the message is sent the second time.
    sent = datetime(2023, 11, 5, 6, 30, tzinfo=timezone.utc)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        instant = F.timestamp_micros(F.lit(int(sent.timestamp() * 1_000_000)))
        minutes = F.expr("INTERVAL 5 MINUTES")
        one = spark.range(1)
        messages = one.select(F.lit(1).alias("message_id"), instant.alias("created_at"), F.lit(7).alias("sender_id"))
        users = one.select(F.lit(7).alias("user_id"), F.lit("k").alias("user_key"))
        subscriptions = one.select(
            F.lit("k").alias("user_key"),
            F.lit("Active").alias("status"),
            (instant - minutes).alias("start_date"),
            (instant + minutes).alias("end_date"),
        )
        covered, uncovered = split_by_coverage(messages, users, subscriptions)
        assert (covered.count(), uncovered.count()) == (1, 0)
    finally:
        monkeypatch.undo()
        time.tzset()

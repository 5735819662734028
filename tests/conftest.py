"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "user_feed",
    "message_feed",
    "feed_pages",
    "stored_users",
    "stored_subscriptions",
    "stored_messages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'odd', ..."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="feedsync-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedsync-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views, in UTC."""
    con = duckdb.connect()
    # The SQL cross-checks must not depend on the session zone; DUCK_TZ lets a run
    # prove it with another zone.
    con.execute(f"SET TimeZone = '{os.environ.get('DUCK_TZ', 'UTC')}'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise_value(v):
    """Make Spark and DuckDB values comparable (time zones, decimals, floats)."""
    import datetime as dt
    import decimal

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted(
        (tuple(normalise_value(x) for x in r) for r in df.collect()), key=_sort_key
    )


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(
        (tuple(normalise_value(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key
    )


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)

"""Monthly loads into a lasting store, and the history of what each version changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsync.functions import month_start
from feedsync.plans.loads import apply_load, store_from_folder
from feedsync.sources.store import TABLE_NAMES, Store
from feedsync.sources.tables import TableFolder


def load_by_month(store: Store, user_feed: DataFrame, message_feed: DataFrame) -> None:
    """One load, and so one version, per UTC month in which either feed was fetched."""
    fetched = month_start("fetched_at")
    months = user_feed.select(fetched.alias("month")).unionByName(message_feed.select(fetched.alias("month")))
    for row in months.where("month IS NOT NULL").distinct().orderBy("month").collect():
        apply_load(store, user_feed.where(fetched == row.month), message_feed.where(fetched == row.month), f"{row.month:%Y-%m}")


def store_versions(store: Store) -> DataFrame:
    """Per version (from 1) and table: rows inserted, rows overwritten and rows in all.

    Everything comes from what the store recorded as it published. Rows that a repair took out
    count as negative inserts, so that totals always add up.
    """
    rows, before = [], dict.fromkeys(TABLE_NAMES, 0)
    for version in range(store.latest_version() + 1):
        total = store.counts(version)
        updated = store.manifest(version).stats.get("updated", {})
        own = updated.get("rows", {}) if updated.get("version") == version else {}
        rows += [(version + 1, t, total[t] - before[t], own.get(t, 0), total[t]) for t in TABLE_NAMES]
        before = total
    schema = "version bigint, table_name string, inserted bigint, updated bigint, total bigint"
    return store.spark.createDataFrame(rows, schema)


def store_versions_job(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Load both feeds month by month into the lasting store at ``store`` and return its history.

    Without one, a new store starts as the folder's stored tables.
    """
    t = TableFolder(spark, tables)
    target = Store.opened(spark, store) if store else store_from_folder(spark, tables, "monthly-loads")
    load_by_month(target, t.user_feed(), t.message_feed())
    return store_versions(target)

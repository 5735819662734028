"""Read the raw feed tables and stored tables from a folder of Parquet files.

Columns bind by name to the fixed schemas in :mod:`feedsync.schemas`: a column the
file lacks reads as NULL, extra columns are dropped and column order does not matter.
Parquet readers push filters and prune columns, so callers should select only what
they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsync import schemas
from feedsync.session import join_path, use_utc

# Table name → schema the jobs read it with.
INPUT_SCHEMAS: dict[str, StructType] = {
    "user_feed": schemas.USER_FEED,
    "message_feed": schemas.MESSAGE_FEED,
    "feed_pages": schemas.FEED_PAGES,
    "stored_users": schemas.USERS,
    "stored_subscriptions": schemas.SUBSCRIPTIONS,
    "stored_messages": schemas.MESSAGES,
}


def bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name (case-sensitive)."""
    present = {f.name: f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if present[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, paths: list[str] | str, schema: StructType) -> DataFrame:
    """Read one or more Parquet paths and bind them to ``schema``.

    An empty path list gives an empty typed frame.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        return spark.createDataFrame([], schema)
    return bind(spark.read.parquet(*paths), schema)


class TableFolder:
    """The input tables of one folder: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def user_feed(self) -> DataFrame:
        return self.read("user_feed")

    def message_feed(self) -> DataFrame:
        return self.read("message_feed")

    def feed_pages(self) -> DataFrame:
        return self.read("feed_pages")

    def stored_users(self) -> DataFrame:
        return self.read("stored_users")

    def stored_subscriptions(self) -> DataFrame:
        return self.read("stored_subscriptions")

    def stored_messages(self) -> DataFrame:
        return self.read("stored_messages")

"""The versions of each user's profile that stored users and feed documents attest.

A load keeps only a user's latest profile. The history puts the stored row and all documents
of a user in order of their update times and starts a new version wherever an attribute
changes, so that reports can use the profile that held at a given time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.functions.columns import MISSING_TEXT
from feedsync.operators.normalize import normalize_users
from feedsync.plans.changesets import NORMALIZED_USERS_SQL
from feedsync.session import cut_lineage
from feedsync.sources.tables import TableFolder

ATTRIBUTES = ["city", "country", "zip_code", "email_domain", "gender", "is_smoking", "profession", "income"]


def _attributes() -> list[Column]:
    """The profile as versions hold it: the text ``None`` of older rows is a missing value."""
    return [
        F.col(c) if c == "is_smoking" else F.when(F.col(c) != MISSING_TEXT, F.col(c)).alias(c) for c in ATTRIBUTES
    ]


def _beside(rows: DataFrame, value: str, later: bool) -> DataFrame:
    """Add ``beside``, the ``value`` of the same user's row before this one, or after it.

    Rows are put in order day by day, and then each user's days, of which only the outermost
    row counts. So a key that very many documents share, such as that of documents without any
    name, never has to be sorted as a whole.
    """
    order = F.desc("updated_at") if later else F.asc("updated_at")
    outermost = F.min_by if later else F.max_by
    days = rows.groupBy("user_key", "day").agg(outermost(value, "updated_at").alias("outermost"))
    day_order = F.desc("day") if later else F.asc("day")
    other_day = F.lag("outermost").over(Window.partitionBy("user_key").orderBy(day_order))
    carried = days.select("user_key", "day", other_day.alias("carried"))
    same_day = F.lag(value).over(Window.partitionBy("user_key", "day").orderBy(order))
    return rows.join(carried, ["user_key", "day"]).withColumn("beside", F.coalesce(same_day, "carried")).drop("carried")


def user_history(stored_users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """One row per version of a user's profile, valid from ``valid_from`` until before ``valid_to``.

    The last version has no end. Rows without a key or update time count for nothing, and nor
    do documents without a readable creation time, which a load rejects. Where several rows of
    a user have the same update time, the document fetched last counts, and a stored row only
    without any document; what is still tied is settled by the greatest attributes. Repeated
    rows change nothing.
    """
    fed = normalize_users(user_feed, keep=["fetched_at"]).where("created_at IS NOT NULL")
    columns = ["user_key", "updated_at", F.struct(*_attributes()).alias("profile")]
    known = fed.select(*columns, F.lit(1).alias("fed"), "fetched_at").unionByName(
        stored_users.select(*columns, F.lit(0).alias("fed"), F.lit(None).cast("timestamp").alias("fetched_at"))
    )
    known = known.where("user_key IS NOT NULL AND updated_at IS NOT NULL")
    latest = known.groupBy("user_key", "updated_at").agg(F.max(F.struct("fed", "fetched_at", "profile")).alias("latest"))
    rows = cut_lineage(latest.select("user_key", "updated_at", F.to_date("updated_at").alias("day"), "latest.profile"))

    compared = _beside(rows, "profile", later=False)
    starts = cut_lineage(compared.where(~F.col("profile").eqNullSafe(F.col("beside"))).drop("beside"))
    return _beside(starts, "updated_at", later=True).select(
        "user_key", F.col("updated_at").alias("valid_from"), F.col("beside").alias("valid_to"), "profile.*"
    )


def user_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every known version of each user's masked profile, with its period of validity."""
    t = TableFolder(spark, tables)
    return user_history(t.stored_users(), t.user_feed())


_PROFILE_SQL = ", ".join(c if c == "is_smoking" else f"nullif({c}, 'None') AS {c}" for c in ATTRIBUTES)
_NAMES_SQL = ", ".join(ATTRIBUTES)

USER_HISTORY_SQL = f"""
WITH fed AS ({NORMALIZED_USERS_SQL.replace("FROM user_feed", ", fetched_at FROM user_feed")}),
known AS (
  SELECT user_key, updated_at, {_PROFILE_SQL}, 1 AS fed, fetched_at FROM fed WHERE created_at IS NOT NULL
  UNION ALL
  SELECT user_key, updated_at, {_PROFILE_SQL}, 0, NULL FROM stored_users),
latest AS (
  SELECT * FROM known WHERE user_key IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_key, updated_at
    ORDER BY fed DESC, fetched_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in ATTRIBUTES)}) = 1),
compared AS (
  SELECT *, lag(row({_NAMES_SQL})) OVER w AS earlier, row_number() OVER w AS place
  FROM latest WINDOW w AS (PARTITION BY user_key ORDER BY updated_at)),
starts AS (SELECT * FROM compared WHERE place = 1 OR row({_NAMES_SQL}) IS DISTINCT FROM earlier)
SELECT user_key, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_key ORDER BY updated_at) AS valid_to,
       {_NAMES_SQL}
FROM starts
"""

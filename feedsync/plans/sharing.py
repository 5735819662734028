"""User profiles that can be given to outside analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions.columns import MISSING_TEXT
from feedsync.session import cut_lineage, scratch_path
from feedsync.sources.tables import TableFolder

# From the attribute most worth keeping to the one that tells people apart best.
ATTRIBUTES = ["country", "gender", "city", "email_domain", "is_smoking", "profession", "income", "zip_code"]


def shareable_profiles(users: DataFrame, k: int = 10) -> DataFrame:
    """Groups of at least ``k`` users with the attributes that all in a group share.

    Attribute by attribute, a group is divided by the values that at least ``k`` of its users
    hold; those with a rarer value or none form one more group, where the attribute is NULL. If
    that one would have fewer than ``k`` users, the group stays whole without the attribute.
    The text 'None' counts as NULL. Every user is in one group; with fewer than ``k`` users in
    all there are none. Users are counted per distinct profile first, so no task sees a group's
    users one by one.
    """
    known = [
        F.col(c) if c == "is_smoking" else F.when(F.col(c) != MISSING_TEXT, F.col(c)).alias(c) for c in ATTRIBUTES
    ]
    profiles = users.select(*known).groupBy(*ATTRIBUTES).agg(F.count("*").alias("users"))
    # A group is named by the values it was given so far, as text.
    profiles = profiles.withColumn("shared", F.expr("CAST(array() AS array<string>)"))
    for place, name in enumerate(ATTRIBUTES):
        profiles = cut_lineage(profiles.withColumn("own", F.concat("shared", F.array(F.col(name).cast("string")))))
        values = profiles.groupBy("own").agg(F.sum("users").alias("held"))
        frequent = F.element_at("own", place + 1).isNotNull() & (F.col("held") >= k)
        values = values.withColumn("frequent", frequent).withColumn("shared", F.slice("own", 1, place))
        others = values.groupBy("shared").agg(F.sum(F.when(F.col("frequent"), 0).otherwise(F.col("held"))).alias("others"))
        divided = others.where((F.col("others") == 0) | (F.col("others") >= k)).select("shared")
        kept = values.where("frequent").join(divided, "shared", "left_semi").select("own", F.lit(True).alias("kept"))
        blank = F.concat("shared", F.array(F.lit(None).cast("string")))
        profiles = profiles.join(kept, "own", "left").withColumn("shared", F.when(F.col("kept"), F.col("own")).otherwise(blank))
        left = ATTRIBUTES[place + 1 :]
        profiles = profiles.groupBy("shared", *left).agg(F.sum("users").alias("users"))
    types = dict(users.dtypes)
    return profiles.where(F.col("users") >= k).select(
        *[F.element_at("shared", n + 1).cast(types[c]).alias(c) for n, c in enumerate(ATTRIBUTES)], "users"
    )


def shareable_profiles_job(spark: SparkSession, tables: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Write the profiles to the new folder ``out``, or to one in the shared scratch folder."""
    profiles = shareable_profiles(TableFolder(spark, tables).stored_users(), k)
    path = out or scratch_path(spark, "shareable-profiles")
    profiles.write.parquet(path)
    return spark.read.schema(profiles.schema).parquet(path)

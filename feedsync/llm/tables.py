"""Read the corpus tables and keep intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.session import checkpoint_dir, join_path, scratch_path

# Largest Arrow batch a worker is handed at once, unless a single row is larger.
BATCH_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def prepare_session(spark: SparkSession) -> None:
    """Name the shared checkpoint folder and bound the Arrow batches by size.

    Texts differ in length by orders of magnitude, so a bound in rows alone would let a
    batch of long texts outgrow a worker's memory.
    """
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document that has an id; other columns go."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation of
    what led to them, and several readers share one run of the plan.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

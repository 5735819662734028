"""Streaming sources over landed feed files, and the sink helpers the streams share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsync.session import join_path, use_utc
from feedsync.sources.tables import INPUT_SCHEMAS


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they land.

    The table may be one file (``<name>.parquet``) or a folder of part files; new
    files that appear later are picked up by the next micro-batch.
    """
    use_utc(spark)
    schema: StructType = INPUT_SCHEMAS[name]
    target = join_path(folder, f"{name}.parquet")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        # The file source watches folders; a glob selects the single file.
        target = join_path(folder, f"{name}[.]parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def append_epoch(df: DataFrame, epoch_id: int, out: str) -> None:
    """foreachBatch sink for results by key: append the batch tagged with its epoch.

    A replayed epoch writes the same rows again. Readers take, per key, the rows of the
    highest epoch (:func:`latest_by_key`) or each epoch's once (:func:`sum_by_key`), which
    makes the sink idempotent.
    """
    df.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(out)


def latest_by_key(spark: SparkSession, out: str, key: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key across the epochs an update-mode sink wrote."""
    rows = spark.read.parquet(out)
    packed: Column = F.max(F.struct("epoch", *values)).alias("latest")
    return rows.groupBy(*key).agg(packed).select(*key, *[F.col(f"latest.{v}").alias(v) for v in values])


def sum_by_key(spark: SparkSession, out: str, key: list[str], value: str) -> DataFrame:
    """The sum of every key's values over the epochs, each of which wrote its own part of it."""
    once = spark.read.parquet(out).groupBy("epoch", *key).agg(F.max(value).alias(value))
    return once.groupBy(*key).agg(F.sum(value).alias(value))

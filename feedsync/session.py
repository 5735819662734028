"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed times without a zone are read as UTC and every calendar date, hour or
    minute the jobs derive is a UTC one, so the session zone must not follow the
    machine's locale.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext), which every executor can reach. Only a local session without one
    gets a fresh private folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="feedsync-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return join_path(base, f"feedsync-{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None when it is a remote URI."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in path:
        return None
    return os.path.abspath(path)


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs once rather
    than once for the count and again for the checkpoint files. The result reads
    from the checkpoint and survives the loss of any executor.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings sized for jobs that read about ``input_bytes`` of Parquet.

    Shuffle partitions are chosen so each holds about ``partition_bytes`` (at least
    200), adaptive execution coalesces small partitions and splits skewed ones (one
    sender or one identity hash may hold a large share of the rows), scan splits match
    the partition size, streaming state lives in RocksDB, and checkpoints of finished
    rounds are cleaned up. Apply with ``SparkSession.builder.config(key, value)``.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }

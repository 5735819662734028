"""A versioned store for the users, subscriptions and messages tables on Parquet.

Plain Parquet folders cannot be updated in place, so each table is a list of
immutable *segments* (Parquet folders). A load writes its new segments first and then
publishes one *manifest* naming the segments of all three tables; readers always
resolve one manifest, so they see either the whole previous state or the whole new
one, never a mix, and a load stopped before it publishes leaves the store unchanged.

Manifests are small JSON files ``<root>/_manifests/v<n>.json`` written through the
Hadoop FileSystem API of the session, so they work on any file system Spark reads.
Publishing version ``n`` creates that file only if it does not exist yet. Where renaming
refuses an existing name (local disks, HDFS), two writers racing for the same version
cannot both succeed; object stores that rename by copying don't promise that, so give a
store there one writer at a time. A manifest also records
each table's row count and the largest user id, so a load needs no counting pass
over the tables it did not change.

Segments may live outside the store root: a store can start from existing Parquet
tables without copying them, and nothing ever writes into a segment after its load.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from feedsync.schemas import STORED_TABLES
from feedsync.session import join_path, use_utc
from feedsync.sources.tables import read_parquet

TABLE_NAMES = ["users", "subscriptions", "messages"]
# Tables whose rows are rewritten lie in buckets by a hash of this key, so that a load
# writes anew only the buckets that hold a changed key.
BUCKETED_BY = "user_key"
BUCKETS = 16
# Column each table's segments are sorted by within their files.
SORTED_BY = {"messages": "message_id"}

_MANIFEST_DIR = "_manifests"


class PublishConflict(RuntimeError):
    """Another writer published the version this load meant to publish."""


@dataclass
class Manifest:
    version: int
    tables: dict[str, list[str]]
    parent: int | None = None
    note: str = ""
    progress: dict = field(default_factory=dict)
    stats: dict = field(default_factory=dict)


class Snapshot:
    """The three tables exactly as one manifest lists them."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest

    @property
    def version(self) -> int:
        return self.manifest.version

    def segments(self, table: str) -> list[str]:
        return list(self.manifest.tables.get(table, []))

    def holding(self, table: str, buckets: set[int]) -> tuple[list[str], list[str]]:
        """The table's segments without and with rows of these buckets.

        A segment that isn't laid out in buckets may hold rows of any.
        """
        found: tuple[list[str], list[str]] = ([], [])
        for path in self.segments(table):
            bucket = re.search(r"/bucket=(\d+)(/|$)", path)
            found[not bucket or int(bucket[1]) in buckets].append(path)
        return found

    def table(self, table: str) -> DataFrame:
        """One table of the snapshot; side tables (such as quarantines) keep their own columns."""
        if table in STORED_TABLES:
            return read_parquet(self.spark, self.segments(table), STORED_TABLES[table])
        return self.spark.read.parquet(*self.segments(table))

    def users(self) -> DataFrame:
        return self.table("users")

    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    def messages(self) -> DataFrame:
        return self.table("messages")


class Store:
    """A store folder: manifests under ``_manifests``, new segments under ``tables``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root

    # Creating -------------------------------------------------------------------

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        tables: dict[str, list[str]] | None = None,
        buckets: int = BUCKETS,
        taken_ids: int = 0,
    ) -> "Store":
        """Start a store at ``root`` whose version 0 lists ``tables`` (empty by default).

        Row counts and the largest user id of the listed tables are taken once here. Loads lay
        users and subscriptions out in ``buckets``; a large store wants as many as give folders
        of a few hundred megabytes. New users get ids above ``taken_ids``.
        """
        store = cls(spark, root)
        initial = {name: list((tables or {}).get(name, [])) for name in TABLE_NAMES}
        snap = Snapshot(spark, Manifest(version=0, tables=initial))
        stats = {"rows": {t: snap.table(t).count() if initial[t] else 0 for t in TABLE_NAMES}}
        top = snap.users().agg(F.max("user_id")).first()[0] if initial["users"] else None
        stats["max_user_id"] = max(taken_ids, int(top) if top is not None else 0)
        stats["buckets"] = buckets
        store._write_manifest(Manifest(version=0, tables=initial, note="created", stats=stats))
        return store

    @classmethod
    def opened(cls, spark: SparkSession, root: str) -> "Store":
        """The store at ``root``, created empty if there is none."""
        store = cls(spark, root)
        try:
            store.latest_version()
        except FileNotFoundError:
            return cls.create(spark, root)
        return store

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, users: str, subscriptions: str, messages: str) -> "Store":
        """Start a store from existing Parquet tables, without copying them."""
        return cls.create(
            spark, root, {"users": [users], "subscriptions": [subscriptions], "messages": [messages]}
        )

    # File-system access ---------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _manifest_path(self, version: int) -> str:
        return join_path(self.root, _MANIFEST_DIR, f"v{version:012d}.json")

    # Reading --------------------------------------------------------------------

    def latest_version(self) -> int:
        fs, folder = self._fs(join_path(self.root, _MANIFEST_DIR))
        if not fs.exists(folder):
            raise FileNotFoundError(f"no store at {self.root}")
        versions = [
            int(st.getPath().getName()[1:-5])
            for st in fs.listStatus(folder)
            if st.getPath().getName().startswith("v") and st.getPath().getName().endswith(".json")
        ]
        if not versions:
            raise FileNotFoundError(f"no store at {self.root}")
        return max(versions)

    def manifest(self, version: int | None = None) -> Manifest:
        v = self.latest_version() if version is None else version
        fs, path = self._fs(self._manifest_path(v))
        if not fs.exists(path):
            raise FileNotFoundError(f"store {self.root} has no version {v}")
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        doc = json.loads(text)
        return Manifest(
            version=int(doc["version"]),
            tables=doc["tables"],
            parent=doc.get("parent"),
            note=doc.get("note", ""),
            progress=doc.get("progress", {}),
            stats=doc.get("stats", {}),
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Pin one version; everything read from the snapshot sees only that version."""
        return Snapshot(self.spark, self.manifest(version))

    # Writing --------------------------------------------------------------------

    def new_segment_path(self, table: str, tag: str) -> str:
        """A fresh, never-used folder for one segment of ``table``."""
        return join_path(self.root, "tables", table, f"{tag}-{uuid.uuid4().hex[:12]}")

    def quarantine_path(self, what: str, tag: str) -> str:
        return join_path(self.root, "quarantine", what, f"{tag}-{uuid.uuid4().hex[:12]}")

    def write_segment(self, df: DataFrame, table: str, tag: str) -> str:
        """Write ``df`` in the table's column order as a new segment and return its path.

        Message segments are sorted by id inside each file, so the Parquet row-group
        statistics let a lookup by id range skip everything outside the range.
        """
        path = self.new_segment_path(table, tag)
        out = df.select(*STORED_TABLES[table].fieldNames())
        if table in SORTED_BY:
            out = out.sortWithinPartitions(SORTED_BY[table])
        out.write.mode("errorifexists").parquet(path)
        return path

    def segment_rows(self, path: str, table: str) -> int:
        """Rows in a written segment (answered from the Parquet footers)."""
        return read_parquet(self.spark, [path], STORED_TABLES[table]).count()

    def bucket_count(self) -> int:
        return int(self.manifest().stats.get("buckets", BUCKETS))

    def bucket(self) -> Column:
        """The bucket that a row belongs to by its key."""
        return F.pmod(F.xxhash64(BUCKETED_BY), F.lit(self.bucket_count())).cast("int")

    def write_buckets(self, df: DataFrame, table: str, tag: str, flag: Column | None = None) -> tuple[list[str], int]:
        """Write ``df`` as one folder per bucket, split further by the boolean ``flag``.

        Returns the folders that received rows (each is a segment of ``table``) and the number
        of rows, or of those with a true flag; both come from the files' metadata. The shuffle
        before it makes few files, and splits a bucket that is too large for one task.
        """
        path = self.new_segment_path(table, tag)
        columns = STORED_TABLES[table].fieldNames()
        split = (F.lit(True) if flag is None else flag).alias("counted")
        laid_out = df.select(*columns, self.bucket().alias("bucket"), split).hint("rebalance", F.col("bucket"))
        laid_out.write.partitionBy("bucket", "counted").parquet(path)
        schema = StructType([StructField("bucket", IntegerType()), StructField("counted", BooleanType())])
        found = self.spark.read.schema(schema).parquet(path).groupBy("bucket", "counted").count().collect()
        parts = [join_path(path, f"bucket={r.bucket}", f"counted={str(r.counted).lower()}") for r in found]
        return sorted(parts), sum(r["count"] for r in found if r.counted)

    def publish(
        self,
        parent: int,
        tables: dict[str, list[str]],
        note: str = "",
        progress: dict | None = None,
        stats: dict | None = None,
    ) -> int:
        """Publish ``tables`` as version ``parent + 1``; fails if that version exists."""
        m = Manifest(
            version=parent + 1,
            tables=tables,
            parent=parent,
            note=note,
            progress=progress or {},
            stats=stats or {},
        )
        self._write_manifest(m)
        return m.version

    def _write_manifest(self, m: Manifest) -> None:
        doc = {
            "version": m.version,
            "parent": m.parent,
            "published_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "note": m.note,
            "tables": m.tables,
            "progress": m.progress,
            "stats": m.stats,
        }
        fs, path = self._fs(self._manifest_path(m.version))
        if fs.exists(path):
            raise PublishConflict(f"version {m.version} of {self.root} already exists")
        # Write the whole file under a hidden name first, then move it into place, so a
        # reader never sees a half-written manifest.
        _, staged = self._fs(join_path(self.root, _MANIFEST_DIR, f".pending-{uuid.uuid4().hex}"))
        out = fs.create(staged, False)
        try:
            out.write(bytearray(json.dumps(doc, sort_keys=True, default=str).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(path) or not fs.rename(staged, path):
            raise PublishConflict(f"version {m.version} of {self.root} already exists")

    # Convenience ----------------------------------------------------------------

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.snapshot(version).table(table)

    def history(self) -> DataFrame:
        """One row per published version: version, parent, note, and per table the
        number of segments and recorded rows (manifests are small, read on the driver)."""
        rows = []
        for v in range(self.latest_version() + 1):
            try:
                m = self.manifest(v)
            except FileNotFoundError:
                continue
            counts = m.stats.get("rows", {})
            rows.append(
                (
                    m.version,
                    m.parent,
                    m.note,
                    *[len(m.tables.get(t, [])) for t in TABLE_NAMES],
                    *[counts.get(t) for t in TABLE_NAMES],
                )
            )
        schema = (
            "version bigint, parent bigint, note string, "
            + ", ".join(f"{t}_segments int" for t in TABLE_NAMES)
            + ", "
            + ", ".join(f"{t}_rows bigint" for t in TABLE_NAMES)
        )
        return self.spark.createDataFrame(rows, schema)

    def register_views(self, prefix: str = "", version: int | None = None) -> list[str]:
        """Expose the three tables of one version to SQL as temporary views."""
        snap = self.snapshot(version)
        names = []
        for t in TABLE_NAMES:
            snap.table(t).createOrReplaceTempView(f"{prefix}{t}")
            names.append(f"{prefix}{t}")
        return names

    def counts(self, version: int | None = None) -> dict[str, int]:
        """Row counts per table, as recorded when the version was published."""
        snap = self.snapshot(version)
        recorded = snap.manifest.stats.get("rows", {})
        return {t: int(recorded[t]) if t in recorded else snap.table(t).count() for t in TABLE_NAMES}

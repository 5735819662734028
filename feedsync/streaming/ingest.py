"""Streams that write into the versioned store: message appends and user upserts.

Both run their logic per micro-batch (``foreachBatch``) against the latest store
version and publish one new version per batch, recording the batch id in the
manifest. A batch that is replayed after a restart finds its id already recorded and
does nothing, so every row lands exactly once; a batch stopped before publishing
left nothing visible and simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators import changes
from feedsync.operators.dedupe import latest_per_key
from feedsync.operators.normalize import message_columns
from feedsync.sources.store import Store

MESSAGE_FIELDS = ["message_id", "created_at", "sender_id", "receiver_id"]


def _already_applied(store: Store, stream: str, batch_id: int):
    snap = store.snapshot()
    done = snap.manifest.progress.get(stream)
    return snap, done is not None and int(done) >= batch_id


def _progress(snap, stream: str, batch_id: int) -> dict:
    progress = dict(snap.manifest.progress)
    progress[stream] = batch_id
    return progress


def append_new_messages(store: Store, stream: str = "messages"):
    """A foreachBatch function: append each valid message id not yet stored, once.

    Records with any field that does not parse go to the store's
    ``messages_quarantine`` table with the reason. Within a batch the earliest
    fetched record of an id is kept.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        snap, done = _already_applied(store, stream, batch_id)
        if done:
            return
        typed = batch.select(*message_columns(), "fetched_at")
        incomplete = F.lit(False)
        for c in MESSAGE_FIELDS:
            incomplete = incomplete | F.col(c).isNull()
        rejected = typed.where(incomplete).select(
            *MESSAGE_FIELDS,
            "fetched_at",
            F.concat(
                F.lit("unparsed "),
                F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in MESSAGE_FIELDS]),
            ).alias("reason"),
        )
        first = latest_per_key(
            typed.where(~incomplete), ["message_id"], ["fetched_at"], earliest=True
        ).persist()
        # Only stored ids inside this batch's id range can match; with id-sorted
        # segments the range filter skips most of the stored files' row groups.
        lo, hi = first.agg(F.min("message_id"), F.max("message_id")).first()
        stored = snap.messages()
        if lo is not None:
            stored = stored.where(F.col("message_id").between(lo, hi))
        fresh = changes.new_messages(first.select(*MESSAGE_FIELDS), stored)
        tag = f"v{snap.version + 1}-stream{batch_id}"
        tables = {name: snap.segments(name) for name in snap.manifest.tables}
        q_path = store.quarantine_path("messages", tag)
        rejected.write.mode("errorifexists").parquet(q_path)
        tables["messages_quarantine"] = tables.get("messages_quarantine", []) + [q_path]
        path = store.write_segment(fresh, "messages", tag)
        tables["messages"] = tables["messages"] + [path]
        first.unpersist()
        stats = dict(snap.manifest.stats)
        if "rows" in stats:
            stats["rows"] = {**stats["rows"], "messages": stats["rows"]["messages"] + store.segment_rows(path, "messages")}
        store.publish(
            snap.version,
            tables,
            note=f"stream batch {batch_id}",
            progress=_progress(snap, stream, batch_id),
            stats=stats,
        )

    return apply


def upsert_users(store: Store, stream: str = "users"):
    """A foreachBatch function: apply each batch of user documents fetch run by fetch run.

    Within a batch the runs are applied in ``fetched_at`` order with the incremental
    load's rules (see :mod:`feedsync.plans.replay`): new users get ids after the stored
    maximum, changed users are rewritten with their ids kept. A run may arrive in several
    batches, or late: every document of a new batch counts, whenever it was fetched. A
    replayed batch is known by its id and changes nothing, so ids never move.
    """
    from feedsync.plans.replay import apply_runs

    def apply(batch: DataFrame, batch_id: int) -> None:
        snap, done = _already_applied(store, stream, batch_id)
        if done:
            return
        no_messages = store.spark.createDataFrame(
            [], "createdAt string, message string, receiverId string, id string, senderId string, fetched_at timestamp"
        )
        apply_runs(store, batch, no_messages, progress={stream: batch_id}, resume=False)

    return apply

"""Backfill the store by replaying the feeds one fetch run at a time.

Every distinct ``fetched_at`` is one fetch run. Replaying means applying the
incremental load to each run in order, each run seeing the store as the previous
one left it. Running thousands of loads one after another would cost thousands of
Spark jobs, so the replay computes the same end state set-wise:

* a user's change state after a run is simply the minute of that run's kept
  document, so the number of rewrites of a stored row is the number of minute
  changes along the key's runs (a ``lag`` over the key's runs), plus one if the
  first run already differs from the stored minute; the row ends with the document
  of its last rewrite;
* a new user is inserted at its first run, numbered after the stored maximum in
  (first run, created_at, user_key) order — the order a run-by-run load gives;
* a subscription minute that is not stored is inserted at the first run that brings
  it; every run that rewrites its owner rewrites the rows stored under that minute
  by then, each taking the nearest creation time among that run's candidates — a
  fold over the runs since the last one with a single candidate;
* a message id not stored is inserted once, from its earliest run.

Runs are applied in chunks (by default one calendar month of fetch runs): each chunk
is published as one store version that records the last applied ``fetched_at``, and
a restarted replay continues after it. The feeds are parsed, and their messages compared
with the stored ones, once for all chunks (:func:`lay_out_runs`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.functions import minute_of
from feedsync.operators import changes
from feedsync.operators.dedupe import latest_per_key
from feedsync.operators.ids import assign_dense_ids, next_id_base
from feedsync.operators.normalize import message_columns, normalize_users, subscription_columns
from feedsync.schemas import SUBSCRIPTIONS, USER_ATTRIBUTES
from feedsync.session import scratch_path
from feedsync.sources.store import TABLE_NAMES, Snapshot, Store

PROGRESS_KEY = "replay_last_fetched_at"
SUMMARY_SCHEMA = "table_name string, inserted bigint, updated bigint, total bigint"
DOC_FIELDS = USER_ATTRIBUTES  # created_at, updated_at, city, ... income
SUB_VALUES = ["created_at", "start_date", "end_date", "status", "amount"]


def _in_files(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to scratch files and read back.

    Cached rows would keep every shuffle partition, however small, in all joins that follow.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class FetchRuns:
    """Fetch runs ready to be applied; all rows have their run's ``fetched_at``."""

    documents: DataFrame  # the kept document of each user and run, masked
    subscriptions: DataFrame  # those of the kept documents; ``arrives`` marks the first run of a minute ``M``
    messages: DataFrame  # those not stored yet, from the first run that brings them

    def where(self, window: Column) -> "FetchRuns":
        return FetchRuns(self.documents.where(window), self.subscriptions.where(window), self.messages.where(window))


def lay_out_runs(snap: Snapshot, user_feed: DataFrame, message_feed: DataFrame) -> FetchRuns:
    """Parse both feeds once for any number of chunks that start from ``snap``."""
    documents = _runs_of_users(user_feed)
    return FetchRuns(
        documents.drop("subscription"),
        _in_files(_runs_of_subscriptions(documents), "fetched-subscriptions"),
        _in_files(_messages_plan(snap, message_feed), "fetched-messages"),
    )


def _runs_of_users(user_feed: DataFrame) -> DataFrame:
    """One kept document per (user_key, fetch run), with its subscription list."""
    docs = normalize_users(user_feed, keep=["subscription", "fetched_at"]).where(
        F.col("created_at").isNotNull() & F.col("updated_at").isNotNull()
    )
    return _in_files(latest_per_key(docs, ["user_key", "fetched_at"], ["updated_at"]), "fetch-runs")


def _runs_of_subscriptions(documents: DataFrame) -> DataFrame:
    """One subscription per (user_key, fetch run, created_at)."""
    subs = latest_per_key(
        documents.select("user_key", "fetched_at", F.explode("subscription").alias("sub"))
        .select("fetched_at", *subscription_columns("sub"))
        .where(F.col("created_at").isNotNull()),
        ["user_key", "fetched_at", "created_at"],
        ["start_date", "end_date", "status", "amount"],
    ).withColumn("M", minute_of("created_at"))
    first_run = F.min("fetched_at").over(Window.partitionBy("user_key", "M"))
    return subs.withColumn("arrives", F.col("fetched_at") == first_run)


def _doc(prefix: str) -> Column:
    return F.struct(F.col("fetched_at").alias("run"), *[F.col(c) for c in DOC_FIELDS]).alias(prefix)


def _user_plan(snap: Snapshot, runs: DataFrame):
    """Per key: first document, later minute changes, last changing document, and the
    per-run 'user rewritten' flags."""
    w = Window.partitionBy("user_key").orderBy("fetched_at")
    marked = (
        runs.withColumn("m", minute_of("updated_at"))
        .withColumn("prev_m", F.lag("m").over(w))
        .withColumn("changed", F.col("prev_m").isNotNull() & (F.col("m") != F.col("prev_m")))
    )
    keys = _in_files(
        marked.groupBy("user_key").agg(
            F.min(_doc("d")).alias("first"),
            F.count(F.when(F.col("changed"), 1)).alias("later_changes"),
            F.max(F.when(F.col("changed"), _doc("d"))).alias("last_change"),
        ),
        "changed-users",
    )
    stored = snap.users()
    with_docs = stored.join(
        keys.withColumnRenamed("user_key", "k"), stored["user_key"] == F.col("k"), "left"
    )
    has_docs = F.col("first").isNotNull()
    live = has_docs & F.col("updated_at").isNotNull()
    first_diff = live & (minute_of("updated_at") != minute_of(F.col("first.updated_at")))
    row_updates = F.when(live, first_diff.cast("long") + F.col("later_changes")).otherwise(F.lit(0))
    final_doc = F.when(live & F.col("last_change").isNotNull(), F.col("last_change")).when(
        first_diff, F.col("first")
    )
    stored_after = with_docs.select(
        "user_id",
        "user_key",
        *[F.when(final_doc.isNotNull(), final_doc[c]).otherwise(F.col(c)).alias(c) for c in DOC_FIELDS],
        row_updates.alias("_updates"),
        first_diff.alias("_first_diff"),
        F.col("updated_at").isNotNull().alias("_live"),
    )
    # Keys never stored before: inserted at their first run.
    fresh = keys.join(
        stored.select(F.col("user_key").alias("s")).distinct(), F.col("user_key") == F.col("s"), "left_anti"
    )
    fresh_rows = fresh.select(
        "user_key",
        F.col("first.run").alias("_first_run"),
        F.col("first.created_at").alias("_first_created"),
        *[
            F.when(F.col("last_change").isNotNull(), F.col(f"last_change.{c}"))
            .otherwise(F.col(f"first.{c}"))
            .alias(c)
            for c in DOC_FIELDS
        ],
        F.col("later_changes").alias("_updates"),
    )
    # Which runs rewrite each key's user row (needed for its subscriptions).
    per_key = stored_after.groupBy(F.col("user_key").alias("pk")).agg(
        F.max(F.col("_first_diff").cast("int")).alias("first_run_rewrites"),
        F.max(F.col("_live").cast("int")).alias("any_live"),
    )
    rewrites = (
        marked.join(per_key, marked["user_key"] == per_key["pk"], "left")
        .where(
            F.when(
                F.col("prev_m").isNull(), F.coalesce(F.col("first_run_rewrites"), F.lit(0)) == 1
            ).otherwise(
                F.col("changed") & (F.col("pk").isNull() | (F.col("any_live") == 1))
            )
        )
        .select("user_key", "fetched_at")
    )
    return stored_after, fresh_rows, _in_files(rewrites, "rewriting-runs")


def rewritten_rows(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Subscription rows after every run that rewrites them, each run giving its nearest candidate.

    ``rows`` have the run that inserted them (``run``, NULL if stored before) and are rewritten by
    later runs only. ``candidates`` are the subscriptions of the rewriting runs (``fetched_at``). Both have
    the minute ``M`` of their creation, within which they match.
    """
    per_run = candidates.groupBy("user_key", "M", "fetched_at").agg(
        F.collect_list(F.struct(*SUB_VALUES)).alias("options")
    )
    # A run with a single candidate sets the row whatever it held, so earlier runs leave no trace.
    settled = F.max(F.when(F.size("options") == 1, F.col("fetched_at"))).over(Window.partitionBy("user_key", "M"))
    steps = (
        per_run.withColumn("settled", settled)
        .where(F.col("settled").isNull() | (F.col("fetched_at") >= F.col("settled")))
        .groupBy("user_key", "M")
        .agg(F.sort_array(F.collect_list(F.struct("fetched_at", "options"))).alias("steps"))
    )

    def nearest(held: Column, step: Column) -> Column:
        def ranked(option: Column) -> Column:
            distance = F.abs(F.unix_micros(option["created_at"]) - F.unix_micros(held["created_at"]))
            return F.struct(distance.alias("distance"), *[option[c].alias(c) for c in SUB_VALUES])

        return F.array_min(F.transform(step["options"], ranked))

    held = F.struct(F.lit(0).cast("bigint").alias("distance"), *SUB_VALUES)
    later = F.filter("steps", lambda step: F.col("run").isNull() | (step["fetched_at"] > F.col("run")))
    last = F.coalesce(F.aggregate(later, held, nearest), held).alias("last")
    return rows.join(steps, ["user_key", "M"], "left").select("user_key", last).select(
        "user_key", *[F.col(f"last.{c}").alias(c) for c in SUB_VALUES]
    )


def _subscription_plan(snap: Snapshot, subs: DataFrame, rewrites: DataFrame):
    stored = snap.subscriptions()
    stored_minutes = (
        stored.where(F.col("user_key").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("user_key").alias("sk"), minute_of("created_at").alias("sM"))
        .agg(F.count(F.lit(1)).alias("prior_rows"))
    )
    arrivals = subs.where("arrives")
    inserted = arrivals.join(
        stored_minutes,
        (arrivals["user_key"] == stored_minutes["sk"]) & (arrivals["M"] == stored_minutes["sM"]),
        "left_anti",
    )
    inserted_per_minute = inserted.groupBy("user_key", "M").agg(
        F.count(F.lit(1)).alias("ins_rows"), F.first("fetched_at").alias("ins_run")
    )
    # Candidates: subscriptions of a run that rewrites their owner.
    cands = subs.join(rewrites, ["user_key", "fetched_at"], "left_semi")
    touched = cands.select("user_key", "M", "fetched_at").distinct()
    counted = (
        touched.join(
            stored_minutes,
            (touched["user_key"] == stored_minutes["sk"]) & (touched["M"] == stored_minutes["sM"]),
            "left",
        )
        .join(inserted_per_minute, ["user_key", "M"], "left")
        .select(
            F.coalesce(
                F.col("prior_rows"),
                F.when(F.col("ins_run") < F.col("fetched_at"), F.col("ins_rows")),
                F.lit(0),
            ).alias("rows_before")
        )
    )
    row_cols = ["user_key", *SUB_VALUES]
    stored_rows = stored.select(*row_cols, F.lit(None).cast("timestamp").alias("run"))
    new_rows = inserted.select(*row_cols, F.col("fetched_at").alias("run"))
    after = rewritten_rows(stored_rows.unionByName(new_rows).withColumn("M", minute_of("created_at")), cands)
    return inserted, counted, after


def _messages_plan(snap: Snapshot, message_feed: DataFrame) -> DataFrame:
    """Messages not stored in ``snap``, each from the earliest run that brings it, with that run."""
    typed = message_feed.select(*message_columns(), "fetched_at")
    ok = typed.where(F.col("message_id").isNotNull() & F.col("created_at").isNotNull()
                     & F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
    first = latest_per_key(ok, ["message_id"], ["fetched_at"], earliest=True)
    return changes.new_messages(first, snap.messages())


def apply_runs(
    store: Store,
    user_feed: DataFrame,
    message_feed: DataFrame,
    upto: int | None = None,
    progress: dict | None = None,
    resume: bool = True,
) -> dict[str, tuple[int, int, int]]:
    """Apply every fetch run after the recorded progress (and up to ``upto``) and publish.

    Progress and ``upto`` are fetch times in microseconds since 1970 UTC, the same on any
    machine. With ``resume=False`` all given rows are applied and the recorded fetch time
    stays as it is, for callers that keep track of their input themselves. ``progress`` adds entries to the published manifest's progress record.
    Returns {table: (inserted, updated, total)} for this chunk.
    """
    snap = store.snapshot()
    window = _pending(snap) if resume else F.lit(True)
    if upto is not None:
        window = window & (F.col("fetched_at") <= F.timestamp_micros(F.lit(upto)))
    uf = user_feed.where(window)
    mf = message_feed.where(window)
    last = uf.select("fetched_at").unionByName(mf.select("fetched_at")).agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    if last is None:
        return {t: (0, 0, int(snap.manifest.stats.get("rows", {}).get(t, 0))) for t in TABLE_NAMES}

    return _apply_laid_out(store, snap, lay_out_runs(snap, uf, mf), last, progress, resume)


def _pending(snap: Snapshot) -> Column:
    """True for rows fetched after the last run that ``snap`` records as applied."""
    done = snap.manifest.progress.get(PROGRESS_KEY)
    return F.col("fetched_at") > F.timestamp_micros(F.lit(int(done))) if done else F.lit(True)


def _apply_laid_out(
    store: Store, snap: Snapshot, runs: FetchRuns, last: int, progress: dict | None = None, resume: bool = True
) -> dict[str, tuple[int, int, int]]:
    """Apply ``runs``, of which ``last`` is the latest, to ``snap`` and publish; returns as :func:`apply_runs`."""
    stored_after, fresh_rows, rewrites = _user_plan(snap, runs.documents)
    inserted_subs, counted_subs, subs_after = _subscription_plan(snap, runs.subscriptions, rewrites)
    new_msgs = runs.messages
    numbers = (
        stored_after.agg(F.sum("_updates").alias("v")).select(F.lit("u_upd").alias("k"), "v")
        .unionByName(fresh_rows.agg(F.count(F.lit(1)).alias("v")).select(F.lit("u_ins").alias("k"), "v"))
        .unionByName(fresh_rows.agg(F.sum("_updates").alias("v")).select(F.lit("u_upd2").alias("k"), "v"))
        .unionByName(inserted_subs.agg(F.count(F.lit(1)).alias("v")).select(F.lit("s_ins").alias("k"), "v"))
        .unionByName(counted_subs.agg(F.sum("rows_before").alias("v")).select(F.lit("s_upd").alias("k"), "v"))
        .unionByName(new_msgs.agg(F.count(F.lit(1)).alias("v")).select(F.lit("m_ins").alias("k"), "v"))
    )
    n = {r["k"]: int(r["v"] or 0) for r in numbers.collect()}
    stats = dict(snap.manifest.stats)
    rows = dict(stats.get("rows") or {t: snap.table(t).count() for t in TABLE_NAMES})
    base = stats.get("max_user_id")
    if base is None:
        base = next_id_base(snap.users())
    tag = f"v{snap.version + 1}-replay"
    tables = {t: snap.segments(t) for t in snap.manifest.tables}
    users_cols = ["user_id", "user_key", *DOC_FIELDS]
    if n["u_upd"] or n["u_upd2"]:
        tables["users"] = [store.write_segment(stored_after.select(*users_cols), "users", tag)]
    if n["u_ins"]:
        numbered = assign_dense_ids(
            fresh_rows, ["_first_run", "_first_created", "user_key"], int(base)
        ).select(*users_cols)
        tables["users"] = tables["users"] + [store.write_segment(numbered, "users", f"{tag}-insert")]
    if n["s_upd"]:
        tables["subscriptions"] = [
            store.write_segment(subs_after.select(*SUBSCRIPTIONS.fieldNames()), "subscriptions", tag)
        ]
    elif n["s_ins"]:
        tables["subscriptions"] = tables["subscriptions"] + [
            store.write_segment(inserted_subs.select(*SUBSCRIPTIONS.fieldNames()), "subscriptions", f"{tag}-insert")
        ]
    if n["m_ins"]:
        tables["messages"] = tables["messages"] + [store.write_segment(new_msgs, "messages", tag)]
    inserted = {"users": n["u_ins"], "subscriptions": n["s_ins"], "messages": n["m_ins"]}
    updated = {"users": n["u_upd"] + n["u_upd2"], "subscriptions": n["s_upd"], "messages": 0}
    for t in TABLE_NAMES:
        rows[t] = int(rows.get(t, 0)) + inserted[t]
    stats["rows"] = rows
    stats["max_user_id"] = int(base) + inserted["users"]
    recorded = dict(snap.manifest.progress)
    recorded.update(progress or {})
    if resume:
        recorded[PROGRESS_KEY] = last
    progress = recorded
    store.publish(snap.version, tables, note=f"applied fetch runs up to {last}", progress=progress, stats=stats)
    return {t: (inserted[t], updated[t], rows[t]) for t in TABLE_NAMES}


def replay_fetch_batches(
    store: Store, user_feed: DataFrame, message_feed: DataFrame, chunk: str | None = "month"
) -> DataFrame:
    """Replay all fetch runs not yet applied, publishing once per ``chunk`` of runs.

    ``chunk`` is 'run' (a version after every fetch run), 'day', 'month' or None (all remaining
    runs in one version). The store ends the same; smaller chunks let readers see each step.
    Returns per table: inserted and updated summed over the runs, and the final total.
    """
    if chunk in ("day", "month"):
        period = F.date_trunc(chunk, "fetched_at")
    else:
        period = {"run": F.col("fetched_at"), None: F.lit("all")}[chunk]
    fetched = user_feed.select("fetched_at").unionByName(message_feed.select("fetched_at"))
    chunks = fetched.where(_pending(store.snapshot())).groupBy(period).agg(F.unix_micros(F.max("fetched_at")).alias("last"))
    totals = {t: [0, 0, n] for t, n in store.counts().items()}
    laid_out, expected = None, None
    for (last,) in chunks.where("last IS NOT NULL").select("last").orderBy("last").collect():
        snap = store.snapshot()
        if laid_out is None or snap.version != expected:  # at first, or after another writer's version
            pending = _pending(snap)
            laid_out = lay_out_runs(snap, user_feed.where(pending), message_feed.where(pending))
        # Rows without a fetch time go with the first chunk.
        upto = F.col("fetched_at").isNull() | (F.col("fetched_at") <= F.timestamp_micros(F.lit(last)))
        result = _apply_laid_out(store, snap, laid_out.where(_pending(snap) & upto), last)
        expected = snap.version + 1
        for t, (ins, upd, total) in result.items():
            totals[t][0] += ins
            totals[t][1] += upd
            totals[t][2] = total
    return store.spark.createDataFrame(
        [(t, *totals[t]) for t in TABLE_NAMES], SUMMARY_SCHEMA
    )


def replay_fetch_batches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay both feeds run by run over a store that starts as the folder's stored tables."""
    from feedsync.plans.loads import store_from_folder
    from feedsync.sources.tables import TableFolder

    t = TableFolder(spark, tables)
    store = store_from_folder(spark, tables, "replay")
    return replay_fetch_batches(store, t.user_feed(), t.message_feed())

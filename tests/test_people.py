"""Merging, erasing and rekeying stored users, and what may be shared of them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedsync import schemas
from feedsync.operators.medians import exact_medians
from feedsync.plans import lifecycle, loads, people, sharing
from feedsync.session import scratch_path
from feedsync.sources.tables import TableFolder
from tests.conftest import duck, rows_of_duck, rows_of_spark, table_dir

CASES = [
    (people.merge_repeated_users_job, people.MERGE_REPEATED_USERS_SQL),
    (people.erase_users_job, people.ERASE_USERS_SQL),
    (lifecycle.first_contact_replies_job, lifecycle.FIRST_CONTACT_REPLIES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    found = rows_of_spark(job(spark, table_dir(folder)))
    assert found and found == rows_of_duck(duck(table_dir(folder)), sql)


def test_merging_relinks_messages_and_leaves_nothing_to_merge(spark):
    store = loads.store_from_folder(spark, table_dir("odd"), "merge")
    before = store.snapshot()
    removed = {r.removed_id: r.kept_id for r in people.merge_repeated_users(store).collect()}
    after = store.snapshot()
    assert removed and after.version == before.version + 1
    ids = {r.user_id for r in before.users().collect()}
    assert {r.user_id for r in after.users().collect()} == ids - removed.keys()
    expected = [(r[0], r[1], removed.get(r[2], r[2]), removed.get(r[3], r[3])) for r in rows_of_spark(before.messages())]
    assert Counter(rows_of_spark(after.messages())) == Counter(expected)
    assert people.merge_repeated_users(store).collect() == []
    assert store.latest_version() == after.version


def test_the_kept_id_takes_the_latest_values(spark):
    rows = [(k, key, None, at, city, *[None] * 7) for k, key, at, city in [
        (5, "a", None, "Rome"), (3, "a", None, "Bern"), (9, "b", None, "Oslo"), (4, None, None, "x"), (6, None, None, "y"),
    ]]
    users = spark.createDataFrame(rows, schemas.USERS)
    dated = users.selectExpr(*[
        "IF(user_id = 9, timestamp'2024-01-01', updated_at) AS updated_at" if c == "updated_at" else c for c in users.columns
    ])
    more = dated.unionByName(spark.createDataFrame([(2, "b", None, None, "Lima", *[None] * 7)], schemas.USERS))
    found = people.merged_users(more).select("user_id", "city").collect()
    assert sorted(map(tuple, found)) == [(2, "Oslo"), (3, "Bern"), (4, "x"), (6, "y")]


def test_erasing_leaves_no_trace_and_no_reused_id(spark):
    store = loads.store_from_folder(spark, table_dir("odd"), "erase")
    snap = store.snapshot()
    last = snap.users().where("user_key IS NOT NULL").orderBy("user_id", ascending=False).first()
    keys = snap.users().where(f"user_id = {last.user_id}").select("user_key")
    target, counts = people.erase_users(store, scratch_path(spark, "erased"), keys)
    assert {r.table_name: r.deleted for r in counts.collect()}["users"] >= 1
    assert target.latest_version() == 0
    assert target.manifest().stats["max_user_id"] >= last.user_id
    for table in ("users", "subscriptions"):
        assert target.read(table).where(f"user_key = '{last.user_key}'").isEmpty()
    assert target.read("messages").where(f"{last.user_id} IN (sender_id, receiver_id)").isEmpty()
    again = people.erase_users(target, scratch_path(spark, "erased"), keys)[1].collect()
    assert all(r.deleted == r.blanked == 0 for r in again)


def test_rekeyed_stores_keep_links_and_load_with_the_secret(spark):
    folder = table_dir("sf0.001")
    feeds = TableFolder(spark, folder)
    plain = loads.store_from_folder(spark, folder, "plain")
    secret = "made up for this test"
    rekeyed = people.rekey_store(plain, scratch_path(spark, "rekeyed"), secret)
    old, new = rows_of_spark(people.subscriptions_per_key(plain)), rows_of_spark(people.subscriptions_per_key(rekeyed))
    assert [(r[0], r[2]) for r in old] == [(r[0], r[2]) for r in new]
    pairs = {(a[1], b[1]) for a, b in zip(old, new)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert not {a for a, _ in pairs} & {b for _, b in pairs} - {None}
    expected = rows_of_spark(loads.apply_load(plain, feeds.user_feed(), feeds.message_feed()))
    assert rows_of_spark(loads.apply_load(rekeyed, feeds.user_feed(), feeds.message_feed(), secret=secret)) == expected
    assert rows_of_spark(people.merge_repeated_users(rekeyed, secret).drop("user_key")) == rows_of_spark(
        people.merge_repeated_users(plain).drop("user_key")
    )


def plain_profiles(users: list[tuple], k: int) -> Counter:
    """The same division by a walk over lists of users."""
    groups = [((), users)]
    for place in range(len(sharing.ATTRIBUTES)):
        divided = []
        for shared, own in groups:
            counts = Counter(u[place] for u in own if u[place] is not None)
            rest = [u for u in own if counts[u[place]] < k]
            if 0 < len(rest) < k:
                divided.append(((*shared, None), own))
                continue
            divided += [((*shared, v), [u for u in own if u[place] == v]) for v, n in counts.items() if n >= k]
            divided += [((*shared, None), rest)] if rest else []
        groups = divided
    return Counter({shared: len(own) for shared, own in groups if len(own) >= k})


@pytest.mark.parametrize("folder, k", [("odd", 3), ("sf0.01", 10), ("sf0.001", 10**6)])
def test_profiles_equal_a_plain_division(spark, folder, k):
    users = TableFolder(spark, table_dir(folder)).stored_users().select(*sharing.ATTRIBUTES).collect()
    users = [tuple(None if v == "None" else v for v in u) for u in users]
    found = sharing.shareable_profiles_job(spark, table_dir(folder), k).collect()
    assert {tuple(r)[:-1]: r.users for r in found} == plain_profiles(users, k)
    assert sum(r.users for r in found) == (len(users) if len(users) >= k else 0)


def test_medians(spark):
    rng = random.Random(8)
    rows = [(g, rng.choice([0, 7, rng.randrange(10**11), None])) for g in "abbbcccc" * 40] + [("one", 5), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()
    expected = {}
    for group in {g for g, _ in rows} - {"none"}:
        own = sorted(v for g, v in rows if g == group and v is not None)
        expected[group] = (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2
    assert {r[0]: r[1] for r in found} == expected

"""Graph results against brute-force computations; sketches against exact answers."""

from __future__ import annotations

import numpy as np
import pytest

from feedsync.plans import graph, sketches
from feedsync.sources.tables import TableFolder
from tests.conftest import table_dir


def _message_pairs(spark, folder):
    rows = TableFolder(spark, table_dir(folder)).stored_messages().select("sender_id", "receiver_id").collect()
    return [(r[0], r[1]) for r in rows]


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, r in pairs:
        for v in (s, r):
            if v is not None:
                parent.setdefault(v, v)
    for s, r in pairs:
        if s is not None and r is not None:
            a, b = find(s), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_components_match_union_find(spark, folder):
    want = _components(_message_pairs(spark, folder))
    got = {r["user_id"]: r["component_id"] for r in graph.messaging_components_job(spark, table_dir(folder)).collect()}
    assert got == want


def test_components_of_made_up_chain(spark):
    rows = [(1, 10, 11, 12), (2, 10, 12, 13), (3, 10, 13, 14), (4, 10, 20, None), (5, 10, None, 30), (6, 10, 30, 30)]
    df = spark.createDataFrame(rows, "message_id long, created_at long, sender_id long, receiver_id long")
    got = {r["user_id"]: r["component_id"] for r in graph.messaging_components(df).collect()}
    assert got == {11: 11, 12: 11, 13: 11, 14: 11, 20: 20, 30: 30}


def _pagerank(pairs, d=0.85):
    nodes = sorted({v for p in pairs for v in p if v is not None})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, r in pairs:
        if s is not None and r is not None:
            w[idx[s], idx[r]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out > 0, rank / np.where(out > 0, out, 1), 0) @ w
        dangling = rank[out == 0].sum()
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.max(np.abs(new - rank)) < 1e-15:
            rank = new
            break
        rank = new
    return {v: rank[idx[v]] for v in nodes}


def test_sender_rank_matches_dense_solution(spark):
    want = _pagerank(_message_pairs(spark, "sf0.001"))
    got = {r["user_id"]: r["rank"] for r in graph.sender_rank_job(spark, table_dir("sf0.001")).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-4


def test_rank_goes_to_files_only_every_few_rounds(spark, monkeypatch):
    from feedsync.operators import graph as rounds

    written = []
    monkeypatch.setattr(rounds, "cut_lineage", lambda df, write=rounds.cut_lineage: written.append(1) or write(df))
    pairs = [(k, k + 1) for k in range(12)]  # a made-up chain, which takes some forty rounds
    df = spark.createDataFrame([(0, 0, *p) for p in pairs], "message_id long, created_at long, sender_id long, receiver_id long")
    got = {r["user_id"]: r["rank"] for r in graph.sender_rank(df).collect()}
    want = _pagerank(pairs)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-4
    assert len(written) < 20


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sketches_within_bounds(spark, folder):
    msgs = TableFolder(spark, table_dir(folder)).stored_messages()
    pairs = [(r[0], r[1]) for r in msgs.select("sender_id", "created_at").collect()]
    senders = [s for s, _ in pairs if s is not None]

    exact = {}
    for s, t in pairs:
        if s is not None and t is not None:
            exact.setdefault(t.date(), set()).add(s)
    approx = {r["message_date"]: r["approx_senders"] for r in sketches.approx_daily_distinct_senders(msgs).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - len(exact[d])) <= 0.05 * len(exact[d]) for d in exact)

    counts = {}
    for s in senders:
        counts[s] = counts.get(s, 0) + 1
    c = sorted(counts.values())
    q = sketches.approx_sender_volume_quantiles(msgs).first()
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = q[name]
        lo = sum(1 for x in c if x < v) + 1
        hi = sum(1 for x in c if x <= v)
        assert v in counts.values()
        assert lo <= (p + 0.01) * len(c) and hi >= (p - 0.01) * len(c)

    total = len(senders)
    heavy = {r["sender_id"]: r["est_messages"] for r in sketches.approx_heavy_senders(msgs).collect()}
    for s, n in counts.items():
        if n >= 0.01 * total:
            assert s in heavy
        if n < 0.009 * total:
            assert s not in heavy
    assert all(abs(heavy[s] - counts[s]) <= 0.001 * total for s in heavy)

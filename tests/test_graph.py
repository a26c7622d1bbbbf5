"""Graph jobs agree with brute-force union-find and dense power iteration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from playlytics.operators.curate import CURATED_EVENTS_CTE
from playlytics.plans import jobs
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_identity_clusters_match_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, rows = duckdb_rows(tables_dir, "WITH " + CURATED_EVENTS_CTE + """
        SELECT DISTINCT visitor_id, ip_address FROM events WHERE visitor_id IS NOT NULL""")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(set)
    for v, ip in rows:
        parent.setdefault(v, v)
        if ip is not None:
            by_ip[ip].add(v)
    for members in by_ip.values():
        if 2 <= len(members) <= 50:
            first, *rest = sorted(members)
            for m in rest:
                a, b = find(first), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.visitor_id: (r.cluster_id, r.cluster_size)
           for r in jobs.visitor_identity_clusters(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_coview_rank_matches_dense_pagerank(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, rows = duckdb_rows(tables_dir, "WITH " + CURATED_EVENTS_CTE + """
        SELECT DISTINCT visitor_id, media_id FROM events
        WHERE visitor_id IS NOT NULL AND watched_percent > 0.01""")
    media = sorted({m for _, m in rows})
    idx = {m: i for i, m in enumerate(media)}
    by_visitor = defaultdict(set)
    for v, m in rows:
        by_visitor[v].add(idx[m])
    n = len(media)
    w = np.zeros((n, n))
    for ms in by_visitor.values():
        for a in ms:
            for b in ms:
                if a != b:
                    w[a, b] += 1
    total = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(5000):
        flow = np.zeros(n)
        for a in range(n):
            if total[a] > 0:
                flow += score[a] * w[a] / total[a]
        dangling = score[total == 0].sum()
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - score).sum() < 1e-14:
            score = new
            break
        score = new
    got = {r.media_id: r.score for r in jobs.media_coview_rank(spark, tables_dir).collect()}
    assert set(got) == set(media)
    assert abs(sum(got.values()) - 1) < 1e-9
    for m, i in idx.items():
        assert abs(got[m] - score[i]) < 1e-8

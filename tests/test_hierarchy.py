"""Management depth and report counts against a brute-force walk, with cycles and self-management."""

from __future__ import annotations

import random

from loadsmith.operators import hierarchy


def _brute(links: dict[int, int | None]):
    parent = {e: (m if m in links else None) for e, m in links.items()}
    depth, top = {}, {}
    for e in links:
        seen, cur, d = set(), e, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            d += 1
        if parent[cur] is None and cur not in seen:
            depth[e], top[e] = d, cur
        else:
            depth[e], top[e] = None, None
    direct, total = {}, {}
    for e in links:
        if parent[e] not in (None, e):
            direct[parent[e]] = direct.get(parent[e], 0) + 1
        seen, cur = set(), parent[e]
        while cur is not None and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
        for a in seen - {e}:
            total.setdefault(a, set()).add(e)
    reports = {m: (direct[m], len(total.get(m, ()))) for m in direct}
    return depth, top, reports


def _check(spark, links):
    df = spark.createDataFrame(list(links.items()), "empno int, mgr int")
    depth, top, reports = _brute(links)
    got = {r.empno: (r.depth, r.top_empno) for r in hierarchy.depth_and_top(df).collect()}
    assert got == {e: (depth[e], top[e]) for e in links}
    got_r = {r.empno: (r.n_direct, r.n_total) for r in hierarchy.reports(df).collect()}
    assert got_r == reports


def test_chain_tree_cycle_and_self_loop(spark):
    links = {
        1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9, 11: 1, 12: 11,
        20: 21, 21: 22, 22: 20, 23: 20, 24: 23, 25: 22,
        30: 30, 31: 30,
        40: 999, 41: 40,
    }
    _check(spark, links)


def test_random_forests_with_cycles(spark):
    rng = random.Random(7)
    for _ in range(2):
        n = 120
        links = {}
        for e in range(1, n + 1):
            roll = rng.random()
            links[e] = None if roll < 0.08 else (rng.randint(1, n + 5) if roll < 0.2 else rng.randint(1, max(1, e - 1)))
        _check(spark, links)


def test_nobody_is_their_own_report(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "empno int, mgr int")
    assert [tuple(r) for r in hierarchy.reports(df).collect()] == [(1, 1, 1)]

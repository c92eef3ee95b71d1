"""Near duplicates, components and nearest neighbours against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loadsmith.llm.components import connected_components
from loadsmith.llm.jaccard import jaccard_groups
from loadsmith.llm.neighbours import nearest

DOCS = "doc_id long, text string, node string"


def _sets(texts, size=5):
    for text in texts:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        yield {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def _brute_groups(rows):
    sets, group = list(_sets(t for _, t, _ in rows)), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), first[group[i]]) for i in range(len(rows)))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(3, 80))]
        for _ in range(rng.randint(1, 12)):
            copy = [w if rng.random() > 0.02 else rng.choice(words) for w in base]
            rows.append((len(rows), " ".join(copy), "x"))
    # Odd rows: null, empty, blank, one word, other case and spaces, a repeated word, a repeated id.
    rows += [(900, None, None), (901, "", "x"), (902, " \t\n", "x"), (903, "One", "x"), (904, " one\n", "x"), (905, "la " * 5000, "x"), (905, "la " * 4000, "x")]
    got = jaccard_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_groups(rows)


def test_large_blocks_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("loadsmith.llm.jaccard.CHUNK_DOCS", 4)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :]), "x") for i in range(25)]
    got = jaccard_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_groups(rows)


def test_empty_table_has_no_groups(spark):
    assert jaccard_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)} | {300: 200}


def test_neighbours_of_small_tables_are_exact(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], "x") for i in range(200)]
    rows += [(200, rows[0][1], "copy"), (201, None, "x"), (202, [0.0] * 8, "x"), (203, [float("nan")] * 8, "x"), (204, [None] * 8, "x"), (205, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest(table, F.col("vec_id") % 50 == 0, k=3).orderBy("query_id", "rank").collect()
    want = []
    for q in (0, 50, 100, 150, 200):
        ranked = sorted((sum((a - b) ** 2 for a, b in zip(rows[q][1], v, strict=True)) ** 0.5, i) for i, v, _ in rows[:201] if i != q)
        want += [(q, k + 1, i) for k, (_, i) in enumerate(ranked[:3])]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want
    assert nearest(table.limit(0), F.lit(True)).collect() == []

"""Line splitting, empty-field counting, typed parsing and rejection reasons on hand-made lines.

The employee lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadsmith.functions import feed
from loadsmith.functions.parse import reject_reason, typed_columns
from loadsmith.operators import employees, quality

SPLIT_CASES = [
    # (stored value, fields, empty fields, complete)
    ("a\t\t\tb", ["a", "", "", "b"], 2, False),
    ("a\tb\t\t", ["a", "b"], 0, True),
    ("", [""], 1, False),
    ("\t\t\t", [], 0, True),
    ("a\tb\r", ["a", "b"], 0, True),
    ("a\t\r", ["a"], 0, True),
    ("a\tb\r\r", ["a", "b\r"], 0, True),
    (" \tNULL", [" ", "NULL"], 0, True),
]


@pytest.mark.parametrize("value,fields,n_empty,complete", SPLIT_CASES)
def test_split_follows_java_rules(spark, value, fields, n_empty, complete):
    df = spark.createDataFrame([(value,)], "value string")
    row = quality.with_feed_columns(df).select("fields", "n_empty", "complete").first()
    assert row.fields == fields
    assert row.n_empty == n_empty
    assert row.complete is complete


def test_keep_trailing_counts_trailing_empties(spark):
    df = spark.createDataFrame([("a\tb\t\t",)], "value string")
    row = df.select(feed.split_fields(F.col("value"), keep_trailing=True).alias("f")).first()
    assert row.f == ["a", "b", "", ""]


def _typed(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    split = df.select(feed.feed_fields("value").alias("fields"), feed.line_text("value").alias("line"))
    return split.select(*typed_columns("fields"), reject_reason("line", "fields").alias("reason")).first()


def test_parse_plain_line(spark):
    r = _typed(spark, "7369\tSMITH\tCLERK\t7902\t1980-12-17\t800.00\t\t20")
    assert (r.empno, r.ename, r.job, r.mgr) == (7369, "SMITH", "CLERK", 7902)
    assert r.hiredate == dt.date(1980, 12, 17)
    assert r.sal == Decimal("800.00") and r.comm is None and r.deptno == 20
    assert r.reason is None


@pytest.mark.parametrize(
    "value,reason",
    [
        ("", "blank"),
        ("\t \t", "blank"),
        ("EMPNO\tename\tjob\tmgr\thiredate\tsal\tcomm\tdeptno", "header"),
        ("1\ta\tb\t2\t1981-2-20\t10\t\t30\textra", "too_many_fields"),
        ("1\ta\tb\t2\t1981-2-20\t10", "missing_field"),
        ("1\ta\t\t2\t1981-2-20\t10\t\t30", "missing_field"),
        ("1\ta\tb\tNULL\t1981-2-20\t10\t\t30", "bad_value"),
        ("1\ta\tb\t2\t2023-2-30\t10\t\t30", "bad_value"),
        ("1\ta\tb\t2\t20/02/1981\t10\t\t30", "bad_value"),
        ("1\ta\tb\t2\t1981-2-20\t1,250.00\t\t30", "bad_value"),
        ("1\ta\tb\t2\t1981-2-20\tn/a\t\t30", "bad_value"),
        ("99999999999\ta\tb\t2\t1981-2-20\t10\t\t30", "bad_value"),
        ("1\ta\tb\t\t1981-2-20\t 950 \t\t030", None),
        ("1\ta\tb\t2\t1981-02-20\t10\t0.00\t30\t\t", None),
    ],
)
def test_reject_reasons(spark, value, reason):
    assert _typed(spark, value).reason == reason


def test_parse_never_fails_and_nulls_bad_fields(spark):
    r = _typed(spark, "x\t\tjob\tNULL\t2023-2-30\tn/a\t1,0\t030")
    assert r.empno is None and r.ename is None and r.mgr is None and r.hiredate is None
    assert r.sal is None and r.comm is None and r.deptno == 30


def test_short_line_gives_null_columns(spark):
    r = _typed(spark, "12\tWARD")
    assert r.empno == 12 and r.ename == "WARD" and r.deptno is None and r.reason == "missing_field"


def test_current_employee_latest_stamp_then_line_id(spark):
    lines = [
        (1, "temp/202401010000/d=20240101/h=00/part-1.txt", 1, "5\tA\tCLERK\t\t1990-1-1\t10\t\t10"),
        (2, "temp/202401020000/d=20240102/h=00/part-1.txt", 1, "5\tB\tCLERK\t\t1990-1-1\t20\t\t20"),
        (3, "temp/202401010000/d=20240101/h=00/part-1.txt", 2, "5\tC\tCLERK\t\t1990-1-1\t30\t\t30"),
        (4, "temp/202401020000/d=20240102/h=00/part-1.txt", 2, "5\tD\tCLERK\t\t1990-1-1\t40\t\t40"),
        (5, "temp/202401030000/d=20240103/h=00/part-1.txt", 1, "empno\tename"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_path string, line_no int, value string")
    cur = employees.current_employees(employees.valid_lines(df)).collect()
    assert len(cur) == 1 and cur[0].ename == "D" and cur[0].load_stamp == "202401020000"


def test_parse_delimited_and_format(spark):
    df = spark.createDataFrame([("1,x,,2.5",), ("2,y",)], "value string")
    out = feed.parse_delimited(df, [("id", "int"), ("name", "string"), ("gap", "string"), ("amount", "double")], sep=",")
    rows = sorted((r.id, r.name, r.gap, r.amount) for r in out.collect())
    assert rows == [(1, "x", None, 2.5), (2, "y", None, None)]
    line = out.select(feed.format_delimited(["id", "gap", "name"], ",").alias("l")).collect()
    assert sorted(r.l for r in line) == ["1,,x", "2,,y"]


def test_routing_labels(spark):
    df = spark.createDataFrame([("20", "1980-12-17"), (None, "1981-2-20")], "deptno string, hiredate string")
    rows = df.select(feed.routing_label(["deptno"], "dash").alias("a"),
                     feed.routing_label(["deptno", "hiredate"]).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("deptno-20", "deptno=20/hiredate=1980-12-17"), (None, None)]


def test_merging_stamps_one_by_one_equals_one_load(spark):
    # Made-up feed lines of two employees over three loads, with a repeated load.
    rows = []
    for n, stamp in enumerate(["202401010000", "202401020000", "202401030000"]):
        for e in (5, 6):
            rows.append((100 * n + e, f"temp/{stamp}/d={stamp[:8]}/h=00/part-1.txt", e,
                         f"{e}\tN{n}\tCLERK\t\t1990-1-1\t{10 + n}\t\t{10 * (n + 1)}"))
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, value string")
    valid = employees.valid_lines(df)
    at_once = sorted(tuple(r) for r in employees.current_employees(valid).collect())
    current = None
    for stamp in ["202401020000", "202401010000", "202401030000", "202401020000"]:
        current = employees.merge_current(current, valid.where(F.col("load_stamp") == stamp))
    merged = sorted(tuple(r) for r in current.drop("line_id").collect())
    assert merged == at_once


def test_neighbours_across_many_chunks_match_an_ordered_walk(spark):
    import random

    rng = random.Random(3)
    rows = []
    for line_id in range(1, 400):
        empno = 7 if line_id % 3 else rng.choice([8, 9])  # employee 7 holds two thirds of the lines
        stamp = f"2024010{rng.randint(1, 4)}0000"
        rows.append((empno, stamp, line_id, rng.choice([None, 10, 20, 30])))
    df = spark.createDataFrame(rows, "empno int, load_stamp string, line_id long, deptno int")
    prev = employees.with_neighbour(df, "empno", "load_stamp", "line_id", ["deptno"], "_p_", chunk_ids=4)
    nxt = employees.with_neighbour(df, "empno", "load_stamp", "line_id", ["deptno"], "_n_", following=True, chunk_ids=4)
    got_prev = {r.line_id: (r._p_exists, r._p_deptno) for r in prev.collect()}
    got_next = {r.line_id: (r._n_exists, r._n_deptno) for r in nxt.collect()}
    want_prev, want_next = {}, {}
    for e in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            want_prev[r[2]] = (i > 0, seq[i - 1][3] if i > 0 else None)
            want_next[r[2]] = (i < len(seq) - 1, seq[i + 1][3] if i < len(seq) - 1 else None)
    assert got_prev == want_prev
    assert got_next == want_next


def test_history_shuffles_lines_once_and_splits_only_busy_employees(spark, monkeypatch):
    import random

    rng, rows = random.Random(5), []
    for line_id in range(1, 400):  # made-up lines; employee 7 has two thirds of them
        empno = 7 if line_id % 3 else rng.choice([8, 9, 10])
        rows.append((empno, f"2024010{rng.randint(1, 4)}0000", line_id, "A", "CLERK", None, None, None, None, rng.choice([None, 10, 20])))
    schema = "empno int, load_stamp string, line_id long, ename string, job string, mgr int, hiredate date, sal decimal(7,2), comm decimal(7,2), deptno int"
    odd = [(11, None, 900, *rows[0][3:]), (None, "202401010000", 901, *rows[0][3:])]  # left out
    valid = spark.createDataFrame(rows + rows[:50] + odd, schema)  # some lines come twice
    want = []
    for empno in {r[0] for r in rows}:
        starts = []
        for r in sorted((r for r in rows if r[0] == empno), key=lambda r: r[1:3]):
            if not starts or starts[-1][1] != r[9]:
                starts.append((r[1], r[9]))
        want += [(empno, start, end, deptno) for (start, deptno), end in zip(starts, [s[0] for s in starts[1:]] + [None], strict=True)]

    def plan_of_right_history():
        found = employees.history_versions(valid)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(((r.empno, r.valid_from, r.valid_to, r.deptno) for r in found.collect()), key=str) == sorted(want, key=str)
        return plan

    plan = plan_of_right_history()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Join" not in plan
    monkeypatch.setattr(employees, "CHUNK_IDS", 150)
    assert "Join" in plan_of_right_history()
    assert employees.history_versions(valid.limit(0)).isEmpty()


def test_sorted_lines_go_to_clean_or_quarantine_in_one_write(spark, scratch):
    # Made-up feed lines: one valid, one header, one with a bad date.
    rows = [
        (1, "temp/202401010000/d=20240101/h=00/part-1.txt", 1, "5\tA\tCLERK\t\t1990-1-1\t10\t\t10"),
        (2, "temp/202401010000/d=20240101/h=00/part-1.txt", 2, "empno\tename\tjob"),
        (3, "temp/202401010000/d=20240101/h=00/part-1.txt", 3, "6\tB\tCLERK\t\t1990-2-30\t10\t\t10"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, value string")
    employees.write_sorted_lines(df, f"{scratch}/sorted")
    back = spark.read.parquet(f"{scratch}/sorted")
    got = sorted((r.line_id, r.outcome, r.reason) for r in back.collect())
    assert got == [(1, "clean", None), (2, "quarantine", "header"), (3, "quarantine", "bad_value")]

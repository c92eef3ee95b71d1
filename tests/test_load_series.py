"""Loads run in turn: the ledger, appended files, cleanup, short names, names and headcount by time.

All feed lines, department versions and log rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from loadsmith.jobs.feed_profile import validate_staged_loads
from loadsmith.operators import employees
from loadsmith.operators.joins import join_as_of
from loadsmith.plans import cleanup, ledger

DAY = dt.datetime(2024, 1, 5)
A, B, C = "202401050110", "202401050210", "202401070110"


def _emp(empno, sal=100, deptno=10, job="CLERK"):
    return f"{empno}\tann\t{job}\t\t2020-1-2\t{sal}\t\t{deptno}"


def _feed(spark, rows):
    """Feed lines of (path, line_no, value)."""
    data = [(i, path, no, value, DAY) for i, (path, no, value) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_path string, line_no int, value string, received_at timestamp")


def _path(stamp, name="part-0.txt", hour=None):
    return f"temp/{stamp}/d={stamp[:8]}/h={hour or stamp[8:10]}/{name}"


def _files(root):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs if not f.startswith(".")}


def test_ledger_rejects_broken_loads_and_is_the_same_after_a_rerun(spark, scratch):
    lines = _feed(spark, [
        (_path(A), 1, _emp(1)), (_path(A), 2, _emp(1, 200)), (_path(A), 3, _emp(2)), (_path(A), 4, "no employee"),
        (_path(B), 1, _emp(1, 999)), (_path(B), 3, _emp(9)),  # line 2 is missing
        (_path(C), 1, _emp(1, 200)), (_path(C), 2, _emp(2, 101)), (_path(C), 3, _emp(3)),
    ])
    loads = validate_staged_loads(lines).select("load_stamp", "n_lines", (F.col("paths_ok") & F.col("numbering_ok")).alias("accepted"))
    for _ in range(2):
        got = ledger.run_loads(lines, loads, scratch).orderBy("load_stamp").collect()
        assert [tuple(r) for r in got] == [(A, True, 4, 1, 2, 0, 0, 2), (B, False, 2, 0, 0, 0, 0, 2), (C, True, 3, 0, 1, 1, 1, 3)]
        current = spark.read.parquet(f"{scratch}/current").orderBy("empno").select("empno", "sal").collect()
        assert [tuple(r) for r in current] == [(1, Decimal(200)), (2, Decimal(101)), (3, Decimal(100))]


def test_cleanup_deletes_only_loads_published_whole(spark, scratch):
    lines = _feed(spark, [(_path(s), 1, f"{s}\r") for s in (A, B, C)])
    hours = [(A, "publish", 1, "succeeded"), (B, "publish", -1, "succeeded"), (C, "publish", 1, "failed"), (C, "load", 1, "succeeded")]
    log = spark.createDataFrame(
        [(s, j, DAY + dt.timedelta(hours=h), st) for s, j, h, st in hours] * 2, "load_stamp string, job string, started_at timestamp, status string"
    )
    staged = cleanup.stage_loads(lines, log, scratch)
    for deleted in (1, 0):  # a second run deletes nothing more
        assert cleanup.remove_published(staged) == deleted
        got = cleanup.files_left(staged).orderBy("load_stamp").select("state", "n_files", "files_left").collect()
        assert [tuple(r) for r in got] == [("published", 1, 0), ("late_lines", 1, 1), ("unpublished", 1, 1)]
        assert _files(scratch) == {_path(B), _path(C)}
        with open(f"{scratch}/{_path(B)}", newline="") as fh:
            assert fh.read() == f"{B}\r\n"


def test_version_in_force_at_a_time(spark):
    versions = spark.createDataFrame(
        [("10", 5, 1, "old"), ("10", 9, 2, "tied"), ("10", 9, 3, None), ("20", 1, 4, "other")], "k string, since int, id int, name string"
    )
    facts = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate([("10", 4), ("10", 5), ("10", 8), ("10", 9), ("30", 9), (None, 9)])], "i int, k string, t int")
    for max_bytes in (1 << 20, 0):
        got = join_as_of(facts, versions, ["k"], "t", "since", ["id"], max_bytes=max_bytes).orderBy("i")
        assert [(r.id, r.name) for r in got.collect()] == [(None, None), (1, "old"), (1, "old"), (3, None), (None, None), (None, None)]


def test_headcount_follows_moves_and_days_without_loads(spark):
    lines = _feed(spark, [
        (_path(A), 1, _emp(1, 100, 10)), (_path(A), 2, _emp(2, 50, 10)),
        (_path(B), 1, _emp(1, 100, 20)), (_path(B), 2, _emp(1, 110, 10)),  # away and back within the day
        (_path(C), 1, _emp(1, 120, 20)), (_path(C), 2, _emp(2, 50, 20)),
    ])
    states = employees.daily_states(employees.valid_lines(lines))
    got = employees.daily_headcount(states, dt.date(2024, 1, 8)).orderBy("day", "deptno").collect()
    assert [(r.day.day, r.deptno, r.headcount, int(r.total_sal), r.n_joined, r.n_left) for r in got] == [
        (5, 10, 2, 160, 2, 0), (6, 10, 2, 160, 0, 0), (7, 10, 0, 0, 0, 2), (7, 20, 2, 170, 2, 0), (8, 20, 2, 170, 0, 0),
    ]

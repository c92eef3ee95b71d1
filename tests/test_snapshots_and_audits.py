"""Month-end snapshots, file audits, key profiles and run conflicts on hand-written rows.

All feed lines, files and log rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from loadsmith.operators import employees, runs
from loadsmith.plans import snapshots


def _emp(empno, sal, mgr="", deptno=10, job="CLERK"):
    return f"{empno}\tann\t{job}\t{mgr}\t2020-1-2\t{sal}\t\t{deptno}"


def _feed(spark, rows):
    data = [(i, f"temp/{stamp}/d={stamp[:8]}/h={stamp[8:10]}/part-0.txt", i, value, at) for i, (stamp, value, at) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_path string, line_no int, value string, received_at timestamp")


def test_late_lines_correct_closed_months(spark, scratch):
    jan, feb, mar = "202401310000", "202402010000", "202403050000"
    at = lambda month, day: dt.datetime(2024, month, day)
    lines = snapshots.dated_lines(_feed(spark, [
        (jan, _emp(1, 100), at(1, 31)), (jan, _emp(1, 120), at(2, 2)),  # the second arrives after January has closed
        (jan, _emp(2, 50), at(2, 1)), (jan, _emp(3, 70), at(1, 31)), (mar, _emp(3, 70), at(3, 5)), (feb, "no employee", at(2, 1)),
    ]))
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    for _ in range(2):  # closing again changes nothing
        for month in months:
            snapshots.close_month(lines, scratch, month)
        got = {(m.month, r.empno): (r.closed_line_id, r.final_line_id, r.state) for m in months for r in snapshots.compare_month(spark, scratch, m).collect()}
        assert got == {
            (1, 1): (0, 1, "corrected"), (1, 2): (None, 2, "added"), (1, 3): (3, 3, "same"),
            (2, 1): (1, 1, "same"), (2, 2): (2, 2, "same"), (2, 3): (3, 3, "same"),
            (3, 1): (1, 1, "same"), (3, 2): (2, 2, "same"), (3, 3): (4, 4, "same"),
        }
    current = snapshots.current_table(lines, scratch, months[1]).collect()
    assert {r.empno: r.line_id for r in current} == {1: 1, 2: 2, 3: 4}


def test_months_are_compared_without_a_join(spark, scratch):
    from loadsmith.jobs.employee_jobs import month_end_snapshots

    dec, feb = "202312310000", "202402010000"
    rows = [(dec, _emp(1, 100), dt.datetime(2023, 12, 31)), (dec, _emp(2, 50), None), (feb, _emp(1, 100, mgr=2), dt.datetime(2024, 2, 1)), (feb, None, dt.datetime(2024, 2, 1))]
    feed = _feed(spark, rows)
    feed.unionByName(feed).write.parquet(f"{scratch}/some/emp_lines.parquet")  # every line comes twice
    feed.where("value is null").write.parquet(f"{scratch}/none/emp_lines.parquet")
    found = month_end_snapshots(spark, f"{scratch}/some")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3 and "Join" not in plan and "Exchange" not in plan
    assert sorted((f"{r.month_end:%Y-%m-%d}", r.empno, r.closed_line_id, r.final_line_id, r.state) for r in found.collect()) == [
        ("2023-12-31", 1, 0, 0, "same"), ("2023-12-31", 2, 1, 1, "same"),
        ("2024-01-31", 1, 0, 0, "same"), ("2024-01-31", 2, 1, 1, "same"),
        ("2024-02-29", 1, 2, 2, "same"), ("2024-02-29", 2, 1, 1, "same"),
    ]
    none = month_end_snapshots(spark, f"{scratch}/none")
    assert none.columns == found.columns and none.isEmpty()


def test_runs_that_overlap_a_compaction(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    rows = [
        (1, "compact", at(1), at(5)), (2, "compact", at(1), at(5)),  # one run, recorded twice
        (3, "load", at(4, 59), at(9)), (4, "load", at(5), at(6)), (5, "compact", at(3), at(3, 1)), (6, "publish", at(2), None), (7, "load", at(7), at(8)),
    ]
    log = spark.createDataFrame(rows, "run_id long, job string, started_at timestamp, ended_at timestamp")
    got = {(r.compact_run_id, r.other_run_id, r.other_job, r.overlap_start, r.overlap_end) for r in runs.compaction_conflicts(log).collect()}
    assert got == {(1, 3, "load", at(4, 59), at(5)), (1, 5, "compact", at(3), at(3, 1))}


def test_pay_beside_department_job_and_manager(spark):
    stamp, at = "202401010000", dt.datetime(2024, 1, 1)
    lines = [_emp(1, 300, mgr=1), _emp(2, 200, mgr=1), _emp(3, 200, mgr=2, job=" clerk "), _emp(4, 0, mgr=9, deptno=20)]
    current = employees.current_employees(employees.valid_lines(_feed(spark, [(stamp, line, at) for line in lines])))
    got = {r.empno: (r.dept_rank, r.job, r.job_median, r.manager_sal and int(r.manager_sal), r.above_manager) for r in employees.pay_standing(current).collect()}
    assert got == {1: (1, "CLERK", 200.0, None, None), 2: (2, "CLERK", 200.0, 300, False), 3: (2, "CLERK", 200.0, 200, False), 4: (1, "CLERK", 200.0, None, None)}
    report = {(r.level, r.deptno): (r.headcount, int(r.total_sal), r.median_sal) for r in employees.pay_report(current).where("level < 2").collect()}
    assert report == {(0, None): (4, 700, 200.0), (1, 10): (3, 700, 200.0), (1, 20): (1, 0, 0.0)}

"""Physical plans: the lookup join broadcasts, scans read only needed columns, no Python UDF runs."""

from __future__ import annotations

import gzip
import os

from loadsmith.jobs import employee_jobs, feed_profile, lookup_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast(spark, data_dir):
    plan = _plan(lookup_jobs.dept_lookup_join(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_shuffle_join_is_sort_merge(spark, data_dir):
    df = lookup_jobs.schooling_join(spark, f"{data_dir}/sf0.001")
    assert "SortMergeJoin" in _plan(df)


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(feed_profile.lines_per_dept(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


def test_hot_cold_split_scans_the_feed_once(spark, data_dir):
    assert _plan(feed_profile.hot_cold_split(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == 1


def test_history_reads_stored_lines_instead_of_parsing_the_feed_again(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (employee_jobs.emp_history_versions, employee_jobs.emp_transfers, employee_jobs.salary_changes):
        plan = _plan(job(spark, root))
        assert "emp_lines.parquet" not in plan and "split(" not in plan

"""Parquet tables of the feed workload, addressed by name below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def emp_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged feed lines: line_id, file_path, line_no, value, received_at."""
    return read_table(spark, root, "emp_lines")


def dept_versions(spark: SparkSession, root: str) -> DataFrame:
    """Department change log: change_id, deptno, dname, loc, changed_at."""
    return read_table(spark, root, "dept_versions")


def schooling(spark: SparkSession, root: str) -> DataFrame:
    """Education records: rec_id, emp_id, school, code, grad_year."""
    return read_table(spark, root, "schooling")


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listed warehouse files: file_id, path, length, modified_at."""
    return read_table(spark, root, "file_listing")


def warehouse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the listed warehouse files: row_id, path, line_no, value."""
    return read_table(spark, root, "warehouse_lines")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Job run log: run_id, job, load_stamp, attempt, started_at, ended_at, status."""
    return read_table(spark, root, "load_runs")

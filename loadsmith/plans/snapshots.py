"""Month-end snapshots of the employee table.

A month's snapshot holds for each employee the last valid line of that month or
earlier.  It is the snapshot of the month before with the month's own lines
merged in, so closing a month reads one snapshot and one month of lines, however
long the history is.  Every snapshot is kept twice: as it was when the month was
first closed, and as late lines have left it.  Both stand side by side in one table
per month, so comparing them takes no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.operators import employees
from loadsmith.sinks.versions import read_version, write_version

CLOSED, FINAL = "closed", "final"


def _month(time: Column) -> Column:
    """The first day of a time's month in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def dated_lines(emp_lines: DataFrame) -> DataFrame:
    """Valid lines with ``month``, that of their load, and ``known_in``, the first month whose close could take them in."""
    valid = employees.valid_lines(emp_lines, "received_at")
    month = _month(paths.stamp_time("load_stamp"))
    return valid.select("*", month.alias("month")).where("month is not null").withColumn("known_in", F.greatest("month", _month(F.col("received_at"))))


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months from that of ``first`` to that of ``last``."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def _path(out: str, month: dt.date) -> str:
    return f"{out}/snapshots/{month:%Y-%m}"


def _side(snapshot: DataFrame | None, kind: str) -> DataFrame | None:
    """One of a month's two snapshots as an employee table."""
    return None if snapshot is None else snapshot.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def _before(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)


def close_month(lines: DataFrame, out: str, month: dt.date) -> None:
    """Write both snapshots of a month from those of the month before and lines of :func:`dated_lines`.

    Run again, it replaces the snapshots by equal ones.
    """
    before = read_version(lines.sparkSession, _path(out, _before(month)))
    closed, final = (
        employees.merge_current(_side(before, kind), lines.where(F.col(column) == F.lit(month))).select("empno", F.struct("*").alias(kind))
        for kind, column in ((CLOSED, "known_in"), (FINAL, "month"))
    )
    write_version(final.join(closed, "empno", "full"), _path(out, month))


def compare_month(spark: SparkSession, out: str, month: dt.date) -> DataFrame:
    """What late lines have changed in a month: month_end, empno, closed_line_id, final_line_id and state."""
    closed, final = (F.struct(*[F.col(f"{kind}.{c}") for c in employees.TYPED_COLUMNS]) for kind in (CLOSED, FINAL))
    state = F.when(F.col("closed.line_id").isNull(), "added").when(closed != final, "corrected").otherwise("same")
    return read_version(spark, _path(out, month)).where(F.col(FINAL).isNotNull()).select(
        F.last_day(F.lit(month)).alias("month_end"),
        "empno",
        F.col("closed.line_id").alias("closed_line_id"),
        F.col("final.line_id").alias("final_line_id"),
        state.alias("state"),
    )


def current_table(lines: DataFrame, out: str, last_closed: dt.date) -> DataFrame:
    """The current employee table from the last closed month's snapshot and the lines of later months."""
    snapshot = _side(read_version(lines.sparkSession, _path(out, last_closed)), FINAL)
    return employees.merge_current(snapshot, lines.where(F.col("month") > F.lit(last_closed)))

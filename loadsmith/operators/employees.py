"""The employee table built from the feed: validation, typed rows, current state and history.

A line is valid when it is not blank or a header, has at most eight fields,
carries empno, ename, job, hiredate, sal and deptno, and every number and
date in it parses (see :mod:`loadsmith.functions.parse`).  Per employee the
current line is the one with the greatest load stamp, then greatest line id,
so replaying loads in any order, or one load twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.functions import feed
from loadsmith.functions.parse import reject_reason, typed_columns
from loadsmith.functions.paths import load_stamp
from loadsmith.operators.joins import last_per_key
from loadsmith.operators.skew import frequent_keys, split_by_keys, union_all

TYPED_COLUMNS = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")
# Attributes whose change starts a new version of an employee.
VERSION_COLUMNS = ("ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")


def _split(emp_lines: DataFrame, *keep: str) -> DataFrame:
    """Lines split once into ``fields``; later projections read the column, not the expression."""
    with_line = emp_lines.select(*keep, feed.line_text("value").alias("line"))
    return with_line.select("*", feed.split_fields(F.col("line")).alias("fields"))


def classify_lines(emp_lines: DataFrame, *keep: str) -> DataFrame:
    """Every line with its ``reason`` (null when valid) and its typed columns, and the columns to ``keep``."""
    split = _split(emp_lines, "line_id", "file_path", "value", *keep)
    return split.select(
        *keep,
        "line_id",
        "file_path",
        "value",
        load_stamp("file_path").alias("load_stamp"),
        reject_reason("line", "fields").alias("reason"),
        *typed_columns("fields"),
    )


def parse_lines(emp_lines: DataFrame) -> DataFrame:
    """line_id and the eight typed columns of every line; unusable fields are null."""
    return _split(emp_lines, "line_id").select("line_id", *typed_columns("fields"))


def rows_where(df: DataFrame, cond: Column, cols) -> DataFrame:
    """Rows of ``df`` satisfying ``cond``, projected to ``cols``.

    Expressed as a generator (zero or one output row per input row) rather
    than a filter: a filter on a derived column is pushed below the
    projection that derives it, which would re-expand the line split into
    every field reference of the condition.  Here the condition and the
    columns come out of one projection, computed once per row.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def valid_lines(emp_lines: DataFrame, *keep: str) -> DataFrame:
    """Valid lines with line_id, load_stamp and the typed columns, and the columns to ``keep``."""
    c = classify_lines(emp_lines, *keep)
    return rows_where(c, F.col("reason").isNull(), ["line_id", "load_stamp", *TYPED_COLUMNS, *keep])


def rejected_lines(emp_lines: DataFrame) -> DataFrame:
    """Unusable lines: line_id, reason, value as stored."""
    c = classify_lines(emp_lines)
    return rows_where(c, F.col("reason").isNotNull(), ["line_id", "reason", "value"])


def write_sorted_lines(emp_lines: DataFrame, path: str) -> None:
    """Write every line once into ``path/outcome=clean`` (typed) or ``path/outcome=quarantine``.

    One scan and one write produce both tables: the outcome is a partition
    column, so valid and failing lines land in their own folders.
    """
    c = classify_lines(emp_lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    c.write.mode("overwrite").partitionBy("outcome").parquet(path)


def current_employees(valid: DataFrame) -> DataFrame:
    """One row per empno from valid lines: the latest load wins, then the greatest line_id."""
    latest = last_per_key(
        valid.select("empno", "load_stamp", "line_id", *TYPED_COLUMNS[1:]),
        ["empno"],
        ["load_stamp", "line_id"],
    )
    return latest.select(*TYPED_COLUMNS, "load_stamp")


def merge_current(current: DataFrame | None, batch_valid: DataFrame) -> DataFrame:
    """Merge a batch of valid lines into a current table (same rule as :func:`current_employees`).

    The current table must carry ``line_id``; merging a batch again changes nothing.
    """
    incoming = batch_valid.select("empno", "load_stamp", "line_id", *TYPED_COLUMNS[1:])
    if current is not None:
        incoming = incoming.unionByName(current.select(*incoming.columns))
    return last_per_key(incoming, ["empno"], ["load_stamp", "line_id"]).select(
        *TYPED_COLUMNS, "load_stamp", "line_id"
    )


# Line ids per chunk of an employee's timeline.  A window never holds more
# than one chunk of one employee, so an employee with a large share of all
# lines is split over many tasks.
CHUNK_IDS = 1 << 16


def with_neighbour(
    df: DataFrame,
    key: str,
    stamp: str,
    id_col: str,
    cols,
    prefix: str,
    following: bool = False,
    chunk_ids: int | None = CHUNK_IDS,
) -> DataFrame:
    """Add the previous (or, with ``following``, the next) row's ``cols`` per ``key``.

    Rows of a key are ordered by (``stamp``, ``id_col``), with ``id_col``
    unique.  Instead of one window over each key, rows are windowed within
    chunks (key, stamp, id range of ``chunk_ids``), which are bounded in size;
    the first row of a chunk takes its neighbour from the last row of the
    chunk before it, found with a ``max_by`` aggregate and a window over the
    per-chunk summaries (far fewer rows than the key has lines when the key
    is dense).  ``<prefix>exists`` tells whether a neighbour exists at all,
    so a neighbour with null attributes is told apart from none.

    Where no key has many rows, ``chunk_ids=None`` takes one window over each key,
    which shuffles the rows once, or not at all if they come from such a window.
    Rows without a key, stamp or id are left out either way.
    """
    if chunk_ids is None:
        near, w = F.lead if following else F.lag, Window.partitionBy(key).orderBy(stamp, id_col)
        return df.dropna(subset=[key, stamp, id_col]).select(
            "*", *[near(c).over(w).alias(prefix + c) for c in cols], near(F.lit(True)).over(w).isNotNull().alias(prefix + "exists")
        )
    chunk = F.floor(F.col(id_col) / F.lit(chunk_ids)).cast("long")
    d = df.withColumn("_chunk", chunk)
    part = [key, stamp, "_chunk"]
    order_id = F.col(id_col).desc() if following else F.col(id_col).asc()
    w_in = Window.partitionBy(*part).orderBy(order_id)
    inner = d.select(
        "*",
        *[F.lag(c).over(w_in).alias(prefix + c) for c in cols],
        (F.row_number().over(w_in) == 1).alias("_first"),
    )
    pick = F.min_by if following else F.max_by
    ends = d.groupBy(*part).agg(pick(F.struct(*cols), id_col).alias("_end"))
    order_chunk = [F.col(stamp).desc(), F.col("_chunk").desc()] if following else [F.col(stamp), F.col("_chunk")]
    w_chunk = Window.partitionBy(key).orderBy(*order_chunk)
    edges = ends.select(*part, F.lag("_end").over(w_chunk).alias("_edge"))
    joined = inner.join(edges, part)
    first = F.col("_first")
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first, F.col("_edge")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
        (~first | F.col("_edge").isNotNull()).alias(prefix + "exists"),
    )


def _differs(cols, prev_prefix: str = "_prev_") -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return cond


def history_versions(valid: DataFrame) -> DataFrame:
    """Validity intervals per employee over load stamps.

    A version starts at the first line of an employee and at every line whose
    attributes differ from the previous line's (nulls equal to nulls); it is
    valid until the next version starts.  Employees with more than ``CHUNK_IDS``
    lines (of very many such, the heaviest) are worked on in chunks, so no task holds
    all lines of one of them; the lines of all others are shuffled once.  Store
    ``valid`` first, as it is read once more to find those employees.
    """
    base = valid.select("empno", "load_stamp", "line_id", *VERSION_COLUMNS)
    busy = frequent_keys(base, "empno", CHUNK_IDS)
    if not busy:
        return _versions(base, None)
    in_chunks, whole = split_by_keys(base, "empno", busy)
    return union_all(_versions(whole, None), _versions(in_chunks, CHUNK_IDS))


def _versions(lines: DataFrame, chunk_ids: int | None) -> DataFrame:
    """:func:`history_versions` with the lines of an employee in chunks, or whole."""
    with_prev = with_neighbour(lines, "empno", "load_stamp", "line_id", VERSION_COLUMNS, "_prev_", chunk_ids=chunk_ids)
    starts = with_prev.where(~F.col("_prev_exists") | _differs(VERSION_COLUMNS)).select(
        "empno", "load_stamp", "line_id", *VERSION_COLUMNS
    )
    with_next = with_neighbour(starts, "empno", "load_stamp", "line_id", ["load_stamp"], "_next_", following=True, chunk_ids=chunk_ids)
    return with_next.select(
        "empno",
        F.col("load_stamp").alias("valid_from"),
        F.col("_next_load_stamp").alias("valid_to"),
        *VERSION_COLUMNS,
    ).withColumn("is_current", F.col("valid_to").isNull())


def transfers(valid: DataFrame) -> DataFrame:
    """Lines whose deptno differs from the employee's previous line."""
    base = valid.select("empno", "load_stamp", "line_id", "deptno")
    p = with_neighbour(base, "empno", "load_stamp", "line_id", ["deptno"], "_prev_")
    return p.where(F.col("_prev_exists") & (F.col("_prev_deptno") != F.col("deptno"))).select(
        "empno", "load_stamp", "line_id", F.col("_prev_deptno").alias("from_deptno"), F.col("deptno").alias("to_deptno")
    )


def salary_changes(valid: DataFrame) -> DataFrame:
    """Lines whose salary differs from the employee's previous line, with the change in percent."""
    base = valid.select("empno", "load_stamp", "line_id", "sal")
    p = with_neighbour(base, "empno", "load_stamp", "line_id", ["sal"], "_prev_")
    changes = p.where(F.col("_prev_exists") & (F.col("_prev_sal") != F.col("sal"))).select(
        "line_id", "empno", "load_stamp", F.col("_prev_sal").alias("old_sal"), F.col("sal").alias("new_sal")
    )
    pct = F.try_divide(
        F.lit(100.0) * (F.col("new_sal") - F.col("old_sal")).cast("double"),
        F.col("old_sal").cast("double"),
    )
    return changes.withColumn("pct_change", pct)


def daily_states(valid: DataFrame) -> DataFrame:
    """deptno and sal of each employee at the end of every day on which a load reported them."""
    day = F.call_function("try_to_date", F.left("load_stamp", F.lit(8)), F.lit("yyyyMMdd"))
    lines = valid.select("empno", day.alias("day"), "load_stamp", "line_id", "deptno", "sal")
    return last_per_key(lines.where(F.col("day").isNotNull()), ["empno", "day"], ["load_stamp", "line_id"]).select(
        "empno", "day", "deptno", "sal"
    )


def daily_headcount(states: DataFrame, last_day) -> DataFrame:
    """Headcount, pay, arrivals and departures per department and day, from :func:`daily_states`.

    Each reported state becomes changes: pay and a head added to its
    department, and the previous state's taken from the department left.
    Summed per department and day and accumulated over days, they give the
    totals without repeating every employee on every day.  A department's
    totals hold until its next change, or until ``last_day``; one that has
    become empty shows only on the day its last employee left.
    """
    by_day = Window.partitionBy("empno").orderBy("day")
    steps = states.select(
        "day", "deptno", "sal", F.lag("deptno").over(by_day).alias("old_deptno"), F.lag("sal").over(by_day).alias("old_sal")
    )
    known = F.col("old_deptno").isNotNull()
    moved = (~known | (F.col("old_deptno") != F.col("deptno"))).cast("bigint")
    arrival = F.struct(F.col("deptno"), F.col("sal").alias("pay"), moved.alias("joined"), F.lit(0).cast("bigint").alias("left"))
    departure = F.struct(
        F.col("old_deptno").alias("deptno"), (-F.col("old_sal")).alias("pay"), F.lit(0).cast("bigint").alias("joined"), moved.alias("left")
    )
    changes = (
        steps.select("day", F.inline(F.when(known, F.array(arrival, departure)).otherwise(F.array(arrival))))
        .groupBy("deptno", "day")
        .agg(F.sum("pay").alias("pay"), F.sum("joined").alias("n_joined"), F.sum("left").alias("n_left"))
    )
    so_far = Window.partitionBy("deptno").orderBy("day")
    totals = changes.select(
        "deptno",
        "day",
        F.sum(F.col("n_joined") - F.col("n_left")).over(so_far).alias("headcount"),
        F.sum("pay").over(so_far).cast("decimal(17,2)").alias("total_sal"),
        "n_joined",
        "n_left",
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(last_day)).alias("until"),
    )
    shown = F.sequence("day", F.when(F.col("headcount") > 0, F.col("until")).otherwise(F.col("day")))
    first = F.col("shown_day") == F.col("day")
    return totals.select("*", F.explode(shown).alias("shown_day")).select(
        F.col("shown_day").alias("day"),
        "deptno",
        "headcount",
        "total_sal",
        F.when(first, F.col("n_joined")).otherwise(0).alias("n_joined"),
        F.when(first, F.col("n_left")).otherwise(0).alias("n_left"),
    )


def pay_report(current: DataFrame) -> DataFrame:
    """headcount, total_sal and median_sal of current employees by deptno, job and hire_year, with subtotals.

    ``level`` tells by how many of the three a row is grouped; the others are
    null.  Jobs are compared without surrounding spaces and in upper case.
    """
    group = ["deptno", "job", "hire_year"]
    paid = current.select("deptno", F.upper(F.trim("job")).alias("job"), F.year("hiredate").alias("hire_year"), "sal")
    counts = paid.groupBy(*group, "sal").agg(F.count(F.lit(1)).alias("n"))
    level = (3 - F.grouping("deptno") - F.grouping("job") - F.grouping("hire_year")).cast("int")
    return counts.rollup(*group).agg(
        level.alias("level"),
        F.sum("n").alias("headcount"),
        F.sum(F.col("sal") * F.col("n")).cast("decimal(17,2)").alias("total_sal"),
        F.percentile("sal", 0.5, F.col("n")).alias("median_sal"),
    ).select("level", *group, "headcount", "total_sal", "median_sal")


def pay_standing(current: DataFrame) -> DataFrame:
    """Every current employee's pay beside that of their department, job and manager.

    Ranks, sums and medians come from the number of employees per salary, so a
    department with most employees is no larger to rank than its distinct
    salaries.  Nobody counts as their own manager.
    """
    staff = current.select("empno", "deptno", F.upper(F.trim("job")).alias("job"), "sal", "mgr")
    paid = staff.groupBy("deptno", "sal").agg(F.count(F.lit(1)).alias("n"))
    dept = Window.partitionBy("deptno")
    higher = dept.orderBy(F.desc("sal")).rowsBetween(Window.unboundedPreceding, -1)
    paid = paid.select(
        "deptno", "sal", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("dept_rank"),
        F.try_divide(F.col("sal").cast("double"), F.sum(F.col("sal") * F.col("n")).over(dept).cast("double")).alias("dept_share"),
    )
    medians = staff.groupBy("job", "sal").agg(F.count(F.lit(1)).alias("n")).groupBy("job").agg(F.percentile("sal", 0.5, F.col("n")).alias("job_median"))
    managers = staff.select(F.col("empno").alias("mgr"), F.col("sal").alias("manager_sal"))
    manager_sal = F.when(F.col("mgr") != F.col("empno"), F.col("manager_sal"))
    return staff.join(paid, ["deptno", "sal"]).join(medians, "job").join(managers, "mgr", "left").select(
        "empno", "deptno", "job", "sal", "dept_rank", "dept_share", "job_median", manager_sal.alias("manager_sal"), (F.col("sal") > manager_sal).alias("above_manager")
    )

"""Jobs over the employee table derived from the feed: parsing, validation, current state, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadsmith.jobs.feed_sql import TYPED_FEED_SQL
from loadsmith.operators import employees
from loadsmith.operators.joins import last_per_key
from loadsmith.operators.repairs import repair_quarantine
from loadsmith.operators.skew import union_all
from loadsmith.plans import snapshots
from loadsmith.session import materialize, run_dir
from loadsmith.sinks.versions import read_version, write_version
from loadsmith.sources import tables


def parse_emp_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line as typed employee columns; unusable fields are null, no line fails."""
    return employees.parse_lines(tables.emp_lines(spark, root))


PARSE_EMP_LINES_SQL = f"""WITH {TYPED_FEED_SQL}
SELECT line_id, empno, ename, job, mgr, hiredate, sal, comm, deptno FROM typed"""


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sort every feed line into a clean table (typed) or a quarantine table (with its reason).

    Both tables come from one scan and one write; the result is the
    quarantine table read back.
    """
    out = run_dir(spark, "quarantine_bad_lines")
    lines = tables.emp_lines(spark, root)
    employees.write_sorted_lines(lines, out)
    schema = employees.classify_lines(lines).schema.add("outcome", "string")
    back = spark.read.schema(schema).parquet(out)
    return back.where(F.col("outcome") == "quarantine").select("line_id", "reason", "value")


QUARANTINE_BAD_LINES_SQL = f"""WITH {TYPED_FEED_SQL}
SELECT line_id, reason, value FROM classified WHERE reason IS NOT NULL"""


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return employees.valid_lines(tables.emp_lines(spark, root))


def typed_emp_current(spark: SparkSession, root: str) -> DataFrame:
    """Current employee table: one typed row per empno, the latest load winning.

    All stamps are merged into an empty table with the merge rule (greatest
    load stamp, then line id), which gives the same table as merging them one
    by one in any order; the stored table is read back.
    """
    out = run_dir(spark, "typed_emp_current")
    employees.merge_current(None, _valid(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*employees.TYPED_COLUMNS, "load_stamp")


TYPED_EMP_CURRENT_SQL = f"WITH {TYPED_FEED_SQL} SELECT * FROM current_emp"


def emp_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each employee's attribute versions over load stamps."""
    return employees.history_versions(materialize(_valid(spark, root), "valid-lines"))


EMP_HISTORY_VERSIONS_SQL = f"""WITH {TYPED_FEED_SQL},
ordered AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(ename) OVER w AS p_ename, lag(job) OVER w AS p_job, lag(mgr) OVER w AS p_mgr,
           lag(hiredate) OVER w AS p_hiredate, lag(sal) OVER w AS p_sal, lag(comm) OVER w AS p_comm,
           lag(deptno) OVER w AS p_deptno
    FROM valid WINDOW w AS (PARTITION BY empno ORDER BY load_stamp, line_id)
),
starts AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR ename IS DISTINCT FROM p_ename OR job IS DISTINCT FROM p_job OR mgr IS DISTINCT FROM p_mgr
       OR hiredate IS DISTINCT FROM p_hiredate OR sal IS DISTINCT FROM p_sal OR comm IS DISTINCT FROM p_comm
       OR deptno IS DISTINCT FROM p_deptno
)
SELECT empno, load_stamp AS valid_from,
       lead(load_stamp) OVER (PARTITION BY empno ORDER BY load_stamp, line_id) AS valid_to,
       ename, job, mgr, hiredate, sal, comm, deptno,
       lead(load_stamp) OVER (PARTITION BY empno ORDER BY load_stamp, line_id) IS NULL AS is_current
FROM starts"""


def emp_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Department moves of employees between consecutive lines."""
    return employees.transfers(materialize(_valid(spark, root).select("empno", "load_stamp", "line_id", "deptno"), "valid-lines"))


EMP_TRANSFERS_SQL = f"""WITH {TYPED_FEED_SQL}
SELECT empno, load_stamp, line_id, from_deptno, to_deptno FROM (
    SELECT empno, load_stamp, line_id, deptno AS to_deptno,
           lag(deptno) OVER (PARTITION BY empno ORDER BY load_stamp, line_id) AS from_deptno
    FROM valid
) WHERE from_deptno IS NOT NULL AND from_deptno <> to_deptno"""


def salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Salary changes between consecutive lines of an employee, with the change in percent."""
    return employees.salary_changes(materialize(_valid(spark, root).select("empno", "load_stamp", "line_id", "sal"), "valid-lines"))


SALARY_CHANGES_SQL = f"""WITH {TYPED_FEED_SQL}
SELECT line_id, empno, load_stamp, old_sal, new_sal,
       100.0 * (new_sal - old_sal)::DOUBLE / old_sal::DOUBLE AS pct_change
FROM (
    SELECT line_id, empno, load_stamp, sal AS new_sal,
           lag(sal) OVER (PARTITION BY empno ORDER BY load_stamp, line_id) AS old_sal
    FROM valid
) WHERE old_sal IS NOT NULL AND old_sal <> new_sal"""


def current_dept_versions(dept_versions: DataFrame) -> DataFrame:
    """One row per department text key: latest changed_at, ties to the greater change_id."""
    return last_per_key(
        dept_versions.select("deptno", "changed_at", "change_id", "dname", "loc"),
        ["deptno"],
        ["changed_at", "change_id"],
    ).select("deptno", "change_id", "dname", "loc", "changed_at")


def dept_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay per department of the current employee table, named by its current version.

    The department log is collapsed first and keyed by its number without
    leading zeros, then joined to the per-department aggregate, so the join
    sees one row per department on each side.
    """
    current = employees.current_employees(_valid(spark, root))
    agg = current.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").cast("decimal(17,2)").alias("total_sal"),
        F.coalesce(F.sum("comm"), F.lit(0)).cast("decimal(17,2)").alias("total_comm"),
        F.max("sal").alias("max_sal"),
    )
    versions = tables.dept_versions(spark, root)
    normalised = versions.select(
        F.when(F.col("deptno").rlike(r"^[0-9]+$"), F.col("deptno").try_cast("int")).alias("deptno"),
        "changed_at",
        "change_id",
        "dname",
    ).where(F.col("deptno").isNotNull())
    names = last_per_key(normalised, ["deptno"], ["changed_at", "change_id"]).select("deptno", "dname")
    return agg.join(names, "deptno", "left").select(
        "deptno", "dname", "headcount", "total_sal", "total_comm", "max_sal"
    )


DEPT_HEADCOUNT_SQL = f"""WITH {TYPED_FEED_SQL},
names AS (
    SELECT deptno, dname FROM (
        SELECT TRY_CAST(deptno AS INTEGER) AS deptno, dname,
               row_number() OVER (PARTITION BY TRY_CAST(deptno AS INTEGER) ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM dept_versions WHERE regexp_full_match(deptno, '[0-9]+')
    ) WHERE rn = 1
)
SELECT c.deptno, n.dname, count(*)::BIGINT AS headcount, sum(sal)::DECIMAL(17,2) AS total_sal,
       coalesce(sum(comm), 0)::DECIMAL(17,2) AS total_comm, max(sal) AS max_sal
FROM current_emp c LEFT JOIN names n ON c.deptno = n.deptno
GROUP BY c.deptno, n.dname"""


def daily_dept_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, pay, arrivals and departures of every department, day by day, as the loads reported them."""
    states = materialize(employees.daily_states(_valid(spark, root)), "daily-states")
    return employees.daily_headcount(states, states.agg(F.max("day")).first()[0])


DAILY_DEPT_HEADCOUNT_SQL = f"""WITH {TYPED_FEED_SQL},
days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT strptime(left(load_stamp, 8), '%Y%m%d') AS d FROM valid)
),
state AS (
    SELECT day, empno, arg_max(deptno, load_stamp || printf('%020d', line_id)) AS deptno,
           arg_max(sal, load_stamp || printf('%020d', line_id)) AS sal
    FROM days JOIN valid ON strptime(left(load_stamp, 8), '%Y%m%d')::DATE <= day
    GROUP BY day, empno
),
pairs AS (
    SELECT coalesce(t.day, y.day + 1) AS day, t.deptno AS now_in, y.deptno AS was_in, t.sal
    FROM state t FULL JOIN state y ON t.empno = y.empno AND t.day = y.day + 1
    WHERE t.day IS NOT NULL
),
sides AS (
    SELECT day, now_in AS deptno, 1 AS here, sal, (was_in IS DISTINCT FROM now_in)::INT AS joined, 0 AS gone FROM pairs
    UNION ALL
    SELECT day, was_in, 0, 0, 0, (was_in <> now_in)::INT FROM pairs WHERE was_in IS NOT NULL
)
SELECT day, deptno, sum(here)::BIGINT AS headcount, sum(sal)::DECIMAL(17,2) AS total_sal,
       sum(joined)::BIGINT AS n_joined, sum(gone)::BIGINT AS n_left
FROM sides GROUP BY day, deptno"""


def month_end_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Close every month with a snapshot of the employee table, and tell what late lines changed in it afterwards."""
    out = run_dir(spark, "month_end_snapshots")
    span = Observation()  # filled while the lines are stored
    dated = snapshots.dated_lines(tables.emp_lines(spark, root)).observe(span, F.min("month").alias("first"), F.max("month").alias("last"))
    lines = materialize(dated, "dated-lines")
    first, last = span.get["first"], span.get["last"]
    if first is None:
        return spark.createDataFrame([], "month_end date, empno int, closed_line_id long, final_line_id long, state string")
    closed = snapshots.months_between(first, last)
    for month in closed:
        snapshots.close_month(lines, out, month)
    return union_all(*[snapshots.compare_month(spark, out, month) for month in closed])


MONTH_END_SNAPSHOTS_SQL = f"""WITH {TYPED_FEED_SQL},
lines AS (
    SELECT v.*, received_at, date_trunc('month', strptime(left(v.load_stamp, 8), '%Y%m%d'))::DATE AS month
    FROM valid v JOIN emp_lines USING (line_id)
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM lines
),
last_rows AS (
    SELECT m.month, empno,
           arg_max(l, (load_stamp, line_id)) AS final,
           arg_max(l, (load_stamp, line_id)) FILTER (WHERE received_at < m.month + INTERVAL 1 MONTH) AS closed
    FROM months m JOIN lines l ON l.month <= m.month GROUP BY m.month, empno
)
SELECT last_day(month) AS month_end, empno, closed.line_id AS closed_line_id, final.line_id AS final_line_id,
       CASE WHEN closed IS NULL THEN 'added'
            WHEN (closed.ename, closed.job, closed.mgr, closed.hiredate, closed.sal, closed.comm, closed.deptno)
                 IS DISTINCT FROM (final.ename, final.job, final.mgr, final.hiredate, final.sal, final.comm, final.deptno) THEN 'corrected'
            ELSE 'same' END AS state
FROM last_rows"""


def pay_report_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay by department, job and year of hire, with subtotals and a grand total.

    Totals come from counts per salary, which are small however many employees
    a group has, so no task gathers the salaries of a whole level.
    """
    return employees.pay_report(employees.current_employees(_valid(spark, root)))


PAY_REPORT_WITH_SUBTOTALS_SQL = f"""WITH {TYPED_FEED_SQL},
paid AS (SELECT deptno, upper(trim(job)) AS job, year(hiredate)::INTEGER AS hire_year, sal FROM current_emp)
SELECT (3 - (GROUPING(deptno) + GROUPING(job) + GROUPING(hire_year)))::INTEGER AS level, deptno, job, hire_year,
       count(*)::BIGINT AS headcount, sum(sal)::DECIMAL(17, 2) AS total_sal, median(sal::DOUBLE) AS median_sal
FROM paid GROUP BY ROLLUP (deptno, job, hire_year)"""


def pay_standing(spark: SparkSession, root: str) -> DataFrame:
    """Place every current employee's pay within their department and job, and compare it with their manager's."""
    return employees.pay_standing(materialize(employees.current_employees(_valid(spark, root)), "current-employees"))


PAY_STANDING_SQL = f"""WITH {TYPED_FEED_SQL},
staff AS (SELECT empno, deptno, upper(trim(job)) AS job, sal, mgr FROM current_emp)
SELECT s.empno, s.deptno, s.job, s.sal, rank() OVER (PARTITION BY s.deptno ORDER BY s.sal DESC)::BIGINT AS dept_rank,
       s.sal::DOUBLE / nullif(sum(s.sal) OVER (PARTITION BY s.deptno), 0)::DOUBLE AS dept_share,
       median(s.sal::DOUBLE) OVER (PARTITION BY s.job) AS job_median, m.sal AS manager_sal, s.sal > m.sal AS above_manager
FROM staff s LEFT JOIN staff m ON s.mgr = m.empno AND m.empno <> s.empno"""


def repair_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repair quarantined lines whose fault has one clear reading, and merge them into the current employee table.

    Every repaired line tells whether it is now its employee's current one.
    """
    out = run_dir(spark, "repair_bad_lines")
    lines = materialize(employees.classify_lines(tables.emp_lines(spark, root)), "classified-lines")
    write_version(lines.where(F.col("reason").isNotNull()).select("line_id", "load_stamp", "reason", "value"), f"{out}/quarantine")
    write_version(employees.merge_current(None, lines.where(F.col("reason").isNull())), f"{out}/current")
    repaired = repair_quarantine(spark, f"{out}/quarantine", f"{out}/current")
    current = read_version(spark, f"{out}/current").select("empno", F.struct("load_stamp", "line_id").alias("latest"))
    is_current = F.struct("load_stamp", "line_id").eqNullSafe(F.col("latest"))
    return repaired.join(current, "empno").select("line_id", *employees.TYPED_COLUMNS, is_current.alias("is_current"))


# The repairs applied to the text of the rejected lines, which then take the place of the feed.
_MENDED_FEED_SQL = TYPED_FEED_SQL.replace("FROM emp_lines", "FROM mended_lines")
REPAIR_BAD_LINES_SQL = f"""WITH rejected AS (
    WITH {TYPED_FEED_SQL} SELECT line_id, fs FROM classified WHERE reason IN ('too_many_fields', 'bad_value')
),
mended_lines AS (
    SELECT e.* REPLACE (CASE WHEN r.line_id IS NULL THEN e.value ELSE array_to_string(list_transform(r.fs[:8], lambda x, i:
        CASE WHEN i = 4 AND upper(trim(x)) = 'NULL' THEN ''
             WHEN i = 5 THEN regexp_replace(x, '^([0-9][0-9])/([0-9][0-9])/([0-9][0-9][0-9][0-9])$', '\\3-\\2-\\1')
             WHEN i IN (6, 7) AND regexp_full_match(trim(x), '[+-]?[0-9][0-9]?[0-9]?(,[0-9][0-9][0-9])+([.][0-9]*)?') THEN replace(x, ',', '')
             ELSE x END), chr(9)) END AS value)
    FROM emp_lines e LEFT JOIN (SELECT DISTINCT line_id, fs FROM rejected) r USING (line_id)
),
{_MENDED_FEED_SQL}
SELECT line_id, empno, ename, job, mgr, hiredate, sal, comm, deptno, latest = 1 AS is_current
FROM (SELECT *, rank() OVER (PARTITION BY empno ORDER BY load_stamp DESC, line_id DESC) AS latest FROM valid)
WHERE line_id IN (SELECT line_id FROM rejected)"""

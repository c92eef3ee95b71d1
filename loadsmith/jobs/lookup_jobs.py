"""Jobs joining the feed to its lookups: the department change log and education records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import feed, paths
from loadsmith.jobs.employee_jobs import current_dept_versions
from loadsmith.jobs.feed_sql import FEED_LINES_SQL, TYPED_FEED_SQL
from loadsmith.operators import employees, quality, schooling as school_ops
from loadsmith.operators.joins import join_as_of, join_broadcast_lookup, join_shuffle_inner
from loadsmith.sources import tables

_CURRENT_DEPT_SQL = """
current_dept AS (
    SELECT deptno, change_id, dname, loc, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM dept_versions
    ) WHERE rn = 1
)"""


def latest_dept_version(spark: SparkSession, root: str) -> DataFrame:
    """The department change log collapsed to one current row per department."""
    return current_dept_versions(tables.dept_versions(spark, root))


LATEST_DEPT_VERSION_SQL = f"WITH {_CURRENT_DEPT_SQL} SELECT * FROM current_dept"


def dept_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Department versions recorded at the same time with different content."""
    v = tables.dept_versions(spark, root)
    return (
        v.groupBy("deptno", "changed_at")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("dname", "loc")).alias("n_variants"),
            F.max("change_id").alias("winner_change_id"),
        )
        .where(F.col("n_variants") > 1)
    )


DEPT_VERSION_TIES_SQL = """
SELECT deptno, changed_at, count(*)::BIGINT AS n_rows,
       count(DISTINCT (coalesce(dname, chr(0)) || chr(1) || coalesce(loc, chr(0))))::BIGINT AS n_variants,
       max(change_id) AS winner_change_id
FROM dept_versions GROUP BY deptno, changed_at
HAVING count(DISTINCT (coalesce(dname, chr(0)) || chr(1) || coalesce(loc, chr(0)))) > 1"""


def _dept_join(spark: SparkSession, root: str) -> DataFrame:
    lookup = current_dept_versions(tables.dept_versions(spark, root)).select("deptno", "dname", "loc")
    lines = quality.with_feed_columns(tables.emp_lines(spark, root)).select(
        "line_id", "fields", feed.key_field("fields", 8).alias("deptno")
    )
    return join_broadcast_lookup(lines.where(F.col("deptno").isNotNull()), lookup, ["deptno"])


def dept_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line joined map-side to the current version of its department."""
    return _dept_join(spark, root).select("line_id", "deptno", "dname", "loc")


DEPT_LOOKUP_JOIN_SQL = f"""WITH {FEED_LINES_SQL}, {_CURRENT_DEPT_SQL}
SELECT f.line_id, f.deptno, d.dname, d.loc FROM feed f JOIN current_dept d ON f.deptno = d.deptno"""


def dept_names_at_load(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line with its department's version at the time of the load, not today's."""
    lines = quality.with_feed_columns(tables.emp_lines(spark, root)).select(
        "line_id",
        feed.key_field("fields", 8).alias("deptno"),
        paths.stamp_time(paths.load_stamp("file_path")).alias("load_time"),
    )
    versions = tables.dept_versions(spark, root).select("deptno", "changed_at", "change_id", "dname", "loc")
    named = join_as_of(
        lines.where(F.col("deptno").isNotNull()), versions, ["deptno"], "load_time", "changed_at", ["change_id"]
    )
    return named.select("line_id", "deptno", "change_id", "dname", "loc")


DEPT_NAMES_AT_LOAD_SQL = f"""WITH {FEED_LINES_SQL},
loads AS (
    SELECT DISTINCT deptno, load_stamp, strptime(load_stamp, '%Y%m%d%H%M') AS load_time FROM feed WHERE deptno IS NOT NULL
),
in_force AS (
    SELECT l.deptno, l.load_stamp, v.change_id, v.dname, v.loc,
           row_number() OVER (PARTITION BY l.deptno, l.load_stamp ORDER BY v.changed_at DESC, v.change_id DESC) AS rn
    FROM loads l JOIN dept_versions v ON v.deptno = l.deptno AND v.changed_at::TIMESTAMP <= l.load_time
)
SELECT f.line_id, f.deptno, i.change_id, i.dname, i.loc
FROM feed f LEFT JOIN in_force i ON f.deptno = i.deptno AND f.load_stamp = i.load_stamp AND i.rn = 1
WHERE f.deptno IS NOT NULL"""


def joined_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The department lookup join rendered as ``empno,deptno,dname,loc`` with empty text for nulls."""
    j = _dept_join(spark, root)
    cols = [feed.field("fields", 1), F.col("deptno"), F.col("dname"), F.col("loc")]
    return j.select("line_id", feed.format_delimited(cols, ",").alias("csv"))


JOINED_CSV_LINES_SQL = f"""WITH {FEED_LINES_SQL}, {_CURRENT_DEPT_SQL}
SELECT f.line_id, concat_ws(',', coalesce(f.fs[1], ''), f.deptno, coalesce(d.dname, ''), coalesce(d.loc, '')) AS csv
FROM feed f JOIN current_dept d ON f.deptno = d.deptno"""


def schooling_join(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle inner join of feed lines to education records on the exact employee number text."""
    lines = quality.with_feed_columns(tables.emp_lines(spark, root)).select(
        "line_id",
        F.nullif(feed.field("fields", 1), F.lit("")).alias("empno"),
        feed.field("fields", 2).alias("ename"),
    ).where(F.col("empno").isNotNull())
    recs = tables.schooling(spark, root).select(
        "rec_id", F.col("emp_id").alias("empno"), "school", "code"
    ).where(F.col("empno").isNotNull())
    return join_shuffle_inner(lines, recs, "empno").select(
        "line_id", "rec_id", "empno", "ename", "school", "code"
    )


SCHOOLING_JOIN_SQL = f"""WITH {FEED_LINES_SQL}
SELECT f.line_id, s.rec_id, f.fs[1] AS empno, f.fs[2] AS ename, s.school, s.code
FROM feed f JOIN schooling s ON f.fs[1] = s.emp_id WHERE f.fs[1] <> ''"""


def schooling_clean(spark: SparkSession, root: str) -> DataFrame:
    """Normalised education records with repeated ones merged."""
    return school_ops.clean_records(tables.schooling(spark, root))


_CLEAN_SCHOOLING_SQL = """
norm_school AS (
    SELECT rec_id,
           CASE WHEN regexp_full_match(trim(emp_id), '[0-9]+')
                THEN CASE WHEN ltrim(trim(emp_id), '0') = '' THEN '0' ELSE ltrim(trim(emp_id), '0') END END AS emp_id,
           regexp_replace(trim(school), ' +', ' ', 'g') AS school,
           nullif(trim(code), '') AS code, grad_year
    FROM schooling
),
clean_school AS (
    SELECT min(rec_id) AS rec_id, emp_id, arg_min(school, rec_id) AS school, code, grad_year,
           count(*)::BIGINT AS n_copies
    FROM norm_school WHERE emp_id IS NOT NULL
    GROUP BY emp_id, lower(school), code, grad_year
)"""

SCHOOLING_CLEAN_SQL = f"WITH {_CLEAN_SCHOOLING_SQL} SELECT * FROM clean_school"


def schooling_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Education records whose employee number is missing, malformed or unseen in the feed."""
    recs = tables.schooling(spark, root).select(
        "rec_id", "emp_id", school_ops.digits_id("emp_id").alias("norm_id")
    )
    feed_ids = (
        quality.with_feed_columns(tables.emp_lines(spark, root))
        .select(school_ops.digits_id(feed.field("fields", 1)).alias("norm_id"))
        .where(F.col("norm_id").isNotNull())
        .distinct()
    )
    reason = (
        F.when(F.col("emp_id").isNull(), F.lit("null_id"))
        .when(F.col("norm_id").isNull(), F.lit("bad_id"))
        .otherwise(F.lit("unknown_id"))
    )
    # A null number matches nothing, so its record stays.
    return recs.join(feed_ids, "norm_id", "left_anti").select("rec_id", "emp_id", reason.alias("reason"))


SCHOOLING_ORPHANS_SQL = f"""WITH {FEED_LINES_SQL},
feed_ids AS (
    SELECT DISTINCT CASE WHEN ltrim(trim(fs[1]), '0') = '' THEN '0' ELSE ltrim(trim(fs[1]), '0') END AS id
    FROM feed WHERE regexp_full_match(trim(fs[1]), '[0-9]+')
),
recs AS (
    SELECT rec_id, emp_id,
           CASE WHEN regexp_full_match(trim(emp_id), '[0-9]+')
                THEN CASE WHEN ltrim(trim(emp_id), '0') = '' THEN '0' ELSE ltrim(trim(emp_id), '0') END END AS norm_id
    FROM schooling
)
SELECT rec_id, emp_id,
       CASE WHEN emp_id IS NULL THEN 'null_id' WHEN norm_id IS NULL THEN 'bad_id' ELSE 'unknown_id' END AS reason
FROM recs WHERE norm_id IS NULL OR norm_id NOT IN (SELECT id FROM feed_ids)"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return employees.current_employees(employees.valid_lines(tables.emp_lines(spark, root)))


def current_emp_schooling(spark: SparkSession, root: str) -> DataFrame:
    """Current employees joined to their cleaned education records."""
    cur = _current(spark, root).select(
        "empno", "ename", "deptno", F.col("empno").cast("string").alias("emp_id")
    )
    recs = school_ops.clean_records(tables.schooling(spark, root))
    return cur.join(recs, "emp_id").select(
        "empno", "rec_id", "ename", "deptno", "school", "code", "grad_year"
    )


CURRENT_EMP_SCHOOLING_SQL = f"""WITH {TYPED_FEED_SQL}, {_CLEAN_SCHOOLING_SQL}
SELECT c.empno, s.rec_id, c.ename, c.deptno, s.school, s.code, s.grad_year
FROM current_emp c JOIN clean_school s ON c.empno::VARCHAR = s.emp_id"""


def schooling_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Current employees per department and best school rank code.

    Records are reduced to one best rank per employee number before the join,
    so the join and the final count see one row per employee.
    """
    cur = _current(spark, root).select("empno", "deptno", F.col("empno").cast("string").alias("emp_id"))
    best = school_ops.best_code_per_employee(tables.schooling(spark, root))
    joined = cur.join(best, "emp_id", "left")
    return joined.groupBy(
        "deptno", school_ops.rank_code(F.coalesce(F.col("best_rank"), F.lit(0))).alias("best_code")
    ).agg(F.count(F.lit(1)).alias("headcount"))


SCHOOLING_BY_DEPT_SQL = f"""WITH {TYPED_FEED_SQL},
best AS (
    SELECT CASE WHEN ltrim(trim(emp_id), '0') = '' THEN '0' ELSE ltrim(trim(emp_id), '0') END AS emp_id,
           max(CASE code WHEN '985' THEN 3 WHEN '211' THEN 2 WHEN 'regular' THEN 1 ELSE 0 END) AS r
    FROM schooling WHERE regexp_full_match(trim(emp_id), '[0-9]+') GROUP BY 1
)
SELECT c.deptno,
       CASE coalesce(b.r, 0) WHEN 3 THEN '985' WHEN 2 THEN '211' WHEN 1 THEN 'regular' ELSE 'none' END AS best_code,
       count(*)::BIGINT AS headcount
FROM current_emp c LEFT JOIN best b ON c.empno::VARCHAR = b.emp_id
GROUP BY 1, 2"""

"""Jobs over the management tree of the current employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsmith.jobs.feed_sql import TYPED_FEED_SQL
from loadsmith.operators import employees, hierarchy
from loadsmith.sources import tables


def _current(spark: SparkSession, root: str) -> DataFrame:
    return employees.current_employees(employees.valid_lines(tables.emp_lines(spark, root))).select("empno", "mgr")


def manager_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each current employee's level below the top of its management chain, and that top employee."""
    return hierarchy.depth_and_top(_current(spark, root)).select("empno", "mgr", "depth", "top_empno")


def reporting_chain_size(spark: SparkSession, root: str) -> DataFrame:
    """Direct and all (direct or indirect) reports of every current manager."""
    return hierarchy.reports(_current(spark, root))


# Ancestor pairs by recursion with de-duplication, so cycles terminate.
_CHAINS_SQL = f"""WITH RECURSIVE {TYPED_FEED_SQL[1:]},
emp AS (
    SELECT c.empno, c.mgr, m.empno AS parent FROM current_emp c LEFT JOIN current_emp m ON c.mgr = m.empno
),
anc(empno, a) AS (
    SELECT empno, parent FROM emp WHERE parent IS NOT NULL
    UNION
    SELECT anc.empno, e.parent FROM anc JOIN emp e ON anc.a = e.empno WHERE e.parent IS NOT NULL
)"""

MANAGER_DEPTH_SQL = f"""{_CHAINS_SQL},
looped AS (SELECT DISTINCT empno FROM anc WHERE a = empno),
bad AS (
    SELECT DISTINCT anc.empno FROM anc JOIN looped l ON anc.a = l.empno
    UNION SELECT empno FROM looped
),
tops AS (SELECT anc.empno, anc.a AS top FROM anc JOIN emp e ON anc.a = e.empno WHERE e.parent IS NULL),
depths AS (SELECT empno, count(*) AS d FROM anc GROUP BY empno)
SELECT e.empno, e.mgr,
       CASE WHEN e.empno IN (SELECT empno FROM bad) THEN NULL WHEN e.parent IS NULL THEN 0 ELSE d.d END::INTEGER AS depth,
       CASE WHEN e.empno IN (SELECT empno FROM bad) THEN NULL WHEN e.parent IS NULL THEN e.empno ELSE t.top END::INTEGER AS top_empno
FROM emp e LEFT JOIN depths d USING (empno) LEFT JOIN tops t USING (empno)"""

REPORTING_CHAIN_SIZE_SQL = f"""{_CHAINS_SQL}
SELECT d.empno, d.n_direct, coalesce(t.n_total, 0)::BIGINT AS n_total
FROM (SELECT parent AS empno, count(*)::BIGINT AS n_direct FROM emp WHERE parent <> empno GROUP BY parent) d
LEFT JOIN (SELECT a AS empno, count(DISTINCT empno)::BIGINT AS n_total FROM anc WHERE empno <> a GROUP BY a) t USING (empno)"""

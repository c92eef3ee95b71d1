"""Monitoring jobs: skew of department keys over loads and conflicting employee lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions.sampling import in_hash_sample
from loadsmith.jobs.feed_profile import HOT_FACTOR, SAMPLE_FRACTION, SAMPLE_SEED
from loadsmith.jobs.feed_sql import FEED_LINES_SQL, TYPED_FEED_SQL
from loadsmith.operators import employees, quality
from loadsmith.sources import tables


def dept_skew_history(spark: SparkSession, root: str) -> DataFrame:
    """Per load stamp and department: sampled lines and whether the department is hot in that load.

    The same repeatable 30 percent hash sample as the skew detection is
    counted per (stamp, department); a department is hot in a load when its
    count is above 1.5 times that load's mean.  One aggregate, combined
    map-side, then a window over the per-load histogram (one row per
    department of a load), never over the lines.
    """
    f = quality.with_keys(quality.with_feed_columns(tables.emp_lines(spark, root)))
    sampled = f.where(in_hash_sample("line_id", SAMPLE_FRACTION, SAMPLE_SEED) & F.col("deptno").isNotNull())
    hist = sampled.groupBy("load_stamp", "deptno").agg(F.count(F.lit(1)).alias("n_sampled"))
    mean = F.avg("n_sampled").over(Window.partitionBy("load_stamp"))
    return hist.withColumn("is_hot", F.col("n_sampled") > F.lit(HOT_FACTOR) * mean)


DEPT_SKEW_HISTORY_SQL = f"""WITH {FEED_LINES_SQL},
hist AS (
    SELECT load_stamp, deptno, count(*)::BIGINT AS n_sampled FROM feed
    WHERE ('0x' || left(md5('42:' || line_id::VARCHAR), 8))::UBIGINT < floor(0.3 * 4294967296)::UBIGINT
      AND deptno IS NOT NULL
    GROUP BY load_stamp, deptno
)
SELECT load_stamp, deptno, n_sampled, n_sampled > 1.5 * avg(n_sampled) OVER (PARTITION BY load_stamp) AS is_hot
FROM hist"""


def conflicting_emp_lines(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose valid lines in one load stamp disagree on any attribute.

    Such a load holds more than one version of an employee at once, and the
    current table keeps the one with the greatest line id.  Reported per
    (empno, load_stamp): lines, distinct versions and the line id that wins.
    """
    valid = employees.valid_lines(tables.emp_lines(spark, root))
    version = F.struct(*employees.VERSION_COLUMNS)
    return (
        valid.groupBy("empno", "load_stamp")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(version).alias("n_versions"),
            F.max("line_id").alias("winner_line_id"),
        )
        .where(F.col("n_versions") > 1)
    )


CONFLICTING_EMP_LINES_SQL = f"""WITH {TYPED_FEED_SQL}
SELECT empno, load_stamp, count(*)::BIGINT AS n_lines,
       count(DISTINCT (ename, job, mgr, hiredate, sal, comm, deptno))::BIGINT AS n_versions,
       max(line_id) AS winner_line_id
FROM valid GROUP BY empno, load_stamp
HAVING count(DISTINCT (ename, job, mgr, hiredate, sal, comm, deptno)) > 1"""

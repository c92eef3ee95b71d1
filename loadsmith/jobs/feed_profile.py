"""Profiling jobs over the staged feed: completeness, keys, copies, landing and sampling.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.  Every aggregate is
a hash or sort aggregate with a map-side partial step, so a key holding a
large share of the lines is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import feed, paths
from loadsmith.functions.sampling import in_hash_sample
from loadsmith.jobs.feed_sql import FEED_LINES_SQL
from loadsmith.operators import quality, skew
from loadsmith.operators.joins import broadcast_if_small
from loadsmith.session import run_dir
from loadsmith.sinks.text import sink_overwrite_partitions
from loadsmith.sources import tables

SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.3
HOT_FACTOR = 1.5
HOT_DEPTS = ("30",)
LATE_AFTER_MINUTES = 60
SMALL_FILE_BYTES = 450


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return quality.with_keys(quality.with_feed_columns(tables.emp_lines(spark, root)))


def complete_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows whose line has no empty field (line_id, value as stored)."""
    return quality.filter_complete_rows(tables.emp_lines(spark, root)).select("line_id", "value")


COMPLETE_LINES_SQL = f"WITH {FEED_LINES_SQL} SELECT line_id, value FROM feed WHERE complete"


def complete_rows_by_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Lines, complete lines and empty fields per load stamp."""
    return quality.quality_counts(_feed(spark, root), ["load_stamp"]).select(
        "load_stamp", "n_lines", "n_complete", "n_empty_fields"
    )


COMPLETE_ROWS_BY_STAMP_SQL = f"""WITH {FEED_LINES_SQL}
SELECT load_stamp, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE complete)::BIGINT AS n_complete,
       sum(n_empty)::BIGINT AS n_empty_fields
FROM feed GROUP BY load_stamp"""


def empty_fields_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Lines, empty fields and complete lines per department key (text, null when missing)."""
    return quality.quality_counts(_feed(spark, root), ["deptno"]).select(
        "deptno", "n_lines", "n_empty_fields", "n_complete"
    )


EMPTY_FIELDS_BY_DEPT_SQL = f"""WITH {FEED_LINES_SQL}
SELECT deptno, count(*)::BIGINT AS n_lines, sum(n_empty)::BIGINT AS n_empty_fields,
       count(*) FILTER (WHERE complete)::BIGINT AS n_complete
FROM feed GROUP BY deptno"""


def empty_fields_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines, empty fields and complete lines per staged file."""
    return quality.quality_counts(_feed(spark, root), ["file_path"]).select(
        "file_path", "n_lines", "n_empty_fields", "n_complete"
    )


EMPTY_FIELDS_BY_FILE_SQL = f"""WITH {FEED_LINES_SQL}
SELECT file_path, count(*)::BIGINT AS n_lines, sum(n_empty)::BIGINT AS n_empty_fields,
       count(*) FILTER (WHERE complete)::BIGINT AS n_complete
FROM feed GROUP BY file_path"""


def empty_fields_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per load stamp and field position 1..8: lines with that field empty, and lines too short for it."""
    return quality.empty_fields_by_position(_feed(spark, root), ["load_stamp"]).select(
        "load_stamp", F.col("position").cast("int").alias("position"), "n_empty", "n_absent"
    )


EMPTY_FIELDS_BY_POSITION_SQL = f"""WITH {FEED_LINES_SQL}
SELECT load_stamp, p.position::INTEGER AS position,
       count(*) FILTER (WHERE fs[p.position] = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE n_fields < p.position)::BIGINT AS n_absent
FROM feed CROSS JOIN (SELECT range AS position FROM range(1, 9)) p
GROUP BY load_stamp, p.position"""


def lines_per_dept(spark: SparkSession, root: str) -> DataFrame:
    """Lines per department key; missing keys form one null group."""
    return skew.count_by_key(_feed(spark, root), ["deptno"], "n_lines")


LINES_PER_DEPT_SQL = f"WITH {FEED_LINES_SQL} SELECT deptno, count(*)::BIGINT AS n_lines FROM feed GROUP BY deptno"


def touched_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (load_stamp, deptno, hiredate) partitions each load writes."""
    return skew.distinct_partitions(_feed(spark, root), ["load_stamp", "deptno", "hiredate"])


TOUCHED_PARTITIONS_SQL = f"WITH {FEED_LINES_SQL} SELECT DISTINCT load_stamp, deptno, hiredate FROM feed"


def partition_labels(spark: SparkSession, root: str) -> DataFrame:
    """Both routing labels of each line: ``deptno-<d>`` and ``deptno=<d>/hiredate=<h>``."""
    f = _feed(spark, root)
    return f.select(
        "line_id",
        feed.routing_label(["deptno"], "dash").alias("dash_label"),
        feed.routing_label(["deptno", "hiredate"], "dir").alias("dir_label"),
    )


PARTITION_LABELS_SQL = f"""WITH {FEED_LINES_SQL}
SELECT line_id, 'deptno-' || deptno AS dash_label, 'deptno=' || deptno || '/hiredate=' || hiredate AS dir_label
FROM feed"""


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Line texts arriving at least twice, with copies, files, loads and the first line id.

    Two aggregation levels: (text, file) first, combined map-side, then text.
    The distinct-load count runs over the much smaller per-file rows.
    """
    f = _feed(spark, root).where(F.translate(F.col("line"), "\t", "") != "")
    per_file = f.groupBy("line", "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("n").alias("n_copies"),
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct(paths.load_stamp("file_path")).alias("n_stamps"),
            F.min("first_id").alias("first_line_id"),
        )
        .where(F.col("n_copies") >= 2)
        .select(F.col("line").alias("value"), "n_copies", "n_files", "n_stamps", "first_line_id")
    )


DUPLICATE_LINES_REPORT_SQL = f"""WITH {FEED_LINES_SQL}
SELECT line AS value, count(*)::BIGINT AS n_copies, count(DISTINCT file_path)::BIGINT AS n_files,
       count(DISTINCT load_stamp)::BIGINT AS n_stamps, min(line_id) AS first_line_id
FROM feed WHERE replace(line, chr(9), '') <> ''
GROUP BY line HAVING count(*) >= 2"""


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines received more than an hour after their load stamp, with the delay in whole minutes."""
    e = tables.emp_lines(spark, root)
    stamp = paths.load_stamp("file_path")
    t0 = paths.stamp_time(stamp)
    late = F.unix_micros("received_at") - F.unix_micros(t0) > F.lit(LATE_AFTER_MINUTES * 60_000_000)
    return e.where(late).select(
        "line_id",
        stamp.alias("load_stamp"),
        "received_at",
        paths.minutes_between(t0, F.col("received_at")).alias("delay_minutes"),
    )


LATE_LINES_SQL = """
SELECT line_id, load_stamp, received_at,
       floor((epoch_us(received_at) - epoch_us(strptime(load_stamp, '%Y%m%d%H%M'))) / 60000000)::BIGINT AS delay_minutes
FROM (SELECT *, split_part(file_path, '/', 2) AS load_stamp FROM emp_lines)
WHERE epoch_us(received_at) - epoch_us(strptime(load_stamp, '%Y%m%d%H%M')) > 3600000000"""


def stamp_landing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per load stamp: files, lines, bytes, first and last landing time, small files."""
    e = tables.emp_lines(spark, root)
    per_file = e.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(feed.utf8_line_bytes("value")).alias("n_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_file.groupBy(paths.load_stamp("file_path").alias("load_stamp")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.count_if(F.col("n_bytes") < SMALL_FILE_BYTES).alias("n_small_files"),
    )


STAMP_LANDING_STATS_SQL = """
WITH per_file AS (
    SELECT file_path, count(*) AS n_lines, sum(strlen(value) + 1) AS n_bytes,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM emp_lines GROUP BY file_path
)
SELECT split_part(file_path, '/', 2) AS load_stamp, count(*)::BIGINT AS n_files, sum(n_lines)::BIGINT AS n_lines,
       sum(n_bytes)::BIGINT AS n_bytes, min(first_received) AS first_received, max(last_received) AS last_received,
       count(*) FILTER (WHERE n_bytes < 450)::BIGINT AS n_small_files
FROM per_file GROUP BY 1"""


def hash_sample_lines(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 30 percent sample of feed rows, decided by a hash of each line id."""
    e = tables.emp_lines(spark, root)
    return e.where(in_hash_sample("line_id", SAMPLE_FRACTION, SAMPLE_SEED)).select("line_id", "value")


_SAMPLE_BUCKET = "('0x' || left(md5('42:' || line_id::VARCHAR), 8))::UBIGINT"

HASH_SAMPLE_LINES_SQL = f"""
SELECT line_id, value FROM emp_lines
WHERE {_SAMPLE_BUCKET} < floor(0.3 * 4294967296)::UBIGINT"""


def hot_cold_split(spark: SparkSession, root: str) -> DataFrame:
    """Tag each line as on the hot-department side or the rest; every line lands on one side."""
    side = F.when(skew.has_key_in("deptno", HOT_DEPTS), F.lit("hot")).otherwise(F.lit("cold"))
    return _feed(spark, root).select("line_id", side.alias("side"))


HOT_COLD_SPLIT_SQL = f"""WITH {FEED_LINES_SQL}
SELECT line_id, CASE WHEN deptno = '30' THEN 'hot' ELSE 'cold' END AS side FROM feed"""


def skew_detection(spark: SparkSession, root: str) -> DataFrame:
    """Sampled lines per department and whether the department is hot."""
    return skew.detect_skewed_keys(
        _feed(spark, root), "deptno", SAMPLE_FRACTION, HOT_FACTOR, SAMPLE_SEED, "line_id"
    ).select("deptno", "n_sampled", "is_hot")


SKEW_DETECTION_SQL = f"""WITH {FEED_LINES_SQL},
hist AS (
    SELECT deptno, count(*)::BIGINT AS n_sampled FROM feed
    WHERE {_SAMPLE_BUCKET} < floor(0.3 * 4294967296)::UBIGINT AND deptno IS NOT NULL
    GROUP BY deptno
)
SELECT deptno, n_sampled, n_sampled > 1.5 * (SELECT avg(n_sampled) FROM hist) AS is_hot FROM hist"""


def staged_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate each staged load, then load only the stamps that pass.

    The report gives per load stamp its files and lines, whether every path
    is well formed and whether every file is numbered 1..k.  Lines of the
    accepted stamps are loaded into a table partitioned by stamp (replacing
    those partitions); rejected stamps are not loaded.
    """
    report = validate_staged_loads(tables.emp_lines(spark, root)).checkpoint(eager=True)
    accepted, _ = broadcast_if_small(report.where(F.col("paths_ok") & F.col("numbering_ok")).select("load_stamp"))
    lines = tables.emp_lines(spark, root).withColumn("load_stamp", paths.load_stamp("file_path"))
    sink_overwrite_partitions(
        lines.join(accepted, "load_stamp", "left_semi"), run_dir(spark, "staged_load"), ["load_stamp"]
    )
    return report


def validate_staged_loads(emp_lines: DataFrame) -> DataFrame:
    """Per load stamp: files, lines, whether every path is well formed and every file numbered 1..k."""
    per_file = emp_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").alias("lo"),
        F.max("line_no").alias("hi"),
        F.count_distinct("line_no").alias("nd"),
    )
    p = F.col("file_path")
    pattern = r"^temp/([0-9]{12})/d=([0-9]{8})/h=([0-9]{2})/part-[^/]*\.txt$"
    stamp = F.regexp_extract(p, pattern, 1)
    well_formed = (
        p.rlike(pattern)
        & (F.regexp_extract(p, pattern, 2) == F.left(stamp, F.lit(8)))
        & (F.regexp_extract(p, pattern, 3) == F.substr(stamp, F.lit(9), F.lit(2)))
    )
    numbered = (F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("nd") == F.col("n"))
    return per_file.groupBy(paths.load_stamp("file_path").alias("load_stamp")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").cast("bigint").alias("n_lines"),
        F.bool_and(well_formed).alias("paths_ok"),
        F.bool_and(numbered).alias("numbering_ok"),
    )


STAGED_LOAD_VALIDATION_SQL = r"""
WITH per_file AS (
    SELECT file_path, count(*) AS n, min(line_no) AS lo, max(line_no) AS hi, count(DISTINCT line_no) AS nd
    FROM emp_lines GROUP BY file_path
)
SELECT split_part(file_path, '/', 2) AS load_stamp, count(*)::BIGINT AS n_files, sum(n)::BIGINT AS n_lines,
       bool_and(coalesce(regexp_full_match(file_path, 'temp/([0-9]{12})/d=([0-9]{8})/h=([0-9]{2})/part-[^/]*\.txt')
            AND split_part(file_path, '/', 3) = 'd=' || left(split_part(file_path, '/', 2), 8)
            AND split_part(file_path, '/', 4) = 'h=' || substr(split_part(file_path, '/', 2), 9, 2), false)) AS paths_ok,
       bool_and(lo = 1 AND hi = n AND nd = n) AS numbering_ok
FROM per_file GROUP BY 1"""


def unknown_dept_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose department key (exact text) appears nowhere in the department log."""
    known, _ = broadcast_if_small(
        tables.dept_versions(spark, root).select("deptno").distinct()
    )
    f = _feed(spark, root).where(F.col("deptno").isNotNull())
    return f.join(known, "deptno", "left_anti").select("line_id", "deptno")


UNKNOWN_DEPT_LINES_SQL = f"""WITH {FEED_LINES_SQL}
SELECT line_id, deptno FROM feed
WHERE deptno IS NOT NULL AND deptno NOT IN (SELECT deptno FROM dept_versions)"""

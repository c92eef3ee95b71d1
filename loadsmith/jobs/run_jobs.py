"""Jobs over the run log: last attempts and which load stamps must be loaded again."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.jobs.feed_profile import validate_staged_loads
from loadsmith.jobs.feed_sql import TYPED_FEED_SQL
from loadsmith.operators import runs
from loadsmith.plans import cleanup, ledger
from loadsmith.session import run_dir
from loadsmith.sinks.text import sink_overwrite_partitions
from loadsmith.sources import tables

LOAD_JOB = "load"


def load_attempt_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the last attempt of each job on each load stamp."""
    return runs.last_attempts(tables.load_runs(spark, root))


_LAST_SQL = """
last AS (
    SELECT job, load_stamp, attempt, status, started_at, ended_at FROM (
        SELECT *, row_number() OVER (PARTITION BY job, load_stamp ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
        FROM load_runs
    ) WHERE rn = 1
),
n_att AS (SELECT job, load_stamp, count(DISTINCT attempt)::BIGINT AS n_attempts FROM load_runs GROUP BY 1, 2)"""

LOAD_ATTEMPT_STATUS_SQL = f"""WITH {_LAST_SQL}
SELECT l.job, l.load_stamp, n.n_attempts, l.attempt AS last_attempt, l.status AS last_status,
       l.started_at AS last_started, l.ended_at AS last_ended, coalesce(l.status = 'succeeded', false) AS done
FROM last l JOIN n_att n USING (job, load_stamp)"""


def stamp_line_counts(emp_lines: DataFrame) -> DataFrame:
    """Lines per load stamp of the staged feed."""
    return emp_lines.groupBy(paths.load_stamp("file_path").alias("load_stamp")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def last_successful_ends(load_runs: DataFrame) -> DataFrame:
    """Per stamp with a successful load: when the last one ended."""
    done = load_runs.where((F.col("job") == LOAD_JOB) & (F.col("status") == runs.SUCCEEDED))
    return done.groupBy("load_stamp").agg(F.max("ended_at").alias("last_ok_end"))


def stamps_needing_reload(emp_lines: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Stamps with lines received after their last successful load."""
    lines = emp_lines.select(paths.load_stamp("file_path").alias("load_stamp"), "received_at")
    late = F.col("received_at") > F.col("last_ok_end")
    return (
        lines.join(last_successful_ends(load_runs), "load_stamp")
        .groupBy("load_stamp", "last_ok_end")
        .agg(F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_late") > 0)
    )


LATE_STAMP_RELOADS_SQL = """
WITH ok AS (
    SELECT load_stamp, max(ended_at) AS last_ok_end FROM load_runs
    WHERE job = 'load' AND status = 'succeeded' GROUP BY 1
)
SELECT l.load_stamp, ok.last_ok_end, count(*) FILTER (WHERE l.received_at > ok.last_ok_end)::BIGINT AS n_late,
       count(*)::BIGINT AS n_lines
FROM (SELECT split_part(file_path, '/', 2) AS load_stamp, received_at FROM emp_lines) l
JOIN ok USING (load_stamp)
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE l.received_at > ok.last_ok_end) > 0"""


def restart_plan(emp_lines: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per stamp of the feed: its lines, last load attempt and status, and whether to reload."""
    last = runs.last_attempts(load_runs.where(F.col("job") == LOAD_JOB)).select(
        "load_stamp", "last_attempt", "last_status", "done"
    )
    return stamp_line_counts(emp_lines).join(last, "load_stamp", "left").select(
        "load_stamp",
        "n_lines",
        "last_attempt",
        "last_status",
        (~F.coalesce(F.col("done"), F.lit(False))).alias("reload"),
    )


LOAD_RESTART_PLAN_SQL = f"""WITH {_LAST_SQL},
stamps AS (SELECT split_part(file_path, '/', 2) AS load_stamp, count(*)::BIGINT AS n_lines FROM emp_lines GROUP BY 1)
SELECT s.load_stamp, s.n_lines, l.attempt AS last_attempt, l.status AS last_status,
       NOT coalesce(l.status = 'succeeded', false) AS reload
FROM stamps s LEFT JOIN (SELECT * FROM last WHERE job = 'load') l USING (load_stamp)"""


def write_stamps(lines: DataFrame, table: str) -> None:
    """Load lines into a table partitioned by ``load_stamp``; the stamps among them are replaced, others stay."""
    sink_overwrite_partitions(lines.withColumn("load_stamp", paths.load_stamp("file_path")), table, ["load_stamp"])


def reload_stamps(lines: DataFrame, stamps: DataFrame, load_runs: DataFrame, table: str, log: str) -> None:
    """Reload whole stamps into a table partitioned by ``load_stamp`` and log one new attempt each.

    Each stamp's partition is replaced by all its lines (dynamic partition
    overwrite), so reloading a stamp twice leaves the same table.  The new
    attempts are appended to ``log``, numbered after those in ``load_runs``.
    """
    started = F.lit(datetime.now(UTC))
    chosen = stamps.select("load_stamp")
    write_stamps(lines.join(chosen, paths.load_stamp("file_path") == F.col("load_stamp"), "left_semi"), table)
    before = load_runs.where(F.col("job") == LOAD_JOB).groupBy("load_stamp").agg(F.max("attempt").alias("last"))
    (
        chosen.join(before, "load_stamp", "left")
        .select(
            F.lit(LOAD_JOB).alias("job"),
            "load_stamp",
            (F.coalesce(F.col("last"), F.lit(0)) + 1).cast("int").alias("attempt"),
            started.alias("started_at"),
            F.current_timestamp().alias("ended_at"),
            F.lit(runs.SUCCEEDED).alias("status"),
        )
        .write.mode("append")
        .parquet(log)
    )


def restart_loads(lines: DataFrame, load_runs: DataFrame, out: str) -> DataFrame:
    """Finish an interrupted series of loads in ``out/table``; the restart plan.

    The table first gets the stamps whose last attempt succeeded, as the stop
    left it.  Then the flagged stamps are loaded, with a new attempt each in
    ``out/runs``, and the table equals that of a series that never stopped.
    """
    plan = restart_plan(lines, load_runs).checkpoint(eager=True)
    done = plan.where(~F.col("reload"))
    write_stamps(lines.join(done, paths.load_stamp("file_path") == F.col("load_stamp"), "left_semi"), f"{out}/table")
    reload_stamps(lines, plan.where("reload"), load_runs, f"{out}/table", f"{out}/runs")
    return plan


def reload_late_stamps(lines: DataFrame, load_runs: DataFrame, out: str) -> DataFrame:
    """Bring stamps with late lines up to date in ``out/table``; the reloaded stamps.

    The table first gets what the successful loads found: the lines received
    until the last of them ended.  Stamps with later lines are then replaced whole.
    """
    late = stamps_needing_reload(lines, load_runs).checkpoint(eager=True)
    ends = last_successful_ends(load_runs)
    seen = (paths.load_stamp("file_path") == F.col("load_stamp")) & (F.col("received_at") <= F.col("last_ok_end"))
    write_stamps(lines.join(ends, seen, "left_semi"), f"{out}/table")
    reload_stamps(lines, late, load_runs, f"{out}/table", f"{out}/runs")
    return late


def load_restart_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stamps to load again after a stop, decided from the run log; the flagged stamps are loaded.

    A stamp needs a reload when it has no load run or its last attempt did not succeed.
    """
    return restart_loads(tables.emp_lines(spark, root), tables.load_runs(spark, root), run_dir(spark, "load_restart_plan"))


def late_stamp_reloads(spark: SparkSession, root: str) -> DataFrame:
    """Stamps with lines received after their last successful load, each reloaded whole."""
    return reload_late_stamps(tables.emp_lines(spark, root), tables.load_runs(spark, root), run_dir(spark, "late_stamp_reloads"))


def staged_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Delete the staged files of loads that are published whole; which loads stay, and why."""
    staged = cleanup.stage_loads(tables.emp_lines(spark, root), tables.load_runs(spark, root), run_dir(spark, "staged_cleanup"))
    cleanup.remove_published(staged)
    return cleanup.files_left(staged)


STAGED_CLEANUP_SQL = """
WITH loads AS (
    SELECT split_part(file_path, '/', 2) AS load_stamp, max(received_at) AS last_received_at,
           count(DISTINCT file_path)::BIGINT AS n_files
    FROM emp_lines GROUP BY 1
),
judged AS (
    SELECT l.load_stamp, last_received_at, max(started_at) AS last_publish_start, n_files
    FROM loads l LEFT JOIN load_runs r ON r.load_stamp = l.load_stamp AND job = 'publish' AND status = 'succeeded'
    GROUP BY l.load_stamp, last_received_at, n_files
)
SELECT load_stamp, last_received_at, last_publish_start,
       CASE WHEN last_publish_start IS NULL THEN 'unpublished'
            WHEN last_received_at > last_publish_start THEN 'late_lines' ELSE 'published' END AS state,
       n_files, CASE WHEN last_publish_start >= last_received_at THEN 0 ELSE n_files END AS files_left
FROM judged"""


def staged_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Run every staged load in turn: reject broken ones, quarantine bad lines, merge the rest, record the changes."""
    lines = tables.emp_lines(spark, root)
    accepted = F.coalesce(F.col("paths_ok") & F.col("numbering_ok"), F.lit(False))
    loads = validate_staged_loads(lines).select("load_stamp", "n_lines", accepted.alias("accepted")).checkpoint(eager=True)
    return ledger.run_loads(lines, loads, run_dir(spark, "staged_load_ledger"))


STAGED_LOAD_LEDGER_SQL = rf"""WITH {TYPED_FEED_SQL},
files AS (
    SELECT file_path, split_part(file_path, '/', 2) AS load_stamp, count(*) AS n,
           min(line_no) = 1 AND max(line_no) = count(*) AND count(DISTINCT line_no) = count(*)
           AND regexp_full_match(file_path, 'temp/[0-9]{{12}}/d=[0-9]{{8}}/h=[0-9]{{2}}/part-[^/]*\.txt')
           AND split_part(file_path, '/', 3) = 'd=' || left(split_part(file_path, '/', 2), 8)
           AND split_part(file_path, '/', 4) = 'h=' || substr(split_part(file_path, '/', 2), 9, 2) AS ok
    FROM emp_lines GROUP BY file_path
),
loads AS (SELECT load_stamp, bool_and(ok) AS accepted, sum(n)::BIGINT AS n_lines FROM files GROUP BY load_stamp),
bad AS (SELECT load_stamp, count(*) AS n_quarantined FROM classified WHERE reason IS NOT NULL GROUP BY load_stamp),
merged AS (
    SELECT load_stamp, empno, arg_max(struct_pack(ename, job, mgr, hiredate, sal, comm, deptno), line_id) AS r
    FROM valid JOIN loads USING (load_stamp) WHERE accepted GROUP BY load_stamp, empno
),
compared AS (
    SELECT load_stamp, r, lag(r) OVER w AS old, row_number() OVER w = 1 AS is_new
    FROM merged WINDOW w AS (PARTITION BY empno ORDER BY load_stamp)
),
changes AS (
    SELECT load_stamp, count(*) FILTER (WHERE is_new) AS n_inserted,
           count(*) FILTER (WHERE NOT is_new AND r IS DISTINCT FROM old) AS n_updated,
           count(*) FILTER (WHERE NOT is_new AND r IS NOT DISTINCT FROM old) AS n_unchanged
    FROM compared GROUP BY load_stamp
)
SELECT load_stamp, accepted, n_lines, CASE WHEN accepted THEN coalesce(n_quarantined, 0) ELSE 0 END::BIGINT AS n_quarantined,
       coalesce(n_inserted, 0)::BIGINT AS n_inserted, coalesce(n_updated, 0)::BIGINT AS n_updated,
       coalesce(n_unchanged, 0)::BIGINT AS n_unchanged,
       sum(coalesce(n_inserted, 0)) OVER (ORDER BY load_stamp)::BIGINT AS table_rows
FROM loads LEFT JOIN bad USING (load_stamp) LEFT JOIN changes USING (load_stamp)"""


def compaction_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Runs that were active while a compaction was replacing files, since readers can then miss or double rows."""
    return runs.compaction_conflicts(tables.load_runs(spark, root))


COMPACTION_CONFLICTS_SQL = """
WITH runs AS (
    SELECT min(run_id) AS run_id, job, started_at, ended_at FROM load_runs
    WHERE ended_at IS NOT NULL GROUP BY job, load_stamp, attempt, started_at, ended_at, status
)
SELECT a.run_id AS compact_run_id, b.run_id AS other_run_id, b.job AS other_job,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
FROM runs a JOIN runs b ON a.job = 'compact' AND a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
WHERE b.job <> 'compact' OR a.run_id < b.run_id"""

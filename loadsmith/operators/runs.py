"""The job run log: last attempt per job and load stamp.

Rows equal in everything but ``run_id`` are one attempt recorded twice.  The
last attempt is the greatest ``attempt``; rows sharing it are ordered by
``started_at`` and then ``run_id``, so duplicates never change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SUCCEEDED = "succeeded"


def last_attempts(runs: DataFrame) -> DataFrame:
    """Per (job, load_stamp): n_attempts, last_attempt, last_status, last_started, last_ended, done.

    One aggregate computes both the distinct attempt count and the last row,
    so the log is shuffled once.
    """
    last = F.max_by(
        F.struct("attempt", "status", "started_at", "ended_at"),
        F.struct("attempt", "started_at", "run_id"),
    )
    return (
        runs.groupBy("job", "load_stamp")
        .agg(F.count_distinct("attempt").alias("n_attempts"), last.alias("_last"))
        .select(
            "job",
            "load_stamp",
            "n_attempts",
            F.col("_last.attempt").alias("last_attempt"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.started_at").alias("last_started"),
            F.col("_last.ended_at").alias("last_ended"),
            F.coalesce(F.col("_last.status") == SUCCEEDED, F.lit(False)).alias("done"),
        )
    )


COMPACT_JOB = "compact"
#: Runs are compared within slices of this many seconds.
SLICE_SECONDS = 3600


def compaction_conflicts(load_runs: DataFrame) -> DataFrame:
    """Pairs of a compaction and another run that were active at the same time.

    Returns compact_run_id, other_run_id, other_job, overlap_start and
    overlap_end.  Rows that differ only in ``run_id`` are one run, and runs
    without an end are left out.  Two compactions form one pair, led by the
    smaller id.  Time is cut into slices and runs meet in the slice where the
    later of the two starts, so each pair is found once, by an ordinary join.
    """
    columns = [c for c in load_runs.columns if c != "run_id"]
    runs = load_runs.groupBy(*columns).agg(F.min("run_id").alias("run_id")).where(F.col("ended_at").isNotNull())
    start, end = (F.floor(F.unix_micros(c) / (SLICE_SECONDS * 1_000_000)) for c in ("started_at", "ended_at"))
    runs = runs.select("run_id", "job", "started_at", "ended_at", start.alias("first"), F.explode(F.sequence(start, end)).alias("slice"))
    a, b = runs.where(F.col("job") == COMPACT_JOB).alias("a"), runs.alias("b")
    meet = (
        (F.col("a.slice") == F.col("b.slice")) & (F.col("a.slice") == F.greatest("a.first", "b.first"))
        & (F.col("a.started_at") < F.col("b.ended_at")) & (F.col("b.started_at") < F.col("a.ended_at"))
        & ((F.coalesce("b.job", F.lit("")) != COMPACT_JOB) | (F.col("a.run_id") < F.col("b.run_id")))
    )
    return a.join(b, meet).select(
        F.col("a.run_id").alias("compact_run_id"), F.col("b.run_id").alias("other_run_id"), F.col("b.job").alias("other_job"),
        F.greatest("a.started_at", "b.started_at").alias("overlap_start"), F.least("a.ended_at", "b.ended_at").alias("overlap_end"),
    )

"""Removing staged files once their load is published whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.operators.runs import SUCCEEDED
from loadsmith.sinks.files import write_named_files
from loadsmith.sinks.fs import FileSystem
from loadsmith.sources.inventory import scan_file_inventory

PUBLISH_JOB = "publish"
#: First folder of every staged file's path; the load stamp follows.
STAGING = "temp"


def publish_states(emp_lines: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per staged load: last_received_at, last_publish_start, state and n_files.

    ``published`` loads had all their lines when their last successful
    publish began; ``late_lines`` ones got more since; the others are
    ``unpublished``.
    """
    files = emp_lines.groupBy("file_path").agg(F.max("received_at").alias("received_at"))
    loads = files.groupBy(paths.load_stamp("file_path").alias("load_stamp")).agg(
        F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("n_files")
    )
    done = load_runs.where((F.col("job") == PUBLISH_JOB) & (F.col("status") == SUCCEEDED))
    starts = done.groupBy("load_stamp").agg(F.max("started_at").alias("last_publish_start"))
    state = (
        F.when(F.col("last_publish_start").isNull(), "unpublished")
        .when(F.col("last_received_at") > F.col("last_publish_start"), "late_lines")
        .otherwise("published")
    )
    return loads.join(starts, "load_stamp", "left").select(
        "load_stamp", "last_received_at", "last_publish_start", state.alias("state"), "n_files"
    )


@dataclass(frozen=True)
class StagedLoads:
    """The feed's files as this run has written them below ``root``, with the publish state of every load."""

    root: str
    states: DataFrame


def stage_loads(emp_lines: DataFrame, load_runs: DataFrame, root: str) -> StagedLoads:
    """Write the feed's files below ``root``."""
    states = publish_states(emp_lines, load_runs).checkpoint(eager=True)
    write_named_files(emp_lines.select("file_path", "line_no", "value"), root, "file_path", "line_no")
    return StagedLoads(root, states)


def remove_published(staged: StagedLoads) -> int:
    """Delete the folders of loads that are published whole; returns how many there were.

    A load is one folder, so nothing is listed.  Called again it finds none.
    """
    fs = FileSystem(staged.states.sparkSession, staged.root)
    published = staged.states.where(F.col("state") == "published").select("load_stamp")
    return sum(fs.delete(f"{staged.root}/{STAGING}/{r.load_stamp}", recursive=True) for r in published.toLocalIterator())


def files_left(staged: StagedLoads) -> DataFrame:
    """The states with ``files_left``, counted in the folder."""
    spark = staged.states.sparkSession
    left = scan_file_inventory(spark, staged.root, glob=None).groupBy(paths.segment("partition", 2).alias("load_stamp")).agg(
        F.count(F.lit(1)).alias("files_left")
    )
    return staged.states.join(left, "load_stamp", "left").fillna(0, ["files_left"])

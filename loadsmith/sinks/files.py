"""Named-file sinks: write each group of lines as one file with a chosen relative name.

Spark's writers name files themselves, so these sinks write every
group as exactly one file into a run-unique staging folder (dealt by
the target name, sorted by the line order), then move each staged file to
its name.  Staging folders live in a sibling folder ``<root>.staging``, so the
output tree never holds markers or engine-named files.

All moves and removals of a run are first written by Spark as a table, the
journal, which counts once it has been renamed into place.  It is then applied
in tasks where these can reach the files, else in portions, so the Spark driver holds a
few thousand paths at a time however many files a run has.  A run that stops part-way leaves its journal, and the
next run on the same output finishes it before it starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.sinks.fs import FileSystem
from loadsmith.sources.small_files import apply_steps, write_small_files

_TARGET = "_target"
#: Moves to the same name take place in the order of their turns, so the last one stays.
TURN = "turn"
# Staging folders are private to one run and used only after their job succeeds, so task
# outputs may be committed straight into them (the quicker file committer algorithm).
FAST_COMMIT = "mapreduce.fileoutputcommitter.algorithm.version"
JOURNAL = "journal"
#: Files moved or removed between two reads of the journal.
PORTION = 4096
#: Journals with more steps than this are applied by tasks, if these can reach the files.
DEALT = 2048


def staging_home(root: str) -> str:
    return root.rstrip("/") + ".staging"


def new_run(root: str) -> str:
    """A fresh folder for what one run on ``root`` stages."""
    return f"{staging_home(root)}/{uuid.uuid4().hex}"


def recover(spark: SparkSession, root: str) -> int:
    """Finish the journals that earlier runs on ``root`` left behind; returns how many there were."""
    fs = FileSystem(spark, root)
    journals = fs.glob_paths(f"{staging_home(root)}/*/{JOURNAL}")
    for journal in journals:
        run = journal.rsplit("/", 1)[0]
        apply_journal(spark, fs, run, resuming=True)
        fs.delete(run, recursive=True)
    return len(journals)


def _portions(steps: DataFrame) -> Iterator[list]:
    rows = steps.toLocalIterator()
    while portion := list(islice(rows, PORTION)):
        yield portion


def apply_journal(spark: SparkSession, fs: FileSystem, run: str, resuming: bool = False) -> None:
    """Move every ``src`` of a run's journal to its ``dst``, replacing what is there, then remove those without one.

    Several files for one ``dst`` replace each other in the order of their turns.  When resuming an earlier run, steps whose ``src`` is gone were already done.
    """
    steps = spark.read.schema(f"src string, dst string, {TURN} int").parquet(f"{run}/{JOURNAL}")
    moved, removed = steps.where(F.col("dst").isNotNull()), steps.where(F.col("dst").isNull())
    n, turns = steps.agg(F.count(F.lit(1)), F.max(TURN)).first()
    if fs.is_local and n > DEALT:
        apply_steps(moved, resuming)
        apply_steps(removed, resuming)
        return
    for portion in _portions(moved.orderBy(TURN) if turns else moved):
        fs.rename_all([(s.src, s.dst) for s in portion], resuming)
    for portion in _portions(removed.select("src")):
        fs.delete_all([s.src for s in portion], must_exist=not resuming)


def commit(steps: DataFrame, run: str, root: str) -> None:
    """Record the steps (src, dst and, if names are used repeatedly, turn) of a run, apply them and remove the run's folder.

    Once the journal is in place a stop at any later point is finished by
    :func:`recover`; before that, nothing in the output has changed.
    """
    fs = FileSystem(steps.sparkSession, root)
    turn = F.coalesce(TURN, F.lit(0)) if TURN in steps.columns else F.lit(0)
    steps.select("src", "dst", turn.cast("int").alias(TURN)).write.parquet(f"{run}/{JOURNAL}.tmp")
    fs.rename(f"{run}/{JOURNAL}.tmp", f"{run}/{JOURNAL}")
    apply_journal(steps.sparkSession, fs, run)
    fs.delete(run, recursive=True)


def moves(files: DataFrame) -> DataFrame:
    """Journal steps from columns ``src`` and ``dst``."""
    return files.select("src", "dst")


def removals(files: DataFrame, path: str = "path") -> DataFrame:
    """Journal steps that remove the files at ``path``."""
    return files.select(F.col(path).alias("src"), F.lit(None).cast("string").alias("dst"))


def stage_small_files(lines: DataFrame, run: str) -> DataFrame:
    """Write lines (value, _target) that are dealt and sorted already below ``run``, where tasks can reach it."""
    spark = lines.sparkSession
    write_small_files(lines, FileSystem(spark, run).qualify(f"{run}/data")).write.parquet(f"{run}/staged")
    return spark.read.schema(f"src string, {_TARGET} string").parquet(f"{run}/staged")


def stage_named_files(df: DataFrame, run: str, target_col: str, order: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Write one file per distinct target below ``run``, lines in the given order; where each lies: src, _target.

    Rows are hash-shuffled by target so each target is written by one task;
    within a task rows are sorted by target then order, which is the order
    the writers need.  Targets that end in ``.gz`` are compressed.
    """
    spark = df.sparkSession
    # Rows without a target go where Spark's partitioned writer puts them.
    target = F.coalesce(F.nullif(F.col(target_col), F.lit("")), F.lit(paths.NULL_VALUE))
    places = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]
    # An explicit partition count keeps the writers parallel: adaptive execution
    # would otherwise merge small shuffle partitions into one task.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(rows: DataFrame) -> DataFrame:
        out = rows.select(F.col(value).alias("value"), target.alias(_TARGET), *places).repartition(n, F.col(_TARGET))
        return out.sortWithinPartitions(_TARGET, *[f"_order{i}" for i in range(len(order))]).select("value", _TARGET)

    stage = f"{run}/data"
    if FileSystem(spark, run).is_local:
        return stage_small_files(dealt(df), run)
    packed = F.coalesce(target.endswith(".gz"), F.lit(False))
    for rows, compression in ((df.where(~packed), "none"), (df.where(packed), "gzip")):
        if compression == "none" or not rows.isEmpty():
            writer = dealt(rows).write.mode("append").format("text").option("lineSep", "\n").option("compression", compression)
            writer.option(FAST_COMMIT, "2").partitionBy(_TARGET).save(stage)
    return staged_files(spark, stage)


def staged_files(spark: SparkSession, stage: str, key: str = _TARGET) -> DataFrame:
    """``src`` and directory value (``key``) of every file that Spark wrote into ``stage``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage)
    value = F.substring_index(paths.directory("path"), f"/{key}=", -1)
    return found.select(F.col("path").alias("src"), paths.plain_path(value).alias(key))


def write_named_files(
    df: DataFrame,
    root: str,
    target_col: str,
    order_col: str | None = None,
    value: str = "value",
    names: DataFrame | None = None,
    outdated: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write every distinct ``target_col`` value as the file ``root/<target>``, compressed if it ends in ``.gz``.

    With ``names`` (target, name) a target is only a file's identity, and the file
    gets that name when it is moved into place.  Several targets may get the same
    name if ``names`` tells their ``turn``: each replaces the one before.

    Existing files with those names are replaced; other files under ``root``
    stay.  ``outdated``, given the final paths (``dst``), may return the ``path``
    of further files to delete in the same commit, for example surplus files of an
    earlier, larger write.
    """
    spark = df.sparkSession
    recover(spark, root)
    fs = FileSystem(spark, root)
    fs.mkdirs(root)
    run = new_run(root)
    staged = stage_named_files(df, run, target_col, [order_col] if order_col else [], value)
    if names is not None:
        staged = staged.join(names.withColumnRenamed("target", _TARGET), _TARGET).withColumn(_TARGET, F.col("name"))
    turn = [TURN] if TURN in staged.columns else []
    finals = staged.select("src", F.concat(F.lit(fs.qualify(root).rstrip("/") + "/"), _TARGET).alias("dst"), *turn)
    steps = finals if outdated is None else finals.unionByName(removals(outdated(finals)), allowMissingColumns=True)
    commit(steps, run, root)

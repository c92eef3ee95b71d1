"""Line-oriented text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions.feed import line_text
from loadsmith.functions.paths import plain_path
from loadsmith.session import materialize
from loadsmith.sinks.fs import FileSystem
from loadsmith.sources.small_files import LARGE, list_small_files, read_small_files


def scan_text(
    spark: SparkSession, paths: str | list[str], glob: str | None = None, with_path: bool = False
) -> DataFrame:
    """One row per line of the files under ``paths`` (``value``).

    ``glob`` filters file names (for example ``part-*``); ``with_path`` adds the
    file each line came from as ``path``.  Large files are split across tasks.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(paths if isinstance(paths, list) else [paths])
    if with_path:
        df = df.select("value", plain_path("_metadata.file_path").alias("path"))
    return df


def _small_and_large(spark: SparkSession, folders: list[str], glob: str | None) -> tuple[DataFrame | None, list[str]]:
    """The small files below some folders, if tasks can open them, and what is left for Spark's reader.

    The files are those present now, whenever their lines are read.
    """
    if not FileSystem(spark, folders[0]).is_local:
        return None, folders
    files = materialize(list_small_files(spark, folders, glob), "found-files")
    unpacked = F.when(F.col("path").endswith(".gz"), 8 * F.col("length")).otherwise(F.col("length"))
    return files.where(unpacked < LARGE), [file.path for file in files.where(unpacked >= LARGE).select("path").toLocalIterator()]


def _spark_lines(spark: SparkSession, found: list[str], glob: str | None) -> DataFrame:
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(found).select(
        "value",
        plain_path("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("at"),  # consecutive within a split, which one task reads in order
    )


def scan_tree(spark: SparkSession, folders: str | list[str], glob: str | None = None) -> DataFrame:
    """Every line below the folders, as stored, with its file's path and size; ``at`` grows along each file's lines."""
    small, large = _small_and_large(spark, [folders] if isinstance(folders, str) else folders, glob)
    columns = ["value", "path", "length", "at"]
    if small is None:
        return _spark_lines(spark, large, glob).select(columns)
    lines = read_small_files(small).withColumn("at", F.monotonically_increasing_id()).select(columns)
    return lines.unionByName(_spark_lines(spark, large, glob).select(columns)) if large else lines


def scan_lines_with_position(
    spark: SparkSession, root: str, glob: str | None = None, folders: list[str] | None = None, as_stored: bool = False
) -> DataFrame:
    """Read every file below ``root``, or only below some of its ``folders``, as rows (file_path, line_no, value).

    ``file_path`` is relative to ``root`` and ``line_no`` is the 1-based
    position of the line in its file.  Large files are split across tasks:
    lines are numbered within each split, and the line counts of the splits
    before it are added.  Lines end at ``\\n`` and lose one trailing carriage
    return, unless wanted ``as_stored``.  Empty lines are rows; the newline that ends the last line does not
    start another.
    """
    small, large = _small_and_large(spark, folders or [root], glob)
    numbered = None if small is None else read_small_files(small).select("path", "line_no", "value")
    if large:
        split = ["path", "split_start"]
        lines = _spark_lines(spark, large, glob)
        splits = lines.groupBy(*split).agg(F.min("at").alias("first_id"), F.count(F.lit(1)).alias("n"))
        earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
        starts = splits.select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("shift"))
        rest = lines.join(starts, split).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "value")
        numbered = rest if numbered is None else numbered.unionByName(rest)
    prefix = _qualified_prefix(spark, root)
    path = F.col("path")
    return numbered.select(
        F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path).alias("file_path"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("value") if as_stored else line_text("value").alias("value"),
    )


def _qualified_prefix(spark: SparkSession, root: str) -> str:
    """The fully qualified form of ``root`` followed by a slash, as Spark reports file paths."""
    return FileSystem(spark, root).qualify(root).rstrip("/") + "/"

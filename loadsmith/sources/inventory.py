"""File inventories of real folders as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.session import materialize
from loadsmith.sinks.fs import FileSystem
from loadsmith.sources.small_files import list_small_files


def list_files(spark: SparkSession, folders: str | list[str], glob: str | None = None) -> DataFrame:
    """path and length of every visible file below one or several folders, zero-byte files too.

    Tasks walk folders on a disk that they share.  Elsewhere Spark's file index
    lists the folders, in parallel tasks when there are many,
    and only each file's path and length are read, never its bytes.  Reads leave out
    zero-byte files, though the index knows them: when it has more files than were
    read, those missing are added.  Markers and hidden files (``_SUCCESS``,
    ``.crc``) are left out; ``glob`` filters file names.
    """
    if FileSystem(spark, folders if isinstance(folders, str) else folders[0]).is_local:
        return materialize(list_small_files(spark, [folders] if isinstance(folders, str) else folders, glob), "found-files")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    found = reader.load(folders).select("path", "length")
    if found.count() == len(found._jdf.inputFiles()):
        return found
    # The index writes an empty host as three slashes, the read path as one.
    name = F.regexp_replace(paths.plain_path("path"), r"^([\w+.-]+):///", "$1:/")
    known = spark.createDataFrame([(file,) for file in found.inputFiles()], "path string").select(name.alias("path"))
    return found.unionByName(known.join(found, "path", "left_anti").select("path", F.lit(0).cast("bigint").alias("length")))


def scan_file_inventory(spark: SparkSession, root: str, glob: str | None = "part-*") -> DataFrame:
    """Data files below ``root``: partition (directory relative to root), path, name, length."""
    prefix = FileSystem(spark, root).qualify(root).rstrip("/") + "/"
    p = F.col("path")
    rel = F.when(p.startswith(prefix), F.substr(p, F.lit(len(prefix) + 1))).otherwise(p)
    return list_files(spark, root, glob).select(
        paths.directory(rel).alias("partition"), "path", paths.file_name(p).alias("name"), "length"
    )

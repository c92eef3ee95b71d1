"""Data-quality operators over feed lines: empty fields, complete rows, one-pass metrics.

An empty field is the empty string; spaces and the text ``NULL`` are values.
A line is complete when none of its fields is empty (see
:mod:`loadsmith.functions.feed` for how a line is split).  Counts are sums of
per-row numbers, so they aggregate map-side and never depend on how many
times a result is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadsmith.functions import feed
from loadsmith.functions.paths import load_stamp


def with_feed_columns(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the derived feed columns: line, fields, n_fields, n_empty, complete.

    Columns a query does not use are pruned away by the optimizer.
    """
    with_line = df.select("*", feed.line_text(value).alias("line"))
    split = with_line.select("*", feed.split_fields(F.col("line")).alias("fields"))
    return (
        split.withColumn("n_fields", F.size("fields"))
        .withColumn("n_empty", feed.n_empty_fields("fields"))
        .withColumn("complete", F.col("n_empty") == 0)
    )


def with_keys(df: DataFrame) -> DataFrame:
    """Add the routing keys of a feed line as text: deptno (field 8), hiredate (field 5), load_stamp."""
    return (
        df.withColumn("deptno", feed.key_field("fields", 8))
        .withColumn("hiredate", feed.key_field("fields", 5))
        .withColumn("load_stamp", load_stamp("file_path"))
    )


def filter_complete_rows(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep the rows whose line has no empty field; the stored value is unchanged."""
    return df.where(feed.is_complete(feed.feed_fields(value)))


def quality_counts(prepared: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n_lines, n_empty_fields and n_complete, overall or per group of ``by``."""
    aggs = [
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_fields"),
        F.count_if(F.col("complete")).alias("n_complete"),
    ]
    return prepared.groupBy(*by).agg(*aggs)


def count_empty_fields(df: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Empty fields (not rows): a line with two empty fields adds two."""
    p = with_feed_columns(df, value)
    return p.groupBy(*by).agg(F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_fields"))


def count_complete_rows(df: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Rows with no empty field."""
    p = with_feed_columns(df, value)
    return p.groupBy(*by).agg(F.count_if(F.col("complete")).alias("n_complete"))


def observe_completeness(df: DataFrame, sink, value: str = "value") -> dict:
    """Write the complete lines through ``sink`` and count in the same scan.

    ``sink`` is called with the filtered DataFrame and must run one action
    (a write).  The counts are collected as observed metrics of that action,
    so the input is read once and the counts do not change however often the
    output is read again.  Returns ``n_lines``, ``n_empty_fields`` and
    ``n_complete``.
    """
    p = with_feed_columns(df, value)
    obs = Observation()
    observed = p.observe(
        obs,
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_fields"),
        F.count_if(F.col("complete")).alias("n_complete"),
    )
    sink(observed.where(F.col("complete")).select(*df.columns))
    return obs.get


def empty_fields_by_position(prepared: DataFrame, by: Sequence[str], n_positions: int = 8) -> DataFrame:
    """Per group and position 1..n: how many lines have that field empty or absent.

    Each line contributes one small row per position through an inline
    array, and the counts aggregate map-side.  Only (group, position) pairs
    seen in at least one line are reported, which is every position of every
    group present.
    """
    positions = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                (feed.field("fields", i) == "").cast("int").alias("e"),
                (F.col("n_fields") < i).cast("int").alias("a"),
            )
            for i in range(1, n_positions + 1)
        ]
    )
    return (
        prepared.select(*by, F.inline(positions))
        .groupBy(*by, "position")
        .agg(
            F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("n_empty"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_absent"),
        )
    )


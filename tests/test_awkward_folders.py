"""Compaction, publishing, parsing and lookups on inputs with awkward names and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadsmith.functions.feed import parse_delimited
from loadsmith.operators.joins import join_broadcast_lookup


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f[0] not in "._")


def test_an_absent_file_to_remove_raises(spark, scratch):
    from loadsmith.sinks.fs import FileSystem

    _write(f"{scratch}/a", "x")
    with pytest.raises(FileNotFoundError):
        FileSystem(spark, scratch).delete_all([f"{scratch}/a", f"{scratch}/b"], must_exist=True)


def _staged(spark, stamp, hour=None):
    path = f"temp/{stamp}/d={stamp[:8]}/h={hour or stamp[8:10]}/part-r-00000.txt"
    return spark.createDataFrame([(path, 1, stamp)], "file_path string, line_no int, value string")


def test_trailing_fields_go_for_every_separator(spark):
    lines = spark.createDataFrame([("a,b,,",), (",,",), ("",), ("a||b||||",)], "value string")
    assert [r.fields for r in parse_delimited(lines.limit(3), sep=",").collect()] == [["a", "b"], [], [""]]
    assert [r.fields for r in parse_delimited(lines, sep=",", keep_trailing=True).collect()][0] == ["a", "b", "", ""]
    assert parse_delimited(lines.where(F.col("value").contains("|")), sep="||").first().fields == ["a", "b"]


def test_a_lookup_matches_at_most_once(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    lookup = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "x", 1), (None, "n", 1), (None, "m", 1)], "k int, name string, at int")
    assert sorted(r.name for r in join_broadcast_lookup(fact, lookup, ["k"], order_by=["at"]).collect()) == ["new", "x"]
    with pytest.raises(ValueError):
        join_broadcast_lookup(fact, lookup, ["k"])

"""File layouts written by the sinks, checked on disk."""

from __future__ import annotations

import gzip
import os

import pytest

from loadsmith.sinks import files
from loadsmith.sinks.files import recover, staging_home, write_named_files
from loadsmith.sinks.fs import FileSystem


def test_named_files_keep_line_order_and_replace(spark, scratch):
    root = f"{scratch}/named"
    rows = [("d=1/a.txt", n, f"a{n}") for n in range(1, 60)] + [("d=2/b c.txt", n, f"b{n}") for n in range(1, 4)]
    df = spark.createDataFrame(rows, "target string, line_no int, value string").repartition(5)
    write_named_files(df, root, "target", "line_no")
    with open(f"{root}/d=1/a.txt") as fh:
        assert fh.read().splitlines() == [f"a{n}" for n in range(1, 60)]
    with open(f"{root}/d=2/b c.txt") as fh:
        assert fh.read().splitlines() == ["b1", "b2", "b3"]
    write_named_files(spark.createDataFrame([("d=1/a.txt", 1, "only")], df.schema), root, "target", "line_no")
    with open(f"{root}/d=1/a.txt") as fh:
        assert fh.read().splitlines() == ["only"]
    assert os.path.exists(f"{root}/d=2/b c.txt")


def _visible(folder):
    """File names without the hidden checksum files that the local file system keeps beside them."""
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


def test_a_stop_in_any_portion_is_finished_on_rerun(spark, scratch, monkeypatch):
    rows = [(f"f{i}.txt", 1, f"new {i}") for i in range(7)]
    df = spark.createDataFrame(rows, "target string, line_no int, value string")
    old = spark.createDataFrame([("f0.txt", 1, "old 0"), ("stale.txt", 1, "stale")], df.schema)
    monkeypatch.setattr(files, "PORTION", 2)
    for stop_at in range(5):  # four portions of moves, one of removals
        root = f"{scratch}/named-{stop_at}"
        write_named_files(old, root, "target", "line_no")
        stale = spark.createDataFrame([(f"{root}/stale.txt",)], "path string")
        done = []

        def stopping(real):
            def step(self, steps, *args, **kwargs):
                if len(done) == stop_at:
                    raise RuntimeError("stopped")  # a simulated stop
                done.append(1)
                return real(self, steps, *args, **kwargs)

            return step

        with monkeypatch.context() as patched:
            patched.setattr(FileSystem, "rename_all", stopping(FileSystem.rename_all))
            patched.setattr(FileSystem, "delete_all", stopping(FileSystem.delete_all))
            with pytest.raises(RuntimeError, match="stopped"):
                write_named_files(df, root, "target", "line_no", outdated=lambda finals, stale=stale: stale)
        assert recover(spark, root) == 1
        assert _visible(root) == sorted(r[0] for r in rows)
        assert sorted(r.value for r in spark.read.text(root).collect()) == sorted(r[2] for r in rows)
        assert recover(spark, root) == 0 and os.listdir(staging_home(root)) == []


def test_compressed_targets_are_written_compressed(spark, scratch):
    rows = [("a/x.txt.gz", n, f"line {n}") for n in range(1, 40)] + [("a/y.txt", 1, "plain")]
    write_named_files(spark.createDataFrame(rows, "target string, line_no int, value string"), scratch, "target", "line_no")
    with gzip.open(f"{scratch}/a/x.txt.gz", "rt") as fh:
        assert fh.read().splitlines() == [f"line {n}" for n in range(1, 40)]
    assert _visible(f"{scratch}/a") == ["x.txt.gz", "y.txt"]

"""Small files that tasks list, read, write and move themselves."""

from __future__ import annotations

import os

import pytest

from loadsmith.sinks import files
from loadsmith.sinks.fs import FileSystem
from loadsmith.sources import small_files, text
from loadsmith.sources.inventory import list_files


def test_long_journals_are_applied_by_tasks(spark, scratch, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("the paths of a long journal passed through the Spark driver")

    root = f"{scratch}/named"
    rows = [(f"d={i % 3}/f{i}.txt", n, f"{i}:{n}") for i in range(12) for n in (1, 2)]
    monkeypatch.setattr(files, "DEALT", 2, raising=False)
    monkeypatch.setattr(FileSystem, "rename_all", refuse)
    monkeypatch.setattr(FileSystem, "delete_all", refuse)
    files.write_named_files(spark.createDataFrame(rows, "target string, line_no int, value string"), root, "target", "line_no")
    got = {(r.file_path, r.line_no, r.value) for r in text.scan_lines_with_position(spark, root).collect()}
    assert got == set(rows)
    assert os.listdir(files.staging_home(root)) == []


def test_spark_reads_what_tasks_wrote_with_its_checksums(spark, scratch):
    # Long enough for several checksums, with an empty line, a missing value and text of other scripts.
    values = ["x" * 700, "", None, "子秋明", "tail\r"]
    rows = [("a.txt", n, v) for n, v in enumerate(values)] + [("b.txt.gz", n, v) for n, v in enumerate(values)]
    files.write_named_files(spark.createDataFrame(rows, "target string, line_no int, value string"), scratch, "target", "line_no")
    assert os.path.exists(f"{scratch}/.a.txt.crc") and os.path.exists(f"{scratch}/.b.txt.gz.crc")
    for name in ("a.txt", "b.txt.gz"):
        back = spark.read.option("lineSep", "\n").text(f"{scratch}/{name}").collect()
        assert [r.value for r in back] == [v or "" for v in values]


def test_small_and_large_files_give_the_same_lines(spark, scratch, monkeypatch):
    root = f"{scratch}/tree"
    os.makedirs(f"{root}/k=1/_hidden")
    for name, content in {"one.txt": "a\n\nb", "two.txt": "\n" * 3, "none.txt": "", "_hidden/x.txt": "no\n", "long.txt": "line\n" * 400}.items():
        with open(f"{root}/k=1/{name}", "w") as fh:
            fh.write(content)

    def found():
        return sorted(tuple(r) for r in text.scan_lines_with_position(spark, root).collect())

    small = found()
    assert [r for r in small if r[0] == "k=1/one.txt"] == [("k=1/one.txt", 1, "a"), ("k=1/one.txt", 2, ""), ("k=1/one.txt", 3, "b")]
    assert len(small) == 406 and list_files(spark, root).count() == 4
    monkeypatch.setattr(text, "LARGE", 1000)  # now Spark's reader takes the longest file
    assert found() == small


def test_a_move_leaves_one_name_whatever_was_there(tmp_path):
    def names():
        return sorted(os.listdir(tmp_path))

    def put(name, text):
        (tmp_path / name).write_text(text)

    new, old = str(tmp_path / "new"), str(tmp_path / "old")
    for name, text in (("new", "n"), (".new.crc", "sum"), ("old", "o"), (".old.crc", "sum of o")):
        put(name, text)
    small_files.move(new, old)
    assert names() == [".old.crc", "old"] and (tmp_path / "old").read_text() == "n" and (tmp_path / ".old.crc").read_text() == "sum"
    os.link(old, new)  # as a stop within a move leaves it
    small_files.move(new, old)
    assert names() == ["old"] and (tmp_path / "old").read_text() == "n"


@pytest.mark.parametrize("dealt", [0, files.DEALT])
def test_files_for_the_same_name_replace_each_other_by_turn(spark, scratch, monkeypatch, dealt):
    monkeypatch.setattr(files, "DEALT", dealt)  # moves made by tasks, and by Spark's driver
    rows = [(f"{turn}/{name}", f"{name} {turn}", f"out-{name}.txt", turn) for turn in (3, 1, 10, 2) for name in "abcde"]
    lines = spark.createDataFrame(rows, "target string, value string, name string, turn int")
    files.write_named_files(lines, f"{scratch}/out", "target", names=lines.select("target", "name", "turn"))
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == [f"{name} 10" for name in "abcde"]

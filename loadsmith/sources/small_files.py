"""Very many small files on a disk or share that every task can open.

Hadoop's local file system starts a process for each file it creates, and Spark
plans a read of folders from one list of all files on its driver.  With hundreds
of thousands of files of a few hundred bytes each, both cost far more than the
data.  Here the tasks list, read and write such files themselves, and Spark deals
the work out.  The files are as Hadoop leaves them, each with its checksums in a
hidden file beside it, so either way can read what the other wrote.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "file:"
#: Files from this size on are left to Spark's reader, which splits them over several tasks.
LARGE = 32 << 20
FOLDERS = 256
READ_BYTES = 4 << 20
LISTED = 8192
_SUMMED = 512


def local_path(path: str) -> str:
    """The path of a ``file:`` address as tasks open it."""
    return "/" + path.removeprefix(SCHEME).lstrip("/")


def checksums(path: str) -> str:
    """The hidden file that holds a local file's checksums."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.crc"


def _rename(src: str, dst: str) -> None:
    """Rename a file, replacing what is there.

    A disk renames files between folders one at a time, whoever asks, but takes
    new links and removals from all tasks at once.
    """
    try:
        os.link(src, dst)
    except FileNotFoundError:
        raise
    except OSError:  # the name is taken, or there are no links here
        os.replace(src, dst)
    with suppress(FileNotFoundError):  # a replaced link to the same file leaves both names
        os.remove(src)


def move(src: str, dst: str) -> None:
    """Rename a file with its checksums, replacing what is there."""
    _rename(src, dst)
    try:
        _rename(checksums(src), checksums(dst))
    except FileNotFoundError:
        if os.path.exists(checksums(dst)):  # those of the replaced file
            os.remove(checksums(dst))


def remove(path: str) -> bool:
    """Delete a file with its checksums; False if there was none."""
    found = True
    for name in (path, checksums(path)):
        try:
            os.remove(name)
        except FileNotFoundError:
            found = found and name != path
    return found


def _visible(name: str) -> bool:
    return not name.startswith(".") and not (name.startswith("_") and "=" not in name)


def _entries(folder: str) -> tuple[list[os.DirEntry], list[str]]:
    """Visible files and folders in a folder."""
    with os.scandir(folder) as found:
        visible = [entry for entry in found if _visible(entry.name)]
    return [e for e in visible if e.is_file()], [e.path for e in visible if e.is_dir()]


def _list(glob: str | None, may_lack: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([SCHEME + f.path for f in held], pa.string()), pa.array([f.stat().st_size for f in held], pa.int64())], ["path", "length"])

        held = []  # of many folders, as most have few files
        for batch in batches:
            for folder, deep in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                waiting = [] if may_lack and not os.path.isdir(folder) else [folder]
                while waiting:
                    files, folders = _entries(waiting.pop())
                    waiting += folders if deep else []
                    held += [f for f in files if glob is None or fnmatchcase(f.name, glob)]
                    if len(held) >= LISTED:
                        yield rows()
                        held = []
        yield rows()

    return listed


def list_small_files(spark: SparkSession, folders: list[str], glob: str | None = None) -> DataFrame:
    """path and length of every visible file below some folders; each task walks a share of the tree."""
    top, waiting = [], [local_path(f).rstrip("/") for f in folders]
    while waiting and len(waiting) < FOLDERS:
        top += waiting
        waiting = [below for folder in waiting for below in _entries(folder)[1]]
    shares = [(folder, False) for folder in top] + [(folder, True) for folder in waiting]
    n = min(len(shares), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = spark.createDataFrame(shares, "folder string, deep boolean").repartition(n)
    return dealt.mapInArrow(_list(glob), "path string, length long")


def list_in_folders(folders: DataFrame, glob: str | None = None) -> DataFrame:
    """path and length of every visible file that lies directly in one of the folders (one column); these may be absent."""
    n = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = F.concat(F.lit("/"), F.regexp_replace(folders.columns[0], f"^({SCHEME})?/*", ""))  # as local_path
    dealt = folders.select(plain.alias("folder"), F.lit(False).alias("deep")).distinct().repartition(n, "folder")
    return dealt.mapInArrow(_list(glob, may_lack=True), "path string, length long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lines(paths: list[str], lengths: list[int], texts: list[bytes]) -> pa.RecordBatch:
        split = pc.split_pattern(pa.array([text.removesuffix(b"\n") for text in texts], pa.binary()), b"\n")
        of = pc.list_parent_indices(split).to_numpy()
        starts = split.offsets.to_numpy()[:-1]
        number = np.arange(len(of)) - starts[of] + 1
        path, length = (pa.array(column).take(pa.array(of)) for column in (paths, lengths))
        return pa.RecordBatch.from_arrays([path, length, pa.array(number), split.flatten().view(pa.string())], ["path", "length", "line_no", "value"])

    for batch in batches:
        held, size = [], 0
        for path, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            with open(local_path(path), "rb") as file:
                text = file.read()
            text = gzip.decompress(text) if path.endswith(".gz") else text
            if text:
                held.append((path, length, text))
                size += len(text)
            if size >= READ_BYTES:
                yield lines(*map(list, zip(*held, strict=True)))
                held, size = [], 0
        if held:
            yield lines(*map(list, zip(*held, strict=True)))


def read_small_files(files: DataFrame) -> DataFrame:
    """Every line of the listed files (path, length) with its number in the file; a file's lines follow each other."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "length").repartition(n).mapInArrow(_read, "path string, length long, line_no long, value string")


def _apply(resuming: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, made = resuming or TaskContext.get().attemptNumber() > 0, set()
        for batch in batches:
            for src, dst in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if dst is None:
                    done = remove(local_path(src))
                else:
                    folder = local_path(dst).rpartition("/")[0]
                    if folder not in made:
                        os.makedirs(folder, exist_ok=True)
                        made.add(folder)
                    done = os.path.exists(local_path(src))
                    if done:
                        move(local_path(src), local_path(dst))
                if not (done or again):
                    raise FileNotFoundError(f"a file to move or remove is absent: {src}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["done"])

    return applied


def apply_steps(steps: DataFrame, resuming: bool = False) -> None:
    """Move every ``src`` to its ``dst``, or remove it if it has none, in tasks; repeated steps may find it done.

    One task makes all moves to the same ``dst``, by ``turn``.
    """
    n = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = steps.repartition(n, F.coalesce("dst", "src")).sortWithinPartitions("turn")
    dealt.select("src", "dst").mapInArrow(_apply(resuming), "done long").agg(F.sum("done")).collect()


class _Output:
    """A file being written, with its checksums."""

    def __init__(self, path: str, target: str):
        self.path, self.target, self._rest = path, target, b""
        self._sums = bytearray(b"crc\0" + _SUMMED.to_bytes(4, "big"))
        self._file = open(path, "wb")
        self._packer = gzip.GzipFile("", "wb", fileobj=self, mtime=0) if target.endswith(".gz") else None

    def add(self, lines: memoryview) -> None:
        (self._packer or self).write(lines)

    def write(self, data: bytes) -> int:
        self._file.write(data)
        text = self._rest + bytes(data)
        whole = len(text) - len(text) % _SUMMED
        for at in range(0, whole, _SUMMED):
            self._sums += crc32(text[at : at + _SUMMED]).to_bytes(4, "big")
        self._rest = text[whole:]
        return len(data)

    def flush(self) -> None:
        self._file.flush()

    def close(self) -> None:
        if self._packer:
            self._packer.close()
        self._file.close()
        if self._rest:
            self._sums += crc32(self._rest).to_bytes(4, "big")
        with open(checksums(self.path), "wb") as file:
            file.write(self._sums)


def _write(stage: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = f"{stage}/{uuid.uuid4().hex}"  # an attempt's own, so that a repeated task disturbs nothing
        os.makedirs(folder)
        output, n = None, 0

        def rows(done: list[_Output]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([SCHEME + o.path for o in done], pa.string()), pa.array([o.target for o in done], pa.string())], ["src", "_target"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            lines, done = batch.column(0).cast(pa.large_binary()), []
            ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
            data, runs = memoryview(lines.buffers()[2]), pc.run_end_encode(batch.column(1))
            start = 0
            for target, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if output is None or output.target != target:
                    if output is not None:
                        output.close()
                        done.append(output)
                    output, n = _Output(f"{folder}/{n}", target), n + 1
                output.add(data[ends[start] : ends[end]])
                start = end
            yield rows(done)
        if output is not None:
            output.close()
            yield rows([output])

    return written


def write_small_files(lines: DataFrame, stage: str) -> DataFrame:
    """Write the lines (value, _target) of each target, which must follow each other in one task, as one file below ``stage``.

    Targets that end in ``.gz`` are compressed.  Returns where each one lies: src, _target.
    The files are written when the result is computed, so store it once and read it from there.
    """
    ended = lines.select(F.concat(F.coalesce("value", F.lit("")), F.lit("\n")).alias("value"), "_target")
    return ended.mapInArrow(_write(local_path(stage)), "src string, _target string")

"""File-system steps that Spark's writers do not offer: list, rename, remove.

These run on the Spark driver through the Hadoop ``FileSystem`` API, so they
work on any file system the cluster is configured for.  They move and list
files only; no data rows pass through the driver.  Renames and removals run on
a thread pool because each is one metadata call.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from loadsmith.sources import small_files

RENAME_THREADS = 16


class FileSystem:
    """Thin handle on the Hadoop file system behind a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once: each lookup costs several calls
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)
        #: Whether the files are on a disk or share that tasks and driver can open themselves.
        self.is_local = self._fs.getUri().getScheme() == "file"

    def qualify(self, p: str) -> str:
        return self._fs.makeQualified(self._path(p)).toString()

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def glob_paths(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern, expanded by the file system in one call."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None:
            return []
        return [st.getPath().toString() for st in statuses]

    def is_dir(self, p: str) -> bool:
        return bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        if not self._fs.mkdirs(self._path(p)):
            raise OSError(f"could not create {p}")

    def rename(self, src: str, dst: str, make_parent: bool = True) -> None:
        if make_parent:
            parent = self._path(dst).getParent()
            if parent is not None:
                self._fs.mkdirs(parent)
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def delete(self, p: str, recursive: bool = False) -> bool:
        """Remove a path; False if there was none (the file system reports failures by raising)."""
        return bool(self._fs.delete(self._path(p), recursive))

    def _threads(self, steps: list) -> int:
        """Local steps are too short to gain from threads."""
        return 1 if self.is_local else min(RENAME_THREADS, len(steps))

    def rename_all(self, moves: Iterable[tuple[str, str]], resuming: bool = False) -> None:
        """Rename many files, replacing what is there; each target folder is created once, then the renames run in parallel.

        Files for the same target follow each other in the given order.  When ``resuming``, files that are no longer there were moved before.
        """
        moves = list(moves)
        if not moves:
            return

        def move(src: str, dst: str) -> None:
            if self.is_local:
                try:
                    return small_files.move(small_files.local_path(src), small_files.local_path(dst))
                except FileNotFoundError:
                    if resuming:
                        return None
                    raise
            if resuming and not self.exists(src):
                return
            if not self._fs.rename(self._path(src), self._path(dst)):
                self.delete(dst)  # some file systems refuse to replace a file
                self.rename(src, dst, make_parent=False)

        def move_all(item: tuple[str, list[str]]) -> None:
            for src in item[1]:
                move(src, item[0])

        def create(folder: str) -> None:
            if self.is_local:
                os.makedirs(small_files.local_path(folder), exist_ok=True)
            else:
                self._fs.mkdirs(self._path(folder))

        by_target: dict[str, list[str]] = {}
        for src, dst in moves:
            by_target.setdefault(dst, []).append(src)
        parents = sorted({dst.rsplit("/", 1)[0] for dst in by_target})
        with ThreadPoolExecutor(max_workers=self._threads(moves)) as pool:
            list(pool.map(create, parents))
            list(pool.map(move_all, by_target.items()))

    def delete_all(self, paths: Iterable[str], must_exist: bool = False) -> None:
        """Remove many files; with ``must_exist`` an absent one raises."""
        paths = list(paths)
        if not paths:
            return
        with ThreadPoolExecutor(max_workers=self._threads(paths)) as pool:
            found = list(pool.map((lambda p: small_files.remove(small_files.local_path(p))) if self.is_local else self.delete, paths))
        if must_exist and not all(found):
            raise FileNotFoundError(f"{found.count(False)} files to remove are absent, such as {paths[found.index(False)]}")

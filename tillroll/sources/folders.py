"""Single files of any file system that Spark can reach: listing, moving, and marking a folder as in use.

Calls go through Hadoop's file system interface, from the Spark driver and once for each
file. File contents are left to Spark's readers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FolderInUse(Exception):
    """Another run holds the folder's lock."""


def _resolved(spark: SparkSession, path: str) -> tuple:
    resolved = spark._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark._jsc.hadoopConfiguration()), resolved


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, dt.datetime]]:
    """Path below the folder, size and modification time (UTC) of every file, empty ones included."""
    system, root = _resolved(spark, folder)
    if not system.exists(root):
        return []
    start = len(system.makeQualified(root).toUri().getPath().rstrip("/"))
    found, unread = [], [root]
    # Folder by folder: a recursive listing also asks for each file's permissions, which
    # starts a process for each file of a local disk.
    while unread:
        for status in system.listStatus(unread.pop()):
            if not status.isFile():
                unread.append(status.getPath())
                continue
            modified = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=status.getModificationTime())
            found.append((status.getPath().toUri().getPath()[start:], status.getLen(), modified))
    return found


def count_files(spark: SparkSession, folder: str) -> int:
    """How many files there are below a folder, empty ones included."""
    system, root = _resolved(spark, folder)
    return system.getContentSummary(root).getFileCount() if system.exists(root) else 0


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files of one file system, each from a source to a target, with a number added if that is taken."""
    if not moves:
        return
    # Both are looked up once: that takes longer than to move a file.
    system, path_of = _resolved(spark, moves[0][0])[0], spark._jvm.org.apache.hadoop.fs.Path
    for source, target in moves:
        new, number = path_of(target), 1
        while system.exists(new):
            number += 1
            new = path_of(f"{target}.{number}")
        system.mkdirs(new.getParent())
        if not system.rename(path_of(source), new):
            raise OSError(f"can't move {source} to {target}")


@contextmanager
def sole_user(spark: SparkSession, folder: str, stale_after: dt.timedelta = dt.timedelta(hours=24)) -> Iterator[None]:
    """Hold the lock of a folder, or raise :class:`FolderInUse`.

    The lock is a file below ``_lock`` that is created only if it does not exist yet. One that a
    killed run left behind counts for ``stale_after``; it stays, and the next number is used.
    """
    locks = list_files(spark, f"{folder}/_lock")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if any(now - modified < stale_after for _, _, modified in locks):
        raise FolderInUse(f"another run works on {folder}; if it was killed, remove {folder}/_lock")
    number = 1 + max((int(path.strip("/")) for path, *_ in locks), default=0)
    system, lock = _resolved(spark, f"{folder}/_lock/{number}")
    try:
        system.create(lock, False).close()
    except Py4JJavaError as error:
        raise FolderInUse(f"another run has just begun to work on {folder}") from error
    try:
        yield
    finally:
        system.delete(lock, False)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run made itself."""
    system, root = _resolved(spark, folder)
    system.delete(root, True)

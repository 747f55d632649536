"""A log of atomic commits, stored as numbered folders.

A writer populates a new folder and then adds an empty marker file. Folders without the marker
are ignored, so after a crash readers still see the previous commits. Nothing is renamed or
overwritten, which also makes this safe on object stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from linkloom.runtime import files

MARKER = "_COMMITTED"
_FOLDER_NAME = re.compile(r"(\d{10})-([a-z]+)-[0-9a-f]{32}")

# Folders written by this process, which are the only ones it may delete.
_own_folders: set[str] = set()


class Commit(NamedTuple):
    """A completed commit and the path of its folder."""

    number: int
    kind: str
    path: str


class CommitLog:
    """The log of commits under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def newest_first(self) -> Iterator[Commit]:
        """Yield completed commits in descending order of commit number."""
        for name in reversed(files.list_file_names(self.spark, self.root)):
            match = _FOLDER_NAME.fullmatch(name)
            if match and files.exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                yield Commit(int(match[1]), match[2], f"{self.root}/{name}")

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the next commit number, starting at 0."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def has_reached(self, version: int) -> bool:
        """Return whether commit ``version`` or a later one has completed."""
        return version < self.next_number()

    def commit(
        self, version: int, write_fn: Callable[[str], None], kind: str = "full"
    ) -> bool:
        """Write commit ``version`` with ``write_fn``; skip and return False if already reached."""
        if self.has_reached(version):
            return False
        path = f"{self.root}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        _own_folders.add(path)
        write_fn(path)
        files.write_file(self.spark, f"{path}/{MARKER}")
        return True

    def expire(self, keep: Iterable[Commit]) -> None:
        """Delete the folders this process wrote here, except ``keep``. Earlier runs' are retained."""
        existing_paths = {
            f"{self.root}/{name}"
            for name in files.list_file_names(self.spark, self.root)
        }
        for path in (existing_paths & _own_folders) - {commit.path for commit in keep}:
            files.delete_owned_folder(self.spark, path)
            _own_folders.remove(path)

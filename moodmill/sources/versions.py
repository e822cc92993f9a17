"""Versioned directories that become visible to readers only after a commit."""

import json
import re
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from moodmill.sources import storage

_COMMIT_MARKER = "_COMMITTED"
_LATEST_POINTER = "_LATEST"


class VersionStore:
    """Single-writer store of version directories under one root, numbered from 1.

    A writer writes to the path returned by `begin(n)` and then calls `commit(n)`. If it fails before
    committing, readers still see the previous version and the next writer reuses the same path.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._folder = root_dir
        self._made: set[int] = set()

    def path(self, version: int) -> str:
        """Return the directory path for a version, whether or not it exists."""
        return f"{self._folder}/v{version:08d}"

    def begin(self, version: int) -> str:
        """Return the `path` to write a version to, tracking it as this writer's if it is new."""
        if not storage.exists(self._spark, self.path(version)):
            self._made.add(version)
        return self.path(version)

    def commit(self, version: int, metadata: Any = None) -> None:
        """Commit a version along with a small amount of JSON-serializable metadata."""
        storage.create_text(self._spark, self._marker(version), json.dumps(metadata))
        storage.overwrite_text(
            self._spark, f"{self._folder}/{_LATEST_POINTER}", json.dumps([version])
        )

    def retire(self, is_expired: Callable[[int], bool]) -> None:
        """Delete expired versions, but only those created by this instance."""
        for version in list(filter(is_expired, self._made)):
            fs, version_path = storage.locate(self._spark, self.path(version))
            fs.delete(version_path, True)
            self._made.remove(version)

    def note(self, version: int) -> Any:
        """Return the commit metadata for a version."""
        return json.loads(storage.read_text(self._spark, self._marker(version)))

    def numbers(self) -> list[int]:
        """List all versions that have a directory, committed or not, newest first."""
        names = storage.child_names(self._spark, self._folder)
        versions = [int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)]
        return sorted(versions, reverse=True)

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        A pointer file keeps the lookup to a few calls regardless of the version count. It may be
        stale after a crash; the directory is listed only if the pointer is missing or corrupt.
        """
        version = self._pointer() or next(filter(self._is_committed, self.numbers()), 0)
        while self._is_committed(version + 1):
            version += 1
        return version

    def _pointer(self) -> int | None:
        try:
            [version] = json.loads(
                storage.read_text(self._spark, f"{self._folder}/{_LATEST_POINTER}")
            )
        except (Py4JJavaError, ValueError):
            return None
        return version if self._is_committed(version) else None

    def _is_committed(self, version: int) -> bool:
        return storage.exists(self._spark, self._marker(version))

    def _marker(self, version: int) -> str:
        return f"{self.path(version)}/{_COMMIT_MARKER}"

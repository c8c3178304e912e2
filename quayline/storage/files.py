"""Small JSON metadata files stored alongside the data: table manifests and bookmarks."""

import bisect
import json
import uuid
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from quayline.session import file_system, hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so the failed job is safe to retry."""


class Folder:
    """A directory on a Hadoop file system, for reading and writing small files without a Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = file_system(spark, self.path)

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob ``pattern``."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write ``text`` to a temporary file, then rename it to ``name``, which must not already exist."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(f"{self.path}/{name} exists already")

    def _child(self, name: str) -> Any:
        return hadoop_path(self._spark, f"{self.path}/{name}")


class VersionedJsonLog:
    """An append-only log of JSON records, with one file per version, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its record, or ``(0, {})`` if the log is empty.

        A stream adds a record a minute for years, so this uses binary search instead of listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.holds(_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, (
            json.loads(self._folder.read(_file_name(version))) if version else {}
        )

    def add(self, version: int, record: dict[str, Any]) -> None:
        """Commit ``record`` as ``version``, which must directly follow the version it was derived from."""
        self._folder.publish(_file_name(version), json.dumps(record))


class Bookmark:
    """The high-water mark for incremental extraction from a source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = VersionedJsonLog(spark, path)

    def get(self) -> datetime | None:
        """Return the maximum value extracted so far, or ``None`` before the first run."""
        _, record = self._records.latest()
        return datetime.fromisoformat(record["value"]) if record else None

    def advance(self, value: datetime | None) -> None:
        """Advance the bookmark to ``value``. An empty or older extract leaves it unchanged."""
        if value is None:
            return
        version, record = self._records.latest()
        if not record or value > datetime.fromisoformat(record["value"]):
            self._records.add(version + 1, {"value": value.isoformat()})


def _file_name(version: int) -> str:
    return f"{version:010d}.json"

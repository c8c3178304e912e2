"""Failure injection for interrupting jobs between writes."""

import itertools
from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException

from quayline.storage.files import Folder
from quayline.storage.warehouse import Warehouse

_FAILURE_MESSAGE = "stopped for the test"


class FailureInjector:
    """Fails a job repeatedly, letting each attempt publish one more change than the previous attempt."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._changes_left: dict[str, Iterator[int]] = {}
        original_publish = Folder.publish

        def publish_with_failure(folder: Folder, name: str, text: str) -> None:
            counters = [
                counter
                for root, counter in list(self._changes_left.items())
                if folder.path.startswith(root)
            ]
            remaining_writes = next(counters[0]) if counters else 2
            if remaining_writes > 0:
                original_publish(folder, name, text)
            if remaining_writes <= 1:
                raise InterruptedError(_FAILURE_MESSAGE)

        monkeypatch.setattr(Folder, "publish", publish_with_failure)

    def retry(self, warehouse: Warehouse, job: Callable[[], object]) -> int:
        """Retry ``job`` until it succeeds and return the number of failed attempts."""
        for failure_count in itertools.count():
            self._changes_left[warehouse.root] = itertools.count(failure_count + 1, -1)
            try:
                job()
                return failure_count
            except (InterruptedError, StreamingQueryException) as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise
            finally:
                del self._changes_left[warehouse.root]

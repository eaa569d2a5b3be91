"""An append-only log of small JSON records, where the latest record holds the current state."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from termloom.workspace import files


class CommitLog:
    """Numbered records in a directory, each committed by atomic rename to avoid partial writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        latest_path = self._last_path()
        self.latest: dict[str, Any] = (
            files.read_json(spark, latest_path) if latest_path else {}
        )

    @property
    def next_number(self) -> int:
        return self.latest.get("number", 0) + 1

    def append(self, **fields: Any) -> None:
        """Commit the next record. Fails if a concurrent run has committed one first."""
        payload = json.dumps({**fields, "number": self.next_number})
        files.write_text_atomically(self._spark, self._path(self.next_number), payload)
        self.latest = json.loads(payload)

    def _path(self, version: int) -> str:
        return files.join(self._folder, f"{version:010d}.json")

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self._spark, self._path(version))

    def _last_path(self) -> str | None:
        """Find the latest record's path by exponential search over the contiguous record numbers.

        The directory is listed only if the log is new or its oldest records have been deleted.
        """
        if self._is_missing(1):
            return files.last_match(
                self._spark, files.join(self._folder, "[0-9]*.json")
            )
        upper_bound = 2
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return self._path(
            bisect_left(
                range(upper_bound), True, upper_bound // 2, key=self._is_missing
            )
            - 1
        )

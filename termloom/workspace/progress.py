"""Checkpointing that lets multi-stage and iterative jobs resume after an interruption."""

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.sources.listing import list_tree
from termloom.workspace import files
from termloom.workspace.journal import CommitLog
from termloom.workspace.tables import is_table, save_table


class StageCheckpoint:
    """Tracks the completed stages of the run in a work directory.

    Checkpoints are valid only for the same inputs and settings. If either changes, or if the
    previous run was closed, a new run starts from scratch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Iterable[str], **settings: Any
    ):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, files.join(folder, "progress"))
        fingerprints = [_fingerprint_input(spark, path) for path in inputs]
        self._run = json.loads(
            json.dumps({"inputs": fingerprints, "settings": settings})
        )
        self._run_no = self._journal.latest.get("run_no", 1)
        if self._journal.latest.get("run", self._run) != self._run:
            self._run_no += 1
            self._record({})

    @property
    def passes_folder(self) -> str:
        """The directory for this run's iterations, isolated from those of longer earlier runs."""
        return files.join(self.folder, "passes", f"run-{self._run_no:04d}")

    @property
    def finished(self) -> dict[str, Any]:
        """The recorded result of each completed stage, keyed by stage name."""
        return self._journal.latest.get("finished", {})

    def finish(self, stage: str, result: Any = None) -> None:
        """Mark a stage's output as fully written and record its JSON-serializable result."""
        self._record({**self.finished, stage: result})

    def close(self) -> None:
        """Mark the run as complete so that the next run does not resume it."""
        self._journal.append(run=None, run_no=self._run_no)

    def once(self, stage: str, action: Callable[[], Any]) -> Any:
        """Run a stage unless it has already completed, and return its recorded result."""
        if stage not in self.finished:
            self.finish(stage, action())
        return self.finished[stage]

    def table(self, stage: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Save a stage's table under the stage name unless already complete, then read it back."""
        table_path = files.join(self.folder, stage)
        schema_json = self.once(
            stage, lambda: save_table(build_df(), table_path).schema.jsonValue()
        )
        return self.spark.read.schema(StructType.fromJson(schema_json)).parquet(
            table_path
        )

    def _record(self, finished: dict[str, Any]) -> None:
        self._journal.append(run=self._run, run_no=self._run_no, finished=finished)


def _fingerprint_input(spark: SparkSession, path: str) -> str:
    """Return an input's qualified path plus a fingerprint of each file's path, size and mtime."""
    if not (fingerprint := files.get_size_and_mtime(spark, path)):
        if is_table(path) or not files.is_directly_accessible(spark, path):
            files_df = files.list_visible_files(spark, path)
        else:
            files_df = list_tree(spark, [path])
        fingerprint = files_df.agg(
            F.sum(F.xxhash64(*files_df.columns).cast("decimal(38)"))
        ).first()[0]
    return f"{files.qualify_path(spark, path)} {fingerprint}"

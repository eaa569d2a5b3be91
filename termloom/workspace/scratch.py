"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from termloom.workspace import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_BYTES_PER_FILE = 32 * 2**20
_RUN_FOLDER_NAME = f"termloom-{uuid.uuid4().hex}"
_init_lock = threading.Lock()
_run_folders: set[str] = set()
_scoped_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)
_max_files: ContextVar[int | None] = ContextVar("most_files", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path accessible to all executors, kept until application exit."""
    parent = _scoped_folder.get() or _get_run_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch directories to a block, such as a micro-batch, and delete them on exit."""
    scratch_path = new_scratch_path(spark, "passing")
    token = _scoped_folder.set(scratch_path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        files.remove_owned_folder(spark, scratch_path)


@contextmanager
def scratch_tables_within(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Set the estimated size, in bytes, of the largest scratch table written within a block.

    AQE normally coalesces partitions to suit a table's size. If coalescing is disabled and every
    shuffle partition would write a tiny file, the data is first repartitioned to one file per
    32 MiB or one per core, whichever gives more files.
    """
    max_files = max(
        most_bytes // _BYTES_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    aqe_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    coalescing_enabled = all(
        spark.conf.get(setting) == "true" for setting in aqe_settings
    )
    has_excess_partitions = max_files < int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    token = _max_files.set(
        max_files if has_excess_partitions and not coalescing_enabled else None
    )
    try:
        yield
    finally:
        _max_files.reset(token)


def limit_output_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame to the limit set by ``scratch_tables_within``, if any."""
    return df.repartition(max_files) if (max_files := _max_files.get()) else df


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    limit_output_partitions(df).write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _get_run_folder(spark: SparkSession) -> str:
    run_folder = files.join(_get_shared_root(spark), _RUN_FOLDER_NAME)
    with _init_lock:
        if run_folder not in _run_folders and files.is_directly_accessible(
            spark, run_folder
        ):
            atexit.register(_remove_at_exit, *files.locate(spark, run_folder))
        _run_folders.add(run_folder)
    return run_folder


def _remove_at_exit(system: fs.FileSystem, run_folder: str) -> None:
    with suppress(FileNotFoundError):
        system.delete_dir(run_folder)


def _get_shared_root(spark: SparkSession) -> str:
    if root := spark.conf.get(_CHECKPOINT_DIR_SETTING, None):
        return root
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="termloom-"))
        return sc.getCheckpointDir()

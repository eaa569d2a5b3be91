"""Filesystem and path utilities.

Storage is accessed directly through PyArrow. Inputs that only Spark can open, because of their
scheme or credentials, fall back to Spark's readers. Outputs must be accessible to both.
"""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.workspace.storage import get_storage

join = posixpath.join

_MARK = "_TERMLOOM"
_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:(?=/)(?://[^/]*)?)(.*)", re.DOTALL)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving ``..`` and, for local paths, symbolic links."""
    uri_match = _URI.match(path)
    origin, uri_path = (
        uri_match.groups() if uri_match else (_get_default_fs_uri(spark), path)
    )
    if origin.startswith("file:"):
        return f"file:{os.path.realpath(uri_path)}"
    home_dir = f"/user/{spark.sparkContext.sparkUser()}"
    return origin + posixpath.normpath(join(home_dir, uri_path or "/"))


def locate(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to its PyArrow filesystem and the path within that filesystem."""
    origin, uri_path = _URI.match(qualify_path(spark, path)).groups()
    filesystem, root_path = _connect_filesystem(origin)
    return filesystem, root_path.rstrip("/") + uri_path


def is_directly_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow can access a path without going through Spark's readers."""
    return _get_file_info(spark, path) is not None


def require_direct_access(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if PyArrow cannot access a path."""
    if not is_directly_accessible(spark, path):
        raise ValueError(
            f"PyArrow can't open {path}; see termloom.workspace.storage.SCHEMES"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at a path."""
    if file_info := _get_file_info(spark, path):
        return file_info.type != fs.FileType.NotFound
    try:
        list_visible_files(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the files Spark would read under a directory."""
    if not (file_info := _get_file_info(spark, path)):
        return list_visible_files(spark, path).agg(F.sum("length")).first()[0] or 0
    if file_info.is_file:
        return file_info.size
    return sum(
        entry.size
        for entry in _list_contents(spark, path, recursive=True)
        if entry.is_file
    )


def list_visible_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(path, modificationTime, length)`` for the files Spark's readers find at a path."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and mtime, or None if the path is not a directly accessible file."""
    file_info = _get_file_info(spark, path)
    return (
        (file_info.size, file_info.mtime_ns)
        if file_info and file_info.is_file
        else None
    )


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path whose file name matches a glob pattern."""
    folder, name_pattern = posixpath.split(pattern)
    names = (
        entry.base_name for entry in _list_contents(spark, folder, allow_not_found=True)
    )
    return max(
        (join(folder, name) for name in names if fnmatchcase(name, name_pattern)),
        default=None,
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    if not is_directly_accessible(spark, path):
        return "".join(
            text for (text,) in spark.read.text(path, wholetext=True).take(1)
        )
    filesystem, fs_path = locate(spark, path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        return stream.read().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    require_direct_access(spark, path)
    filesystem, fs_path = locate(spark, path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    with filesystem.open_output_stream(fs_path, compression=None) as stream:
        stream.write(text.encode())


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a uniquely named directory created by this run, if it is directly accessible."""
    if (
        file_info := _get_file_info(spark, folder)
    ) and file_info.type == fs.FileType.Directory:
        filesystem, fs_path = locate(spark, folder)
        filesystem.delete_dir(fs_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(value))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    temp_path = join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    if exists(spark, path):
        raise FileExistsError(f"{path} was written by another run")
    filesystem, fs_path = locate(spark, path)
    filesystem.move(locate(spark, temp_path)[1], fs_path)


def resolve_job_output(spark: SparkSession, source: str, *names: str) -> str:
    """Return ``source`` or, for a job output directory, the first completed output in ``names``."""
    if not exists(spark, join(source, _MARK)):
        return source
    for name in names:
        if exists(spark, join(source, name, "_SUCCESS")):
            return join(source, name)
    raise FileNotFoundError(
        f"the output folder {source} holds no finished {' or '.join(names)}"
    )


def validate_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Validate a job's paths so that it can only overwrite earlier job output.

    Every input must exist. No output may equal, contain or be nested in another of the paths, and
    each must be new, empty or registered by an earlier run.
    """
    for path in inputs:
        if not exists(spark, path):
            raise FileNotFoundError(f"the input {path} does not exist")
    reserved_uris = {path: _to_folder_uri(spark, path) for path in inputs}
    for output in outputs:
        output_uri = _to_folder_uri(spark, output)
        for path, reserved_uri in reserved_uris.items():
            if output_uri.startswith(reserved_uri) or reserved_uri.startswith(
                output_uri
            ):
                raise ValueError(f"the output {output} overlaps {path}")
        if not (
            _is_job_output(spark, output_uri) or _is_missing_or_empty(spark, output_uri)
        ):
            raise FileExistsError(f"the output {output} holds files that no job wrote")
        reserved_uris[output] = output_uri


def register_outputs(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Validate a job's paths and add a marker file to each output so reruns can write there."""
    validate_paths(spark, inputs, outputs)
    for output in outputs:
        if not exists(spark, join(output, _MARK)):
            write_text(spark, join(output, _MARK), "")


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if a directory contains anything other than Spark job output."""
    if not exists(spark, folder) or exists(spark, join(folder, "_SUCCESS")):
        return
    for name in (entry.base_name for entry in _list_contents(spark, folder)):
        if (
            not name.startswith(("part-", "_temporary", ".spark-staging"))
            and "=" not in name
        ):
            raise FileExistsError(
                f"{folder} holds {name}, which is not the output of a job"
            )


def _is_job_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory or its parent contains the job output marker."""
    return any(
        exists(spark, join(path, _MARK)) for path in (folder, join(folder, ".."))
    )


def _is_missing_or_empty(spark: SparkSession, folder: str) -> bool:
    return not exists(spark, folder) or not _list_contents(spark, folder)


def _to_folder_uri(spark: SparkSession, path: str) -> str:
    return qualify_path(spark, path).rstrip("/") + "/"


def _get_file_info(spark: SparkSession, path: str) -> fs.FileInfo | None:
    """Return the ``FileInfo`` for a path, or None if PyArrow cannot access it."""
    try:
        filesystem, fs_path = locate(spark, path)
        return filesystem.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return None


def _list_contents(
    spark: SparkSession, path: str, **selection: bool
) -> list[fs.FileInfo]:
    """List a single file, or a directory's entries excluding Spark's local checksum files."""
    filesystem, fs_path = locate(spark, path)
    if (file_info := filesystem.get_file_info(fs_path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, **selection))
    return [entry for entry in entries if not fnmatchcase(entry.base_name, ".*.crc")]


@lru_cache
def _connect_filesystem(origin: str) -> tuple[fs.FileSystem, str]:
    return get_storage(f"{origin}/").connect()


@lru_cache(maxsize=8)
def _get_default_fs_uri(spark: SparkSession) -> str:
    """Return the scheme and authority that Spark uses for unqualified paths."""
    return _URI.match(spark.sql("SET fs.defaultFS").first()["value"])[1]

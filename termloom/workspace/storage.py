"""The kinds of storage that tasks can open, and how each lists a folder.

Files are read and written through PyArrow. It lists a folder only as a whole, so object stores,
whose folders have no limit, are listed through their own clients, a page at a time.
"""

import os
import posixpath
import warnings
from collections.abc import Iterator
from datetime import datetime
from functools import cached_property
from importlib import import_module
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow import fs


class StorageEntry(NamedTuple):
    """A file or, if its name ends in ``/``, a folder. A size of None is not known yet."""

    name: str
    size: int | None = None
    modified: int | None = None


class Storage:
    """The files below a fully qualified root. A folder is named by a prefix that ends in ``/``.

    This general kind lists a folder in one piece, which suits file systems that limit the size of
    a folder themselves. Connections are made on first use, so an unused one can be sent to tasks.
    """

    # Whether entries come in code-point order, and a listing can start after any name.
    is_ordered = False
    # The module without which this kind of storage falls back to the general one.
    requires: str | None = None

    def __init__(self, root: str):
        self.root = root

    def connect(self) -> tuple[fs.FileSystem, str]:
        """A file system, and the root's path in it."""
        uri = quote(self.root, safe="/:@").replace("s3a://", "s3://", 1)
        return fs.FileSystem.from_uri(uri)

    @cached_property
    def system(self) -> fs.FileSystem:
        """A file system whose paths are relative to the root."""
        system, path = self.connect()
        return fs.SubTreeFileSystem(path, system)

    def entries(
        self, folder: str, after: str, page_size: int
    ) -> Iterator[StorageEntry]:
        """What a folder holds. Only an ordered storage heeds ``after`` and ``page_size``."""
        for found in self.system.get_file_info(fs.FileSelector(folder.rstrip("/"))):
            if found.is_file:
                yield StorageEntry(found.base_name, found.size, found.mtime_ns or 0)
            elif found.type == fs.FileType.Directory:
                yield StorageEntry(f"{found.base_name}/")


class MountedStorage(Storage):
    """A disk or network share. Names stream from it, but each size takes a call of its own."""

    def connect(self) -> tuple[fs.FileSystem, str]:
        return fs.LocalFileSystem(), self.root.removeprefix("file:")

    def entries(
        self, folder: str, after: str, page_size: int
    ) -> Iterator[StorageEntry]:
        with os.scandir(
            posixpath.join(self.root.removeprefix("file:"), folder)
        ) as listing:
            for found in listing:
                if found.is_file():
                    yield StorageEntry(found.name)
                elif found.is_dir():
                    yield StorageEntry(f"{found.name}/")


class ObjectStorage(Storage):
    """A bucket of keys in code-point order, in which a folder is a prefix."""

    is_ordered = True

    def pages(
        self, bucket: str, prefix: str, after: str, size: int
    ) -> Iterator[list[StorageEntry]]:
        """The keys and next-level prefixes from ``after`` on, each page fetched when it is due."""
        raise NotImplementedError

    def entries(
        self, folder: str, after: str, page_size: int
    ) -> Iterator[StorageEntry]:
        bucket, _, base = self.root.partition("://")[2].partition("/")
        prefix = posixpath.join(base, "") + folder
        for page in self.pages(bucket, prefix, prefix + after, page_size):
            named = (
                entry._replace(name=entry.name.removeprefix(prefix)) for entry in page
            )
            yield from sorted(entry for entry in named if entry.name > after)


class S3Storage(ObjectStorage):
    """Amazon S3, or any store with its interface."""

    requires = "boto3"

    @cached_property
    def client(self) -> Any:
        return import_module(self.requires).client("s3")

    def pages(
        self, bucket: str, prefix: str, after: str, size: int
    ) -> Iterator[list[StorageEntry]]:
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "MaxKeys": size,
        }
        position = {"StartAfter": after}
        while True:
            page = self.client.list_objects_v2(**request, **position)
            keys = page.get("Contents", [])
            folders = [
                StorageEntry(common["Prefix"])
                for common in page.get("CommonPrefixes", [])
            ]
            yield folders + [
                StorageEntry(k["Key"], k["Size"], _to_epoch_nanos(k["LastModified"]))
                for k in keys
            ]
            if not page["IsTruncated"]:
                return
            position = {"ContinuationToken": page["NextContinuationToken"]}


class GoogleStorage(ObjectStorage):
    """Google Cloud Storage."""

    requires = "google.cloud.storage"

    @cached_property
    def client(self) -> Any:
        return import_module(self.requires).Client()

    def pages(
        self, bucket: str, prefix: str, after: str, size: int
    ) -> Iterator[list[StorageEntry]]:
        request = {
            "prefix": prefix,
            "delimiter": "/",
            "start_offset": after,
            "page_size": size,
        }
        for page in self.client.list_blobs(bucket, **request).pages:
            folders = [StorageEntry(common) for common in page.prefixes]
            yield folders + [
                StorageEntry(blob.name, blob.size, _to_epoch_nanos(blob.updated))
                for blob in page
            ]


# The kind of storage behind each scheme. Add to it to read corpora from another store.
STORAGE_BY_SCHEME: dict[str, type[Storage]] = {
    "file": MountedStorage,
    "gs": GoogleStorage,
    "s3": S3Storage,
    "s3a": S3Storage,
}


def get_storage(root: str) -> Storage:
    """The storage of a fully qualified folder."""
    return STORAGE_BY_SCHEME.get(root.partition(":")[0], Storage)(root)


def get_listing_storage(root: str) -> Storage:
    """The same, or the general kind with a warning if the client that pages is not installed."""
    storage = get_storage(root)
    if storage.requires:
        try:
            import_module(storage.requires)
        except ImportError:
            warnings.warn(
                f"without {storage.requires}, each folder of {root} is listed whole"
            )
            return Storage(root)
    return storage


def open_filesystem(root: str) -> fs.FileSystem:
    """The files below a fully qualified folder."""
    return get_storage(root).system


def _to_epoch_nanos(time: datetime) -> int:
    return round(time.timestamp() * 1000) * 10**6

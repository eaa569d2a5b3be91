"""Tests for listing large directories, using fake object stores."""

import hashlib
import random
import sys
from datetime import UTC, datetime
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark import cloudpickle

from termloom.jobs.corpus import ingest_corpus, inventory_corpus
from termloom.sources import listing
from termloom.sources.corpus import read_corpus, read_flat_corpus
from termloom.workspace import files, storage
from tests.helpers import assert_rows_equal, write_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODIFIED_AT = datetime(2024, 1, 1, tzinfo=UTC)
FILE_NAMES_BY_PATTERN = {
    "numbered": [f"article-{n:07d}.txt" for n in range(1500)],
    "hashed": [f"{hashlib.md5(bytes(n)).hexdigest()}.txt" for n in range(1500)],
    "odd": [f"{prefix}{n}" for prefix in "_. é漢😀\U0010ffff" for n in range(200)]
    + ["a" * n for n in range(1, 100)],
}


class Bucket:
    """Fake client for the S3 and GCS listing APIs. Rejects S3 requests for oversized pages."""

    def __init__(self, keys):
        self.keys = sorted(keys)

    def names(self, prefix, key_filter):
        relative_keys = (
            key[len(prefix) :]
            for key in self.keys
            if key.startswith(prefix) and key_filter(key)
        )
        return sorted(
            {prefix + "".join(key.partition("/")[:2]) for key in relative_keys}
        )

    def list_objects_v2(self, **request):
        prefix, max_keys, token = map(
            request.get, ["Prefix", "MaxKeys", "ContinuationToken"]
        )
        assert max_keys <= 20 and request["Delimiter"] == "/"
        names = self.names(prefix, lambda key: key > (token or request["StartAfter"]))
        names = [name for name in names if name != token]
        common_prefixes = [
            name for name in names[:max_keys] if name.endswith("/") and name != prefix
        ]
        keys = [name for name in names[:max_keys] if name not in common_prefixes]
        return {
            "Contents": [
                {"Key": key, "Size": 1, "LastModified": MODIFIED_AT} for key in keys
            ],
            "CommonPrefixes": [{"Prefix": name} for name in common_prefixes],
            "IsTruncated": len(names) > max_keys,
            "NextContinuationToken": max(names[:max_keys], default=None),
        }

    def list_blobs(self, bucket, prefix, delimiter, start_offset, page_size):
        names = self.names(prefix, lambda key: key >= start_offset)
        offsets = range(0, len(names), page_size)
        return SimpleNamespace(
            pages=(FakeListingPage(names[i : i + page_size]) for i in offsets)
        )


class FakeListingPage(list):
    def __init__(self, names):
        self.prefixes = [name for name in names if name.endswith("/")]
        keys = (name for name in names if not name.endswith("/"))
        super().__init__(
            SimpleNamespace(name=key, size=1, updated=MODIFIED_AT) for key in keys
        )


@pytest.fixture
def small_limits(monkeypatch):
    for name, limit in {"BATCH": 30, "PAGE": 20, "TASK": 100}.items():
        monkeypatch.setattr(listing, f"ENTRIES_PER_{name}", limit)


@pytest.fixture
def remote(tmp_path, monkeypatch, small_limits):
    """Return a function that uploads texts to a fake store and returns their custom-scheme root URI."""

    def upload(texts):
        local_root = str(tmp_path / "store")
        write_files(tmp_path / "store/bucket/news", texts)
        keys = [
            "news/",
            "news.txt",
            "newsletter/1.txt",
            *(f"news/{path}" for path in texts),
        ]

        class FakeS3Storage(storage.S3Storage):
            requires, client = None, Bucket(keys)

            def connect(self):
                return fs.LocalFileSystem(), self.root.replace("standin:/", local_root)

        monkeypatch.setitem(storage.STORAGE_BY_SCHEME, "standin", FakeS3Storage)
        files._connect_filesystem.cache_clear()
        return "standin://bucket/news"

    return upload


def count_files_per_task(spark, listing_df):
    files_df = spark.read.parquet(*listing_df.inputFiles()).filter("size IS NOT NULL")
    return [
        row["count"]
        for row in files_df.groupBy("_metadata.file_path").count().collect()
    ]


@pytest.mark.parametrize("naming", FILE_NAMES_BY_PATTERN)
def test_large_remote_directory_listing_is_paginated_across_tasks(
    spark, remote, naming
):
    listing_df = listing.list_tree(
        spark, [remote(dict.fromkeys(FILE_NAMES_BY_PATTERN[naming], "x"))], False
    )
    assert_rows_equal(listing_df.select("path"), zip(FILE_NAMES_BY_PATTERN[naming]))
    assert (
        max(count_files_per_task(spark, listing_df))
        < len(FILE_NAMES_BY_PATTERN[naming]) / 3
    )


def test_remote_corpus_supports_flat_recursive_and_labelled_reads(
    spark, remote, tmp_path
):
    flat_texts = {f"{n}.txt": "word " * (n % 3) for n in range(300)} | {
        "_a.txt": "",
        "sport.txt": "!",
    }
    labelled_texts = {
        f"{label}/{n}.txt": label for label in ("sport", "a/Tech") for n in range(250)
    }
    texts = (
        flat_texts
        | labelled_texts
        | {"notes.md": "no text file", "150/deep.txt": "amid the files"}
    )
    root = remote(texts)
    assert_rows_equal(
        read_flat_corpus(spark, root, True).select("file_path", "body"),
        flat_texts.items(),
    )
    assert_rows_equal(
        read_corpus(spark, root).select("file_path", "body"), texts.items()
    )
    label_counts = (
        ingest_corpus(spark, root, str(tmp_path / "out")).groupBy("label").count()
    )
    assert_rows_equal(
        label_counts, [("", 303), ("sport", 250), ("tech", 250), ("150", 1)]
    )


def test_file_sizes_in_large_mounted_directory_are_fetched_across_tasks(
    spark, tmp_path, small_limits
):
    texts = {f"{n}.txt": "x" * (n % 7) for n in range(900)}
    listing_df = listing.list_tree(spark, [write_files(tmp_path, texts)])
    assert_rows_equal(
        listing_df.select("path", "size"),
        [(path, len(text)) for path, text in texts.items()],
    )
    assert max(count_files_per_task(spark, listing_df)) <= 300


@pytest.mark.parametrize("kind", [storage.S3Storage, storage.GoogleStorage])
def test_split_points_partition_key_range_without_gaps_or_overlap(kind):
    rng = random.Random(0)
    for _ in range(40):
        names = {
            "".join(rng.choices("ab.0é\U0010ffff", k=1 + n % 5)) for n in range(80)
        }
        names = sorted(name + rng.choice(["", "", "/"]) for name in sorted(names))
        store = kind("any://bucket")
        store.client = Bucket(name + "inner" * name.endswith("/") for name in names)
        start_after, end_at = rng.choice(names[:20]), rng.choice([None, *names[40:]])
        bounds = [
            start_after,
            *listing.find_split_points(store, "", start_after, end_at),
            end_at,
        ]
        partitions = [
            [
                entry.name
                for entry in store.entries("", low, 7)
                if not high or entry.name <= high
            ]
            for low, high in pairwise(bounds)
        ]
        assert sum(partitions, []) == [
            n for n in names if n > start_after and (not end_at or n <= end_at)
        ]
        assert len(partitions) > 2


def test_missing_client_library_warns_and_falls_back_to_unpaginated_listing(
    monkeypatch,
):
    monkeypatch.setattr(storage.S3Storage, "requires", "a_client_that_is_not_installed")
    with pytest.warns(UserWarning, match="listed whole"):
        assert not storage.get_listing_storage("s3://bucket/news").is_ordered


def test_storage_without_pagination_lists_all_files(
    spark, tmp_path, monkeypatch, small_limits
):
    texts = {f"sport/{n}.txt": "" for n in range(150)}
    local_root = write_files(tmp_path, texts)

    class UnpaginatedStorage(storage.Storage):
        def connect(self):
            return fs.LocalFileSystem(), local_root

    monkeypatch.setitem(storage.STORAGE_BY_SCHEME, "unpaged", UnpaginatedStorage)
    assert_rows_equal(
        listing.list_tree(spark, ["unpaged://host"]).select("path"), zip(texts)
    )


def test_inventory_reports_file_counts_and_sizes_per_directory(spark, tmp_path):
    texts = {"a/Sport/1.txt": "12345", "a/Sport/2.md": "", "3.txt": "é"}
    root = write_files(tmp_path / "in", texts)
    assert_rows_equal(
        inventory_corpus(spark, root, str(tmp_path / "out")),
        [("a/Sport", "sport", 2, 1, 1, 5, 5), ("", "", 1, 1, 0, 2, 2)],
    )

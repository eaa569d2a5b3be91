"""Store a tokenized corpus in compressed shards with random access to individual documents.

An output folder contains the shards under ``data``, in the ``seekable`` format, and two tables:
``index`` maps each document to its shard and frame, and ``shards`` holds each shard's starting
token offset. ``shards`` is written last, so its presence marks the output as complete.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import to_binary, split_batches
from termloom.llm.columns import to_valid_utf8
from termloom.llm.seekable import ShardReader, ShardWriter
from termloom.llm.tokens import ID_TYPE, Vocabulary
from termloom.plans.ordering import with_running_totals
from termloom.plans.sizing import broadcast_if_small
from termloom.session import ARROW_BATCH_SETTINGS, defaulting
from termloom.workspace import files
from termloom.workspace.storage import open_filesystem
from termloom.workspace.tables import save_table

# Bounds the size of the seek table, which both the writer and the reader keep in memory.
_DOCUMENTS_PER_SHARD = 2**18
_IDS_PER_BATCH = 2**20
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_shards(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_bytes: int = 256 * 2**20
) -> DataFrame:
    """Write all documents to a new folder in ``doc_id`` order and return the ``shards`` table.

    Each task encodes and writes one range partition. Null ids sort last, and duplicate ids are
    ordered by text hash. Every row gets a frame; for a null or empty text it holds only the end id.

    A shard is renamed to its final path only once complete, and task retries are idempotent (same
    bytes, same paths), so a lost executor leaves at most a hidden temporary file.
    """
    spark = docs.sparkSession
    data_dir = files.join(folder, "data")
    if files.exists(spark, data_dir):
        raise FileExistsError(f"{folder} already holds shards")
    files.register_outputs(spark, [], [folder])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    partitioned = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    write = partial(
        _write_range,
        vocabulary=vocabulary,
        root=files.qualify_path(spark, folder),
        limit=shard_bytes,
    )
    entries = partitioned.mapInArrow(
        write, "doc_id bigint, shard string, frame int, n_tokens bigint"
    )
    with defaulting(spark, ARROW_BATCH_SETTINGS):
        index = save_table(entries, files.join(folder, "index"))

    shard_sizes = index.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    end_offsets = with_running_totals(shard_sizes, ["shard"], end=F.col("n_tokens"))
    shards = end_offsets.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    )
    return save_table(shards, files.join(folder, "shards"))


def read_documents(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` from the shards, with ``ids`` packed as ``ID_TYPE``.

    ``start`` is the document's token offset in the corpus. If ``doc_ids`` (a table with a
    ``doc_id`` column) is given, only the matching shards are opened and only the matching frames
    are fetched and decompressed; null or unknown ids yield no row. A corrupt frame fails the task.
    """
    shards = spark.read.parquet(files.join(folder, "shards")).select("shard", "start")
    num_partitions = max(shards.count(), 1)
    if doc_ids is None:
        requests = shards.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        index = spark.read.parquet(files.join(folder, "index"))
        matched = index.join(
            broadcast_if_small(doc_ids.select("doc_id")), "doc_id", "left_semi"
        )
        frames = F.sort_array(F.collect_list("frame")).alias("frames")
        requests = shards.join(matched.groupBy("shard").agg(frames), "shard")
    read = partial(_read_shards, root=files.qualify_path(spark, folder))
    return requests.repartitionByRange(num_partitions, "shard").mapInArrow(
        read, _DOCUMENTS_SCHEMA
    )


def _write_range(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, root: str, limit: int
) -> Iterator[pa.RecordBatch]:
    fs = open_filesystem(root)
    fs.create_dir("data")
    documents = _encode_documents(batches, vocabulary)
    for shard_index, first_doc in enumerate(documents):
        shard_path = (
            f"data/part-{TaskContext.get().partitionId():07d}-{shard_index:05d}.zst"
        )
        temp_path = f"data/.draft-{uuid.uuid4().hex}"
        doc_ids, token_counts = [], []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            writer = ShardWriter(stream, vocabulary.compact_type().itemsize)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                doc_ids.append(doc_id)
                token_counts.append(len(ids))
                if stream.tell() >= limit or len(writer) == _DOCUMENTS_PER_SHARD:
                    break
            writer.finish()
        fs.move(temp_path, shard_path)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(shard_path, len(token_counts)),
                "frame": np.arange(len(token_counts), dtype=np.int32),
                "n_tokens": token_counts,
            }
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), pairwise(offsets)):
            yield doc_id, ids[start:end]


def _read_shards(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs = open_filesystem(root)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(request["shard"]) as stream:
            yield from _read_frames(
                ShardReader(stream), request["frames"], request["start"]
            )


def _read_frames(
    reader: ShardReader, frames: list[int] | None, shard_start: int
) -> Iterator[pa.RecordBatch]:
    token_counts = reader.n_tokens
    starts = shard_start + np.cumsum(token_counts) - token_counts
    selected = np.arange(len(token_counts)) if frames is None else np.array(frames)
    batch_indices = np.cumsum(token_counts[selected]) // _IDS_PER_BATCH
    for batch_frames in np.split(selected, np.flatnonzero(np.diff(batch_indices)) + 1):
        ids = np.concatenate([reader.read(frame) for frame in batch_frames]).astype(
            ID_TYPE
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [reader.doc_ids[frame] for frame in batch_frames], pa.int64()
                ),
                "start": starts[batch_frames],
                "n_tokens": token_counts[batch_frames],
                "ids": to_binary(
                    ids, np.append(0, np.cumsum(token_counts[batch_frames]))
                ),
            }
        )

"""Reader and writer for token shards in Zstandard's seekable format, with one frame per document.

    frame, frame, ...   each document's token ids, little-endian, compressed independently
    skippable frame     the directory: bytes per token id, then each document's id and non-null flag
    skippable frame     the seek table: each frame's two sizes and checksum, then a footer

A standard Zstandard decoder skips the last two frames and yields all documents' token ids in order.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptShardError(OSError):
    """Raised when a shard file is truncated or corrupted."""


class ShardWriter:
    """Appends documents to a stream. ``id_bytes`` is the size of a token id, 2 or 4 bytes."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries, self._documents = [], []

    def __len__(self) -> int:
        return len(self._documents)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))
        self._documents.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        """Write the document directory and the seek table."""
        payload = (
            bytes([self._id_bytes])
            + np.array(self._documents, _DIRECTORY_ENTRY_DTYPE).tobytes()
        )
        directory = _pack_skippable_frame(
            _DIRECTORY_MAGIC, struct.pack("<I", _checksum(payload)) + payload
        )
        entries = np.array(
            [*self._entries, (len(directory), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            directory
            + _pack_skippable_frame(_SEEK_TABLE_MAGIC, entries.tobytes() + footer)
        )


class ShardReader:
    """Reads individual documents from a seekable stream.

    ``doc_ids`` and ``n_tokens`` are in frame order and are available without decompression.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        self._ends = np.cumsum(self._entries["stored"], dtype=np.int64)
        directory = self._stored(-1)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        checksum, payload = directory[:4], directory[4:]
        if checksum != struct.pack("<I", _checksum(payload)):
            raise CorruptShardError("the list of documents fails its checksum")
        self._id_bytes = payload[0]
        documents = np.frombuffer(payload[1:], _DIRECTORY_ENTRY_DTYPE).tolist()
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id in documents]
        self.n_tokens = self._entries["size"][:-1].astype(np.int64) // self._id_bytes

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(content) != self._entries["checksum"][frame_index]:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        file_size = self._stream.seek(0, 2)
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._before(file_size, footer_size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptShardError("the file doesn't end in a seek table")
        return np.frombuffer(
            self._before(
                file_size - footer_size, n_frames * _SEEK_ENTRY_DTYPE.itemsize
            ),
            _SEEK_ENTRY_DTYPE,
        )

    def _stored(self, frame_index: int) -> bytes:
        return self._before(
            int(self._ends[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _before(self, end_offset: int, size: int) -> bytes:
        if size > end_offset:
            raise CorruptShardError("the file is cut short")
        self._stream.seek(end_offset - size)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

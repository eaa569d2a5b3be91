import io
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import pre_tokenizers

from termloom.llm import tokens
from termloom.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from termloom.llm.token_shards import read_documents, write_shards
from termloom.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.samples import documents, load_tokenizer, prose

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "\u0301",
]
FRAGMENTS += (
    "the It 's ' re 12 3 ... , !! _ = ß Ÿ ŉ é ΟΔΟΣ İ 漢字 😀 — < <|endoftext|>".split()
)
TEXTS = ["".join(random.Random(n).choices(FRAGMENTS, k=n % 14)) for n in range(4000)]
ROWS = [(n * 37 % 500 - 5, prose(n, n % 90)) for n in range(500)]
ROWS += [(None, "no id"), (None, None), (7, ""), ROWS[3], (2**40, prose(0, 400_000))]


def assert_same_ids(vocabulary, tokenizer):
    for start in range(0, len(TEXTS), 500):
        ids, offsets = vocabulary.encode(pa.array(TEXTS).slice(start, 500))
        encodings = tokenizer.encode_batch(
            TEXTS[start : start + 500], add_special_tokens=False
        )
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            e.ids + [1] for e in encodings
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_cached_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, name, specials_as_text
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 100_000)
    tokenizer = load_tokenizer(name)
    tokenizer.encode_special_tokens = specials_as_text
    vocabulary = Vocabulary(spark, name, 1, specials_as_text=specials_as_text)
    assert vocabulary.encode(pa.array(["", ""]))[0].tolist() == [1, 1]
    assert_same_ids(vocabulary, tokenizer)


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces(spark, tmp_path):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "whole.json"))
    assert_same_ids(Vocabulary(spark, "whole.json", 1, folder=str(tmp_path)), tokenizer)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, "byte_bpe_50k.json", end_id=0)


@pytest.fixture
def folder(spark, vocabulary, tmp_path):
    write_shards(
        documents(spark, ROWS), vocabulary, str(tmp_path / "out"), shard_bytes=20_000
    )
    return tmp_path / "out"


def test_shards_round_trip_in_id_order_and_decode_with_standard_zstd(
    spark, vocabulary, folder
):
    actual = sorted(
        read_documents(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == sorted(
        n for n, _ in ROWS if n is not None
    ) + [None] * 2
    assert [row.start for row in actual] == [0] + [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    encodings = load_tokenizer("byte_bpe_50k.json").encode_batch(
        [text or "" for _, text in ROWS]
    )
    expected = [
        np.array(encoding.ids + [0], ID_TYPE).tobytes() for encoding in encodings
    ]
    written = Counter((row.doc_id, bytes(row.ids)) for row in actual)
    assert written == Counter(zip((doc_id for doc_id, _ in ROWS), expected))

    shards = sorted((folder / "data").iterdir())
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shards) > 3
    assert np.frombuffer(decompressed, "<u2").astype(ID_TYPE).tobytes() == b"".join(
        r.ids for r in actual
    )
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ROWS[:1]), vocabulary, str(folder))


def test_decompresses_only_requested_frames(spark, folder):
    requested_df = documents(
        spark, [(7, ""), (7, ""), (-4, ""), (490, ""), (999, ""), (None, "")]
    )
    expected = (
        read_documents(spark, str(folder)).filter("doc_id IN (7, -4, 490)").collect()
    )
    first_shard = min((folder / "data").iterdir())
    first_shard.write_bytes(b"????" + first_shard.read_bytes()[4:])
    assert sorted(read_documents(spark, str(folder), requested_df).collect()) == sorted(
        expected
    )
    with pytest.raises(Exception, match="frame 0 can't be decompressed"):
        read_documents(spark, str(folder)).collect()


def test_corrupted_or_truncated_shard_never_returns_wrong_ids():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=4)
    writer.add(5, np.array([1, 70_000, 3]))
    writer.add(None, np.array([9]))
    writer.finish()
    original = stream.getvalue()
    bit_flipped = [
        original[:i] + bytes([original[i] ^ 1]) + original[i + 1 :]
        for i in range(len(original))
    ]
    n_rejected = 0
    for content in [
        original,
        *bit_flipped,
        *(original[:size] for size in range(len(original))),
    ]:
        try:
            reader = ShardReader(io.BytesIO(content))
            actual = {
                doc_id: reader.read(n).tolist()
                for n, doc_id in enumerate(reader.doc_ids)
            }
            assert actual == {5: [1, 70_000, 3], None: [9]}
        except CorruptShardError:
            assert content != original
            n_rejected += 1
    assert n_rejected > 1.7 * len(original)


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert write_shards(documents(spark, []), vocabulary, str(tmp_path)).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()

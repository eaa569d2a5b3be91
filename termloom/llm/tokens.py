"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# The dtype of token ids in binary columns. Decode them with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.list_(pa.uint32())
_MAX_FILE_BYTES = 64 * 2**20
_MEMO_BYTES = 24 * 2**20
_WORDS_PER_CALL = 8192
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_LATIN_LETTERS = list(filter(str.isalpha, map(chr, range(0x180))))
_MARKS = sorted(set(string.punctuation) - set("'_"))
_PROBE = (
    "It's 12 34,  a \n b\t c . ! 's ÉΣ ς \u0301x 漢 字\u00a0 y \u2003 z \r\n\r\n   end "
)
_PROBE += "".join(f"a{mark}b {mark} c{mark}{mark} " for mark in _MARKS)


class Vocabulary:
    """A tokenizer definition that is loaded on the driver and broadcast to the executors.

    ``name`` is a path or a file name in ``folder``, which defaults to ``$TOKENIZER_DIR``.
    ``end_id`` is appended to every text, and no other special token is added. A special token that
    appears literally in a text is encoded as that token's id, unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer file")
        definition = path.read_text(encoding="utf-8")
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        ids, offsets = self._encoder().encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def largest_id(self) -> int:
        return max(self.end_id, self._encoder().largest_id)

    def compact_type(self) -> np.dtype:
        """Return the narrowest dtype that fits every token id."""
        return np.dtype("<u2") if self.largest_id() < 2**16 else ID_TYPE

    def _encoder(self) -> "_Encoder":
        """Return the encoder, cached in the broadcast value so workers reuse it across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"], self._specials_as_text)
        return state["encoder"]


class _Encoder:
    """Tokenizer wrapper that caches ids per word, with the same output as encoding whole texts.

    This is only valid if the tokenizer starts a new pre-token at the space before a word and at the
    punctuation after it. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, specials_as_text: bool):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

        specials = self._tokenizer.get_added_tokens_decoder().values()
        reserved = "".join(token.content for token in specials)
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            _SPACE_LEADS + [token.content.encode()[0] for token in specials]
        ] = False
        self._is_letter = np.isin(range(256), list(string.ascii_letters.encode()))
        self._is_mark = np.isin(
            range(256), [ord(mark) for mark in _MARKS if mark not in reserved]
        )

        words = self._cut(pa.array([_PROBE]))[0].to_pylist()
        pre_tokens = [pre_token for word in words for pre_token in self._units(word)]
        specials_safe = not any(
            t.rstrip or t.single_word or t.content.isalpha() for t in specials
        )
        can_split = (
            pre_tokens == self._units(_PROBE) and specials_safe and " " not in reserved
        )
        self._starts_word &= can_split
        self._is_mark &= can_split
        self._spelling = self._learn_spelling() if can_split else {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._cut(texts)
        dict_array = words.dictionary_encode()
        ids = self._look_up(dict_array.dictionary).take(dict_array.indices)
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words, keeping leading spaces. Also return each text's word offset."""
        _, offsets_buffer, data_buffer = pa.concat_arrays(
            [texts.cast(pa.string())]
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[
            spaces[self._starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        punctuation = np.flatnonzero(self._is_mark[data])
        is_boundary[punctuation[self._is_letter[data[punctuation - 1]]]] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        )
        return words, np.searchsorted(boundaries, offsets)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        A full cache evicts its newer half, because common words tend to be in the older half.
        """
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        starts = range(0, len(misses), _WORDS_PER_CALL)
        encoded = [
            self._ask(misses[start : start + _WORDS_PER_CALL].to_pylist())
            for start in starts
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _ask(self, words: list[str]) -> pa.ListArray:
        """Encode words. Words of known letters go directly to the model, at a quarter the cost."""
        letters = "".join(map(chr, self._spelling)).strip()
        is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        fallback_words = [word for word in words if not is_plain(word)]
        encoded = self._tokenizer.encode_batch_fast(
            fallback_words, add_special_tokens=False
        )
        word_ids = {
            word: encoding.ids for word, encoding in zip(fallback_words, encoded)
        }
        tokenize = self._tokenizer.model.tokenize

        def encode_plain(word: str) -> list[int]:
            return [token.id for token in tokenize(word.translate(self._spelling))]

        return pa.array(
            [word_ids[w] if w in word_ids else encode_plain(w) for w in words],
            _ID_LISTS,
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from a leading space and Latin letters to their pre-token form.

        The table is empty unless translating a word reproduces it as a single pre-token.
        """
        char_map = {" ": "".join(self._units(" a"))[:-1]}
        for letter in _LATIN_LETTERS:
            if len(pre_tokens := self._units(f"a{letter}a")) == 1:
                char_map[letter] = pre_tokens[0][1:-1]
        table = str.maketrans(char_map)
        word = "".join(char_map)
        probes = word, word[1:], word[:0:-1]
        return (
            table if all(self._units(w) == [w.translate(table)] for w in probes) else {}
        )

    def _units(self, text: str) -> list[str]:
        """Normalize a text and split it into pre-tokens, which the model encodes independently."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(text)]
        )

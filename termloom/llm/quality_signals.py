"""Text quality signals, computed per row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.expressions import bind
from termloom.functions.text import words

_WINDOW_WORDS = 3
_START_BITS = 31


def compute_quality_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for ``text``.

    - ``n_words`` and ``word_chars``: words, and code points within words;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text;
    - ``n_capitals`` and ``n_non_letters``: uppercase letters, and non-letters within words.
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        words(text),
        lambda tokens: bind(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes equal n-grams adjacent, which avoids quadratic cost on long texts. Integers sort
    much faster than strings, so n-grams are first sorted as a hash with the start index packed into
    the low bits. Only those with a duplicate hash are then compared by their words.
    """
    offsets = range(_WINDOW_WORDS)

    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in offsets]

    def pack_ngram_hash(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram_words(start)), _START_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + offset for offset in offsets))

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _WINDOW_WORDS), pack_ngram_hash
    )
    candidates = _filter_duplicates_by_prefix(
        packed_hashes, lambda packed: F.shiftright(packed, _START_BITS)
    )
    repeated_ngrams = _filter_duplicates_by_prefix(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(repeated_ngrams, get_word_positions))
    )
    return F.when(F.size(tokens) < _WINDOW_WORDS, 0).otherwise(
        F.size(covered_positions)
    )


def _filter_duplicates_by_prefix(
    values: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate prefix. ``prefix_fn`` must give their leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_prefix = prefix_fn(F.get(sorted_values, i - 1))
            next_prefix = prefix_fn(F.get(sorted_values, i + 1))
            return (prefix_fn(value) == prev_prefix) | (prefix_fn(value) == next_prefix)

        return F.filter(sorted_values, is_duplicate)

    return bind(F.sort_array(values), filter_adjacent_duplicates)

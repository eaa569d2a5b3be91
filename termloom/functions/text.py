"""Row-level text normalisation, tokenisation and term counting.

Whitespace always means the six ASCII characters space, tab, LF, VT, FF and CR, and punctuation
the 32 visible non-alphanumeric ASCII characters. Null text is treated as empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.expressions import bind

# Whitespace other than line terminators.
_WHITESPACE_PATTERN = r"[ \t\x0B\f]"
# A run of letters, digits and underscores; a combining mark belongs to its letter or digit.
_WORD_PATTERN = r"(?:[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*+|_)++"


def normalize(text: Column | str) -> Column:
    """Lower-case and remove punctuation, so that ``Well-known`` becomes ``wellknown``."""
    return F.regexp_replace(F.lower(text), r"\p{Punct}", "")


def words(text: Column | str) -> Column:
    """Split on whitespace into non-empty tokens, preserving case and punctuation."""
    return _extract_matches(text, r"\S++")


def boundary_words(text: Column | str) -> Column:
    """Split each line on word boundaries, so that ``It's`` gives ``It``, ``'`` and ``s``.

    Whitespace adjacent to a word is dropped; other whitespace stays in its token.
    """
    padded_word_pattern = f"(?:(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++)?({_WORD_PATTERN}){_WHITESPACE_PATTERN}*+"
    return _extract_matches(
        F.regexp_replace(text, padded_word_pattern, "\n$1\n"), r"[^\n\r]++"
    )


def tally(tokens: Column | str) -> Column:
    """Count an array of tokens, returning an array of ``(term, n)`` structs sorted by term.

    The counts come from run-length encoding the sorted tokens. Each document is counted within its
    own row, so no shuffle is needed.
    """

    def encode_runs(sorted_tokens: Column) -> Column:
        ends = F.array_compact(
            F.transform(
                sorted_tokens,
                lambda token, i: F.when(
                    ~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i
                ),
            )
        )
        return bind(
            ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(sorted_tokens, ends, end, i)
            ),
        )

    def encode_run(
        sorted_tokens: Column, ends: Column, end: Column, i: Column
    ) -> Column:
        run_length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        return F.struct(
            F.get(sorted_tokens, end).alias("term"),
            run_length.cast("bigint").alias("n"),
        )

    return bind(F.sort_array(tokens), encode_runs)


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)

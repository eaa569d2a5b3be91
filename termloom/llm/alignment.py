"""Check whether two word sequences are within a given edit distance."""

from functools import cached_property

import numpy as np

# Sentinels outside the 32-bit word range, so a run of matches stops at the end of either sequence.
_FIRST_END, _SECOND_END = 2**40, 2**41
_INITIAL_STRIDE = 64
_CELLS_PER_BATCH = 2**20
# Bitmask memory is quadratic: a sequence of length n needs up to n**2 bits.
_MAX_BITMASK_LENGTH = 2**13


class BitParallelLCS:
    """Upper bound on the longest common subsequence (LCS) length of two word sequences.

    Each column of the LCS table is encoded as a single integer bit vector (Hyyrö, 2004).
    """

    def __init__(self, words: np.ndarray):
        self._words = words

    def at_most(self, other: np.ndarray) -> int:
        if len(self._words) > _MAX_BITMASK_LENGTH:
            return len(self._words)
        full_mask = unmatched = 2 ** len(self._words) - 1
        for mask in filter(None, map(self._masks.get, other.tolist())):
            matches = unmatched & mask
            unmatched = (unmatched + matches) | (unmatched - matches)
        return len(self._words) - (unmatched & full_mask).bit_count()

    @cached_property
    def _masks(self) -> dict[int, int]:
        masks = {}
        for position, word in enumerate(self._words.tolist()):
            masks[word] = masks.get(word, 0) | 1 << position
        return masks


def is_within_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Uses a banded alignment over the diagonals that can still reach the end, tracking only the
    furthest-reaching point on each (Ukkonen, 1985). Runtime is proportional to the length plus
    the square of the distance.
    """
    n, m = len(first), len(second)
    if abs(n - m) > limit:
        return False
    if max(n, m) - np.count_nonzero(first[:m] == second[:n]) <= limit:
        return True
    a = np.append(first, np.int64(_FIRST_END))
    b = np.append(second, np.int64(_SECOND_END))
    unreachable = np.full(2, -2 * (n + m + 1))
    diagonals = np.zeros(1, np.int64)
    rows = np.zeros(1, np.int64)
    for remaining_edits in range(limit, -1, -1):
        _extend_diagonals(a, b, rows, diagonals)
        if np.maximum(n - rows, m - rows - diagonals).min() <= remaining_edits:
            return True
        min_diagonal = max(diagonals[0] - 1, m - n - remaining_edits + 1, -n)
        max_diagonal = min(diagonals[-1] + 1, m - n + remaining_edits - 1, m)
        if min_diagonal > max_diagonal:
            break
        padded = np.concatenate([unreachable, rows, unreachable])
        prev_rows = padded[
            min_diagonal - diagonals[0] + 1 : max_diagonal - diagonals[0] + 4
        ]
        diagonals = np.arange(min_diagonal, max_diagonal + 1)
        rows = np.maximum(
            np.maximum(prev_rows[1:-1], prev_rows[2:]) + 1, prev_rows[:-2]
        )
        rows = np.minimum(rows, np.minimum(n, m - diagonals))
    return False


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance each diagonal's row past matching words in place, doubling the stride each pass."""
    active = np.flatnonzero(a[rows] == b[rows + diagonals])
    stride = _INITIAL_STRIDE
    while active.size:
        stride = min(stride, max(_CELLS_PER_BATCH // active.size, 1))
        lookahead = rows[active, None] + np.arange(stride)
        matches = a.take(lookahead, mode="clip") == b.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active, stride = active[all_match], 2 * stride

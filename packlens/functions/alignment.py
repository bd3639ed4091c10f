"""Aligns the words of two texts by longest common subsequence (LCS), in linear memory.

Each column of the dynamic programming (DP) table is one bit vector (Crochemore et al., 2001). A table too large to
hold in memory is split in half at a point on an optimal alignment path (Hirschberg, 1975).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column

from packlens.functions.arrow import apply_arrow_udf

# Words per bit vector. DP tables of up to BAND_WORDS**2 cells are held in memory. The alignment remains optimal.
BAND_WORDS = 8192


def _lcs_bit_vectors(
    band: list[str], other: list[str], carries: list[int]
) -> Iterator[int]:
    """Yield one bit vector per word of ``other``, with a 0 at each band position where the LCS length increases.

    ``carries`` flags the words of ``other`` that increase the LCS length over all bands so far. It is updated in place.
    """
    match_masks = defaultdict(int)
    for row, word in enumerate(band):
        match_masks[word] |= 1 << row
    column = row_mask = (1 << len(band)) - 1
    for col, word in enumerate(other):
        matches = column & match_masks.get(word, 0)
        total = column + matches + carries[col]
        column, carries[col] = (total | column ^ matches) & row_mask, total >> len(band)
        yield column


def _lcs_prefix_lengths(
    original: list[str], other: list[str], band_words: int
) -> list[int]:
    """Return the LCS length of ``original`` and each prefix of ``other``."""
    carries = [0] * len(other)
    for band_start in range(0, len(original), band_words):
        for _ in _lcs_bit_vectors(
            original[band_start : band_start + band_words], other, carries
        ):
            pass
    return list(accumulate(carries, initial=0))


def _traceback_alignment(
    original: list[str], other: list[str], first: int
) -> list[int | None]:
    columns = list(_lcs_bit_vectors(original, other, [0] * len(other)))
    alignment = [None] * len(original)
    row = len(original) - 1
    col = len(other) - 1
    while row >= 0 and col >= 0:
        if original[row] == other[col]:
            alignment[row], row, col = first + col, row - 1, col - 1
        elif columns[col] >> row & 1:
            row -= 1
        else:
            col -= 1
    return alignment


def _partners(
    original: list[str], other: list[str], band_words: int, first: int = 0
) -> list[int | None]:
    if (
        len(original) <= 1
        or len(original) <= band_words
        and len(original) * len(other) <= band_words**2
    ):
        return _traceback_alignment(original, other, first)
    upper = original[: len(original) // 2]
    lower = original[len(original) // 2 :]
    forward = _lcs_prefix_lengths(upper, other, band_words)
    backward = _lcs_prefix_lengths(lower[::-1], other[::-1], band_words)
    split = max(
        range(len(other) + 1), key=lambda col: forward[col] + backward[len(other) - col]
    )
    return _partners(upper, other[:split], band_words, first) + _partners(
        lower, other[split:], band_words, first + split
    )


def partners(
    original: Column | str, other: Column | str, band_words: int = BAND_WORDS
) -> Column:
    """For each word of ``original``, return the index of its aligned word in ``other``, or null if unmatched.

    The matched words form a longest common subsequence. Neither array may be null.
    """
    return apply_arrow_udf(
        _partners, "array<int>", original, other, band_words=band_words
    )

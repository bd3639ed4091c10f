"""Word-level edit distance by the bit-vector method of Myers (1999) in the form given by Hyyrö (2003)."""

from collections import defaultdict

from pyspark.sql import Column

from packlens.functions.arrow import apply_arrow_udf

# Distance matrix rows per bit vector. This bounds memory and does not affect the result.
BAND_WORDS = 8192


def _propagate_band_deltas(
    band: list[str], other: list[str], deltas: list[int]
) -> list[int]:
    """Compute the horizontal deltas along a band's last row from those of the row above the band."""
    match_masks = defaultdict(int)
    for row, word in enumerate(band):
        match_masks[word] |= 1 << row
    height = len(band)
    row_mask = (1 << height) - 1
    vert_pos, vert_neg, next_deltas = row_mask, 0, []
    for word, delta in zip(other, deltas):
        match_or_neg = match_masks.get(word, 0) | vert_neg | (delta < 0)
        diag_zero = (
            (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        ) & row_mask
        horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1 | (delta > 0)
        horiz_neg = (vert_pos & diag_zero) << 1 | (delta < 0)
        next_deltas.append((horiz_pos >> height) - (horiz_neg >> height))
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & row_mask
        vert_neg = horiz_pos & diag_zero
    return next_deltas


def _word_edits(
    original: list[str] | None, other: list[str] | None, band_words: int
) -> int | None:
    if original is None or other is None:
        return None
    deltas = [1] * len(other)
    for band_start in range(0, len(original), band_words):
        deltas = _propagate_band_deltas(
            original[band_start : band_start + band_words], other, deltas
        )
    return len(original) + sum(deltas)


def word_edits(
    original: Column | str, other: Column | str, band_words: int = BAND_WORDS
) -> Column:
    """Return the Levenshtein distance (insertions, deletions and substitutions) between two arrays of words."""
    return apply_arrow_udf(_word_edits, "int", original, other, band_words=band_words)

"""Vectorised character classification, tokenisation and word hashing for batches of texts."""

from typing import NamedTuple

import numpy as np

from packlens.llm import ragged


def build_character_table(code_points: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest code point, for building lookup tables of character properties."""
    return np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")


class Words(NamedTuple):
    """The words in a batch of texts, as parallel arrays in reading order."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray

    @classmethod
    def find(
        cls, code_points: np.ndarray, sizes: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Tokenise texts into words: maximal runs of code points flagged in ``word_mask`` within a single text."""
        offsets = ragged.sizes_to_offsets(sizes)
        is_start = ragged.flag_run_starts(word_mask)
        is_start[offsets[:-1][sizes > 0]] = True
        starts, lengths = ragged.runs(is_start)
        is_word = word_mask[starts]
        starts = starts[is_word]
        lengths = lengths[is_word]
        weights = ragged.mix64(
            np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)
        )
        terms = (
            weights[ragged.concat_ranges(0, lengths)] * code_points[word_mask]
        ).view(np.int64)
        hashes = ragged.mix64(
            (ragged.segment_sums(terms, lengths) + lengths).view(np.uint64)
        )
        return cls(
            ragged.owners(np.diff(np.searchsorted(starts, offsets))),
            starts,
            lengths,
            hashes,
        )

    def stems(
        self, code_points: np.ndarray, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and prefix hash of each word with at least ``prefix_length`` characters."""
        is_long_enough = self.length >= prefix_length
        starts = self.start[is_long_enough]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(prefix_length):
            hashes = hashes * ragged.GOLDEN_GAMMA + code_points[starts + offset]
        return self.text[is_long_enough], ragged.mix64(hashes).view(np.int64)

    def grams(self, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the n-grams at ``offsets`` from each word, and a mask of those within a single text."""
        count = max(len(self.hash) - offsets[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset, weight in zip(
            offsets, ragged.mix64(np.array(offsets, np.uint64) + np.uint64(1))
        ):
            hashes += self.hash[offset : offset + count] * (weight | np.uint64(1))
        return hashes, self.text[:count] == self.text[offsets[-1] :]

"""Split texts into segments such that identical byte windows always fall in segments with the same key.

A window's anchor is its minimizer (Roberts et al., 2004): its 32-byte substring with the smallest hash, which depends
only on the window's content. Adjacent windows usually share an anchor and form one segment. Substrings that are
frequent in the corpus become anchors only when a window contains nothing else, and their key is then salted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from packlens.llm import ragged
from packlens.llm.batches import to_byte_strings, value_sizes

ANCHOR_BYTES = 32
_WORD_BYTES = 8
_TABLE_BITS = 22
_BLOCK_BITS = 16
# Maximum window length; a block of positions must fit several windows.
MAX_WINDOW = 1 << (_BLOCK_BITS - 2)


class Texts(NamedTuple):
    """Concatenated byte strings and their boundary offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        return cls(
            np.frombuffer(b"".join(to_byte_strings(values)), np.uint8),
            ragged.sizes_to_offsets(value_sizes(values)),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        """Hash the anchor-sized substrings that start at the given positions."""
        if len(self.data) < ANCHOR_BYTES:
            return np.zeros(0, np.uint64)
        result = np.uint64(0)
        for offset in range(0, ANCHOR_BYTES, _WORD_BYTES):
            words = np.ndarray(
                len(self.data) - ANCHOR_BYTES + 1, "<u8", self.data, offset, strides=1
            )
            result = (
                result ^ (result >> np.uint64(29)) ^ words[positions]
            ) * ragged.GOLDEN_GAMMA
        return result


def sample_hashes(texts: Texts, seeds: np.ndarray, stride: int) -> np.ndarray:
    """Sample one hash from every ``stride`` bytes, at positions determined by each text's seed."""
    num_positions = np.maximum(np.diff(texts.bounds) - ANCHOR_BYTES + 1, 0)
    counts = -(-num_positions // stride)
    rows = ragged.owners(counts)
    intervals = ragged.concat_ranges(0, counts)
    jitter = ragged.mix64(
        ragged.mix64(seeds.view(np.uint64))[rows] + intervals.view(np.uint64)
    ) % np.uint64(stride)
    positions = intervals * stride + jitter.view(np.int64)
    return texts.hashes(
        (texts.bounds[rows] + positions)[positions < num_positions[rows]]
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Segments(NamedTuple):
    """Runs of windows: text row, start offset in the text, window count, and anchor offset in the first window."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def merge_periodic_segments(
    texts: Texts, segments: Segments, window: int
) -> tuple[Segments, np.ndarray]:
    """Merge each run of segments that repeat the preceding segment, and return a mask of these repeats.

    Text with a short period produces one segment per period, or even per byte, which would inflate the shuffles.
    """
    starts = texts.bounds[segments.row] + segments.start
    signatures = (
        segments.row,
        segments.windows,
        segments.anchor,
        texts.hashes(starts + segments.anchor),
    )
    run_starts, counts = ragged.runs(ragged.flag_run_starts(*signatures))
    run_starts = run_starts[counts > 1] + 1
    counts = counts[counts > 1] - 1
    periods = segments.windows[run_starts]
    sizes = counts * periods + window - 1
    positions = ragged.concat_ranges(starts[run_starts], sizes)
    is_periodic = (
        ragged.segment_sums(
            texts.data[positions] != texts.data[positions - np.repeat(periods, sizes)],
            sizes,
        )
        == 0
    )
    run_starts = run_starts[is_periodic]
    counts = counts[is_periodic]
    windows = segments.windows.copy()
    is_repeat = np.zeros(len(starts), bool)
    windows[ragged.concat_ranges(run_starts + 1, counts - 1)] = 0
    windows[run_starts] *= counts
    is_repeat[run_starts] = True
    return (
        Segments(
            *(column[windows > 0] for column in segments._replace(windows=windows))
        ),
        is_repeat[windows > 0],
    )


class AnchorSelector:
    """Selects anchors for fixed-length windows, given the number of salt buckets for each frequent substring."""

    def __init__(
        self, window: int, frequent_hashes: np.ndarray, salt_buckets: np.ndarray
    ):
        self.window = window
        order = np.argsort(frequent_hashes)
        self._frequent = frequent_hashes[order]
        self._parts = salt_buckets[order]
        self._may_be_frequent = np.zeros(1 << _TABLE_BITS, bool)
        self._may_be_frequent[frequent_hashes >> (64 - _TABLE_BITS)] = True

    def _is_avoided(self, hashes: np.ndarray) -> np.ndarray:
        return self._may_be_frequent[hashes.view(np.int64) >> (64 - _TABLE_BITS)]

    def segments(self, texts: Texts) -> Iterator[Segments]:
        """Yield segments that cover every window of the texts exactly once, one block of positions at a time."""
        width = self.window - ANCHOR_BYTES + 1
        block_size = (1 << _BLOCK_BITS) - width
        position_mask = np.uint64((1 << _BLOCK_BITS) - 1)
        for block_start in range(0, len(texts.data) - self.window + 1, block_size):
            hashes = texts.hashes(
                slice(block_start, block_start + block_size + width - 1)
            )
            ranks = (hashes >> np.uint64(1)) & ~position_mask | np.arange(
                len(hashes), dtype=np.uint64
            )
            ranks[self._is_avoided(hashes)] |= np.uint64(1 << 63)
            anchors = (_sliding_minimum(ranks, width) & position_mask).view(np.int64)
            is_start = ragged.flag_run_starts(anchors)
            low, high = np.searchsorted(
                texts.bounds, [block_start, block_start + len(anchors)]
            )
            is_start[texts.bounds[low:high] - block_start] = True
            starts, counts = ragged.runs(is_start)
            rows = texts.row_at(block_start + starts)
            counts = np.minimum(
                counts, texts.bounds[rows + 1] - self.window + 1 - block_start - starts
            )
            block_segments = Segments(
                rows,
                block_start + starts - texts.bounds[rows],
                counts,
                anchors[starts] - starts,
            )
            yield Segments(*(column[counts > 0] for column in block_segments))

    def keys(
        self, texts: Texts, segments: Segments, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's key and whether it is salted, in which case identical windows may have other keys."""
        keys = texts.hashes(
            texts.bounds[segments.row] + segments.start + segments.anchor
        ).view(np.int64)
        salt_buckets = np.ones(len(keys), np.int64)
        candidates = np.flatnonzero(self._is_avoided(keys))
        indices = np.searchsorted(self._frequent[:-1], keys[candidates])
        salt_buckets[candidates] = np.where(
            self._frequent[indices] == keys[candidates], self._parts[indices], 1
        )
        salt_hashes = ragged.mix64(
            ragged.mix64(seeds.view(np.uint64))[segments.row]
            + segments.start.view(np.uint64)
        )
        return keys + salt_hashes.view(np.int64) % salt_buckets, salt_buckets > 1

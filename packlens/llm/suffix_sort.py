"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) up to a fixed depth, vectorised across buckets.

Multikey quicksort orders the suffixes of each bucket by their first bytes. The groups that are still tied have
long common prefixes, on which quicksort is slow. Blind tries sort those with one comparison per suffix.
"""

import numpy as np

from packlens.llm import ragged

SHALLOW_DEPTH = 24
_WORD_BYTES = 8
_NO_DIFFERENCE = np.iinfo(np.int64).max


class _Suffixes:
    """Suffixes of a byte array, each truncated to its own depth."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray):
        self._data = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
        self._words = np.ndarray(len(data) + 1, ">u8", self._data, strides=1)
        self._starts = starts
        self.depths = depths

    def word(self, suffixes: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at ``offset`` in each suffix, as an integer that preserves their sort order."""
        excess_bytes = np.maximum(offset + _WORD_BYTES - self.depths[suffixes], 0)
        return self._words[self._starts[suffixes] + offset] >> (8 * excess_bytes).view(
            np.uint64
        )

    def bit(self, suffixes: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bit_index >> 3)]
            >> (7 - (bit_index & 7))
            & 1
        )

    def first_difference(
        self, suffixes: np.ndarray, others: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the index of the first differing bit, from byte ``offset`` on, for pairs of equal-depth suffixes."""
        result = np.full(len(suffixes), _NO_DIFFERENCE)
        tied = np.arange(len(suffixes))
        while tied.size:
            depths = self.depths[suffixes[tied]]
            diff_bits = self.word(suffixes[tied], offset) ^ self.word(
                others[tied], offset
            )
            mismatches = np.flatnonzero(diff_bits)
            smeared = diff_bits[mismatches]
            for shift in (1, 2, 4, 8, 16, 32):
                smeared |= smeared >> np.uint64(shift)
            result[tied[mismatches]] = 8 * np.minimum(
                offset + _WORD_BYTES, depths[mismatches]
            ) - np.bitwise_count(smeared)
            offset += _WORD_BYTES
            tied = tied[(diff_bits == 0) & (depths > offset)]
        return result


def _multikey_quicksort(
    text: _Suffixes, order: np.ndarray, is_first: np.ndarray, shallow_depth: int
) -> None:
    """Refine the flagged groups of ``order`` in place, until each shares its first ``shallow_depth`` bytes.

    Each pass partitions every unresolved group three ways around a pivot's next word. Only the equal partition
    advances to the following word.
    """
    prefix_lengths = np.zeros(len(order), np.int64)
    active = np.arange(len(order))
    while True:
        is_singleton = is_first[active] & np.append(is_first, True)[active + 1]
        active = active[
            ~is_singleton
            & (
                prefix_lengths[active]
                < np.minimum(text.depths[order[active]], shallow_depth)
            )
        ]
        if not active.size:
            return
        starts, sizes = ragged.runs(is_first[active])
        words = text.word(order[active], prefix_lengths[active])
        pivots = np.repeat(words[starts + sizes // 2], sizes)
        partition_ids = 3 * ragged.owners(sizes) + (words >= pivots) + (words > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active] = order[active[permutation]]
        is_first[active] = ragged.flag_run_starts(partition_ids[permutation])
        prefix_lengths[active] += _WORD_BYTES * (words == pivots)[permutation]


class _PatriciaTries:
    """One binary Patricia trie per group. A node stores only the index of the bit on which it branches.

    ``_links`` holds each trie's root, followed by the two children of each node. A link is a node index, or the
    bitwise complement of a suffix index for a leaf.
    """

    def __init__(
        self,
        text: _Suffixes,
        first_leaves: np.ndarray,
        capacity: int,
        prefix_length: int,
    ):
        self._text = text
        self._known_bytes = prefix_length
        self._roots, self._nodes = len(first_leaves), 0
        self._links = np.append(~first_leaves, np.zeros(2 * capacity, np.int64))
        self._bits = np.zeros(capacity, np.int64)

    def _descend(
        self, suffixes: np.ndarray, trie_ids: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Traverse each suffix's trie to the link to a leaf, or to a node that branches on ``stop_bit`` or later."""
        link_indices = trie_ids.copy()
        active = np.arange(len(suffixes))
        while active.size:
            nodes = self._links[link_indices[active]]
            bits = self._bits[np.maximum(nodes, 0)]
            should_descend = (nodes >= 0) & (bits < stop_bit[active])
            active = active[should_descend]
            link_indices[active] = (
                self._roots
                + 2 * nodes[should_descend]
                + self._text.bit(suffixes[active], bits[should_descend])
            )
        return link_indices

    def insert(self, suffixes: np.ndarray, trie_ids: np.ndarray) -> np.ndarray:
        """Insert suffixes and return their leaves: an equal suffix, itself, or -1 to retry after a link conflict."""
        leaves = ~self._links[
            self._descend(suffixes, trie_ids, np.full(len(suffixes), _NO_DIFFERENCE))
        ]
        bits = self._text.first_difference(suffixes, leaves, self._known_bytes)
        to_insert = np.flatnonzero(bits != _NO_DIFFERENCE)
        link_indices, first_per_link = np.unique(
            self._descend(suffixes[to_insert], trie_ids[to_insert], bits[to_insert]),
            return_index=True,
        )
        leaves[to_insert] = -1
        to_insert = to_insert[first_per_link]
        leaves[to_insert] = suffixes[to_insert]
        nodes = self._nodes + np.arange(len(to_insert))
        sides = self._text.bit(suffixes[to_insert], bits[to_insert])
        self._links[self._roots + 2 * nodes + sides] = ~suffixes[to_insert]
        self._links[self._roots + 2 * nodes + 1 - sides] = self._links[link_indices]
        self._links[link_indices], self._bits[nodes] = nodes, bits[to_insert]
        self._nodes += len(to_insert)
        return leaves

    def leaves_in_order(self) -> np.ndarray:
        level = self._links[: self._roots]
        while (internal := np.flatnonzero(level >= 0)).size:
            children = self._roots + 2 * level[internal]
            level = np.insert(level, internal + 1, self._links[children + 1])
            level[internal + np.arange(len(internal))] = self._links[children]
        return ~level


def _blind_sort(
    text: _Suffixes, order: np.ndarray, is_first: np.ndarray, prefix_length: int
) -> None:
    """Sort in place the groups whose suffixes share their first ``prefix_length`` bytes and extend beyond them."""
    is_singleton = is_first & np.append(is_first[1:], True)
    active = np.flatnonzero(~is_singleton & (text.depths[order] > prefix_length))
    suffixes = order[active]
    starts, sizes = ragged.runs(is_first[active])
    group_ids = ragged.owners(sizes)
    index_in_group = ragged.concat_ranges(0, sizes)
    tries = _PatriciaTries(text, suffixes[starts], len(active), prefix_length)
    leaves = np.where(index_in_group == 0, suffixes, -1)
    # A link accepts only one new leaf per pass, so the insertion limit grows at the same rate as the tries.
    insert_limit = 2
    while (leaves < 0).any():
        pending = np.flatnonzero((leaves < 0) & (index_in_group < insert_limit))
        leaves[pending] = tries.insert(suffixes[pending], group_ids[pending])
        insert_limit = min(2 * insert_limit, len(active))
    sorted_leaves = tries.leaves_in_order()
    ranks = np.zeros(len(order), np.int64)
    ranks[sorted_leaves] = np.arange(len(sorted_leaves))
    permutation = np.argsort(ranks[leaves], kind="stable")
    order[active] = suffixes[permutation]
    is_first[active] = ragged.flag_run_starts(leaves[permutation])


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start : start + depth]`` within their buckets. Depths must be equal within a bucket.

    Returns the stably sorted suffix array, and a mask that flags each bucket's first entry and every entry that
    differs from the previous one.
    """
    text = _Suffixes(data, starts, depths)
    order = np.argsort(buckets, kind="stable")
    is_first = ragged.flag_run_starts(buckets[order])
    _multikey_quicksort(text, order, is_first, shallow_depth)
    _blind_sort(text, order, is_first, shallow_depth)
    return order, is_first

"""A SentencePiece BPE vocabulary as a deterministic transducer whose transitions count the tokens they emit.

A state is the pending text whose tokenisation still depends on later input. Reading a character emits every token
that is common to all continuations. The full transducer has many millions of states, so, like a lazy DFA for a
regular expression, it compiles each transition on first use.
"""

import math

import numpy as np

from packlens.llm import ragged

SPACE_MARK = "▁"
START = 0
# Input symbols. PADDING is a no-op, END flushes the pending text, and the next four represent out-of-vocabulary
# characters of 1 to 4 UTF-8 bytes, which fall back to one token per byte.
PADDING, END = 0, 1
_FIRST_CHARACTER = END + 5
_UTF8_LENGTH_LIMITS = [0x80, 0x800, 0x10000]

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_TABLE_BITS = 21


class CountingTransducer:
    """A token-counting transducer, vectorised over many independent runs."""

    def __init__(self, scores: dict[str, float], max_transitions: int = 1_000_000):
        self._scores = scores
        self._prefixes = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._characters = sorted(piece for piece in scores if len(piece) == 1)
        self._max_transitions = max_transitions
        self.symbols = (
            END + 1 + np.searchsorted(_UTF8_LENGTH_LIMITS, np.arange(0x110000), "right")
        ).astype(np.int32)
        self.symbols[list(map(ord, self._characters))] = _FIRST_CHARACTER + np.arange(
            len(self._characters)
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE_MARK)]
        self._forget()

    def _forget(self) -> None:
        # Each state's pending text and candidate segmentations: for every position at which an incomplete token
        # may start, a bit mask of the token boundaries up to that position.
        self._pending: list[tuple[str, tuple[int, ...]]] = [("", (1,))]
        self._states = {"": START}
        self._transitions: dict[int, int] = {}
        # A direct-mapped cache of the transitions, for vectorised lookups in numpy.
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)
        self.longest_pending = 0

    def trim(self) -> None:
        """Reset the transducer if it exceeds ``max_transitions``. A reset invalidates all earlier states."""
        if len(self._transitions) > self._max_transitions:
            self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the number of tokens that each transition emits."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (
            (keys.view(np.uint64) * ragged.GOLDEN_GAMMA) >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if misses.size:
            compiled = self._transitions
            entries[misses, 0] = keys[misses]
            entries[misses, 1] = [
                compiled[key] if key in compiled else self._compile(key)
                for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1] >> _COUNT_BITS, entries[:, 1] & ((1 << _COUNT_BITS) - 1)

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        text, segmentations = self._pending[state]
        if symbol == PADDING:
            next_state, emitted = state, 0
        elif symbol < _FIRST_CHARACTER:
            next_state = START
            emitted = segmentations[-1].bit_count() - 1 + symbol - END
        else:
            next_state, emitted = self._extend(
                text + self._characters[symbol - _FIRST_CHARACTER], segmentations
            )
        self._transitions[key] = next_state << _COUNT_BITS | emitted
        return self._transitions[key]

    def _extend(self, text: str, segmentations: tuple[int, ...]) -> tuple[int, int]:
        """Return the next state and the number of emitted tokens for a text just extended by one character."""
        complete_masks = [
            mask
            for mask in segmentations
            if text[mask.bit_length() - 1 :] in self._scores
        ]
        full_mask = (
            complete_masks[0] | 1 << len(text)
            if len(complete_masks) == 1
            else self._merge(text)
        )
        candidate_masks = [
            mask
            for mask in segmentations
            if text[mask.bit_length() - 1 :] in self._prefixes
        ] + [full_mask]
        common_boundaries = full_mask
        for mask in candidate_masks:
            common_boundaries &= mask
        emitted_length = common_boundaries.bit_length() - 1
        pending_text = text[emitted_length:]
        if pending_text not in self._states:
            self._states[pending_text] = len(self._pending)
            self._pending.append(
                (
                    pending_text,
                    tuple(mask >> emitted_length for mask in candidate_masks),
                )
            )
            self.longest_pending = max(self.longest_pending, len(pending_text))
        return self._states[pending_text], common_boundaries.bit_count() - 1

    def _merge(self, text: str) -> int:
        """Apply BPE merges to a short text and return its token boundaries as a bit mask.

        The highest-scoring pair merges first, leftmost on ties.
        """
        boundaries = list(range(len(text) + 1))
        while len(boundaries) > 2:
            scores = [
                self._scores.get(text[start:end], -math.inf)
                for start, end in zip(boundaries, boundaries[2:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            del boundaries[scores.index(best_score) + 1]
        return sum(1 << boundary for boundary in boundaries)

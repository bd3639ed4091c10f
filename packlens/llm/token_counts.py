"""Counts SentencePiece tokens with a finite-state transducer, without materialising the tokens.

Texts are split into chunks that are processed in parallel. A chunk's state map gives the exit state and the number
of emitted tokens for each possible entry state. A parallel scan composes the maps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from packlens.llm import ragged
from packlens.llm.batches import PerWorker, to_code_points, apply_sliced_udf, to_strings
from packlens.llm.corpus import text_or_empty
from packlens.llm.transducer import END, PADDING, SPACE_MARK, START, CountingTransducer

CHUNK_LENGTH = 128
# Runs that enter a chunk in different states nearly always converge within this many symbols.
_HEAD_LENGTH = 16
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1
# Detects any normalisation other than replacing spaces with the space marker.
_NORMALISATION_PROBE = " A  ﬁＡ\t\n "


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the merge score of each normal piece of a BPE model with byte fallback and identity normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
    if model.normalize(_NORMALISATION_PROBE) != expected or not any(
        map(model.is_byte, ids)
    ):
        raise ValueError(
            f"{model_path} normalises text or lacks byte fallback, which the transducer does not model"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }


class _StateMaps(NamedTuple):
    """The entries of all chunks' state maps, sorted by ``key``, which packs the chunk index and entry state."""

    key: np.ndarray
    exit_state: np.ndarray
    emitted: np.ndarray

    @property
    def chunk(self) -> np.ndarray:
        return self.key >> _STATE_BITS

    @property
    def successor(self) -> np.ndarray:
        return (self.chunk + 1) << _STATE_BITS | self.exit_state

    def plus(self, other: "_StateMaps") -> "_StateMaps":
        columns = [np.concatenate(pair) for pair in zip(self, other)]
        order = np.argsort(columns[0])
        return _StateMaps(*(column[order] for column in columns))


def _run(
    transducer: CountingTransducer,
    states: np.ndarray,
    symbols: np.ndarray,
    chunks: np.ndarray | slice = slice(None),
) -> tuple[np.ndarray, np.ndarray]:
    """Run the transducer over chunks (columns of ``symbols``), each from its own entry state."""
    emitted = np.zeros(len(states), np.int64)
    for row in symbols if len(states) else ():
        states, counts = transducer.step(states, row[chunks])
        emitted += counts
    return states, emitted


def _candidate_entry_states(
    transducer: CountingTransducer, symbols: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    """Return keys for each chunk's possible entry states, derived from the suffixes of the preceding chunk."""
    lengths = range(1, min(transducer.longest_pending, len(symbols)) + 1)
    start_states = np.full(len(chunks), START)
    states = [
        _run(transducer, start_states, symbols[-length:], chunks - 1)[0]
        for length in lengths
    ]
    return (chunks << _STATE_BITS | np.array([start_states, *states])).ravel()


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    text_ids: np.ndarray,
    is_last: np.ndarray,
) -> _StateMaps:
    """Build a state map for each chunk that covers every exit state of the preceding chunk's map.

    Every chunk is first run from the start state. Other runs reuse that result if they converge with it. Runs never
    converge on periodic text, so a text that needs a third pass gets all its candidate entry states at once.
    """
    head = symbols[:_HEAD_LENGTH]
    tail = symbols[_HEAD_LENGTH:]
    head_state, head_count = _run(transducer, np.full(len(text_ids), START), head)
    exit_state, tail_count = _run(transducer, head_state, tail)
    maps = _StateMaps(
        np.arange(len(text_ids)) << _STATE_BITS, exit_state, head_count + tail_count
    )
    passes = 1
    while (keys := np.setdiff1d(maps.successor[~is_last[maps.chunk]], maps.key)).size:
        passes += 1
        if passes == 3:
            chunks = (
                np.flatnonzero(
                    np.isin(text_ids, text_ids[keys >> _STATE_BITS]) & ~is_last
                )
                + 1
            )
            keys = np.setdiff1d(
                np.append(keys, _candidate_entry_states(transducer, symbols, chunks)),
                maps.key,
            )
        chunks = keys >> _STATE_BITS
        states, counts = _run(transducer, keys & _STATE_MASK, head, chunks)
        exits = exit_state[chunks]
        remaining_counts = tail_count[chunks]
        unconverged = np.flatnonzero(states != head_state[chunks])
        exits[unconverged], remaining_counts[unconverged] = _run(
            transducer, states[unconverged], tail, chunks[unconverged]
        )
        maps = maps.plus(_StateMaps(keys, exits, counts + remaining_counts))
    return maps


def _scan(maps: _StateMaps, is_last: np.ndarray) -> np.ndarray:
    """Count the tokens from each entry to the end of its text by pointer jumping, doubling the span on each pass."""
    sentinel = len(maps.key)
    next_entry = np.append(
        np.where(
            is_last[maps.chunk], sentinel, np.searchsorted(maps.key, maps.successor)
        ),
        sentinel,
    )
    total = np.append(maps.emitted, 0)
    while (next_entry != sentinel).any():
        total = total + total[next_entry]
        next_entry = next_entry[next_entry]
    return total


def count_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Count the tokens in each text. As in SentencePiece, non-empty texts are prefixed with a space."""
    transducer.trim()
    code_points, sizes = to_code_points([f" {text}" if text else "" for text in texts])
    chunk_counts = sizes // chunk_length + 1
    chunk_offsets = ragged.sizes_to_offsets(chunk_counts)
    text_starts = chunk_offsets[:-1] * chunk_length
    symbols = np.full(chunk_offsets[-1] * chunk_length, PADDING, np.int32)
    symbols[ragged.concat_ranges(text_starts, sizes)] = transducer.symbols[code_points]
    symbols[text_starts + sizes] = END
    is_last = np.zeros(chunk_offsets[-1], bool)
    is_last[chunk_offsets[1:] - 1] = True
    symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, chunk_length).T)
    maps = _build_state_maps(
        transducer, symbols_by_step, ragged.owners(chunk_counts), is_last
    )
    return _scan(maps, is_last)[
        np.searchsorted(maps.key, chunk_offsets[:-1] << _STATE_BITS | START)
    ]


def with_token_counts(
    documents: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text. All rows are
    preserved, including duplicates, and an existing ``n_tokens`` column is replaced. No shuffle is required.
    """
    transducer_cache = PerWorker(
        documents.sparkSession, CountingTransducer, load_piece_scores(model_path)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(transducer_cache.get(), to_strings(texts)))

    return documents.withColumn(
        "n_tokens",
        apply_sliced_udf(count_batch_tokens, "long", text_or_empty(text_column)),
    )

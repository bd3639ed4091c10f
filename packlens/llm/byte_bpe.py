"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids back to bytes and text.

The ``tokenizers`` library handles pre-tokenization and merging. It represents every byte as a printable character,
so rank files are converted to that alphabet and decoding reverses the mapping.
"""

import base64
import json
import string
from collections.abc import Callable, Iterable
from itertools import chain, count, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from packlens.llm import ragged
from packlens.llm.batches import (
    PerWorker,
    binary_array,
    to_byte_strings,
    list_array,
    apply_sliced_udf,
    value_sizes,
    struct_array,
)
from packlens.llm.corpus import text_or_empty, expand_struct

# Bytes that map to their own code point; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of whitespace characters, plus the remaining control characters.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_REPLACEMENT = "�".encode()

ID_BYTES = 4
_OFFSETS = "starts array<int>, ends array<int>"
_SLICE_BYTES = 2 << 20
_DECODE_SLICE_IDS = 1 << 18
_WORDS_PER_STRING = 128
_REMEMBERED_WORDS = 500_000
_REMEMBERED_TOKENS = 3_000_000


def byte_characters() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Find the two tokens that merge into ``token`` by applying all earlier merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, ranks[token]) for left, right in pairwise(parts)
        ]
        best = pair_ranks.index(min(pair_ranks))
        if pair_ranks[best] >= ranks[token]:
            raise ValueError(f"Token {token!r} is not a merge of two earlier tokens")
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def load_tokenizer_definition(path: str) -> str:
    """Read the tokenizer JSON from a ``tokenizers`` file, or build it from a ``.tiktoken`` rank file.

    Rank files have no split pattern, so the standard byte-level one is used: contractions, then letters, digits or
    other symbols with an optional leading space, then whitespace.
    """
    if not path.endswith(".tiktoken"):
        return Path(path).read_text(encoding="utf-8")
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    byte_to_char = byte_characters()
    token_strings = {
        token: "".join(byte_to_char[byte] for byte in token) for token in ranks
    }
    merged_tokens = [token for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    merges = [
        tuple(token_strings[part] for part in _find_merge_pair(token, ranks))
        for token in merged_tokens
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token_strings[token]: rank for token, rank in ranks.items()}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def _build_token_bytes(config: dict) -> list[bytes]:
    """Map each token id to its bytes via the inverse byte table. Unused ids, and one past the last, map to U+FFFD."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    if (
        not is_standard
        or config["normalizer"]
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    ):
        raise ValueError(
            "Expected a byte-level tokenizer that neither adds, drops nor normalises characters"
        )
    char_to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    tokens = {token["id"]: token["content"].encode() for token in added_tokens}
    for token_string, token_id in config["model"]["vocab"].items():
        if token_id not in tokens:
            tokens[token_id] = bytes(map(char_to_byte.get, token_string))
    return [tokens.get(token_id, _REPLACEMENT) for token_id in range(max(tokens) + 2)]


def _byte_mask(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


class Encoder:
    """Tokenizes each distinct word only once, and keeps a bounded word cache across batches.

    Word boundaries are positions where the split pattern always splits: before the last whitespace character
    preceding other text, and between a letter and a punctuation mark.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._token_sizes = np.array(list(map(len, _build_token_bytes(config))))
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._is_space = _byte_mask(set(b" \n").difference(*added_tokens))
        self._is_mark = _byte_mask(set(b".,;:!?").difference(*added_tokens))
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._begins_word = ~_byte_mask(
            _SPACE_LEADS + [token[0] for token in added_tokens]
        )
        self._words: dict[bytes, int] = {}
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _spaces_before_words(self, data: np.ndarray) -> np.ndarray:
        mask = self._is_space[data]
        mask[:-1] &= self._begins_word[data[1:]]
        mask[-1:] = False
        return mask

    def _learn(self, words: np.ndarray) -> None:
        """Encode and cache new words, concatenating them where the pattern is guaranteed to split them again."""
        joined = b"".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        offsets = ragged.sizes_to_offsets(sizes)
        can_concat = self._spaces_before_words(np.frombuffer(joined, np.uint8))[
            offsets[:-1]
        ] & (sizes > 1)
        can_concat[::_WORDS_PER_STRING] = False
        split_points = [*offsets[:-1][~can_concat].tolist(), len(joined)]
        texts = (joined[start:end].decode() for start, end in pairwise(split_points))
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        word_ends = np.searchsorted(
            ragged.sizes_to_offsets(self._token_sizes[ids]), offsets[1:]
        )
        self._words.update(zip(words, count(len(self._words))))
        self._bounds = np.append(self._bounds, self._bounds[-1] + word_ends)
        self._ids = np.append(self._ids, ids)

    def _make_room(self) -> None:
        """Trim the cache by evicting the most recently added words, since frequent words tend to appear early."""
        num_retained = min(
            _REMEMBERED_WORDS,
            np.searchsorted(self._bounds, _REMEMBERED_TOKENS, "right") - 1,
        )
        for _ in range(len(self._words) - num_retained):
            self._words.popitem()
        self._bounds = self._bounds[: num_retained + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        self._make_room()
        cache_indices = np.fromiter(
            map(self._words.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words[misses])
        return cache_indices

    def encode(self, texts: pa.Array, with_offsets: bool) -> pa.Array:
        """Return a struct per text with token ``ids`` and, optionally, their ``starts`` and ``ends`` in code points."""
        sizes = value_sizes(texts)
        text_offsets = ragged.sizes_to_offsets(sizes)
        data = np.frombuffer(b"".join(to_byte_strings(texts)), np.uint8)
        is_start = self._spaces_before_words(data)
        punct_positions = np.flatnonzero(self._is_mark[data])
        is_start[punct_positions[self._is_letter[data[punct_positions - 1]]]] = True
        is_start[text_offsets[1:][sizes > 0] - 1] = False
        is_start[text_offsets[:-1][sizes > 0]] = True
        word_starts, word_sizes = ragged.runs(is_start)
        words = binary_array(data, word_sizes).dictionary_encode()
        cache_indices = self._look_up(to_byte_strings(words.dictionary))
        word_indices = words.indices.to_numpy()
        tokens_per_word = (
            self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        )[word_indices]
        fields = {
            "ids": self._ids[
                ragged.concat_ranges(
                    self._bounds[cache_indices][word_indices], tokens_per_word
                )
            ]
        }
        tokens_per_text = np.diff(
            ragged.sizes_to_offsets(tokens_per_word)[
                np.searchsorted(word_starts, text_offsets)
            ]
        )
        if with_offsets:
            char_offsets = ragged.sizes_to_offsets(data & 0xC0 != 0x80)
            token_offsets = ragged.sizes_to_offsets(self._token_sizes[fields["ids"]])
            text_start = np.repeat(char_offsets[text_offsets[:-1]], tokens_per_text)
            fields["starts"] = char_offsets[token_offsets[:-1] + 1] - 1 - text_start
            fields["ends"] = char_offsets[token_offsets[1:]] - text_start
        return struct_array(
            **{
                name: list_array(values, tokens_per_text)
                for name, values in fields.items()
            }
        )


class Decoder:
    """Decodes each list of token ids by concatenating the tokens' bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokens = pa.array(
            _build_token_bytes(json.loads(tokenizer_json)), pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_bytes = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data = np.frombuffer(token_bytes.buffers()[2] or b"", np.uint8)
        return binary_array(
            data, ragged.segment_sums(value_sizes(token_bytes), value_sizes(id_lists))
        )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return binary_array(
        id_lists.flatten().to_numpy().astype("<u4"), ID_BYTES * value_sizes(id_lists)
    )


def _apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_column: str
) -> Column:
    return apply_sliced_udf(
        func,
        return_type,
        F.make_valid_utf8(text_or_empty(text_column)),
        slice_bytes=_SLICE_BYTES,
    )


def encode(
    documents: DataFrame, tokenizer_json: str, text_column: str = "text"
) -> DataFrame:
    """Add the token ``ids`` of each text, and the tokens' ``starts`` and ``ends`` in code points.

    Tokens that share the bytes of one character all span that character. No special tokens are added, and nothing
    is truncated or padded. Null and empty texts have no tokens, and invalid UTF-8 is treated as U+FFFD. All rows are
    kept, including duplicates, and existing columns with these names are replaced. No shuffle is required.
    """
    encoder = PerWorker(documents.sparkSession, Encoder, tokenizer_json)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return encoder.get().encode(texts, with_offsets=True)

    return expand_struct(
        documents,
        _apply_text_udf(encode_texts, f"ids array<int>, {_OFFSETS}", text_column),
    )


def encode_packed(
    documents: DataFrame, tokenizer_json: str, text_column: str = "text"
) -> DataFrame:
    """Like ``encode``, but add only ``packed_ids``: little-endian uint32 values, the format that trainers load."""
    encoder = PerWorker(documents.sparkSession, Encoder, tokenizer_json)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _pack_token_ids(
            encoder.get().encode(texts, with_offsets=False).field("ids")
        )

    return documents.withColumn(
        "packed_ids", _apply_text_udf(encode_texts, "binary", text_column)
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_json: str, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode to verify a tokenization, using one Python worker per task instead of two.

    Adds ``packed_ids``, ``starts``, ``ends`` and ``decoded_bytes``.
    """
    encoder, decoder = (
        PerWorker(documents.sparkSession, factory, tokenizer_json)
        for factory in (Encoder, Decoder)
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids, starts, ends = encoder.get().encode(texts, with_offsets=True).flatten()
        return struct_array(
            packed_ids=_pack_token_ids(ids),
            starts=starts,
            ends=ends,
            decoded_bytes=decoder.get().decode(ids),
        )

    schema = f"packed_ids binary, {_OFFSETS}, decoded_bytes binary"
    return expand_struct(documents, _apply_text_udf(round_trip, schema, text_column))


def decode(rows: DataFrame, tokenizer_json: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded_text``, replacing existing columns with these names.

    Token bytes are concatenated before UTF-8 decoding, so a character split across tokens is decoded intact. A
    truncated character becomes U+FFFD in the text and is left unchanged in the bytes. A null list is treated as
    empty, and a null or unknown id decodes to U+FFFD.
    """
    decoder = PerWorker(rows.sparkSession, Decoder, tokenizer_json)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decoder.get().decode(id_lists)

    decoded_bytes = apply_sliced_udf(
        decode_ids, "binary", F.col(ids_column), slice_bytes=_DECODE_SLICE_IDS
    )
    decoded_text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return rows.withColumn("decoded_bytes", decoded_bytes).withColumn(
        "decoded_text", decoded_text
    )

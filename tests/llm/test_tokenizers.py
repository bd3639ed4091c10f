"""Test token counting and byte-level BPE against the reference tokenizer libraries."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packlens.llm import byte_bpe, queries
from packlens.llm.corpus import tokenizer_path
from packlens.llm.token_counts import count_tokens, load_piece_scores, with_token_counts
from packlens.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_fuzz_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_executed_plan, read_records

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZER_EDGE_CASES = [text or "" for text in EDGE_CASE_TEXTS] + generate_fuzz_texts(
    1, 1500
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def definition():
    return byte_bpe.load_tokenizer_definition(
        tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def ranked():
    lines = (
        Path(tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_length", [3, 20, 128])
def test_chunked_token_counts_match_sentencepiece(model_path, pieces, chunk_length):
    scores = load_piece_scores(model_path)
    rng = random.Random(2)
    vocabulary = list(scores)
    texts = TOKENIZER_EDGE_CASES + [
        "".join(rng.choices(vocabulary, k=30)) for _ in range(500)
    ]
    counts = count_tokens(CountingTransducer(scores), texts, chunk_length)
    assert counts.tolist() == [len(ids) for ids in pieces.encode(texts)]


def test_token_counts_are_correct_after_transducer_reset(model_path, pieces):
    transducer = CountingTransducer(load_piece_scores(model_path), max_transitions=10)
    for text in TOKENIZER_EDGE_CASES[:20]:
        assert count_tokens(transducer, [text]).tolist() == [len(pieces.encode(text))]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, model_path, pieces):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, generate_text(random.Random(3), 250_000)),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows)), model_path
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(i, len(pieces.encode(text or ""))) for i, text in rows],
    )


def test_token_counts_match_sentencepiece_on_sample_data(spark, sample_dir, pieces):
    doc_counts = [
        (row["doc_id"], row["text"], len(pieces.encode(row["text"])))
        for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in doc_counts
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_rank_file_encoding_matches_tiktoken_with_cache_eviction(
    definition, ranked, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_WORDS", 50)
    encoder = byte_bpe.Encoder(definition)
    vocabulary = [token.decode(errors="ignore") for token in ranked.token_byte_values()]
    for texts in (
        TOKENIZER_EDGE_CASES[:700],
        TOKENIZER_EDGE_CASES[700:],
        vocabulary,
        [""],
    ):
        ids = encoder.encode(pa.array(texts), with_offsets=False).field("ids")
        assert ids.to_pylist() == [ranked.encode_ordinary(text) for text in texts]


def test_ids_and_offsets_match_hugging_face_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = byte_bpe.Encoder(byte_bpe.load_tokenizer_definition(path)).encode(
        pa.array(TOKENIZER_EDGE_CASES), with_offsets=True
    )
    expected = Tokenizer.from_file(path).encode_batch(
        TOKENIZER_EDGE_CASES, add_special_tokens=False
    )
    actual = [
        (row["ids"], list(zip(row["starts"], row["ends"])))
        for row in encoded.to_pylist()
    ]
    assert actual == [(encoding.ids, encoding.offsets) for encoding in expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.Encoder(
            byte_bpe.load_tokenizer_definition(tokenizer_path("word_bpe_49k.json"))
        )


def test_round_trip_preserves_edge_case_rows(spark, definition):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, generate_text(random.Random(3), 800_000)),
    ]
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(documents(spark, rows)), definition
    )
    decoded_df = byte_bpe.decode(encoded_df, definition).select(
        "doc_id", "decoded_text", "_fields"
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "", "mine") for doc_id, text in rows]
    )
    round_trip_df = byte_bpe.encode_and_decode(
        with_conflicting_columns(documents(spark, rows)), definition
    )
    assert_same_rows(
        round_trip_df.select("doc_id", "decoded_bytes"),
        [(i, (text or "").encode()) for i, text in rows],
    )


def test_invalid_utf8_bytes_are_replaced(spark, definition, model_path, pieces):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        byte_bpe.decode(byte_bpe.encode(invalid_df, definition), definition)
        .first()
        .decoded_text
        == "a\ufffdb"
    )
    assert with_token_counts(invalid_df, model_path).first().n_tokens == len(
        pieces.encode("a\ufffdb")
    )


def test_decode_joins_multi_token_characters_and_replaces_invalid_ones(
    spark, definition, ranked
):
    ids = ranked.encode_ordinary("𠀀")
    assert len(ids) > 1
    ids_df = create_df(
        spark, "ids array<int>", [(ids,), (ids[:-1],), (None,), ([None, -5, 10**6],)]
    )
    expected = [
        ("𠀀".encode(), "𠀀"),
        (ranked.decode_bytes(ids[:-1]), "\ufffd"),
        (b"", ""),
        ("\ufffd".encode() * 3, "\ufffd" * 3),
    ]
    assert_same_rows(byte_bpe.decode(ids_df, definition).drop("ids"), expected)


def test_round_trip_matches_tiktoken_on_sample_data(spark, sample_dir, ranked):
    def build_expected_row(row):
        ids = np.array(ranked.encode_ordinary(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())),
        )

    assert_same_rows(
        queries.byte_bpe_round_trip(spark, sample_dir),
        map(build_expected_row, read_records(sample_dir, "documents")),
    )

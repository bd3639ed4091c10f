"""Test packing plans against their lower bound, and packed sequences against the tokenized documents."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from packlens.llm import packing, queries
from packlens.llm.corpus import tokenizer_path
from packlens.llm.packing_plan import plan_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_records


def expected_chunks(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids), 0, -1024)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("lengths", "copies", "slack"),
    [
        (np.random.default_rng(24).integers(1, 1025, 50_000), 10**6, 1.01),
        (np.random.default_rng(25).integers(200, 500, 50_000), 1, 1.02),
        # For these lengths, best fit alone needs 11/9 as many sequences as the optimal packing.
        ([522] * 6 + [276] * 6 + [266] * 6 + [236] * 12, 1000, 1.005),
        ([1], 5000, 1),
        ([1024], 7, 1),
        ([], 1, 1),
    ],
)
def test_plan_packs_all_chunks_with_near_optimal_sequence_count(lengths, copies, slack):
    demand = np.bincount(np.array(lengths, int), minlength=1025) * copies
    plan = plan_sequences(demand)
    packed_counts = Counter()
    for configuration, num_sequences in plan.items():
        assert sum(length * count for length, count in configuration) <= 1024
        packed_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert [packed_counts[length] for length in range(1025)] == demand.tolist()
    assert plan.total() <= slack * math.ceil(demand @ np.arange(1025) / 1024)


def test_solver_closes_optimality_gap_or_logs_warning(caplog):
    demand = (
        np.bincount(
            np.random.default_rng(25).integers(200, 500, 50_000), minlength=1025
        )
        * 1000
    )
    assert plan_sequences(demand).total() <= 17_105_000 and not caplog.text
    assert (
        plan_sequences(demand, max_plans=1).total() > 17_110_000
        and "too many" in caplog.text
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("seed", range(12))
def test_small_plans_are_within_one_sequence_of_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(np.arange(8, 40), 4, replace=False)
    counts = rng.integers(1, 9, 4)
    feasible_patterns = [
        pattern
        for pattern in product(range(7), repeat=4)
        if 0 < lengths @ pattern <= 50
    ]

    @cache
    def min_sequences(remaining):
        next_states = {
            tuple(max(count - used, 0) for count, used in zip(remaining, pattern))
            for pattern in feasible_patterns
        } - {remaining}
        return 1 + min(map(min_sequences, next_states)) if any(remaining) else 0

    demand = np.bincount(lengths, counts, 51).astype(int)
    assert (
        0 <= plan_sequences(demand).total() - min_sequences(tuple(counts.tolist())) <= 1
    )


def test_only_first_chunk_is_partial(spark):
    def pack_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    encoded_df = create_df(
        spark,
        "doc_id long, packed_ids binary",
        [(1, pack_ids(5, 6, 7)), (2, pack_ids(5, 6)), (3, None)],
    )
    expected_split = [(1, 0, 0, 1, pack_ids(5)), (1, 1, 1, 3, pack_ids(6, 7, 2))]
    expected_unsplit = [(2, 0, 0, 3, pack_ids(5, 6, 2)), (3, 0, 0, 1, pack_ids(2))]
    assert_same_rows(
        packing.split_into_pieces(with_conflicting_columns(encoded_df), 3, 2),
        expected_split + expected_unsplit,
    )


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(4, "one")] * 300,
        (None, "no id"),
        (99, "many words " * 40_000),
    ]
    chunks_df = queries.build_document_pieces(
        with_conflicting_columns(documents(spark, rows))
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(chunks_df), 1024)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_chunks(rows),
    )
    packed_rows = packed_df.collect()
    sequences = dict(
        packing.assemble_sequences(packed_df)
        .select("sequence_id", "packed_ids")
        .collect()
    )
    assert count_valid_sequences(packed_rows, 1024) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.packed_ids, 4 * row.offset)
        for row in packed_rows
    )


def test_rejects_chunks_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(create_df(spark, "length long", [(3,), (9,), (None,)]), 8)


def test_sample_packing_is_complete_and_near_optimal(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected_chunks(rows))
    assert (
        count_valid_sequences(packed_rows, 1024)
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )

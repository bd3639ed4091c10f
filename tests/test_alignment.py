"""Tests for aligning leaflet text with recognized speech, using a full longest common subsequence table as reference."""

import json
import random
import unicodedata
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from packlens.functions.alignment import _partners
from packlens.operators.transcripts import align_words, find_unmatched_passages
from packlens.plans.leaflets import clean_leaflet_text
from packlens.plans.transcripts import match_narration_to_text, recognition_words
from tests.support import assert_same_rows, get_executed_plan, table


def max_alignment_pairs(reference, recognized):
    row = np.zeros(len(recognized) + 1, int)
    recognized = np.array(recognized, object)
    for word in reference:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (recognized == word))
        )
    return row[-1]


def assert_optimal_alignment(reference, recognized, match_indices):
    pairs = [
        (word, index)
        for word, index in zip(reference, match_indices, strict=True)
        if index is not None
    ]
    assert all(recognized[index] == word for word, index in pairs)
    assert all(previous[1] < current[1] for previous, current in pairwise(pairs))
    assert len(pairs) == max_alignment_pairs(reference, recognized)


@pytest.mark.parametrize("band_words", [1, 2, 5, 64])
def test_alignment_is_optimal_for_any_band_size(band_words):
    rng = random.Random(52)
    for _ in range(300):
        reference, recognized = (
            rng.choices(words, k=rng.randrange(30))
            for words in ("abcd", [*"abce", None])
        )
        assert_optimal_alignment(
            reference, recognized, _partners(reference, recognized, band_words)
        )


def spoken(word):
    return "".join(
        character
        for character in word.lower()
        if unicodedata.category(character)[0] in "LMN"
    )


def test_alignment_is_optimal_for_every_leaflet(spark, folder):
    reference = defaultdict(list)
    recognized = defaultdict(list)
    aligned = defaultdict(list)
    for doc_id, _, paragraph in sorted(clean_leaflet_text(spark, folder).collect()):
        reference[doc_id] += filter(None, map(spoken, paragraph.split(" ")))
    for rows, query in (
        (recognized, recognition_words),
        (aligned, match_narration_to_text),
    ):
        for row in sorted(query(spark, folder).collect(), key=lambda row: row.word_no):
            rows[row.doc_id].append(row)
    assert (
        set(aligned) == {doc_id for doc_id in recognized if reference[doc_id]} != set()
    )
    for doc_id, rows in aligned.items():
        assert [(row.word_no, row.word) for row in rows] == list(
            enumerate(reference[doc_id])
        )
        match_indices = [row.heard_no for row in rows]
        assert_optimal_alignment(
            reference[doc_id],
            [spoken(row.word or "") for row in recognized[doc_id]],
            match_indices,
        )
        times = {
            None: (None, None),
            **{
                row.word_no: (row.start_seconds, row.end_seconds)
                for row in recognized[doc_id]
            },
        }
        assert all(
            (row.start_seconds, row.end_seconds) == times[row.heard_no] for row in rows
        )
        assert {row.paired_words for row in rows} == {
            len(match_indices) - match_indices.count(None)
        }


def make_recording(spark, text, words):
    """Align ``text`` with a synthetic recording in which word N spans the first half of second N."""
    timed_words = [
        {"Word": word, "Offset": n * 10**7, "Duration": 5 * 10**6}
        for n, word in enumerate(words)
    ]
    result_json = json.dumps({"NBest": [{"Words": timed_words}]})
    recognitions = table(
        spark, "recognitions", [{"doc_id": 1, "result_json": result_json}]
    )
    return align_words(
        table(spark, "leaflets", [{"doc_id": 1, "plain_text": text}]), recognitions
    )


def test_unmatched_passages_include_time_ranges(spark):
    text = "Read this first. Shake well, keep out of reach; use it once. Do not freeze"
    aligned = make_recording(spark, text, ["Shake", "um", "well.", None, "USE", "once"])
    expected = [(0, 3, "read this first", None, 0), (5, 4, "keep out of reach", 2.5, 4)]
    expected += [(12, 3, "do not freeze", 5.5, None)]
    assert_same_rows(find_unmatched_passages(aligned).drop("doc_id"), expected)
    assert get_executed_plan(aligned).count("EvalPython") == 1


def test_long_recording_is_aligned_without_truncation(spark):
    words = [f"w{number}" for number in range(60_000)]
    aligned = make_recording(
        spark,
        " ".join(words),
        words[:100] + words[20_000:50_000] + ["noise"] * 9000 + words[50_000:],
    )
    assert_same_rows(
        find_unmatched_passages(aligned).select("first_word_no", "words"),
        [(100, 19_900)],
    )

"""Scores text quality with an additive model over language-independent statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.additive_model import AdditiveModel, CyclicBoosting
from packlens.llm.batches import (
    to_code_points,
    list_array,
    apply_sliced_udf,
    to_strings,
)
from packlens.llm.corpus import sample_labelled_documents, text_or_empty
from packlens.llm.words import Words, build_character_table

# Sentence terminators and clause separators in Latin and East Asian scripts.
_SENTENCE_TERMINATORS = ".?!。？！"
_COMMAS = ",;:、，；："
_CHARACTER_CLASSES = (
    "spaces",
    "capitals",
    "other_letters",
    "digits",
    "stops",
    "commas",
    "symbols",
)
_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 20, 30


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its index in ``_CHARACTER_CLASSES``."""
    characters = build_character_table(code_points)
    masks = [
        predicate(characters)
        for predicate in (
            np.char.isspace,
            np.char.isupper,
            np.char.isalpha,
            np.char.isdigit,
        )
    ]
    masks += [
        np.isin(characters, list(punctuation))
        for punctuation in (_SENTENCE_TERMINATORS, _COMMAS)
    ]
    return np.select(masks, range(len(masks)), len(masks)).astype(np.uint8)[code_points]


def _repeats(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the number of duplicate items and the count of its most frequent item."""
    keys = np.sort(text_indices << 32 | (hashes >> np.uint64(32)).view(np.int64))
    run_starts, run_lengths = ragged.runs(ragged.flag_run_starts(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys[run_starts] >> 32, run_lengths)
    return np.bincount(keys[run_starts] >> 32, run_lengths - 1, n_texts), max_counts


def compute_text_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute named statistics over each full text. Ratios with a zero denominator are 0."""
    n_texts = len(texts)
    code_points, sizes = to_code_points(texts)
    char_classes = _classify_characters(code_points)
    words = Words.find(
        code_points, sizes, char_classes != _CHARACTER_CLASSES.index("spaces")
    )
    lines = Words.find(code_points, sizes, code_points != ord("\n"))
    n_characters = np.maximum(sizes, 1)
    n_words, n_lines = (
        np.maximum(np.bincount(items.text, minlength=n_texts), 1)
        for items in (words, lines)
    )
    repeated_words, top_word_count = _repeats(words.text, words.hash, n_texts)
    trigrams, is_complete = words.grams((0, 1, 2))
    class_ratios = {
        name: ragged.segment_sums(char_classes == index, sizes) / n_characters
        for index, name in enumerate(_CHARACTER_CLASSES)
    }
    equals_previous = ~ragged.flag_run_starts(code_points)
    equals_previous[ragged.sizes_to_offsets(sizes)[:-1][sizes > 0]] = False
    return class_ratios | {
        "log_length": np.log1p(sizes),
        "doubled_characters": ragged.segment_sums(equals_previous, sizes)
        / n_characters,
        "word_length": np.bincount(words.text, words.length, n_texts) / n_words,
        "short_words": np.bincount(words.text, words.length <= _SHORT_WORD, n_texts)
        / n_words,
        "long_words": np.bincount(words.text, words.length >= _LONG_WORD, n_texts)
        / n_words,
        "doubled_words": np.bincount(
            words.text, ~ragged.flag_run_starts(words.hash, words.text), n_texts
        )
        / n_words,
        "repeated_words": repeated_words / n_words,
        "commonest_word": np.maximum(top_word_count - 1, 0) / n_words,
        "repeated_triples": _repeats(
            words.text[: len(trigrams)][is_complete], trigrams[is_complete], n_texts
        )[0]
        / n_words,
        "log_line_length": np.log1p(sizes / n_lines),
        "short_lines": np.bincount(lines.text, lines.length <= _SHORT_LINE, n_texts)
        / n_lines,
        "repeated_lines": _repeats(lines.text, lines.hash, n_texts)[0] / n_lines,
    }


STATISTIC_NAMES = tuple(compute_text_statistics([]))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(to_strings(texts)).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        _feature_matrix(texts).ravel(), np.full(len(texts), len(STATISTIC_NAMES))
    )


@dataclass(frozen=True)
class QualityModel:
    """An additive model whose features are the statistics in ``STATISTIC_NAMES``, in that order."""

    additive: AdditiveModel

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that each full text is high quality. Null text is scored as an empty string."""

        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.additive.predict(_feature_matrix(texts)))

        return apply_sliced_udf(predict_quality, "double", text_or_empty(text_column))

    def to_json(self) -> str:
        return self.additive.to_json()

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        return cls(AdditiveModel.from_json(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 50_000,
    learner: CyclicBoosting = CyclicBoosting(),
) -> QualityModel:
    """Train on the full text of at most ``max_training_rows`` labelled documents, deduplicated by feature vector.

    Features are extracted on the executors, so no text is collected to the driver. With no labelled rows, every text
    scores 0.5.
    """
    features_df = sample_labelled_documents(
        documents, labels, label_column, max_training_rows
    ).select(
        apply_sliced_udf(_feature_lists, "array<double>", F.col("text")).alias(
            "features"
        ),
        "label",
    )
    deduplicated_df = features_df.groupBy("features").agg(F.avg("label").alias("label"))
    sample = (
        deduplicated_df.orderBy(F.xxhash64("features"))
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return QualityModel(learner.fit(features, sample["label"].to_numpy()))


def with_quality_score(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, which ranges from 0 to 1. Preserves all rows and requires no shuffle.

    Null text is scored as an empty string, long text is not truncated, and identical texts get the same score.
    Empty input returns no rows.
    """
    return documents.withColumn("score", model.score(text_column))

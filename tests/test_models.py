"""Tests for encoders and classifiers, including evaluation on held-out components."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from packlens.jobs.training import assemble_features, train_models
from packlens.models import classifiers
from packlens.models.classifiers import (
    MAX_ITERATIONS,
    BatchClassifier,
    LinearClassifier,
)
from packlens.models.encoders import (
    MODEL_ENCODER,
    BatchEncoder,
    HashingEncoder,
    with_embedding_array,
)
from packlens.models.scaling import FeatureScaling
from packlens.models.scoring import CATEGORY_MODEL, ModelNames, ModelSet
from packlens.models.training import prepare_examples
from packlens.operators.dictionary import map_components, with_routing_flags
from packlens.operators.features import with_features_for_unlabelled
from packlens.operators.training_data import labelled_components
from packlens.plans import models
from packlens.schemas import (
    CATEGORY,
    CLEAN_DESCRIPTION,
    COMPONENT,
    DESCRIPTION,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    LEVELS,
    SUBCATEGORY,
    TYPE_CATEGORY,
    UNIT_CODE,
    UNIT_GROUP,
)
from packlens.sources.tables import read_tables
from tests.support import assert_same_rows, create_df, labels, read_records, table


def build_component_features(spark, *components):
    flagged = with_routing_flags(table(spark, "bom_lines", components))
    return with_features_for_unlabelled(flagged, table(spark, "abbreviations", []))


def assert_beats_majority_baseline(label_pairs):
    """Assert that accuracy exceeds the majority-class baseline by at least 0.15."""
    majority_count = max(Counter(actual for actual, _ in label_pairs).values())
    assert sum(
        actual == predicted for actual, predicted in label_pairs
    ) >= majority_count + 0.15 * len(label_pairs)


def test_texts_sharing_a_word_have_higher_cosine_similarity(spark, sample_dir):
    rows = models.embed_descriptions(spark, sample_dir).collect()
    description_count = sum(
        line[DESCRIPTION] is not None for line in read_records(sample_dir, "bom_lines")
    )
    assert sum(row.line_count for row in rows) == description_count
    vectors = np.array([row.embedding for row in rows])
    word_sets = [set(row.clean_text.split()) for row in rows]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    similarities = vectors @ vectors.T
    off_diagonal = ~np.eye(len(rows), dtype=bool)
    shares_word = np.array(
        [[not first.isdisjoint(second) for second in word_sets] for first in word_sets]
    )
    assert (
        similarities[shares_word & off_diagonal].mean()
        > similarities[~shares_word & off_diagonal].mean() + 0.1
    )


def test_encoder_truncates_text_to_context_window(spark):
    window = " ".join(f"w{i}" for i in range(128))
    texts = create_df(
        spark, "text string", [(window,), (f"{window} more",), (f"{window}x",)]
    )
    full, longer, different = (
        row.embedding
        for row in with_embedding_array(texts, "text").orderBy("text").collect()
    )
    assert full == longer != different


def test_feature_vectors_end_with_scaled_and_encoded_features(spark, tmp_path):
    features = build_component_features(
        spark,
        {COMPONENT: "1", DESCRIPTION: "oil", UNIT_CODE: "ML"},
        {COMPONENT: "2", DESCRIPTION: " OIL ", UNIT_CODE: "KG"},
        {
            COMPONENT: "3",
            DESCRIPTION: "labelled already",
            **labels("CHM", 1.0, "", "OIL"),
        },
    )
    first, second = (
        assemble_features(spark, features, str(tmp_path)).orderBy(COMPONENT).collect()
    )
    assert (first[1:4], second[1:4]) == ((-1.0, 1, 0), (1.0, 0, 0))
    assert first.features == [*second.features[:-3], -1.0, 1.0, 0.0]
    assert FeatureScaling.load(spark, str(tmp_path)) == FeatureScaling(
        4.0, 1.0, ["CHM", "Liquid"], ["OTHER"]
    )


def test_category_model_beats_baseline_on_held_out_components(spark, sample_dir):
    rows = models.train_category_model(spark, sample_dir).collect()
    held_out = [
        (row.true_category, row.predicted_category) for row in rows if row.held_out
    ]
    assert 0.15 <= len(held_out) / len(rows) <= 0.25
    assert all(0 < row.confidence <= 1 for row in rows)
    assert_beats_majority_baseline(held_out)


def test_each_subcategory_model_beats_baseline_within_its_category(spark, sample_dir):
    by_category = defaultdict(list)
    for row in models.train_subcategory_models(spark, sample_dir).collect():
        by_category[row.category].append(row)
    assert by_category.keys() == {"CHM", "PKG", "FNW"}
    for rows in by_category.values():
        assert {row.predicted_subcategory for row in rows} <= {
            row.true_subcategory for row in rows if not row.held_out
        }
        assert_beats_majority_baseline(
            [
                (row.true_subcategory, row.predicted_subcategory)
                for row in rows
                if row.held_out
            ]
        )


def test_confusion_matrix_and_threshold_sweep_agree(spark, sample_dir):
    matrix = models.category_confusion_matrix(spark, sample_dir).collect()
    totals = {row.true_category: row.true_total for row in matrix}
    assert {row[:2] for row in matrix} == {
        (actual, predicted) for actual in totals for predicted in (*totals, "Other")
    }
    assert totals == {
        actual: sum(row.components for row in matrix if row.true_category == actual)
        for actual in totals
    }
    correct = sum(
        row.components for row in matrix if row.true_category == row.predicted_category
    )
    assert correct > max(totals.values())

    sweep = sorted(models.confidence_threshold_sweep(spark, sample_dir).collect())
    assert [row.threshold_pct for row in sweep] == list(range(0, 100, 5))
    assert sweep[0].accepted == sweep[0].labelled == sum(totals.values())
    assert sweep[0].accuracy >= max(totals.values()) / sweep[0].labelled + 0.15
    assert sweep[60 // 5].correct == correct
    assert all(
        low.accepted >= high.accepted and low.correct >= high.correct
        for low, high in pairwise(sweep)
    )


def test_scoring_applies_dictionary_threshold_routing_and_fallback_rules(
    spark, folder, model_registry
):
    lines, mappings, abbreviations = read_tables(
        spark, folder, "bom_lines", "direct_mappings", "abbreviations"
    )
    features = with_features_for_unlabelled(
        map_components(lines, mappings), abbreviations
    )
    input_rows = {row[COMPONENT]: row for row in features.collect()}
    scored = ModelSet.load(spark, model_registry).score(features).collect()
    outputs_by_inputs = {}
    assert sorted(row[COMPONENT] for row in scored) == sorted(input_rows)
    for row in scored:
        input_row, category = input_rows[row[COMPONENT]], row[CATEGORY.label]
        for level, model_name in (
            (CATEGORY, CATEGORY_MODEL),
            (SUBCATEGORY, f"subcategory_model_{category}"),
        ):
            label, confidence, reason = (row[name] for name in level.columns)
            if input_row[level.label] is not None:
                assert (label, confidence, reason) == (
                    input_row[level.label],
                    1,
                    "direct_mapping",
                )
            elif level is SUBCATEGORY and category not in ("CHM", "PKG", "FNW"):
                assert (label, confidence, reason) == (category, 0, "Fallback")
            elif confidence < 0.6:
                assert (label, reason) == ("Other", "Low Confidence")
            else:
                assert label is not None and confidence <= 1 and reason == model_name
        inputs = tuple(
            input_row[name]
            for name in (*FEATURE_COLUMNS, *(level.label for level in LEVELS))
        )
        outputs = [row[name] for name in LABEL_COLUMNS]
        assert outputs_by_inputs.setdefault(inputs, outputs) == outputs


def test_scoring_handles_models_with_one_or_zero_classes(spark, odd_dir, tmp_path):
    train_models(
        spark, *read_tables(spark, odd_dir, *models.TRAINING_INPUTS), str(tmp_path)
    )
    features = build_component_features(
        spark, *({DESCRIPTION: "x", **labels(category)} for category in ("PKG", "FNW"))
    )
    scored = (
        ModelSet.load(spark, str(tmp_path)).score(features).select(*SUBCATEGORY.columns)
    )
    assert_same_rows(
        scored,
        [("FILM", 1.0, "subcategory_model_PKG"), ("Other", 0.0, "Low Confidence")],
    )


def test_pruning_unused_features_does_not_change_predictions(
    spark, tmp_path, monkeypatch
):
    texts = (
        "red oil",
        "oil",
        "red tube",
        "tube 5ml",
        "blue cap",
        "cap",
        "unheard words",
        "red unheard",
    )
    df = MODEL_ENCODER.encode(
        build_component_features(spark, *({DESCRIPTION: text} for text in texts)),
        CLEAN_DESCRIPTION,
    )
    examples = df.withColumn(
        "truth", F.regexp_extract(DESCRIPTION, "oil|tube|cap", 0)
    ).filter("truth <> ''")
    pruned = LinearClassifier.fit(examples, "truth", MODEL_ENCODER)
    monkeypatch.setattr(classifiers, "_occurring", lambda inputs: None)
    LinearClassifier.fit(examples, "truth", MODEL_ENCODER).save(
        spark, str(tmp_path), "wide"
    )
    unpruned = LinearClassifier.load(spark, str(tmp_path), "wide")
    assert (
        pruned.regression.numFeatures < 12
        and unpruned.regression.numFeatures > MODEL_ENCODER.dimensions
    )
    actual, expected = (
        model.predict(df).orderBy(DESCRIPTION).select("prediction.*")
        for model in (pruned, unpruned)
    )
    assert actual.collect() == [
        (label, pytest.approx(probability, abs=1e-4))
        for label, probability in expected.collect()
    ]


def test_reloaded_model_preserves_predictions_and_rejects_mismatched_encoder(
    spark, tmp_path
):
    features = build_component_features(
        spark,
        *({DESCRIPTION: text} for text in ("red oil", "oil", "red tube", "tube 5ml")),
    )
    examples = MODEL_ENCODER.encode(features, CLEAN_DESCRIPTION)
    examples = examples.withColumn(
        "truth", F.regexp_extract(DESCRIPTION, "oil|tube", 0)
    )
    model = LinearClassifier.fit(examples, "truth", MODEL_ENCODER)
    model.save(spark, str(tmp_path), "kinds")
    reloaded = LinearClassifier.load(spark, str(tmp_path), "kinds", MODEL_ENCODER)
    assert_same_rows(
        *(
            clf.predict(examples).select(DESCRIPTION, "prediction")
            for clf in (reloaded, model)
        )
    )
    with pytest.raises(ValueError, match="encoder"):
        LinearClassifier.load(spark, str(tmp_path), "kinds", HashingEncoder(32))


def test_supports_custom_encoder_and_classifiers(spark, tmp_path):
    def embed(texts):
        return np.array(
            [["oil" in text, "tube" in text] for text in texts], dtype=np.float32
        )

    def predict_by_words(vectors):
        return vectors[:, :2] / vectors[:, :2].sum(axis=1, keepdims=True)

    def predict_by_unit(vectors):
        assert vectors[:, 0].all(), "only chemicals may reach this model"
        return np.stack([vectors[:, 3] == 0, vectors[:, 3] != 0], axis=1).astype(float)

    encoder = BatchEncoder("two words", 2, lambda: embed)
    scaling = FeatureScaling(0.0, 1.0, ["Liquid"], [])
    category_model = BatchClassifier(
        ["CHM", "PKG"], scaling, encoder, lambda: predict_by_words
    )
    chemicals_model = BatchClassifier(
        ["FLUID", "SOLID"], scaling, encoder, lambda: predict_by_unit
    )
    features = build_component_features(
        spark,
        *({DESCRIPTION: text, UNIT_CODE: "ml"} for text in ("Oil", "Tube", "Oil tube")),
    )
    assert_same_rows(
        ModelSet(encoder, category_model, {"CHM": chemicals_model})
        .score(features)
        .select(*LABEL_COLUMNS),
        [
            ("CHM", 1.0, "category_model", "FLUID", 1.0, "subcategory_model_CHM"),
            ("PKG", 1.0, "category_model", "PKG", 0.0, "Fallback"),
            ("Other", 0.5, "Low Confidence", "Other", 0.0, "Fallback"),
        ],
    )
    category_model.save(spark, str(tmp_path), "mine")
    chemicals_model.save(spark, str(tmp_path), "my_chemicals")
    reloaded = ModelSet.load(
        spark, str(tmp_path), encoder, ModelNames("mine", {"CHM": "my_chemicals"})
    )
    oil_labels = (
        reloaded.score(features)
        .filter(F.col(DESCRIPTION) == "Oil")
        .select(*LABEL_COLUMNS)
    )
    assert_same_rows(oil_labels, [("CHM", 1.0, "mine", "FLUID", 1.0, "my_chemicals")])
    with pytest.raises(FileNotFoundError, match="absent"):
        ModelSet.load(
            spark, str(tmp_path), encoder, ModelNames("mine", {"CHM": "absent"})
        )


def test_fit_converges_or_warns_at_iteration_limit(spark, sample_dir, caplog):
    examples = prepare_examples(
        labelled_components(*read_tables(spark, sample_dir, *models.TRAINING_INPUTS))
    )
    losses = LinearClassifier.fit(
        examples, "true_category", MODEL_ENCODER
    ).regression.summary.objectiveHistory
    assert len(losses) < MAX_ITERATIONS and losses[-1] == pytest.approx(
        losses[-4], rel=1e-3
    )
    assert "limit" not in caplog.text
    LinearClassifier.fit(examples, "true_category", MODEL_ENCODER, max_iterations=2)
    assert "limit of 2 passes" in caplog.text


def fit_reference_naive_bayes(rows, label_col):
    """Fit naive Bayes and return a function that predicts a component's most likely class and its probability."""

    def tokenize(row):
        return [
            *map("".join, pairwise(row[CLEAN_DESCRIPTION])),
            row[UNIT_GROUP],
            row[TYPE_CATEGORY],
        ]

    class_counts = Counter(row[label_col] for row in rows)
    token_counts = defaultdict(Counter)
    for row in rows:
        token_counts[row[label_col]].update(tokenize(row))
    vocabulary = set().union(*token_counts.values())
    totals = {
        label: token_counts[label].total() + len(vocabulary) for label in class_counts
    }

    def predict(row):
        tokens = [token for token in tokenize(row) if token in vocabulary]
        log_probs = {
            c: math.log(class_counts[c])
            + sum(math.log((token_counts[c][t] + 1) / totals[c]) for t in tokens)
            for c in class_counts
        }
        best = max(log_probs, key=log_probs.get, default=None)
        return best, (
            1 / sum(math.exp(value - log_probs[best]) for value in log_probs.values())
            if log_probs
            else 0
        )

    return predict


def test_custom_models_match_reference_naive_bayes(spark, folder):
    labelled = labelled_components(
        *read_tables(spark, folder, *models.TRAINING_INPUTS)
    ).collect()
    predictors = {"own_category": fit_reference_naive_bayes(labelled, "true_category")}
    for category in ("CHM", "PKG", "FNW"):
        rows = [
            row
            for row in labelled
            if row.true_category == category and row.true_subcategory is not None
        ]
        predictors[f"own_{category}"] = fit_reference_naive_bayes(
            rows, "true_subcategory"
        )
    lines, mappings, abbreviations = read_tables(
        spark, folder, "bom_lines", "direct_mappings", "abbreviations"
    )
    scored = {
        row[COMPONENT]: row[1:]
        for row in models.score_with_own_models(spark, folder).collect()
    }
    for row in with_features_for_unlabelled(
        map_components(lines, mappings), abbreviations
    ).collect():
        expected = []
        for level in LEVELS:
            model_name = f"own_{expected[0] if expected else 'category'}"
            if row[level.label] is not None:
                expected += row[level.label], 1, "direct_mapping"
            elif model_name not in predictors:
                expected += expected[0], 0, "Fallback"
            else:
                label, confidence = predictors[model_name](row)
                expected += (
                    (label, confidence, model_name)
                    if confidence >= 0.6
                    else ("Other", confidence, "Low Confidence")
                )
        assert list(scored.pop(row[COMPONENT])) == pytest.approx(expected, abs=1e-9)
    assert not scored

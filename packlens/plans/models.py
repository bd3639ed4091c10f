"""Queries for description embedding, model training and evaluation, and component scoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.labels import ROUTED_CATEGORIES
from packlens.jobs.classification import score_features
from packlens.jobs.deliveries import classify_delivery, labelled_lines, revise_labels
from packlens.jobs.training import assemble_features, embed_lines, fit_models
from packlens.models import training
from packlens.models.classifiers import Classifier
from packlens.models.encoders import (
    COMPACT_ENCODER,
    NO_ENCODER,
    TextEncoder,
    with_embedding_array,
)
from packlens.models.naive_bayes import NaiveBayesClassifier
from packlens.models.scoring import ModelNames
from packlens.operators.dictionary import map_components
from packlens.operators.features import (
    distinct_clean_texts,
    with_features_for_unlabelled,
)
from packlens.operators.training_data import labelled_components
from packlens.plans.lines import FIRST_RUN_CUTOFF, is_before
from packlens.schemas import COMPONENT, LABEL_COLUMNS, LEVELS, LINE_KEY
from packlens.session import run_concurrently
from packlens.sources.parquet_files import write_parquet
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_tables

TRAINING_INPUTS = ("bom_lines", "abbreviations", "target_labels")
OWN_MODEL_NAMES = ModelNames(
    "own_category", {category: f"own_{category}" for category in ROUTED_CATEGORIES}
)


def _component_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, mappings, abbreviations = read_tables(
        spark, data_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    return with_features_for_unlabelled(map_components(lines, mappings), abbreviations)


def _train_and_evaluate(
    spark: SparkSession, data_dir: str, *tasks: training.Task
) -> DataFrame:
    model_dir = scratch_folder(spark, "models")
    examples = fit_models(
        spark, *read_tables(spark, data_dir, *TRAINING_INPUTS), model_dir, tasks=tasks
    )
    return training.evaluate(examples, tasks, model_dir)


def _predict_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_components(*read_tables(spark, data_dir, *TRAINING_INPUTS))
    return training.cross_validate(training.prepare_examples(labelled))


def embed_descriptions(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = COMPACT_ENCODER
) -> DataFrame:
    """Embed the cleaned descriptions, deduplicating first so that no text is encoded twice."""
    texts = distinct_clean_texts(
        *read_tables(spark, data_dir, "bom_lines", "abbreviations")
    )
    return with_embedding_array(texts, "clean_text", encoder)


def embed_new_descriptions(
    spark: SparkSession,
    data_dir: str,
    encoder: TextEncoder = COMPACT_ENCODER,
    cutoff: str = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Seed an embedding store with lines before ``cutoff``, then return all embeddings, flagging the new ones."""
    lines, abbreviations = read_tables(spark, data_dir, "bom_lines", "abbreviations")
    store_dir = scratch_folder(spark, "embeddings")
    embed_lines(
        spark,
        lines.filter(is_before("created_dttm", cutoff)),
        abbreviations,
        store_dir,
        encoder,
    )
    return embed_lines(spark, lines, abbreviations, store_dir, encoder)


def assemble_model_features(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = COMPACT_ENCODER
) -> DataFrame:
    """Build a feature vector for each component that needs a model, fitting and saving the scaling and encodings."""
    return assemble_features(
        spark,
        _component_features(spark, data_dir),
        scratch_folder(spark, "scaling"),
        encoder,
    )


def train_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model, then reload it and score every labelled component."""
    predicted = F.col("prediction.label").alias("predicted_category")
    evaluated = _train_and_evaluate(spark, data_dir, training.CATEGORY_TASK)
    return evaluated.select(
        COMPONENT, "true_category", "held_out", predicted, "prediction.confidence"
    )


def train_subcategory_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a subcategory model per routed category, then reload it and score that category's components."""
    return _train_and_evaluate(spark, data_dir, *training.SUBCATEGORY_TASKS).select(
        COMPONENT,
        F.col("true_category").alias("category"),
        "true_subcategory",
        "held_out",
        F.col("prediction.label").alias("predicted_subcategory"),
        "prediction.confidence",
    )


def category_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category model's confusion matrix, including abstentions, using five-fold cross-validation."""
    return training.confusion_matrix(_predict_out_of_fold(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category model's cross-validated coverage and accuracy at each confidence threshold."""
    return training.threshold_sweep(_predict_out_of_fold(spark, data_dir))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each component at both levels from the dictionary, falling back to newly trained and saved models."""
    features_dir = scratch_folder(spark, "features")
    model_dir = scratch_folder(spark, "models")
    run_concurrently(
        spark,
        lambda: write_parquet(_component_features(spark, data_dir), features_dir),
        lambda: fit_models(
            spark, *read_tables(spark, data_dir, *TRAINING_INPUTS), model_dir
        ),
    )
    scored = score_features(
        spark, features_dir, model_dir, scratch_folder(spark, "predictions")
    )
    return scored.select(
        COMPONENT, *(level.needs_model for level in LEVELS), *LABEL_COLUMNS
    )


def score_with_own_models(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame, str], Classifier] = NaiveBayesClassifier.fit,
    names: ModelNames = OWN_MODEL_NAMES,
) -> DataFrame:
    """Label each component at both levels using custom models that are trained with ``fit``, saved and loaded by name."""
    features_dir, model_dir, output_dir = (
        scratch_folder(spark, name) for name in ("features", "models", "predictions")
    )
    labelled = labelled_components(*read_tables(spark, data_dir, *TRAINING_INPUTS))
    run_concurrently(
        spark,
        lambda: write_parquet(_component_features(spark, data_dir), features_dir),
        lambda: training.train_custom_models(labelled, fit, model_dir, names),
    )
    scored = score_features(
        spark,
        features_dir,
        model_dir,
        output_dir,
        encoder=NO_ENCODER,
        model_names=names,
    )
    return scored.select(COMPONENT, *LABEL_COLUMNS)


def classify_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled line keys after three runs on one store: a backfill, then each of the last two files."""
    lines, mappings, abbreviations = read_tables(
        spark, data_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    model_dir = scratch_folder(spark, "models")
    store_dir = scratch_folder(spark, "store")
    fit_models(spark, *read_tables(spark, data_dir, *TRAINING_INPUTS), model_dir)
    file = F.col("src_file")
    latest = [
        row.src_file
        for row in lines.select(file).distinct().orderBy(file.desc()).take(2)
    ]
    for run, in_batch in enumerate(
        [~file.isin(latest), file.isin(latest[1:]), file.isin(latest[:1])], 1
    ):
        classify_delivery(
            spark,
            lines.filter(in_batch),
            mappings,
            abbreviations,
            model_dir,
            store_dir,
            run,
        )
    label_cols = [*LABEL_COLUMNS, *(level.dictionary_label for level in LEVELS)]
    return labelled_lines(spark, store_dir).select(
        LINE_KEY, COMPONENT, "file_name", "key_run", "label_run", *label_cols
    )


def revise_stored_labels(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Return the stored final labels that change when the full dictionary replaces the one as of ``cutoff``."""
    lines, mappings, abbreviations = read_tables(
        spark, data_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    model_dir = scratch_folder(spark, "models")
    store_dir = scratch_folder(spark, "store")
    fit_models(spark, *read_tables(spark, data_dir, *TRAINING_INPUTS), model_dir)
    classify_delivery(
        spark,
        lines,
        mappings.filter(is_before("added_at", cutoff)),
        abbreviations,
        model_dir,
        store_dir,
    )
    return revise_labels(spark, mappings, abbreviations, model_dir, store_dir)

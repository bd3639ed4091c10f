"""Jobs that prepare training data, explore it and train the models."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.descriptions import LEMMAS, STOP_WORDS
from packlens.jobs.inputs import Source, load, load_lines
from packlens.models.classifiers import MAX_ITERATIONS
from packlens.models.embeddings import CachingEncoder, wrap_with_cache
from packlens.models.encoders import (
    COMPACT_ENCODER,
    EMBEDDING,
    MODEL_ENCODER,
    TextEncoder,
)
from packlens.models.scaling import FeatureScaling, with_feature_array
from packlens.models.training import (
    ALL_TASKS,
    Task,
    evaluate,
    held_out_accuracy,
    prepare_examples,
    train,
)
from packlens.operators.features import (
    DEFAULT_TEXT_RULES,
    TextRules,
    distinct_clean_texts,
)
from packlens.operators.rows import deduplicate_with_counts
from packlens.operators.terms import frequent_terms
from packlens.operators.training_data import labelled_components, training_table
from packlens.schemas import (
    BOM_LINES,
    COMPONENT,
    DESCRIPTION,
    FEATURE_COLUMNS,
    TRAINING_COLUMNS,
    select_fields,
)
from packlens.sources import filesystem
from packlens.sources.checked_files import read_valid_files
from packlens.sources.csv_files import (
    read_abbreviation_sheet,
    read_csv,
    read_target_labels,
    write_csv,
)
from packlens.sources.parquet_files import read_parquet, write_parquet
from packlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def write_training_extract(
    spark: SparkSession, lines: str, output: str, verdicts: str | None = None
) -> DataFrame:
    """Write the deduplicated training rows of all valid line files as CSV, unless the output already exists."""

    def deduplicate(valid_df: DataFrame) -> DataFrame:
        return materialize(deduplicate_with_counts(valid_df))

    schema = select_fields(BOM_LINES, *TRAINING_COLUMNS)
    extract = read_valid_files(
        spark, lines, schema, TRAINING_COLUMNS, verdicts, deduplicate
    ).required_rows()
    log.info(
        "Removed %d repeated rows",
        extract.agg(F.sum("duplicates_removed")).first()[0] or 0,
    )
    if filesystem.is_complete(spark, output):
        log.info("Leaving the existing extract in %s as it is", output)
    else:
        write_csv(extract.select(*TRAINING_COLUMNS), output)
    return extract


def write_training_table(
    spark: SparkSession,
    extract: Source,
    targets: Source,
    output: str,
    multiline: bool = True,
) -> DataFrame:
    """Deduplicate and label a CSV extract and write it as a Parquet table, overwriting any existing one."""
    training_df = training_table(
        load(spark, extract, read_csv, multiline),
        load(spark, targets, read_target_labels),
    )
    return write_parquet(training_df, output)


def write_frequent_terms(
    spark: SparkSession,
    training: Source,
    output: str,
    min_count: int = 10,
    stop_words: Collection[str] = STOP_WORDS,
    lemmas: Mapping[str, str] = LEMMAS,
) -> DataFrame:
    """Write each target category's frequent unigrams and bigrams as the CSV outputs ``words`` and ``bigrams``."""
    descriptions_df = load(spark, training, read_parquet).select(
        F.col("final_category").alias("category"), DESCRIPTION
    )
    terms_df = materialize(
        frequent_terms(
            descriptions_df.dropna(), ["category"], min_count, stop_words, lemmas
        )
    )
    for kind, column_name in (("unigram", "word"), ("bigram", "bigram")):
        ngrams_df = (
            terms_df.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF("category", column_name, "count")
        )
        write_csv(ngrams_df, filesystem.join(output, f"{column_name}s"))
    return terms_df


def embed_lines(
    spark: SparkSession,
    lines: Source,
    abbreviations: Source,
    embeddings: str,
    encoder: TextEncoder = COMPACT_ENCODER,
) -> DataFrame:
    """Return an embedding for each distinct cleaned description, encoding only those not already cached."""
    abbreviations_df = load(spark, abbreviations, read_abbreviation_sheet)
    texts_df = materialize(
        distinct_clean_texts(load_lines(spark, lines), abbreviations_df)
    )
    embeddings_df = CachingEncoder(encoder, embeddings).vectors(texts_df, "clean_text")
    return texts_df.join(embeddings_df, "clean_text").withColumn(
        EMBEDDING, F.col(EMBEDDING).cast("array<float>")
    )


def assemble_features(
    spark: SparkSession,
    features: Source,
    scaling_output: str,
    encoder: TextEncoder = COMPACT_ENCODER,
) -> DataFrame:
    """Fit and save feature scaling and encodings for components that need a model, and return their feature vectors."""
    features_df = materialize(
        load(spark, features, read_parquet)
        .filter("needs_model")
        .select(COMPONENT, *FEATURE_COLUMNS)
    )
    scaling = FeatureScaling.fit(features_df)
    scaling.save(spark, scaling_output)
    return with_feature_array(features_df, scaling, wrap_with_cache(encoder)).drop(
        *FEATURE_COLUMNS
    )


def fit_models(
    spark: SparkSession,
    lines: Source,
    abbreviations: Source,
    targets: Source,
    models: str,
    encoder: TextEncoder = MODEL_ENCODER,
    tasks: Sequence[Task] = ALL_TASKS,
    max_iterations: int = MAX_ITERATIONS,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
    embeddings: str | None = None,
) -> DataFrame:
    """Train and save models and return the labelled components. Each model holds out 20% for evaluation."""
    lookup_dfs = load(spark, abbreviations, read_abbreviation_sheet), load(
        spark, targets, read_target_labels
    )
    labelled_df = labelled_components(load_lines(spark, lines), *lookup_dfs, text_rules)
    examples_df = prepare_examples(labelled_df, wrap_with_cache(encoder, embeddings))
    train(examples_df, tasks, models, encoder, max_iterations)
    return examples_df


def train_models(
    spark: SparkSession,
    lines: Source,
    abbreviations: Source,
    targets: Source,
    models: str,
    encoder: TextEncoder = MODEL_ENCODER,
    max_iterations: int = MAX_ITERATIONS,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
    embeddings: str | None = None,
) -> DataFrame:
    """Train and save the category and subcategory models, and return their held-out accuracy."""
    inputs = lines, abbreviations, targets
    examples_df = fit_models(
        spark,
        *inputs,
        models,
        encoder,
        ALL_TASKS,
        max_iterations,
        text_rules,
        embeddings,
    )
    return held_out_accuracy(evaluate(examples_df, ALL_TASKS, models, encoder))

"""Incremental classification job that processes only the new keys and components in each delivery.

The ``store`` directory contains the line ``keys``, the component ``labels``, one report per run in ``runs``, and cached
``embeddings`` for expensive encoders. Keys and labels are joined at read time, so a key stored before its component
had a description picks up its labels without being rewritten. Labels are stored with the component details they were
derived from, so they can be revised without reading any delivery.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.labels import CONFIDENCE_THRESHOLD
from packlens.jobs.inputs import Source, apply_to_valid_lines, load
from packlens.models.scoring import DEFAULT_MODEL_NAMES, ModelNames, ModelSet
from packlens.operators.dictionary import label_components
from packlens.operators.features import (
    DEFAULT_TEXT_RULES,
    TextRules,
    with_features_for_unlabelled,
)
from packlens.operators.lines import first_lines, unique_components
from packlens.operators.predictions import find_stale_labels, with_dictionary_labels
from packlens.operators.rows import conform_columns, count_rows, named
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.schemas import (
    BOM_LINES,
    COMPONENT,
    COMPONENT_DETAILS,
    LABEL_COLUMNS,
    LEVELS,
    LINE_KEY,
    LINE_ORDER,
)
from packlens.session import run_concurrently
from packlens.sources.csv_files import read_abbreviation_sheet, read_mapping_sheet
from packlens.sources.filesystem import join
from packlens.sources.key_store import KeyStore
from packlens.sources.parquet_files import read_deliveries, write_parquet
from packlens.sources.scratch import materialize
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)


class _Stores(NamedTuple):
    keys: KeyStore
    labels: KeyStore
    reports: VersionedDataset

    @classmethod
    def at(cls, spark: SparkSession, store: str) -> "_Stores":
        key_store = KeyStore(spark, join(store, "keys"), LINE_KEY)
        label_store = KeyStore(spark, join(store, "labels"), COMPONENT)
        return cls(key_store, label_store, VersionedDataset.named(spark, store, "runs"))

    def added_by(self, run: int) -> DataFrame:
        """Count a run's new keys and components per file. Reads the stores so that interrupted attempts count too."""
        key_counts_df = count_rows(
            self.keys.read().filter(F.col("key_run") == run), ["src_file"], "new_keys"
        )
        label_counts_df = count_rows(
            self.labels.read().filter(F.col("label_run") == run),
            ["src_file"],
            "new_components",
        )
        return (
            key_counts_df.join(label_counts_df, "src_file", "full")
            .fillna(0)
            .select(F.lit(run).alias("run"), "*")
        )


class _ComponentLabeller(NamedTuple):
    mapping: DataFrame
    abbreviations: DataFrame
    models: ModelSet
    threshold: float
    text_rules: TextRules
    embeddings: str

    def label(self, components_df: DataFrame) -> DataFrame:
        """Add the six label columns to materialized components, using the dictionary first and then the models."""
        mapped_df = label_components(components_df, self.mapping)
        features_df = materialize(
            with_features_for_unlabelled(mapped_df, self.abbreviations, self.text_rules)
        )
        return self.models.score(features_df, self.threshold, self.embeddings).select(
            *components_df.columns, *LABEL_COLUMNS
        )


class FirstLines(NamedTuple):
    """Deduplicated lines: the first line per line key, and the first line with a description per component."""

    keys: DataFrame
    components: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "FirstLines":
        return cls(
            first_lines(lines),
            unique_components(lines, (*LINE_ORDER, *COMPONENT_DETAILS)),
        )


def _join_labels(keys_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    keys_df = keys_df.withColumnRenamed("src_file", "file_name")
    labels_df = labels_df.select(COMPONENT, *LABEL_COLUMNS, "label_run")
    return with_dictionary_labels(
        lookup_join(keys_df, labels_df, COMPONENT, "left", fits_broadcast(labels_df))
    )


class LabelledStore(NamedTuple):
    """A store together with the sheets and models used to label new components."""

    spark: SparkSession
    stores: _Stores
    labeller: _ComponentLabeller

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        mapping: Source,
        abbreviations: Source,
        models: str,
        store: str,
        threshold: float,
        model_names: ModelNames,
        text_rules: TextRules,
    ) -> "LabelledStore":
        sheets = load(spark, mapping, read_mapping_sheet), load(
            spark, abbreviations, read_abbreviation_sheet
        )
        model_set = ModelSet.load(spark, models, names=model_names)
        labeller = _ComponentLabeller(
            *sheets, model_set, threshold, text_rules, join(store, "embeddings")
        )
        return cls(spark, _Stores.at(spark, store), labeller)

    def unseen(self, incoming: FirstLines) -> FirstLines:
        """Return the keys and components that are not stored yet, without modifying the store."""
        key_store, label_store, _ = self.stores
        lookups = (
            lambda: key_store.unseen(incoming.keys),
            lambda: label_store.unseen(incoming.components),
        )
        return FirstLines(*run_concurrently(self.spark, *lookups))

    def add(self, new_records: FirstLines, run: int | None = None) -> DataFrame:
        """Store the new keys, label and store the new components, and return the run's counts per source file."""
        key_store, label_store, reports = self.stores
        run_number = (reports.latest() or 0) + 1 if run is None else run

        def add_keys() -> DataFrame:
            return key_store.add(
                new_records.keys.withColumn("key_run", F.lit(run_number))
            )

        def add_labels() -> DataFrame:
            if label_store.exists() and new_records.components.isEmpty():
                return new_records.components
            labelled_df = self.labeller.label(new_records.components.drop("src_row"))
            return label_store.add(
                materialize(labelled_df.withColumn("label_run", F.lit(run_number)))
            )

        added_dfs = run_concurrently(self.spark, add_keys, add_labels)
        if run_number in reports.versions() and all(df.isEmpty() for df in added_dfs):
            return reports.read(run_number)
        if (report_df := materialize(self.stores.added_by(run_number))).isEmpty():
            log.info("The delivery holds nothing new")
            return report_df
        return write_parquet(report_df, reports.folder(run_number))

    def lines(self) -> DataFrame:
        """Like ``labelled_lines``, but return an empty DataFrame instead of raising until a run has stored labels."""
        key_store, label_store, _ = self.stores
        if key_store.exists() and label_store.exists():
            return _join_labels(key_store.read(), label_store.read())
        empty_df = conform_columns(self.spark.range(0), BOM_LINES).withColumn(
            "label_run", F.lit(0)
        )
        return _join_labels(
            first_lines(empty_df).withColumn("key_run", F.lit(0)), empty_df
        )


def classify_delivery(
    spark: SparkSession,
    lines: Source,
    mapping: Source,
    abbreviations: Source,
    models: str,
    store: str,
    run: int | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    model_names: ModelNames = DEFAULT_MODEL_NAMES,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
    rejects: str | None = None,
) -> DataFrame:
    """Add a delivery's new line keys to a store and label its new components; return the counts per source file.

    The first line per key and the first line with a description per component are kept; later ones never replace them.
    ``run`` is stored with both, and defaults to one more than the last completed run that added data. The job is
    idempotent: an interrupted run can be retried, and an empty or already ingested delivery is a no-op. The text
    encoder is loaded with the models.

    With ``rejects``, a file that is corrupt or lacks a required column is recorded there and skipped, then ingested by
    the first run after it is fixed. Otherwise, a corrupt file raises an error and none of the delivery is stored.
    """
    target = LabelledStore.open(
        spark, mapping, abbreviations, models, store, threshold, model_names, text_rules
    )

    def find_new_records(lines_df: DataFrame) -> FirstLines:
        return target.unseen(FirstLines.of(lines_df))

    if rejects:
        return target.add(
            apply_to_valid_lines(spark, lines, rejects, find_new_records), run
        )
    return target.add(
        find_new_records(load(spark, lines, read_deliveries, BOM_LINES, True)), run
    )


def revise_labels(
    spark: SparkSession,
    mapping: Source,
    abbreviations: Source,
    models: str,
    store: str,
    rescore: bool = False,
    dry_run: bool = False,
    threshold: float = CONFIDENCE_THRESHOLD,
    model_names: ModelNames = DEFAULT_MODEL_NAMES,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
) -> DataFrame:
    """Update a store's labels after a dictionary edit; return the components whose labels change.

    Only components affected by the edit are relabelled. ``rescore`` also relabels all that the dictionary does not
    fully label, to apply new models, abbreviations or thresholds. The store then matches a fresh run. Each changed
    component is returned with its new labels, old labels and ``line_keys`` count, even if only a confidence or a reason
    differs. ``dry_run`` writes nothing. The update is atomic and idempotent.
    """
    target = LabelledStore.open(
        spark, mapping, abbreviations, models, store, threshold, model_names, text_rules
    )
    stores, labeller = target.stores, target.labeller
    stored_df = stores.labels.read()
    if not set(COMPONENT_DETAILS) <= set(stored_df.columns):
        raise ValueError(
            f"The labels in {store} lack the details of their components; classify into a new store"
        )
    label_struct = F.struct(*LABEL_COLUMNS)
    stale_df = (
        find_stale_labels(stored_df, labeller.mapping, rescore)
        .withColumn("old", label_struct)
        .drop(*LABEL_COLUMNS)
    )
    changed_df = materialize(
        labeller.label(materialize(stale_df)).filter(label_struct != F.col("old"))
    )
    key_counts_df = count_rows(stores.keys.read(), [COMPONENT], "line_keys")
    old_label_columns = named(
        {f"old_{level.name}": F.col("old")[level.label] for level in LEVELS}
    )
    with_counts_df = changed_df.join(key_counts_df, COMPONENT, "left").fillna(
        0, "line_keys"
    )
    report_df = materialize(
        with_counts_df.select(
            COMPONENT, *old_label_columns, *LABEL_COLUMNS, "line_keys"
        )
    )
    if not dry_run:
        stores.labels.upsert(changed_df.drop("old"))
    return report_df


def labelled_lines(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Return every line key in a store with its component's current labels, also writing to ``output`` if given."""
    stores = _Stores.at(spark, store)
    lines_df = _join_labels(stores.keys.read(), stores.labels.read())
    return write_parquet(lines_df, output) if output else lines_df

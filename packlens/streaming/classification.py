"""Streaming version of the recurring classification job, which processes each micro-batch of files as a delivery.

The store already tracks every key and component, so the stream is stateless. It can continue from a store populated
by batch runs, and batch runs or label revisions can use the store whenever the stream is stopped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.labels import CONFIDENCE_THRESHOLD
from packlens.jobs.deliveries import FirstLines, LabelledStore
from packlens.jobs.inputs import STORED_LINES_SCHEMA, Source, load
from packlens.models.scoring import DEFAULT_MODEL_NAMES, ModelNames
from packlens.operators.features import DEFAULT_TEXT_RULES, TextRules
from packlens.operators.rows import first_per_key, union_all
from packlens.schemas import (
    COMPONENT,
    COMPONENT_COLUMNS,
    COMPONENT_DETAILS,
    LINE_KEY,
    LINE_ORDER,
    REQUIRED_LINE_COLUMNS,
)
from packlens.sources.csv_files import read_abbreviation_sheet, read_mapping_sheet
from packlens.sources.scratch import materialize
from packlens.streaming.arrivals import build_ingestion
from packlens.streaming.stored import DownstreamWriter

_ARRIVAL = "arrival"


def _union_first_lines(lines: DataFrame) -> DataFrame:
    """Union the first lines per line key and per component. The per-component rows have a null line key."""
    return union_all(*FirstLines.of(lines))


def _merge_first_lines(candidates_df: DataFrame) -> FirstLines:
    """Select the earliest line per line key and per component across ingestion batches."""
    keys_df = candidates_df.filter(F.isnotnull(LINE_KEY))
    components_df = candidates_df.filter(F.isnull(LINE_KEY))
    return FirstLines(
        first_per_key(
            keys_df, [LINE_KEY], [_ARRIVAL], (*LINE_ORDER, *COMPONENT_COLUMNS)
        ),
        first_per_key(
            components_df, [COMPONENT], [_ARRIVAL], (*LINE_ORDER, *COMPONENT_DETAILS)
        ),
    )


@dataclass(frozen=True)
class ClassificationStream(DownstreamWriter):
    """Appends each micro-batch to the ``target`` store, skipping records it already contains."""

    target: LabelledStore

    def read(self) -> DataFrame:
        """Return every stored line key with its labels. Keys from an in-progress batch may not be labelled yet."""
        return self.target.lines()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.target.add(self.target.unseen(_merge_first_lines(materialize(batch_df))))


def classified_lines(
    spark: SparkSession,
    arrivals: str,
    mapping: Source,
    abbreviations: Source,
    models: str,
    store: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    model_names: ModelNames = DEFAULT_MODEL_NAMES,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
) -> ClassificationStream:
    """Build a stream that appends new line keys from incoming files to a store and labels unseen components.

    The first line to arrive is kept permanently; ties between files that arrive together are broken by file and row.
    Files that are corrupt or lack a required column are listed in ``<store>/rejects`` until repaired. Sheets and
    models are loaded once at startup, and the stream must be the store's only writer while it runs.
    """
    sheets = load(spark, mapping, read_mapping_sheet), load(
        spark, abbreviations, read_abbreviation_sheet
    )
    target = LabelledStore.open(
        spark,
        *map(materialize, sheets),
        models,
        store,
        threshold,
        model_names,
        text_rules
    )
    ingestion = build_ingestion(
        spark,
        arrivals,
        STORED_LINES_SCHEMA,
        store,
        _union_first_lines,
        REQUIRED_LINE_COLUMNS,
    )
    return ClassificationStream(
        ingestion, ingestion.follow(numbered=_ARRIVAL), store, target
    )

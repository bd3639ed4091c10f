"""Label expressions (value, confidence and reason) and the rules for choosing between labels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.text import trim
from packlens.schemas import Level

CONFIDENCE_THRESHOLD = 0.6
# Categories that have a dedicated subcategory model.
ROUTED_CATEGORIES = ("CHM", "PKG", "FNW")
# Placeholder values that represent a missing label in exports.
MISSING_LABELS = ("", "nan", "NaN")

DEFAULT_LABEL = "Other"
DICTIONARY_REASON = "direct_mapping"
UNMAPPED_REASON = "unmapped"
LOW_CONFIDENCE_REASON = "Low Confidence"
FALLBACK_REASON = "Fallback"


class Label(NamedTuple):
    """The value, confidence and reason expressions for one classification level."""

    value: Column
    confidence: Column
    reason: Column

    def at(self, level: Level) -> dict[str, Column]:
        """Return the expressions keyed by the level's column names, for ``withColumns``."""
        return dict(zip(level.columns, self))

    @property
    def is_scored(self) -> Column:
        """Whether the value and confidence are both non-null."""
        return self.value.isNotNull() & self.confidence.isNotNull()

    @property
    def is_complete(self) -> Column:
        """Whether the value, confidence and reason are all non-null."""
        return self.is_scored & self.reason.isNotNull()


def clean_label(label: Column | str) -> Column:
    """Trim the label and convert missing-value placeholders to null."""
    trimmed = trim(label)
    return F.when(~trimmed.isin(*MISSING_LABELS), trimmed)


def clean_confidence(confidence: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(confidence, F.lit(None).cast("double"))


def get_input_label(level: Level) -> Label:
    """Return the cleaned label from the input row's columns for this level."""
    return Label(
        clean_label(level.label),
        clean_confidence(level.confidence),
        F.col(level.reason),
    )


def dictionary_label(value: Column, miss_reason: str | None = None) -> Label:
    """Build a label from a dictionary lookup result. A match has confidence 1.0."""
    is_match = value.isNotNull()
    return Label(
        value,
        F.when(is_match, 1.0),
        F.when(is_match, DICTIONARY_REASON).otherwise(miss_reason),
    )


def fallback_label(category: Column) -> Label:
    """Use the category as the subcategory label, for categories that have no subcategory model."""
    return Label(category, F.lit(0.0), F.lit(FALLBACK_REASON))


def choose_label(
    condition: Column, label: Label, otherwise: Label | None = None
) -> Label:
    """Return ``label`` where the condition is true, else ``otherwise``, which defaults to nulls."""
    else_label = otherwise or (None, None, None)
    return Label(
        *(
            F.when(condition, then_col).otherwise(else_col)
            for then_col, else_col in zip(label, else_label)
        )
    )


def apply_threshold(label: Label, threshold: float = CONFIDENCE_THRESHOLD) -> Label:
    """Replace a label whose confidence is below the threshold with ``DEFAULT_LABEL``, keeping its confidence."""
    low_confidence_label = Label(
        F.lit(DEFAULT_LABEL), label.confidence, F.lit(LOW_CONFIDENCE_REASON)
    )
    return choose_label(label.confidence < threshold, low_confidence_label, label)

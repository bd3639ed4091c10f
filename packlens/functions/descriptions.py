"""Normalizes and tokenizes free-text component descriptions for models and reports."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import string_map, transform_with_previous
from packlens.functions.text import find_all, extract_letter_terms

# Patterns for the unit suffix of a size and for the variants of the market marker.
SIZE_UNITS = "(?:ml|l|gr|gm|g|ct)"
MARKET_PATTERN = "(?:canada|can|ca)"

STOP_WORDS = ("a", "an", "and", "for", "in", "of", "on", "or", "the", "to", "with")
LEMMAS = {"tablets": "tablet", "wipes": "wipe", "drops": "drop"}


def clean_description(
    description: Column | str, whole_word_market: bool = False
) -> Column:
    """Lowercase the text and remove punctuation, market markers, standalone numbers and duplicate words.

    Each size becomes a single token. By default the market marker is also removed inside words (``cap`` becomes
    ``p``), since existing models were trained on such text. ``whole_word_market`` removes it only as a whole word.
    """
    market_regex = (
        rf"\b{MARKET_PATTERN}(?: *[0-9]+)?\b"
        if whole_word_market
        else f"{MARKET_PATTERN} *[0-9]*"
    )
    rules = (
        ("[-/]", " "),  # separators
        ("[^a-z0-9&% ]", ""),  # all other punctuation, and non-ASCII letters
        (" *% *", "% "),
        (market_regex, ""),
        (f"([^0-9])([0-9]+ *{SIZE_UNITS})", "$1 $2 "),  # tube50ml -> tube 50ml
        (" spf *([0-9])", " spf$1"),  # spf 30 -> spf30
        (f"([0-9]+) *({SIZE_UNITS})(?: |$)", "$1$2"),  # 50 ml -> 50ml
        ("([^0-9])(spf[0-9]+)", "$1 $2 "),  # lotionspf30 -> lotion spf30
        (r"\b[0-9]+\b", ""),  # standalone numbers
    )
    text = F.lower(description)
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return F.array_join(F.array_distinct(find_all(text, "[^ ]+")), " ")


def extract_content_terms(
    description: Column | str,
    stop_words: Collection[str] = STOP_WORDS,
    lemmas: Mapping[str, str] = LEMMAS,
) -> Column:
    """Tokenize a description, remove stop words and lemmatize the remaining terms, preserving order."""
    content_terms = F.filter(
        extract_letter_terms(description), lambda term: ~term.isin(list(stop_words))
    )
    return F.transform(
        content_terms,
        lambda term: F.coalesce(F.try_element_at(string_map(lemmas), term), term),
    )


def bigrams(terms: Column) -> Column:
    """Return each pair of adjacent terms, joined by a space."""
    return F.array_compact(
        transform_with_previous(
            terms, lambda previous, term: F.concat(previous, F.lit(" "), term)
        )
    )

"""Strict JSON parsing, and JSON serialization that preserves order, nulls and non-ASCII text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.text import concat_text

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. Return null unless the whole text is a single valid JSON value.

    ``from_json`` alone ignores trailing content and may return partial results for malformed input.
    """
    valid_json = bind_once(
        text,
        lambda raw: F.when(F.json_array_length(concat_text("[", raw, ",0]")) == 2, raw),
    )
    return F.from_json(valid_json, schema, _STRICT_JSON_OPTIONS)


def parse_json_elements(elements: Column, schema: str) -> Column:
    """Parse each element of a JSON array read as ``array<string>``. A schema mismatch yields null fields."""
    return F.transform(
        elements, lambda element: F.from_json(element, schema, _STRICT_JSON_OPTIONS)
    )


def parse_json_array(text: Column, element_schema: str) -> Column:
    """Like ``parse_json`` for an array of structs. A top-level object, which Spark would wrap in an array, gives null.

    Elements are parsed individually, because Spark rejects the whole array if any element is not an object.
    """
    elements = parse_json(
        bind_once(text, lambda raw: F.when(raw.rlike(r"\A\s*\["), raw)), "array<string>"
    )
    return parse_json_elements(elements, element_schema)


def to_json(value: Column | str) -> Column:
    """Serialize to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def array_to_map(
    items: Column | str, key_field: str, value_fn: Callable[[Column], Column]
) -> Column:
    """Convert an array of structs to a map keyed by ``key_field``, preserving array order."""
    return F.map_from_entries(
        F.transform(items, lambda item: F.struct(item[key_field], value_fn(item)))
    )

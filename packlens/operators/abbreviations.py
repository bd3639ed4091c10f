"""Expands whole-word abbreviations to their long forms in a single left-to-right pass.

Matching is case-insensitive per character, so ``ß`` does not match ``SS``. If several abbreviations match at the
same position, the one listed first takes precedence. Expansion is not recursive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once, string_map, transform_with_previous
from packlens.functions.text import (
    SPACE_PATTERN,
    WHITE_SPACE,
    WORD_CHARACTERS,
    find_all,
    fold_case,
)
from packlens.operators.rows import last_per_key, named
from packlens.operators.skew import fits_broadcast, lookup_join, salted_join
from packlens.session import MAX_INLINE_ABBREVIATIONS
from packlens.sources.scratch import materialize

# Java lookbehinds only use whole code points if the pattern contains a supplementary character, so include one.
_WORD_CHAR = f"[{WORD_CHARACTERS}\U00010000]"
_WORD_CHAR_OR_MARK = rf"[{_WORD_CHAR}\p{{M}}]"
_TOKEN_PATTERN = f"(?s){_WORD_CHAR}+|."
_URL_PATTERN = f"(?<![^{SPACE_PATTERN}])[^{SPACE_PATTERN}]*://[^{SPACE_PATTERN}]*"
_AFTER_SPACE = re.compile(f"(?<=[{WHITE_SPACE}])(?=.)", re.DOTALL)
_NO_MATCH = "(?!)"


class GlossaryEntry(NamedTuple):
    """A language-specific abbreviation and its long form."""

    lang: str
    short_form: str
    long_form: str


def resolve_abbreviations(abbreviations: DataFrame) -> DataFrame:
    """Deduplicate by lowercase ``short_form``, keeping the first row's ``rank`` and the last row's ``long_form``."""
    entries = abbreviations.select(
        "map_row",
        F.nullif(F.lower("abbreviation_list"), F.lit("")).alias("short_form"),
        F.col("abbreviation_list").alias("spelling"),
        F.col("abbreviation_expension").alias("long_form"),
    )
    return last_per_key(
        entries.dropna(),
        ["short_form"],
        ["map_row"],
        ["spelling", "long_form"],
        rank=F.min("map_row"),
    )


def _build_match_forms(entries: DataFrame, loose_ends: bool) -> DataFrame:
    """Add each entry's case-folded ``form`` and flags for whether a word character must or must not precede/follow it.

    Lowercasing turns ``İ`` into two characters, so an entry containing that letter has two forms.
    """
    boundary_flags = {
        name: F.lit(False) if loose_ends else ~F.col("form").rlike(pattern)
        for name, pattern in (
            ("word_before", rf"\A{_WORD_CHAR}"),
            ("word_after", rf"{_WORD_CHAR}\z"),
        )
    }
    forms = F.array_distinct(F.array(fold_case("short_form"), fold_case("spelling")))
    return entries.withColumn("form", F.explode(forms)).withColumns(boundary_flags)


def with_expansion(
    df: DataFrame, abbreviations: DataFrame, column: str, loose_ends: bool = False
) -> DataFrame:
    """Expand abbreviations in a text column, adding ``expanded_text`` and the ``replacements`` count.

    Both ends of a match must be word boundaries, so ``sln.`` matches only before a letter or digit. With
    ``loose_ends``, an abbreviation instead matches wherever it is not adjacent to a word character.

    Short abbreviation lists are inlined as one regex; longer lists use a join. Both strategies match the same forms.
    """
    forms = _build_match_forms(resolve_abbreviations(abbreviations), loose_ends)
    limit = MAX_INLINE_ABBREVIATIONS.get(df.sparkSession)
    inline_forms = forms.orderBy("rank").limit(limit + 1).collect()
    if len(inline_forms) <= limit:
        expanded_df = df.withColumn(
            "_expansion", _expand_by_pattern(F.col(column), inline_forms)
        )
    else:
        matched_df = _with_occurrences(
            df.select(column).dropna().distinct(), column, forms
        )
        expansions = matched_df.select(
            column,
            _replace(
                F.col("pieces"), _select_non_overlapping(F.col("occurrences"))
            ).alias("_expansion"),
        )
        expanded_df = salted_join(df, expansions, [column], "left", df.columns)
    return expanded_df.select(*df.columns, "_expansion.*")


def with_glossary_terms(
    df: DataFrame, glossary: Sequence[GlossaryEntry], column: str
) -> DataFrame:
    """Expand glossary terms for each row's ``lang`` in free text, like ``with_expansion`` with ``loose_ends``.

    Combining marks count as word characters. Matches never overlap a URL, defined as a run of non-whitespace
    characters containing ``://``. If a multi-word key would overlap a URL, later entries can match there instead.
    """
    table = pa.table(
        [[entry[field] for entry in glossary] for field in range(3)],
        GlossaryEntry._fields,
    )
    entries = df.sparkSession.createDataFrame(
        table, "lang string, short_form string, long_form string"
    )
    valid_df = (
        entries.dropna()
        .filter("short_form != ''")
        .withColumn("spelling", F.col("short_form"))
    )
    forms_by_language = defaultdict(list)
    for form in _build_match_forms(valid_df, loose_ends=True).collect():
        forms_by_language[form.lang].append(form)
    expansion = _expansion(F.array(column), F.lit(0))
    for language, forms in forms_by_language.items():
        language_expansion = _expand_by_pattern(
            F.col(column), forms, _WORD_CHAR_OR_MARK, spare_links=True
        )
        expansion = F.when(F.col("lang") == language, language_expansion).otherwise(
            expansion
        )
    return df.withColumn("_expansion", expansion).select(*df.columns, "_expansion.*")


def audit_abbreviations(
    texts: DataFrame, abbreviations: DataFrame, column: str, weight_col: str
) -> DataFrame:
    """For each abbreviation, sum the weights of the distinct texts where it is expanded and where it is missed.

    An occurrence is missed if it has no adjacent word character but is still not expanded, either because an
    earlier entry took precedence or because it ends in a period.
    """
    entries = materialize(resolve_abbreviations(abbreviations))
    matched_df = _with_occurrences(
        texts, column, _build_match_forms(entries, loose_ends=False)
    )
    matched_df = matched_df.withColumn(
        "chosen", _select_non_overlapping(F.col("occurrences"))
    )
    missed = F.array_except(
        F.filter("occurrences", lambda occurrence: occurrence["is_free"]), "chosen"
    )
    outcomes = {"expanded_lines": F.col("chosen"), "missed_lines": missed}
    totals = (
        matched_df.select(
            weight_col,
            F.posexplode(F.array(*outcomes.values())).alias("outcome", "listed"),
        )
        .select(
            weight_col,
            "outcome",
            F.explode(F.array_distinct("listed.short_form")).alias("short_form"),
        )
        .groupBy("short_form")
        .agg(
            *(
                F.sum(F.when(F.col("outcome") == i, F.col(weight_col))).alias(name)
                for i, name in enumerate(outcomes)
            )
        )
    )
    audit_df = entries.join(totals, "short_form", "left").fillna(0, list(outcomes))
    return audit_df.select(
        F.col("short_form").alias("abbreviation"), "long_form", *outcomes
    )


def _expansion(parts: Column, replacements: Column) -> Column:
    return F.struct(
        F.array_join(parts, "").alias("expanded_text"),
        replacements.alias("replacements"),
    )


def _build_pattern(forms: list[Row], word_char: str, after_space: str) -> str:
    """Build a regex matching any of the forms, grouped by first character to reduce backtracking."""
    groups = defaultdict(lambda: defaultdict(list))
    for entry in forms:
        lookbehind = f"(?<={word_char})" if entry.word_before else f"(?<!{word_char})"
        lookahead = f"(?={word_char})" if entry.word_after else f"(?!{word_char})"
        first_word, *remaining_words = _AFTER_SPACE.split(entry.form)
        suffix = after_space.join(
            map(_escape_literal, [first_word[1:], *remaining_words])
        )
        groups[lookbehind][_escape_literal(first_word[0])].append(suffix + lookahead)

    def any_of(alternatives: Iterable[str]) -> str:
        return f"(?:{'|'.join(alternatives) or _NO_MATCH})"

    return any_of(
        lookbehind
        + any_of(
            first_char + any_of(suffixes)
            for first_char, suffixes in by_first_char.items()
        )
        for lookbehind, by_first_char in groups.items()
    )


def _escape_literal(text: str) -> str:
    """Escape regex text. Java won't match a lone ``ß`` to its capital form, as it uppercases differently."""
    return re.escape(text).replace("ß", "[ßẞ]")


def _expand_by_pattern(
    text: Column,
    forms: list[Row],
    word_char: str = _WORD_CHAR,
    spare_links: bool = False,
) -> Column:
    """Expand abbreviations using a single regex. ``forms`` must be in priority order.

    With ``spare_links``, URLs are checked first wherever one can start, even in the middle of a form, and are left
    unchanged. Splitting the text on URLs instead would lose the boundary context of a form adjacent to one.
    """
    forms_pattern = f"(?iu:{_build_pattern(forms, word_char, f'(?!{_URL_PATTERN})' if spare_links else '')})"
    pattern = f"{_URL_PATTERN}|{forms_pattern}" if spare_links else forms_pattern
    long_forms = string_map({entry.form: entry.long_form for entry in reversed(forms)})

    def lookup_long_form(match: Column) -> Column:
        return F.struct(
            match.alias("found"),
            F.try_element_at(long_forms, fold_case(match)).alias("long_form"),
        )

    def append_replacement(gap: Column, match: Column) -> Column:
        return F.concat(gap, F.coalesce(match["long_form"], match["found"], F.lit("")))

    def expand(matches: Column) -> Column:
        # ``split`` would return the same gaps, but it recompiles the pattern for every row.
        extracted_gaps = F.regexp_extract_all(
            text, F.lit(rf"(?s)(.*?)(?:{pattern}|\z)"), 1
        )
        gaps = F.when(F.size(matches) == 0, F.array(text)).otherwise(extracted_gaps)
        replacements = F.array_size(F.array_compact(matches["long_form"]))
        return _expansion(F.zip_with(gaps, matches, append_replacement), replacements)

    return bind_once(F.transform(find_all(text, pattern), lookup_long_form), expand)


def _with_occurrences(texts: DataFrame, column: str, forms: DataFrame) -> DataFrame:
    """Add each distinct text's tokens (``pieces``) and all ``occurrences`` of forms, sorted by position and rank.

    Texts and forms are tokenized into words and single non-word characters, with the first token as the join key.
    An occurrence ``is_allowed`` if it meets its form's boundary conditions, and ``is_free`` if neither adjacent
    character is a word character.
    """
    forms = materialize(
        forms.withColumn("form_pieces", find_all("form", _TOKEN_PATTERN))
    )
    max_form_length = forms.agg(F.max(F.size("form_pieces"))).first()[0] or 0
    tokenized_df = texts.withColumns(
        {"text_id": F.sha2(column, 256), "pieces": find_all(column, _TOKEN_PATTERN)}
    )
    position = F.col("place")
    length = F.size("form_pieces")
    tokens = tokenized_df.select(
        "text_id", "pieces", F.posexplode("pieces").alias("place", "piece")
    ).select(
        "text_id",
        "place",
        fold_case("piece").alias("head"),
        F.get("pieces", position - 1).alias("before"),
        F.slice("pieces", position + 1, max_form_length + 1).alias("ahead"),
    )
    before, after = (
        token.rlike(_WORD_CHAR).eqNullSafe(True)
        for token in (F.col("before"), F.get("ahead", length))
    )
    match_fields = {
        "end": position + length,
        "is_allowed": (before == F.col("word_before")) & (after == F.col("word_after")),
        "is_free": ~before & ~after,
    }
    occurrence = F.struct(
        "place", "rank", "short_form", "long_form", *named(match_fields)
    )
    matches = (
        lookup_join(
            tokens,
            forms.withColumn("head", F.get("form_pieces", 0)),
            "head",
            "inner",
            fits_broadcast(forms),
        )
        .filter(
            fold_case(F.array_join(F.slice("ahead", 1, length), "")) == F.col("form")
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(occurrence)).alias("occurrences"))
    )
    return tokenized_df.join(matches, "text_id", "left").withColumn(
        "occurrences", F.coalesce("occurrences", F.array())
    )


def _select_non_overlapping(occurrences: Column) -> Column:
    """Greedily select the allowed occurrences that do not overlap the previously selected one."""

    def append_if_valid(acc: Column, occurrence: Column) -> Column:
        is_disjoint = occurrence["place"] >= F.coalesce(
            F.try_element_at(acc, F.lit(-1))["end"], F.lit(0)
        )
        return F.when(
            occurrence["is_allowed"] & is_disjoint, F.array_append(acc, occurrence)
        ).otherwise(acc)

    return F.aggregate(occurrences, F.slice(occurrences, 1, 0), append_if_valid)


def _replace(tokens: Column, selected_matches: Column) -> Column:
    def get_text_between(previous: Column, end: Column) -> Column:
        start = F.coalesce(previous["end"], F.lit(0))
        return F.array_join(F.slice(tokens, start + 1, end - start), "")

    def build_segment(previous: Column, match: Column) -> Column:
        return F.concat(get_text_between(previous, match["place"]), match["long_form"])

    def expand(matches: Column) -> Column:
        suffix = get_text_between(F.try_element_at(matches, F.lit(-1)), F.size(tokens))
        return _expansion(
            F.array_append(transform_with_previous(matches, build_segment), suffix),
            F.size(matches),
        )

    return bind_once(selected_matches, expand)

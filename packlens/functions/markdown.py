"""Renders a leaflet's blocks as Markdown."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once, split_runs, transform_with_previous
from packlens.functions.html_structure import CELL_TAGS, HEADING_TAGS
from packlens.functions.text import (
    SPACE_PATTERN,
    collapse_spaces,
    concat_text,
    is_not_blank,
    replace_each,
    trim,
)

# A paragraph or list item that starts with one of these is a warning.
WARNING_WORDS = ("warning", "caution", "risk")


def is_warning(block: Column, warning_words: Sequence[str] = WARNING_WORDS) -> Column:
    """Check whether a block is a paragraph or list item that starts with a warning word, ignoring case."""
    if not warning_words:
        return F.lit(False)
    prefix_pattern = rf"(?iu)\A(?:{'|'.join(map(re.escape, warning_words))})"
    return block["kind"].isin("p", "li") & block["block_text"].rlike(prefix_pattern)


def _render_link(pieces: Column) -> Column:
    """Render consecutive pieces as one link, or as plain text if unlinked. Whitespace stays outside the brackets."""
    href = pieces[0]["href"]

    def render(text: Column) -> Column:
        leading_space = F.when(text.rlike(rf"\A{SPACE_PATTERN}"), " ").otherwise("")
        trailing_space = F.when(text.rlike(rf"{SPACE_PATTERN}\z"), " ").otherwise("")
        url = replace_each(trim(href), {" ": "%20", "(": "%28", ")": "%29"})
        link = concat_text(
            leading_space, "[", trim(text), "](", url, ")", trailing_space
        )
        return F.when(href.isNotNull() & is_not_blank(text), link).otherwise(text)

    return bind_once(F.array_join(pieces["text"], ""), render)


def _render_inline(block: Column, warning_words: Sequence[str]) -> Column:
    """Render a single block as Markdown, independently of the surrounding blocks."""
    plain_text = block["block_text"]
    link_groups = split_runs(
        block["pieces"], lambda previous, piece: previous["link_no"] == piece["link_no"]
    )
    caption = F.when(plain_text == "", "").otherwise(concat_text(": ", plain_text))
    figure = block["pieces"][0].withField(
        "text", concat_text("[Figure ", block["figure_no"], caption, "]")
    )
    item_no = F.greatest(block["item_no"], F.lit(1))
    text = (
        F.when(block["kind"] == "img", _render_link(F.array(figure)))
        .when(F.array_max(block["pieces"]["link_no"]) == 0, plain_text)
        .otherwise(
            collapse_spaces(F.array_join(F.transform(link_groups, _render_link), ""))
        )
    )
    marker = (
        F.when(
            block["kind"].isin(*HEADING_TAGS),
            F.repeat(F.lit("#"), F.substring(block["kind"], 2, 1).cast("int")),
        )
        .when(
            (block["kind"] == "li") & (block["group_kind"] == "ol"),
            concat_text(item_no, "."),
        )
        .when(block["kind"] == "li", "-")
    )
    bold = F.when(is_warning(block, warning_words), "**").otherwise("")
    # Escape text that looks like an HTML tag, which a Markdown viewer would otherwise hide.
    return F.concat_ws(
        " ",
        marker,
        F.concat(bold, F.regexp_replace(text, "<(?=[A-Za-z/!?])", r"\\<"), bold),
    )


def _cell_no(block: Column) -> Column:
    return F.greatest(block["cell_no"], F.lit(1))


def _is_in_table(block: Column) -> Column:
    return block["kind"].isin(*CELL_TAGS) | (block["row_no"] > 0)


def _render_table_row(blocks: Column, num_columns: Column) -> Column:
    """Render one table row. Empty cells have no block, so they are padded to keep values aligned with their headers."""

    def render_cell(previous: Column, block: Column) -> Column:
        num_separators = _cell_no(block) - F.when(previous.isNull(), 0).otherwise(
            _cell_no(previous)
        )
        return concat_text(
            F.repeat(F.lit("| "), num_separators),
            replace_each(block["markdown"], {"|": r"\|"}),
            " ",
        )

    empty_cells = F.repeat(
        F.lit(" |"), num_columns - _cell_no(F.element_at(blocks, -1))
    )
    return concat_text(
        F.array_join(transform_with_previous(blocks, render_cell), ""), "|", empty_cells
    )


def _table(blocks: Column) -> Column:
    rows = split_runs(
        blocks, lambda previous, block: previous["row_no"] == block["row_no"]
    )

    def render_rows(num_columns: Column) -> Column:
        header_separator = concat_text("|", F.repeat(F.lit(" --- |"), num_columns))
        return F.transform(
            rows,
            lambda row, index: F.concat_ws(
                "\n",
                _render_table_row(row, num_columns),
                F.when(index == 0, header_separator),
            ),
        )

    return F.array_join(
        bind_once(F.array_max(F.transform(blocks, _cell_no)), render_rows), "\n"
    )


def _is_same_table_or_list(previous: Column, block: Column) -> Column:
    same_table = (
        _is_in_table(previous)
        & _is_in_table(block)
        & (previous["table_no"] == block["table_no"])
    )
    same_list = (
        (previous["kind"] == "li")
        & (block["kind"] == "li")
        & (previous["group_no"] == block["group_no"])
    )
    return same_table | same_list


def render_markdown(
    blocks: Column | str, warning_words: Sequence[str] = WARNING_WORDS
) -> Column:
    """Render blocks as Markdown with headings, lists, links, tables, bold warnings and image placeholders."""
    rendered = F.transform(
        blocks,
        lambda block: block.withField("markdown", _render_inline(block, warning_words)),
    )

    def render_group(group: Column) -> Column:
        return F.when(_is_in_table(group[0]), _table(group)).otherwise(
            F.array_join(group["markdown"], "\n")
        )

    return F.array_join(
        F.transform(split_runs(rendered, _is_same_table_or_list), render_group), "\n\n"
    )

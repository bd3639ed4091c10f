"""Parses hand-edited HTML into text nodes, sections and blocks.

Matching an end tag to its element depends on all preceding tags, so parsing runs in a Python UDF, one document at
a time. It only extracts structure; cleaning, rendering and cross-document processing are left to Spark.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import escape, unescape
from itertools import accumulate, takewhile
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrow import apply_arrow_udf
from packlens.functions.text import (
    WHITE_SPACE,
    collapse_spaces,
    drop_byte_order_mark,
    normalize_file_text,
)

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CELL_TAGS = ("th", "td")
ITEM_TAGS = ("li", *CELL_TAGS)

_GROUP_TAGS = frozenset({"ul", "ol", "tr"})
_BLOCK_TAGS = frozenset({*HEADING_TAGS, "p", *ITEM_TAGS})
_BLOCK_BOUNDARY_TAGS = _BLOCK_TAGS | _GROUP_TAGS | {"div", "table", "img"}
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_TAIL_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
_MARKUP_RE = re.compile(
    rf"""  <!--.*?(?:-->|\Z)
         | <(?P<raw>script|style)(?=[\s/>]){_TAG_TAIL_PATTERN}(?P<code>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)
         | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+){_TAG_TAIL_PATTERN}
         | <[!?][^>]*>""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/>="']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")

_SECTIONS_SCHEMA = (
    "array<struct<section_no:int, title:string, section_text:string, content:string>>"
)

# Token kinds. CODE is a whole script or style element. END is a literal end tag; CLOSE marks where an element ends.
_TEXT, _CODE, _COMMENT, _START, _END, _CLOSE = range(6)
# (kind, tag name or decoded text, raw markup)
_Token = tuple[int, str, str]


def _tokens(html: str) -> Iterator[_Token]:
    position = 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            yield _TEXT, unescape(html[position : match.start()]), ""
        if match["name"]:
            yield _END if match["slash"] else _START, match["name"].lower(), match[0]
        else:
            yield _CODE if match["raw"] else _COMMENT, match["code"] or "", match[0]
        position = match.end()
    if position < len(html):
        yield _TEXT, unescape(html[position:]), ""


def _tokenize_body(html: str) -> Iterator[_Token]:
    tokens = list(_tokens(html))
    start = next(
        (
            index + 1
            for index, token in enumerate(tokens)
            if token[:2] == (_START, "body")
        ),
        0,
    )
    return takewhile(lambda token: token[:2] != (_END, "body"), tokens[start:])


def _balance_tags(tokens: Iterable[_Token]) -> Iterator[_Token]:
    """Emit one CLOSE for every START. An end tag closes the innermost matching element and its open descendants."""
    stack, open_counts = [], Counter()
    for token in tokens:
        yield token
        kind, name, _ = token
        if kind == _START and name in _VOID_TAGS:
            yield _CLOSE, name, ""
        elif kind == _START:
            stack.append(name)
            open_counts[name] += 1
        elif kind == _END and open_counts[name]:
            closed_tag = None
            while closed_tag != name:
                closed_tag = stack.pop()
                open_counts[closed_tag] -= 1
                yield _CLOSE, closed_tag, f"</{closed_tag}>"
    yield from ((_CLOSE, name, f"</{name}>") for name in reversed(stack))


def _tokens_to_text(tokens: Iterable[_Token]) -> str:
    return "".join(text for kind, text, _ in tokens if kind == _TEXT)


def _tokens_to_markup(tokens: Iterable[_Token]) -> str:
    return "".join(
        escape(text, quote=False) if kind == _TEXT else markup
        for kind, text, markup in tokens
    )


def _text_nodes(html: str | None) -> list[tuple]:
    texts = [
        text
        for kind, text, _ in _tokenize_body(html or "")
        if kind in (_TEXT, _CODE) and text
    ]
    end_offsets = accumulate(map(len, texts))
    return [
        (node_no, text, end - len(text), end)
        for node_no, (text, end) in enumerate(zip(texts, end_offsets))
    ]


def text_nodes(html: Column | str) -> Column:
    """Extract the body's text nodes in order, with their offsets in the concatenated page text."""
    schema = (
        "array<struct<node_no:int, node_text:string, node_start:int, node_end:int>>"
    )
    return apply_arrow_udf(_text_nodes, schema, normalize_file_text(html))


def _sections(html: str | None, heading: str, with_content: bool) -> list[tuple]:
    """Split HTML into sections, representing each as a list of sibling elements and each element as a token slice."""
    tokens = [token for token in _balance_tags(_tokens(html or "")) if token[0] != _END]
    all_sections = []
    # For each open element, track its start index and the section that its next child belongs to.
    start_indices, open_sections = [], [None]
    for index, (kind, name, _) in enumerate(tokens):
        if kind == _START:
            if name == heading:
                all_sections.append([])
                open_sections[-1] = all_sections[-1]
            start_indices.append(index)
            open_sections.append(None)
        elif kind == _CLOSE:
            element = slice(start_indices.pop(), index + 1)
            open_sections.pop()
            if open_sections[-1] is not None:
                open_sections[-1].append(element)
        elif kind == _CODE and open_sections[-1] is not None:
            open_sections[-1].append(slice(index, index + 1))

    def get_title(section: list[slice]) -> str:
        return "".join(
            text.strip(WHITE_SPACE)
            for kind, text, _ in tokens[section[0]]
            if kind == _TEXT
        )

    def render_section(section: list[slice]) -> tuple[str, str | None]:
        section_tokens = [token for element in section for token in tokens[element]]
        return _tokens_to_text(section_tokens), (
            _tokens_to_markup(section_tokens) if with_content else None
        )

    by_title = {get_title(section): section for section in all_sections}
    return [
        (section_no, name, *render_section(section))
        for section_no, (name, section) in enumerate(by_title.items(), 1)
    ]


def sections(
    html: Column | str, heading: str = "h2", with_content: bool = True
) -> Column:
    """Split a document into sections, each a ``heading`` element and its siblings up to the next such heading.

    Duplicate titles keep the position of the first occurrence and the content of the last. ``content`` is the
    section's markup with balanced tags; it is null when ``with_content`` is false, which halves the output size.
    """
    return apply_arrow_udf(
        _sections,
        _SECTIONS_SCHEMA,
        normalize_file_text(html),
        heading=heading,
        with_content=with_content,
    )


def _stored_sections(stored: str) -> list[tuple] | None:
    def parse_section(section_no: int, title: str, value: str | dict) -> tuple:
        markup = value if isinstance(value, str) else value["content"]
        return section_no, title, _tokens_to_text(_tokens(markup)), markup

    try:
        return [
            parse_section(section_no, *entry)
            for section_no, entry in enumerate(json.loads(stored).items(), 1)
        ]
    except (AttributeError, KeyError, TypeError, ValueError):
        return None


def parse_stored_sections(stored: Column | str) -> Column:
    """Parse a JSON object mapping titles to markup, or to records with ``content``, into the ``sections`` schema.

    Any other input returns null. Spark's JSON reader would reject the very long title caused by an unclosed heading.
    """
    return apply_arrow_udf(
        _stored_sections, _SECTIONS_SCHEMA, drop_byte_order_mark(stored)
    )


class _Place(NamedTuple):
    """Parser context of a text fragment: its innermost block, group (list or table row), table, table row and link."""

    kind: str = "p"
    group_no: int | None = None
    group_kind: str | None = None
    table_no: int = 0
    row_no: int = 0
    link_no: int = 0
    href: str | None = None

    def inside(self, name: str, tag: str, tag_counts: Counter) -> "_Place":
        """Return the context inside a newly opened element. ``tag_counts`` counts the start tags so far by name."""
        if name in _BLOCK_TAGS:
            return self._replace(kind=name)
        if name in _GROUP_TAGS:
            row_no = tag_counts[name] if name == "tr" else self.row_no
            return self._replace(
                group_no=sum(tag_counts[group] for group in _GROUP_TAGS),
                group_kind=name,
                row_no=row_no,
            )
        if name == "table":
            return self._replace(table_no=tag_counts[name])
        if name == "a":
            return self._replace(
                link_no=tag_counts[name], href=_get_attribute(tag, "href")
            )
        return self


def _get_attribute(tag: str, name: str) -> str | None:
    values = (
        "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_RE.findall(tag)
        if key.lower() == name
    )
    return next(map(unescape, values), None)


def _blocks(html: str | None) -> list[tuple]:
    parsed_blocks, contexts = [], [_Place()]
    tag_counts = Counter()
    items_per_group = Counter()
    cells_per_row = Counter()

    def begin_block(kind: str) -> list[tuple]:
        """Append a block in the current context and return its fragment list for the caller to fill."""
        context, new_fragments = contexts[-1], []
        group_fields = (
            context.group_no,
            context.group_kind,
            items_per_group[context.group_no],
        )
        table_fields = context.table_no, context.row_no, cells_per_row[context.row_no]
        parsed_blocks.append(
            (kind, *group_fields, *table_fields, tag_counts["img"], new_fragments)
        )
        return new_fragments

    fragments = None
    for kind, value, markup in _balance_tags(_tokenize_body(html or "")):
        if kind in (_START, _END) and value in _BLOCK_BOUNDARY_TAGS:
            fragments = None
        if kind == _START:
            tag_counts[value] += 1
            contexts.append(contexts[-1].inside(value, markup, tag_counts))
            if value in ITEM_TAGS:
                items_per_group[contexts[-1].group_no] += 1
                cells_per_row[contexts[-1].row_no] += value in CELL_TAGS
            elif value == "img":
                begin_block("img").append(
                    (
                        _get_attribute(markup, "alt") or "",
                        contexts[-1].link_no,
                        contexts[-1].href,
                    )
                )
            elif value == "br":
                kind, value = _TEXT, " "
        elif kind == _CLOSE:
            contexts.pop()
        # A block begins at its first non-whitespace character.
        if kind == _TEXT and (fragments or value.strip(WHITE_SPACE)):
            fragments = fragments or begin_block(contexts[-1].kind)
            fragments.append((value, contexts[-1].link_no, contexts[-1].href))
    return parsed_blocks


def blocks(html: Column | str) -> Column:
    """Extract the body's headings, paragraphs, list items, table cells and images in document order.

    ``group_no`` identifies a block's enclosing list or table row, and ``item_no`` its position within it.
    ``row_no`` and ``cell_no`` identify its table row and cell, even inside a nested list, and are 0 outside tables.
    ``pieces`` holds its text split at tags, with each fragment's enclosing link.
    """
    schema = """array<struct<
        kind:string, group_no:int, group_kind:string, item_no:int, table_no:int, row_no:int, cell_no:int, figure_no:int,
        pieces:array<struct<text:string, link_no:int, href:string>>>>"""

    def add_derived_fields(block: Column, index: Column) -> Column:
        text = collapse_spaces(F.array_join(block["pieces"]["text"], ""))
        return block.withField("block_no", index + 1).withField("block_text", text)

    return F.transform(
        apply_arrow_udf(_blocks, schema, normalize_file_text(html)), add_derived_fields
    )

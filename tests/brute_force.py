"""Naive reference implementations of the document rules, using only the standard library and no package code."""

import io
import json
import re
import unicodedata
import zipfile
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "meta"}
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
TEXT_BLOCK_TAGS = HEADING_TAGS | {"p", "li", "th", "td"}
GROUP_TAGS = {"ul", "ol", "tr"}
BOUNDARY_TAGS = TEXT_BLOCK_TAGS | GROUP_TAGS | {"div", "table", "img"}


def normalize_file_text(text):
    return (text or "").removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


class _HtmlEventParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.events = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.events.append(["start", tag, dict(attributes)])

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.events.append(["end", tag, None])

    def handle_comment(self, text):
        self.events.append(["comment", text, None])

    handle_decl = handle_comment

    def handle_data(self, text):
        kind = "code" if self.cdata_elem in ("script", "style") else "text"
        if self.events and self.events[-1][0] == kind:
            self.events[-1][1] += text
        else:
            self.events.append([kind, text, None])


def _parse_body_events(html):
    events = _HtmlEventParser(normalize_file_text(html)).events
    event_keys = [event[:2] for event in events]
    start = (
        event_keys.index(["start", "body"]) + 1
        if ["start", "body"] in event_keys
        else 0
    )
    return events[
        start : (
            event_keys.index(["end", "body"], start)
            if ["end", "body"] in event_keys[start:]
            else None
        )
    ]


def extract_visible_text(markup):
    return "".join(
        value for kind, value, _ in _HtmlEventParser(markup).events if kind == "text"
    )


def text_nodes(html):
    nodes, start = [], 0
    for kind, text, _ in _parse_body_events(html):
        if kind in ("text", "code") and text:
            nodes.append((len(nodes), text, start, start + len(text)))
            start += len(text)
    return nodes


def extract_page_text(html):
    return "".join(node[1] for node in text_nodes(html))


def resolve_span_endpoints(nodes, start, end):
    start_node = next(node for node in nodes if node[3] > start)
    end_node = next(node for node in nodes if node[3] >= end)
    return start_node[0], start - start_node[2], end_node[0], end - end_node[2]


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    children: list = field(default_factory=list)

    def texts(self):
        return [
            text
            for child in self.children
            for text in ([child] if isinstance(child, str) else child.texts())
        ]

    def nearest(self, names):
        element = self
        while element and element.name not in names:
            element = element.parent
        return element


def _walk_events(events):
    """Build the element tree incrementally, yielding each event with the element that is open after it."""
    current = _Element("")
    for kind, value, attributes in events:
        if kind == "start":
            current.children.append(_Element(value, current))
            current = current if value in VOID_TAGS else current.children[-1]
        elif kind == "end" and current.nearest({value}):
            current = current.nearest({value}).parent
        elif kind == "text":
            current.children.append(value)
        yield kind, value, attributes, current


def sections(html):
    """Return ``(section_no, title, section_text)`` for each distinct ``h2`` title."""
    events = list(_walk_events(_HtmlEventParser(normalize_file_text(html)).events))
    text_by_title = {}
    for heading in (
        element for kind, name, _, element in events if (kind, name) == ("start", "h2")
    ):
        siblings = [
            child for child in heading.parent.children if not isinstance(child, str)
        ]
        texts = heading.texts()
        for sibling in siblings[siblings.index(heading) + 1 :]:
            if sibling.name == "h2":
                break
            texts += sibling.texts()
        text_by_title["".join(text.strip() for text in heading.texts())] = "".join(
            texts
        )
    return [
        (section_no, *section)
        for section_no, section in enumerate(text_by_title.items(), 1)
    ]


def blocks(html):
    """Return ``(block_no, kind, group_no, block_text)`` for each text block and image."""
    rows, groups, char_buffer = [], [], []

    def add_block(kind, element, text):
        group = element.nearest(GROUP_TAGS)
        rows.append(
            (
                len(rows) + 1,
                kind,
                groups.index(group) + 1 if group else None,
                " ".join(text.split()),
            )
        )

    for kind, value, attributes, element in _walk_events(
        [*_parse_body_events(html), ["end", "p", None]]
    ):
        if kind in ("start", "end") and value in BOUNDARY_TAGS:
            if container := next(
                (parent for char, parent in char_buffer if not char.isspace()), None
            ):
                add_block(
                    getattr(container.nearest(TEXT_BLOCK_TAGS), "name", "p"),
                    container,
                    "".join(c for c, _ in char_buffer),
                )
            char_buffer = []
        if kind == "text" or (kind, value) == ("start", "br"):
            char_buffer += [
                (char, element) for char in (value if kind == "text" else " ")
            ]
        elif kind == "start" and value in GROUP_TAGS:
            groups.append(element)
        elif (kind, value) == ("start", "img"):
            add_block("img", element, attributes.get("alt") or "")
    return rows


def _escape_html(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def ssml(leaflet):
    text_blocks = [block[1:] for block in blocks(leaflet["html"]) if block[1] != "img"]
    if not text_blocks or leaflet["lang"] is None or leaflet["voice"] is None:
        return None
    group_keys = [
        (group,) if kind in ("li", "th", "td") else None
        for kind, group, _ in text_blocks
    ] + [None]
    body = ""
    for index, (kind, _, text) in enumerate(text_blocks):
        if kind in HEADING_TAGS:
            body += f'<p><s><emphasis level="strong">{_escape_html(text)}</emphasis></s></p>'
        elif kind == "p":
            body += f"<p>{_escape_html(text)}</p>"
        else:
            body += (
                "<p>" * (group_keys[index - 1] != group_keys[index])
                + f'<s>{_escape_html(text)}</s><break time="500ms"/>'
            )
            if group_keys[index + 1] != group_keys[index]:
                body += '<break time="600ms"/>' * (kind != "li") + "</p>"
    lang, voice = (
        _escape_html(leaflet[name]).replace('"', "&quot;") for name in ("lang", "voice")
    )
    opening_tag = f'<speak version="1.0" xmlns="http://www.w3.org/2001/10/synthesis" xml:lang="{lang}">'
    return f'{opening_tag}<voice name="{voice}">{body}</voice></speak>'


def _timecode_to_ms(timecode):
    match = re.fullmatch(r"(\d\d):(\d\d):(\d\d),(\d\d\d)", timecode.strip(), re.ASCII)
    return match and sum(
        int(part) * unit
        for part, unit in zip(match.groups(), (3_600_000, 60_000, 1000, 1))
    )


def cues(srt):
    """Parse SRT text into ``(cue_no, start_ms, end_ms, cue_text)`` tuples."""
    rows = []
    for block in normalize_file_text(srt).strip().split("\n\n"):
        lines = block.split("\n")
        if len(lines) >= 3 and lines[1].count(" --> ") == 1:
            rows.append(
                (
                    len(rows) + 1,
                    *map(_timecode_to_ms, lines[1].split(" --> ")),
                    " ".join(lines[2:]).strip(),
                )
            )
    return rows


def _filter_chars(text, categories, extra=""):
    return "".join(
        c
        for c in text
        if unicodedata.category(c)[0] in categories or c.isspace() or c in extra
    )


def timeline(html, srt, skip_contents=False):
    """Return ``(section_no, title, start_cue_no, end_cue_no, start_ms, end_ms, is_valid, title_matches)`` per section."""
    all_cues, null_cue = cues(srt), (None, None, None)

    def find_matching_cues(words):
        return [
            cue
            for cue in all_cues
            if 5 * sum(word in cue[3] for word in words) >= 3 * len(words)
        ]

    rows = []
    for section_no, title, text in sections(html):
        title_matches = find_matching_cues(title.split()[:15])
        start_cue = (title_matches[: 1 + skip_contents] or [null_cue])[-1]
        end_cue = (
            find_matching_cues(
                _filter_chars(_escape_html(text), "LN", "_").split()[-8:]
            )
            or [null_cue]
        )[0]
        is_valid = None not in (start_cue[1], end_cue[2]) and start_cue[1] < end_cue[2]
        rows.append(
            (
                section_no,
                title,
                start_cue[0],
                end_cue[0],
                start_cue[1],
                end_cue[2],
                is_valid,
                len(title_matches),
            )
        )
    return rows


def claims(text, phrases):
    """Greedily assign non-overlapping spans, returning ``(span_start, span_end, first_start)`` for each phrase."""
    rows = []
    for phrase in phrases:
        candidates = (
            [match.span() for match in re.finditer(re.escape(phrase), text)]
            if phrase
            else []
        )
        assigned = [row for row in rows if row[0] is not None]
        available = [
            span
            for span in candidates
            if all(span[1] <= other[0] or other[1] <= span[0] for other in assigned)
        ]
        rows.append(
            (
                *(available or [(None, None)])[0],
                candidates[0][0] if candidates else None,
            )
        )
    return rows


def tokenize_words(text):
    return _filter_chars(text.lower(), "LMN").split()


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def members(archive):
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            return {
                entry.filename: zip_file.read(entry)
                for entry in zip_file.infolist()
                if not entry.is_dir()
            }
    except zipfile.BadZipFile:
        return None


def read_timings(archive, name):
    """Read ``(text, start_ms, end_ms)`` tuples from the named JSON file in the archive."""
    try:
        entries = try_parse_json(
            (members(archive) or {}).get(name, b"").decode("utf-8-sig")
        )
    except UnicodeDecodeError:
        return []
    if not isinstance(entries, list):
        return []
    entries = [entry if isinstance(entry, dict) else {} for entry in entries]
    fields = [
        (entry.get("Text"), entry.get("AudioOffset"), entry.get("Duration"))
        for entry in entries
    ]
    return [
        (text, start, None if None in (start, duration) else start + duration)
        for text, start, duration in fields
    ]

"""Compare document queries that cannot be expressed in SQL with brute-force Python reference implementations."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cache

from packlens.operators.sections import list_sections
from packlens.operators.synthesis import list_members, member_manifest
from packlens.operators.timeline import list_timed_sections, timed_documents
from packlens.plans import (
    descriptions,
    leaflets,
    narration,
    playback,
    speech,
    streams,
    transcripts,
)
from packlens.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import assert_same_rows, read_records, run_sql


def read_column_by_doc_id(folder, table_name, column):
    return {row["doc_id"]: row[column] for row in read_records(folder, table_name)}


def apply_per_leaflet(folder, parse_html):
    return [
        (doc_id, *row)
        for doc_id, html in read_column_by_doc_id(folder, "leaflets", "html").items()
        for row in parse_html(html)
    ]


def read_distinct_events(folder):
    return {
        event["event_id"]: event for event in read_records(folder, "playback_events")
    }.values()


@cache
def timelines(folder, skip_contents=False):
    subtitles = read_column_by_doc_id(folder, "subtitle_files", "srt")
    pages = read_column_by_doc_id(folder, "leaflets", "html")
    return {
        doc_id: brute_force.timeline(html, subtitles.get(doc_id), skip_contents)
        for doc_id, html in pages.items()
    }


@cache
def error_counts(folder):
    """Return the reference word count, recognized word count and edit distance for each scored leaflet."""
    counts = {}
    results = read_column_by_doc_id(folder, "recognitions", "result_json")
    for doc_id, text in read_column_by_doc_id(folder, "leaflets", "plain_text").items():
        result = brute_force.try_parse_json(results.get(doc_id))
        if (
            text is not None
            and isinstance(result, dict)
            and result.get("DisplayText") is not None
        ):
            reference = brute_force.tokenize_words(text)
            recognized = brute_force.tokenize_words(result["DisplayText"])
            counts[doc_id] = (
                len(reference),
                len(recognized),
                brute_force.edit_distance(reference, recognized),
            )
    return counts


def expected_section_versions(folder):
    """Return the ``(revision, doc_id, text)`` versions for each leaflet code and section title, in upsert order."""
    stores = defaultdict(lambda: defaultdict(list))
    for leaflet in sorted(
        read_records(folder, "leaflets"),
        key=lambda row: (row["revision"], row["doc_id"]),
    ):
        for _, title, text in brute_force.sections(leaflet["html"]):
            stores[leaflet["leaflet_code"]][title].append(
                (leaflet["revision"], leaflet["doc_id"], text)
            )
    return stores


def test_text_nodes(spark, folder):
    assert_same_rows(
        leaflets.leaflet_text_nodes(spark, folder),
        apply_per_leaflet(folder, brute_force.text_nodes),
    )


def test_blocks(spark, folder):
    assert_same_rows(
        leaflets.leaflet_blocks(spark, folder),
        apply_per_leaflet(folder, brute_force.blocks),
    )


def test_sections_and_markup(spark, folder):
    sections = list_sections(read_table(spark, folder, "leaflets")).collect()
    assert_same_rows(
        (row[:4] for row in sections), apply_per_leaflet(folder, brute_force.sections)
    )
    for row in sections:
        assert row.content.lower().startswith("<h2")
        assert brute_force.extract_visible_text(row.content) == row.section_text


def test_section_tags(spark, folder):
    patterns = {
        "Side Effects": "side effect|reaction",
        "Warnings": "warning|caution",
        "Risks": "risk",
        "Usage Instructions": "how to use|dosage|dose",
        "Product Information": "product information|contains",
    }
    expected = []
    for doc_id, number, title, text in apply_per_leaflet(folder, brute_force.sections):
        matches = [
            (tag, field)
            for field, value in (("title", title), ("text", text))
            for tag, pattern in patterns.items()
            if re.search(pattern, " ".join(value.lower().split()))
        ]
        expected.append((doc_id, number, title, *(matches or [(None, None)])[0]))
    assert_same_rows(leaflets.tag_sections(spark, folder), expected)


def test_section_store(spark, folder):
    expected = [
        (code, title, number, *versions[-1][1:])
        for code, store in expected_section_versions(folder).items()
        for number, (title, versions) in enumerate(store.items(), 1)
    ]
    assert_same_rows(leaflets.upsert_leaflet_sections(spark, folder), expected)


def test_streaming_section_store(spark, folder):
    expected = [
        (code, title, *versions[-1], len(versions))
        for code, store in expected_section_versions(folder).items()
        for title, versions in store.items()
    ]
    assert_same_rows(streams.stream_section_store(spark, folder), expected)


def test_ssml(spark, folder):
    expected = [
        (leaflet["doc_id"], brute_force.ssml(leaflet))
        for leaflet in read_records(folder, "leaflets")
    ]
    assert_same_rows(
        leaflets.leaflet_to_ssml(spark, folder), [row for row in expected if row[1]]
    )


def test_markdown_preserves_all_words_in_order(spark, folder):
    converted = {
        row.doc_id: row for row in leaflets.leaflet_to_markdown(spark, folder).collect()
    }
    blocks_by_doc = {
        doc_id: brute_force.blocks(html)
        for doc_id, html in read_column_by_doc_id(folder, "leaflets", "html").items()
    }
    assert converted.keys() == {
        doc_id for doc_id, blocks in blocks_by_doc.items() if blocks
    }
    for doc_id, row in converted.items():
        tag_counts, pattern, warning_count = Counter(), "", 0
        for _, tag, _, text in blocks_by_doc[doc_id]:
            tag_counts[tag] += 1
            warning_count += tag in ("p", "li") and text.lower().startswith(
                ("warning", "caution", "risk")
            )
            pattern += {"img": f"Figure{tag_counts['img']}", "li": r"\d*"}.get(
                tag, ""
            ) + re.sub(r"\W", "", text)
        assert re.fullmatch(pattern, re.sub(r"\]\([^)]*\)|\W", "", row.markdown))
        heading_count = sum(tag_counts[tag] for tag in brute_force.HEADING_TAGS)
        assert row[2:] == (
            heading_count,
            tag_counts["li"],
            tag_counts["th"] + tag_counts["td"],
            tag_counts["img"],
            warning_count,
        )
        assert row.markdown.count("**") == 2 * warning_count
        cell_headings = re.findall(
            " #+ ", "".join(re.findall(r"^\|.*", row.markdown, re.MULTILINE))
        )
        assert (
            len(re.findall("^#+ ", row.markdown, re.MULTILINE)) + len(cell_headings)
            == heading_count
        )


def test_timeline(spark, folder):
    timed_sections_df = list_timed_sections(
        timed_documents(*read_tables(spark, folder, "leaflets", "subtitle_files"))
    )
    assert_same_rows(
        timed_sections_df,
        [
            (doc_id, *row[:-1])
            for doc_id, rows in timelines(folder).items()
            for row in rows
        ],
    )


def test_timeline_skips_table_of_contents(spark, folder):
    expected = [
        (doc_id, *row)
        for doc_id, rows in timelines(folder, skip_contents=True).items()
        for row in rows
    ]
    assert_same_rows(narration.retime_sections_past_contents(spark, folder), expected)


def test_cues_in_sections(spark, folder):
    expected = []
    for doc_id, srt in read_column_by_doc_id(folder, "subtitle_files", "srt").items():
        cues = [cue for cue in brute_force.cues(srt) if None not in cue]
        for number, _, _, _, start, end, *_ in timelines(folder).get(doc_id, []):
            overlapping_cues = [
                cue
                for cue in cues
                if start is not None and cue[2] > start and (not end or cue[1] < end)
            ]
            expected += [
                (doc_id, number, cue[0], order, *cue[1:3])
                for order, cue in enumerate(overlapping_cues, 1)
            ]
    assert_same_rows(narration.cues_in_sections(spark, folder), expected)


def test_cue_ranges_and_highlight_track(spark, folder):
    expected_ranges = []
    expected_track = []
    pages = read_column_by_doc_id(folder, "leaflets", "html")
    for doc_id, srt in read_column_by_doc_id(folder, "subtitle_files", "srt").items():
        cues, nodes = brute_force.cues(srt), brute_force.text_nodes(pages.get(doc_id))
        cue_spans = brute_force.claims(
            brute_force.extract_page_text(pages.get(doc_id)), [cue[3] for cue in cues]
        )
        for cue, (start, end, first) in zip(cues, cue_spans):
            expected_ranges.append((doc_id, cue[0], start, end, first))
            if start is not None:
                expected_track.append(
                    (
                        doc_id,
                        *cue[:3],
                        *brute_force.resolve_span_endpoints(nodes, start, end),
                    )
                )
    assert_same_rows(narration.locate_cue_phrases(spark, folder), expected_ranges)
    assert_same_rows(narration.cue_highlight_track(spark, folder), expected_track)


def test_resolved_selections(spark, folder):
    nodes_by_doc = {
        doc_id: brute_force.text_nodes(html)
        for doc_id, html in read_column_by_doc_id(folder, "leaflets", "html").items()
    }
    expected = []
    for event in read_distinct_events(folder):
        if event["event_kind"] == "select":
            nodes, start, end = (
                nodes_by_doc.get(event["doc_id"], []),
                event["span_start"],
                event["span_end"],
            )
            text = "".join(node[1] for node in nodes)
            is_resolved = None not in (start, end) and 0 <= start < end <= len(text)
            details = (
                (
                    *brute_force.resolve_span_endpoints(nodes, start, end),
                    text[start:end],
                )
                if is_resolved
                else [None] * 5
            )
            expected.append((event["event_id"], event["doc_id"], is_resolved, *details))
    assert_same_rows(playback.resolve_selection_spans(spark, folder), expected)


def test_selections_outside_cues(spark, folder):
    pages = read_column_by_doc_id(folder, "leaflets", "html")
    spans_by_doc = {}
    for doc_id, srt in read_column_by_doc_id(folder, "subtitle_files", "srt").items():
        cue_spans = brute_force.claims(
            brute_force.extract_page_text(pages.get(doc_id)),
            [cue[3] for cue in brute_force.cues(srt)],
        )
        spans_by_doc[doc_id] = [span for span in cue_spans if span[0] is not None]
    expected = []
    for event in read_distinct_events(folder):
        doc_id, start, end = event["doc_id"], event["span_start"], event["span_end"]
        is_valid_selection = (
            event["event_kind"] == "select"
            and None not in (doc_id, start, end)
            and 0 <= start < end
        )
        if is_valid_selection and not any(
            span[0] < end and start < span[1] for span in spans_by_doc.get(doc_id, [])
        ):
            expected.append(
                (event["event_id"], event["session_id"], doc_id, start, end)
            )
    assert_same_rows(playback.selections_outside_cues(spark, folder), expected)


def test_section_listening(spark, folder):
    valid_sections = {
        doc_id: [row for row in rows if row[6]]
        for doc_id, rows in timelines(folder).items()
    }
    events_by_section = {
        (doc_id, *row[:2]): []
        for doc_id, rows in valid_sections.items()
        for row in rows
    }
    for event in read_distinct_events(folder):
        position, sections = event["position_ms"], valid_sections.get(
            event["doc_id"], []
        )
        for row in [
            row
            for row in sections
            if position is not None and row[4] <= position <= row[5]
        ][:1]:
            events_by_section[event["doc_id"], *row[:2]].append(
                (event["event_kind"], event["session_id"])
            )
    expected = [
        (
            *section,
            len(events),
            sum(kind == "seek" for kind, _ in events),
            len({session for _, session in events}),
        )
        for section, events in events_by_section.items()
    ]
    assert_same_rows(playback.section_listening(spark, folder), expected)


def test_word_error_rate(spark, folder):
    expected = [
        (
            doc_id,
            word_count,
            recognized_count,
            edit_count,
            edit_count / word_count if word_count else None,
        )
        for doc_id, (word_count, recognized_count, edit_count) in error_counts(
            folder
        ).items()
    ]
    assert_same_rows(transcripts.narration_error_rate(spark, folder), expected)


def test_quality_report(spark, folder):
    expected = []
    languages = read_column_by_doc_id(folder, "leaflets", "lang")
    subtitles = read_column_by_doc_id(folder, "subtitle_files", "srt")
    for lang in set(languages.values()):
        doc_ids = [doc_id for doc_id in languages if languages[doc_id] == lang]
        sections = [row for doc_id in doc_ids for row in timelines(folder)[doc_id]]
        scores = [
            error_counts(folder)[doc_id]
            for doc_id in doc_ids
            if doc_id in error_counts(folder)
        ]
        word_count = sum(score[0] for score in scores)
        edit_count = sum(score[2] for score in scores)
        docs_with_cues = sum(
            bool(brute_force.cues(subtitles.get(doc_id))) for doc_id in doc_ids
        )
        timing_counts = (
            sum(row[6] for row in sections),
            sum(row[4] is None for row in sections),
            sum(row[5] is None for row in sections),
        )
        error_rate = edit_count / word_count if word_count else None
        expected.append(
            (
                lang,
                len(doc_ids),
                docs_with_cues,
                len(sections),
                *timing_counts,
                len(scores),
                error_rate,
            )
        )
    assert_same_rows(transcripts.narration_quality_report(spark, folder), expected)


def test_synthesis_requests(spark, folder):
    expected = []
    for leaflet in read_records(folder, "leaflets"):
        contents = {
            "PlainText": brute_force.normalize_file_text(leaflet["plain_text"]),
            "SSML": brute_force.ssml(leaflet) or "",
        }
        if leaflet["voice"] is not None:
            expected += [
                (leaflet["doc_id"], kind, leaflet["voice"], c)
                for kind, c in contents.items()
                if c.strip()
            ]
    requests = speech.build_synthesis_requests(spark, folder).collect()
    assert_same_rows(
        ((row.doc_id, row.input_kind, row.voice, row.content) for row in requests),
        expected,
    )
    assert len({row.job_id for row in requests}) == len(requests)
    for row in requests:
        properties = {"outputFormat": "audio-24khz-160kbitrate-mono-mp3"}
        if row.input_kind == "SSML":
            properties |= {
                "wordBoundaryEnabled": True,
                "sentenceBoundaryEnabled": True,
                "timeToLiveInHours": 168,
            }
        assert json.loads(row.request_json) == {
            "inputKind": row.input_kind,
            "synthesisConfig": {"voice": row.voice},
            "inputs": [{"content": row.content}],
            "properties": properties,
        }
        assert all(
            character in row.request_json
            for character in set(row.content)
            if not character.isascii()
        )


def test_archive_manifest(spark, folder):
    expected = []
    for archive in read_records(folder, "synthesis_archives"):
        job_id = archive["job_id"]
        doc_id = archive["doc_id"]
        members = brute_force.members(archive["zip_bytes"])
        if members is None:
            expected.append((job_id, None, doc_id, False, None, None))
        for name, content in (members or {}).items():
            expected.append(
                (
                    job_id,
                    name,
                    doc_id,
                    True,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
    assert_same_rows(
        member_manifest(list_members(read_table(spark, folder, "synthesis_archives"))),
        expected,
    )


def test_word_gaps_and_spans(spark, folder):
    expected_gaps = []
    expected_spans = []
    texts = read_column_by_doc_id(folder, "leaflets", "plain_text")
    for archive in read_records(folder, "synthesis_archives"):
        text = brute_force.normalize_file_text(texts.get(archive["doc_id"]))
        cursor = 0
        previous_end = 0
        for number, (word, start, end) in enumerate(
            brute_force.read_timings(archive["zip_bytes"], "0001.word.json")
        ):
            row = archive["job_id"], number, archive["doc_id"], word, start
            expected_gaps.append(
                (
                    *row,
                    end,
                    (
                        None
                        if None in (start, previous_end)
                        else max(start - previous_end, 0)
                    ),
                )
            )
            previous_end = end
            if word and word in text[cursor:]:
                cursor = text.index(word, cursor) + len(word)
                expected_spans.append((*row, cursor - len(word), cursor))
            else:
                expected_spans.append((*row, None, None))
    assert_same_rows(speech.synthesis_word_gaps(spark, folder), expected_gaps)
    assert_same_rows(speech.locate_spoken_words(spark, folder), expected_spans)


def test_subtitles_from_sentences(spark, folder):
    def format_timecode(ms):
        return f"{ms // 3_600_000:02}:{ms // 60_000 % 60:02}:{ms // 1000 % 60:02},{ms % 1000:03}"

    expected = []
    for archive in read_records(folder, "synthesis_archives"):
        sentences = brute_force.read_timings(archive["zip_bytes"], "0001.sentence.json")
        valid_sentences = [
            row
            for row in sentences
            if None not in row and row[0].strip() and 0 <= row[1] <= row[2]
        ]
        blocks = [
            f"{number}\n{format_timecode(start)} --> {format_timecode(end)}\n{' '.join(text.split())}\n"
            for number, (text, start, end) in enumerate(valid_sentences, 1)
        ]
        if blocks:
            expected.append(
                (archive["job_id"], archive["doc_id"], len(blocks), "\n".join(blocks))
            )
            assert len(brute_force.cues(expected[-1][3])) == len(blocks)
    assert_same_rows(speech.subtitles_from_sentences(spark, folder), expected)


def test_leaflets_to_resubmit(spark, folder):
    sorted_leaflets = sorted(
        read_records(folder, "leaflets"),
        key=lambda row: (row["revision"], row["doc_id"]),
    )
    archives = read_records(folder, "synthesis_archives")
    doc_ids_with_audio = {
        row["doc_id"]
        for row in archives
        if "0001.mp3" in (brute_force.members(row["zip_bytes"]) or {})
    }
    outcomes = run_sql(
        folder,
        f"""SELECT doc_id, outcome, result_url, error_code FROM ({speech.SYNTHESIS_JOB_OUTCOMES_SQL})
        ORDER BY last_polled_at, job_id""",
    )
    expected = []
    for code, doc_id in {
        row["leaflet_code"]: row["doc_id"] for row in sorted_leaflets
    }.items():
        jobs = [job for job in outcomes if job[0] == doc_id]
        errors = [job[3] for job in jobs if job[1] == "failed"]
        action_conditions = {
            "download": any(job[2] is not None for job in jobs),
            "wait": any(job[1] == "running" for job in jobs),
            "resubmit": bool(jobs),
            "submit": True,
        }
        if doc_id not in doc_ids_with_audio:
            action = next(
                action for action in action_conditions if action_conditions[action]
            )
            expected.append(
                (doc_id, code, action, len(jobs), len(errors), (errors or [None])[-1])
            )
    assert_same_rows(speech.leaflets_to_resubmit(spark, folder), expected)


def test_abbreviation_audit(spark, folder):
    expansions = {}
    for row in sorted(
        read_records(folder, "abbreviations"), key=lambda row: row["map_row"]
    ):
        if row["abbreviation_list"] and row["abbreviation_expension"] is not None:
            expansions[row["abbreviation_list"].lower()] = row["abbreviation_expension"]
    keys = list(expansions)
    expanded_counts = Counter()
    missed_counts = Counter()
    combined_pattern = re.compile(
        "|".join(rf"\b({re.escape(key)})\b" for key in keys), re.IGNORECASE
    )
    standalone_patterns = {
        key: re.compile(rf"(?<!\w)(?={re.escape(key)}(?!\w))", re.IGNORECASE)
        for key in keys
    }
    for text, line_count in Counter(
        row["cmpnt_matl_desc"] or "" for row in read_records(folder, "bom_lines")
    ).items():
        replacements = {
            (match.start(), keys[match.lastindex - 1])
            for match in combined_pattern.finditer(text)
        }
        occurrences = {
            (match.start(), key)
            for key in keys
            for match in standalone_patterns[key].finditer(text)
        }
        expanded_counts.update({key: line_count for _, key in replacements})
        missed_counts.update({key: line_count for _, key in occurrences - replacements})
    expected = [
        (key, expansions[key], expanded_counts[key], missed_counts[key]) for key in keys
    ]
    assert_same_rows(descriptions.audit_abbreviation_sheet(spark, folder), expected)


def test_narration_library_is_consistent_with_subtitles_and_resubmissions(
    spark, folder
):
    library = speech.publish_narration_library(spark, folder).collect()
    codes = read_column_by_doc_id(folder, "leaflets", "leaflet_code")
    audio_hashes = {}
    for row in read_records(folder, "synthesis_archives"):
        if row["doc_id"] in codes and "0001.mp3" in (
            members := brute_force.members(row["zip_bytes"]) or {}
        ):
            audio_hashes[codes[row["doc_id"]], row["job_id"]] = hashlib.sha256(
                members["0001.mp3"]
            ).hexdigest()
    subtitles = dict(
        speech.subtitles_from_sentences(spark, folder).select("job_id", "srt").collect()
    )
    codes_to_resubmit = {
        row.leaflet_code for row in speech.leaflets_to_resubmit(spark, folder).collect()
    }
    assert sorted(row.leaflet_code for row in library) == sorted(
        {code for code, _ in audio_hashes}
    )
    for row in library:
        assert row[-3:] == (
            audio_hashes[row.leaflet_code, row.job_id],
            subtitles.get(row.job_id),
            row.leaflet_code in codes_to_resubmit,
        )

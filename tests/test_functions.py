"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from packlens.functions.arrays import count_at_most, split_runs
from packlens.functions.codes import type_category, unit_group
from packlens.functions.descriptions import (
    bigrams,
    clean_description,
    extract_content_terms,
)
from packlens.functions.edit_distance import word_edits
from packlens.functions.html_structure import blocks, sections, text_nodes
from packlens.functions.json_text import parse_json, parse_json_array
from packlens.functions.markdown import render_markdown
from packlens.functions.paragraphs import paragraphs
from packlens.functions.search import assign_phrase_spans, find_word_spans, match_cues
from packlens.functions.subtitles import parse_subtitle_cues
from packlens.functions.text import lookup_key, spoken_words
from packlens.functions.times import (
    ms_to_timecode,
    round_to_microseconds,
    ticks_to_seconds_text,
    timecode_to_ms,
)
from tests import brute_force
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return assert_cases


def test_description_cleaning(check):
    cases = {
        "Lotion SPF 30 200 ML": "lotion spf30 200ml",
        "CAP-BLUE/CAP 123456": "p blue",
        "Zinc 5 % Canada 12": "zinc %",
        "tube50ml red red": "tube 50ml red",
        "5 ml tube": "5mltube",
        "Crème\t#": "crme",
        "12": "",
        None: None,
    }
    check(clean_description, cases)


def test_market_marker_can_be_limited_to_whole_words(check):
    cases = {
        "CAP-BLUE/CAP 123456": "cap blue",
        "Carton CA12": "carton",
        "scan can": "scan",
    }
    check(lambda text: clean_description(text, whole_word_market=True), cases)


def test_unit_codes_are_not_trimmed_but_type_codes_are(check):
    check(
        unit_group,
        {
            "ml": "Liquid",
            "Pcs": "Discrete",
            " KG": "Unclassified",
            None: "Unclassified",
        },
    )
    check(
        type_category,
        {" halb\xa0": "SEMI_FINISHED", "ZZZ": "OTHER", "": "OTHER", None: "OTHER"},
    )


def test_case_and_whitespace_handling_is_unicode_aware(check):
    check(
        lookup_key,
        {
            "\u3000straße\t": "STRASSE",
            "a  b": "A  B",
            "\u200bx": "\u200bX",
            "\x85": None,
        },
    )
    check(
        spoken_words,
        {
            "İki, ΟΔΟΣ!": ["i\u0307ki", "οδος"],
            "x² - y\xa0z": ["x²", "y", "z"],
            "...": [],
        },
    )


def test_bigrams_skip_stop_words(check):
    cases = {"Drops for the eye, 5ml": ["drop eye", "eye ml"], "one": [], "": []}
    check(lambda text: bigrams(extract_content_terms(text)), cases)
    check(
        lambda text: extract_content_terms(text, ["der"], {"tuben": "tube"}),
        {"Der Tuben the": ["tube", "the"]},
    )


def test_timecodes(check):
    check(
        timecode_to_ms,
        {
            "00:23:52,812": 1432812,
            "00:99:00,000": 5940000,
            "0:00:01,000": None,
            "٠٠:00:01,000": None,
        },
    )
    check(
        ms_to_timecode,
        {9612: "00:00:09,612", 360_000_000: "100:00:00,000", None: None},
        "long",
    )
    check(
        ticks_to_seconds_text,
        {0: "0.0", 1: "0.0000001", 12_500_000: "1.25", -3: "-0.0000003"},
        "long",
    )


def test_nanoseconds_round_half_to_even(check):
    values = [*range(-4500, 4501, 500), 499, 501, 1499, -1501, 2**63 - 1, -(2**63)]
    cases = {
        value: datetime(1970, 1, 1)
        + timedelta(microseconds=round(Fraction(value, 1000)))
        for value in values
    }
    check(round_to_microseconds, {**cases, None: None}, "long")


def test_parse_json_requires_single_well_formed_value(check):
    cases = {
        '{"a": 1}': 1,
        '{"a": 1} x': None,
        '{"a": 1},{"a": 2}': None,
        '{"a": 1, "b": [': None,
        "{'a': 1}": None,
    }
    check(lambda text: parse_json(text, "a int")["a"], cases)


def test_parse_json_array_nulls_only_elements_with_schema_mismatch(check):
    cases = {
        '[{"a": 1}, 5, "x", null, [], {"a": 2}]': [1, None, None, None, None, 2],
        '{"a": 1}': None,
        "[{": None,
    }
    check(lambda text: parse_json_array(text, "struct<a:int>")["a"], cases)


def test_extra_blank_line_invalidates_next_subtitle_block(check):
    block = "1\r\n00:00:01,000 --> 00:00:02,000\r\ntwo\r\nlines"
    cases = {
        f"\ufeff{block}\r\n\r\n{block}": ["two lines"] * 2,
        f"{block}\n\n\n{block}": ["two lines"],
        " ": None,
    }
    check(lambda srt: parse_subtitle_cues(srt)["cue_text"], cases)


def test_paragraphs_are_joined_across_page_breaks(check):
    text = "Take one tab-\nPage 1 of 2\nlet daily.\nlet daily.\n• See section 3\n\nRef: 12\nDone"
    check(
        paragraphs,
        {text: ["Take one tablet daily.", "• See section 3", "Done"], "7": []},
    )
    check(lambda value: paragraphs(value, ["Seite [0-9]+"]), {"a\nSEITE 2\n7": ["a 7"]})


def test_text_node_offsets_count_code_points(check):
    html = (
        "<head>x</head><BODY>💊 &amp; <6<!-- <b> --><script>a&amp;<b></script></body>y"
    )
    check(text_nodes, {html: [(0, "💊 & <6", 0, 6), (1, "a&amp;<b>", 6, 15)], None: []})


def test_sections_contain_heading_and_sibling_elements(check):
    html = "<h2> A </h2>loose<p>1</p><div><h2>B<i> b</i></h2><p>2</div><h2>A</h2><p>3"
    expected = [
        (1, "A", "A3", "<h2>A</h2><p>3</p>"),
        (2, "Bb", "B b2", "<h2>B<i> b</i></h2><p>2</p>"),
    ]
    check(sections, {html: expected})
    check(
        lambda value: sections(value, "h1")["section_text"],
        {"<h1>A</h1><h2>B</h2>": ["AB"]},
    )


def test_markdown_layout(check):
    html = """<h2>Use</h2><ol><li>Shake</li><li>Caution: <a href="u?a=1&amp;b">hot</a></li></ol>
        <table><tr><th>Age</th><th>Dose</th></tr><tr><td></td><td>1|2</td></tr></table><img alt="Cap"><img>"""
    lines = [
        *["## Use", ""],
        *["1. Shake", "2. **Caution: [hot](u?a=1&b)**", ""],
        *["| Age | Dose |", "| --- | --- |", r"| | 1\|2 |", ""],
        *["[Figure 1: Cap]", "", "[Figure 2]"],
    ]
    check(lambda value: render_markdown(blocks(value)), {html: "\n".join(lines)})


def test_markdown_keeps_table_rows_on_one_line_and_images_inside_links(check):
    row = "<tr><td><h3>Dose</h3></td><td><ul><li>one</li><li>two</li></ul> daily</td><td>end</td></tr>"
    cases = {
        f"<table>{row}</table>": "| ### Dose | - one - two daily | end |\n| --- | --- | --- |",
        '<a href="big.png"><img alt="Cap"></a>': "[[Figure 1: Cap]](big.png)",
    }
    check(lambda value: render_markdown(blocks(value)), cases)


def test_cue_match_requires_sixty_percent_of_words(check):
    cue_texts = F.lit(["none", "a b c", "abcd", "A B C", "abc"])
    cases = {
        "a b c x y": ([2, 3], 3),
        "a b c d w x y z": ([], 0),
        "d d x": ([3], 1),
        "": ([1, 2], 5),
    }
    check(lambda text: match_cues(F.array(spoken_words(text)), cue_texts, 60)[0], cases)


def test_span_searches_skip_already_matched_text(check):
    check(
        lambda text: find_word_spans(text, F.lit(["a", "x", "a"])),
        {"banana": [(1, 2), (None, None), (3, 4)]},
    )
    expected_spans = [(0, 2, 0), (3, 5, 0), (None, None, 0), (2, 3, 2)]
    check(
        lambda text: assign_phrase_spans(text, F.lit(["ab", "ab", "ab", " "])),
        {"ab ab": expected_spans},
    )


def test_array_helpers(check):
    runs = {"a a b a": [["a", "a"], ["b"], ["a"]], "": []}
    check(
        lambda text: split_runs(
            spoken_words(text), lambda previous, word: previous == word
        ),
        runs,
    )
    counts = {0: 0, 1: 1, 3: 3, 7: 3, 9: 4}
    check(
        lambda limit: count_at_most(F.lit([1, 3, 3, 8]), limit, lambda item: item),
        counts,
        "int",
    )


@pytest.mark.parametrize("band_words", [1, 7, 8192])
def test_edit_distance_matches_reference_implementation(spark, band_words):
    rng = Random(band_words)
    pairs = [
        [rng.choices("abc", k=rng.randint(0, 90)) for _ in range(2)] for _ in range(150)
    ] + [[[], []]]
    df = create_df(spark, "a array<string>, b array<string>", pairs)
    for first, second, edits in df.withColumn(
        "edits", word_edits("a", "b", band_words)
    ).collect():
        assert edits == brute_force.edit_distance(first, second)

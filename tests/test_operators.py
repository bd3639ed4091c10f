"""Unit tests for the DataFrame operators, each checking one rule on a small input."""

from random import Random

import pytest

from packlens.operators import structure
from packlens.operators.abbreviations import GlossaryEntry, with_expansion
from packlens.operators.claims import unclaimed_spans
from packlens.operators.dictionary import (
    label_lines,
    map_components,
    resolve_dictionary,
)
from packlens.operators.leaflets import GLOSSARY, standard_paragraphs
from packlens.operators.predictions import best_predictions, enforce_confidence_rules
from packlens.operators.terms import frequent_terms
from packlens.operators.timeline import list_timed_sections, timed_documents
from packlens.schemas import CATEGORY, COMPONENT, FLAG_COLUMNS, LABEL_COLUMNS, MATERIAL
from packlens.session import MAX_INLINE_ABBREVIATIONS
from packlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    create_df,
    labels,
    add_row_numbers,
    settings,
    table,
)


def lines(spark, *rows):
    return table(
        spark,
        "bom_lines",
        add_row_numbers("src_row", ({"src_file": "a", **row} for row in rows)),
    )


def sheet(spark, key_column, *entries):
    columns = (key_column, "mapped_file_category", "mapped_file_subcategory")
    return table(
        spark,
        "direct_mappings",
        add_row_numbers("map_row", (dict(zip(columns, entry)) for entry in entries)),
    )


def test_duplicate_of_older_label_does_not_override_newer_label(spark):
    mappings = sheet(
        spark, "direct_mapping", ("k", "A"), (" K", "B"), ("k", "A "), ("k", "nan")
    )
    assert_same_rows(
        resolve_dictionary(mappings), [("direct_mapping", "category", "K", "B", 1, 2)]
    )


def test_label_levels_fall_back_to_type_code_independently(spark):
    mappings = sheet(
        spark,
        "direct_mapping",
        ("Film", "PKG", ""),
        ("VERP", "AUX", "GENERIC"),
        ("Pulp", "FNW"),
    )
    bom_lines = lines(
        spark,
        {COMPONENT: "1", "cmpnt_cat_cd_desc": "Pulp"},
        {
            COMPONENT: "1",
            "cmpnt_matl_desc": "",
            "cmpnt_cat_cd_desc": " film",
            "cmpnt_matl_type_cd": "verp",
        },
        {COMPONENT: "2", "cmpnt_matl_desc": "x", "cmpnt_cat_cd_desc": "Pulp"},
    )
    assert_same_rows(
        map_components(bom_lines, mappings).select(
            COMPONENT, *LABEL_COLUMNS, *FLAG_COLUMNS
        ),
        [
            (
                "1",
                "PKG",
                1.0,
                "direct_mapping",
                "GENERIC",
                1.0,
                "direct_mapping",
                False,
                False,
                False,
            ),
            ("2", "FNW", 1.0, "direct_mapping", None, None, None, False, True, True),
        ],
    )


def test_only_complete_labels_take_precedence_over_dictionary(spark):
    mappings = sheet(spark, "component_title", ("Tube", "PKG", "TUBE"))
    bom_lines = lines(
        spark,
        {
            "cmpnt_matl_title": "tube",
            **labels(" CHM ", 0.2, "manual", "OIL", None, "manual"),
        },
        {},
    )
    assert_same_rows(
        label_lines(bom_lines, mappings).select(*LABEL_COLUMNS),
        [
            ("CHM", 0.2, "manual", "TUBE", 1.0, "direct_mapping"),
            (None, None, "unmapped") * 2,
        ],
    )


def test_missing_confidence_ranks_last(spark):
    scores = [(0.9, None), (0.9, 0.1), (None, 1.0), (float("nan"), 1.0), (0.9, 0.1)]
    bom_lines = lines(
        spark,
        *(
            {COMPONENT: "1", **labels("A", first, "", "B", second, "")}
            for first, second in scores
        ),
    )
    assert_same_rows(
        best_predictions(bom_lines).select("src_row", "predictions"), [(1, 5)]
    )


def test_confidence_threshold_is_inclusive(spark):
    bom_lines = lines(
        spark,
        labels("CHM", 0.6, "model", "OIL", 0.59, "model"),
        labels("CHM", 0.59, "model", "OIL", 1.0, ""),
    )
    assert_same_rows(
        enforce_confidence_rules(bom_lines).select(*LABEL_COLUMNS, "routed"),
        [
            ("CHM", 0.6, "model", "Other", 0.59, "Low Confidence", True),
            ("Other", 0.59, "Low Confidence", "Other", 0.0, "Fallback", False),
        ],
    )


def test_counts_unigrams_per_row_and_bigrams_per_occurrence(spark):
    terms = frequent_terms(
        lines(spark, {"cmpnt_matl_desc": "red bolt red bolt"}),
        ["src_file"],
        min_count=1,
    )
    assert dict(terms.select("term", "term_count").collect()) == {
        "red": 1,
        "bolt": 1,
        "red bolt": 2,
        "bolt red": 1,
    }


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["as a pattern", "as a join"])
@pytest.mark.parametrize(
    ("loose_ends", "expected"),
    [
        (
            False,
            {
                "AA x aab bb": "bb x aab two",
                "sln. sln.x": "sln. solutionx",
                "w/o\nµG": "with/o\nmicrogram",
            },
        ),
        (False, {"WEISS maß": "WEISS maß", "Weiß WEIẞ MASS": "white white weight"}),
        (False, {"İnj İNJ ΜG": "shot shot microgram"}),
        (True, {"sln. sln.x": "solution sln.x", "éaa aa": "éaa bb"}),
    ],
)
def test_abbreviations_expand_once_in_listed_order(
    spark, inline_limit, loose_ends, expected
):
    expansions = {
        "aa": "bb",
        "bb": "two",
        "sln.": "solution",
        "w": "with",
        "w/o": "without",
        "µg": "microgram",
    }
    expansions |= {"weiß": "white", "mass": "weight", "İnj": "shot"}
    entries = (
        {"abbreviation_list": short, "abbreviation_expension": long}
        for short, long in expansions.items()
    )
    abbreviations = table(spark, "abbreviations", add_row_numbers("map_row", entries))
    texts = create_df(spark, "text string", [(text,) for text in expected])
    with settings(spark, {MAX_INLINE_ABBREVIATIONS.key: inline_limit}):
        expanded = with_expansion(texts, abbreviations, "text", loose_ends)
        assert dict(expanded.select("text", "expanded_text").collect()) == expected


def test_glossary_applies_per_language_and_skips_urls(spark):
    cases = [
        ("en-GB", "Inj. site: 5 mg/ML", "injection site: 5 milligrams/millilitres", 3),
        ("en-GB", "5mg, 2 CM²", "5mg, 2 square centimetres", 1),
        (
            "en-GB",
            "inj.x mg\u0301 e\u0301mg mg_ tbd",
            "inj.x mg\u0301 e\u0301mg mg_ To Be Determined",
            1,
        ),
        (
            "en-GB",
            "ml (mg,https://a.example/ml) ml",
            "millilitres (mg,https://a.example/ml) millilitres",
            2,
        ),
        ("de-DE", "z. B. 5 mg", "zum mg Beispiel 5 Milligramm", 2),
        ("fr-FR", "5 mg", "5 mg", 0),
        (None, "5 mg", "5 mg", 0),
    ]
    expansions = {"z. B.": "zum mg Beispiel", "z.": "zu", "mg": "Milligramm"}
    german_glossary = [GlossaryEntry("de-DE", *entry) for entry in expansions.items()]
    leaflets = table(
        spark,
        "leaflets",
        add_row_numbers(
            "doc_id", ({"lang": row[0], "plain_text": row[1]} for row in cases)
        ),
    )
    expected = [(doc_id, 1, *row[2:]) for doc_id, row in enumerate(cases)]
    assert_same_rows(
        standard_paragraphs(leaflets, [*GLOSSARY, *german_glossary]), expected
    )


def test_multi_word_glossary_key_never_matches_inside_url(spark):
    cases = [
        ("see web://x", "view web://x", 1),
        ("see web, (web://x) see web", "LONG, (web://x) LONG", 2),
        ("see web (a://b)", "LONG (a://b)", 1),
        ("go to a://b now, a://see web", "go to a://b now, a://see web", 0),
        ("at x://y at (x://y)", "at x://y AT(x://y)", 1),
    ]
    expansions = {
        "see web": "LONG",
        "see": "view",
        "go to a://b now": "never",
        "at ": "AT",
    }
    glossary = [GlossaryEntry("xx", *entry) for entry in expansions.items()]
    leaflets = table(
        spark,
        "leaflets",
        add_row_numbers(
            "doc_id", ({"lang": "xx", "plain_text": row[0]} for row in cases)
        ),
    )
    assert_same_rows(
        standard_paragraphs(leaflets, glossary),
        [(n, 1, *row[1:]) for n, row in enumerate(cases)],
    )
    assert standard_paragraphs(leaflets, []).filter("replacements = 0").count() == len(
        cases
    )


def test_words_concatenated_across_tags_can_leave_section_end_null(spark):
    html = "<h2>Maker</h2><p>Built in Northtown.</p><p>Phone desk</p><p>This leaflet was approved 01/02/2020.</p>"
    srt = "1\n00:00:01,000 --> 00:00:02,000\nMaker\n\n"
    srt += "2\n00:00:05,000 --> 00:00:09,000\nThis leaflet was approved 01/02/2020."
    timed = timed_documents(
        table(spark, "leaflets", [{"doc_id": 1, "html": html}]),
        table(spark, "subtitle_files", [{"doc_id": 1, "srt": srt}]),
    )
    assert_same_rows(
        list_timed_sections(timed), [(1, 1, "Maker", 1, None, 1000, None, False)]
    )


def collect_explosion_and_where_used(spark, edges):
    edges_df = create_df(spark, f"{MATERIAL} string, {COMPONENT} string", edges)
    categories = create_df(
        spark, f"{COMPONENT} string, {CATEGORY.label} string", [("leaf", "CHM")]
    )
    return (
        structure.exploded_categories(edges_df, categories).collect(),
        structure.where_used(edges_df).collect(),
    )


def test_bom_traversal_handles_deep_hierarchies_and_cycles(spark):
    cycle = [(str(node), str((node + 1) % 20)) for node in range(20)]
    exploded, where_used = collect_explosion_and_where_used(
        spark, [("top", "0"), *cycle, ("19", "leaf"), ("twin", "0"), ("twin", "leaf")]
    )
    expected = [
        ("top", None, 20, 0, 20),
        ("top", "CHM", 1, 1, 21),
        ("twin", None, 20, 0, 20),
        ("twin", "CHM", 1, 1, 1),
    ]
    assert_same_rows(exploded, expected)
    cycle_rows = [(str(node), 1 if node else 3, 22, 2, True) for node in range(20)]
    assert_same_rows(where_used, [*cycle_rows, ("leaf", 2, 22, 2, False)])


def test_widely_shared_assembly_does_not_materialize_cartesian_product(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized := materialize(df)).count())
        return materialized

    monkeypatch.setattr(structure, "materialize", materialize_and_count)
    edges = [
        edge
        for n in range(300)
        for edge in [(f"t{n}", "kit"), ("kit", f"c{n}"), (f"t{n}", f"c{n}")]
    ]
    exploded, where_used = collect_explosion_and_where_used(spark, edges)
    assert_same_rows(exploded, [(f"t{n}", None, 301, 300, 2) for n in range(300)])
    assert_same_rows(
        where_used,
        [
            ("kit", 300, 300, 300, False),
            *((f"c{n}", 2, 301, 300, False) for n in range(300)),
        ],
    )
    assert max(row_counts) <= len(edges)


def test_unclaimed_spans_match_brute_force_across_span_sizes(spark):
    rng, events = Random(3), []
    for session_id in range(60):
        offset_limit = 2 ** rng.randint(4, 30)
        for _ in range(25):
            start = rng.randrange(offset_limit)
            end = start + rng.randint(1, max(offset_limit >> rng.randint(1, 12), 1))
            events.append(
                {"session_id": session_id, "span_start": start, "span_end": end}
            )

    def overlaps(left, right):
        same_session = left["session_id"] == right["session_id"]
        return (
            same_session
            and left["span_start"] < right["span_end"]
            and right["span_start"] < left["span_end"]
        )

    expected = [
        (index,)
        for index, span in enumerate(events)
        if not any(overlaps(span, other) for other in events[:index])
    ]
    rows = add_row_numbers(
        "event_id", ({"doc_id": 1, "event_kind": "select", **event} for event in events)
    )
    assert_same_rows(
        unclaimed_spans(table(spark, "playback_events", rows)).select("event_id"),
        expected,
    )

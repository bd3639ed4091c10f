"""Compare query results on a small synthetic dataset with manually computed expected rows."""

import json

import pytest

from packlens.plans.catalog import all_queries
from packlens.schemas import CATEGORY, COMPONENT_COLUMNS, LINE_KEY, MATERIAL
from tests.support import (
    assert_same_rows,
    add_row_numbers,
    run_selected_queries,
    write_tables,
)


def make_records(columns, *rows):
    return [dict(zip(columns, row)) for row in rows]


FILM = ("1", "Clear film", "VERP", "Film", "M")
TABLES = {
    "bom_lines": make_records(
        (
            "src_file",
            "src_row",
            LINE_KEY,
            "src_sys_cd",
            MATERIAL,
            *COMPONENT_COLUMNS,
            *CATEGORY.columns,
        ),
        ("a", 0, "k1", "S", "P", *FILM, " PKG ", 0.5, "manual"),
        ("a", 1, "k1", "S", "P", *FILM, " PKG ", 0.5, "manual"),
        ("a", 2, "k2", "S", "P", "2", None, None, "Glue", None),
        (
            "a",
            3,
            None,
            None,
            "P",
            "3",
            "btl",
            "ROH",
            " glue",
            "kg",
            "nan",
            1.0,
            "manual",
        ),
        (
            "b",
            0,
            "k1",
            "S",
            "Q",
            "1",
            " CLEAR FILM",
            "ROH",
            "Oil",
            "m",
            "pkg",
            float("nan"),
            None,
        ),
        ("b", 1, "k3", None, "Q", "2", "Glue, glue", None, "glue ", None),
        ("b", 2, "k4", "S", "P", "4"),
    ),
    "direct_mappings": make_records(
        (
            "map_row",
            "direct_mapping",
            "mapped_file_category",
            "mapped_file_subcategory",
        ),
        (0, "film", "PKG", "FILM"),
        (1, "ROH", "CHM"),
    ),
    "abbreviations": [
        {"map_row": 0, "abbreviation_list": "BTL", "abbreviation_expension": "Bottle"}
    ],
    "target_labels": make_records(
        ("cmpnt_cat_cd_desc", "final_category"),
        ("Film", "PKG"),
        ("Oil", "CHM"),
        ("Oil", "PKG"),
    ),
    "product_summary": make_records(
        ("product_id", "source_system", MATERIAL, "new_match_matl_num", "erp_part_num"),
        (1, " both", "x", "P", "y"),
        (1, " both", "x", "P", "y"),
        (2, "Ems", "Q", "P", "y"),
        (3, "IMS", "P", None, "P"),
        (4, None, "P", "P", "y"),
    ),
    "leaflets": [
        {
            "doc_id": 1,
            "lang": "en-GB",
            "plain_text": "Shake well, shake!\r\n\r\nPage 1\r\n",
        }
    ],
    "subtitle_files": [
        {
            "doc_id": 1,
            "srt": "7\n00:00:01,000 --> 00:00:02,000\nShake\n\n"
            "8\n00:00:02,000 --> 00:00:03,000\nthe bottle well before\nevery single use\n\n"
            "9\n00:00:00,500 --> 00:00:00,100\nbackwards",
        }
    ],
    "recognitions": [
        {
            "doc_id": 1,
            "result_json": json.dumps(
                {
                    "DisplayText": "Shake will.",
                    "NBest": [
                        {
                            "Words": [
                                {"Word": "shake", "Offset": 0, "Duration": 20_000_000},
                                5,
                                {
                                    "Word": "Shake",
                                    "OffsetInTicks": 20_000_000,
                                    "Duration": 5_000_000,
                                },
                                {"Word": "well"},
                            ]
                        },
                        "not a hypothesis",
                    ],
                }
            ),
        }
    ],
    "playback_events": add_row_numbers(
        "event_id",
        make_records(
            ("doc_id", "event_kind", "position_ms"),
            (1, "seek", 2000),
            (1, "seek", 3001),
            (1, "seek", 300),
            (1, "tick", 2001),
            (2, "seek", 0),
        ),
    ),
}

EXPECTED = {
    "unique_lines_per_file": [
        ("a", "k1", 0, *FILM, 2, True),
        ("a", "k2", 2, "2", None, None, "Glue", None, 1, True),
        ("b", "k1", 0, "1", " CLEAR FILM", "ROH", "Oil", "m", 1, False),
        ("b", "k3", 1, "2", "Glue, glue", None, "glue ", None, 1, True),
        ("b", "k4", 2, "4", None, None, None, None, 1, True),
    ],
    "source_file_stats": [("a", 4, 1, 2, 2, 2), ("b", 3, 0, 3, 2, 1)],
    "dictionary_category_mix": [
        ("S", "PKG", "FILM", 1, 1, 0),
        ("S", None, None, 2, 2, 1),
        (None, None, None, 1, 1, 1),
    ],
    "top_unmapped_groups": [("GLUE", 1, 2, 1)],
    "component_conflicts": [("1", 3, 1, 2, 2, 1, 2)],
    "label_agreement_matrix": [
        ("manual", "PKG", "PKG", True, 2, 0.5),
        (None, "PKG", "pkg", False, 1, None),
    ],
    "approx_frequent_terms": [
        ("S", "clear", 3, 3),
        ("S", "film", 3, 3),
        (None, "btl", 2, 1),
        (None, "glue", 2, 1),
    ],
    "target_label_counts": [
        ("PKG", 2, 2, 2 / 7),
        ("CHM", 1, 1, 1 / 7),
        (None, 4, 3, 4 / 7),
    ],
    "add_erp_material_number": [
        (1, " both", "x", "P", "y", "P"),
        (1, " both", "x", "P", "y", "P"),
        (2, "Ems", "Q", "P", "y", "Q"),
        (3, "IMS", "P", None, "P", None),
        (4, None, "P", "P", "y", "y"),
    ],
    "product_category_profile": [
        (1, "P", 4, 1, 1, 0, 0, 2),
        (2, "Q", 2, 0, 1, 0, 0, 1),
        (3, None, 0, 0, 0, 0, 0, 0),
        (4, "y", 0, 0, 0, 0, 0, 0),
    ],
    "cue_index": [
        (1, 1, "Section 1: Shake...", 1.0),
        (1, 2, "Section 2: the bottle well before every s...", 2.0),
        (1, 3, "Section 3: backwards...", 0.5),
    ],
    "active_cue": [
        (0, 1, 2000, 1, "Shake"),
        (1, 1, 3001, None, None),
        (2, 1, 300, None, None),
        (3, 1, 2001, 2, "the bottle well before every single use"),
        (4, 2, 0, None, None),
    ],
    "active_words": [
        (0, 0, 1, 2000, "shake"),
        (0, 2, 1, 2000, "Shake"),
        (2, 0, 1, 300, "shake"),
        (3, 2, 1, 2001, "Shake"),
    ],
    "seek_cue": [
        (0, 1, 2000, 2, 2000, False),
        (1, 1, 3001, 1, 1000, True),
        (2, 1, 300, 1, 1000, False),
        (4, 2, 0, None, None, None),
    ],
    "recognition_words": [
        (1, 0, "shake", 0, 0.0, 2.0),
        (1, 1, None, None, None, None),
        (1, 2, "Shake", 20_000_000, 2.0, 2.5),
        (1, 3, "well", None, None, None),
    ],
    "annotate_text_with_offsets": [
        (1, 5, 2, "Shake (20000000) well, shake! (20000000)\n\nPage 1")
    ],
    "most_missed_words": [("en-GB", "shake", 1, 2, 1), ("en-GB", "well", 1, 1, 2)],
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.fixture(scope="module")
def worked_results(request, spark, tables_dir):
    return run_selected_queries(
        request, lambda name: all_queries()[name](spark, tables_dir)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(worked_results, name):
    assert_same_rows(worked_results(name).rows, EXPECTED[name])


def test_clean_training_table_normalizes_descriptions_and_groups_units(
    spark, tables_dir
):
    cleaned_df = all_queries()["clean_training_table"](spark, tables_dir)
    assert_same_rows(
        cleaned_df.select("cmpnt_matl_desc_clean", "unit_group", "final_category"),
        [
            *(
                ("clear film", "Dimensional", category)
                for category in ("PKG", "PKG", "CHM")
            ),
            ("bottle", "CHM", None),
            *((text, "Unclassified", None) for text in ("glue", None, None)),
        ],
    )

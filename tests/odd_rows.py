"""Small tables drawn at random from awkward values. All content, damaged or not, is made up for the tests."""

import io
import json
import warnings
import zipfile
from datetime import datetime, timedelta
from random import Random

NAN = float("nan")
WORDS = "dose Dose do risk Warning: a aa ça İki µg x² 💊 𠀀 e\u0301 1/3 A|B _".split()
SEPARATORS = [
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\xa0",
    "\u2003",
    "\u2028",
    "\x85",
    "",
    ", ",
    ". ",
]
DESCRIPTION_PARTS = [
    *"btl BTL. w w/o W/W tb dbl wall sln. sln a&b us crème CRÈME cap Canada ca 5 12 123456 ml g gr spf 30 %".split(),
    *[
        "tablets",
        "the",
        "for",
        "-",
        "/",
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        "NA",
        "nan",
        "𠀀",
        "²",
        "_",
        "#",
    ],
]
LABELS = [
    "CHM",
    "CHM",
    "PKG",
    "PKG",
    "FNW",
    " PKG\xa0",
    "pkg",
    "DEV",
    "Other",
    "",
    " ",
    "nan",
    "NaN",
    "NAN",
    None,
]
MATERIAL_GROUPS = [
    "Resin",
    " resin\t",
    *"Film FILM Pulp Émulsion émulsion Cap Glue".split(),
    "",
    " ",
    "nan",
    "NA",
    None,
]
TYPE_CODES = ["ROH", " roh ", "VERP", "halb", "ZZ", "", None]
UNIT_CODES = ["KG", "kg", " KG", "ml", "EA", "Pcs", "??", "", None]
CONFIDENCES = [0.0, -0.0, 0.59, 0.6, 0.6, 0.9, 1.0, NAN, None]
FILE_NAMES = [
    "a.parquet",
    "B.parquet",
    "b c=1.parquet",
    "é/x%41.parquet",
    "_hidden",
    "",
    "z.parquet",
]
ID_VALUES = [*map(str, range(60)), "01", " 1", "", None]
TEXT_LINES = [
    "",
    "",
    "ref: 7",
    " Page 2 OF\t3",
    "12",
    "1/3",
    "See next page",
    "see next page 2",
    "• item",
    "wrap-",
    "5-",
]
TAGS = [
    "h2",
    "h2",
    "H2",
    "h3",
    "p",
    "p",
    "div",
    "ul",
    "ol",
    "li",
    "li",
    "table",
    "tr",
    "td",
    "th",
    "b",
    "span",
]
MARKUP_FRAGMENTS = [
    *[
        "<br>",
        "<hr/>",
        "</p>",
        "</span>",
        "</h2>",
        "<p>",
        "<li>",
        "<div/>",
        " <6 ",
        "&amp;",
        "&lt;b&gt;",
        "&nbsp;",
    ],
    *[
        "&uuml;",
        "&#13;",
        "\r\n",
        "<!-- <h2>no</h2> -->",
        "<script>a<b && '<h2>&amp;'</script>",
        "<style></style>",
    ],
    *[
        '<img src="x" alt=" a > b &amp; c ">',
        "<IMG src=y>",
        '<a href="u?a=1&amp;b">',
        "</a>",
        "<!DOCTYPE html>",
    ],
]


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2024, 7, 1) + timedelta(hours=12 * rng.randint(-4, 4))


def _random_phrase(rng: Random, max_words: int = 5, words: list[str] = WORDS) -> str:
    return "".join(
        rng.choice(words) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(0, max_words))
    )


def _random_file_variant(rng: Random, text: str) -> str | None:
    variants = [text] * 6 + [
        "\ufeff" + text,
        text.replace("\n", "\r\n"),
        text.replace("\n", "\r"),
        text + "\n",
    ]
    return rng.choice([*variants, *variants, "", " \n", None])


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    truncated = text[: rng.randrange(len(text))]
    corrupt_variants = [
        truncated,
        truncated,
        text + " x",
        text.replace('"', "'"),
        f"[{text}]",
        "Bad gateway",
        None,
    ]
    return rng.choice([text] * 14 + corrupt_variants)


def _drop_random_fields(rng: Random, **fields) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.92}


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_classification_tables(rng: Random) -> dict:
    descriptions = [
        *(_random_phrase(rng, 7, DESCRIPTION_PARTS) for _ in range(150)),
        "",
        " ",
        None,
        None,
    ]
    bom_lines = []
    for row_index in range(900):
        material_index = rng.randrange(len(ID_VALUES))
        labels = {
            name: rng.choice(values)
            for level in ("category", "subcategory")
            for name, values in {
                f"ai_final_{level}": LABELS,
                f"ai_final_{level}_confidence": CONFIDENCES,
                f"ai_matching_reason_final_{level}": ["manual", "", None],
            }.items()
        }
        bom_line = {
            "src_file": rng.choice(FILE_NAMES),
            "logl_key_comb_col_val": rng.choice(
                [f"k{rng.randrange(200)}", "hot", "Hot ", "", None]
            ),
            "src_sys_cd": rng.choice(["LEGACY_7", "ERP_WEST", "erp_west", "", None]),
            "matl_num": (
                ID_VALUES[material_index]
                if material_index % 3
                else f"top{material_index % 7}"
            ),
            "plnt_cd": rng.choice(["P1", "", None]),
            "matl_shrt_desc": rng.choice(descriptions[:3]),
            "cmpnt_matl_num": rng.choice(
                [
                    "57",
                    *ID_VALUES[material_index + (material_index % 11 > 0) * 2 - 1 :][
                        :4
                    ],
                ]
            ),
            "cmpnt_matl_title": rng.choice(MATERIAL_GROUPS),
            "cmpnt_matl_desc": rng.choice(descriptions),
            "cmpnt_matl_type_cd": rng.choice(TYPE_CODES),
            "cmpnt_cat_cd_desc": rng.choice(MATERIAL_GROUPS),
            "cmpnt_uom_cd": rng.choice(UNIT_CODES),
            "created_dttm": rng.choice(
                [_random_timestamp(rng), _random_timestamp(rng), None]
            ),
            "extracted_ns": rng.choice(
                [rng.randint(-8, 8) * 250, 1501, 2**63 - 1, -(2**63), None]
            ),
            **labels,
        }
        bom_lines.append(
            {
                **(rng.choice(bom_lines) if row_index % 9 == 8 else bom_line),
                "src_row": row_index * 3 - 5,
            }
        )
    mappings = [
        {
            "map_row": row_index * 2 + 1,
            "direct_mapping": rng.choice(
                [*MATERIAL_GROUPS[:7], *TYPE_CODES[2:], None, None]
            ),
            "component_title": rng.choice([*MATERIAL_GROUPS[4:], *[None] * 20]),
            "component_description": rng.choice(descriptions),
            "mapped_file_category": rng.choice(LABELS),
            "mapped_file_subcategory": rng.choice([*LABELS, *[None] * 30]),
            "added_at": rng.choice(
                [_random_timestamp(rng), _random_timestamp(rng), None]
            ),
        }
        for row_index in rng.sample(range(60), 60)
    ]
    abbreviations = [
        *[
            ("w", "with"),
            ("W/O", "without"),
            ("sln.", "solution"),
            ("tb", "tube"),
            ("DBL WALL", "double wall"),
        ],
        *[
            ("dbl", "double"),
            ("TB", "tb body"),
            ("us", "$1"),
            ("a&b", "x\\y"),
            ("Crème", "cream"),
            ("btl", ""),
        ],
        *[
            ("%", "percent"),
            (" g", "gram"),
            ("", "blank"),
            (None, "unknown"),
            ("cap", None),
        ],
    ]
    targets = [
        *[
            ("Resin", "CHM", "POLYMER"),
            ("Resin", "CHM", None),
            ("Glue", "CHM", "ADHESIVE"),
            ("Film", "PKG", "FILM"),
        ],
        *[
            ("Cap", "PKG", "A"),
            ("Cap", "PKG", "B"),
            ("Pulp", "FNW", "PULP"),
            ("Pulp", "PKG", "PULP"),
        ],
        *[
            (None, "AUX", None),
            ("", "DEV", None),
            ("NA", "", None),
            ("nan", None, None),
            ("Film", "PKG", "FILM"),
        ],
    ]
    products = [
        {
            "product_id": product_id,
            "source_system": rng.choice(
                ["IMS", " ims\xa0", "EMS", "Both", "x", "", None]
            ),
            **{
                name: rng.choice(ID_VALUES)
                for name in ("matl_num", "new_match_matl_num", "erp_part_num")
            },
        }
        for product_id in range(60)
    ]
    gtins = [
        "123",
        " 0123\t",
        "00000000000123",
        "000000000001234",
        "000000000001235",
        "",
        " ",
        None,
    ]
    sizes_mm = [
        15.121,
        16.121,
        15.1209,
        16.1211,
        15.625,
        15.635,
        0.125,
        1234.5,
        -1.0,
        0.0,
        NAN,
        None,
    ]
    scans = [
        {
            "file_name": "artwork.pdf",
            "page_num": page % 5,
            "qr_url": rng.choice(["u", None]),
            **{name: rng.choice(gtins) for name in ("qr_gtin", "ean_gtin")},
            **{name: rng.choice(sizes_mm) for name in ("qr_width_mm", "qr_height_mm")},
        }
        for page in range(200)
    ]
    return {
        "bom_lines": bom_lines,
        "direct_mappings": mappings,
        "abbreviations": [
            {
                "map_row": row_index * 5,
                "abbreviation_list": abbreviation,
                "abbreviation_expension": expansion,
            }
            for row_index, (abbreviation, expansion) in reversed(
                list(enumerate(abbreviations))
            )
        ],
        "target_labels": [
            dict(zip(("cmpnt_cat_cd_desc", "final_category", "final_subcategory"), t))
            for t in targets
        ],
        "product_summary": _add_duplicates(rng, products),
        "page_scans": _add_duplicates(rng, scans),
    }


def _random_markup(rng: Random, phrases: list[str], depth: int = 0) -> str:
    parts = []
    for _ in range(rng.randint(1, 12 if depth == 0 else 3)):
        tag, random_value = rng.choice(TAGS), rng.random()
        if random_value < 0.7 - 0.2 * depth:
            closing_tag = "" if rng.random() < 0.08 else f"</{tag.lower()}>"
            parts.append(
                f"<{tag}{rng.choice(['', ' class=x'])}>{_random_markup(rng, phrases, depth + 1)}{closing_tag}"
            )
        else:
            parts.append(
                rng.choice(MARKUP_FRAGMENTS if random_value > 0.8 else phrases)
            )
    return "".join(parts)


def _random_timecode(rng: Random, seconds: int) -> str:
    timecode = f"00:{seconds // 60:02}:{seconds % 60:02},000"
    return rng.choice(
        [timecode] * 20
        + [
            f" {timecode}\xa0",
            timecode.replace(",", "."),
            "99:99:99,999",
            "00:00:00,000",
            "",
        ]
    )


def _random_subtitles(rng: Random, phrases: list[str]) -> str:
    cues = []
    for cue_index in range(rng.randint(1, 25)):
        start = max(cue_index * 10 + rng.choice([0, 0, 0, -30, 5]), 0)
        arrow = rng.choice([" --> "] * 20 + [" -> ", " --> --> ", " --> 0 --> "])
        time_range = (
            _random_timecode(rng, start)
            + arrow
            + _random_timecode(rng, start + rng.choice([0, 5, 10, 10, 70]))
        )
        text = rng.choice([*phrases, *WORDS[:4], f"{phrases[0]}\n{phrases[1]}", " "])
        cues.append(
            f"{cue_index}\n{time_range}\n{text}"
            + rng.choice(["\n\n"] * 20 + ["\n", "\n\n\n", "\n\n\n\n"])
        )
    return "".join(cues)


def _random_recognition(rng: Random, text: str) -> str:
    recognized_words = [
        word for word in text.split() if rng.random() < 0.85
    ] + rng.sample([*WORDS, "", None], 2)
    word_entries = [
        _drop_random_fields(
            rng,
            Word=word,
            Duration=rng.choice([0, 1, 10_000_000, 12_500_000, 50_000_000, -5, 10**15]),
            **{
                rng.choice(["Offset", "OffsetInTicks"]): word_index * 10_000_000
                - rng.choice([0, 0, 0, 3])
            },
        )
        for word_index, word in enumerate(recognized_words)
    ]
    hypotheses = rng.choice(
        [[{"Words": word_entries}]] * 6
        + [[{"Words": word_entries}, {"Words": word_entries[:1]}], [{}], []]
    )
    return json.dumps(
        _drop_random_fields(
            rng, DisplayText=" ".join(filter(None, recognized_words)), NBest=hypotheses
        )
    )


def build_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _random_archive(rng: Random, text: str) -> bytes | None:
    def generate_timings_json(segments: list[str | None]) -> str | bytes:
        entries = [
            _drop_random_fields(
                rng,
                Text=segment,
                AudioOffset=rng.choice([i * 900, -1, 4 * 10**8]),
                Duration=rng.randint(-99, 999),
            )
            for i, segment in enumerate(segments)
        ]
        content = _maybe_corrupt(rng, json.dumps(entries)) or ""
        return rng.choice(
            [content] * 8
            + ["\ufeff" + content, json.dumps(entries[0]), b'[{"Text": "\xff"}]']
        )

    members = [
        ("0001.mp3", b"filler"),
        ("0001.word.json", generate_timings_json([*text.split(), "", None, *WORDS])),
        ("0001.sentence.json", generate_timings_json([*text.splitlines(), " ", None])),
        *[
            ("logs/", ""),
            ("logs/é.txt", ""),
            ("../outside", "first"),
            ("../outside", "last"),
        ],
    ]
    zip_bytes = build_zip(*(member for member in members if rng.random() < 0.85))
    return rng.choice(
        [zip_bytes] * 12
        + [
            zip_bytes[:-9],
            zip_bytes.replace(b"filler", b"fiLLer"),
            build_zip(),
            b"",
            None,
        ]
    )


def _generate_narration_tables(rng: Random) -> dict:
    leaflets = []
    subtitles = []
    recognitions = []
    archives = []
    for doc_id in range(60):
        phrases = [_random_phrase(rng, rng.choice([2, 5, 20])) for _ in range(6)]
        body = _random_markup(rng, phrases)
        html = rng.choice(
            [
                body,
                f"<html><head><title>t</title></head><BODY id=b>{body}</body><p>after</p></html>",
            ]
        )
        text = "\n".join(
            rng.choice([*phrases, *TEXT_LINES]) for _ in range(rng.randint(0, 25))
        )
        if doc_id % 13:
            leaflets.append(
                {
                    "doc_id": doc_id,
                    "leaflet_code": rng.choice(
                        ["hot", "hot", "HOT", "", f"L{doc_id % 9}"]
                    ),
                    "revision": rng.randint(1, 3),
                    "lang": rng.choice(["en-GB", "en-GB", "tr-TR", 'x"<&', None]),
                    "voice": rng.choice(["A", "A", "B&C", "", None]),
                    "received_at": _random_timestamp(rng),
                    "html": _random_file_variant(rng, html),
                    "plain_text": _random_file_variant(rng, text),
                }
            )
        if doc_id % 11:
            subtitles.append(
                {
                    "doc_id": doc_id,
                    "srt": _random_file_variant(rng, _random_subtitles(rng, phrases)),
                }
            )
        if doc_id % 7:
            recognitions.append(
                {
                    "doc_id": doc_id,
                    "result_json": _maybe_corrupt(rng, _random_recognition(rng, text)),
                }
            )
        for attempt in range(doc_id % 3):
            job_id = rng.choice(["job-{}-{}", "_{} +{}", "../{}/{}%41"]).format(
                doc_id, attempt
            )
            archives.append(
                {
                    "job_id": job_id,
                    "doc_id": doc_id,
                    "zip_bytes": _random_archive(rng, text),
                }
            )
    polls = []
    for poll_id in range(500):
        job_index = rng.randrange(120)
        body = _drop_random_fields(
            rng,
            id=f"job-{job_index}",
            status=rng.choice(
                ["Running", "Succeeded", "Failed", "Failed", "failed", None]
            ),
            outputs=_drop_random_fields(
                rng, result=f"https://results.example/{poll_id}"
            ),
            properties={
                "error": _drop_random_fields(rng, code=f"E{poll_id}", message="made up")
            },
        )
        response = _maybe_corrupt(rng, json.dumps(body))
        polls.append(
            {
                "poll_id": poll_id,
                "doc_id": job_index % 55,
                "polled_at": _random_timestamp(rng),
                "response_json": response,
            }
        )
    events = []
    for event_id in range(3000):
        start = rng.choice(
            [rng.randint(-2, 300), rng.randint(0, 20_000), 64, 4096, None]
        )
        length = rng.choice([-3, 0, 1, 2, 9, 30, 64, 200, 5000])
        events.append(
            {
                "event_id": event_id,
                "session_id": rng.choice([0, rng.randrange(9)]),
                "doc_id": rng.choice(
                    [1, rng.randrange(62), rng.randrange(62), rng.randrange(62), None]
                ),
                "event_time": _random_timestamp(rng),
                "event_kind": rng.choice(
                    [
                        "play",
                        "tick",
                        "seek",
                        "seek",
                        "select",
                        "select",
                        "select",
                        "Seek",
                    ]
                ),
                "position_ms": rng.choice(
                    [rng.randint(-2, 60) * 5000 + rng.choice([0, 0, 1])] * 9
                    + [2**62, None]
                ),
                "span_start": start,
                "span_end": rng.choice(
                    [(start or 0) + length] * 150 + [2**31 - 1, None]
                ),
            }
        )
    return {
        "leaflets": leaflets,
        "subtitle_files": subtitles,
        "recognitions": recognitions,
        "synthesis_archives": archives,
        "synthesis_responses": _add_duplicates(rng, polls),
        "playback_events": _add_duplicates(rng, events),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {**_generate_classification_tables(rng), **_generate_narration_tables(rng)}

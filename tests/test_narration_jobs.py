"""End-to-end tests for the narration jobs, from input documents to the files a player loads. All leaflets are synthetic."""

import hashlib
import json
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from packlens.jobs import narration, speech
from tests.odd_rows import build_zip
from tests.support import (
    assert_same_rows,
    executed_plans,
    read_files_recursively,
    create_df,
    add_row_numbers,
    table,
)

SECTIONS = {
    "Zubehör": "<h2>Zubehör</h2><p>x Ein Löffel liegt bei</p>",
    "Anwendung": "<h2>Anwendung</h2><p>Nie</p>",
}
CUE_TEXTS = ["Inhalt: Zubehör, Anwendung", "Zubehör", "Ein Löffel liegt bei"]


def subtitles(texts):
    return "\n\n".join(
        f"{n}\n00:00:0{n},000 --> 00:00:0{n},900\n{text}"
        for n, text in enumerate(texts, 1)
    )


@pytest.fixture
def documents(tmp_path):
    input_dir = tmp_path / "documents"
    input_dir.mkdir()
    (input_dir / "syrup.html").write_text("\ufeff" + "\r\n".join(SECTIONS.values()))
    (input_dir / "syrup.srt").write_text(subtitles(CUE_TEXTS) + "\n\nnot a cue")
    (input_dir / "bare.html").write_text("<p>No headings</p>")
    return str(input_dir)


def test_timeline_files_preserve_order_and_non_ascii_text(spark, tmp_path, documents):
    timeline = narration.build_timeline(
        spark, documents, documents, str(tmp_path / "output")
    )
    times = timeline.select("title", "start_ms", "end_ms")
    assert_same_rows(times, [("Zubehör", 1000, 3900), ("Anwendung", 1000, None)])
    files = read_files_recursively(tmp_path / "output")
    sections, cues, timed = (
        files[f"{name}/syrup.json"].decode() for name in ("sections", "cues", "timed")
    )
    assert all("Zubehör" in text for text in (sections, cues, timed))
    assert list(json.loads(sections).items()) == list(SECTIONS.items())
    assert [cue["text"] for cue in json.loads(cues)] == CUE_TEXTS
    assert list(json.loads(timed).items()) == [
        (
            "Zubehör",
            {
                "content": SECTIONS["Zubehör"],
                "start_time": "00:00:01,000",
                "end_time": "00:00:03,900",
            },
        ),
        (
            "Anwendung",
            {
                "content": SECTIONS["Anwendung"],
                "start_time": "00:00:01,000",
                "end_time": None,
            },
        ),
    ]
    assert (files["sections/bare.json"], files["cues/bare.json"]) == (b"{}", b"[]")


def test_timeline_as_table_writes_parquet_instead_of_per_leaflet_json(
    spark, tmp_path, documents
):
    output_dir = tmp_path / "output"
    timeline = narration.build_timeline(
        spark, documents, documents, str(output_dir), as_table=True
    )
    times = timeline.select("title", "start_ms", "end_ms")
    assert_same_rows(times, [("Zubehör", 1000, 3900), ("Anwendung", 1000, None)])
    stored = {row.doc_id: row for row in spark.read.parquet(str(output_dir)).collect()}
    assert [
        (section.title, section.content) for section in stored["syrup"].sections
    ] == list(SECTIONS.items())
    assert [cue.cue_text for cue in stored["syrup"].cues] == CUE_TEXTS
    assert not stored["bare"].sections and not stored["bare"].cues
    assert not list(output_dir.rglob("*.json"))


def test_retiming_reads_plain_and_timed_section_files(spark, tmp_path, documents):
    plain_dir, first_run_dir, second_run_dir = (
        str(tmp_path / name) for name in ("plain", "once", "twice")
    )
    narration.split_sections(spark, documents, plain_dir)
    retimed = narration.retime_sections(spark, plain_dir, documents, first_run_dir)
    assert_same_rows(
        retimed.select("title", "start_cue_no", "title_matches"),
        [("Zubehör", 2, 2), ("Anwendung", 1, 1)],
    )
    assert_same_rows(
        narration.retime_sections(spark, first_run_dir, documents, second_run_dir),
        retimed,
    )
    assert read_files_recursively(tmp_path / "once") == read_files_recursively(
        tmp_path / "twice"
    )


def test_corrupt_section_file_raises_error_with_document_id(spark, tmp_path, documents):
    (tmp_path / "syrup.json").write_text('{"cut on purpose')
    with pytest.raises(SparkRuntimeException, match="document syrup"):
        narration.retime_sections(
            spark, str(tmp_path), documents, str(tmp_path / "output")
        )


def test_malformed_subtitle_blocks_are_written_to_rejects(
    spark, tmp_path, documents, caplog
):
    assert (
        narration.extract_cues(spark, documents, str(tmp_path / "output")).count() == 3
    )
    rejects = spark.read.parquet(str(tmp_path / "output" / "rejects"))
    assert_same_rows(rejects, [("syrup", 4, "too_few_lines", "not a cue")])
    assert "1 faulty subtitle blocks" in caplog.text


def test_section_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    def build_revision(revision, *titles):
        html = "".join(f"<h2>{title}</h2><p>{revision}</p>" for title in titles)
        return table(
            spark,
            "leaflets",
            [
                {
                    "doc_id": revision,
                    "leaflet_code": "L",
                    "revision": revision,
                    "html": html,
                }
            ],
        )

    for leaflets in (
        build_revision(2, "C", "B"),
        build_revision(1, "B", "A"),
        build_revision(1, "B", "A"),
    ):
        store = narration.upsert_sections(spark, leaflets, str(tmp_path))
    assert_same_rows(
        store.select("section_no", "section_text"), [(1, "B2"), (2, "A1"), (3, "C2")]
    )
    (record,) = (
        line
        for part in tmp_path.glob("version=3/*/*.json")
        for line in part.read_text().splitlines()
    )
    assert list(json.loads(record)["sections"]) == ["B", "A", "C"]


def test_long_unclosed_heading_round_trips(spark, tmp_path, documents):
    title = "word" * 20_000
    leaflets = table(
        spark,
        "leaflets",
        [{"doc_id": 1, "leaflet_code": "L", "revision": 1, "html": f"<h2>{title}"}],
    )
    assert (
        narration.upsert_sections(spark, leaflets, str(tmp_path / "store"))
        .first()
        .title
        == title
    )
    (record,) = (
        line
        for part in tmp_path.glob("store/*/*/*.json")
        for line in part.read_text().splitlines()
    )
    assert list(json.loads(record)["sections"]) == [title]
    sections_dir = str(tmp_path / "sections")
    timed_dir = str(tmp_path / "timed")
    narration.split_sections(spark, leaflets, sections_dir)
    assert (
        narration.retime_sections(spark, sections_dir, documents, timed_dir)
        .first()
        .title
        == title
    )


def test_read_along_pages_contain_word_timings_and_audio_source(spark, tmp_path):
    result_json = json.dumps(
        {"NBest": [{"Words": [{"Word": "shake", "Offset": 0, "Duration": 12_500_000}]}]}
    )
    leaflets = table(spark, "leaflets", [{"doc_id": 7, "plain_text": "Shake <well>"}])
    recognitions = table(
        spark, "recognitions", [{"doc_id": 7, "result_json": result_json}]
    )
    narration.write_read_along_pages(
        spark, leaflets, recognitions, str(tmp_path), "audio/"
    )
    page = (tmp_path / "7.html").read_text()
    assert '<span id="word0" data-start="0.0" data-end="1.25">Shake</span> well' in page
    assert 'src="audio/7.mp3"' in page


def test_request_and_ssml_files_match_returned_rows(spark, tmp_path):
    leaflet = {
        "lang": "de-DE",
        "voice": "A",
        "html": SECTIONS["Zubehör"],
        "plain_text": "Löffel",
    }
    leaflets = table(spark, "leaflets", add_row_numbers("doc_id", [leaflet, leaflet]))
    requests = speech.write_requests(
        spark, leaflets, str(tmp_path / "requests")
    ).collect()
    assert len(requests) == 4
    for request in requests:
        assert (
            tmp_path / "requests" / f"{request.job_id}.json"
        ).read_text() == request.request_json
    for doc_id, ssml in speech.write_ssml(
        spark, leaflets, str(tmp_path / "ssml")
    ).collect():
        assert (tmp_path / "ssml" / f"{doc_id}.ssml").read_text() == ssml


def test_invalid_poll_responses_are_written_to_rejects(spark, tmp_path):
    bodies = ['{"id": "a", "status": "Running"}', '{"status": "Failed"}', "Bad gateway"]
    polls = table(
        spark,
        "synthesis_responses",
        add_row_numbers("poll_id", ({"response_json": body} for body in bodies)),
    )
    assert_same_rows(
        speech.summarize_polls(spark, polls, str(tmp_path / "rejects")).select(
            "outcome"
        ),
        [("running",)],
    )
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert dict(rejects.select("poll_id", "reason").collect()) == {
        1: "no_job_id",
        2: "unreadable",
    }


def test_unpack_downloads_tolerates_corrupt_and_missing_archives(
    spark, tmp_path, caplog
):
    archive = build_zip(
        ("0001.mp3", b"\x00\xff"),
        ("logs/", ""),
        ("logs/a.txt", "old"),
        ("logs/a.txt", "new"),
    )
    (tmp_path / "whole.zip").write_bytes(archive)
    (tmp_path / "cut.zip").write_bytes(archive[:-9])
    jobs = create_df(
        spark, "job_id string, doc_id long", [("whole", 1), ("cut", 2), ("missing", 3)]
    )
    with executed_plans(spark) as plans:
        manifest = speech.unpack_downloads(
            spark, str(tmp_path), jobs, str(tmp_path / "files")
        )
        assert_same_rows(
            manifest.select("doc_id", "size_bytes"),
            [(1, 2), (1, 3), (2, None), (3, None)],
        )
    assert [
        sum(node in plan for plan in plans)
        for node in ("Scan binaryFile", "archive_members")
    ] == [1, 1]
    expected_files = {
        "whole/0001.mp3": b"\x00\xff",
        "whole/logs%2Fa.txt": b"new",
        "_SUCCESS": b"",
    }
    assert read_files_recursively(tmp_path / "files") == expected_files
    assert "2 archives are unreadable" in caplog.text


def test_unpack_archives_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    archive = build_zip(*((name, "") for name in ("../../out", "/top", "a", "a/b")))
    archives = table(
        spark, "synthesis_archives", [{"job_id": "..", "zip_bytes": archive}]
    )
    speech.unpack_archives(spark, archives, str(tmp_path / "deep" / "inside"))
    expected_names = (
        "%2E./%2E.%2F..%2Fout",
        "%2E./%2Ftop",
        "%2E./a",
        "%2E./a%2Fb",
        "_SUCCESS",
    )
    assert set(read_files_recursively(tmp_path)) == {
        f"deep/inside/{name}" for name in expected_names
    }


def test_extracts_subtitles_and_word_spans_from_archive(spark, tmp_path, caplog):
    timings = json.dumps(
        [
            {"Text": text, "AudioOffset": n * 1000, "Duration": 900}
            for n, text in enumerate("éx", 1)
        ]
    )
    archive = build_zip(("0001.word.json", timings), ("0001.sentence.json", timings))
    archives = table(
        spark,
        "synthesis_archives",
        [{"job_id": "job", "doc_id": 1, "zip_bytes": archive}],
    )
    speech.write_subtitles(spark, archives, str(tmp_path))
    assert (tmp_path / "job.srt").read_text() == subtitles("éx") + "\n"

    leaflets = table(spark, "leaflets", [{"doc_id": 1, "plain_text": "💊é"}])
    spans = narration.locate_words(spark, archives, leaflets, str(tmp_path / "spans"))
    assert_same_rows(spans.select("word", "span_start"), [("é", 1), ("x", None)])
    assert "1 spoken words were not found" in caplog.text


def test_library_contains_latest_recording_per_leaflet(spark, tmp_path, caplog):
    revisions = [(1, "A", 1), (2, "A", 2), (3, "B", 1), (4, "B", 2), (5, "C", 1)]
    leaflets = table(
        spark,
        "leaflets",
        (dict(zip(("doc_id", "leaflet_code", "revision"), row)) for row in revisions),
    )
    sentences = (
        "0001.sentence.json",
        json.dumps([7, {"Text": "é", "AudioOffset": 1000, "Duration": 900}]),
    )
    archive_rows = [
        ("old", 1, build_zip(("0001.mp3", b"old"))),
        ("late", 2, build_zip(("0001.mp3", b"\x00late"), sentences)),
        ("soon", 2, build_zip(("0001.mp3", b"soon"))),
        ("unpolled", 2, build_zip(("0001.mp3", b"unpolled"))),
        ("b1", 3, build_zip(("0001.mp3", b"b1"))),
        ("b2", 3, build_zip(("0001.mp3", b""))),
        ("cut", 4, b"cut on purpose"),
        ("mute", 5, build_zip(sentences)),
        ("stray", 9, build_zip(("0001.mp3", b"stray"))),
    ]
    archives = table(
        spark,
        "synthesis_archives",
        (dict(zip(("job_id", "doc_id", "zip_bytes"), row)) for row in archive_rows),
    )
    polls = [
        (2, '{"id": "late", "status": "Failed"}'),
        (1, '{"id": "soon", "status": "Succeeded"}'),
    ]
    polls = [
        {"polled_at": datetime(2024, 1, day), "response_json": body}
        for day, body in polls
    ]
    responses = table(spark, "synthesis_responses", polls)
    expected = [
        (
            "A",
            2,
            2,
            None,
            None,
            "late",
            hashlib.sha256(b"\x00late").hexdigest(),
            subtitles("é") + "\n",
            False,
        ),
        ("B", 3, 1, None, None, "b2", hashlib.sha256(b"").hexdigest(), None, True),
    ]
    published = speech.publish_library(
        spark, leaflets, archives, responses, str(tmp_path)
    )
    assert_same_rows(published.drop("audio"), expected)
    assert "1 archives are unreadable" in caplog.text
    (tmp_path / "version=2" / "_temporary").mkdir(parents=True)
    assert (
        speech.fetch_recording(spark, str(tmp_path), "A").first().audio == b"\x00late"
    )
    assert speech.fetch_recording(spark, str(tmp_path), "C").isEmpty()

"""Builds and parses the JSON payloads of speech synthesis and recognition services."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.archives import read_archive_text
from packlens.functions.arrays import bind_once, count_at_most
from packlens.functions.json_text import (
    parse_json_elements,
    parse_json,
    parse_json_array,
)

# Members of a synthesis result archive.
AUDIO_MEMBER = "0001.mp3"
WORD_MEMBER = "0001.word.json"
SENTENCE_MEMBER = "0001.sentence.json"

# Synthesis request settings.
PLAIN_TEXT, SSML = "PlainText", "SSML"
OUTPUT_FORMAT = "audio-24khz-160kbitrate-mono-mp3"
TIME_TO_LIVE_HOURS = 168

_WORD_SCHEMA = (
    "struct<Word:string, Offset:bigint, OffsetInTicks:bigint, Duration:bigint>"
)
_BOUNDARY_SCHEMA = "struct<Text:string, AudioOffset:bigint, Duration:bigint>"
_POLL_RESPONSE_SCHEMA = """
    id string, status string, outputs struct<result:string>,
    properties struct<error:struct<code:string, message:string>>"""


def transcript(result_json: Column) -> Column:
    """Extract the display text from a recognition result."""
    return parse_json(result_json, "DisplayText string")["DisplayText"]


def recognised_words(result_json: Column) -> Column:
    """Extract the words of a recognition result's first hypothesis, with their timings in ticks.

    An element that is not a JSON object keeps its position, with a null word and null timings.
    """

    def to_timed_word(word: Column, index: Column) -> Column:
        offset = F.coalesce(word["Offset"], word["OffsetInTicks"])
        return F.struct(
            index.alias("word_no"),
            word["Word"].alias("word"),
            offset.alias("offset_ticks"),
            F.try_add(offset, word["Duration"]).alias("end_ticks"),
        )

    def parse_first_hypothesis(schema: str) -> Column:
        return F.get(parse_json(result_json, f"NBest array<{schema}>")["NBest"], 0)

    # Spark returns null for the whole array if one element violates the schema. Only then parse element by element.
    parsed_words = parse_first_hypothesis(f"struct<Words:array<{_WORD_SCHEMA}>>")[
        "Words"
    ]
    fallback_words = parse_json_elements(
        parse_json(parse_first_hypothesis("string"), "Words array<string>")["Words"],
        _WORD_SCHEMA,
    )
    return F.transform(F.coalesce(parsed_words, fallback_words), to_timed_word)


def last_recognized_offsets(terms: Column, words: Column) -> Column:
    """For each lowercase term, return the offset of the last recognised word that matches it when lowercased, or null.

    A key lookup in a Spark map is a linear scan, so this searches a sorted array instead.
    """

    def to_entry(word: Column) -> Column:
        fields = (
            F.lower(word["word"]).alias("form"),
            word["word_no"],
            word["offset_ticks"].alias("ticks"),
        )
        return F.when(
            word["word"].isNotNull() & word["offset_ticks"].isNotNull(),
            F.struct(*fields),
        )

    def lookup_offsets(entries: Column) -> Column:
        def lookup_offset(term: Column) -> Column:
            candidate = F.get(
                entries, count_at_most(entries, term, lambda entry: entry["form"]) - 1
            )
            return bind_once(
                candidate, lambda entry: F.when(entry["form"] == term, entry["ticks"])
            )

        return F.transform(terms, lookup_offset)

    return bind_once(
        F.sort_array(F.array_compact(F.transform(words, to_entry))), lookup_offsets
    )


def parse_synthesis_timings(archive: Column | str, member_name: str) -> Column:
    """Parse a timing file in a result archive into ``(text, start_ms, end_ms)`` per word or sentence."""

    def to_timing(boundary: Column) -> Column:
        return F.struct(
            boundary["Text"].alias("text"),
            boundary["AudioOffset"].alias("start_ms"),
            F.try_add(boundary["AudioOffset"], boundary["Duration"]).alias("end_ms"),
        )

    return F.transform(
        parse_json_array(read_archive_text(archive, member_name), _BOUNDARY_SCHEMA),
        to_timing,
    )


def parse_poll_response(response_json: Column) -> Column:
    """Parse a synthesis job's poll response. ``job_id`` is null if the response is malformed or has no job ID."""

    def to_job_status(response: Column) -> Column:
        succeeded = response["status"] == "Succeeded"
        failed = response["status"] == "Failed"
        error = response["properties"]["error"]
        return F.struct(
            response["id"].alias("job_id"),
            response["status"].alias("status"),
            F.when(succeeded, "succeeded")
            .when(failed, "failed")
            .otherwise("running")
            .alias("outcome"),
            F.when(succeeded, response["outputs"]["result"]).alias("result_url"),
            F.when(failed, error["code"]).alias("error_code"),
            F.when(failed, error["message"]).alias("error_message"),
            response.isNotNull().alias("readable"),
        )

    return bind_once(parse_json(response_json, _POLL_RESPONSE_SCHEMA), to_job_status)


def build_synthesis_request(
    input_kind: Column, voice: Column, content: Column
) -> Column:
    """Build the body of a batch synthesis request. SSML requests also enable word and sentence timings."""
    is_ssml = input_kind == SSML
    properties = F.struct(
        F.lit(OUTPUT_FORMAT).alias("outputFormat"),
        F.when(is_ssml, True).alias("wordBoundaryEnabled"),
        F.when(is_ssml, True).alias("sentenceBoundaryEnabled"),
        F.when(is_ssml, TIME_TO_LIVE_HOURS).alias("timeToLiveInHours"),
    )
    request = F.struct(
        input_kind.alias("inputKind"),
        F.struct(voice.alias("voice")).alias("synthesisConfig"),
        F.array(F.struct(content.alias("content"))).alias("inputs"),
        properties.alias("properties"),
    )
    return F.to_json(request, {"ignoreNullFields": "true"})

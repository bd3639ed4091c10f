"""Builds text-to-speech requests and processes the jobs' poll logs and result archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.archives import archive_members
from packlens.functions.arrays import bind_once, null_if_empty, transform_with_previous
from packlens.functions.html_structure import blocks
from packlens.functions.speech import (
    AUDIO_MEMBER,
    PLAIN_TEXT,
    SENTENCE_MEMBER,
    SSML,
    WORD_MEMBER,
    parse_poll_response,
    build_synthesis_request,
    parse_synthesis_timings,
)
from packlens.functions.ssml import render_ssml
from packlens.functions.subtitles import render_subtitles
from packlens.functions.text import normalize_file_text, is_not_blank
from packlens.operators.rows import last_per_key, unnest, select_where_not_null
from packlens.operators.sections import REVISION_ORDER
from packlens.operators.skew import salted_join

_POLL_ORDER = ("polled_at", "poll_id")


def synthesis_requests(leaflets: DataFrame) -> DataFrame:
    """Build a plain-text and an SSML request for each leaflet with a voice, skipping blank content.

    The job id is derived from the document and the request, so resending a request is idempotent,
    while changed content produces a new job.
    """
    content_by_kind = F.create_map(
        F.lit(PLAIN_TEXT),
        normalize_file_text("plain_text"),
        F.lit(SSML),
        render_ssml(blocks("html"), "lang", "voice"),
    )
    job_id = F.concat_ws("-", "doc_id", F.lower("input_kind"), F.md5("request_json"))
    return (
        leaflets.filter(F.isnotnull("voice"))
        .select(
            "doc_id", "voice", F.explode(content_by_kind).alias("input_kind", "content")
        )
        .filter(is_not_blank("content"))
        .withColumn(
            "request_json",
            build_synthesis_request(
                F.col("input_kind"), F.col("voice"), F.col("content")
            ),
        )
        .select(
            "doc_id",
            "input_kind",
            job_id.alias("job_id"),
            "voice",
            "content",
            "request_json",
        )
    )


def get_pending_requests(requests: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Return requests with no job yet or only failed jobs, appending the attempt number to the job id."""
    attempt = F.lit(1)
    if outcomes is not None:
        prior_attempts = outcomes.groupBy(
            F.regexp_replace("job_id", "-[0-9]+$", "").alias("job_id")
        ).agg(
            F.count("*").alias("attempts"),
            F.every(F.col("outcome") == "failed").alias("all_failed"),
        )
        requests = requests.join(prior_attempts, "job_id", "left").filter(
            F.coalesce("all_failed", F.lit(True))
        )
        attempt = F.coalesce(F.col("attempts") + 1, attempt)
    return requests.select(
        F.concat_ws("-", "job_id", attempt).alias("job_id"), "doc_id", "request_json"
    )


def _parse_polls(responses: DataFrame, *extra_cols: str) -> DataFrame:
    return unnest(
        responses,
        ["doc_id", *_POLL_ORDER, *extra_cols],
        F.array(parse_poll_response(F.col("response_json"))),
    )


def list_invalid_polls(responses: DataFrame) -> DataFrame:
    """Return polls with an invalid response, with a ``reason`` of ``unreadable`` or ``no_job_id``."""
    reason = F.when(F.col("readable"), "no_job_id").otherwise("unreadable")
    invalid_polls = _parse_polls(responses, "response_json").filter(F.isnull("job_id"))
    return invalid_polls.select(
        "poll_id", "doc_id", "polled_at", reason.alias("reason"), "response_json"
    ).distinct()


def job_outcomes(responses: DataFrame) -> DataFrame:
    """Return each job's state from its latest poll, along with its poll count."""
    polls = _parse_polls(responses).filter(F.isnotnull("job_id")).distinct()
    state_cols = [
        "doc_id",
        "status",
        "outcome",
        "result_url",
        "error_code",
        "error_message",
        "polled_at",
    ]
    latest_polls = last_per_key(
        polls, ["job_id"], _POLL_ORDER, state_cols, polls=F.count("*")
    )
    return latest_polls.withColumnRenamed("polled_at", "last_polled_at")


def poll_summaries(responses: DataFrame) -> DataFrame:
    """Return each job's first poll time and, as ``ending``, its first poll in a terminal state, if any."""
    is_terminal = F.col("outcome") != "running"
    first_terminal_poll = F.min(
        F.when(is_terminal, F.struct(*_POLL_ORDER, "doc_id", "outcome", "result_url"))
    )
    polls_by_job = (
        _parse_polls(responses).filter(F.isnotnull("job_id")).groupBy("job_id")
    )
    return polls_by_job.agg(
        first_terminal_poll.alias("ending"), F.min("polled_at").alias("first_polled_at")
    )


def get_first_terminal_states(summaries: DataFrame) -> DataFrame:
    """Return each finished job's first terminal state from ``poll_summaries`` rows in any order. Supports streaming."""
    ended_at = F.col("ending.polled_at").alias("ended_at")
    return (
        summaries.groupBy("job_id")
        .agg(
            F.min("ending").alias("ending"),
            F.min("first_polled_at").alias("first_polled_at"),
        )
        .filter(F.isnotnull("ending"))
        .select(
            "job_id",
            "ending.doc_id",
            "ending.outcome",
            "ending.result_url",
            "first_polled_at",
            ended_at,
        )
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per file in each readable archive, with its ``content``, and one row per unreadable archive."""
    extracted = unnest(
        archives,
        ["job_id", "doc_id"],
        F.array(F.struct(archive_members("zip_bytes").alias("members"))),
    )
    members = extracted.select(
        "job_id",
        "doc_id",
        F.isnotnull("members").alias("readable"),
        F.inline_outer("members"),
    )
    return members.filter(F.isnotnull("member_name") | ~F.col("readable"))


def manifest_columns() -> list[Column | str]:
    """Return the metadata columns of an archive member, including its size and checksum."""
    size = F.length("content").cast("long")
    checksum = F.sha2("content", 256)
    return [
        "job_id",
        "member_name",
        "doc_id",
        "readable",
        size.alias("size_bytes"),
        checksum.alias("sha256"),
    ]


def member_manifest(members: DataFrame) -> DataFrame:
    """Return the metadata of archive members without their content."""
    return members.select(*manifest_columns())


def with_recording(archives: DataFrame, audio_member: str = AUDIO_MEMBER) -> DataFrame:
    """Keep the readable archives that contain a recording and add it as the ``audio`` column."""
    audio = F.get(archive_members("zip_bytes", audio_member), 0)["content"]
    return select_where_not_null(archives, archives.columns, audio, "audio")


def word_gaps(archives: DataFrame) -> DataFrame:
    """Return one row per synthesised word, with the duration of the silence before it."""

    def with_gap(previous: Column, word: Column) -> Column:
        gap = F.try_subtract(
            word["start_ms"], F.when(previous.isNull(), 0).otherwise(previous["end_ms"])
        )
        return word.withField("gap_ms", F.when(gap < 0, 0).otherwise(gap))

    timings = transform_with_previous(
        parse_synthesis_timings("zip_bytes", WORD_MEMBER), with_gap
    )
    words = archives.select(
        "job_id", "doc_id", F.posexplode(timings).alias("word_no", "timing")
    )
    return words.select("job_id", "word_no", "doc_id", "timing.*").withColumnRenamed(
        "text", "word"
    )


def _valid_sentences() -> Column:
    def is_valid(sentence: Column) -> Column:
        return is_not_blank(sentence["text"]) & sentence["start_ms"].between(
            0, sentence["end_ms"]
        )

    return null_if_empty(
        F.filter(parse_synthesis_timings("zip_bytes", SENTENCE_MEMBER), is_valid)
    )


def sentence_subtitles(archives: DataFrame) -> DataFrame:
    """Render an SRT file for each job from its sentences with non-blank text and valid timings."""
    return select_where_not_null(
        archives, ["job_id", "doc_id"], _valid_sentences(), "sentences"
    ).select(
        "job_id",
        "doc_id",
        F.size("sentences").alias("cue_count"),
        render_subtitles("sentences").alias("srt"),
    )


def missing_narration(
    leaflets: DataFrame, responses: DataFrame, archives: DataFrame
) -> DataFrame:
    """Return each leaflet's latest revision if it has no audio yet, with the ``next_action`` needed to get it."""
    is_failed = F.col("outcome") == "failed"
    job_progress = (
        job_outcomes(responses)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(is_failed).alias("failed_jobs"),
            F.max_by(
                "error_code", F.when(is_failed, F.struct("last_polled_at", "job_id"))
            ).alias("last_error_code"),
            F.when(F.count("result_url") > 0, "download")
            .when(F.bool_or(F.col("outcome") == "running"), "wait")
            .otherwise("resubmit")
            .alias("next_action"),
        )
    )
    return (
        last_per_key(leaflets, ["leaflet_code"], REVISION_ORDER, ["doc_id"])
        .join(
            with_recording(archives).select("doc_id").distinct(), "doc_id", "left_anti"
        )
        .join(job_progress, "doc_id", "left")
        .select(
            "doc_id",
            "leaflet_code",
            "next_action",
            "jobs",
            "failed_jobs",
            "last_error_code",
        )
        .fillna({"next_action": "submit", "jobs": 0, "failed_jobs": 0})
    )


def archive_states(archives: DataFrame) -> DataFrame:
    """Return the ``readable`` and ``has_recording`` flags for each archive."""
    recording_count = F.array_size(archive_members("zip_bytes", AUDIO_MEMBER))
    flags = recording_count.isNotNull().alias("readable"), recording_count.eqNullSafe(
        1
    ).alias("has_recording")
    return archives.select("job_id", "doc_id", *flags)


def current_recordings(
    leaflets: DataFrame,
    recordings: DataFrame,
    responses: DataFrame,
    archives: DataFrame,
) -> DataFrame:
    """Return each leaflet's current recording with ``audio`` and ``srt``; ``outdated`` if a newer revision has none.

    Selects by latest revision, breaking ties by latest poll and then highest job id. Selection runs on metadata
    only, so audio is extracted just for the selected recordings.
    """
    revisions = leaflets.select("doc_id", "leaflet_code", "revision", "lang", "voice")
    poll_times = job_outcomes(responses).select("job_id", "last_polled_at")
    candidates = salted_join(
        recordings, revisions, ["doc_id"], "inner", ["job_id"]
    ).join(poll_times, "job_id", "left")
    metadata_cols = ["doc_id", "revision", "lang", "voice", "job_id"]
    current = last_per_key(
        candidates,
        ["leaflet_code"],
        [*REVISION_ORDER, "last_polled_at", "job_id"],
        metadata_cols,
    )
    latest_revisions = last_per_key(
        revisions, ["leaflet_code"], REVISION_ORDER, ["doc_id"]
    ).toDF("leaflet_code", "newest")
    selected = current.join(latest_revisions, "leaflet_code").join(
        archives.select("job_id", "zip_bytes"), "job_id"
    )
    return with_recording(selected).select(
        "leaflet_code",
        *metadata_cols,
        F.sha2("audio", 256).alias("audio_sha256"),
        bind_once(_valid_sentences(), render_subtitles).alias("srt"),
        (F.col("doc_id") != F.col("newest")).alias("outdated"),
        "audio",
    )

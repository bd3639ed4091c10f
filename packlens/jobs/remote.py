"""Jobs that delegate their main work to a caller-supplied remote service.

Calls are slow and costly, so responses are persisted as they arrive and a rerun with the same output requests only
the missing results. A call that fails permanently is returned as a row with its ``error``.
"""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.speech import AUDIO_MEMBER, recognised_words, transcript
from packlens.jobs.inputs import Source, load_table
from packlens.operators.leaflets import list_paragraphs
from packlens.operators.restructuring import (
    PASSAGE_CHARACTERS,
    parse_valid_replies,
    list_passages,
    reassemble_documents,
)
from packlens.operators.rows import named, anti_join_stored, union_all
from packlens.operators.skew import salted_join
from packlens.operators.synthesis import (
    job_outcomes,
    list_members,
    get_pending_requests,
    synthesis_requests,
    with_recording,
)
from packlens.services.calls import (
    DEFAULT_LIMITS,
    CallLimits,
    call_service_in_batches,
    store_responses,
)
from packlens.services.synthesis import SynthesisService
from packlens.sources.documents import write_archive_members
from packlens.sources.filesystem import join
from packlens.sources.scratch import materialize
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

NO_RECORDING_ERROR = "The archive is unreadable or holds no recording"
POLL_TIMEOUT_ERROR = "The job was still running after the last poll"


def _append_poll_log(poll_log: VersionedDataset, replies: DataFrame) -> None:
    """Append status responses to the poll log."""
    poll_id = F.xxhash64("job_id", F.lit(poll_log.next_version()))
    polls_df = replies.select(poll_id, "doc_id", F.localtimestamp(), "reply")
    poll_log.publish(polls_df.toDF("poll_id", "doc_id", "polled_at", "response_json"))


def _poll_until_complete(
    poll_log: VersionedDataset,
    service: SynthesisService,
    poll_seconds: float,
    max_polls: int,
    limits: CallLimits,
) -> None:
    """Poll all running jobs once per iteration, so that no Spark task blocks waiting for a job to finish."""
    is_running = F.col("outcome") == "running"
    running_df = materialize(
        job_outcomes(poll_log.read_all()).filter(is_running).select("job_id", "doc_id")
    )
    for _ in range(max_polls):
        if running_df.isEmpty():
            return
        time.sleep(poll_seconds)
        start_version = poll_log.next_version()
        polls = call_service_in_batches(
            running_df, service.poll, ["job_id"], "string", limits
        )
        store_responses(polls, partial(_append_poll_log, poll_log), ["job_id"])
        finished_df = job_outcomes(poll_log.read_all(since=start_version)).filter(
            ~is_running
        )
        running_df = materialize(anti_join_stored(running_df, finished_df, "job_id"))
    if running_count := running_df.count():
        log.warning(
            "%d jobs are still running after %d polls; run again to pick them up",
            running_count,
            max_polls,
        )


def synthesize_audio(
    spark: SparkSession,
    leaflets: Source,
    output: str,
    service: SynthesisService,
    input_kind: str = "SSML",
    poll_seconds: float = 5,
    max_polls: int = 720,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Submit leaflets for speech synthesis, poll until the jobs finish, and store their audio and timing files.

    Each iteration polls all running jobs once, so no Spark task blocks on a job. ``output`` contains the poll log
    ``responses``, the table ``archives`` and the extracted ``files``. A rerun resumes polling running jobs and retries
    failed ones. Returns each job's outcome and ``audio_bytes``, or the ``error`` from submission, polling or
    download.
    """
    poll_log, archives = (
        VersionedDataset.named(spark, output, name)
        for name in ("responses", "archives")
    )
    requests_df = synthesis_requests(load_table(spark, leaflets, "leaflets")).filter(
        F.col("input_kind") == input_kind
    )
    pending_df = get_pending_requests(
        requests_df, job_outcomes(poll_log.read_all()) if poll_log.exists() else None
    )
    submissions = call_service_in_batches(
        pending_df, service.submit, ["job_id", "request_json"], "string", limits
    )
    unsubmitted_df = store_responses(
        submissions, partial(_append_poll_log, poll_log), ["job_id", "doc_id"]
    )
    _poll_until_complete(poll_log, service, poll_seconds, max_polls, limits)

    outcomes_df = materialize(job_outcomes(poll_log.read_all()))
    to_download_df = anti_join_stored(
        outcomes_df.select("job_id", "doc_id", "result_url").dropna(),
        archives.read_all(),
        "job_id",
    )

    def extract_and_store(batch_df: DataFrame) -> None:
        valid_df = with_recording(
            batch_df.select("job_id", "doc_id", F.col("reply").alias("zip_bytes"))
        )
        # Extract before publishing so that every archive in the table has its files written.
        write_archive_members(list_members(valid_df), join(output, "files"))
        archives.publish(
            valid_df.withColumn("audio_bytes", F.length("audio")).drop("audio")
        )

    downloads = call_service_in_batches(
        to_download_df, service.download, ["result_url"], "binary", limits
    )
    jobs_df = outcomes_df.join(
        store_responses(downloads, extract_and_store, ["job_id"]), "job_id", "left"
    )
    jobs_df = jobs_df.join(
        archives.read_all().select("job_id", "audio_bytes"), "job_id", "left"
    )
    is_missing_audio = (F.col("outcome") == "succeeded") & F.isnull("audio_bytes")
    error = F.coalesce(
        "error",
        F.when(F.col("outcome") == "running", POLL_TIMEOUT_ERROR).when(
            is_missing_audio, NO_RECORDING_ERROR
        ),
    )
    return union_all(
        jobs_df.withColumn("error", error),
        unsubmitted_df.withColumn("outcome", F.lit("unsubmitted")),
    )


def transcribe_audio(
    spark: SparkSession,
    archives: Source,
    output: str,
    recognize: Callable[[bytes], str],
    audio_member: str = AUDIO_MEMBER,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Transcribe the recording in each result archive and return all transcripts stored in ``output``.

    ``recognize`` converts audio to recognition JSON with ``DisplayText`` and timestamped ``NBest`` words. An archive
    that could not be transcribed is returned with its ``error``.
    """
    dataset = VersionedDataset(spark, output)
    pending_df = anti_join_stored(
        load_table(spark, archives, "synthesis_archives"), dataset.read_all(), "job_id"
    )
    recordings_df = with_recording(pending_df, audio_member).select(
        "job_id", "doc_id", "audio"
    )
    transcript_columns = {
        "transcript": transcript(F.col("reply")),
        "word_count": F.coalesce(
            F.array_size(recognised_words(F.col("reply"))), F.lit(0)
        ),
        "result_json": F.col("reply"),
    }
    batches = call_service_in_batches(
        recordings_df, recognize, ["audio"], "string", limits
    )
    columns = ["job_id", "doc_id", *named(transcript_columns)]
    failed_df = store_responses(
        batches, lambda replies: dataset.publish(replies.select(*columns)), ["job_id"]
    )
    stored_df = dataset.read_all()
    untranscribed_df = anti_join_stored(
        pending_df.select("job_id", "doc_id"), stored_df, "job_id"
    ).join(failed_df, "job_id", "left")
    return union_all(stored_df, untranscribed_df.fillna({"error": NO_RECORDING_ERROR}))


def restructure_text(
    spark: SparkSession,
    leaflets: Source,
    output: str,
    complete: Callable[[str], str],
    passage_characters: int = PASSAGE_CHARACTERS,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Use a language model to restore headings and lists, standardise terminology and summarise each leaflet.

    ``complete`` returns the completion for a prompt. Each distinct passage is sent once, and ``output`` caches the
    responses validated as faithful to their passage. Passages without a valid response keep their original text.
    """
    response_cache = VersionedDataset(spark, output)
    passages_df = materialize(
        list_passages(
            list_paragraphs(load_table(spark, leaflets, "leaflets")), passage_characters
        )
    )
    pending_df = anti_join_stored(
        passages_df.select("passage_id", "passage", "prompt").distinct(),
        response_cache.read_all(),
        "passage_id",
    )
    batches = call_service_in_batches(
        pending_df, complete, ["prompt"], "string", limits
    )
    store_responses(
        batches,
        lambda replies: response_cache.publish(parse_valid_replies(replies)),
        ["passage_id"],
    )
    return reassemble_documents(
        salted_join(
            passages_df, response_cache.read_all(), ["passage_id"], "left", ["doc_id"]
        )
    )

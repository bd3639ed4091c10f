"""The jobs that call remote services. Services, keys, addresses and replies are all made up for the tests."""

import json
import sys
import uuid
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from packlens.jobs.remote import (
    NO_RECORDING_ERROR,
    POLL_TIMEOUT_ERROR,
    restructure_text,
    synthesize_audio,
    transcribe_audio,
)
from packlens.operators.restructuring import PROMPT
from packlens.services.calls import CallLimits, RequestRejected, call_service
from packlens.services.synthesis import BatchSynthesisClient
from tests.odd_rows import build_zip
from tests.support import assert_same_rows, create_df, add_row_numbers, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMITS = CallLimits(tasks=2, threads=2, backoff_seconds=0)
ARCHIVE = build_zip(("0001.mp3", b"sound"))


@dataclass
class CallLog:
    """Count calls across Python workers by writing one marker file per call."""

    folder: Path

    def note(self, call_name: str) -> int:
        (self.folder / f"{call_name}.{uuid.uuid4().hex}.call").touch()
        return self.counts()[call_name]

    def counts(self) -> Counter:
        return Counter(
            path.name.partition(".")[0] for path in self.folder.glob("*.call")
        )


@dataclass
class FakeSynthesisService:
    """Fake service that finishes each job on the second poll and fails the first attempt for document 1."""

    calls: CallLog

    def submit(self, job_id, request_json):
        self.calls.note(f"submit {job_id.partition('-')[0]}")
        return json.dumps({"id": job_id, "status": "NotStarted"})

    def poll(self, job_id):
        final_status = (
            "Failed"
            if job_id.startswith("1-") and job_id.endswith("-1")
            else "Succeeded"
        )
        status = "Running" if self.calls.note(job_id) == 1 else final_status
        return json.dumps(
            {
                "id": job_id,
                "status": status,
                "outputs": {"result": f"https://files.example/{job_id}"},
            }
        )

    def download(self, result_url):
        self.calls.note("download")
        return ARCHIVE


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path)


def test_retries_network_failures_but_not_rejections(spark, calls):
    def fake_service(word):
        attempt = calls.note(word)
        if word == "refused":
            raise RequestRejected("no")
        if word == "down" or attempt == 1:
            raise ConnectionError("lost")
        return word.upper()

    words_df = create_df(spark, "word string", [("flaky",), ("down",), ("refused",)])
    assert_same_rows(
        call_service(words_df, fake_service, ["word"], "string", LIMITS),
        [
            ("flaky", "FLAKY", None),
            ("down", None, "ConnectionError: lost"),
            ("refused", None, "RequestRejected: no"),
        ],
    )
    assert calls.counts() == {"flaky": 2, "down": 3, "refused": 1}


def test_synthesis_resumes_running_jobs_and_retries_failed_jobs(
    spark, tmp_path, calls, caplog
):
    leaflets_df = table(
        spark,
        "leaflets",
        add_row_numbers(
            "doc_id", [{"lang": "en-GB", "voice": "A", "html": "Hello"}] * 2
        ),
    )

    def run_synthesis(max_polls):
        options = {"poll_seconds": 0, "max_polls": max_polls, "limits": LIMITS}
        jobs_df = synthesize_audio(
            spark,
            leaflets_df,
            str(tmp_path / "output"),
            FakeSynthesisService(calls),
            **options,
        )
        return jobs_df.select("doc_id", "outcome", "audio_bytes", "error")

    assert_same_rows(
        run_synthesis(max_polls=1),
        [
            (0, "running", None, POLL_TIMEOUT_ERROR),
            (1, "running", None, POLL_TIMEOUT_ERROR),
        ],
    )
    assert "2 jobs are still running" in caplog.text
    first_attempts = [(0, "succeeded", 5, None), (1, "failed", None, None)]
    assert_same_rows(run_synthesis(max_polls=9), first_attempts)
    assert_same_rows(
        run_synthesis(max_polls=9), [*first_attempts, (1, "succeeded", 5, None)]
    )
    assert [
        calls.counts()[call_name] for call_name in ("submit 0", "submit 1", "download")
    ] == [1, 2, 2]
    assert [path.read_bytes() for path in tmp_path.glob("output/files/*/0001.mp3")] == [
        b"sound"
    ] * 2


def test_each_recording_is_transcribed_once(spark, tmp_path, calls):
    def recognize(audio):
        calls.note("recognize")
        return json.dumps(
            {
                "DisplayText": audio.decode(),
                "NBest": [{"Words": [{"Word": "sound", "Offset": 0}]}],
            }
        )

    archives = [
        {"job_id": job_id, "zip_bytes": content}
        for job_id, content in (("a", ARCHIVE), ("b", b""), ("c", ARCHIVE))
    ]
    for input_records in (archives[:2], archives):
        archives_df = table(spark, "synthesis_archives", input_records)
        transcripts_df = transcribe_audio(
            spark, archives_df, str(tmp_path / "output"), recognize, limits=LIMITS
        )
    expected = [
        ("a", "sound", 1, None),
        ("b", None, None, NO_RECORDING_ERROR),
        ("c", "sound", 1, None),
    ]
    assert_same_rows(
        transcripts_df.select("job_id", "transcript", "word_count", "error"), expected
    )
    assert calls.counts() == {"recognize": 2}


def test_rejected_requests_return_error_rows(spark, tmp_path):
    def reject(*_):
        raise RequestRejected("no")

    archives_df = table(
        spark,
        "synthesis_archives",
        [{"job_id": "a", "doc_id": 1, "zip_bytes": ARCHIVE}],
    )
    leaflets_df = table(
        spark,
        "leaflets",
        [{"doc_id": 1, "lang": "en-GB", "voice": "A", "html": "Hello"}],
    )
    service = SimpleNamespace(submit=reject, poll=reject, download=reject)
    for result_df in (
        transcribe_audio(
            spark, archives_df, str(tmp_path / "transcripts"), reject, limits=LIMITS
        ),
        synthesize_audio(
            spark, leaflets_df, str(tmp_path / "audio"), service, limits=LIMITS
        ),
    ):
        assert_same_rows(
            result_df.select("doc_id", "error"), [(1, "RequestRejected: no")]
        )


def test_interrupted_run_preserves_completed_batches(spark, tmp_path, calls):
    def recognize(audio):
        calls.note(audio.decode())
        return json.dumps({"DisplayText": audio.decode()})

    def fail_after_first_batch(audio):
        if (tmp_path / "output").exists():
            raise RuntimeError("stopped on purpose")
        return recognize(audio)

    recordings = [
        {"job_id": name, "zip_bytes": build_zip(("0001.mp3", name))}
        for name in "abcdefgh"
    ]
    archives_df = table(spark, "synthesis_archives", recordings)
    output_path = str(tmp_path / "output")
    two_batch_limits = replace(LIMITS, rows_per_task=2)
    with pytest.raises(PythonException, match="stopped on purpose"):
        transcribe_audio(
            spark,
            archives_df,
            output_path,
            fail_after_first_batch,
            limits=two_batch_limits,
        )
    assert 0 < len(calls.counts()) < 8
    assert (
        transcribe_audio(
            spark, archives_df, output_path, recognize, limits=two_batch_limits
        ).count()
        == 8
    )
    assert calls.counts() == dict.fromkeys("abcdefgh", 1)


def test_discards_completion_missing_a_source_number(spark, tmp_path, calls):
    def complete(prompt):
        passage = prompt.removeprefix(PROMPT)
        calls.note(passage)
        return json.dumps(
            {"markdown": f"## {passage.replace('5', '50')}", "summary": passage.lower()}
        )

    leaflets_df = table(
        spark,
        "leaflets",
        add_row_numbers("doc_id", [{"plain_text": "Dosage\n\nTake 5 ml"}] * 2),
    )
    for _ in range(2):
        result_df = restructure_text(
            spark, leaflets_df, str(tmp_path / "output"), complete, 1, LIMITS
        )
    assert_same_rows(
        result_df,
        [(doc_id, "## Dosage\n\nTake 5 ml", "dosage", 2, 1) for doc_id in (0, 1)],
    )
    assert calls.counts() == {"Dosage": 1, "Take 5 ml": 2}


def make_stub_client(*responses):
    """Return a client stubbed with a sequence of response bodies or HTTP error codes, along with its request log."""
    requests = []

    def send(request):
        requests.append(request)
        if isinstance(response := responses[len(requests) - 1], int):
            raise HTTPError(request.full_url, response, "made up", {}, None)
        return response

    return (
        BatchSynthesisClient("https://speech.example/", "made-up-key", send=send),
        requests,
    )


def test_submit_is_idempotent():
    client, requests = make_stub_client(404, b"created", b"running")
    assert [client.submit("a/b", "é") for _ in range(2)] == ["created", "running"]
    assert [request.method for request in requests] == ["GET", "PUT", "GET"]
    assert requests[1].data == "é".encode()
    assert "/batchsyntheses/a%2Fb?" in requests[1].full_url


def test_api_key_is_sent_only_to_service_endpoint():
    client, requests = make_stub_client(b"{}", b"zip")
    client.poll("a")
    client.download("https://files.example/a")
    assert ["made-up-key" in str(request.header_items()) for request in requests] == [
        True,
        False,
    ]
    assert "made-up-key" not in repr(client)
    with pytest.raises(RequestRejected, match="scheme"):
        BatchSynthesisClient("https://speech.example", "made-up-key").download(
            "file:///made/up"
        )


def test_http_errors_are_classified_by_status_code():
    client, _ = make_stub_client(404, 401, 429)
    assert json.loads(client.poll("expired"))["status"] == "Failed"
    with pytest.raises(RequestRejected, match="401"):
        client.poll("a")
    with pytest.raises(OSError, match="429"):
        client.poll("a")

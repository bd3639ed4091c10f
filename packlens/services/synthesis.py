"""Clients for batch text-to-speech services."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from packlens.services.calls import RequestRejected


class SynthesisService(Protocol):
    """A service that runs synthesis jobs asynchronously. Implementations must be picklable and thread-safe."""

    def submit(self, job_id: str, request_json: str) -> str:
        """Submit a job unless it already exists, and return its status as JSON."""

    def poll(self, job_id: str) -> str:
        """Return a job's status as JSON."""

    def download(self, result_url: str) -> bytes:
        """Return a finished job's zip archive."""


class JobNotFoundError(RequestRejected):
    """The job does not exist or has expired."""


def send_over_https(request: Request, timeout_seconds: float = 120) -> bytes:
    """Send a request and return the response body. Only HTTPS is allowed, since URLs can come from responses."""
    if request.type != "https":
        raise RequestRejected(f"Refusing a URL with the scheme {request.type}")
    with urlopen(request, timeout=timeout_seconds) as response:
        return response.read()


@dataclass(frozen=True)
class BatchSynthesisClient:
    """Client for the Azure AI Speech batch synthesis REST API."""

    endpoint: str
    key: str = field(repr=False)
    api_version: str = "2024-04-01"
    send: Callable[[Request], bytes] = send_over_https

    def _exchange(self, request: Request) -> bytes:
        try:
            return self.send(request)
        except HTTPException as exc:
            raise ConnectionError(repr(exc)) from exc
        except HTTPError as exc:
            if (
                exc.code in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
                or exc.code >= 500
            ):
                raise
            error_class = (
                JobNotFoundError
                if exc.code == HTTPStatus.NOT_FOUND
                else RequestRejected
            )
            raise error_class(f"HTTP {exc.code} {exc.reason}") from exc

    def _job(self, method: str, job_id: str, body: bytes | None = None) -> str:
        url = f"{self.endpoint.rstrip('/')}/texttospeech/batchsyntheses/{quote(job_id, safe='')}"
        request = Request(f"{url}?api-version={self.api_version}", body, method=method)
        request.add_header("Content-Type", "application/json; charset=utf-8")
        request.add_unredirected_header("Ocp-Apim-Subscription-Key", self.key)
        return self._exchange(request).decode()

    def submit(self, job_id: str, request_json: str) -> str:
        """Submit a job idempotently, since a retried task may have created it already."""
        try:
            return self._job("GET", job_id)
        except JobNotFoundError:
            return self._job("PUT", job_id, request_json.encode())

    def poll(self, job_id: str) -> str:
        """Return a job's status. An expired job is reported as failed so that the next run resubmits it."""
        try:
            return self._job("GET", job_id)
        except JobNotFoundError as exc:
            error = {"code": "NotFound", "message": str(exc)}
            return json.dumps(
                {"id": job_id, "status": "Failed", "properties": {"error": error}}
            )

    def download(self, result_url: str) -> bytes:
        """Download a result archive. The API key is omitted because the URL is pre-signed and on another host."""
        return self._exchange(Request(result_url))

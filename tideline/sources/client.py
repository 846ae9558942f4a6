"""The HTTP client that runs inside fetch tasks."""

from __future__ import annotations

import base64
import http.client
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TENANT_HEADER = "Installation"


class HttpResponse(NamedTuple):
    """An HTTP status and body. ``status`` is ``None`` if the connection failed."""

    status: int | None
    body: str | None


class RequestAttempt(NamedTuple):
    """A single request attempt. Field names match the raw response columns."""

    attempt: int
    requested_at: datetime
    elapsed_ms: int
    http_status: int | None
    body: str | None


Transport = Callable[[str, str | None], HttpResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff with at most ``tries`` attempts.

    The delay starts at ``first_delay`` seconds and is multiplied by ``growth`` after each failure.
    """

    tries: int = 7
    first_delay: float = 1
    growth: float = 2

    def __post_init__(self):
        if self.tries < 1:
            raise ValueError("a page needs at least one try")

    @property
    def delays(self) -> list[float]:
        """The backoff delay in seconds after each failed attempt."""
        return [
            self.first_delay * self.growth**failures for failures in range(self.tries)
        ]

    def attempts(
        self,
        send_request: Callable[[], HttpResponse],
        sleep: Callable[[float], None] = time.sleep,
    ) -> Iterator[RequestAttempt]:
        """Call ``send_request`` until it returns 200 or retries run out, yielding every attempt.

        The backoff also applies after the final failure, because the connection's next request
        would hit the same overloaded server.
        """
        for attempt, delay in enumerate(self.delays, start=1):
            requested_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.monotonic()
            response = send_request()
            yield RequestAttempt(
                attempt,
                requested_at,
                int((time.monotonic() - start_time) * 1000),
                *response,
            )
            if response.status == 200:
                return
            sleep(delay)


@dataclass(frozen=True)
class HttpTransport:
    """Send GET requests with basic authentication.

    Credentials are read from the environment of the process that sends the request, so they are
    never serialized into a query plan or a task.
    """

    base_url: str
    user_variable: str = "TIDELINE_API_USER"
    password_variable: str = "TIDELINE_API_PASSWORD"
    timeout_seconds: float = 300

    def __call__(self, path: str, tenant: str | None) -> HttpResponse:
        try:
            with self._open(self.request(path, tenant)) as response:
                return HttpResponse(
                    response.status, response.read().decode("utf-8-sig", "replace")
                )
        except (OSError, http.client.HTTPException):
            return HttpResponse(None, None)

    def request(self, path: str, tenant: str | None) -> urllib.request.Request:
        url = self.base_url.rstrip("/") + urllib.parse.quote(path, safe="/?&=$'():,")
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if tenant is not None:
            request.add_header(TENANT_HEADER, tenant)
        if self.user_variable in os.environ:
            credentials = (
                f"{os.environ[self.user_variable]}:{os.environ[self.password_variable]}"
            )
            token = base64.b64encode(credentials.encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request

    def _open(self, request: urllib.request.Request):
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            return http_error


def fetch_batches(
    transport: Transport,
    policy: RetryPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send a task's requests sequentially, yielding each response to Spark as it arrives."""
    for batch in batches:
        for request in batch.to_pylist():
            for attempt in policy.attempts(
                partial(transport, request["request_path"], request["tenant"])
            ):
                yield pa.RecordBatch.from_pylist(
                    [{**request, **attempt._asdict()}], schema
                )

"""Tests for planning and sending API requests and landing the responses."""

import io
import urllib.error
from unittest import mock

import pytest

from tests.fake_api import FakeApi
from tests.support import RUN_AT
from tideline.plans.landing import ApiConfig, land_tenant_list
from tideline.sources.client import HttpTransport, HttpResponse, RetryPolicy
from tideline.sources.requests import plan_requests, request_path
from tideline.spec import api_entity

NO_DELAY_RETRY_POLICY = RetryPolicy(first_delay=0)
BILLS = api_entity("Bills")


def test_retries_with_exponential_backoff():
    send = mock.Mock(
        side_effect=[
            HttpResponse(500, ""),
            HttpResponse(None, None),
            HttpResponse(200, "{}"),
        ]
    )
    delays = []
    attempts = list(RetryPolicy().attempts(send, delays.append))
    assert [(result.attempt, result.http_status) for result in attempts] == [
        (1, 500),
        (2, None),
        (3, 200),
    ]
    assert delays == [1, 2]


def test_stops_retrying_after_seven_failures():
    send = mock.Mock(return_value=HttpResponse(503, ""))
    delays = []
    list(RetryPolicy().attempts(send, delays.append))
    assert (send.call_count, sum(delays)) == (7, 127)


def test_request_encodes_url_and_sets_tenant_and_auth_headers(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("TIDELINE_API_USER", "a")
    monkeypatch.setenv("TIDELINE_API_PASSWORD", "b")
    request = HttpTransport("https://api.invalid/").request(
        "/v2/Bills?$filter=A eq null", "north"
    )
    assert request.full_url == "https://api.invalid/v2/Bills?$filter=A%20eq%20null"
    assert request.get_header("Installation") == "north"
    assert request.unredirected_hdrs == {"Authorization": "Basic YTpi"}


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            HttpResponse(429, "slow down"),
        ),
        (TimeoutError(), HttpResponse(None, None)),
    ],
)
def test_http_errors_and_timeouts_are_returned_as_responses(failure, reply):
    with mock.patch("urllib.request.urlopen", side_effect=failure):
        assert HttpTransport("https://api.invalid")("/", None) == reply


def test_empty_tenant_list_raises(warehouse):
    with pytest.raises(RuntimeError, match="no tenants"):
        land_tenant_list(
            ApiConfig(FakeApi({}), NO_DELAY_RETRY_POLICY), warehouse, "TEST", RUN_AT
        )

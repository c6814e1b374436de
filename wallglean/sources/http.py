"""HTTP requests from executors, subject to a cluster-wide rate limit."""

from __future__ import annotations

import http.client
import time
from collections.abc import Callable
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from urllib.parse import SplitResult, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 5
MAX_OPEN_HOSTS = 32

_CONNECTION_TYPES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}


@dataclass(frozen=True)
class HttpResponse:
    """An HTTP response and its Retry-After delay in seconds. `status` is None if the host was unreachable."""

    status: int | None = None
    content_type: str | None = None
    body: bytes | None = None
    retry_after: float = 0
    is_too_large: bool = False


# Sends one GET request, given the URL and a timeout in seconds.
Transport = Callable[[str, float], HttpResponse]


class HttpClient:
    """The default transport. Each task gets its own copy, which pools one keep-alive connection per host.

    URLs come from scraped data, so non-HTTP(S) schemes are treated as unreachable and a download is aborted as soon as
    the body exceeds `max_body_bytes`.
    """

    def __init__(self, max_body_bytes: int = 32 << 20):
        self._max_body_bytes = max_body_bytes
        self._idle: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        try:
            for _ in range(MAX_REDIRECTS + 1):
                response, location = self._get(urlsplit(url), timeout)
                if response.status not in REDIRECT_STATUSES or not location:
                    break
                url = urljoin(url, location)
            return response
        except (OSError, ValueError, http.client.HTTPException):
            return HttpResponse()

    def _get(self, url: SplitResult, timeout: float) -> tuple[HttpResponse, str | None]:
        if idle_connection := self._idle.pop(url[:2], None):
            # The host may close an idle connection at any time, so retry on a new one instead of failing the request.
            with suppress(ConnectionError):
                return self._exchange(idle_connection, url)
        return self._exchange(_connect(url, timeout), url)

    def _exchange(
        self, connection: http.client.HTTPConnection, url: SplitResult
    ) -> tuple[HttpResponse, str | None]:
        with ExitStack() as cleanup:
            cleanup.callback(connection.close)
            target = (url.path or "/") + (f"?{url.query}" if url.query else "")
            connection.request("GET", target, headers={"User-Agent": "wallglean"})
            response = connection.getresponse()
            body = response.read(self._max_body_bytes + 1)
            is_too_large = len(body) > self._max_body_bytes
            if not is_too_large:
                if response.length:
                    raise http.client.IncompleteRead(body, response.length)
                cleanup.pop_all()
                self._keep(url, connection)
        headers = response.headers
        content = None if is_too_large else body
        retry_after = _parse_retry_after(headers["Retry-After"])
        return (
            HttpResponse(
                response.status,
                headers["Content-Type"],
                content,
                retry_after,
                is_too_large,
            ),
            headers["Location"],
        )

    def _keep(self, url: SplitResult, connection: http.client.HTTPConnection) -> None:
        self._idle[url[:2]] = connection
        if len(self._idle) > MAX_OPEN_HOSTS:
            self._idle.pop(next(iter(self._idle))).close()


def _connect(url: SplitResult, timeout: float) -> http.client.HTTPConnection:
    """Create a connection to the host of `url`, using the environment's proxy if one is configured."""
    if url.scheme not in _CONNECTION_TYPES or not url.hostname:
        raise ValueError(f"{url.geturl()!r} is not a web address")
    proxy = None if proxy_bypass(url.hostname) else getproxies().get(url.scheme)
    first_hop = urlsplit(proxy) if proxy else url
    connection = _CONNECTION_TYPES[url.scheme](first_hop.netloc, timeout=timeout)
    if proxy:
        connection.set_tunnel(url.netloc)
    return connection


def _parse_retry_after(retry_after: str | None) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after and retry_after.isdecimal():
        return int(retry_after)
    try:
        return max(
            (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds(), 0
        )
    except (TypeError, ValueError):
        return 0


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit, timeout and retry settings for a remote service.

    Requests are distributed across exactly `connections` tasks, each limited to its share of `requests_per_second`,
    so the limit holds for any number of executors. Keep speculative execution disabled, as it would exceed the limit.
    """

    requests_per_second: float = 20.0
    connections: int = 4
    timeout_seconds: float = 30.0
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    max_pause_seconds: float = 300.0
    transport: Transport = HttpClient()

    def __post_init__(self) -> None:
        if (
            min(
                self.requests_per_second,
                self.connections,
                self.timeout_seconds,
                self.max_attempts,
            )
            <= 0
        ):
            raise ValueError(
                "the rate, connections, timeout and attempts must all be positive"
            )


class RateLimitedConnection:
    """Enforces one task's share of the `RequestPolicy` rate limit."""

    def __init__(self, policy: RequestPolicy):
        self._policy = policy
        self._free_at = time.monotonic()

    def wait_for_turn(self, attempt: int) -> None:
        """Block until the rate limit allows a request, with exponential backoff on retries."""
        policy = self._policy
        backoff = policy.backoff_seconds * 2 ** (attempt - 2) if attempt > 1 else 0
        delay = max(self._free_at - time.monotonic(), backoff)
        if delay > 0:
            time.sleep(delay)
        self._free_at = (
            time.monotonic() + policy.connections / policy.requests_per_second
        )

    def get(self, url: str) -> HttpResponse:
        """Send a GET request. A Retry-After header delays the next request, up to `max_pause_seconds`."""
        response = self._policy.transport(url, self._policy.timeout_seconds)
        self._free_at = max(
            self._free_at,
            time.monotonic()
            + min(response.retry_after, self._policy.max_pause_seconds),
        )
        return response

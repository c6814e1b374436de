"""Client for the paginated wall API."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path
from typing import Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wallglean.operators.pages import TOKEN_EXPIRED
from wallglean.schemas import WALL_PAGES_SCHEMA, pick, struct_of
from wallglean.sources.http import RateLimitedConnection, RequestPolicy

PAGE_REQUESTS_SCHEMA = pick(WALL_PAGES_SCHEMA, "domain", "page_offset", "page_size")

# One row per attempt, in chronological order for each request.
PAGE_RESPONSES_SCHEMA = struct_of(
    PAGE_REQUESTS_SCHEMA, pick(WALL_PAGES_SCHEMA, "fetched_at", "body")
)

# One request every two seconds, from one connection.
DEFAULT_REQUEST_POLICY = RequestPolicy(requests_per_second=0.5, connections=1)


class WallService(Protocol):
    """Interface for fetching pages. The crawler archives responses about every `requests_per_commit` requests."""

    requests_per_commit: int

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return `PAGE_RESPONSES_SCHEMA` rows for `PAGE_REQUESTS_SCHEMA` rows. Every evaluation sends the requests."""


@dataclass(frozen=True)
class TokenFile:
    """A token source that reads a file on the executor, such as a mounted secret that is rotated externally."""

    path: str

    def __call__(self) -> str:
        return Path(self.path).read_text().strip()


@dataclass(frozen=True)
class LiveWallService:
    """Fetches pages from `endpoint` on the executors, adding `parameters` to every request.

    `token_source` handles authentication and returns an access token. Each task calls it at startup and whenever the
    service reports that the token has expired. Tokens are never archived.
    """

    endpoint: str
    token_source: Callable[[], str]
    parameters: Mapping[str, str] = field(default_factory=dict)
    policy: RequestPolicy = DEFAULT_REQUEST_POLICY
    commit_seconds: float = 600

    @property
    def requests_per_commit(self) -> int:
        """The number of requests the rate limit allows in `commit_seconds`, which bounds the work lost on failure."""
        return math.ceil(self.policy.requests_per_second * self.commit_seconds)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        partitioned_df = requests_df.select(PAGE_REQUESTS_SCHEMA.names).repartition(
            self.policy.connections, "domain", "page_offset"
        )
        return partitioned_df.mapInArrow(self._request_pages, PAGE_RESPONSES_SCHEMA)

    def _request_pages(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        connection = RateLimitedConnection(self.policy)
        schema = to_arrow_schema(PAGE_RESPONSES_SCHEMA)
        token = None
        for request in (row for batch in batches for row in batch.to_pylist()):
            for attempt in range(1, self.policy.max_attempts + 1):
                token = token or self.token_source()
                connection.wait_for_turn(attempt)
                content = connection.get(self._url(request, token)).body
                body = None if content is None else content.decode(errors="replace")
                yield pa.RecordBatch.from_pylist(
                    [{**request, "fetched_at": datetime.now(UTC), "body": body}], schema
                )
                if _has_items(body):
                    break
                if TOKEN_EXPIRED in (body or ""):
                    token = None

    def _url(self, request: dict, token: str) -> str:
        page_params = {
            "domain": request["domain"],
            "offset": request["page_offset"],
            "count": request["page_size"],
        }
        return f"{self.endpoint}?{urlencode({**self.parameters, **page_params, 'access_token': token})}"


def _has_items(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body)["response"]["items"], list)
    except (ValueError, TypeError, KeyError):
        return False

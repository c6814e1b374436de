"""Image fetchers that download from remote hosts or replay archived responses."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wallglean.functions.files import (
    JPEG_END_MARKER,
    JPEG_START_MARKER,
    has_bytes,
    is_sound,
)
from wallglean.operators.keyed import sift
from wallglean.schemas import IMAGE_RESPONSES_SCHEMA
from wallglean.scratch import iter_chunks, staged
from wallglean.sources.http import HttpResponse, RateLimitedConnection, RequestPolicy
from wallglean.sources.tables import Table, new_batch_name

HTTP_OK = 200

# These statuses mean the image does not exist, so retrying will not help.
NON_RETRYABLE_STATUSES = (404, 410)

# Maximum links per output Arrow batch, to bound worker memory usage.
LINKS_PER_BATCH = 64


class Hosts(Protocol):
    """Interface used by the download jobs to fetch images."""

    def answers(self, links_df: DataFrame, sound_only: bool = False) -> DataFrame:
        """Return `IMAGE_RESPONSES_SCHEMA` rows for each distinct link. Rereading the result sends no requests."""


def is_success(sound_only: bool = False) -> Column:
    """Check for status 200 and a non-empty body. With `sound_only`, the body must be a complete JPEG file."""
    is_valid_body = is_sound if sound_only else has_bytes
    return (col("status") == HTTP_OK) & is_valid_body(col("body"))


@contextmanager
def downloaded(
    hosts: Hosts, requests: DataFrame, sound_only: bool = False
) -> Iterator[DataFrame]:
    """Fetch each distinct `link` in `requests` and stage the successful responses for the `with` block."""
    responses_df = hosts.answers(requests.select("link"), sound_only)
    with staged(
        responses_df.where(is_success(sound_only)).select("link", "attempt", "body")
    ) as successful_df:
        yield successful_df


@dataclass(frozen=True)
class RecordedHosts:
    """Replays archived responses, such as those recorded by `LiveHosts`, to rebuild a store offline."""

    responses: DataFrame
    max_attempts: int = RequestPolicy.max_attempts

    def answers(self, links_df: DataFrame, sound_only: bool = False) -> DataFrame:
        return sift(
            self.responses.where(col("attempt") <= self.max_attempts),
            links_df,
            ["link"],
        )


@dataclass(frozen=True)
class LiveHosts:
    """Downloads images and appends every attempt, including failures, to `archive`.

    Downstream steps read from the archive, so reusing the responses sends no requests. Responses are committed in
    chunks of about `links_per_task` links per connection, which limits the downloads repeated after executor loss.
    """

    archive: Table
    policy: RequestPolicy = RequestPolicy()
    links_per_task: int = 10_000

    def answers(self, links_df: DataFrame, sound_only: bool = False) -> DataFrame:
        fetch_partition = partial(_fetch_links, self.policy, sound_only)
        connections = self.policy.connections
        batches = []
        for chunk_df in iter_chunks(
            links_df.select("link").distinct(), connections * self.links_per_task
        ):
            batch_name = new_batch_name()
            if self.archive.append(
                chunk_df.repartition(connections, "link").mapInArrow(
                    fetch_partition, IMAGE_RESPONSES_SCHEMA
                ),
                batch_name,
            ):
                batches.append(batch_name)
        return self.archive.read(batches)


def _is_terminal_response(response: HttpResponse, sound_only: bool) -> bool:
    if response.status != HTTP_OK or not response.body:
        return response.status in NON_RETRYABLE_STATUSES or response.is_too_large
    return not sound_only or (
        response.body.startswith(JPEG_START_MARKER)
        and response.body.endswith(JPEG_END_MARKER)
    )


def _fetch_links(
    policy: RequestPolicy, sound_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    connection = RateLimitedConnection(policy)
    schema = to_arrow_schema(IMAGE_RESPONSES_SCHEMA)

    def fetch_with_retries(link: str) -> Iterator[dict]:
        for attempt in range(1, policy.max_attempts + 1):
            connection.wait_for_turn(attempt)
            requested_at = datetime.now(UTC)
            start_time = time.monotonic()
            response = connection.get(link)
            timing = {
                "requested_at": requested_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            }
            yield {"link": link, "attempt": attempt, **timing, **vars(response)}
            if _is_terminal_response(response, sound_only):
                return

    for batch in batches:
        for start in range(0, batch.num_rows, LINKS_PER_BATCH):
            links = batch["link"].slice(start, LINKS_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for link in links for row in fetch_with_retries(link)], schema
            )

"""Tests for image downloads and image store integrity. The corrupt files are synthetic."""

import hashlib
import io
import socket
from collections import Counter
from dataclasses import replace
from statistics import median
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    read_files_recursively,
    create_dataframe,
    make_image_file,
    make_jpeg,
    link,
    queued,
    response,
    values,
)
from wallglean.jobs.fetch import fetch_images, merge_layouts, resume_fetch
from wallglean.jobs.image_collection import ImageCollection
from wallglean.operators.downloads import select_image_files, with_download_outcomes
from wallglean.schemas import IMAGE_RESPONSES_SCHEMA, MANIFEST_SCHEMA
from wallglean.sources import http
from wallglean.sources.hosts import LiveHosts, RecordedHosts
from wallglean.sources.http import (
    HttpResponse,
    RateLimitedConnection,
    HttpClient,
    RequestPolicy,
)
from wallglean.sources.image_store import ImageStore
from wallglean.sources.tables import Table


@pytest.fixture
def images(spark, tmp_path):
    return ImageStore(spark, f"{tmp_path}/image store")


@pytest.fixture
def stored_files(tmp_path):
    return lambda: read_files_recursively(tmp_path / "image store")


@pytest.fixture
def live_hosts(spark, tmp_path):
    """Return a factory for fetchers whose stub transport returns each URL's responses in order."""

    def make_fetcher(
        responses_by_url: dict[str, list[HttpResponse]],
        requests_per_second: float = 1e6,
    ) -> LiveHosts:
        request_counts = Counter()

        def transport(url: str, timeout: float) -> HttpResponse:
            request_counts[url] += 1
            return responses_by_url[url][request_counts[url] - 1]

        policy = RequestPolicy(
            requests_per_second, connections=2, backoff_seconds=0, transport=transport
        )
        return LiveHosts(
            Table(spark, f"{tmp_path}/responses", IMAGE_RESPONSES_SCHEMA), policy
        )

    return make_fetcher


def ok(body: bytes) -> HttpResponse:
    return HttpResponse(200, "image/jpeg", body)


def test_fetch_writes_one_file_and_status_per_image(
    spark, images, stored_files, tmp_path
):
    manifest_rows = [
        queued(1, 1),
        queued(1, 1),
        queued(2, 1, link=link(1, "new")),
        queued(3, 1, link="dead"),
    ]
    manifest_rows += [
        queued(1, 1, "50% живопись"),
        queued(1, 1, "../photo"),
        queued(1, 2),
        queued(1, 3),
    ]
    responses = [
        response(link(1)),
        response(link(1, "new"), 1, 503),
        response(link(1, "new"), 3),
    ]
    responses += [response(link(2), status=404), response(link(3), 4)]
    fetcher = RecordedHosts(create_dataframe(spark, "image_responses", responses))
    status_table = Table(spark, f"{tmp_path}/statuses")
    expected = {
        "50% живопись_2/img_1.jpg": make_jpeg(link(1)),
        "photo_2/img_1.jpg": make_jpeg(link(1, "new")),
    }
    for _ in range(2):
        result_df = fetch_images(
            create_dataframe(spark, "manifest_rows", manifest_rows),
            fetcher,
            images,
            status_table,
        )
        assert stored_files() == expected
    assert values(result_df.filter("path IS NULL"), "id", "status") == [
        (1, "rejected"),
        (2, "failed"),
        (3, "failed"),
    ]
    digests = [
        (path, hashlib.md5(content).hexdigest()) for path, content in expected.items()
    ]
    assert values(result_df.filter("status = 'stored'"), "path", "md5") == digests


def test_retries_are_bounded_and_every_attempt_is_archived(
    spark, images, stored_files, live_hosts, tmp_path
):
    responses_by_url = {
        link(1): [HttpResponse(), HttpResponse(429), ok(b"third")],
        link(2): [HttpResponse(404)],
        link(3): [ok(b"")] * 3,
    }
    fetcher = live_hosts(responses_by_url)
    manifest_rows = [queued(1, 1), queued(2, 1, "painting"), queued(1, 2), queued(1, 3)]
    fetch_images(
        create_dataframe(spark, "manifest_rows", manifest_rows),
        fetcher,
        images,
        Table(spark, f"{tmp_path}/statuses"),
    )
    assert stored_files() == {
        "photo_2/img_1.jpg": b"third",
        "painting_2/img_1.jpg": b"third",
    }
    assert Counter(values(fetcher.archive.read(), "link")) == {
        url: len(responses) for url, responses in responses_by_url.items()
    }


def test_each_url_is_requested_in_exactly_one_batch(spark, live_hosts):
    fetcher = replace(
        live_hosts({link(photo_id): [ok(b"x")] for photo_id in range(30)}),
        links_per_task=5,
    )
    responses_df = fetcher.answers(
        create_dataframe(
            spark, "manifest_rows", (queued(1, photo_id) for photo_id in range(30))
        )
    )
    assert values(responses_df, "link") == sorted(map(link, range(30)))
    assert len(fetcher.archive.batches()) == 3


def test_unwritable_store_fails_before_any_download(spark, live_hosts, tmp_path):
    (tmp_path / "file").write_text("in the way")
    fetcher = live_hosts({})
    image_store = ImageStore(spark, f"{tmp_path}/file/images")
    with pytest.raises(OSError, match="cannot write images"):
        fetch_images(
            create_dataframe(spark, "manifest_rows", [queued(1, 1)]),
            fetcher,
            image_store,
            Table(spark, f"{tmp_path}/statuses"),
        )
    assert not fetcher.archive.exists()


def test_label_rejected_by_filesystem_does_not_fail_other_images(
    spark, images, stored_files, tmp_path
):
    manifest_df = create_dataframe(
        spark,
        "manifest_rows",
        [queued(1, 1, "ж" * 130), queued(1, 2, "a\0b"), queued(1, 3)],
    )
    fetcher = RecordedHosts(
        create_dataframe(
            spark,
            "image_responses",
            (response(link(photo_id)) for photo_id in (1, 2, 3)),
        )
    )
    statuses_df = fetch_images(
        manifest_df, fetcher, images, Table(spark, f"{tmp_path}/statuses")
    )
    assert values(statuses_df, "id", "status") == [
        (1, "failed"),
        (2, "failed"),
        (3, "stored"),
    ]
    assert list(stored_files()) == ["photo_2/img_3.jpg"]
    resumed_df = resume_fetch(
        manifest_df,
        images.files_of(manifest_df),
        fetcher,
        images,
        Table(spark, f"{tmp_path}/retries"),
    )
    assert values(resumed_df, "id", "action") == [
        (1, "failed"),
        (2, "failed"),
        (3, "skipped"),
    ]

    collection = ImageCollection(spark, f"{tmp_path}/collection")
    collection.add(manifest_df, fetcher, "first")
    assert values(collection.failures.read(), "id", "status") == [
        (1, "failed"),
        (2, "failed"),
    ]
    assert values(collection.stored_images(), "id") == [3]


def test_store_failure_during_write_fails_job(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    files_df = create_dataframe(
        spark, "image_files", [make_image_file("photo_2/img_1.jpg", make_jpeg(1))]
    )
    with pytest.raises(PythonException, match="cannot write images"):
        ImageStore(spark, f"{tmp_path}/file/images").write(files_df).collect()


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_files_are_balanced_across_partitions_despite_url_skew(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    manifest_df = create_dataframe(
        spark,
        "manifest_rows",
        (queued(1, n, link=link(n * (n % 2))) for n in range(6000)),
    )
    successes_df = create_dataframe(
        spark, "image_responses", (response(link(photo_id)) for photo_id in range(6000))
    )
    files_df = select_image_files(
        with_download_outcomes(manifest_df, successes_df), successes_df
    )
    partition_sizes = Counter(
        values(files_df.select(spark_partition_id().alias("task")), "task")
    )
    assert (len(partition_sizes), partition_sizes.total()) == (8, 6000)
    assert max(partition_sizes.values()) < 2 * median(partition_sizes.values())


def test_file_reads_are_distributed_across_partitions(spark, images):
    paths_df = spark.range(99).selectExpr("string(id) AS path").distinct()
    assert images.describe(paths_df).rdd.getNumPartitions() == 8


def test_store_round_trips_labels_with_special_characters(spark, images):
    files = [
        make_image_file(f"{label}_2/img_1.jpg", make_jpeg(label))
        for label in ("50% a", "photo", "живопись")
    ]
    images.save(
        create_dataframe(
            spark, "image_files", [*files, make_image_file("photo_2/img_2.jpg", b"")]
        )
    )
    expected = sorted(
        [(file["path"], file["content"]) for file in files]
        + [("photo_2/img_2.jpg", b"")]
    )
    assert values(images.read(), "path", "content") == expected


def test_store_rejects_path_traversal(spark, images, tmp_path):
    with pytest.raises(PythonException, match="outside the image store"):
        images.save(
            create_dataframe(
                spark, "image_files", [make_image_file("../escaped.jpg", make_jpeg(1))]
            )
        )
    assert read_files_recursively(tmp_path) == {}


def test_resume_fetches_only_missing_or_corrupt_images(
    spark, images, stored_files, live_hosts, tmp_path
):
    existing_files = [
        make_image_file("photo_2/img_1.jpg", make_jpeg("kept")),
        make_image_file("photo_2/img_2.jpg", b"<html>"),
    ]
    images.save(create_dataframe(spark, "image_files", existing_files))
    fetcher = live_hosts(
        {
            link(2): [ok(b"<html>"), ok(make_jpeg(2))],
            link(3): [ok(make_jpeg(3))],
            link(4): [HttpResponse(404)],
        }
    )
    manifest_df = create_dataframe(
        spark, "manifest_rows", (queued(1, photo_id) for photo_id in (1, 2, 3, 4))
    )
    retry_table = Table(spark, f"{tmp_path}/retries", MANIFEST_SCHEMA)
    for expected_actions in (
        ["skipped", "repaired", "fetched", "failed"],
        ["skipped", "skipped", "skipped", "failed"],
    ):
        result_df = resume_fetch(
            manifest_df, images.files_of(manifest_df), fetcher, images, retry_table
        )
        assert values(result_df, "id", "action") == list(enumerate(expected_actions, 1))
    assert stored_files() == {
        f"photo_2/img_{n}.jpg": make_jpeg(marker)
        for n, marker in ((1, "kept"), (2, 2), (3, 3))
    }
    assert values(retry_table.read(), "id") == [4]
    assert Counter(values(fetcher.archive.read(), "link")) == {
        link(2): 2,
        link(3): 1,
        link(4): 2,
    }


def test_merge_layouts_accounts_for_every_file(spark, images, stored_files, tmp_path):
    files = [
        make_image_file("photo/img_1.jpg", make_jpeg("newest sound"), 5),
        make_image_file("photo_2/img_1.jpg", make_jpeg("older"), 1),
        make_image_file("photo_2/img_01.jpg", b"", 9),
        make_image_file("notes.txt", make_jpeg("stray")),
    ]
    skipped_table = Table(spark, f"{tmp_path}/left")
    for _ in range(2):
        merge_layouts(
            create_dataframe(spark, "image_files", files), images, skipped_table
        )
        assert stored_files() == {"photo_2/img_1.jpg": make_jpeg("newest sound")}
    assert values(skipped_table.read(), "reason") == ["empty", "stray", "superseded"]


def test_rate_limit_is_enforced_across_tasks(spark, live_hosts):
    fetcher = live_hosts(
        {link(photo_id): [ok(b"x")] for photo_id in range(22)}, requests_per_second=20
    )
    responses_df = fetcher.answers(
        create_dataframe(
            spark, "manifest_rows", (queued(1, photo_id) for photo_id in range(22))
        )
    )
    request_times = values(responses_df, "requested_at")
    assert (request_times[-1] - request_times[0]).total_seconds() >= 0.99


def test_connection_respects_per_connection_rate_limit_and_backs_off(monkeypatch):
    class FakeClock:
        now = 0.0

        def monotonic(self) -> float:
            return self.now

        def sleep(self, seconds: float) -> None:
            self.now += seconds

    monkeypatch.setattr(http, "time", FakeClock())
    connection = RateLimitedConnection(
        RequestPolicy(requests_per_second=8, connections=4, backoff_seconds=2)
    )
    request_times = []
    for attempt in (1, 1, 2, 3, 1):
        connection.wait_for_turn(attempt)
        request_times.append(http.time.now)
    assert request_times == [0, 0.5, 2.5, 6.5, 7]

    throttled_connection = RateLimitedConnection(
        RequestPolicy(transport=lambda url, timeout: HttpResponse(429, retry_after=60))
    )
    throttled_connection.get(link(1))
    throttled_connection.wait_for_turn(2)
    assert http.time.now == 67


@pytest.fixture
def wire(monkeypatch):
    """Return a helper that mocks sockets to replay canned responses and returns the `create_connection` mock."""

    def mock_responses(*raw_responses: str) -> Mock:
        streams = [
            io.BytesIO(raw_response.replace("|", "\r\n").encode())
            for raw_response in raw_responses
        ]
        mock_connect = Mock(return_value=Mock(makefile=Mock(side_effect=streams)))
        monkeypatch.setattr(socket, "create_connection", mock_connect)
        monkeypatch.setattr(http, "getproxies", dict)
        return mock_connect

    return mock_responses


def test_client_follows_redirects_and_reuses_connection_until_closed(wire):
    image_response = "HTTP/1.1 200 OK|Content-Type: image/jpeg|Content-Length: 2||ab"
    redirect_response = "HTTP/1.1 302 Found|Location: /b.jpg|Content-Length: 0||"
    throttled_response = (
        "HTTP/1.1 429 Busy|Retry-After: 7|Transfer-Encoding: chunked||1|x|0||"
    )
    mock_connect = wire(
        redirect_response, image_response, throttled_response, "", image_response
    )
    client = HttpClient()
    assert [client("http://img.example/a.jpg", 1) for _ in range(2)] == [
        ok(b"ab"),
        HttpResponse(429, None, b"x", 7),
    ]
    assert mock_connect.call_count == 1
    assert client("http://img.example/a.jpg", 1) == ok(b"ab")
    assert mock_connect.call_count == 2


def test_client_rejects_oversized_and_truncated_bodies(wire):
    wire(f"HTTP/1.1 200 OK||{'x' * 99}", "HTTP/1.1 200 OK|Content-Length: 9||abc")
    client = HttpClient(max_body_bytes=10)
    assert [client("http://img.example/a.jpg", 1) for _ in range(2)] == [
        HttpResponse(200, is_too_large=True),
        HttpResponse(),
    ]


@pytest.mark.parametrize("url", [f"file://{__file__}", "junk", "", "http://"])
def test_invalid_http_url_is_treated_as_unreachable(url):
    assert HttpClient()(url, timeout=1) == HttpResponse()

"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from wallglean.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("wallglean-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the exported tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crashing_at(monkeypatch):
    """`with crashing_at(target, "method")` patches the method to raise and expects the block to fail with that error."""

    def raise_error(*args, **kwargs):
        raise RuntimeError("crash staged by the test")

    @contextmanager
    def inject_failure(target: object, method_name: str):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crash staged by the test"
        ):
            patch.setattr(target, method_name, raise_error)
            yield

    return inject_failure

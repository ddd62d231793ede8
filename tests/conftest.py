"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from modelmill.session import build_session
from modelmill.sources.results import Results
from tests.awkward_tables import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_corrupted_copy(data_dir, folder)
    return folder


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, str(tmp_path / "results"))


@pytest.fixture
def session_setting(spark):
    """Override SQL settings for the duration of one test."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    """Parametrize a test over the standard tables and their corrupted copy."""
    return request.getfixturevalue(request.param)

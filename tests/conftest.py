"""Shared Spark session and data store fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from feedgauge.session import get_session
from tests.awkward_store import write_edge_case_store
from tests.builders import write_store


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Limit UI history, which would fill the default heap over the suite's thousands of queries.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "200",
    }
    session = get_session("feedgauge-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_store() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_edge_case_store(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stores(
    spark, sample_store, awkward_store, empty_store
) -> dict[str, tuple[SparkSession, str]]:
    """Pair each store with a session. Automatic broadcast joins are off for the edge-case store."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {
        "sample": (spark, sample_store),
        "awkward": (no_broadcast_session, awkward_store),
        "empty": (spark, empty_store),
    }


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def interrupt(monkeypatch) -> Callable:
    """Patch a function to raise ``Interrupted`` on the first call whose args satisfy ``when``."""

    def inject_failure(
        target, name: str, when: Callable[..., bool] = lambda *args: True
    ) -> None:
        original = getattr(target, name)

        def fail_once(*args, **kwargs):
            if when(*args):
                monkeypatch.setattr(target, name, original)
                raise Interrupted(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure

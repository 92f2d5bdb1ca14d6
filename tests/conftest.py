"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
import sys

import pytest
from hypothesis import HealthCheck, Phase, settings

from hopyard.session import CHECKPOINT_DIR_CONF, build_session
from hopyard.sources.lake import Lake
from tests.building import generate_edge_case_tables, write_extracts

# Each example triggers Spark jobs, so use a few examples with many rows and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Reduce the overhead that dominates small jobs: compiling code and spawning chmod for each file.
_SMALL_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hopyard-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_SMALL_JOB_JVM_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_extracts() -> str:
    """Return the path to realistic extracts covering about a thousand breweries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the extracts sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_extracts(tmp_path_factory) -> str:
    """Return the path to small extracts in which nearly every row is an edge case."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    """Return the path to extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def extracts(request) -> str:
    """Parametrize a test over the sample, edge-case and empty extracts."""
    return request.getfixturevalue(f"{request.param}_extracts")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))

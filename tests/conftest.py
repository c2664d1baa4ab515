from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from earshot.session import build_local_session
from tests.awkward import write_edge_case_tables
from tests.comparing import data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = build_local_session(
        os.cpu_count(), {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "results")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    """Return the input directory, parametrized over the sample and edge-case datasets."""
    return data_folder("sf0.01") if request.param == "sample" else awkward_dir

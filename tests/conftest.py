from __future__ import annotations

import pytest

from tests import awkward
from tests.support import create_local_session, sample_dir, write_extract
from tierlake.session import generate_unique_name
from tierlake.sources.lake import DataLake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture
def lake(spark, tmp_path):
    return DataLake(spark, str(tmp_path / "sales lake"))


@pytest.fixture
def database():
    return generate_unique_name("test")

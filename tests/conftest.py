import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brewline.sources.topics import FolderTopics
from brewline.streaming.runner import Run
from tests.builders import local_session, record, records, write_data_folder
from tests.odd_data import generate_edge_case_tables


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def topics(spark: SparkSession, tmp_path: Path) -> FolderTopics:
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def run(tmp_path: Path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def send(spark: SparkSession, topics: FolderTopics) -> Callable[..., None]:
    """Return a function that appends ``(key, payload, seconds)`` records to a topic."""
    offsets = count()

    def append_records(topic: str, *rows: tuple) -> None:
        topics.forward(
            records(spark, [record(next(offsets), *row, topic) for row in rows])
        )

    return append_records

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gridframe.runtime import MAX_GROUP_ROWS, build_session
from tests.support.odd_corpus import make_edge_case_corpus
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a large UTC offset to expose results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def limited(spark: SparkSession) -> Callable[[int], SparkSession]:
    """Return a session factory that lowers `MAX_GROUP_ROWS` so small groups count as hot keys."""

    def create_session(max_group_rows: int) -> SparkSession:
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS, max_group_rows)
        return session

    return create_session


def samples(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return samples("sf0.01")


@pytest.fixture(scope="session")
def small_sample_tables() -> str:
    return samples("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_corpus())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from starmart.jobs import discover_jobs
from tests.odd_tables import write_edge_case_tables, write_skewed_tables
from tests.support import sorted_rows, sample_dir, start_session, build_archive_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def skewed_tables(tmp_path_factory) -> str:
    return write_skewed_tables(tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return build_archive_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def run_job(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a job on raw tables built from the given rows and returns its sorted output."""
    return lambda name, **tables: sorted_rows(
        discover_jobs()[name](spark, build_archive_rows(tmp_path / "raw", **tables))
    )

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests import awkward
from tests.support import rows_of, write_tables
from tiffin import queries
from tiffin.schemas import Fields
from tiffin.session import build_session
from tiffin.sources.landing import LandingZone
from tiffin.sources.warehouse import Warehouse

# On small test datasets, the optimizing JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone to expose results that depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(data_folder, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the small recorded, synthetic edge-case and empty datasets."""
    return {
        "recorded": str(data_folder / "sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["recorded", "awkward", "empty"])
def tables(request, data_sets) -> str:
    return data_sets[request.param]


@pytest.fixture(params=["recorded", "awkward"])
def filled_tables(request, data_sets) -> str:
    return data_sets[request.param]


@pytest.fixture(scope="session")
def outcome(spark, data_sets):
    """Provide a function that returns a query's schema and its rows as dictionaries.

    Each query runs once, on all datasets concurrently, and the results are cached across tests.
    """

    @cache
    def run_on_all_datasets(query_name: str) -> dict[str, Future]:
        def run_query(sf_dir: str) -> tuple[Fields, list[dict]]:
            result_df = queries.available()[query_name](spark, sf_dir)
            return dict(result_df.dtypes), rows_of(result_df)

        with ThreadPoolExecutor() as pool:
            return {
                sf_dir: pool.submit(run_query, sf_dir) for sf_dir in data_sets.values()
            }

    return lambda query_name, sf_dir: run_on_all_datasets(query_name)[sf_dir].result()


@pytest.fixture(scope="session")
def run(outcome):
    """Provide a function that returns only the rows of a cached query result."""
    return lambda query_name, sf_dir: outcome(query_name, sf_dir)[1]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing zone [1]"))
